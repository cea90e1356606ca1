"""Queries that run a stream until all available input is processed, then return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlens.sources.store import BATCH_ID, Store
from orderlens.streaming import alerts, ingest, orders, sales, watch


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of CSV records and report what was loaded and quarantined per drop and table."""
    return ingest.build_ingest_report(
        _run_stream_to_completion(watch.records, spark, data_dir)
    )


def stream_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact rows by joining the order and item streams, regardless of arrival order."""
    return (
        _run_stream_to_completion(watch.facts, spark, data_dir)
        .read(sales.LIVE_FACT_TABLE)
        .drop(BATCH_ID)
    )


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate revenue, items and distinct orders per month and state from the item stream."""
    return (
        _run_stream_to_completion(watch.revenue, spark, data_dir)
        .read(sales.LIVE_REVENUE_TABLE)
        .drop(BATCH_ID)
    )


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per incoming line item priced outside the IQR fences of the months before its purchase."""
    return (
        _run_stream_to_completion(watch.price_alerts, spark, data_dir)
        .read(alerts.ALERT_TABLE)
        .drop(BATCH_ID)
    )


def stream_isolation_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming items with a saved isolation forest, without retraining."""
    return (
        _run_stream_to_completion(watch.scores, spark, data_dir)
        .read(alerts.SCORE_TABLE)
        .drop(BATCH_ID)
    )


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's current status from a stream with duplicate and out-of-order updates."""
    return orders.get_status_log(
        _run_stream_to_completion(watch.statuses, spark, data_dir)
    ).read()


def stream_payment_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the item and payment streams and return the orders with an open balance."""
    return orders.get_balance_log(
        _run_stream_to_completion(watch.balances, spark, data_dir)
    ).read()


def _run_stream_to_completion(
    start_query: Callable[[Store, str], StreamingQuery],
    spark: SparkSession,
    data_dir: str,
) -> Store:
    store = Store.temporary(spark)
    start_query(store, data_dir).awaitTermination()
    return store
