"""Queries that score items with isolation forests and report on the anomalies."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.jobs import ANOMALY_TABLE, anomaly, clean, dashboard
from orderlens.operators import anomalies, isolation
from orderlens.operators.facts import build_sold_items
from orderlens.sources.schemas import CATEGORY, STATE
from orderlens.sources.store import Store
from orderlens.sources.tables import read_tables

_ORDER_ITEM_KEYS = ("order_id", "order_item_id")
_AMOUNTS = ("price", "freight_value")


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items in the stored fact table that are flagged by the price fences or the isolation forest."""
    store = Store.temporary(spark)
    clean.store_facts(store, read_tables(spark, data_dir))
    anomaly.run(store)
    return store.read(ANOMALY_TABLE)


def isolation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sold item on price, freight and revenue with an isolation forest and flag the top 1%."""
    scored = isolation.isolation_scores(build_sold_items(read_tables(spark, data_dir)))
    return scored.select(
        *_ORDER_ITEM_KEYS, *_AMOUNTS, "isolation_score", "iso_score", "iso_anomaly"
    )


def isolation_scores_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score items with one forest per customer state, so that normal freight to remote regions is not flagged."""
    sales = build_sold_items(read_tables(spark, data_dir), [STATE]).select(
        *_ORDER_ITEM_KEYS, STATE, *_AMOUNTS, "revenue"
    )
    scored = isolation.isolation_scores_by_group(sales, [STATE])
    return scored.select(
        *_ORDER_ITEM_KEYS, STATE, *_AMOUNTS, "isolation_score", "iso_anomaly"
    )


def approx_isolation_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sold item's isolation score and flag anomalies using an approximate threshold."""
    sales = build_sold_items(read_tables(spark, data_dir)).select(
        *_ORDER_ITEM_KEYS, *_AMOUNTS, "revenue"
    )
    scored = isolation.isolation_scores_with_approx_threshold(sales)
    return scored.select(
        *_ORDER_ITEM_KEYS, "isolation_score", "score_cut", "iso_anomaly"
    )


def explain_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature contributions of price, freight and revenue for each item flagged by the forest."""
    return isolation.explain_flags(
        build_sold_items(read_tables(spark, data_dir)).select(
            *_ORDER_ITEM_KEYS, *_AMOUNTS, "revenue"
        )
    )


def anomaly_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly anomaly rate and the agreement between the two detectors."""
    flagged = anomalies.flag_anomalies(build_sold_items(read_tables(spark, data_dir)))
    return anomalies.compute_anomaly_rate(flagged, ["year_month"])


def anomaly_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer states with anomalies, ordered as in the dashboard's state filter."""
    return dashboard.state_choices(_build_anomaly_store(spark, data_dir))


def top_anomaly_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by anomaly count across all states."""
    return dashboard.category_chart(_build_anomaly_store(spark, data_dir))


def top_anomaly_categories_by_state(
    spark: SparkSession, data_dir: str, state: str = anomalies.ALL_STATES
) -> DataFrame:
    """Return the top ten categories by anomaly count for each state, or only for ``state`` if given."""
    stored_anomalies = _build_anomaly_store(spark, data_dir).read(ANOMALY_TABLE)
    return anomalies.get_top_categories(
        anomalies.filter_by_state(stored_anomalies, state), [STATE]
    )


def _build_anomaly_store(spark: SparkSession, data_dir: str) -> Store:
    """Build a temporary store containing only the anomaly table, for reports that do not need the fact table."""
    store = Store.temporary(spark)
    tables = read_tables(spark, data_dir)
    detectors = anomalies.Detectors.fit(build_sold_items(tables))
    store.write(
        ANOMALY_TABLE, detectors.anomalies(build_sold_items(tables, [STATE, CATEGORY]))
    )
    return store
