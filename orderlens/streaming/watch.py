"""Entry points that start each streaming query on the raw tables in an input folder.

All accept the batch stages' ``settings``, so batch and streaming define sales and anomalies the same way; ``records``
and ``balances`` ignore them. Settings changed between runs apply only to rows processed after the restart.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderlens.operators.facts import build_sales_from_settings
from orderlens.settings import Settings
from orderlens.sources.store import Store
from orderlens.sources.tables import read_tables
from orderlens.streaming import alerts, ingest, orders, sales
from orderlens.streaming.runtime import read_stream, with_trigger_stream


def records(
    store: Store, folder: str, every: str | None = None, settings: Settings = Settings()
) -> StreamingQuery:
    """Route incoming CSV records to their landing tables or the quarantine table."""
    return ingest.start_record_ingest(
        store, read_stream(store.spark, folder, "csv_records"), every
    )


def facts(
    store: Store, folder: str, every: str | None = None, settings: Settings = Settings()
) -> StreamingQuery:
    """Build fact rows from incoming orders and items."""
    order_headers, items = (
        read_stream(store.spark, folder, table)
        for table in ("shop_orders", "order_items")
    )
    return sales.start_fact_rows(
        store,
        order_headers,
        items,
        read_tables(store.spark, folder),
        every,
        settings.clean,
    )


def revenue(
    store: Store, folder: str, every: str | None = None, settings: Settings = Settings()
) -> StreamingQuery:
    """Update revenue per month and state as items arrive."""
    tables = read_tables(store.spark, folder)
    return sales.start_monthly_revenue(
        store, _items(store, folder), tables, every, settings.clean
    )


def price_alerts(
    store: Store, folder: str, every: str | None = None, settings: Settings = Settings()
) -> StreamingQuery:
    """Alert on prices that are outliers relative to the months before the purchase."""
    return alerts.start_price_alerts(
        store, _items(store, folder), read_tables(store.spark, folder), every, settings
    )


def scores(
    store: Store, folder: str, every: str | None = None, settings: Settings = Settings()
) -> StreamingQuery:
    """Score incoming items. The isolation forest is trained on the first run and reused afterwards."""
    tables = read_tables(store.spark, folder)
    if not store.has(alerts.FOREST_TABLE):
        alerts.save_forest(
            store, build_sales_from_settings(tables, settings.clean), settings.anomaly
        )
    return alerts.start_isolation_scoring(
        store, _items(store, folder), tables, every, settings.clean
    )


def statuses(
    store: Store, folder: str, every: str | None = None, settings: Settings = Settings()
) -> StreamingQuery:
    """Track each order's current status as updates arrive."""
    return orders.start_order_statuses(
        store, read_stream(store.spark, folder, "order_updates"), every, settings.clean
    )


def balances(
    store: Store, folder: str, every: str | None = None, settings: Settings = Settings()
) -> StreamingQuery:
    """Track open balances as items and payments arrive."""
    items, payments = (
        read_stream(store.spark, folder, table)
        for table in ("order_items", "order_payments")
    )
    return orders.start_open_balances(store, items, payments, every)


def _items(store: Store, folder: str) -> DataFrame:
    """Read the item stream. New orders also trigger a micro-batch, since they may match buffered items."""
    return with_trigger_stream(
        *(
            read_stream(store.spark, folder, table)
            for table in ("order_items", "shop_orders")
        )
    )


STREAMS = {
    start_fn.__name__: start_fn
    for start_fn in (records, facts, revenue, price_alerts, scores, statuses, balances)
}
