"""Streaming queries that update fact rows and monthly totals as orders and items arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions.numbers import money_sum
from orderlens.operators.facts import (
    join_items,
    parse_order_times,
    aggregate_by_order,
    filter_priced_items,
    with_category,
    with_customer,
)
from orderlens.operators.frames import union_by_name, drop_null_keys
from orderlens.settings import CleanSettings
from orderlens.sources.schemas import CATEGORY, STATE
from orderlens.sources.store import BATCH_ID, Store
from orderlens.sources.tables import Tables
from orderlens.streaming.lookups import (
    ORDER_COLUMNS,
    match_items_to_orders,
    filter_by_keys,
)
from orderlens.streaming.runtime import read_previous_batches, start

LIVE_FACT_TABLE = "live_facts"
LIVE_FACT_COLUMNS = (
    "order_id",
    "order_item_id",
    "order_date",
    "year_month",
    "price",
    "freight_value",
    "revenue",
    STATE,
    CATEGORY,
)
LIVE_REVENUE_TABLE = "live_monthly_revenue"

_ARRIVED_ORDERS_TABLE = "arrived_orders"
_COUNTED_SALES_TABLE = "counted_sales"


def start_fact_rows(
    store: Store,
    orders: DataFrame,
    items: DataFrame,
    tables: Tables,
    trigger_interval: str | None = None,
    settings: CleanSettings = CleanSettings(),
) -> StreamingQuery:
    """Start a query that appends a fact row as soon as both an item and its order have arrived.

    A stream-stream join without a watermark would keep every item in state indefinitely. This query retains
    only the parsed order headers, pruned to the required columns, and the items not yet matched to an order.
    """
    order_struct = struct(*ORDER_COLUMNS)
    item_struct = struct(
        "order_id", "order_item_id", "product_id", "price", "freight_value", "revenue"
    )
    events = union_by_name(
        [
            orders.select(order_struct.alias("order")),
            filter_priced_items(items).select(item_struct.alias("item")),
        ]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_orders, new_items = (
            drop_null_keys(batch_df, [column]).select(f"{column}.*")
            for column in ("order", "item")
        )
        store.append_batch(
            _ARRIVED_ORDERS_TABLE,
            parse_order_times(new_orders, settings.time_format),
            batch_id,
        )
        stored_orders = store.read(_ARRIVED_ORDERS_TABLE)
        candidate_items, sold_orders = match_items_to_orders(
            store, LIVE_FACT_TABLE, new_items, stored_orders, batch_id, settings
        )
        current_tables = tables.reopened()
        lookup_tables = current_tables.replacing(
            customers=filter_by_keys(
                current_tables["customers"], sold_orders, "customer_id"
            ),
            products=filter_by_keys(
                current_tables["products"], candidate_items, "product_id"
            ),
        )
        sales = with_category(
            join_items(candidate_items, with_customer(sold_orders, lookup_tables)),
            lookup_tables,
        )
        store.append_batch(LIVE_FACT_TABLE, sales.select(*LIVE_FACT_COLUMNS), batch_id)

    return start(store, LIVE_FACT_TABLE, events, process_batch, trigger_interval)


def start_monthly_revenue(
    store: Store,
    items: DataFrame,
    tables: Tables,
    trigger_interval: str | None = None,
    settings: CleanSettings = CleanSettings(),
) -> StreamingQuery:
    """Start a query that maintains revenue, item counts and exact distinct order counts per month and state.

    Items are buffered until their order is stored, and each order is counted once, with its first item.
    The totals record the last batch ID they include, so a replayed micro-batch is not double-counted.
    """

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        totals = (
            store.read(LIVE_REVENUE_TABLE) if store.has(LIVE_REVENUE_TABLE) else None
        )
        if (
            totals is not None
            and not totals.filter(col(BATCH_ID) >= batch_id).isEmpty()
        ):
            return
        new_sales = _record_batch_sales(
            store, batch_df, batch_id, tables.reopened(), settings
        )
        groups = (
            new_sales if totals is None else union_by_name([totals, new_sales])
        ).groupBy("year_month", STATE)
        updated_totals = groups.agg(
            money_sum("revenue").alias("revenue"),
            F.sum("item_count").alias("item_count"),
            F.sum("order_count").alias("order_count"),
            F.max(BATCH_ID).alias(BATCH_ID),
        )
        store.write(LIVE_REVENUE_TABLE, updated_totals)

    return start(
        store,
        LIVE_REVENUE_TABLE,
        filter_priced_items(items).select("order_id", "revenue"),
        update_totals,
        trigger_interval,
    )


def _record_batch_sales(
    store: Store,
    items: DataFrame,
    batch_id: int,
    tables: Tables,
    settings: CleanSettings,
) -> DataFrame:
    """Save and return a micro-batch's sales per order. ``order_count`` is 0 for orders already counted."""
    candidate_items, sold_orders = match_items_to_orders(
        store, LIVE_REVENUE_TABLE, items, tables["shop_orders"], batch_id, settings
    )
    sales = (
        aggregate_by_order(candidate_items)
        .join(sold_orders, "order_id")
        .withColumn("order_count", lit(1))
    )
    previous_sales = filter_by_keys(
        read_previous_batches(store, _COUNTED_SALES_TABLE, batch_id, like=sales),
        sold_orders,
        "order_id",
    )
    counted_orders = previous_sales.filter(col("order_count") == 1).select(
        "order_id", lit(0).alias("recount")
    )
    lookup_tables = tables.replacing(
        customers=filter_by_keys(tables["customers"], sold_orders, "customer_id")
    )
    batch_sales = with_customer(
        sales.join(counted_orders, "order_id", "left"), lookup_tables
    ).select(
        "order_id",
        "year_month",
        STATE,
        "revenue",
        "item_count",
        coalesce("recount", "order_count").alias("order_count"),
    )
    store.append_batch(_COUNTED_SALES_TABLE, batch_sales, batch_id)
    return store.read(_COUNTED_SALES_TABLE).filter(col(BATCH_ID) == batch_id)
