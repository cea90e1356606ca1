"""Streaming queries that track the current status and open balance of every order.

Both are streaming aggregations keyed by order. Each micro-batch emits the new state of the
orders it updated, and only those rows are appended to a change log.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions.numbers import money_sum, nan_to_null, to_cents
from orderlens.operators.facts import has_sold_status, filter_priced_items
from orderlens.operators.frames import union_by_name
from orderlens.operators.updates import latest_version_struct
from orderlens.settings import CleanSettings
from orderlens.sources.change_log import ChangeLog
from orderlens.sources.store import Store
from orderlens.streaming.runtime import deduplicate_stream, start


def get_status_log(store: Store) -> ChangeLog:
    """Return the order status change log; its ``read()`` returns the current statuses."""
    return ChangeLog(store, "order_statuses", "order_id")


def get_balance_log(store: Store) -> ChangeLog:
    """Return the order balance change log; its ``read()`` returns the open balances."""
    return ChangeLog(store, "open_balances", "order_id")


def start_order_statuses(
    store: Store,
    updates: DataFrame,
    trigger_interval: str | None = None,
    settings: CleanSettings = CleanSettings(),
) -> StreamingQuery:
    """Start a query that tracks each order's latest update, whether it counts as a sale, and its update count."""
    deduplicated_df = deduplicate_stream(
        updates.select("order_id", "update_id", "changed_at", "order_status"),
        ["update_id"],
    )
    statuses = (
        deduplicated_df.groupBy("order_id")
        .agg(
            latest_version_struct("order_status").alias("latest"),
            count("*").alias("update_count"),
        )
        .select("order_id", "latest.*", "update_count")
        .select(
            *deduplicated_df.columns,
            has_sold_status(settings.statuses).alias("status_kept"),
            "update_count",
        )
    )
    change_log = get_status_log(store)
    return start(store, change_log.name, statuses, change_log.append, trigger_interval)


def start_open_balances(
    store: Store,
    items: DataFrame,
    payments: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that tracks orders whose item and payment totals differ by a cent or more, until they settle."""
    amounts = union_by_name(
        [
            filter_priced_items(items).select("order_id", col("revenue").alias("due")),
            payments.select("order_id", nan_to_null("payment_value").alias("paid")),
        ]
    )
    balances = (
        amounts.groupBy("order_id")
        .agg(
            *(
                zeroifnull(to_cents(money_sum(column))).alias(f"{column}_cents")
                for column in ("due", "paid")
            )
        )
        .withColumn("gap_cents", col("paid_cents") - col("due_cents"))
    )
    change_log = get_balance_log(store)
    return start(
        store,
        change_log.name,
        balances,
        partial(change_log.append, is_present=col("gap_cents") != 0),
        trigger_interval,
    )
