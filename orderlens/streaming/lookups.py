"""Look up a micro-batch's keys in large stored tables without shuffling those tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from orderlens.operators.facts import parse_order_times, filter_sold_orders
from orderlens.operators.frames import drop_null_keys
from orderlens.settings import CleanSettings
from orderlens.sources.schemas import PURCHASE_TIME
from orderlens.sources.scratch import materialize
from orderlens.sources.store import Store

# About 100 MB of IDs as a hash table. A batch with more keys is large enough to justify a shuffle.
MAX_BROADCAST_KEYS = 1_000_000

ORDER_COLUMNS = ("order_id", "customer_id", "order_status", PURCHASE_TIME)


def filter_by_keys(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Semi-join ``df`` to ``lookup_df`` on ``key``. ``lookup_df`` should be cheap to count.

    Up to ``MAX_BROADCAST_KEYS`` keys are broadcast, so ``df`` is filtered without a shuffle.
    """
    keys = lookup_df.select(key)
    for candidate_keys in (keys, keys.distinct()):
        if candidate_keys.count() <= MAX_BROADCAST_KEYS:
            return df.join(broadcast(candidate_keys), key, "left_semi")
    return df.join(keys.distinct(), key, "left_semi")


def match_items_to_orders(
    store: Store,
    stream_name: str,
    items: DataFrame,
    orders: DataFrame,
    batch_id: int,
    settings: CleanSettings,
) -> tuple[DataFrame, DataFrame]:
    """Return the micro-batch's items unioned with the buffered items, and the sold orders that match them.

    Items whose order is not yet in ``orders`` are buffered for the next micro-batch. The buffer alternates
    between two tables, so a replayed micro-batch reads the same items as its first attempt.
    """
    previous_buffer, next_buffer = (
        f"{stream_name}_waiting_{batch_number % 2}"
        for batch_number in (batch_id - 1, batch_id)
    )
    items = drop_null_keys(items, ["order_id"])
    if batch_id > 0:
        items = items.unionByName(store.read(previous_buffer))
    matched_orders = materialize(
        filter_by_keys(orders.select(*ORDER_COLUMNS), items, "order_id")
    )
    store.write(next_buffer, items.join(matched_orders, "order_id", "left_anti"))
    return items, filter_sold_orders(
        parse_order_times(matched_orders, settings.time_format), settings.statuses
    )
