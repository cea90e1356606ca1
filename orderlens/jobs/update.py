"""Upsert changed and late-arriving orders into the stored orders table and the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from orderlens.functions.times import month_key, parse_time
from orderlens.jobs import ANOMALY_TABLE, FACT_TABLE, anomaly, forecast
from orderlens.jobs.clean import PURCHASE_MONTH, read_raw_tables
from orderlens.operators.anomalies import count_anomalies_by_order, diff_anomalies
from orderlens.operators.facts import (
    fact_rows,
    join_items,
    parse_order_times,
    price_outlier_flag,
)
from orderlens.operators.frames import union_by_name
from orderlens.operators.updates import VERSION_COLUMNS, get_latest_versions
from orderlens.session import run_concurrently
from orderlens.settings import TIME_FORMAT, CleanSettings, Settings
from orderlens.sources.key_sieve import KeyBitmapFilter
from orderlens.sources.merge import get_partition_values, replace_keys
from orderlens.sources.schemas import PURCHASE_TIME, SCHEMAS
from orderlens.sources.scratch import materialize, scratch_scope
from orderlens.sources.store import Store
from orderlens.sources.tables import Tables

ORDER_TABLE = "shop_orders"


@scratch_scope()
def run(
    store: Store, updates: DataFrame, settings: CleanSettings = CleanSettings()
) -> None:
    """Apply a batch of order updates to the store. If interrupted, rerun with the same batch.

    The fact table's CSV export, the anomalies and the forecast are not updated; use :func:`renew` to refresh them too.
    """
    latest_orders = merge_orders(store, updates, settings.time_format)
    refresh_facts(store, read_raw_tables(store), latest_orders, settings)


def renew(
    store: Store, updates: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Apply updates to a stored run, refit its models, and overwrite all four outputs and their exports.

    The outputs match those of a full run on the merged orders. Returns the per-order changes
    to the anomaly list; see :func:`~orderlens.operators.anomalies.diff_anomalies`.
    """
    previous_counts = materialize(count_anomalies_by_order(store.read(ANOMALY_TABLE)))
    run(store, updates, settings.clean)
    run_concurrently(
        store.spark,
        lambda: store.export(FACT_TABLE, gzip=settings.clean.gzip_export),
        lambda: anomaly.run(store, settings.anomaly),
        lambda: forecast.run(store, settings.forecast),
    )
    return diff_anomalies(
        previous_counts, count_anomalies_by_order(store.read(ANOMALY_TABLE)), updates
    )


def write_orders(
    store: Store, orders: DataFrame, time_format: str = TIME_FORMAT
) -> None:
    """Write orders partitioned by purchase month, with the version columns that :func:`merge_orders` needs."""
    store.write(
        ORDER_TABLE,
        _prepare_for_merge(orders, time_format),
        partition_by=PURCHASE_MONTH,
    )


def merge_orders(
    store: Store, updates: DataFrame, time_format: str = TIME_FORMAT
) -> DataFrame:
    """Upsert updates into the stored orders and return the latest row for each affected order.

    Stored rows and updates are compared by version, so batches can be replayed or arrive out of
    order. Only the month partitions that gain or lose a row are rewritten.
    """
    store.finish_rewrite(ORDER_TABLE)
    stored_orders = store.read(ORDER_TABLE)
    if PURCHASE_MONTH not in stored_orders.columns:
        write_orders(store, stored_orders, time_format)
        stored_orders = store.read(ORDER_TABLE)
    affected_orders = KeyBitmapFilter(updates.select("order_id").distinct()).with_keys(
        stored_orders
    )
    versions = union_by_name(
        [affected_orders, _prepare_for_merge(updates, time_format)]
    )
    latest_orders = materialize(
        get_latest_versions(versions.select(affected_orders.columns))
    )
    replace_keys(
        store,
        ORDER_TABLE,
        latest_orders.select("order_id"),
        latest_orders,
        PURCHASE_MONTH,
    )
    return latest_orders


@scratch_scope()
def refresh_facts(
    store: Store,
    tables: Tables,
    changed_orders: DataFrame,
    settings: CleanSettings = CleanSettings(),
) -> None:
    """Rebuild the stored fact rows for ``changed_orders``, which must hold only the latest row for each order.

    Other orders are not rejoined. The outlier threshold is recomputed over all prices, and a month
    partition is rewritten only if it gains or loses a row or one of its outlier flags changes.
    """
    store.finish_rewrite(FACT_TABLE)
    stored_facts = store.read(FACT_TABLE)
    parsed_orders = materialize(
        parse_order_times(
            changed_orders.select(tables[ORDER_TABLE].columns), settings.time_format
        )
    )
    order_ids = parsed_orders.select("order_id")
    key_filter = KeyBitmapFilter(order_ids)
    detail_tables = {
        name: join_items(key_filter.candidates(tables[name]), order_ids)
        for name in ("order_items", "order_payments")
    }
    rebuilt_facts = materialize(
        fact_rows(
            tables.replacing(shop_orders=parsed_orders, **detail_tables),
            settings.statuses,
        )
    )

    # One scan of a few columns yields the new threshold and the partitions to rewrite. Rebuilt rows have no flag yet.
    candidate_facts = key_filter.candidates(stored_facts).join(
        order_ids.withColumn("outdated", lit(True)), "order_id", "left"
    )
    combined_facts = union_by_name(
        [key_filter.ruled_out(stored_facts), candidate_facts, rebuilt_facts]
    )
    price_counts = materialize(
        combined_facts.groupBy(
            "year_month", "price", "price_outlier", "outdated"
        ).count()
    )
    is_outlier = price_outlier_flag(
        price_counts.filter(col("outdated").isNull()),
        settings.outlier_quantile,
        weight="count",
    )
    affected_months = get_partition_values(
        "year_month",
        price_counts.filter(
            col("outdated") | ~is_outlier.eqNullSafe(col("price_outlier"))
        ),
    )

    refreshed_facts = union_by_name(
        [key_filter.without_keys(stored_facts), rebuilt_facts]
    ).withColumn("price_outlier", is_outlier)
    store.rewrite(
        FACT_TABLE,
        refreshed_facts.select(stored_facts.columns),
        "year_month",
        affected_months,
    )


def _prepare_for_merge(orders: DataFrame, time_format: str) -> DataFrame:
    missing_fields = (
        SCHEMAS["order_updates"][name]
        for name in VERSION_COLUMNS
        if name not in orders.columns
    )
    null_columns = {
        field.name: lit(None).cast(field.dataType) for field in missing_fields
    }
    month = coalesce(month_key(parse_time(PURCHASE_TIME, time_format)), lit("unknown"))
    return orders.withColumns({**null_columns, PURCHASE_MONTH: month})
