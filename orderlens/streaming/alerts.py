"""Streaming anomaly detection on incoming items, using detectors fitted to historical sales."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from orderlens.operators.facts import (
    join_items,
    filter_priced_items,
    build_sales_from_settings,
    filter_sold_orders,
)
from orderlens.operators.fences import Fences
from orderlens.operators.isolation import (
    IsolationForest,
    build_weighted_points,
    fit_forest_with_threshold,
)
from orderlens.operators.thresholds import compute_prior_month_fences
from orderlens.settings import (
    FENCE_MULTIPLIER,
    AnomalySettings,
    CleanSettings,
    Settings,
)
from orderlens.sources.merge import get_partition_values
from orderlens.sources.store import Store
from orderlens.sources.tables import Tables
from orderlens.streaming.lookups import match_items_to_orders, filter_by_keys
from orderlens.streaming.runtime import read_previous_batches, start

FENCE_TABLE = "monthly_price_fences"
ALERT_TABLE = "price_alerts"
FOREST_TABLE = "isolation_forest"
SCORE_TABLE = "live_isolation_scores"

_ORDER_ITEM_KEYS = ["order_id", "order_item_id"]


def save_fences(
    store: Store,
    sales: DataFrame,
    orders: DataFrame,
    multiplier: float = FENCE_MULTIPLIER,
) -> None:
    """Save price fences for every month with sold orders, computed from the sales before that month."""
    store.write(
        FENCE_TABLE,
        compute_prior_month_fences(sales, filter_sold_orders(orders), multiplier),
    )


def add_missing_fences(
    store: Store,
    tables: Tables,
    sold_orders: DataFrame,
    settings: Settings = Settings(),
) -> None:
    """Compute and save fences for the months in ``sold_orders`` that have none yet.

    Saved fences never change, so replays are deterministic. A month with no prior sales gets no fences.
    """
    existing_fences = store.read(FENCE_TABLE) if store.has(FENCE_TABLE) else None
    unmatched_orders = (
        sold_orders
        if existing_fences is None
        else sold_orders.join(existing_fences, "year_month", "left_anti")
    )
    missing_months = get_partition_values("year_month", unmatched_orders)
    month = col("year_month")
    if missing_months or existing_fences is None:
        prior_sales = build_sales_from_settings(tables, settings.clean).filter(
            month < max(missing_months, default="")
        )
        new_fences = compute_prior_month_fences(
            prior_sales, sold_orders, settings.anomaly.fence_multiplier
        ).filter(month.isin(missing_months))
        store.write(
            FENCE_TABLE,
            (
                new_fences
                if existing_fences is None
                else existing_fences.unionByName(new_fences)
            ),
        )


def start_price_alerts(
    store: Store,
    items: DataFrame,
    tables: Tables,
    trigger_interval: str | None = None,
    settings: Settings = Settings(),
) -> StreamingQuery:
    """Start a query that appends one alert per line item priced outside the fences of its purchase month.

    Items are buffered until their order is stored. Unless already saved, a month's fences are computed when
    its first sale is processed. New alerts are deduplicated against the alert table.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_tables = tables.reopened()
        candidate_items, sold_orders = match_items_to_orders(
            store,
            ALERT_TABLE,
            batch_df,
            current_tables["shop_orders"],
            batch_id,
            settings.clean,
        )
        add_missing_fences(store, current_tables, sold_orders, settings)
        alerts = (
            join_items(
                candidate_items, sold_orders.join(store.read(FENCE_TABLE), "year_month")
            )
            .filter(Fences.in_row().outside("price"))
            .select(
                *_ORDER_ITEM_KEYS, "year_month", "price", "lower_fence", "upper_fence"
            )
            .distinct()
        )
        previous_alerts = filter_by_keys(
            read_previous_batches(store, ALERT_TABLE, batch_id, like=alerts),
            sold_orders,
            "order_id",
        )
        store.append_batch(
            ALERT_TABLE,
            alerts.join(previous_alerts, _ORDER_ITEM_KEYS, "left_anti"),
            batch_id,
        )

    return start(
        store,
        ALERT_TABLE,
        filter_priced_items(items).select(*_ORDER_ITEM_KEYS, "price"),
        process_batch,
        trigger_interval,
    )


def save_forest(
    store: Store, sales: DataFrame, settings: AnomalySettings = AnomalySettings()
) -> None:
    """Train an isolation forest on ``sales`` and save it with its score threshold."""
    forest = fit_forest_with_threshold(
        build_weighted_points(sales, settings.features), settings
    )
    store.write(FOREST_TABLE, forest.to_frame(store.spark))


def start_isolation_scoring(
    store: Store,
    items: DataFrame,
    tables: Tables,
    trigger_interval: str | None = None,
    settings: CleanSettings = CleanSettings(),
) -> StreamingQuery:
    """Start a query that appends each sold item with the saved forest's score and flag once its order is stored."""
    forest = IsolationForest.from_frame(store.read(FOREST_TABLE))
    item_columns = [*_ORDER_ITEM_KEYS, "price", "freight_value"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        orders = tables.reopened()["shop_orders"]
        sales = join_items(
            *match_items_to_orders(
                store, SCORE_TABLE, batch_df, orders, batch_id, settings
            )
        )
        scored_df = forest.transform(sales).select(
            *item_columns, "isolation_score", "score_cut", "iso_anomaly"
        )
        store.append_batch(SCORE_TABLE, scored_df, batch_id)

    required_columns = dict.fromkeys([*item_columns, *forest.features])
    return start(
        store,
        SCORE_TABLE,
        filter_priced_items(items).select(*required_columns),
        process_batch,
        trigger_interval,
    )
