"""Forecast stage: evaluate three models on a holdout set and forecast monthly revenue with the best one."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from orderlens.jobs import FACT_TABLE, FORECAST_TABLE, METRICS_TABLE, READINESS_TABLE
from orderlens.operators.backtests import (
    METRIC_COLUMNS,
    select_best_models,
    score_models,
)
from orderlens.operators.facts import aggregate_by_order
from orderlens.operators.forecasting import (
    build_forecast_table,
    forecast_with_best_models,
)
from orderlens.operators.frames import drop_null_keys
from orderlens.operators.series import collect_series, monthly_totals, series_readiness
from orderlens.session import run_concurrently
from orderlens.settings import MODELS, ForecastSettings
from orderlens.sources.scratch import materialize, scratch_scope
from orderlens.sources.store import Store

log = logging.getLogger(__name__)


def run(
    store: Store,
    settings: ForecastSettings = ForecastSettings(),
    keys: Sequence[str] = (),
) -> Row:
    """Forecast from the stored fact table, including anomalies, as a single series or one per value of ``keys``."""
    orders_df = aggregate_by_order(
        drop_null_keys(store.read(FACT_TABLE), keys), [*keys, "year_month"]
    )
    return store_forecast(store, monthly_totals(orders_df, keys), settings, keys)


@scratch_scope()
def store_forecast(
    store: Store,
    monthly: DataFrame,
    settings: ForecastSettings = ForecastSettings(),
    keys: Sequence[str] = (),
) -> Row:
    """Write and export the model metrics and the forecast of monthly totals.

    Also writes a readiness table that records, for each series, whether its last month was dropped
    and whether it was too short to forecast. The returned row contains both counts.
    """
    monthly = materialize(monthly)
    scored_df = materialize(
        score_models(collect_series(monthly, keys, settings), keys, settings)
    )

    def write_forecast_table() -> None:
        store.write(
            FORECAST_TABLE,
            build_forecast_table(
                forecast_with_best_models(scored_df, keys, settings), keys
            ),
        )
        store.export(FORECAST_TABLE, order_by=[*keys, "year_month"])

    readiness_summary, _, _ = run_concurrently(
        store.spark,
        lambda: _write_readiness(store, monthly, settings, keys),
        lambda: write_metrics(store, scored_df, keys),
        write_forecast_table,
    )
    return readiness_summary


def write_metrics(store: Store, scored_df: DataFrame, keys: Sequence[str] = ()) -> None:
    """Write and export the holdout error metrics for each model and series."""
    store.write(METRICS_TABLE, scored_df.select(*keys, *METRIC_COLUMNS))
    store.export(METRICS_TABLE)
    best_models_df = select_best_models(store.read(METRICS_TABLE), keys)
    win_counts = best_models_df.agg(
        *(count_if(col("model") == model).alias(model) for model in MODELS)
    ).first()
    log.info("Series won by each model: %s", win_counts.asDict())


def _write_readiness(
    store: Store, monthly: DataFrame, settings: ForecastSettings, keys: Sequence[str]
) -> Row:
    store.write(READINESS_TABLE, series_readiness(monthly, keys, settings))
    readiness_df = store.read(READINESS_TABLE)
    summary = readiness_df.agg(
        count("*").alias("series"),
        count_if(~col("can_forecast")).alias("too_short"),
        count_if("last_dropped").alias("trimmed"),
        F.max(when(col("last_dropped"), col("last_month"))).alias("latest_dropped"),
    ).first()
    if summary.trimmed:
        log.info(
            "Dropped the incomplete last month of %d series, latest %s",
            summary.trimmed,
            summary.latest_dropped,
        )
    if summary.too_short:
        log.warning(
            "Skipped %d of %d series as too short; see %s",
            summary.too_short,
            summary.series,
            READINESS_TABLE,
        )
    return summary
