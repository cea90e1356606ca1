"""Queries on monthly revenue, overall or per product, seller, state or category."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from orderlens.functions.numbers import money_sum
from orderlens.jobs import FORECAST_TABLE, METRICS_TABLE, clean, dashboard, forecast
from orderlens.operators import backtests, forecasting
from orderlens.operators.facts import build_order_sales, build_sold_items
from orderlens.operators.fences import fit_fences
from orderlens.operators.frames import drop_null_keys
from orderlens.operators.pooled import pooled_forecast
from orderlens.operators.series import (
    collect_series,
    lag_features,
    monthly_sales,
    monthly_totals,
    series_readiness,
)
from orderlens.settings import (
    GRADIENT_BOOSTING,
    RANDOM_FOREST,
    LINEAR_REGRESSION,
    MONTH_FEATURES,
    ForecastSettings,
)
from orderlens.sources.schemas import CATEGORY, STATE
from orderlens.sources.store import Store
from orderlens.sources.tables import read_tables


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, distinct order count and item count for the overview trend line."""
    return monthly_sales(read_tables(spark, data_dir)).orderBy("year_month")


def monthly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the forecast training table: monthly revenue with lag features and the holdout flag."""
    return _load_lag_features(spark, data_dir)


def linear_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's prediction for each month alongside the naive baseline."""
    return backtests.backtest(_load_series(spark, data_dir), LINEAR_REGRESSION)


def forest_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's prediction for each month alongside the naive baseline."""
    return backtests.backtest(_load_series(spark, data_dir), RANDOM_FOREST)


def boosted_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gradient boosting model's prediction for each month alongside the naive baseline."""
    return backtests.backtest(_load_series(spark, data_dir), GRADIENT_BOOSTING)


def compare_forecast_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the holdout metrics of the three models and return them ranked by error."""
    store = Store.temporary(spark)
    forecast.write_metrics(store, backtests.score_models(_load_series(spark, data_dir)))
    return dashboard.model_ranking(store)


def compare_models_without_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three models without ``order_count``, which is unknown before a month starts and so causes leakage."""
    settings = ForecastSettings(
        features=tuple(name for name in MONTH_FEATURES if name != "order_count")
    )
    metrics = backtests.score_models(_load_series(spark, data_dir), settings=settings)
    return metrics.select(*backtests.METRIC_COLUMNS, "model_rank")


def forecast_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly actuals from the stored fact table, followed by the best model's three-month forecast."""
    store = Store.temporary(spark)
    clean.store_facts(store, read_tables(spark, data_dir))
    forecast.run(store)
    return store.read(FORECAST_TABLE)


def forecast_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored forecast as two chart series, actual and forecast, that share the last actual month."""
    store = Store.temporary(spark)
    forecast.store_forecast(store, monthly_sales(read_tables(spark, data_dir)))
    return dashboard.forecast_chart(store)


def linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a three-month recursive linear forecast, with the features that each step passes to the next."""
    return forecasting.explode_forecast_steps(
        forecasting.forecast_with_linear_model(_load_series(spark, data_dir))
    )


def forecast_without_price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear forecast with and without price anomalies to measure their impact."""
    tables = read_tables(spark, data_dir)
    keys = ["variant"]
    inlier_revenue = when(
        ~fit_fences(build_sold_items(tables)).outside("price"), col("revenue")
    )
    variants = (
        build_order_sales(tables, without_anomalies=money_sum(inlier_revenue))
        .withColumnRenamed("revenue", "all")
        .unpivot(
            ["year_month", "item_count"],
            ["all", "without_anomalies"],
            "variant",
            "revenue",
        )
    )
    monthly = monthly_totals(drop_null_keys(variants, ["revenue"]), keys)
    forecasts = forecasting.forecast_with_linear_model(collect_series(monthly, keys))
    return forecasting.explode_forecast_steps(forecasts, keys).select(
        *keys, "step", "year_month", "revenue"
    )


def series_readiness_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per product, whether the last month looks incomplete and whether there is enough history to forecast."""
    return series_readiness(
        monthly_sales(read_tables(spark, data_dir), ["product_id"]), ["product_id"]
    )


def monthly_features_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag features for each product's revenue series."""
    return _load_lag_features(spark, data_dir, ["product_id"]).drop("is_holdout")


def linear_backtest_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one linear model per seller and compare its holdout error with that seller's naive baseline."""
    keys = ["seller_id"]
    metrics = backtests.score_models(
        _load_series(spark, data_dir, keys),
        keys,
        ForecastSettings(models=(LINEAR_REGRESSION,)),
    )
    return metrics.select(
        *keys, "train_rows", "mae", "rmse", "baseline_mae", "pct_improvement"
    )


def linear_forecast_by_state_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actuals and a three-month linear forecast for each state and category pair."""
    keys = [STATE, CATEGORY]
    return forecasting.build_forecast_table(
        forecasting.forecast_with_linear_model(_load_series(spark, data_dir, keys)),
        keys,
    )


def year_ahead_forecast_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a twelve-month recursive linear forecast per state, for annual planning."""
    forecasts = forecasting.forecast_with_linear_model(
        _load_series(spark, data_dir, [STATE]), ForecastSettings(horizon=12)
    )
    return forecasting.explode_forecast_steps(forecasts, [STATE]).select(
        STATE, "step", "year_month", "revenue"
    )


def forecast_intervals_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's linear forecast with an 80% prediction interval based on historical forecast errors."""
    return forecasting.forecast_intervals(
        _load_series(spark, data_dir, [STATE]), LINEAR_REGRESSION, [STATE]
    )


def leak_free_backtest_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each state's holdout period with and without its actual lags and order counts."""
    return backtests.leak_free_backtest(
        _load_series(spark, data_dir, [STATE]), LINEAR_REGRESSION, [STATE]
    )


def rolling_backtest_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest per category with monthly refits, covering more than the three-month holdout."""
    return backtests.rolling_backtest(
        _load_series(spark, data_dir, [CATEGORY]), LINEAR_REGRESSION, [CATEGORY]
    )


def compare_models_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three models by holdout error within each state."""
    metrics = backtests.score_models(_load_series(spark, data_dir, [STATE]), [STATE])
    return metrics.select(STATE, *backtests.METRIC_COLUMNS, "model_rank")


def forecast_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full forecast job per category and add the best model and its holdout error."""
    store = Store.temporary(spark)
    forecast.store_forecast(
        store, monthly_sales(read_tables(spark, data_dir), [CATEGORY]), keys=[CATEGORY]
    )
    best_metrics = backtests.select_best_models(store.read(METRICS_TABLE), [CATEGORY])
    best_models = best_metrics.select(
        CATEGORY, "model", col("mae").alias("holdout_mae")
    )
    return store.read(FORECAST_TABLE).join(best_models, CATEGORY)


def pooled_forecast_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one boosted model across all products' short series; return holdout predictions and a three-month forecast."""
    return pooled_forecast(
        _load_series(spark, data_dir, ["product_id"]), ["product_id"]
    )


def _load_lag_features(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ()
) -> DataFrame:
    return lag_features(monthly_sales(read_tables(spark, data_dir), keys), keys)


def _load_series(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ()
) -> DataFrame:
    return collect_series(monthly_sales(read_tables(spark, data_dir), keys), keys)
