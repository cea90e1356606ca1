"""Recursive revenue forecasts for each series, and the output tables and chart data derived from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    get,
    lead,
    least,
    lit,
    max_by,
    posexplode,
    reverse,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from orderlens.functions.numbers import array_mean
from orderlens.operators.backtests import MIN_ROLLING_TRAIN_ROWS
from orderlens.operators.fitting import (
    fit_models,
    forecast_months,
    predict_revenue,
    repartition_for_fitting,
    cross_join_models,
)
from orderlens.settings import LINEAR_REGRESSION, MONTH_FEATURES, ForecastSettings


def refit_and_forecast(
    series: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Fit each row's ``model`` on its full history and add the forecast months as the array column ``future``."""
    future = forecast_months(
        col("months"), settings.horizon, lambda month: predict_revenue(month, settings)
    )
    return (
        fit_models(series, col("months"), settings)
        .withColumn("future", future)
        .drop("fitted")
    )


def forecast_with_best_models(
    scored: DataFrame,
    keys: Sequence[str] = (),
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Run :func:`refit_and_forecast` with each series' best model, even if it underperformed the baseline."""
    best_models = scored.filter(col("model_rank") == 1)
    return refit_and_forecast(
        repartition_for_fitting(best_models, settings.models, keys), settings
    )


def forecast_with_linear_model(
    series: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Run :func:`refit_and_forecast` with linear regression for every series."""
    return refit_and_forecast(cross_join_models(series, [LINEAR_REGRESSION]), settings)


def explode_forecast_steps(forecasts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return one row per series and forecast ``step``, with the features used for that step."""
    steps = forecasts.select(*keys, posexplode("future").alias("place", "month"))
    fields = ("year_month", *MONTH_FEATURES, "revenue")
    return steps.select(
        *keys, (col("place") + 1).alias("step"), *(f"month.{name}" for name in fields)
    )


def build_forecast_table(forecasts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return one row per series and month, with ``type`` set to ``actual`` or ``forecast``."""
    months = forecasts.withColumn("known", size("months")).select(
        *keys, "known", posexplode(concat("months", "future")).alias("place", "month")
    )
    row_type = when(col("place") < col("known"), "actual").otherwise("forecast")
    return months.select(
        *keys, "month.year_month", "month.revenue", row_type.alias("type")
    )


def forecast_intervals(
    series: DataFrame,
    model: str,
    keys: Sequence[str] = (),
    coverage: float = 0.8,
    min_train_rows: int = MIN_ROLLING_TRAIN_ROWS,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Return ``lower`` and ``upper`` conformal prediction bounds for each forecast step at the target ``coverage``.

    The forecast is backtested from every origin with at least ``min_train_rows`` months of history. Each step's
    absolute errors are scaled by the revenue level at their origin, and their conformal quantile sets the
    interval width. The bounds are null if there are too few backtests (``replays``) for that coverage.
    """
    train_rows = col("train_rows")
    train_sizes = sequence(least(size("months"), lit(min_train_rows)), size("months"))
    origins = series.withColumn("train_rows", explode(train_sizes)).withColumns(
        {
            "months": F.slice("months", 1, train_rows),
            "outcomes": F.slice("months", train_rows + 1, settings.horizon)["revenue"],
        }
    )
    recent_months = F.slice(reverse("months"), 1, min_train_rows)
    steps = (
        refit_and_forecast(cross_join_models(origins, [model], keys), settings)
        .withColumn(
            "level", array_mean(recent_months, lambda month: F.abs(month["revenue"]))
        )
        .select(
            *keys,
            train_rows,
            "level",
            "outcomes",
            posexplode("future").alias("place", "month"),
        )
        .withColumn(
            "miss",
            try_divide(F.abs(get("outcomes", "place") - col("month.revenue")), "level"),
        )
        .groupBy(*keys, (col("place") + 1).alias("step"))
        .agg(
            max_by(struct("month", "level"), train_rows).alias("latest"),
            sort_array(collect_list("miss")).alias("misses"),
        )
    )
    quantile_rank = ceil(F.round((size("misses") + 1) * coverage, 9)).cast("int")
    revenue = col("latest.month.revenue")
    half_width = get("misses", quantile_rank - 1) * col("latest.level")
    return steps.select(
        *keys,
        "step",
        "latest.month.year_month",
        revenue,
        when(half_width > revenue, 0.0).otherwise(revenue - half_width).alias("lower"),
        (revenue + half_width).alias("upper"),
        size("misses").alias("replays"),
    )


def build_chart_series(forecast: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Convert a forecast table to actual and forecast chart lines. The forecast line starts at the last actual point."""
    next_is_forecast = (
        lead("type").over(Window.partitionBy(*keys).orderBy("year_month")) == "forecast"
    )
    line_names = when(
        (col("type") == "actual") & next_is_forecast, lit(["actual", "forecast"])
    )
    points = forecast.withColumn(
        "lines", line_names.otherwise(array("type"))
    ).withColumn("line_name", explode("lines"))
    point_number = row_number().over(
        Window.partitionBy(*keys, "line_name").orderBy("year_month")
    )
    return points.select(
        *keys, "line_name", "year_month", point_number.alias("point_no"), "revenue"
    )
