"""Out-of-sample evaluation of the forecast models, run independently for each series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    inline,
    lit,
    posexplode,
    row_number,
    size,
    sqrt,
    struct,
    transform,
    zip_with,
)

from orderlens.functions.numbers import array_mean, percentage
from orderlens.operators.fitting import (
    fit_models,
    forecast_months,
    predict_revenue,
    cross_join_models,
)
from orderlens.settings import MODELS, ForecastSettings

# Column order of the metrics table and its export.
METRIC_COLUMNS = ("model", "mae", "rmse", "baseline_mae", "pct_improvement")

# Rolling backtests start once a year of training data is available.
MIN_ROLLING_TRAIN_ROWS = 12


def training_months() -> Column:
    """Return the months of a series that precede the holdout period."""
    return F.filter("months", lambda month: ~month["is_holdout"])


def holdout_months() -> Column:
    """Return the final months of a series, which are held out for evaluation."""
    return F.filter("months", lambda month: month["is_holdout"])


def baseline() -> Column:
    """Return the naive baseline: mean training revenue, with no rounding error for a constant series."""
    first_revenue = col("months")[0]["revenue"]
    return first_revenue + array_mean(
        training_months(), lambda month: month["revenue"] - first_revenue
    )


def backtest(
    series: DataFrame,
    model: str,
    keys: Sequence[str] = (),
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Fit on the training months and return actual, predicted and baseline revenue for every month."""
    fitted = fit_models(
        cross_join_models(series, [model], keys), training_months(), settings
    )
    predictions = transform(
        "months",
        lambda month: month.withField("predicted", predict_revenue(month, settings)),
    )
    months = fitted.withColumn("baseline", baseline()).select(
        *keys, "baseline", inline(predictions)
    )
    return months.select(
        *keys, "year_month", "is_holdout", "revenue", "predicted", "baseline"
    )


def score_models(
    series: DataFrame,
    keys: Sequence[str] = (),
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Return one row per series and candidate model, with holdout metrics, ``train_rows`` and ``model_rank``."""
    candidates = cross_join_models(series, settings.models, keys)
    errors = transform(
        holdout_months(),
        lambda month: month["revenue"] - predict_revenue(month, settings),
    )
    evaluated = fit_models(candidates, training_months(), settings).withColumns(
        {"errors": errors, "naive": baseline()}
    )
    scored = evaluated.select(
        *candidates.columns,
        size(training_months()).cast("long").alias("train_rows"),
        array_mean("errors", F.abs).alias("mae"),
        sqrt(array_mean("errors", lambda error: error * error)).alias("rmse"),
        array_mean(
            holdout_months(), lambda month: F.abs(month["revenue"] - col("naive"))
        ).alias("baseline_mae"),
    )
    improvement = percentage(col("baseline_mae") - col("mae"), "baseline_mae")
    return rank_models(scored.withColumn("pct_improvement", improvement), keys)


def rank_models(metrics: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``model_rank`` within each series, where 1 is the lowest ``mae``. Ties go to the simpler model."""
    rank_window = Window.partitionBy(*keys).orderBy(
        "mae", array_position(lit(list(MODELS)), col("model"))
    )
    return metrics.withColumn("model_rank", row_number().over(rank_window))


def select_best_models(metrics: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the metrics of the best model for each series."""
    return rank_models(metrics, keys).filter(col("model_rank") == 1).drop("model_rank")


def leak_free_backtest(
    series: DataFrame,
    model: str,
    keys: Sequence[str] = (),
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Return one-step and multi-step predictions for each holdout month, using the same fitted model.

    ``one_step`` uses the month's actual lags and order count. ``multi_step`` is a recursive forecast from
    the end of the training period, so the difference shows how optimistic the holdout metrics are.
    """
    fitted = fit_models(
        cross_join_models(series, [model], keys), training_months(), settings
    )
    future = forecast_months(
        training_months(),
        settings.holdout,
        lambda month: predict_revenue(month, settings),
    )

    def combine_predictions(actual: Column, forecast: Column) -> Column:
        return struct(
            actual["year_month"].alias("year_month"),
            actual["revenue"].alias("revenue"),
            predict_revenue(actual, settings).alias("one_step"),
            forecast["revenue"].alias("multi_step"),
        )

    return fitted.select(
        *keys, inline(zip_with(holdout_months(), future, combine_predictions))
    )


def rolling_backtest(
    series: DataFrame,
    model: str,
    keys: Sequence[str] = (),
    min_train_rows: int = MIN_ROLLING_TRAIN_ROWS,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Run an expanding-window backtest, predicting each month that has at least ``min_train_rows`` prior months."""
    origins = series.select(
        *keys, "months", posexplode("months").alias("train_rows", "month")
    )
    prior_months = F.slice("months", 1, col("train_rows"))
    origins = origins.filter(col("train_rows") >= min_train_rows).withColumn(
        "months", prior_months
    )
    return fit_models(
        cross_join_models(origins, [model], keys), col("months"), settings
    ).select(
        *keys,
        "month.year_month",
        col("train_rows").cast("long"),
        "month.revenue",
        predict_revenue(col("month"), settings).alias("predicted"),
        array_mean("months", lambda month: month["revenue"]).alias("baseline"),
    )
