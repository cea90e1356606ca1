"""Pooled forecasting: one MLlib model across all series, for series too short to be modeled individually.

The training set grows with the number of series, so training is distributed. MLlib chooses split
thresholds from a sample of each partition, which would make the model depend on partitioning. To avoid
this, features are pre-binned by exact quantiles, with bins large enough to appear in any sample.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    explode,
    from_json,
    lit,
    posexplode,
    size,
    transform,
    when,
    zip_with,
)

from orderlens.functions.numbers import array_mean
from orderlens.operators.backtests import baseline, training_months
from orderlens.operators.fitting import month_ahead, with_predicted_revenue
from orderlens.operators.frames import union_by_name
from orderlens.operators.quantiles import quantiles_from_counts, value_counts
from orderlens.session import run_concurrently, get_shuffle_parallelism
from orderlens.settings import ForecastSettings
from orderlens.sources.scratch import checkpoint, materialize

# Boosting runs one job per tree level, so tasks must be large enough to amortize their startup overhead.
_MIN_ROWS_PER_TASK = 25_000

# Maximum number of forecast steps in one query plan before its lineage is truncated.
_MAX_STEPS_PER_PLAN = 3

# MLlib samples 10,000 rows to find split candidates, so about 50 are expected from the smallest bin.
_NUM_BINS = 32
_MIN_BIN_SHARE = 0.005

# With tiny leaves, several features can tie for the best split, and floating-point error would break the tie.
_MIN_ROWS_PER_LEAF = 20


@dataclass(frozen=True)
class _FittedModel:
    """A fitted model and, if it was trained on binned features, each feature's upper bin edges."""

    model: Transformer
    edges: list[list[float]] | None


def build_gbt_regressor(
    settings: ForecastSettings = ForecastSettings(),
) -> GBTRegressor:
    """Build a GBT regressor. MLlib fits twice the residual, so the step size is half the learning rate."""
    return GBTRegressor(
        maxIter=settings.trees,
        maxDepth=settings.boosting_depth,
        stepSize=settings.learning_rate / 2,
        maxBins=_NUM_BINS,
        minInstancesPerNode=_MIN_ROWS_PER_LEAF,
        seed=settings.seed,
    )


def pooled_forecast(
    series: DataFrame,
    keys: Sequence[str],
    settings: ForecastSettings = ForecastSettings(),
    regressor: Estimator | None = None,
) -> DataFrame:
    """Backtest one model on the holdout months of all series, then refit it on all months and forecast.

    Rows of ``type`` ``holdout`` include the actual ``revenue``; it is null for ``forecast`` rows. Revenue
    and order counts are scaled by each series' mean absolute training value, so that series of different
    sizes are comparable. ``regressor`` may be any MLlib regressor and receives unbinned features; the
    default is gradient-boosted trees on binned features.
    """
    scale_cols = {
        f"{name}_level": _training_level(name) for name in ("revenue", "order_count")
    }
    series = materialize(series.withColumns({"baseline": baseline(), **scale_cols}))
    monthly_df = series.withColumn("month", explode("months")).drop("months")
    holdout_df = monthly_df.filter("month.is_holdout").select(
        "*", "month.revenue", lit("holdout").alias("type")
    )
    output_cols = [
        *keys,
        "month.year_month",
        "type",
        "revenue",
        "baseline",
        col("month.revenue").alias("predicted"),
    ]
    month_count = monthly_df.count()
    if month_count == 0:
        return holdout_df.select(output_cols)

    num_partitions = min(
        get_shuffle_parallelism(series.sparkSession),
        math.ceil(month_count / _MIN_ROWS_PER_TASK),
    )
    sorted_df = monthly_df.repartition(num_partitions, *keys).sortWithinPartitions(
        *keys, "month.t"
    )
    label = (col("month.revenue") / col("revenue_level")).alias("label")
    examples = checkpoint(
        sorted_df.select(
            _scale_features(settings).alias("values"), label, "month.is_holdout"
        )
    )
    backtest_model, final_model = run_concurrently(
        series.sparkSession,
        partial(_fit, examples.filter(~col("is_holdout")), settings, regressor),
        partial(_fit, examples, settings, regressor),
    )
    forecast_df = _forecast(series, final_model, settings).withColumn(
        "type", lit("forecast")
    )
    return union_by_name(
        [_predict(holdout_df, backtest_model, settings), forecast_df]
    ).select(output_cols)


def _training_level(name: str) -> Column:
    mean_abs = array_mean(training_months(), lambda month: F.abs(month[name]))
    return when(mean_abs > 0, mean_abs).otherwise(1.0)


def _scale_features(settings: ForecastSettings) -> Column:
    divisors = {"t": lit(1.0), "order_count": col("order_count_level")}
    return array(
        *(
            col("month")[name] / divisors.get(name, col("revenue_level"))
            for name in settings.features
        )
    )


def _to_feature_vector(values: Column, edges: list[list[float]] | None) -> Column:
    if edges is not None:
        edges_col = from_json(lit(json.dumps(edges)), "array<array<double>>")
        values = zip_with(
            values,
            edges_col,
            lambda value, bin_edges: size(
                F.filter(bin_edges, lambda edge: edge < value)
            ),
        )
    return array_to_vector(values).alias("features")


def _fit(
    examples: DataFrame, settings: ForecastSettings, regressor: Estimator | None
) -> _FittedModel:
    edges = None if regressor else _bin_edges(examples, len(settings.features))
    train_df = examples.select(_to_feature_vector(col("values"), edges), "label")
    return _FittedModel(
        (regressor or build_gbt_regressor(settings)).copy().fit(train_df), edges
    )


def _bin_edges(examples: DataFrame, feature_count: int) -> list[list[float]]:
    """Compute each feature's bin edges from exact quantiles, skipping edges that would create undersized bins."""
    counts = value_counts(
        examples.select(posexplode("values").alias("feature", "x")), "x", ["feature"]
    )
    probabilities = {f"edge_{step}": step / _NUM_BINS for step in range(1, _NUM_BINS)}
    quantiles = quantiles_from_counts(counts, probabilities, ["feature"])
    candidates = quantiles.select(
        "feature",
        "value_count",
        explode(array_distinct(array(*probabilities))).alias("edge"),
    )
    counts_up_to_edge = counts.join(materialize(candidates), "feature").filter(
        col("value") <= col("edge")
    )
    cdf_df = counts_up_to_edge.groupBy("feature", "edge").agg(
        F.sum("weight") / F.max("value_count")
    )
    edges = [[] for _ in range(feature_count)]
    last_edge_cdf = [0.0] * feature_count
    for feature, edge, cdf in sorted(cdf_df.collect()):
        if min(cdf - last_edge_cdf[feature], 1 - cdf) >= _MIN_BIN_SHARE:
            edges[feature].append(edge)
            last_edge_cdf[feature] = cdf
    return edges


def _predict(
    rows: DataFrame, fitted: _FittedModel, settings: ForecastSettings
) -> DataFrame:
    """Replace the revenue in each row's ``month`` struct with the model's prediction."""
    month = with_predicted_revenue(
        col("month"), col("prediction") * col("revenue_level")
    )
    predictions = fitted.model.transform(
        rows.select("*", _to_feature_vector(_scale_features(settings), fitted.edges))
    )
    return predictions.withColumn("month", month).select(rows.columns)


def _forecast(
    series: DataFrame, fitted: _FittedModel, settings: ForecastSettings
) -> DataFrame:
    """Forecast recursively, returning one row per series and future ``month``."""
    state_df = series.withColumn("months", F.slice("months", -1, 1))
    for step in range(settings.horizon):
        if step and step % _MAX_STEPS_PER_PLAN == 0:
            state_df = materialize(state_df)
        next_month_df = state_df.withColumn(
            "month", explode(transform(F.slice("months", -1, 1), month_ahead))
        )
        state_df = _predict(next_month_df, fitted, settings).withColumn(
            "months", concat("months", array("month"))
        )
    return state_df.withColumn(
        "month", explode(F.slice("months", 2, settings.horizon))
    ).drop("months")
