"""Per-series model fitting, prediction and recursive forecasting.

Each series is one row of :func:`~orderlens.operators.series.collect_series`, so row size is bounded by
the number of months and work is parallelized across series. Only fitting runs in Python. Fitted models
are stored in a struct column, and prediction and recursive forecasting are native Spark expressions.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    floor,
    greatest,
    lit,
    struct,
    transform,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from orderlens.functions.times import month_after
from orderlens.models.regression import FITTED_SCHEMA, FITTERS
from orderlens.operators.series import NUM_LAGS
from orderlens.session import get_shuffle_parallelism
from orderlens.settings import LINEAR_REGRESSION, ForecastSettings

# A tree model takes about 100 kB, so limit the number of fitted models in each output Arrow batch.
_MODELS_PER_BATCH = 200


def cross_join_models(
    series: DataFrame, models: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per series and ``model``."""
    return repartition_for_fitting(
        series.withColumn("model", explode(lit(list(models)))), models, keys
    )


def repartition_for_fitting(
    series: DataFrame, models: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Repartition keyed series across all tasks for tree models, which are slow to fit despite their small input."""
    return (
        series.repartition(get_shuffle_parallelism(series.sparkSession))
        if keys and set(models) != {LINEAR_REGRESSION}
        else series
    )


def fit_models(
    series: DataFrame, months: Column, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Fit the model named in each row's ``model`` column on ``months`` and add it as ``fitted``."""
    columns = [*settings.features, "revenue"]
    fitted_type = StructType.fromDDL(FITTED_SCHEMA)
    arrow_type = to_arrow_type(fitted_type)

    def fit_model(model_name: pa.Scalar, flat_values: pa.ListScalar) -> dict:
        matrix = flat_values.values.to_numpy().reshape(-1, len(columns))
        return FITTERS[model_name.as_py()](
            matrix[:, :-1].copy(), matrix[:, -1], settings
        )

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _MODELS_PER_BATCH):
                chunk = batch.slice(start, _MODELS_PER_BATCH)
                fitted = pa.array(
                    list(map(fit_model, chunk["model"], chunk["numbers"])), arrow_type
                )
                yield chunk.drop_columns("numbers").append_column("fitted", fitted)

    training_matrix = transform(
        months, lambda month: array(*(month[name].cast("double") for name in columns))
    )
    schema = StructType([*series.schema, StructField("fitted", fitted_type)])
    return series.withColumn("numbers", flatten(training_matrix)).mapInArrow(
        fit_batches, schema
    )


def predict_revenue(
    month: Column, settings: ForecastSettings = ForecastSettings()
) -> Column:
    """Predict revenue from the features of ``month`` using the row's ``fitted`` model."""
    fitted = col("fitted")
    trees = fitted["trees"]
    features = array(*(month[name].cast("double") for name in settings.features))

    def next_node(node: Column, _: Column) -> Column:
        goes_right = features[trees["feature"][node]] > trees["threshold"][node]
        return trees["left"][node] + goes_right.cast("int")

    def leaf_value(root: Column) -> Column:
        return trees["value"][
            aggregate(array_repeat(root, trees["depth"]), root, next_node)
        ]

    linear_terms = zip_with(
        fitted["weights"], features, lambda weight, feature: weight * feature
    )
    terms = coalesce(linear_terms, transform(trees["roots"], leaf_value))
    return fitted["intercept"] + aggregate(
        terms, lit(0.0), lambda acc, term: acc + term
    )


def month_ahead(last: Column) -> Column:
    """Build the features for the month after ``last``, leaving revenue null.

    The lags are the last three revenues, and the order count is the mean of the last three
    counts, rounded down.
    """
    return struct(
        month_after(last["year_month"]).alias("year_month"),
        lit(None).cast("double").alias("revenue"),
        floor(
            (last["order_count"] + last["orders_lag1"] + last["orders_lag2"]) / NUM_LAGS
        ).alias("order_count"),
        (last["t"] + 1).alias("t"),
        last["revenue"].alias("lag1"),
        last["lag1"].alias("lag2"),
        last["lag2"].alias("lag3"),
        ((last["revenue"] + last["lag1"] + last["lag2"]) / NUM_LAGS).alias("rolling3"),
        lit(False).alias("is_holdout"),
        last["order_count"].alias("orders_lag1"),
        last["orders_lag1"].alias("orders_lag2"),
    )


def with_predicted_revenue(month: Column, prediction: Column) -> Column:
    """Set the month's revenue to ``prediction``, clipping negative values to 0."""
    return month.withField("revenue", greatest(prediction, lit(0.0)))


def forecast_months(
    history: Column, horizon: int, predict: Callable[[Column], Column]
) -> Column:
    """Recursively forecast ``horizon`` months after ``history``, using each prediction in the next month's features."""

    def append_forecast(months: Column, _: Column) -> Column:
        next_month = transform(F.slice(months, -1, 1), month_ahead)
        return concat(
            months,
            transform(
                next_month, lambda month: with_predicted_revenue(month, predict(month))
            ),
        )

    return F.slice(
        aggregate(
            array_repeat(lit(0), horizon), F.slice(history, -1, 1), append_forecast
        ),
        2,
        horizon,
    )
