"""Monthly revenue series and their lag features.

``keys`` lists the columns that identify a series; if empty, the data is a single series. Sales are
aggregated to one row per series and month before any window function runs, so a hot key does not
skew the window partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    median,
    row_number,
    size,
    sort_array,
    struct,
)

from orderlens.functions.numbers import money_sum
from orderlens.operators.facts import build_order_sales
from orderlens.operators.frames import drop_null_keys
from orderlens.settings import ForecastSettings
from orderlens.sources.tables import Tables

# Number of preceding months required to compute a month's lag features.
NUM_LAGS = 3

# Prevents floating-point error in the threshold from dropping a month whose revenue equals it.
_LIMIT_TOLERANCE = 1e-9


def monthly_totals(order_sales: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``revenue``, ``order_count`` and ``item_count`` for each series and month with sales.

    The input has one row per order and series, so the row count equals the distinct order count.
    """
    return order_sales.groupBy(*keys, "year_month").agg(
        money_sum("revenue").alias("revenue"),
        count("*").alias("order_count"),
        F.sum("item_count").alias("item_count"),
    )


def monthly_sales(tables: Tables, keys: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`monthly_totals` from the raw tables, excluding rows with a null key."""
    return monthly_totals(drop_null_keys(build_order_sales(tables, keys), keys), keys)


def mark_incomplete_month(
    monthly: DataFrame,
    keys: Sequence[str] = (),
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Add each series' ``median_revenue`` and flag its last month ``is_incomplete`` if far below that median."""
    series_window = Window.partitionBy(*keys)
    is_last = col("year_month") == F.max("year_month").over(series_window)
    is_low = (
        col("revenue")
        < settings.incomplete_ratio * col("median_revenue") - _LIMIT_TOLERANCE
    )
    with_median = monthly.withColumns(
        {"median_revenue": median("revenue").over(series_window), "is_last": is_last}
    )
    return with_median.withColumn("is_incomplete", col("is_last") & is_low).drop(
        "is_last"
    )


def lag_features(
    monthly: DataFrame,
    keys: Sequence[str] = (),
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Build the training table: each month with its time index ``t``, three revenue lags and their mean.

    An incomplete last month is dropped first. Lags are row-based, so months without sales are
    skipped rather than zero-filled. ``is_holdout`` flags the last rows of each series.
    """
    return _add_lag_features(monthly, keys, settings).drop("orders_lag1", "orders_lag2")


def collect_series(
    monthly: DataFrame,
    keys: Sequence[str] = (),
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Return one row of ``keys`` and ``months`` per series with at least one training month before its holdout.

    ``months`` is an array of the series' :func:`lag_features` in chronological order. Each element
    also includes two order count lags, so that a forecast can start from any month.
    """
    lagged = _add_lag_features(monthly, keys, settings)
    months = sort_array(collect_list(struct(*lagged.drop(*keys).columns)))
    return (
        lagged.groupBy(*keys)
        .agg(months.alias("months"))
        .filter(size("months") > settings.holdout)
    )


def series_readiness(
    monthly: DataFrame,
    keys: Sequence[str] = (),
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Report, per series, whether the last month is dropped and whether enough history remains to forecast."""
    summary = (
        mark_incomplete_month(monthly, keys, settings)
        .groupBy(*keys)
        .agg(
            count("*").alias("month_count"),
            F.min("year_month").alias("first_month"),
            F.max("year_month").alias("last_month"),
            max_by("revenue", "year_month").alias("last_revenue"),
            F.max("median_revenue").alias("median_revenue"),
            (count_if("is_incomplete") > 0).alias("last_dropped"),
        )
    )
    feature_rows = greatest(
        col("month_count") - col("last_dropped").cast("long") - NUM_LAGS, lit(0)
    )
    return summary.withColumns(
        {"feature_rows": feature_rows, "can_forecast": feature_rows > settings.holdout}
    )


def _add_lag_features(
    monthly: DataFrame, keys: Sequence[str], settings: ForecastSettings
) -> DataFrame:
    month_window = Window.partitionBy(*keys).orderBy("year_month")
    complete_months = mark_incomplete_month(monthly, keys, settings).filter(
        ~col("is_incomplete")
    )
    lags = {
        f"lag{offset}": lag("revenue", offset).over(month_window)
        for offset in range(1, NUM_LAGS + 1)
    }
    lagged = complete_months.select(
        *keys, "year_month", "revenue", "order_count"
    ).withColumns(
        {
            "t": (row_number().over(month_window) - 1).cast("long"),
            **lags,
            "rolling3": sum(lags.values()) / NUM_LAGS,
            "is_holdout": lead("year_month", settings.holdout)
            .over(month_window)
            .isNull(),
            **{
                f"orders_lag{offset}": lag("order_count", offset).over(month_window)
                for offset in range(1, NUM_LAGS)
            },
        }
    )
    return lagged.filter(col("t") >= NUM_LAGS)
