"""Outlier detection with interquartile range (IQR) fences, over a whole table or per group."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, percentile, when

from orderlens.functions.numbers import nan_to_null
from orderlens.operators.frames import (
    summary_to_literals,
    union_by_name,
    drop_null_keys,
)
from orderlens.operators.quantiles import (
    exact_quantiles,
    fits_in_tasks,
    quantiles_from_counts,
    value_counts,
)
from orderlens.settings import FENCE_MULTIPLIER
from orderlens.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "q3": 0.75}

# Values within this tolerance of a fence count as inliers, so floating-point error cannot flip an outlier flag.
FENCE_TOLERANCE = 0.000001


@dataclass(frozen=True, eq=False)
class Fences:
    """Lower and upper outlier fences, with predicates that are false for null or NaN values."""

    lower: Column
    upper: Column

    @classmethod
    def around(
        cls, q1: Column, q3: Column, multiplier: Column | float = FENCE_MULTIPLIER
    ) -> "Fences":
        """Create fences at ``multiplier`` times the IQR below ``q1`` and above ``q3``."""
        margin = (q3 - q1) * multiplier
        return cls(q1 - margin, q3 + margin)

    @classmethod
    def in_row(cls) -> "Fences":
        """Create fences from the ``lower_fence`` and ``upper_fence`` columns."""
        return cls(col("lower_fence"), col("upper_fence"))

    def columns(self) -> list[Column]:
        """Return the fences aliased as ``lower_fence`` and ``upper_fence``."""
        return [self.lower.alias("lower_fence"), self.upper.alias("upper_fence")]

    def below(self, value: Column | str) -> Column:
        """Return whether the value is strictly below the lower fence."""
        return coalesce(nan_to_null(value) < self.lower - FENCE_TOLERANCE, lit(False))

    def above(self, value: Column | str) -> Column:
        """Return whether the value is strictly above the upper fence."""
        return coalesce(nan_to_null(value) > self.upper + FENCE_TOLERANCE, lit(False))

    def outside(self, value: Column | str) -> Column:
        """Return whether the value is outside the fences."""
        return self.below(value) | self.above(value)


def with_fences(
    quartiles: DataFrame, multiplier: float = FENCE_MULTIPLIER
) -> DataFrame:
    """Add ``lower_fence`` and ``upper_fence``, computed from the ``q1`` and ``q3`` columns."""
    return quartiles.select(
        "*", *Fences.around(col("q1"), col("q3"), multiplier).columns()
    )


def fit_fences(
    df: DataFrame,
    column: str = "price",
    multiplier: float = FENCE_MULTIPLIER,
    weight: str | None = None,
) -> Fences:
    """Compute table-wide fences as literals, so filters on them can be pushed down below joins."""
    quartiles = summary_to_literals(
        exact_quantiles(df, column, QUARTILES, weight=weight).first(), QUARTILES
    )
    return Fences.around(quartiles["q1"], quartiles["q3"], multiplier)


def find_outliers(df: DataFrame, column: str, fences: Fences) -> DataFrame:
    """Return the rows outside the fences, with ``side`` set to ``low`` or ``high``."""
    side = when(fences.below(column), "low").otherwise("high")
    return df.where(fences.outside(column)).withColumn("side", side)


def find_group_outliers(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    multiplier: float = FENCE_MULTIPLIER,
) -> DataFrame:
    """Return the rows outside their group's fences, with the fence columns. Rows with null keys are dropped.

    The input is materialized because it is read twice, so pass only the columns you need.
    """
    df = materialize(drop_null_keys(df, [*keys, column]))
    fences = with_fences(exact_quantiles(df, column, QUARTILES, keys), multiplier)
    fences = materialize(fences.select(*keys, "lower_fence", "upper_fence"))
    outliers = df.join(fences, list(keys)).where(Fences.in_row().outside(column))
    return outliers.select(*df.columns, "lower_fence", "upper_fence")


def find_outlier_months(
    monthly: DataFrame,
    keys: Sequence[str],
    min_months: int = 7,
    multiplier: float = FENCE_MULTIPLIER,
) -> DataFrame:
    """Return the months with outlier revenue in each series that has at least ``min_months`` months.

    A series has only one row per month, so its partition is small enough for a window function.
    """
    series_window = Window.partitionBy(*keys)
    quartiles = {
        name: percentile("revenue", p).over(series_window)
        for name, p in QUARTILES.items()
    }
    monthly_stats = with_fences(
        monthly.withColumns(
            {**quartiles, "month_count": F.count("*").over(series_window)}
        ),
        multiplier,
    )
    outliers = monthly_stats.where(
        (col("month_count") >= min_months) & Fences.in_row().outside("revenue")
    )
    return outliers.select(*keys, "year_month", "revenue", "lower_fence", "upper_fence")


def fit_fences_iteratively(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    multiplier: float = FENCE_MULTIPLIER,
) -> DataFrame:
    """Repeatedly remove outliers and refit each group's fences until no outliers remain.

    ``rounds`` is the number of iterations that removed values. The input is scanned once to build value counts.
    While any group has too many distinct values for one task, each iteration runs as a Spark job over
    the unconverged groups. The remaining iterations then run in pandas, with each group in a single task.
    """
    keys = list(keys)
    counts = value_counts(drop_null_keys(df, keys), column, keys)
    remaining, converged = counts, []
    while not fits_in_tasks(remaining, keys):
        quantiles = quantiles_from_counts(
            remaining, {"lowest": 0.0, **QUARTILES, "highest": 1.0}, keys
        )
        fences = materialize(with_fences(quantiles, multiplier))
        has_outliers = Fences.in_row().below("lowest") | Fences.in_row().above(
            "highest"
        )
        converged.append(
            fences.where(~has_outliers).withColumn("rounds", lit(len(converged)))
        )
        inliers = remaining.join(fences.where(has_outliers), keys).where(
            ~Fences.in_row().outside("value")
        )
        remaining = materialize(inliers.select(counts.columns))
    converged.append(
        _refit_fences_in_pandas(remaining, keys, multiplier, refits_done=len(converged))
    )

    group_sizes = counts.groupBy(keys).agg(F.sum("weight").alias("all_items"))
    inlier_count = col("value_count")
    outlier_count = col("all_items") - col("value_count")
    return (
        union_by_name(converged)
        .join(group_sizes, keys)
        .select(
            *keys,
            "rounds",
            inlier_count.alias("kept_items"),
            outlier_count.alias("removed_items"),
            "lower_fence",
            "upper_fence",
        )
    )


def _refit_fences_in_pandas(
    counts: DataFrame, keys: list[str], multiplier: float, refits_done: int
) -> DataFrame:
    def refit_group(group: pd.DataFrame) -> pd.DataFrame:
        remaining = group.sort_values("value")
        for iteration in count(refits_done):
            values = remaining["value"].to_numpy()
            cum_weights = remaining["weight"].to_numpy().cumsum()
            positions = np.multiply(list(QUARTILES.values()), cum_weights[-1] - 1)
            floor_values, ceil_values = values[
                cum_weights.searchsorted(
                    [np.floor(positions), np.ceil(positions)], "right"
                )
            ]
            q1, q3 = floor_values + (ceil_values - floor_values) * (positions % 1)
            lower = q1 - multiplier * (q3 - q1)
            upper = q3 + multiplier * (q3 - q1)
            is_inlier = remaining["value"].between(
                lower - FENCE_TOLERANCE, upper + FENCE_TOLERANCE
            )
            if is_inlier.all() or not is_inlier.any():
                return group[keys][:1].assign(
                    rounds=iteration,
                    value_count=cum_weights[-1],
                    lower_fence=lower,
                    upper_fence=upper,
                )
            remaining = remaining[is_inlier]

    result_ddl = "rounds int, value_count long, lower_fence double, upper_fence double"
    return counts.groupBy(keys).applyInPandas(
        refit_group, f"{counts.select(keys).schema.toDDL()}, {result_ddl}"
    )
