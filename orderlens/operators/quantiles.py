"""Exact, linearly interpolated quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task. Here rows are first
aggregated to value counts. If a group still has too many values, they are bucketed: cumulative
bucket weights identify the few buckets that contain a target rank, and every other bucket is
collapsed to one weighted value. This preserves the target ranks, so the result stays exact.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    lead,
    lit,
    log2,
    percentile,
    percentile_approx,
    posexplode,
    signum,
    spark_partition_id,
    split,
)

from orderlens.functions.numbers import nan_to_null, total
from orderlens.operators.frames import null_safe_join
from orderlens.sources.scratch import materialize

# Groups with more distinct values than this are reduced by bucketing before a single task processes them.
VALUES_PER_TASK = 200_000

# Buckets per power of two for each pass. A pass splits a target bucket into 65,536 buckets, and
# a bucket in the last pass spans only a few thousand doubles, so three passes always suffice.
_BUCKET_RESOLUTIONS = (2**8, 2**24, 2**40)

# A sketch has a relative rank error of at most 1 / SKETCH_ACCURACY and is queried at evenly spaced ranks.
SKETCH_ACCURACY = 40_000
_POINTS_PER_SKETCH = SKETCH_ACCURACY // 2

# Maximum number of map tasks whose sketches are merged by a single task.
SKETCHES_PER_TASK = 32


def value_counts(
    rows: DataFrame,
    column: Column | str,
    keys: Sequence[str] = (),
    weight: str | None = None,
    totals: Observation | None = None,
) -> DataFrame:
    """Materialize each distinct ``value`` per group of ``keys``, with its row count as ``weight``.

    Null and NaN are excluded. The ``weight`` argument names an optional column of frequency weights.
    If given, ``totals`` observes the result's row count as ``size`` during the write.
    """
    counts = rows.groupBy(*keys, nan_to_null(column).alias("value")).agg(
        (F.sum(weight) if weight else count("*")).alias("weight")
    )
    if totals is not None:
        counts = counts.observe(totals, count("value").alias("size"))
    return materialize(counts).filter(col("value").isNotNull())


def exact_quantiles(
    rows: DataFrame,
    column: Column | str,
    quantiles: Mapping[str, float],
    keys: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group with ``keys``, ``value_count`` and a column for each named quantile."""
    return quantiles_from_counts(
        value_counts(rows, column, keys, weight), quantiles, keys
    )


def quantiles_from_counts(
    counts: DataFrame,
    quantiles: Mapping[str, float],
    keys: Sequence[str] = (),
    size: int | None = None,
) -> DataFrame:
    """Compute :func:`exact_quantiles` from precomputed :func:`value_counts`. ``size`` is their row count, if known."""
    for resolution in _BUCKET_RESOLUTIONS:
        fits = (
            fits_in_tasks(counts, keys)
            if size is None
            else fits_in_tasks(counts, keys, size)
        )
        if fits:
            break
        bucketed_df = _assign_buckets(counts, resolution)
        buckets = _mark_target_buckets(
            _aggregate_bucket_weights(bucketed_df, keys), quantiles.values(), keys
        )
        counts = _collapse_non_target_buckets(bucketed_df, buckets, keys)
        size = None
    percentiles = percentile("value", list(quantiles.values()), col("weight"))
    return _unpack_quantiles(
        counts.groupBy(*keys).agg(
            total("weight").alias("value_count"), percentiles.alias("found")
        ),
        quantiles,
    )


def fits_in_tasks(
    counts: DataFrame, keys: Sequence[str], size: int | None = None
) -> bool:
    """Return whether each group's value counts fit in one task. Pass the row count as ``size`` to skip counting."""
    if (counts.count() if size is None else size) <= VALUES_PER_TASK:
        return True
    return (
        bool(keys)
        and counts.groupBy(*keys)
        .count()
        .filter(col("count") > VALUES_PER_TASK)
        .isEmpty()
    )


def cumulative_quantiles(
    counts: DataFrame, quantiles: Mapping[str, float], month_col: str
) -> DataFrame:
    """Compute exact quantiles for each month in ``counts``, over that month and all earlier ones.

    To avoid replicating the full history for every month, only bucket weights are carried forward,
    followed by the values of the few buckets that contain a target rank.
    """
    months = lit(sorted(counts.agg(collect_set(month_col)).first()[0])).cast(
        "array<string>"
    )

    def accumulate_weights(weights: DataFrame, partition_col: str) -> DataFrame:
        window = Window.partitionBy(partition_col).orderBy(month_col)
        start = array_position(months, col(month_col)).cast("int")
        span = coalesce(lead(start).over(window), F.size(months) + 1) - start
        cumulative_df = weights.withColumns(
            {"weight": F.sum("weight").over(window), "span": span}
        )
        return cumulative_df.withColumn(
            month_col, explode(F.slice(months, start, col("span")))
        ).drop("span")

    bucketed_df = _assign_buckets(counts, _BUCKET_RESOLUTIONS[0])
    buckets = _mark_target_buckets(
        accumulate_weights(_aggregate_bucket_weights(bucketed_df, [month_col]), "cell"),
        quantiles.values(),
        [month_col],
    )
    target_values = bucketed_df.join(
        buckets.filter("wanted").select("cell").distinct(), "cell", "left_semi"
    )
    return quantiles_from_counts(
        _collapse_non_target_buckets(
            accumulate_weights(target_values, "value"), buckets, [month_col]
        ),
        quantiles,
        [month_col],
    )


def approx_quantiles(
    rows: DataFrame,
    column: str,
    quantiles: Mapping[str, float],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Approximate :func:`exact_quantiles` in a single pass that shuffles only sketches.

    Sketches are merged in batches of a few map tasks. Each merged sketch is converted to weighted values,
    whose exact quantiles are the estimates. The relative rank error is less than 1 in 10,000.
    """
    value = nan_to_null(column)
    batch_id = floor(spark_partition_id() / SKETCHES_PER_TASK)
    # Query each point at the first rank of the range it represents, so that small groups are reproduced exactly.
    probabilities_csv = ",".join(
        str((i + 1e-6) / _POINTS_PER_SKETCH) for i in range(_POINTS_PER_SKETCH)
    )
    percentiles = percentile_approx(
        value, split(lit(probabilities_csv), ",").cast("array<double>"), SKETCH_ACCURACY
    )
    by_batch = rows.withColumn("lane", batch_id).groupBy(*keys, "lane")
    sketches = by_batch.agg(count(value).alias("size"), percentiles.alias("all"))
    points = sketches.select(*keys, "size", posexplode("all").alias("reading", "value"))
    start_rank, end_rank = (
        floor((col("reading") + offset) * col("size") / _POINTS_PER_SKETCH)
        for offset in (0, 1)
    )
    weighted_df = points.withColumn("ranks", end_rank - start_rank).filter(
        col("ranks") > 0
    )
    return exact_quantiles(weighted_df, "value", quantiles, keys, weight="ranks")


def _unpack_quantiles(df: DataFrame, names: Iterable[str]) -> DataFrame:
    return df.withColumns(
        {name: col("found")[index] for index, name in enumerate(names)}
    ).drop("found")


def _assign_buckets(counts: DataFrame, resolution: int) -> DataFrame:
    """Add ``cell``, a log-scale bucket ID that is monotonic in the value. Every positive double exceeds 2**-1100."""
    magnitude = floor((log2(F.abs("value")) + 1100) * resolution)
    return counts.withColumn(
        "cell", coalesce(signum("value").cast("long") * magnitude, lit(0))
    )


def _aggregate_bucket_weights(bucketed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return bucketed_df.groupBy(*keys, "cell").agg(
        F.min("value").alias("value"), F.sum("weight").alias("weight")
    )


def _mark_target_buckets(
    buckets: DataFrame, probabilities: Iterable[float], keys: Sequence[str]
) -> DataFrame:
    """Flag the buckets that contain either of the two ranks used to interpolate a quantile."""
    window = Window.partitionBy(*keys)
    ranked_df = buckets.withColumns(
        {
            "end": F.sum("weight").over(window.orderBy("cell")),
            "last_rank": F.sum("weight").over(window) - 1,
        }
    )
    start = col("end") - col("weight")
    end = col("end")
    positions = [col("last_rank") * probability for probability in probabilities]
    is_target = reduce(
        or_,
        ((start <= ceil(position)) & (floor(position) < end) for position in positions),
    )
    return materialize(ranked_df.select(*buckets.columns, is_target.alias("wanted")))


def _collapse_non_target_buckets(
    bucketed_df: DataFrame, buckets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep all values in the target buckets and collapse every other bucket to one weighted value."""
    columns = [*keys, "value", "weight"]
    join_keys = [*keys, "cell"]
    target_values = null_safe_join(
        bucketed_df, buckets.filter("wanted").select(join_keys), join_keys, "left_semi"
    )
    return materialize(
        target_values.select(columns).union(
            buckets.filter(~col("wanted")).select(columns)
        )
    )
