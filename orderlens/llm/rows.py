"""Hash, number, sample and select corpus rows without moving them to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    substring,
    to_json,
    unhex,
    xxhash64,
)

from orderlens.llm.expressions import constant_array, null_to_empty
from orderlens.sources.scratch import materialize

# monotonically_increasing_id() stores the row index in this many low bits and the partition ID in the bits above.
_INDEX_BITS = 33


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns of the same names."""
    temp_name = "result" + "_" * max(map(len, df.columns))
    struct_df = df.withColumn(temp_name, struct_col)
    return struct_df.withColumns(
        {
            name: col(temp_name)[name]
            for name in struct_df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def row_digest() -> Column:
    """Return a SHA-256 digest of the whole row, so rows can be compared without shuffling their text."""
    return unhex(sha2(to_json(struct("*"), {"timeZone": "UTC"}), 256))


def select_rows_by_digest(df: DataFrame, digests: DataFrame) -> DataFrame:
    """Return one row of ``df`` per row of ``digests``, matching ``digest`` against :func:`row_digest`.

    Identical rows are deduplicated before the shuffle, so duplicates cannot cause skew.
    """
    deduplicated = df.select(
        row_digest().alias("digest"), struct("*").alias("row")
    ).dropDuplicates(["digest"])
    return deduplicated.join(digests.select("digest"), "digest").select("row.*")


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort rows within and across partitions. Skewed sort keys are split by source partition ID."""
    partitioned = df.withColumn("origin", spark_partition_id()).repartitionByRange(
        *order_by, "origin"
    )
    return partitioned.drop("origin").sortWithinPartitions(*order_by)


def compute_partition_offsets(
    materialized_df: DataFrame, partition_id: Column, amount: Column
) -> tuple[Column, int]:
    """Return a column with the sum of ``amount`` over all preceding partitions, and the grand total.

    Only one value per partition is collected to the driver.
    """
    totals = dict(materialized_df.groupBy(partition_id).agg(F.sum(amount)).collect())
    offsets = list(
        accumulate(
            (totals.get(index, 0) for index in range(max(totals, default=0) + 1)),
            initial=0,
        )
    )
    return constant_array(offsets, "long")[partition_id.cast("int")], offsets[-1]


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Return the rows with a consecutive, zero-based ``row_number`` in the given order, and the row count.

    The sorted rows are materialized before they are counted, so task retries cannot change the numbering.
    """
    sorted_df = materialize(
        range_partition_and_sort(df, order_by).withColumn(
            "row_number", monotonically_increasing_id()
        )
    )
    offset, count = compute_partition_offsets(
        sorted_df, shiftright("row_number", _INDEX_BITS), lit(1)
    )
    return (
        sorted_df.withColumn(
            "row_number", offset + col("row_number") % (1 << _INDEX_BITS)
        ),
        count,
    )


def bounded_sample(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows with the lowest ``draw``, a row hash scaled to [0, 1)."""
    draw = shiftrightunsigned(xxhash64(lit(seed), *df.columns), 11) / float(1 << 53)
    # Pre-filter so the final merge stays close to the sample size, regardless of the number of tasks.
    candidates = df.withColumn("draw", draw).filter(
        col("draw") < (2 * max_rows + 100) / max(df.count(), 1)
    )
    return candidates.distinct().orderBy("draw", *df.columns).limit(max_rows)


def limit_to_char_budget(
    sample: DataFrame, length: Column, max_chars: int
) -> DataFrame:
    """Materialize a :func:`bounded_sample` and keep the whole rows that fit in ``max_chars``, lowest ``draw`` first."""
    materialized_df = materialize(sample.filter(length <= max_chars))
    running_totals = materialized_df.select(
        "draw", F.sum(length).over(Window.orderBy("draw")).alias("chars")
    )
    max_draw = (
        running_totals.filter(col("chars") <= max_chars).agg(F.max("draw")).first()[0]
    )
    return materialized_df.filter(col("draw") <= lit(max_draw))


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_chars: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` labels and join their ``text`` on ``doc_id``, up to ``max_chars`` in total.

    Labels without a matching document are skipped. If an ID has several texts, the lexicographic maximum is used.
    Sort by ``draw`` for a deterministic row order.
    """
    sampled = bounded_sample(
        labels.join(documents.select("doc_id").distinct(), "doc_id", "left_semi"),
        max_rows,
        seed,
    )
    joined = documents.select("doc_id", null_to_empty("text").alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    return limit_to_char_budget(
        joined.groupBy(sampled.columns).agg(F.max("text").alias("text")),
        F.length("text"),
        max_chars,
    )


def sample_passages(
    documents: DataFrame, max_passages: int, max_chars: int, seed: int
) -> DataFrame:
    """Sample training text: one ``passage`` of up to ``max_chars`` from each of up to ``max_passages`` texts."""
    sampled = bounded_sample(
        documents.select(null_to_empty("text").alias("text")), max_passages, seed
    )
    start = pmod(
        xxhash64("draw"), greatest(F.length("text") - max_chars + 1, lit(1))
    ).cast("int")
    return sampled.select(
        "draw", substring("text", start + 1, max_chars).alias("passage")
    )
