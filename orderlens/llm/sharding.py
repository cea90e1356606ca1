"""Deterministically shuffle rows into evenly sized shards using only built-in DataFrame functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from orderlens.llm.expressions import let, integer_divide
from orderlens.llm.feistel import Permutation
from orderlens.llm.rows import with_row_numbers, row_digest, with_struct_fields


def assign_shards(
    df: DataFrame, num_shards: int, seed: int = 0, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` columns.

    Rows are numbered from 0 by ``order_by``, with nulls first and ties broken by row digest. A row's position is
    ``Permutation(count, seed).position_of(row_number)``; its slot and shard are ``divmod(position, num_shards)``.
    Shard sizes therefore differ by at most one row, slots are contiguous, and any row's location can be recomputed.
    Duplicate rows each get their own position. With fewer rows than shards, the trailing shards are empty,
    and empty input returns an empty result. Null, empty and long texts get no special handling.
    Existing columns with these names are replaced.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    sort_keys = {f"key_{index}": col(name) for index, name in enumerate(order_by)} | {
        "digest": row_digest()
    }
    packed = df.select(
        *(key.alias(name) for name, key in sort_keys.items()), struct("*").alias("row")
    )
    numbered, count = with_row_numbers(packed, list(sort_keys))
    unpacked = numbered.select(
        col("row").withField("row_number", col("row_number")).alias("row")
    ).select("row.*")

    def to_shard_and_slot(position: Column) -> Column:
        return struct(
            (position % num_shards).cast("int").alias("shard"),
            integer_divide(position, num_shards).alias("slot"),
        )

    return with_struct_fields(
        unpacked,
        let(Permutation(count, seed).column(col("row_number")), to_shard_and_slot),
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the result of :func:`assign_shards` as a new Parquet table partitioned by ``shard``.

    A large shard is written by multiple tasks. Reading its files in name order returns the rows in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(folder, partitionBy="shard")
