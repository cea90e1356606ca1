"""Upsert and delete the rows of a stored table by key."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from orderlens.sources.key_sieve import KeyBitmapFilter
from orderlens.sources.scratch import scratch_scope
from orderlens.sources.store import Store


def get_partition_values(column: str, *dfs: DataFrame) -> list[str]:
    """Return the distinct values of a partition column, such as the month, across all ``dfs``."""
    values_df = reduce(DataFrame.union, (df.select(column) for df in dfs))
    return values_df.agg(collect_set(column)).first()[0]


@scratch_scope()
def replace_keys(
    store: Store, name: str, keys: DataFrame, rows: DataFrame, partition_by: str
) -> None:
    """Delete the rows that match ``keys`` from a table and insert ``rows``.

    Creates the table if it does not exist. Only partitions with deleted or inserted rows are
    rewritten. The operation is idempotent and safe to retry after an interruption.
    """
    store.finish_rewrite(name)
    if not store.has(name):
        store.write(name, rows, partition_by)
        return
    existing_df = store.read(name)
    key_filter = KeyBitmapFilter(keys)
    merged_df = (
        key_filter.without_keys(existing_df)
        .unionByName(rows)
        .select(existing_df.columns)
    )
    affected_partitions = get_partition_values(
        partition_by, key_filter.with_keys(existing_df), rows
    )
    store.rewrite(name, merged_df, partition_by, affected_partitions)
