"""Shared helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as job metadata, through Arrow so that no Python worker is needed."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def summary_to_literals(summary: Row, names: Iterable[str]) -> dict[str, Column]:
    """Convert the named values of a summary row to literal double columns, avoiding a join."""
    return {name: lit(summary[name]).cast("double") for name in names}


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row summaries into one row with all of their columns."""
    unioned_df = union_by_name(summaries)
    return unioned_df.agg(*(F.max(name).alias(name) for name in unioned_df.columns))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, so that null keys match each other."""
    right_keys = {key: f"right_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with any null key. Unlike ``dropna``, these filters are pushed down through joins to the scans."""
    return reduce(lambda acc, key: acc.where(col(key).isNotNull()), keys, df)
