"""Access to the raw tables by name."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources import files
from orderlens.sources.schemas import SCHEMAS
from orderlens.sources.store import Store


class Tables:
    """Named tables, each loaded lazily on first access: ``tables["order_items"]``."""

    def __init__(self, loader: Callable[[str], DataFrame]) -> None:
        self._open = loader
        self._read = cache(loader)

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name)

    def reopened(self) -> "Tables":
        """Return a refreshed view of the tables. A table that is already loaded keeps its original file listing."""
        return Tables(self._open)

    def replacing(self, **replacements: DataFrame) -> "Tables":
        """Return a view in which the given DataFrames override the tables of the same name."""
        return Tables(
            lambda name: replacements[name] if name in replacements else self[name]
        )


def read_tables(
    spark: SparkSession, folder: str, infer_schemas: bool = False
) -> Tables:
    """Read tables from ``<name>.parquet`` files or directories in ``folder``, falling back to a store rooted there.

    The declared schemas are applied by default. With ``infer_schemas``, the schema comes from
    the files, so extra columns are preserved and missing columns are not added.
    """

    def read_table(name: str) -> DataFrame:
        if not files.exists(spark, f"{folder}/{name}.parquet") and Store(
            spark, folder
        ).has(name):
            stored_df = Store(spark, folder).read(name)
            return stored_df if infer_schemas else stored_df.to(SCHEMAS[name])
        reader = spark.read if infer_schemas else spark.read.schema(SCHEMAS[name])
        return reader.parquet(f"{folder}/{name}.parquet")

    return Tables(read_table)
