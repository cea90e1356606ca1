"""Storage for job output: Parquet tables, CSV exports and streaming checkpoints."""

import json
from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit
from pyspark.sql.types import StructType

from orderlens.sources import files
from orderlens.sources.csv_files import read_csv, write_csv
from orderlens.sources.scratch import create_scratch_folder

BATCH_ID = "batch_id"

# Used unless the session configures a codec. Snappy, Spark's default, cannot compress random hex IDs.
_DEFAULT_CODEC = "zstd"


class TableNotReadyError(RuntimeError):
    """Raised when a table has never been written or a merge into it was interrupted."""


class Store:
    """Named tables under one root directory. Each table supports a single writer at a time.

    Tables are double-buffered across two Parquet directories. A write goes to the inactive directory and
    then commits the schema and the next version number there; readers use the higher version. A failed
    write therefore leaves the previous version intact, and a table can be overwritten by a query that reads it.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the cluster's shared scratch directory, kept until the application ends."""
        return cls(spark, create_scratch_folder(spark))

    def table_path(self, name: str) -> str:
        """Return the table's active Parquet directory, or the one its first write will use."""
        return self._copy_path(name, self._layout(name).get("version", 0))

    def export_path(self, name: str) -> str:
        """Return the table's CSV export directory."""
        return f"{self._path('exports', name)}.csv"

    def checkpoint_path(self, name: str) -> str:
        """Return the checkpoint location of a streaming query."""
        return self._path("checkpoints", name)

    def has(self, name: str) -> bool:
        """Return whether the table exists and has no pending rewrite."""
        return bool(self._layout(name)) and not self._pending(name)

    def read(self, name: str) -> DataFrame:
        """Read a table using the schema it was written with."""
        metadata = self._layout(name)
        if not metadata or self._pending(name):
            raise TableNotReadyError(
                f"{self._path('tables', name)} is missing or incomplete; run the job that writes it."
            )
        df = self._read_copy(name, metadata, metadata["version"])
        return (
            df.filter(~col(metadata["partition_by"]).isin(metadata["emptied"]))
            if metadata["emptied"]
            else df
        )

    def row_count(self, name: str) -> int:
        """Return the row count from the table's metadata, falling back to counting the rows."""
        recorded_count = self._layout(name).get("row_count")
        return self.read(name).count() if recorded_count is None else recorded_count

    def write(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Overwrite a table, leaving it unchanged if the write fails. Large partitions are split across tasks."""
        self.finish_rewrite(name)
        version = self._layout(name).get("version", -1) + 1
        path = self._copy_path(name, version)
        metadata = _build_table_metadata(df, partition_by, version)
        if partition_by:
            # Partitions are later added and overwritten in place, so a recorded row count would go stale.
            self._save(path, df.hint("rebalance", partition_by), partition_by, "static")
        else:
            observation = Observation()
            self._save(
                path,
                df.observe(observation, count("*").alias("row_count")),
                None,
                "static",
            )
            metadata |= observation.get
        self._set_layout(name, metadata)

    def append_batch(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch as its own partition. Idempotent: a replayed batch overwrites that partition."""
        batch_df = df.withColumn(BATCH_ID, lit(batch_id).cast("long"))
        self._save(self.table_path(name), batch_df, BATCH_ID, "dynamic")
        if not self._layout(name):
            self._set_layout(name, _build_table_metadata(batch_df, BATCH_ID, 0))

    def rewrite(
        self,
        name: str,
        df: DataFrame,
        partition_by: str,
        changed_partitions: Collection[str],
    ) -> None:
        """Replace a table with ``df``, writing only ``changed_partitions``. All other partitions must be unchanged.

        The partitions are staged in the inactive directory and then committed; :meth:`finish_rewrite` retries an
        interrupted commit. Spark cannot overwrite a partition with zero rows, so emptied partitions are recorded
        in the metadata and filtered out on read. A table not yet partitioned by ``partition_by`` is written in full.
        """
        metadata = self._layout(name)
        if metadata.get("partition_by") != partition_by:
            self.write(name, df, partition_by)
            return
        changed_df = df.filter(col(partition_by).isin(list(changed_partitions))).hint(
            "rebalance", partition_by
        )
        staging_version = metadata["version"] + 1
        self._save(
            self._copy_path(name, staging_version), changed_df, partition_by, "static"
        )
        staged_partitions = (
            self._read_copy(name, metadata, staging_version)
            .agg(collect_set(partition_by))
            .first()[0]
        )
        self._set_pending(
            name,
            metadata
            | {
                "emptied": sorted(
                    {*metadata["emptied"], *changed_partitions} - set(staged_partitions)
                )
            },
        )
        self.finish_rewrite(name)

    def finish_rewrite(self, name: str) -> None:
        """Commit the table's staged partitions, if any are pending, and clear the staging directory."""
        if metadata := self._pending(name):
            version = metadata["version"]
            partition_by = metadata["partition_by"]
            staged_df = self._read_copy(name, metadata, version + 1)
            self._save(
                self._copy_path(name, version), staged_df, partition_by, "dynamic"
            )
            self._set_layout(name, metadata)
            self._set_pending(name, {})
            self._save(
                self._copy_path(name, version + 1),
                staged_df.filter(lit(False)),
                partition_by,
                "static",
            )

    def export(
        self, name: str, order_by: Collection[str] = (), gzip: bool = False
    ) -> None:
        """Export a table as plain or gzipped CSV for reporting tools, overwriting the previous export."""
        df = self.read(name)
        write_csv(
            df.orderBy(*order_by) if order_by else df, self.export_path(name), gzip
        )

    def read_export(self, name: str) -> DataFrame:
        """Read a table's CSV export using the table's schema."""
        return read_csv(self.spark, self.export_path(name), self.read(name).schema)

    def _save(
        self, path: str, df: DataFrame, partition_by: str | None, overwrite_mode: str
    ) -> None:
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        codec = (
            self.spark.conf.get("spark.sql.parquet.compression.codec", None)
            or _DEFAULT_CODEC
        )
        writer.parquet(path, partitionBy=partition_by, compression=codec)

    def _read_copy(self, name: str, metadata: dict, version: int) -> DataFrame:
        schema = StructType.fromJson(metadata["schema"])
        return (
            self.spark.read.schema(schema)
            .parquet(self._copy_path(name, version))
            .to(schema)
        )

    def _layout(self, name: str) -> dict:
        candidates = (
            self._read_note(f"{self._copy_path(name, version)}/_LAYOUT")
            for version in (0, 1)
        )
        return max(candidates, key=lambda metadata: metadata.get("version", -1))

    def _set_layout(self, name: str, metadata: dict) -> None:
        files.write_marker(
            self.spark,
            f"{self._copy_path(name, metadata['version'])}/_LAYOUT",
            json.dumps(metadata),
        )

    def _pending(self, name: str) -> dict:
        """Return the metadata to commit with the table's staged partitions, or an empty dict if none are pending."""
        return self._read_note(f"{self._path('tables', name)}/_PENDING")

    def _set_pending(self, name: str, metadata: dict) -> None:
        files.write_marker(
            self.spark, f"{self._path('tables', name)}/_PENDING", json.dumps(metadata)
        )

    def _read_note(self, path: str) -> dict:
        """Parse a JSON marker file. Return an empty dict if it is missing or was truncated by an interrupted write."""
        try:
            return json.loads(files.read_marker(self.spark, path))
        except json.JSONDecodeError:
            return {}

    def _copy_path(self, name: str, version: int) -> str:
        return (
            f"{self._path('tables', name)}/{'odd' if version % 2 else 'even'}.parquet"
        )

    def _path(self, subdir: str, name: str) -> str:
        if not name.isidentifier():
            raise ValueError(
                f"{name!r} is not a table name: use letters, digits and underscores."
            )
        return f"{self.root}/{subdir}/{name}"


def _build_table_metadata(
    df: DataFrame, partition_by: str | None, version: int
) -> dict:
    schema = df.schema.toNullable().jsonValue()
    return {
        "version": version,
        "schema": schema,
        "partition_by": partition_by,
        "emptied": [],
    }
