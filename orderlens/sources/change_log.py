"""A keyed table that a stream updates incrementally through a change log."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, max_by, struct

from orderlens.sources import files
from orderlens.sources.store import BATCH_ID, Store

_IS_PRESENT = "is_present"


@dataclass(frozen=True)
class ChangeLog:
    """A merge-on-read table: each micro-batch appends its changed rows, and reads return the latest row per key.

    Changes are compacted into a snapshot once they reach the snapshot's size, which limits write amplification.
    Compaction never runs before ``min_batches`` have accumulated and is forced at ``max_batches``.
    """

    store: Store
    name: str
    key: str
    min_batches: int = 16
    max_batches: int = 1024

    def append(
        self, df: DataFrame, batch_id: int, is_present: Column | bool = True
    ) -> None:
        """Append changed rows, deleting keys where ``is_present`` is false. Replaying a batch is idempotent."""
        self.store.append_batch(
            self._changes, df.withColumn(_IS_PRESENT, lit(is_present)), batch_id
        )
        if self._is_due():
            self.store.write(self._snapshot, self._latest())
            self.store.write(
                self._changes,
                self.store.read(self._changes).filter(lit(False)),
                BATCH_ID,
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        return self._latest().drop(_IS_PRESENT, BATCH_ID)

    @property
    def _changes(self) -> str:
        return f"{self.name}_changes"

    @property
    def _snapshot(self) -> str:
        return f"{self.name}_snapshot"

    def _latest(self) -> DataFrame:
        versions_df = self.store.read(self._changes)
        if self.store.has(self._snapshot):
            versions_df = versions_df.unionByName(self.store.read(self._snapshot))
        latest_df = versions_df.groupBy(self.key).agg(
            max_by(struct(*versions_df.columns), BATCH_ID).alias("row")
        )
        return latest_df.select("row.*").filter(_IS_PRESENT)

    def _is_due(self) -> bool:
        spark = self.store.spark
        changes_path, snapshot_path = map(
            self.store.table_path, (self._changes, self._snapshot)
        )
        batch_count = files.count_glob_matches(spark, f"{changes_path}/{BATCH_ID}=*")
        if batch_count < self.min_batches:
            return False
        return batch_count >= self.max_batches or files.total_bytes(
            spark, changes_path
        ) >= files.total_bytes(spark, snapshot_path)
