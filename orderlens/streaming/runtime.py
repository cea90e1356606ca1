"""Helpers for reading tables as streams and starting checkpointed streaming queries."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from orderlens.session import default_settings
from orderlens.sources.schemas import SCHEMAS
from orderlens.sources.scratch import scratch_scope
from orderlens.sources.store import BATCH_ID, Store

BYTES_PER_BATCH = 64 * 2**30

# The state holds one row per order, which is too large for the executor heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Duplicates of a key are salted across this many buckets before the final deduplication, to limit skew.
_NUM_KEY_BUCKETS = 64


def read_stream(
    spark: SparkSession, folder: str, table: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream existing and new Parquet files from ``folder/<table>.parquet`` using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # A glob pattern lets the path match either a single file or a directory.
    return reader.parquet(f"{folder}/{table}.parque[t]")


def with_trigger_stream(stream_df: DataFrame, trigger_df: DataFrame) -> DataFrame:
    """Return the rows of ``stream_df``, also triggering a micro-batch when only ``trigger_df`` has new files."""
    return stream_df.unionByName(
        trigger_df.filter(lit(False)).select(), allowMissingColumns=True
    )


def deduplicate_stream(stream_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, regardless of how late or how numerous its duplicates are."""
    salted_df = stream_df.withColumn("lane", spark_partition_id() % _NUM_KEY_BUCKETS)
    return (
        salted_df.dropDuplicates([*key_columns, "lane"])
        .drop("lane")
        .dropDuplicates(list(key_columns))
    )


def read_previous_batches(
    store: Store, name: str, batch_id: int, like: DataFrame
) -> DataFrame:
    """Read the rows appended before ``batch_id``. If the table is missing, return no rows with ``like``'s schema."""
    if not store.has(name):
        return like.filter(lit(False))
    return store.read(name).filter(col(BATCH_ID) < batch_id).drop(BATCH_ID)


def start(
    store: Store,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a checkpointed query that calls ``process_batch`` with each micro-batch and its batch ID.

    With a ``trigger_interval`` such as ``"5 minutes"``, the query runs until stopped. Otherwise it processes
    the data that arrived since its last run and terminates. Scratch tables are scoped to one micro-batch.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(scratch_scope()(process_batch))
        .trigger(**trigger)
    )
    # A query captures its configuration at startup, so the session's settings can be restored afterwards.
    with default_settings(stream_df.sparkSession, _ROCKSDB_STATE_CONFIG):
        return writer.option("checkpointLocation", store.checkpoint_path(name)).start()
