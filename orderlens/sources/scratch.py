"""Materialize, checkpoint and cache intermediate results in ways that tolerate executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.files import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_ACTIVE_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions may leave it unset."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark_context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="orderlens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark_context.setCheckpointDir(temp_dir)
    return spark_context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a directory under the checkpoint directory that lasts until the application exits."""
    return TemporaryFolder(spark, get_shared_folder(spark)).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables materialized within this context when it exits.

    Intended for jobs that write their results. DataFrames that read these tables must not be used after exit.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_ACTIVE_SCOPE.reset, _ACTIVE_SCOPE.set(cleanup_stack))
        yield


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and return a DataFrame that reads it.

    This truncates the lineage and gives Spark the table's actual size, so a later join broadcasts
    it only if it is small and shuffles it otherwise. The table lasts until the enclosing
    :func:`scratch_scope` exits or, if there is none, until the application exits.
    """
    folder = TemporaryFolder(rows.sparkSession, get_shared_folder(rows.sparkSession))
    if scope := _ACTIVE_SCOPE.get():
        scope.callback(folder.release)
    return _materialize_to_parquet(folder, rows, compression)


@contextmanager
def temporarily(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table on exit. Other tables materialized in the context are kept."""
    folder = TemporaryFolder(rows.sparkSession, get_shared_folder(rows.sparkSession))
    try:
        yield _materialize_to_parquet(folder, rows)
    finally:
        folder.release()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, preserving partitioning and row order."""
    spark_context = rows.sparkSession.sparkContext
    checkpoint_dir = get_shared_folder(rows.sparkSession)
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` and unpersist on exit. Lost partitions are recomputed from the lineage."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def _materialize_to_parquet(
    folder: TemporaryFolder, rows: DataFrame, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(f"{folder.path}/rows", compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder.path}/rows")
