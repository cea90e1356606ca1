"""Spark session setup and tuning, plus a helper for running independent actions concurrently."""

import warnings
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Above this many shuffle partitions Spark averages block sizes, which hides skewed keys, unless it
# is configured to record accurate sizes for blocks that exceed the median by a given factor.
_MAX_PARTITIONS_WITH_ACCURATE_SIZES = 2000
_ACCURATE_BLOCK_SKEW_FACTOR_KEY = "spark.shuffle.accurateBlockSkewedFactor"

# These settings only affect performance and cleanup, never results.
_STARTUP_CONFIG = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    _ACCURATE_BLOCK_SKEW_FACTOR_KEY: "5",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}
_DEFAULT_RUNTIME_CONFIG = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Rows with the same key compress well, so a skewed partition can have many rows but few bytes.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Reuse the active session or create one with ``options``, then apply defaults for unset join settings."""
    spark = SparkSession.getActiveSession()
    if spark is None:
        builder = SparkSession.builder.appName("orderlens").config(
            map={**_STARTUP_CONFIG, **(options or {})}
        )
        spark = (builder.master(master) if master else builder).getOrCreate()
    apply_config_defaults(spark, _DEFAULT_RUNTIME_CONFIG)
    return spark


def apply_config_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply the settings that are not already set on the session, and unset them on exit."""
    applied_keys = apply_config_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def check_skew_join_config(spark: SparkSession) -> None:
    """Warn if an externally created session would send all rows of a skewed join key to one task."""
    get_conf = spark.conf.get
    missing_settings = [
        f"{key}=true"
        for key in ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
        if get_conf(key).lower() != "true"
    ]
    if (
        get_shuffle_parallelism(spark) > _MAX_PARTITIONS_WITH_ACCURATE_SIZES
        and float(get_conf(_ACCURATE_BLOCK_SKEW_FACTOR_KEY, "-1")) <= 0
    ):
        missing_settings.append(
            f"{_ACCURATE_BLOCK_SKEW_FACTOR_KEY}={_STARTUP_CONFIG[_ACCURATE_BLOCK_SKEW_FACTOR_KEY]}"
        )
    if missing_settings:
        warnings.warn(
            f"Hot join keys will not be split. Start Spark with {' and '.join(missing_settings)}.",
            stacklevel=2,
        )


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions before raising the first failure, so no write keeps running in the background.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
