"""Spark session settings tuned for wide vector rows and skewed keys.

The jobs are correct in any session; these settings only improve speed and memory use. The SQL
defaults never override a value set by the cluster or the caller.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# A vector is 12 KiB, so Spark's default batch sizes would use 50 MB or more per task.
_SMALL_BATCH_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

_SQL_DEFAULTS = {
    **_SMALL_BATCH_SETTINGS,
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Tables have few partitions, so write them concurrently instead of sorting wide rows first.
    _MAX_WRITERS_KEY: "8",
    # Kill a Python worker that has been idle for 30 minutes, so its task retries instead of hanging.
    "spark.sql.execution.pyspark.udf.idleTimeoutSeconds": "1800",
    "spark.sql.execution.pyspark.udf.killOnIdleTimeout": "true",
    # Keep streaming state on disk so that it is not limited by the heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Spark reads these only at application startup.
_STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "tablevec",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended defaults, overridden by `settings`."""
    builder = SparkSession.builder.appName(name).config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _set_defaults(spark, _SQL_DEFAULTS)
    return spark


def use_small_batches(spark: SparkSession) -> None:
    """Apply the small Parquet and Arrow batch size defaults to an existing session."""
    _set_defaults(spark, _SMALL_BATCH_SETTINGS)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent partition writers in an existing session, unless configured."""
    was_set = spark.conf.get(_MAX_WRITERS_KEY, None) is not None
    _set_defaults(spark, {_MAX_WRITERS_KEY: _SQL_DEFAULTS[_MAX_WRITERS_KEY]})
    try:
        yield
    finally:
        if not was_set:
            spark.conf.unset(_MAX_WRITERS_KEY)


def _set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
