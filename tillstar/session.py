"""Spark session setup and tuning for these jobs. None of the settings affect results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These can only be set before the session starts.
_STARTUP_SETTINGS = {
    # Without this, a long-running stream accumulates checkpoints indefinitely.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a column's call site takes longer than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
_SKEW_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}
_QUERY_SETTINGS = _SKEW_SETTINGS | {
    # The JVM does not JIT-compile larger methods, and Spark's fallback is much faster than interpreted bytecode.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
STREAM_SETTINGS = {
    # A file stream looks up each file in a micro-batch, and by default launches one task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Late data is never dropped, so streaming state is unbounded and should be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
RECOMMENDED_SETTINGS = _STARTUP_SETTINGS | _QUERY_SETTINGS | STREAM_SETTINGS


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` under ``spark-submit``, whose SQL settings override our defaults."""
    builder = SparkSession.builder.appName("tillstar").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_unset_settings(spark, _QUERY_SETTINGS | STREAM_SETTINGS)
    return spark


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Configure Spark to split skewed join partitions even if that requires an extra shuffle.

    The lookups call this themselves, so it also applies to caller-provided sessions unless explicitly disabled.
    """
    _apply_unset_settings(spark, _SKEW_SETTINGS)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of the given settings that are not already set on the session."""
    applied_keys = _apply_unset_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _apply_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
