"""SparkSession setup and the default settings that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from chartverse.functions.formats import JSON_SETTINGS

SETTINGS = {
    **JSON_SETTINGS,
    # Lookup joins on hot keys are structured so that AQE can split their skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON and HTML compress about 10x, so even a small shuffle block needs enough parsing to justify a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A single HTML page can be hundreds of kilobytes, and a scan keeps a whole batch in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # A file stream would otherwise start one listing task for every small chart file in a micro-batch.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "128",
    "spark.sql.ui.explainMode": "simple",
}

# Settings that Spark reads only at start-up.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a tuned session; leave ``master`` unset to take it from ``spark-submit``."""
    builder = SparkSession.builder.appName("chartverse").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return apply_default_settings(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_default_settings(spark: SparkSession) -> SparkSession:
    """Apply ``SETTINGS`` without overriding values set by the cluster or the caller."""
    set_missing_settings(spark, SETTINGS)
    return spark


def stream_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply streaming defaults. A query started in this context keeps its own copy of the settings."""
    # The streams emit on update, so a no-data micro-batch would only write an empty change set.
    defaults = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    if spark.sparkContext.master.startswith("local"):
        # State store partitions are never coalesced, and each writes files in every micro-batch.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return lend_defaults(spark, defaults)


@contextmanager
def lend_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Apply the ``defaults`` that are not already set, and unset them on exit."""
    applied_keys = set_missing_settings(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def set_missing_settings(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the ``settings`` that are not already set and return their keys."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
