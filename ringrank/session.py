"""Spark session configuration for the jobs. These settings never affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static configs that must be set at session startup.
STARTUP_DEFAULTS = {
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds classes to its session. With a per-session class loader, executors would look up
    # every candidate class name over the network each time they compile generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # The iterative jobs reuse more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}

# Applied only when not already set by the cluster or the caller.
SQL_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Fit a year of daily sketches in the hash table to avoid the sort-based aggregation fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Streaming state has one entry per pair or call, far more than fits on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "ringrank", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session; `options` override the defaults above."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_DEFAULTS, **(options or {})}
    )
    spark = builder.getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
