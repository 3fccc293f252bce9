"""Spark session builders for the CLI and tests. The jobs themselves run on any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

Settings = Mapping[str, str | int]

_STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

# None of these affect correctness; they only save time, memory or an open port.
DEFAULT_SETTINGS: Settings = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Together these let later batches and restarted streams reuse the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": 2000,
    # Keep streaming state, which may hold every itinerary, on disk and off the heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
}

# Batch workloads favour throughput over short GC pauses.
_LOCAL_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:MetaspaceSize=512m"
)


def build_session(settings: Settings | None = None) -> SparkSession:
    """Get or create a session on the master configured by spark-submit."""
    builder = SparkSession.builder.appName("farehouse")
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def local_session(cores: int, settings: Settings | None = None) -> SparkSession:
    """Get or create a local-mode session sized for the given number of cores."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": f"{max(cores, 2)}g",
        "spark.driver.extraJavaOptions": _LOCAL_JVM_OPTIONS,
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        "spark.sql.streaming.stateStore.providerClass": (
            f"{_STATE_STORE_PACKAGE}.HDFSBackedStateStoreProvider"
        ),
    }
    return build_session({**local_settings, **(settings or {})})
