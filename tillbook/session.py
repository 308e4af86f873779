"""Spark session configuration tuned for these jobs. Results do not depend on these settings."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # One posting run compiles more than the default 100 classes, causing cache misses in later runs.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column takes longer than building the plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

RUNTIME_SETTINGS = {
    # Daily partitions can be tiny. A lower open cost packs more small files into each task.
    "spark.sql.files.openCostInBytes": "512k",
    # Cap listing parallelism, or a micro-batch launches one listing task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "128",
    # The streaming tables keep state for every site-day, so store it off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge a high-volume site's events into session windows before the shuffle rather than after.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying ``RUNTIME_SETTINGS`` only to keys that are unset."""
    builder = SparkSession.builder.appName("tillbook")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size config value, such as ``10m`` or ``134217728b``, in bytes."""
    number, unit = re.match(
        r"\s*(-?\d+)([kmgtp]?)", spark.conf.get(key).lower()
    ).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)
