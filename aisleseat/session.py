"""SparkSession setup shared by the CLI and the tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

CLEANUP_SETTING = "spark.cleaner.referenceTracking.cleanCheckpoints"

DEFAULT_SETTINGS = {
    # Iterative operators checkpoint every iteration; delete those files once they are unreferenced.
    CLEANUP_SETTING: "true",
    # Training and streaming jobs repeatedly run more plans than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming jobs accept arbitrarily late data, so keep their state on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and checkpoint directory come from ``spark-submit``."""
    conf = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
