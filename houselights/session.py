"""Build a Spark session with defaults tuned for these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One event can hold a third of all tickets, so handling the skew is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join, avoiding a sort, when every build-side partition is below this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Sketches per city and year exceed the default 128 keys per task before sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Iterative jobs checkpoint their state; clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state retains every `seq` indefinitely, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The multi-table jobs generate more classes than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("houselights")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()
