"""SparkSession setup and default configuration for the jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

RUNTIME_DEFAULTS = {
    # Split skewed join partitions at lower thresholds, even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Lets identical stages in a loop reuse the same generated class.
    "spark.sql.codegen.useIdInClassName": "false",
}

STREAM_DEFAULTS = {
    # Streams accept arbitrarily late data, so state must be stored on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Every partition of every stateful operator has its own state store, and each would preallocate megabytes.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One job compiles several hundred plan fragments, many of them more than once; the default cache size is 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression triples the time taken to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_stream_start_lock = Lock()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _apply_missing_defaults(spark: SparkSession) -> list[str]:
    """Apply defaults for config keys that are not already set, and return those keys."""
    defaults = RUNTIME_DEFAULTS | STREAM_DEFAULTS
    if is_local_mode(spark):
        # A stream opens state stores for every shuffle partition; Spark's default of 200 would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            2 * spark.sparkContext.defaultParallelism
        )
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    return missing_keys


@contextmanager
def starting_stream(spark: SparkSession) -> Iterator[None]:
    """Apply missing defaults while a stream starts, then restore the session config. The stream keeps its own copy."""
    with _stream_start_lock:
        applied_keys = _apply_missing_defaults(spark)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def build_session(
    app_name: str = "reelscope", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and parallelism come from `settings` or `spark-submit`."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    _apply_missing_defaults(spark)
    return spark
