"""Spark session setup and the configuration that the jobs rely on."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_STEPS = 8

_RUNTIME_SETTINGS = {
    # Optimize skewed joins even if that adds a shuffle before the downstream aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    # ERP codes compress more than 10x, so partitions hold more rows per byte than Spark assumes.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.openCostInBytes": "1m",
    # Uploads use one directory per request, and listing one is too cheap to justify its own task.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "128",
    # Zero-padded keys are slow to sort, so prefer a shuffled hash join if one side's partitions are all small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "32m",
    # Each step materializes a table, so its shuffle files can then be deleted to free disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Python workers use many times the Arrow batch size in memory, outside the executor heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # The streaming queries never evict keys, so their state must be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of each expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job's stages generate more classes than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a configured session; master and resources come from `spark-submit` or `settings`."""
    builder = SparkSession.builder.appName(app_name)
    return configure_session(
        builder.config(map={**_SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the default runtime settings without overriding values that are already set."""
    for key, value in _RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so that straggler tasks don't leave the cluster idle.

    Waits for all steps to finish, then returns their results or raises the first error.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        # Each step needs its own copy of Spark's local properties, which hold its query execution ID.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
