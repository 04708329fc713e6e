"""Inspect a DataFrame's query plan and statistics, which PySpark exposes only through the JVM."""

from pyspark.sql import DataFrame

MAX_TASKS = 20_000
_BYTES_PER_TASK = 32 * 2**20
_MIN_BYTES_PER_ROW = 16

_NARROW_PLAN_NODES = {"Project", "Filter", "Generate", "SubqueryAlias", "View"}
_RELATION_PLAN_NODES = {
    "LogicalRelation",
    "HiveTableRelation",
    "DataSourceV2Relation",
    "LocalRelation",
}


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether `df` scans a single table with no joins or shuffles."""
    node = df._jdf.queryExecution().analyzed()
    while node.nodeName() in _NARROW_PLAN_NODES:
        node = node.child()
    return node.nodeName() in _RELATION_PLAN_NODES


def estimate_scan_bytes(df: DataFrame) -> int:
    """Estimate the size of the scanned files in bytes, adjusted for column pruning."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small_scan(df: DataFrame) -> bool:
    """Whether the rows come from files within `spark.sql.autoBroadcastJoinThreshold`."""
    return is_plain_scan(df) and estimate_scan_bytes(df) <= _get_broadcast_threshold(df)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether both the scan size and the row count are small enough to broadcast.

    Size alone is not enough: compression or exploded arrays can yield many rows from small files.
    """
    max_rows = _get_broadcast_threshold(df) // _MIN_BYTES_PER_ROW
    return is_small_scan(df) and df.coalesce(1).count() <= max_rows


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the number of tasks for processing `df`: one per core, or more for a large scan."""
    tasks_by_size = (
        estimate_scan_bytes(df) // _BYTES_PER_TASK if is_plain_scan(df) else 0
    )
    return max(
        df.sparkSession.sparkContext.defaultParallelism, min(tasks_by_size, MAX_TASKS)
    )


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition to one partition per core, unless `df` is a scan large enough to use them all."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if estimate_task_count(df) > num_cores else df.repartition(num_cores)


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
