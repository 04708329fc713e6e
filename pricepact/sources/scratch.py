"""Materialize intermediate results as Parquet in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage, enables column pruning in
downstream steps, and gives the optimizer accurate size statistics.
"""

import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricepact.session import run_concurrently
from pricepact.sources.filesystem import Location
from pricepact.sources.scans import is_plain_scan

# Disabling dictionary encoding speeds up writes and makes file size a better proxy for data volume.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_app_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()
_steps_folder: ContextVar[str | None] = ContextVar("steps_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may do without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pricepact-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch folder, which is deleted on exit."""
    with _lock:
        shared_folder = get_shared_folder(spark).rstrip("/")
        app_key = (shared_folder, spark.sparkContext.applicationId)
        if app_key not in _app_folders:
            folder = f"{shared_folder}/pricepact-{uuid4().hex}"
            Location(spark, folder).create_temporary()
            _app_folders[app_key] = folder
    return f"{_app_folders[app_key]}/{prefix}-{uuid4().hex}"


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results that `stored` writes in this context when it exits.

    Use this for work whose output is persisted to separate tables, such as a streaming micro-batch.
    """
    folder = new_scratch_path(spark, "steps")
    token = _steps_folder.set(folder)
    try:
        yield
    finally:
        _steps_folder.reset(token)
        Location(spark, folder).discard()


def run_with_cleanup(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Run a job, materialize its output and delete its intermediate results."""
    path = new_scratch_path(spark, "result")
    with temporary_steps(spark):
        result_df = job()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to avoid recomputation; plain scans are returned unchanged."""
    return rows if is_plain_scan(rows) else force_materialize(rows)


def force_materialize(
    rows: DataFrame, compression: str = "snappy", read_as: StructType | None = None
) -> DataFrame:
    """Always materialize `rows`, e.g. for a scan with expressions too costly to evaluate twice."""
    folder = _steps_folder.get()
    path = (
        f"{folder}/{uuid4().hex}"
        if folder
        else new_scratch_path(rows.sparkSession, "step")
    )
    rows.write.options(**_WRITE_OPTIONS).parquet(path, compression=compression)
    return rows.sparkSession.read.schema(read_as or rows.schema).parquet(path)


def materialize_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently using `stored`."""
    return run_concurrently(dfs[0].sparkSession, *(partial(stored, df) for df in dfs))
