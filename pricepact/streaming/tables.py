"""Parquet sink tables for streaming micro-batches.

After a restart, Spark replays the uncommitted batch with the same batch ID. Every table writes each
batch to a directory derived from that ID, so a replay overwrites its rows without duplicating them.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from pricepact.operators.joins import semi_join, union_all
from pricepact.operators.ranking import latest_per_key
from pricepact.sources.filesystem import Location
from pricepact.sources.publishing import TableStore

BATCHES_PER_SNAPSHOT = 20


class AppendTable:
    """An append-only table partitioned by batch ID."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write the batch and return its rows read back from storage."""
        batch_path = f"{self._path}/batch={batch_id}"
        df.write.mode("overwrite").parquet(batch_path)
        return self._spark.read.schema(self._schema).parquet(batch_path)

    def read(self) -> DataFrame:
        return _read_folder(
            self._spark, self._path, f"{self._schema}, batch bigint"
        ).drop("batch")


class HistoryTable:
    """An append-only table that later batches query by `day`.

    Each recent batch has its own slot directory. These are periodically compacted into an archive
    partitioned by day, and the slots are then reused. Lookup cost therefore depends on the days
    requested rather than the length of the history, and late rows land in their own day's partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        batches_per_fold: int = BATCHES_PER_SNAPSHOT,
    ):
        self._spark = spark
        self._path = path
        self._slots = batches_per_fold
        self._schema = f"{schema}, day date, batch bigint"

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write the batch and return its rows read back from storage."""
        if batch_id - self._slots > (last_compacted := self._folded()):
            self._fold(last_compacted, batch_id - 1)
        slot_path = f"{self._path}/recent/slot={batch_id % self._slots}"
        batch_df = df.withColumn("batch", lit(batch_id).cast("bigint"))
        batch_df.write.mode("overwrite").parquet(slot_path)
        return self._spark.read.schema(self._schema).parquet(slot_path).drop("batch")

    def read(
        self, days: Collection[date] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to `days` and to batch IDs less than `before`."""
        last_compacted = self._folded()
        archive_path = f"{self._path}/archive"
        names = set(Location(self._spark, archive_path).names())
        selected = names if days is None else names & {f"day={day}" for day in days}
        dfs = [self._recent(last_compacted)]
        if paths := [
            f"{archive_path}/{name}" for name in selected if name.startswith("day=")
        ]:
            reader = self._spark.read.schema(f"{self._schema}, fold bigint")
            archive_df = reader.option("basePath", archive_path).parquet(*paths)
            dfs.append(archive_df.filter(col("fold") <= last_compacted).drop("fold"))
        df = union_all(dfs)
        if days is not None:
            literals = (f"DATE '{day}'" for day in days)
            df = df.filter(f"day IN ({', '.join(['NULL', *literals])})")
        return (df if before is None else df.filter(col("batch") < before)).drop(
            "batch"
        )

    def _recent(self, last_compacted: int) -> DataFrame:
        df = _read_folder(
            self._spark, f"{self._path}/recent", f"{self._schema}, slot int"
        )
        return df.filter(col("batch") > last_compacted).drop("slot")

    def _fold(self, last_compacted: int, end_batch_id: int) -> None:
        """Compact recent batches into the archive.

        Readers ignore a compaction until its commit marker exists, and a retry overwrites it.
        """
        (
            self._recent(last_compacted)
            .withColumn("fold", lit(end_batch_id))
            .hint("rebalance", "day")
            .write.partitionBy("day", "fold")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(f"{self._path}/archive", mode="overwrite")
        )
        Location(self._spark, f"{self._path}/folded/{end_batch_id}").create_empty()

    def _folded(self) -> int:
        """Return the last batch ID compacted into the archive, or -1 if there is none."""
        markers = Location(self._spark, f"{self._path}/folded").names()
        return max((int(marker) for marker in markers if marker.isdigit()), default=-1)


class UpsertTable:
    """A merge-on-read table with one row per key, updated by batch upserts.

    Each batch writes only its changes, and readers select the latest row per key. Changes are
    periodically compacted into a published snapshot, and their slot directories are then reused.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = keys
        self._slots = batches_per_snapshot
        self._snapshots = TableStore(spark, path)

    def upsert(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Upsert `df`, which must be unique by key, and return its rows read back from storage."""
        if batch_id - self._slots > self._folded():
            self._snapshots.publish("snapshot", self.read(), str(batch_id - 1))
        slot_path = f"{self._path}/changes/slot={batch_id % self._slots}"
        batch_df = df.withColumn("batch", lit(batch_id).cast("bigint"))
        batch_df.write.mode("overwrite").parquet(slot_path)
        return self._spark.read.schema(self._schema).parquet(slot_path)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by the single key column in `matching`."""
        last_compacted = self._folded()
        changes_path = f"{self._path}/changes"
        df = _read_folder(
            self._spark, changes_path, f"{self._schema}, batch bigint, slot int"
        )
        df = df.filter(col("batch") > last_compacted).drop("slot")
        if last_compacted >= 0:
            snapshot_df = self._snapshots.read("snapshot")
            df = df.unionByName(snapshot_df.withColumn("batch", lit(last_compacted)))
        if matching is not None:
            df = _filter_by_keys(df, matching)
        if last_compacted >= 0 or len(Location(self._spark, changes_path).names()) > 1:
            df = latest_per_key(df, self._keys, "batch")
        return df.drop("batch")

    def _folded(self) -> int:
        """Return the last batch ID compacted into the snapshot, or -1 if there is none."""
        return int(self._snapshots.label("snapshot") or -1)


def collect_distinct_days(df: DataFrame) -> list[date]:
    """Collect the distinct `day` values, whose cardinality is low enough for the driver."""
    return df.agg(collect_set("day")).first()[0]


def _read_folder(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not Location(spark, path).exists():
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _filter_by_keys(df: DataFrame, matching: DataFrame) -> DataFrame:
    """Semi-join `df` to `matching`, with a key range filter so the scan can skip older keys."""
    (key,) = matching.columns
    min_key, max_key = matching.agg(F.min(key), F.max(key)).first()
    in_range_df = df.filter(col(key).between(min_key, max_key))
    return semi_join(in_range_df, matching, [key]).select(*df.columns)
