"""Track daily changes in customer eligibility and backfill historical snapshots."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from pricepact.columns import AGREEMENT, CUSTOMER, ELIGIBILITY_TYPE
from pricepact.plans.nightly.tables import NightlyTables
from pricepact.session import run_concurrently
from pricepact.sources.filesystem import Location
from pricepact.sources.publishing import TableStore
from pricepact.sources.scratch import stored, temporary_steps

HOLDINGS_TABLE = "customer_holdings"
HISTORY_TABLE = "customer_eligibility_history"
_HOLDING_KEY = [CUSTOMER, AGREEMENT, ELIGIBILITY_TYPE]


def aggregate_holdings(eligibility: DataFrame) -> DataFrame:
    """Return the latest header end date per customer, agreement and eligibility type."""
    return eligibility.groupBy(_HOLDING_KEY).agg(
        F.max("customer_valid_to").alias("customer_valid_to")
    )


def classify_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Label current holdings as 'added', 'changed' or 'kept', and all others as 'ended'."""
    previous = previous.selectExpr(
        *_HOLDING_KEY, "customer_valid_to AS _was", "status AS _status"
    )
    status = (
        when(col("customer_valid_to").isNull(), "ended")
        .when(col("_was").isNull() | (col("_status") == "ended"), "added")
        .when(col("_was") != col("customer_valid_to"), "changed")
        .otherwise("kept")
    )
    return previous.join(current, _HOLDING_KEY, "full").select(
        *_HOLDING_KEY,
        coalesce("customer_valid_to", "_was").alias("customer_valid_to"),
        status.alias("status"),
    )


def merge_holdings(store: TableStore, current: DataFrame, run_day: str) -> None:
    """Merge a daily snapshot into the holdings table, which stays readable during the merge.

    This is a no-op if `run_day` is on or before the last merged date.
    """
    last_merged_day = store.label(HOLDINGS_TABLE)
    if last_merged_day is None:
        store.publish(
            HOLDINGS_TABLE, current.withColumn("status", lit("added")), run_day
        )
    elif last_merged_day < run_day:
        store.publish(
            HOLDINGS_TABLE,
            classify_changes(store.read(HOLDINGS_TABLE), current),
            run_day,
        )


def backfill(
    tables: NightlyTables, path: str, days: Sequence[str], rebuild: bool = False
) -> None:
    """Write each day's customer eligibility to the history table, partitioned by `run_day`.

    Partitions are written independently, so a restart processes only those without a `_SUCCESS`
    marker, and rebuilding a day overwrites only that day's partition.
    """

    def is_complete(day: str) -> bool:
        return Location(tables.spark, f"{path}/run_day={day}/_SUCCESS").exists()

    def write_partition(day: str, customer_master: DataFrame) -> None:
        eligibility = tables.on(day).customer_eligibility(customer_master)
        eligibility.write.mode("overwrite").parquet(f"{path}/run_day={day}")

    pending_days = [day for day in days if rebuild or not is_complete(day)]
    if pending_days:
        with temporary_steps(tables.spark):
            customer_master = stored(tables.customer_master())
            run_concurrently(
                tables.spark,
                *(
                    partial(write_partition, day, customer_master)
                    for day in pending_days
                ),
            )


def read_history(spark: SparkSession, path: str, days: Sequence[str]) -> DataFrame:
    """Read the history table for the given days."""
    history = spark.read.parquet(path).withColumn(
        "run_day", col("run_day").cast("string")
    )
    return history.filter(col("run_day").isin(*days))


def count_by_route(history: DataFrame) -> DataFrame:
    """Count rows, distinct customers and distinct agreements per day and eligibility type."""
    return history.groupBy("run_day", ELIGIBILITY_TYPE).agg(
        count("*").alias("row_count"),
        count_distinct(CUSTOMER).alias("customer_count"),
        count_distinct(AGREEMENT).alias("agreement_count"),
    )
