"""Managed tables in the session's catalog."""

from collections.abc import Iterable
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from pricepact.operators.joins import union_all
from pricepact.session import run_concurrently
from pricepact.sources.erp import ErpTable
from pricepact.sources.scratch import new_scratch_path


def rebuild_managed_table(df: DataFrame, table: str) -> DataFrame:
    """Create or replace a managed Parquet table and return a DataFrame that reads from it.

    Data is staged in `<table>_spare`, which then swaps names with the target. A failed write
    leaves the target unchanged, and the next rebuild completes any interrupted swap.
    """
    spark = df.sparkSession
    staging_table = f"{table}_spare"
    backup_table = f"{table}_leaving"

    def rename_if_possible(source: str, target: str) -> None:
        if spark.catalog.tableExists(source) and not spark.catalog.tableExists(target):
            spark.sql(f"ALTER TABLE {source} RENAME TO {target}")

    def finish_swap() -> None:
        rename_if_possible(staging_table, table)
        rename_if_possible(backup_table, staging_table)

    if spark.catalog.tableExists(backup_table):
        finish_swap()
    df.write.format("parquet").mode("overwrite").saveAsTable(staging_table)
    rename_if_possible(table, backup_table)
    finish_swap()
    return spark.table(table)


def load_tables_into_database(
    spark: SparkSession, database: str, tables: Iterable[ErpTable]
) -> DataFrame:
    """Create or replace the tables and return (table_name, row_count, key_count) from the saved data."""
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)",
        args={"database": database},
    )

    def load_table(table: ErpTable) -> DataFrame:
        table.rows.write.format("parquet").mode("overwrite").saveAsTable(
            f"{database}.{table.name}"
        )
        return spark.table(f"{database}.{table.name}").agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(table.key).alias("key_count"),
        )

    return union_all(
        run_concurrently(spark, *(partial(load_table, table) for table in tables))
    )


def create_scratch_database(spark: SparkSession) -> str:
    """Create a database whose files last for the application's lifetime, and return its name."""
    database = f"pricepact_{uuid4().hex}"
    spark.sql(
        "CREATE DATABASE IDENTIFIER(:database) LOCATION :folder",
        args={"database": database, "folder": new_scratch_path(spark, "database")},
    )
    return database
