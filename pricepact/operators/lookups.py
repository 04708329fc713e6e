"""Lookups that map codes to their descriptions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr


def lookup(code_texts: DataFrame, kind: str, code: str, **value_cols: str) -> DataFrame:
    """Build a lookup table for one kind of code, with key column `code` and aliased values."""
    columns = (col(column).alias(name) for name, column in value_cols.items())
    return code_texts.filter(col("kind") == kind).select(
        col("code").alias(code), *columns
    )


def decode_codes(
    df: DataFrame, code_texts: DataFrame, column_specs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add a description column for each entry `name: (kind, code column)`.

    An unknown code yields null, and a code with several descriptions yields a row for each. All
    joins share one lookup table keyed by `kind:code`, so Spark reads and distributes it only once.
    """
    relevant_texts = code_texts.filter(
        col("kind").isin([kind for kind, _ in column_specs.values()])
    )
    lookup_table = relevant_texts.selectExpr("kind || ':' || code", "description")
    for name, (kind, code) in column_specs.items():
        join_condition = expr(f"_code = '{kind}:' || {code}")
        df = df.join(lookup_table.toDF("_code", name), join_condition, "left").drop(
            "_code"
        )
    return df
