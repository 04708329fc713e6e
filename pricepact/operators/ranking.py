"""Order statistics that avoid processing a whole group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    desc,
    expr,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from pricepact.operators.joins import join_aggregate
from pricepact.sources.scratch import stored

# Values are ranked within bands that are about 0.4% wide.
_BANDS_PER_LOG_UNIT = 256


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the top `n` rows per group, with a 1-based `position` column.

    Spark applies a limit on `row_number` before the shuffle, so each task emits at most `n` rows
    per group.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def with_row_index(df: DataFrame, *order_by: str | Column) -> DataFrame:
    """Add a 0-based row index in column `number`, using a distributed sort."""
    position_cols = {
        "_part": spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    ordered = stored(df.orderBy(*order_by).withColumns(position_cols))
    # This window has one row per sort partition, so it stays small regardless of input size.
    cumulative_rows = F.sum("_rows").over(Window.orderBy("_part"))
    offsets = (
        ordered.groupBy("_part")
        .agg(count("*").alias("_rows"), F.min("_row").alias("_first"))
        .select(
            "_part", (cumulative_rows - col("_rows") - col("_first")).alias("_shift")
        )
    )
    return ordered.join(offsets, "_part").selectExpr(
        *df.columns, "_row + _shift AS number"
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Deduplicate by key, keeping one row with the highest version."""
    return top_n_per_group(df, keys, [desc(version_col)], 1).drop("position")


def most_frequent(value_col: str, frequency_col: str) -> Column:
    """Return an aggregate expression for the most frequent value, given one row per value.

    Ties go to the larger value, and null counts as the smallest; Spark's `mode` skips nulls.
    """
    return F.max(struct(frequency_col, value_col))[value_col]


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight: Column,
    ranks: Mapping[str, Column],
) -> DataFrame:
    """Return each group's `total` weight and the exact values at the given 1-based ranks.

    Values must be positive doubles, a row counts `weight` times, and a rank may refer to `total`.
    A value's rank is the weight of all lower bands plus its cumulative weight within its own band,
    so a task only sorts either a group's bands or the distinct values of one band.
    """
    value_weights = stored(
        df.groupBy(*keys, value_col)
        .agg(F.sum(weight).alias("_weight"))
        .withColumn("_band", floor(log(value_col) * _BANDS_PER_LOG_UNIT))
    )

    def contains_rank(rank: Column) -> Column:
        return (col("_last") - col("_weight") < rank) & (rank <= col("_last"))

    window = Window.partitionBy(*keys)
    target_bands = (
        value_weights.groupBy(*keys, "_band")
        .agg(F.sum("_weight").alias("_weight"))
        .withColumn("total", F.sum("_weight").over(window))
        .withColumn("_last", F.sum("_weight").over(window.orderBy("_band")))
        .filter(array_contains(array(*map(contains_rank, ranks.values())), True))
        .selectExpr(*keys, "_band", "total", "_last - _weight AS _below")
    )
    rank_in_band = F.sum("_weight").over(
        Window.partitionBy(*keys, "_band").orderBy(value_col)
    )
    return (
        join_aggregate(value_weights, target_bands, [*keys, "_band"])
        .withColumn("_last", col("_below") + rank_in_band)
        .groupBy(*keys, "total")
        .agg(
            *(
                F.max(when(contains_rank(rank), col(value_col))).alias(name)
                for name, rank in ranks.items()
            )
        )
    )


def medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's `total` row count and exact `median`. Values must be positive."""
    median_ranks = {
        "_lower": expr("(total + 1) DIV 2"),
        "_upper": expr("total DIV 2 + 1"),
    }
    return values_at_ranks(df, keys, value_col, lit(1), median_ranks).selectExpr(
        *keys, "total", "(_lower + _upper) / 2 AS median"
    )
