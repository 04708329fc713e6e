"""Test that skew-aware joins match standard joins and spread hot keys across partitions."""

import random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, udf

from pricepact.operators.joins import (
    join_aggregate,
    fan_out_join,
    has_hot_key,
    optional_join,
    triangle_join,
    with_group_totals,
)
from tests.support import rows_of, settings


def make_skewed_df(spark, value_col: str, num_rows: int):
    """Build a DataFrame with key 0 in a third of its rows, some null keys and many duplicates."""
    key_expr = f"CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 > 1 THEN id % {num_rows // 3} END AS key"
    return spark.range(num_rows).selectExpr(key_expr, f"id % 2 AS {value_col}")


@pytest.mark.parametrize(
    "threshold, rows_per_task", [("10m", 50), ("-1", 50), ("-1", 10**6)]
)
def test_fan_out_and_optional_joins_match_standard_joins(
    spark, threshold, rows_per_task
):
    left = make_skewed_df(spark, "a", 300)
    right = make_skewed_df(spark, "b", 180)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        inner_rows = rows_of(fan_out_join(left, right, ["key"], rows_per_task * 10))
        outer_rows = rows_of(optional_join(left, right, ["key"], rows_per_task))
    assert inner_rows == rows_of(left.join(right, "key"))
    assert outer_rows == rows_of(left.join(right, "key", "left"))


@pytest.mark.parametrize("sizes", [(3000, 3000), (300_000, 30), (30, 300_000)])
def test_fan_out_join_spreads_hot_key_across_partitions(spark, no_broadcasts, sizes):
    left = make_skewed_df(spark, "a", sizes[0])
    right = make_skewed_df(spark, "b", sizes[1])
    joined_df = fan_out_join(left, right, ["key"], rows_per_task=40_000)
    partition_sizes = [
        count for _, count in rows_of(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == left.join(right, "key").count()
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_salted_join_is_correct_after_task_retries(spark, no_broadcasts):
    @udf("boolean")
    def inject_task_failure(_):
        context = TaskContext.get()
        if context.partitionId() % 4 == 0 and context.attemptNumber() == 0:
            raise OSError("lost")
        return True

    left = make_skewed_df(spark, "a", 300)
    right = make_skewed_df(spark, "b", 180)
    joined_df = fan_out_join(left, right, ["key"], rows_per_task=1000)
    retried_df = joined_df.filter(inject_task_failure(col("a") + col("b")))
    assert rows_of(retried_df) == rows_of(left.join(right, "key"))


def test_join_aggregate_allows_aqe_to_split_skewed_partitions(
    spark, no_broadcasts, capsys
):
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "hash(id)"
    )
    low_threshold_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, low_threshold_conf):
        joined_df = join_aggregate(df, df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 90_000
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("offers_per_item", [3, 1000])
def test_triangle_join_matches_standard_three_way_join(spark, offers_per_item):
    rng = random.Random(1)

    def make_edges_df(*columns: str):
        rows = [
            (rng.choice([0, rng.randrange(12)]), rng.randrange(12)) for _ in range(60)
        ]
        return spark.createDataFrame(
            [*rows, *((b, a) for a, b in rows), (None, 0)], columns
        )

    requests_df = make_edges_df("buyer", "item")
    offers_df = make_edges_df("item", "seller")
    eligibility_df = make_edges_df("buyer", "seller")
    keys = ("buyer", "item", "seller")
    expected_df = requests_df.join(offers_df, "item").join(
        eligibility_df, ["buyer", "seller"]
    )
    result_df = triangle_join(
        requests_df, offers_df, eligibility_df, keys, offers_per_item
    )
    assert rows_of(result_df, *keys) == rows_of(expected_df, *keys)


def test_group_totals_match_for_join_and_window_strategies(spark, no_broadcasts):
    df = make_skewed_df(spark, "a", 3000).dropna()
    assert has_hot_key(df, ["key"], 500) and not has_hot_key(df, ["key"], 2000)
    join_rows, window_rows = (
        rows_of(with_group_totals(df, ["key"], {"total": F.sum("a")}, hot_keys))
        for hot_keys in (True, False)
    )
    assert join_rows == window_rows and (0, 1, 500) in join_rows
