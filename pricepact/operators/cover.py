"""Distributed greedy set cover for many independent problems of any size."""

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    expr,
    lit,
    row_number,
    to_json,
)

from pricepact.operators.graphs import connected_components, edges_by_shared_key
from pricepact.operators.joins import join_aggregate, union_all
from pricepact.operators.sets import set_fingerprint
from pricepact.sources.scratch import stored

COVER_ROWS_PER_TASK = 200_000

_PART, _SET, _MEMBER = (["problem", column] for column in ("part", "set", "member"))


def greedy_set_cover(
    members: DataFrame, rows_per_task: int = COVER_ROWS_PER_TASK
) -> DataFrame:
    """Compute a greedy set cover for each problem in `members` (problem, set, member).

    Each step picks the set that covers the most new members, breaking ties by the lowest set ID.
    Returns (problem, pick, set, gain). A problem with at most `rows_per_task` rows is solved in one
    task. Larger problems go through three distributed reductions, none of which changes the
    result, until each partition fits.
    """
    remaining = stored(members.distinct().selectExpr("*", "'' AS part", "1L AS weight"))
    picks = []
    while True:
        for reduction in (
            _merge_equivalent_members,
            _partition_by_component,
            _take_undisputed,
        ):
            oversized = (
                remaining.groupBy(_PART)
                .count()
                .filter(col("count") > max(rows_per_task, 1))
            )
            if oversized.isEmpty():
                return _order_by_gain(union_all([*picks, _cover_partitions(remaining)]))
            picks.append(
                _cover_partitions(
                    join_aggregate(remaining, oversized, _PART, "left_anti")
                )
            )
            remaining = stored(
                reduction(
                    stored(join_aggregate(remaining, oversized, _PART, "left_semi"))
                )
            )


def _order_by_gain(picks: DataFrame) -> DataFrame:
    """Number picks by descending gain, which is the greedy order because gains never increase."""
    pick_number = row_number().over(
        Window.partitionBy("problem").orderBy(desc("gain"), "set")
    )
    return picks.select("problem", pick_number.alias("pick"), "set", "gain")


def _merge_equivalent_members(members: DataFrame) -> DataFrame:
    """Merge members that belong to exactly the same sets, summing their weights."""
    merged = (
        members.groupBy(*_MEMBER, "weight")
        .agg(set_fingerprint("set").alias("sets"))
        .groupBy("problem", "sets")
        .agg(F.min("member").alias("member"), F.sum("weight").alias("weight"))
    )
    return members.drop("weight").join(merged.drop("sets"), _MEMBER)


def _partition_by_component(members: DataFrame) -> DataFrame:
    """Partition sets by connected component, where sets that share a member are adjacent."""
    keyed = members.withColumns({"node": to_json(array(_SET)), "key": array(_MEMBER)})
    components = connected_components(edges_by_shared_key(keyed.select("node", "key")))
    partitioned = keyed.join(components, "node", "left").withColumn(
        "part", coalesce("lead", "node")
    )
    return partitioned.select(members.columns)


def _take_undisputed(members: DataFrame) -> DataFrame:
    """Collapse each set that outranks all overlapping sets into a single-row partition.

    No earlier pick could reduce such a set's gain, so its members are removed from the other sets.
    """
    gains = members.groupBy(_SET).agg(F.sum("weight").alias("gain"))
    best_per_member = stored(
        join_aggregate(members, gains, _SET)
        .groupBy(*_MEMBER, "weight")
        .agg(expr("min((-gain AS loss, set)) AS best"))
        .selectExpr(*_MEMBER, "weight", "best.set", "-best.loss AS gain")
    )
    dominant_sets = (
        best_per_member.groupBy(*_SET, "gain")
        .agg(F.sum("weight").alias("weight"), F.min("member").alias("member"))
        .filter("weight = gain")
    )
    uncovered = members.join(
        join_aggregate(best_per_member, dominant_sets, _SET, "left_semi"),
        _MEMBER,
        "left_anti",
    )
    selected = dominant_sets.withColumn("part", concat(lit("settled "), "set"))
    return uncovered.unionByName(selected.drop("gain"))


def _cover_partitions(members: DataFrame) -> DataFrame:
    """Run lazy greedy set cover on each partition, which must fit in one task.

    A set's gain is only recomputed when it reaches the top of the heap.
    """

    def solve_partition(key: tuple, table: pa.Table) -> pa.Table:
        weights = dict(zip(table["member"].to_pylist(), table["weight"].to_pylist()))
        uncovered: dict[str, set] = {}
        for set_id, member in zip(
            table["set"].to_pylist(), table["member"].to_pylist()
        ):
            uncovered.setdefault(set_id, set()).add(member)
        heap = sorted(
            (-sum(map(weights.get, set_members)), set_id)
            for set_id, set_members in uncovered.items()
        )
        covered, picks = set(), []
        while heap:
            neg_cached_gain, set_id = heapq.heappop(heap)
            new_members = uncovered[set_id] = uncovered[set_id] - covered
            gain = sum(map(weights.get, new_members))
            if gain == -neg_cached_gain:
                covered |= new_members
                picks.append({"problem": key[0].as_py(), "set": set_id, "gain": gain})
            elif new_members:
                heapq.heappush(heap, (-gain, set_id))
        return pa.Table.from_pylist(picks)

    return members.groupBy(_PART).applyInArrow(
        solve_partition, "problem string, set string, gain long"
    )
