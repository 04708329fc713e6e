"""Exact top-N item co-occurrence without enumerating all pairs in large baskets.

Two optimisations avoid the quadratic expansion of a large basket:

* Items that occur in exactly the same baskets are *equivalent*. Only the few with the lowest IDs
  can rank in any item's top N, and the rest have the same partners as the last of those.
* An item's few largest baskets, its *wide* baskets, are never expanded for that item. For a partner
  found in another basket, the shared wide baskets are added to the count. Any other partner shares
  only a subset of the wide baskets, and only the lowest few IDs per subset can rank in the top N.

The remaining pairs are counted without being shuffled. Items are hashed into blocks, and each task
receives the basket slices for a pair of blocks. It counts their pairs and emits each item's top N.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    sort_array,
    struct,
)

from pricepact.operators.joins import join_aggregate, fan_out_join
from pricepact.operators.ranking import top_n_per_group
from pricepact.operators.sets import set_fingerprint
from pricepact.sources.scans import MAX_TASKS, estimate_task_count
from pricepact.sources.scratch import stored

WIDE_BASKETS = 5

# Each pair's counter takes about 130 bytes of task memory.
PAIRS_PER_TASK = 2_000_000


def find_top_cooccurrences(
    baskets: DataFrame, top_n: int, num_wide_baskets: int = WIDE_BASKETS
) -> DataFrame:
    """Find the `top_n` items that co-occur most often with each item in `baskets` (basket, item).

    Returns (item, baskets, position, partner, together) for pairs that share at least two baskets.
    Ties are broken by the lowest partner ID.
    """
    baskets = stored(baskets.distinct())
    items = stored(_with_representatives(baskets, top_n + 1))
    reduced_baskets = baskets.join(items.filter("item = stand_in"), "item", "left_semi")
    top_partners = _rank_cooccurrences(
        reduced_baskets, top_n, num_wide_baskets
    ).withColumnRenamed("item", "stand_in")
    return join_aggregate(items, top_partners, ["stand_in"]).drop("stand_in")


def _with_representatives(baskets: DataFrame, max_representatives: int) -> DataFrame:
    """Map each item that occurs in multiple baskets to its representative (`stand_in`).

    The representative is either the item itself or an equivalent item.
    """
    items = (
        baskets.groupBy("item")
        .agg(count("*").alias("baskets"), set_fingerprint("basket").alias("twins"))
        .filter("baskets > 1")
    )
    representatives = top_n_per_group(items, ["twins"], ["item"], max_representatives)
    cutoffs = representatives.filter(col("position") == max_representatives).selectExpr(
        "twins", "item AS last_kept"
    )
    return join_aggregate(items, cutoffs, ["twins"], "left").selectExpr(
        "item", "baskets", "least(item, last_kept) AS stand_in"
    )


def _rank_cooccurrences(
    baskets: DataFrame, top_n: int, num_wide_baskets: int
) -> DataFrame:
    baskets_with_size = join_aggregate(
        baskets, baskets.groupBy("basket").count(), ["basket"]
    )
    items = stored(
        top_n_per_group(
            baskets_with_size, ["item"], [desc("count"), "basket"], num_wide_baskets
        )
        .groupBy("item")
        .agg(sort_array(collect_list("basket")).alias("wide"))
    )
    order_by = [desc("together"), "partner"]
    narrow_pairs = top_n_per_group(
        _count_narrow_basket_pairs(baskets, items), ["item"], order_by, top_n
    )
    narrow_candidates = narrow_pairs.selectExpr(
        "item", "array(partner) AS partners", "together"
    )
    # Partner arrays are compact in the shuffle, so size tasks by the exploded pair count.
    max_pairs = items.count() * 2**num_wide_baskets * (top_n + 1)
    num_tasks = max(
        estimate_task_count(items),
        min(math.ceil(max_pairs / PAIRS_PER_TASK), MAX_TASKS),
    )
    candidates = (
        narrow_candidates.unionByName(_find_wide_basket_candidates(items, top_n))
        .repartition(num_tasks, "item")
        .selectExpr("item", "explode(partners) AS partner", "together")
        .filter("item <> partner")
    )
    pairs = candidates.groupBy("item", "partner").agg(
        F.max("together").alias("together")
    )
    return top_n_per_group(pairs, ["item"], order_by, top_n)


def _count_narrow_basket_pairs(baskets: DataFrame, items: DataFrame) -> DataFrame:
    """Return exact counts for pairs that share a basket which is wide for at most one of them."""
    entries = stored(
        baskets.join(items, "item").withColumn(
            "is_wide", expr("array_contains(wide, basket)")
        )
    )
    # Deduplicate identical baskets so each is expanded once, weighted by its frequency.
    distinct_baskets = stored(
        entries.groupBy("basket")
        .agg(
            set_fingerprint("item", "is_wide").alias("content"),
            expr("double(count(*)) * count_if(NOT is_wide) AS n"),
        )
        .groupBy("content", "n")
        .agg(F.min("basket").alias("basket"), count("*").alias("baskets"))
    )
    num_tasks = max(
        estimate_task_count(entries),
        (distinct_baskets.agg(F.sum("n")).first()[0] or 0) / PAIRS_PER_TASK,
    )
    num_blocks = math.ceil(math.sqrt(2 * num_tasks))
    slices = stored(
        entries.groupBy(
            "basket", "is_wide", expr(f"pmod(xxhash64(item), {num_blocks}) AS block")
        )
        .agg(collect_list(struct("item", "wide")).alias("items"))
        .join(distinct_baskets, "basket")
        .selectExpr("basket", "(block, is_wide, baskets, items) AS slice")
    )
    num_cells = min(num_blocks * (num_blocks + 1) // 2, MAX_TASKS)
    cell_expr = (
        f"int((two.block * (two.block + 1) DIV 2 + one.block) % {num_cells}) AS cell"
    )
    return (
        fan_out_join(
            slices.toDF("basket", "one"), slices.toDF("basket", "two"), ["basket"]
        )
        .filter("one.block <= two.block AND NOT (one.is_wide AND two.is_wide)")
        .withColumns({"ones": col("one.items"), "twos": col("two.items")})
        .selectExpr(
            cell_expr, "one.block < two.block AS apart", "one.baskets", "ones", "twos"
        )
        .repartitionById(num_cells, "cell")
        .selectExpr("cell", "apart", "baskets", "twos", "explode(ones) AS a")
        .selectExpr("cell", "apart", "baskets", "a", "explode(twos) AS b")
        .filter("apart OR a.item < b.item")
        .withColumn("shared_wide", expr("size(array_intersect(a.wide, b.wide))"))
        .groupBy("cell", col("a.item").alias("a"), col("b.item").alias("b"))
        .agg(expr("sum(baskets) + max(shared_wide) AS together"))
        .filter("together > 1")
        .selectExpr("stack(2, a, b, b, a) AS (item, partner)", "together")
    )


def _find_wide_basket_candidates(items: DataFrame, top_n: int) -> DataFrame:
    """For each subset of an item's wide baskets, find the lowest item IDs that share it."""
    subsets = (
        items.withColumn(
            "mask", expr("explode(sequence(1, shiftleft(1, size(wide)) - 1))")
        )
        .filter("bit_count(mask) > 1")
        .selectExpr(
            "item", "filter(wide, (basket, i) -> getbit(mask, i) = 1) AS subset"
        )
    )
    partners_by_subset = (
        top_n_per_group(subsets, ["subset"], ["item"], top_n + 1)
        .groupBy("subset")
        .agg(collect_list("item").alias("partners"))
        .filter("size(partners) > 1")
    )
    return join_aggregate(subsets, partners_by_subset, ["subset"]).selectExpr(
        "item", "partners", "bigint(size(subset)) AS together"
    )
