"""Set equality and similarity over one row per member, without collecting a set in one task."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, expr, lit, struct, when, xxhash64

from pricepact.operators.joins import join_aggregate, fan_out_join, with_group_totals
from pricepact.sources.scratch import stored

_BANDS_PER_RARITY = 256


def set_fingerprint(*member_cols: str, among: str = "true") -> Column:
    """Aggregate already distinct members into an order-independent 128-bit fingerprint."""
    hashes = (when(expr(among), xxhash64(lit(seed), *member_cols)) for seed in (1, 2))
    return struct(
        *(bit_xor(hashed).alias(f"half_{n}") for n, hashed in enumerate(hashes, 1))
    )


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Find all pairs of sets in `members` (set, member) with Jaccard similarity >= `threshold`.

    Returns (first, second, first_size, second_size, similarity) with first < second. Equal sets
    share a fingerprint (`shape`), and only one set per fingerprint is compared.
    """
    members = stored(members.distinct())
    sets = stored(
        members.groupBy("set")
        .agg(count("*").alias("size"), set_fingerprint("member").alias("shape"))
        .filter(col("size") >= min_size)
    )
    distinct_sets = sets.groupBy("shape", "size").agg(F.min("set").alias("set"))
    similar = _find_similar_distinct_sets(
        stored(join_aggregate(members, distinct_sets, ["set"]).drop("set")), threshold
    )
    equal = distinct_sets.selectExpr(
        "shape AS a_shape", "shape AS b_shape", "1D AS similarity"
    )
    pairs = similar.unionByName(equal).join(
        _alias_join_side(sets, "a", "set AS a"), "a_shape"
    )
    return (
        fan_out_join(pairs, _alias_join_side(sets, "b", "set AS b"), ["b_shape"])
        .filter("a_shape <> b_shape OR a < b")
        .selectExpr(
            "least(a, b) AS first",
            "greatest(a, b) AS second",
            "if(a < b, a_size, b_size) AS first_size",
            "if(a < b, b_size, a_size) AS second_size",
            "similarity",
        )
    )


def _find_similar_distinct_sets(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (a_shape, b_shape, similarity) once per similar pair, with the smaller set as `a`.

    Candidates come from prefix filtering (Xiao, Wang, Lin and Yu, 2008): similar sets differ in
    only a fraction of their members, so they must share one of their rarest members. The smaller
    set uses a shorter prefix, which keeps frequent members from generating all possible pairs.
    """
    banded = stored(_assign_rarity_bands(members))
    smaller = _alias_join_side(
        _select_prefix_members(banded, (1 - threshold) / (1 + threshold)), "a", "member"
    )
    larger = _alias_join_side(
        _select_prefix_members(banded, 1 - threshold), "b", "member"
    )
    candidates = (
        fan_out_join(larger, smaller, ["member"])
        .filter("a_size < b_size OR (a_size = b_size AND a_shape < b_shape)")
        .filter(_meets_ratio("a_size", threshold, "b_size"))
        .drop("member")
        .distinct()
    )
    return (
        fan_out_join(
            members.selectExpr("shape AS a_shape", "member"), candidates, ["a_shape"]
        )
        .join(
            members.selectExpr("shape AS b_shape", "member"),
            ["b_shape", "member"],
            "left_semi",
        )
        .groupBy("a_shape", "b_shape")
        .agg(
            count("*").alias("shared"), expr("max(a_size + b_size) - count(*) AS joint")
        )
        .filter(_meets_ratio("shared", threshold, "joint"))
        .selectExpr("a_shape", "b_shape", "shared / joint AS similarity")
    )


def _assign_rarity_bands(members: DataFrame) -> DataFrame:
    """Return members that occur in multiple sets, with the count of `rarer` members in each set.

    Members are ordered in a bounded number of frequency bands, so no task has to sort a whole set.
    """
    band_sql = f"floor(log2(sets)) * {_BANDS_PER_RARITY} + pmod(hash(member), {_BANDS_PER_RARITY})"
    with_counts = with_group_totals(members, ["member"], {"sets": count("*")})
    banded = with_counts.withColumn("band", expr(band_sql))
    rarer_count = F.sum("count").over(
        Window.partitionBy("shape").orderBy("band")
    ) - col("count")
    bands = banded.groupBy("shape", "band").count().withColumn("rarer", rarer_count)
    shared_members = join_aggregate(banded.filter("sets > 1"), bands, ["shape", "band"])
    return shared_members.select("shape", "size", "member", "rarer")


def _select_prefix_members(banded: DataFrame, max_missing_ratio: Fraction) -> DataFrame:
    return banded.filter(_meets_ratio("size - rarer", 1 - max_missing_ratio, "size"))


def _meets_ratio(part_sql: str, min_ratio: Fraction, total_sql: str) -> Column:
    return expr(
        f"({part_sql}) * {min_ratio.denominator} >= ({total_sql}) * {min_ratio.numerator}"
    )


def _alias_join_side(df: DataFrame, prefix: str, *columns: str) -> DataFrame:
    return df.selectExpr(f"shape AS {prefix}_shape", f"size AS {prefix}_size", *columns)
