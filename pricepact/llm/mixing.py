"""Mix sources to target weights by upsampling and downsampling their documents.

A source's sampling rate is its target size divided by its actual size. Each document is emitted
floor(rate) times, plus once more if the normalized hash of its id is below the fractional part of
the rate. This keeps sampling deterministic across reruns and task retries.

A null source is treated like any other source, and a null text has size 0. Sources with no words or
no weight get rate 0. Duplicate rows are all counted, and rows with the same id (including null)
share one random draw. Empty input produces an empty mix.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pricepact.llm.expressions import index_range, unique_column_name, extract_words
from pricepact.operators.ranking import with_row_index
from pricepact.sources.scratch import stored, force_materialize

MAX_EPOCHS = 3
DRAWS = 32


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return (doc_id, source, size), where `size` is the word count."""
    size = F.size(extract_words("text")).cast("long")
    return force_materialize(docs.select("doc_id", "source", size.alias("size")))


def assign_cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning `weights` round-robin to sorted sources, nulls last."""
    sources = with_row_index(
        sizes.select("source").distinct(), asc_nulls_last("source")
    )
    weight_idx = (col("number") % len(weights)).cast("int")
    return sources.select("source", lit(list(weights))[weight_idx].alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    n_seeds: int = DRAWS,
) -> DataFrame:
    """Allocate `budget` times the total corpus size across sources by weight.

    Returns (source, source_size, target, rate, seed). Each target is capped at `max_epochs` times
    the source size, and the excess is redistributed by weight. A few long documents can push a
    small source far from its target, so each source tries `n_seeds` seeds and uses the one with the
    smallest error. With `n_seeds=1`, the extra copies are sampled fully independently.
    """
    source_weights = weights.groupBy(col("source").alias("weighted")).agg(
        F.max("weight").alias("weight")
    )
    sources = stored(
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, col("source").eqNullSafe(col("weighted")), "left")
        .select("source", "source_size", greatest("weight", lit(0.0)).alias("weight"))
    )
    max_size = col("source_size") * max_epochs
    allocation = col("weight") * _solve_water_level(sources, max_size, budget)
    rates = sources.withColumn("target", least(max_size, allocation)).withColumn(
        "rate", coalesce(try_divide("target", "source_size"), lit(0.0))
    )
    return stored(
        _with_closest_seed(sizes, rates, range(seed * n_seeds, (seed + 1) * n_seeds))
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Resample rows according to `plan`, adding or replacing a zero-based `copy` index column."""
    joined, plan_col = _join_plan(docs, plan)
    n_copies = _sample_copy_count(col(plan_col)["rate"], col(plan_col)["seed"])
    return joined.withColumn("copy", explode(index_range(n_copies))).drop(plan_col)


def _join_plan(df: DataFrame, plan: DataFrame) -> tuple[DataFrame, str]:
    """Join the plan on `source` as a struct column, returning the result and that column's name.

    Spark broadcasts the plan if it is small enough, and otherwise splits skewed source partitions.
    """
    plan_col = unique_column_name(df, "plan")
    packed = plan.select(struct("*").alias(plan_col))
    return df.join(packed, col("source").eqNullSafe(col(plan_col)["source"])), plan_col


def _sample_copy_count(rate: Column, seed: Column) -> Column:
    uniform = shiftrightunsigned(xxhash64(seed.cast("long"), "doc_id"), 11) / 2.0**53
    return (floor(rate) + (uniform < rate - floor(rate)).cast("int")).cast("int")


def _solve_water_level(sources: DataFrame, max_size: Column, budget: float) -> float:
    """Find the water-filling level at which the uncapped sources use up the remaining budget."""
    level = 0.0
    while True:
        is_capped = max_size <= col("weight") * level
        remaining = F.sum("source_size") * budget - F.sum(
            when(is_capped, max_size).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return level
        level = next_level


def _with_closest_seed(sizes: DataFrame, rates: DataFrame, seeds: range) -> DataFrame:
    def score_seed(seed: int) -> Column:
        sampled_size = F.sum(col("size") * _sample_copy_count(col("rate"), lit(seed)))
        return struct(
            F.abs(sampled_size - col("target")).alias("miss"), lit(seed).alias("seed")
        )

    joined, plan_col = _join_plan(sizes, rates)
    return (
        joined.select("doc_id", "size", f"{plan_col}.*")
        .groupBy("source", "source_size", "target", "rate")
        .agg(array_min(array(*map(score_seed, seeds)))["seed"].alias("seed"))
    )
