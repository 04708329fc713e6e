"""A multiplicative model with one factor per customer, material or other category.

Factors are stored in DataFrames and applied with joins, so the model scales to high-cardinality
features.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    xxhash64,
)

from pricepact.sources.scans import fits_broadcast
from pricepact.sources.scratch import stored, force_materialize


class Effect(NamedTuple):
    """Configuration for one backfitting step.

    `shrinkage` is a pseudo-count of zero-residual rows that keeps rare categories close to the
    estimate from earlier steps. `clip` caps the absolute residual, on the natural log scale.
    """

    by: Sequence[str]
    shrinkage: float = 1.0
    clip: float = 0.3


def fit_and_estimate(
    df: DataFrame, target: str, effects: Sequence[Effect]
) -> DataFrame:
    """Fit on the rows with a positive `target` and add a positive `estimate` to every row.

    Each step fits the mean log residual per category left by the previous steps (backfitting).
    Categories without training rows get no correction.
    """
    estimated = force_materialize(df, "zstd").withColumn("_error", lit(0.0))
    training = estimated.filter(col(target) > 0).withColumn("_error", log(target))
    for step, effect in enumerate(effects):
        corrections = stored(_fit_corrections(training, effect))
        remaining_effects = effects[step + 1 :]
        required_columns = [
            "_error",
            *dict.fromkeys(
                column for other in remaining_effects for column in other.by
            ),
        ]
        if fits_broadcast(corrections):
            estimated = _apply_corrections(estimated, corrections, effect)
            training = _apply_corrections(training, corrections, effect).select(
                required_columns
            )
            continue
        # Rows with an all-null key are often the majority. They share a correction and need no shuffle.
        is_null_key = _hash_category(effect.by) == _hash_category([])
        null_key_row = corrections.filter(
            col("_category") == _hash_category([])
        ).first()
        residual = col("_error") - (
            null_key_row["_correction"] if null_key_row else 0.0
        )
        joined = _apply_corrections(
            training.filter(~is_null_key), corrections, effect
        ).select(required_columns)
        if len(remaining_effects) > 1:
            # Materialize the join so that later steps don't repeat its shuffle.
            joined = force_materialize(joined, "zstd")
        training = joined.union(
            training.filter(is_null_key)
            .withColumn("_error", residual)
            .select(required_columns)
        )
        estimated = _apply_corrections(
            estimated.filter(~is_null_key), corrections, effect
        ).unionByName(estimated.filter(is_null_key).withColumn("_error", residual))
    return estimated.select(*df.columns, exp(-col("_error")).alias("estimate"))


def _hash_category(columns: Sequence[str]) -> Column:
    return xxhash64(lit(0), *columns)


def _fit_corrections(training: DataFrame, effect: Effect) -> DataFrame:
    clipped = greatest(least("_error", lit(effect.clip)), lit(-effect.clip))
    smoothed_mean = F.sum(clipped) / (count("*") + effect.shrinkage)
    return training.groupBy(_hash_category(effect.by).alias("_category")).agg(
        smoothed_mean.alias("_correction")
    )


def _apply_corrections(
    df: DataFrame, corrections: DataFrame, effect: Effect
) -> DataFrame:
    """Subtract each category's correction from the residuals.

    Hashes don't compress, so they are computed in the join condition rather than stored per row.
    """
    return (
        df.join(corrections, _hash_category(effect.by) == col("_category"), "left")
        .withColumn("_error", expr("_error - coalesce(_correction, 0)"))
        .drop("_category", "_correction")
    )
