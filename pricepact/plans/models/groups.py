"""Predict a material's group by weighted voting over the words in its description."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    coalesce,
    col,
    expr,
    lit,
    lower,
    regexp_extract_all,
)

from pricepact.columns import MATERIAL, MATERIAL_GROUP
from pricepact.functions.codes import null_if_empty
from pricepact.operators.joins import with_group_totals
from pricepact.operators.ranking import most_frequent
from pricepact.plans.models.prices import is_held_out
from pricepact.plans.nightly.descriptions import descriptions_of_material
from pricepact.sources.scratch import stored

# A word is uninformative for a group that accounts for less than this share of its occurrences.
MIN_INFORMATIVE_SHARE = 0.05
_WORD_PATTERN = r"[\p{L}\p{N}]+"


def predict_groups(materials: DataFrame) -> DataFrame:
    """Return a `predicted_group` for each unlabeled or held-out material with a description.

    Selects the group with the most votes. Descriptions without informative words fall back to the
    most frequent group in the training set.
    """
    tokenized = stored(_tokenize_descriptions(materials))
    is_training = col("known_group").isNotNull() & ~is_held_out()
    training = tokenized.filter(is_training).withColumnRenamed("known_group", "group")
    to_predict = tokenized.filter(~is_training)
    predictions = (
        to_predict.selectExpr(MATERIAL, "explode(words) AS word")
        .join(stored(_compute_word_votes(training)), "word")
        .groupBy(MATERIAL, "group")
        .agg(F.sum("votes").alias("votes"))
        .groupBy(MATERIAL)
        .agg(most_frequent("group", "votes").alias("group"))
    )
    fallback_group = (
        training.groupBy("group")
        .count()
        .agg(most_frequent("group", "count"))
        .first()[0]
    )
    return to_predict.join(predictions, MATERIAL, "left").select(
        MATERIAL,
        "known_group",
        coalesce("group", lit(fallback_group)).alias("predicted_group"),
    )


def _tokenize_descriptions(materials: DataFrame) -> DataFrame:
    """Return the distinct `words` and known group for each material number with a description."""
    words = array_distinct(
        regexp_extract_all(lower("description"), lit(_WORD_PATTERN), 0)
    )
    return (
        materials.groupBy(MATERIAL)
        .agg(
            F.min(array_min(descriptions_of_material())).alias("description"),
            F.min(null_if_empty(MATERIAL_GROUP)).alias("known_group"),
        )
        .dropna(subset=[MATERIAL, "description"])
        .select(MATERIAL, "known_group", words.alias("words"))
    )


def _compute_word_votes(training: DataFrame) -> DataFrame:
    """Compute `votes` per word and group from the group's squared share of the word's occurrences.

    Adding one to the denominator down-weights rare words. Votes are scaled to integers so that
    floating-point summation order cannot affect ties.
    """
    word_counts = (
        training.selectExpr("group", "explode(words) AS word")
        .groupBy("word", "group")
        .count()
    )
    return (
        with_group_totals(word_counts, ["word"], {"total": F.sum("count")})
        .withColumn("share", expr("count / (total + 1)"))
        .filter(col("share") >= MIN_INFORMATIVE_SHARE)
        .selectExpr("word", "group", "bigint(share * share * 1e6) AS votes")
    )
