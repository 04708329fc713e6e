"""Quote analysis for pricing specialists: best agreements, coverage gaps and recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, min_by, when

from pricepact.columns import AGREEMENT, CUSTOMER, MATERIAL, PROJECT
from pricepact.operators.baskets import find_top_cooccurrences
from pricepact.operators.cover import greedy_set_cover
from pricepact.operators.joins import join_aggregate, fan_out_join, semi_join, union_all
from pricepact.operators.ranking import top_n_per_group
from pricepact.plans.nightly.pricing import get_lowest_costs
from pricepact.plans.quotes.matching import Matches
from pricepact.plans.quotes.requests import Requests

MAX_SUGGESTIONS = 5


def find_best_agreements(matches: Matches) -> DataFrame:
    """Return the cheapest agreement and the runner-up cost per request, customer and material."""
    quote_keys = [PROJECT, CUSTOMER, MATERIAL]
    holders_df = matches.holders.select(PROJECT, AGREEMENT, CUSTOMER).distinct()
    offers_df = fan_out_join(
        get_lowest_costs(matches.terms, PROJECT), holders_df, [PROJECT, AGREEMENT]
    )
    top_two_df = (
        top_n_per_group(offers_df, quote_keys, ["cost", AGREEMENT], 2)
        .groupBy(quote_keys)
        .agg(
            min_by(AGREEMENT, "position").alias(AGREEMENT),
            F.min("cost").cast("double").alias("piece_cost"),
            expr("double(max(if(position = 2, cost, NULL))) AS runner_up_cost"),
        )
    )
    return top_two_df.join(
        offers_df.groupBy(quote_keys).agg(count("*").alias("agreement_count")),
        quote_keys,
    )


def compare_cost_to_stock(
    rate_stats_df: DataFrame, stock_stats_df: DataFrame
) -> DataFrame:
    """Compare the lowest agreed unit cost to the mean stock cost per request and material."""
    agreed_cost_df = rate_stats_df.filter(
        "min_rate > 0 AND common_per_spa > 0"
    ).selectExpr(PROJECT, MATERIAL, "min_rate / common_per_spa AS agreed_cost")
    stock_cost_df = stock_stats_df.filter(
        "avg_stock_price > 0 AND common_per_stock > 0"
    ).selectExpr(PROJECT, MATERIAL, "avg_stock_price / common_per_stock AS stock_cost")
    return agreed_cost_df.join(stock_cost_df, [PROJECT, MATERIAL]).withColumn(
        "cost_ratio", col("agreed_cost") / col("stock_cost")
    )


def find_coverage_gaps(
    matches: Matches, known_df: DataFrame, covered_df: DataFrame
) -> DataFrame:
    """Return each unmatched requested material with a reason code.

    `known_df` lists all existing materials, and `covered_df` lists those covered by a condition.
    """
    stages_df = union_all(
        df.select(MATERIAL, lit(stage).alias("stage"))
        for stage, df in enumerate((known_df, covered_df, matches.offers))
    )
    max_stage_df = stages_df.groupBy(MATERIAL).agg(F.max("stage").alias("stage"))
    holder_flags_df = matches.holders.select(
        PROJECT, lit(True).alias("has_holders")
    ).distinct()
    matched_df = matches.terms.select(PROJECT, MATERIAL).distinct()
    unmatched_df = (
        matches.requests.materials()
        .distinct()
        .join(matched_df, [PROJECT, MATERIAL], "left_anti")
    )
    reason = (
        when(col("stage").isNull(), "unknown_material")
        .when(col("stage") == 0, "no_condition")
        .when(col("stage") == 1, "not_priced")
        .when(col("has_holders").isNull(), "no_eligible_customer")
        .otherwise("other_customers_only")
    )
    enriched_df = join_aggregate(
        join_aggregate(unmatched_df, max_stage_df, [MATERIAL], "left"),
        holder_flags_df,
        [PROJECT],
        "left",
    )
    return enriched_df.select(PROJECT, MATERIAL, reason.alias("reason"))


def compute_agreement_set_cover(matches: Matches) -> DataFrame:
    """Greedily select a small set of agreements that covers each request's matched materials."""
    members_df = matches.terms.select(PROJECT, AGREEMENT, MATERIAL).toDF(
        "problem", "set", "member"
    )
    return greedy_set_cover(members_df).toDF(
        PROJECT, "pick", AGREEMENT, "new_materials"
    )


def find_co_quoted_materials(
    requests: Requests, materials_df: DataFrame, top_n: int = MAX_SUGGESTIONS
) -> DataFrame:
    """Return the materials most often requested with each material (minimum two co-occurrences)."""
    known_df = semi_join(requests.materials(), materials_df, [MATERIAL])
    cooccurrences_df = find_top_cooccurrences(
        known_df.select(PROJECT, MATERIAL).toDF("basket", "item"), top_n
    )
    return cooccurrences_df.selectExpr(
        f"item AS {MATERIAL}",
        "position",
        "partner AS partner_matnr",
        "together AS together_count",
        "together / baskets AS confidence",
    )
