"""Agreed rate and stock cost statistics for each requested material."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, when

from pricepact.columns import (
    AGREEMENT,
    CUSTOMER,
    DELIVERING_PLANT,
    MATERIAL,
    PLANT,
    PROJECT,
    UNIT,
)
from pricepact.functions.prices import exact_price_per_piece, price_per_piece
from pricepact.operators.joins import semi_join
from pricepact.operators.ranking import most_frequent
from pricepact.plans.nightly.stock import STOCK_PRICE
from pricepact.plans.quotes.matching import Matches

RATE_STAT_COLUMNS = (
    "agreement_count",
    "rate_count",
    "min_rate",
    "avg_rate",
    "max_rate",
    "common_per_spa",
)
STOCK_STAT_COLUMNS = (
    "min_stock_price",
    "avg_stock_price",
    "max_stock_price",
    "common_per_stock",
)


def summarize_rates(terms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate net rates by `keys` in their most frequent unit, weighting terms by `holder_rows`.

    Rates are aggregated per piece and converted afterwards to avoid joining the most frequent
    unit back to every row.
    """
    cost = price_per_piece("net_rate", UNIT)
    weight = col("holder_rows")
    stats_by_unit = terms.groupBy(*keys, UNIT).agg(
        F.sum(weight).alias("pairs"),
        F.min(cost).alias("low"),
        F.max(cost).alias("high"),
        F.sum(cost * weight).alias("amount"),
        F.sum(when(cost.isNotNull(), weight)).alias("rated"),
    )
    cost_stats = stats_by_unit.groupBy(*keys).agg(
        F.sum("pairs").alias("pair_count"),
        most_frequent(UNIT, "pairs").alias("common_per_spa"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        expr("sum(amount) / sum(rated) AS mean"),
    )
    distinct_counts = terms.groupBy(*keys).agg(
        count_distinct(AGREEMENT).alias("agreement_count"),
        count_distinct(exact_price_per_piece("net_rate", UNIT)).alias("costs"),
    )
    return cost_stats.join(distinct_counts, list(keys)).selectExpr(
        *keys,
        "pair_count",
        "agreement_count",
        # A null common unit yields no rates, and a common unit of 0 makes every rate 0.
        "CASE WHEN common_per_spa IS NULL THEN 0 WHEN common_per_spa = 0 THEN least(costs, 1)"
        " ELSE costs END AS rate_count",
        "least(low * common_per_spa, high * common_per_spa) AS min_rate",
        "least(greatest(mean, low), high) * common_per_spa AS avg_rate",
        "greatest(low * common_per_spa, high * common_per_spa) AS max_rate",
        "common_per_spa",
    )


def compute_rate_stats(matches: Matches) -> DataFrame:
    """Aggregate agreed rates per request and material, weighting the mean by customers and routes."""
    keys = [PROJECT, MATERIAL]
    return summarize_rates(matches.terms, keys).select(*keys, *RATE_STAT_COLUMNS)


def compute_stock_stats(matches: Matches, stock_cost: DataFrame) -> DataFrame:
    """Aggregate stock costs per request and material at the plants of the request's matched customers."""
    agreement_plants = matches.holders.select(
        PROJECT, AGREEMENT, col(DELIVERING_PLANT).alias(PLANT)
    )
    matched_plants = replace(
        matches, holders=agreement_plants.distinct()
    ).matched_holders()
    stats_by_plant = (
        matches.requests.narrow(stock_cost)
        .groupBy(MATERIAL, PLANT, "common_per_stock")
        .agg(
            F.min(STOCK_PRICE).alias("low"),
            F.max(STOCK_PRICE).alias("high"),
            F.sum(STOCK_PRICE).alias("amount"),
            count(STOCK_PRICE).alias("priced"),
        )
    )
    requested_stock = (
        matches.requests.materials().distinct().join(stats_by_plant, MATERIAL)
    )
    return (
        semi_join(requested_stock, matched_plants, [PROJECT, PLANT])
        .groupBy(PROJECT, MATERIAL, "common_per_stock")
        .agg(
            F.min("low").alias("min_stock_price"),
            expr("try_divide(sum(amount), sum(priced)) AS avg_stock_price"),
            F.max("high").alias("max_stock_price"),
        )
        .select(PROJECT, MATERIAL, *STOCK_STAT_COLUMNS)
    )


def count_matches(matches: Matches) -> DataFrame:
    """Return each request's status with its match, customer, material and agreement counts."""
    term_counts = matches.terms.groupBy(PROJECT).agg(
        F.sum("holder_rows").alias("match_count"),
        count_distinct(MATERIAL).alias("material_count"),
        count_distinct(AGREEMENT).alias("agreement_count"),
    )
    customer_counts = (
        matches.matched_holders()
        .groupBy(PROJECT)
        .agg(count_distinct(CUSTOMER).alias("customer_count"))
    )
    count_columns = [
        "match_count",
        "customer_count",
        "material_count",
        "agreement_count",
    ]
    return (
        matches.requests.headers.join(
            term_counts.join(customer_counts, PROJECT), PROJECT, "left"
        )
        .select(PROJECT, "status", *count_columns)
        .fillna(0, count_columns)
    )
