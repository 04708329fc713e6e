"""Invoice analyses: agreement utilization, missed opportunities and best-selling materials."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    inline,
    lit,
    struct,
)

from pricepact.columns import (
    AGREEMENT,
    CLASS_OF_TRADE,
    CUSTOMER,
    INVOICE_DATE,
    MATERIAL,
    NET_VALUE,
    PLANT,
    QUANTITY,
)
from pricepact.functions.codes import null_if_empty, is_non_empty
from pricepact.functions.dates import format_erp_date, parse_date
from pricepact.functions.prices import money_sum
from pricepact.operators.joins import join_aggregate, semi_join, triangle_join
from pricepact.operators.ranking import top_n_per_group


def compute_utilization(lines: DataFrame, agreements: DataFrame) -> DataFrame:
    """Summarize sales per agreement, including unused agreements and those without a header."""
    usage_stats = (
        lines.filter(is_non_empty(AGREEMENT))
        .groupBy(AGREEMENT)
        .agg(
            count("*").alias("line_count"),
            count_distinct(CUSTOMER).alias("customer_count"),
            count_distinct(MATERIAL).alias("material_count"),
            F.sum(NET_VALUE).alias("net_value"),
            F.max(parse_date(INVOICE_DATE)).alias("last_date"),
        )
    )
    headers = agreements.selectExpr(
        f"agreement_knuma AS {AGREEMENT}", "true AS has_header"
    )
    return (
        headers.join(usage_stats, AGREEMENT, "full")
        .fillna(False)
        .fillna(0)
        .withColumn("last_invoice_day", format_erp_date(col("last_date")))
        .drop("last_date")
    )


def aggregate_off_agreement_purchases(lines: DataFrame) -> DataFrame:
    """Return the line count and quantity of off-agreement purchases per customer and material."""
    return (
        lines.filter((col(QUANTITY) > 0) & null_if_empty(AGREEMENT).isNull())
        .dropna(subset=[CUSTOMER, MATERIAL])
        .groupBy(CUSTOMER, MATERIAL)
        .agg(count("*").alias("line_count"), F.sum(QUANTITY).alias("quantity"))
    )


def find_agreement_opportunities(
    purchases: DataFrame, holdings: DataFrame, costs: DataFrame
) -> DataFrame:
    """Return purchases currently eligible for an agreement, with the cheapest one for each."""
    customer_agreements = holdings.select(CUSTOMER, AGREEMENT)
    return (
        triangle_join(
            purchases, costs, customer_agreements, (CUSTOMER, MATERIAL, AGREEMENT)
        )
        .groupBy(*purchases.columns)
        .agg(F.min(struct("cost", AGREEMENT)).alias("best"))
        .selectExpr(
            *purchases.columns, f"best.{AGREEMENT}", "double(best.cost) AS piece_cost"
        )
    )


def rank_best_sellers(
    lines: DataFrame, accounts: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` materials by net value per class of trade, with their customer counts."""
    trade_classes = accounts.filter(is_non_empty(CLASS_OF_TRADE)).select(
        CUSTOMER, CLASS_OF_TRADE
    )
    totals = (
        lines.dropna(subset=[CUSTOMER, MATERIAL, NET_VALUE])
        .groupBy(CUSTOMER, MATERIAL)
        .agg(F.sum(NET_VALUE).alias("net_value"))
        .join(trade_classes, CUSTOMER)
        .groupBy(CLASS_OF_TRADE, MATERIAL)
        .agg(
            money_sum("net_value").alias("net_value"),
            count("*").alias("customer_count"),
        )
    )
    ranked = top_n_per_group(
        totals, [CLASS_OF_TRADE], [desc("net_value"), MATERIAL], top_n
    )
    return ranked.select(
        CLASS_OF_TRADE, "position", MATERIAL, "net_value", "customer_count"
    )


def with_agreement_count(
    materials: DataFrame, material_eligibility: DataFrame
) -> DataFrame:
    """Add the number of distinct agreements that price each row's material."""
    matched_eligibility = semi_join(material_eligibility, materials, [MATERIAL])
    counts = matched_eligibility.groupBy(MATERIAL).agg(
        count_distinct(AGREEMENT).alias("agreement_count")
    )
    return join_aggregate(materials, counts, [MATERIAL], "left").select(
        *materials.columns, coalesce("agreement_count", lit(0)).alias("agreement_count")
    )


def find_frequent_materials(
    lines: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find materials that account for at least `min_share` of a plant's rows, in a single pass.

    Each task keeps a frequent-items sketch per plant, so only sketches are shuffled. Counts are
    accurate to within `max_error` times the plant's row count, so materials within that margin
    below `min_share` may also be returned.
    """
    share_threshold = min_share - max_error
    # A sketch that tracks m items has an error of at most 3.5 / m of the row count.
    max_items_tracked = math.ceil(3.5 / max_error)
    top_k = math.ceil(1 / (share_threshold - max_error))
    return (
        lines.dropna(subset=[PLANT, MATERIAL])
        .groupBy(PLANT)
        .agg(
            count("*").alias("plant_rows"),
            expr(f"approx_top_k({MATERIAL}, {top_k}, {max_items_tracked}) AS frequent"),
        )
        .select(PLANT, "plant_rows", inline("frequent"))
        .filter(col("count") >= col("plant_rows") * share_threshold)
        .selectExpr(PLANT, f"item AS {MATERIAL}", "plant_rows", "count AS row_estimate")
    )
