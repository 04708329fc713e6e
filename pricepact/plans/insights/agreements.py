"""Analyses across all agreements: size, coverage, rates and overlaps.

These metrics describe the join of all customers and all materials. Each is computed from the two
eligibility tables without materializing that join.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from pricepact.columns import (
    AGREEMENT,
    CUSTOMER,
    MATERIAL,
    ELIGIBILITY_TYPE,
    SUPPLIER,
    UNIT,
    VALID_TO,
)
from pricepact.functions.prices import is_valid_price, price_per_piece
from pricepact.operators.joins import join_aggregate, union_all
from pricepact.operators.ranking import values_at_ranks
from pricepact.operators.sets import set_fingerprint, find_similar_sets
from pricepact.plans.quotes.requests import ATTRIBUTES
from pricepact.plans.quotes.statistics import summarize_rates
from pricepact.rules import DIRECT, DISTRICT, HIERARCHY, OFFICE
from pricepact.sources.scratch import stored

_ELIGIBILITY_COUNT_COLUMNS = {
    "direct_count": DIRECT,
    "hierarchy_count": HIERARCHY,
    "district_count": DISTRICT,
    "office_count": OFFICE,
}

# A sketch of 2^13 registers takes 4 KB and has a standard error of about 1.2%.
_SKETCH_PRECISION = 13


def build_pick_lists(holders: DataFrame) -> DataFrame:
    """Return each attribute value a request can select, with its customer and agreement counts."""
    attribute_map = create_map(
        *(
            expr
            for key, column in ATTRIBUTES.items()
            for expr in (lit(key), col(column))
        )
    )
    return (
        holders.select(
            CUSTOMER, AGREEMENT, explode(attribute_map).alias("attribute", "value")
        )
        .dropna(subset=["value"])
        .groupBy("attribute", "value")
        .agg(
            count_distinct(CUSTOMER).alias("customer_count"),
            count_distinct(AGREEMENT).alias("agreement_count"),
        )
    )


def compute_join_size(holders: DataFrame, offers: DataFrame) -> DataFrame:
    """Count the rows and distinct pairs each agreement would add to the customer-material join."""

    def count_by_agreement(df: DataFrame, prefix: str, key: str) -> DataFrame:
        return (
            df.dropna(subset=[AGREEMENT])
            .groupBy(AGREEMENT)
            .agg(
                count("*").alias(f"{prefix}_rows"),
                count_distinct(key).alias(f"{prefix}_count"),
            )
        )

    customers = count_by_agreement(holders, "customer", CUSTOMER)
    materials = count_by_agreement(offers, "material", MATERIAL)
    counts = customers.join(materials, AGREEMENT, "full")
    return counts.fillna(0).selectExpr(
        AGREEMENT,
        "customer_rows",
        "material_rows",
        "customer_rows * material_rows AS joined_rows",
        "customer_count",
        "material_count",
        "customer_count * material_count AS pair_count",
    )


def compute_customer_weighted_rates(holders: DataFrame, offers: DataFrame) -> DataFrame:
    """Summarize agreed rates per material, weighting each agreement by its customer row count."""
    summary = summarize_rates(stored(_with_holder_counts(offers, holders)), [MATERIAL])
    rate_cols = ("common_per_spa", "min_rate", "avg_rate", "max_rate")
    return summary.select(MATERIAL, "pair_count", "agreement_count", *rate_cols)


def compute_cost_quantiles(holders: DataFrame, offers: DataFrame) -> DataFrame:
    """Compute each material's p10, p50 and p90 cost per piece, weighted by customer row count."""
    costs = _with_holder_counts(
        offers.filter(is_valid_price("net_rate", UNIT)), holders
    ).withColumn("cost", price_per_piece("net_rate", UNIT))
    ranks = {
        f"p{pct}_cost": F.expr(f"(total * {pct} + 99) DIV 100") for pct in (10, 50, 90)
    }
    quantiles = values_at_ranks(costs, [MATERIAL], "cost", col("holder_rows"), ranks)
    return quantiles.withColumnRenamed("total", "pair_count")


def compute_customer_coverage(
    customers: DataFrame, holders: DataFrame, offers: DataFrame
) -> DataFrame:
    """Count agreements per customer: total, by eligibility type, with multiple types, and priced."""
    eligibility_flags = (
        F.max((col(ELIGIBILITY_TYPE) == eligibility_type).cast("int")).alias(name)
        for name, eligibility_type in _ELIGIBILITY_COUNT_COLUMNS.items()
    )
    priced = offers.select(AGREEMENT, lit(True).alias("priced")).distinct()
    customer_agreements = join_aggregate(
        holders.groupBy(CUSTOMER, AGREEMENT).agg(*eligibility_flags),
        priced,
        [AGREEMENT],
        "left",
    )
    counts = customer_agreements.groupBy(CUSTOMER).agg(
        count("*").alias("agreement_count"),
        *(F.sum(name).alias(name) for name in _ELIGIBILITY_COUNT_COLUMNS),
        count_if(sum(map(col, _ELIGIBILITY_COUNT_COLUMNS)) > 1).alias(
            "multi_route_count"
        ),
        count("priced").alias("priced_count"),
    )
    return (
        customers.select(CUSTOMER).distinct().join(counts, CUSTOMER, "left").fillna(0)
    )


def estimate_materials_per_customer(holders: DataFrame, offers: DataFrame) -> DataFrame:
    """Estimate how many distinct materials each customer can buy under an agreement.

    Builds one HyperLogLog sketch of materials per agreement, then merges the sketches once for all
    customers who hold the same set of agreements.
    """
    sketches = stored(
        offers.dropna(subset=[AGREEMENT, MATERIAL])
        .groupBy(AGREEMENT)
        .agg(hll_sketch_agg(xxhash64(MATERIAL), _SKETCH_PRECISION).alias("sketch"))
    )
    customer_agreements = holders.select(CUSTOMER, AGREEMENT).distinct()
    customer_agreements = stored(
        customer_agreements.join(sketches, AGREEMENT, "left_semi")
    )
    portfolios = customer_agreements.groupBy(CUSTOMER).agg(
        set_fingerprint(AGREEMENT).alias("portfolio"),
        count("*").alias("agreement_count"),
    )
    representative_customers = portfolios.groupBy("portfolio").agg(
        F.min(CUSTOMER).alias(CUSTOMER)
    )
    material_counts = (
        customer_agreements.join(representative_customers, CUSTOMER)
        .join(sketches, AGREEMENT)
        .groupBy("portfolio")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("material_count"))
    )
    return join_aggregate(portfolios, material_counts, ["portfolio"]).drop("portfolio")


def find_expiring_agreements(
    holders: DataFrame, offers: DataFrame, cutoff_date: str
) -> DataFrame:
    """Find usable agreements expiring by `cutoff_date`, with affected customer and material counts.

    An agreement expires when either its customer or its material eligibility ends.
    `uncovered_count` counts its materials that no usable agreement offers beyond the cutoff.
    """
    customers = holders.groupBy(AGREEMENT).agg(
        F.max("customer_valid_to").alias("held_to"),
        count_distinct(CUSTOMER).alias("customer_count"),
    )
    offer_end_dates = stored(
        offers.groupBy(AGREEMENT, MATERIAL).agg(F.max(VALID_TO).alias("offered_to"))
    )
    usable_agreements = stored(
        offer_end_dates.groupBy(AGREEMENT)
        .agg(F.max("offered_to").alias("offered_to"))
        .join(customers, AGREEMENT)
        .selectExpr(
            AGREEMENT, "least(held_to, offered_to) AS last_day", "customer_count"
        )
    )
    is_expiring = col("last_day") <= cutoff_date
    remaining_offers = offer_end_dates.join(
        usable_agreements.filter(~is_expiring), AGREEMENT
    )
    covered_materials = remaining_offers.select(
        MATERIAL, lit(True).alias("lasts")
    ).distinct()
    expiring_offers = offer_end_dates.join(
        usable_agreements.filter(is_expiring), AGREEMENT
    )
    return (
        join_aggregate(expiring_offers, covered_materials, [MATERIAL], "left")
        .groupBy(AGREEMENT, "last_day", "customer_count")
        .agg(
            count(MATERIAL).alias("material_count"),
            (count(MATERIAL) - count("lasts")).alias("uncovered_count"),
        )
    )


def summarize_supplier_discounts(offers: DataFrame) -> DataFrame:
    """Summarize coverage and discounts by supplier and eligibility type, with rollup totals."""
    group_cols = [SUPPLIER, "eligibility_type"]
    offers = stored(offers.select(*group_cols, AGREEMENT, MATERIAL, "percentage"))
    measures = (
        count("*").alias("row_count"),
        count_distinct(AGREEMENT).alias("agreement_count"),
        count_distinct(MATERIAL).alias("material_count"),
        count("percentage").alias("percent_rows"),
        F.expr(
            "try_divide(double(sum(percentage)), count(percentage)) AS avg_percentage"
        ),
    )
    level = when(grouping("eligibility_type") == 0, "detail").otherwise("supplier")
    grouped = offers.groupingSets([group_cols, group_cols[:1]], *group_cols)
    by_supplier = grouped.agg(level.alias("level"), *measures)
    # A rollup returns no total row for empty input, whereas a global aggregate does.
    total = offers.agg(lit("total").alias("level"), *measures)
    return union_all([by_supplier, total]).select(
        "level", *group_cols, *total.columns[1:]
    )


def find_cost_changes(old_costs: DataFrame, new_costs: DataFrame) -> DataFrame:
    """Find changes in the lowest cost per agreement and material between two daily snapshots."""
    change_type = (
        when(col("old_cost").isNull(), "added")
        .when(col("new_cost").isNull(), "removed")
        .when(col("new_cost") > col("old_cost"), "up")
        .otherwise("down")
    )
    return (
        old_costs.withColumnRenamed("cost", "old_cost")
        .join(
            new_costs.withColumnRenamed("cost", "new_cost"),
            [AGREEMENT, MATERIAL],
            "full",
        )
        .filter("old_cost IS DISTINCT FROM new_cost")
        .select(
            AGREEMENT,
            MATERIAL,
            change_type.alias("change"),
            col("old_cost").cast("double"),
            col("new_cost").cast("double"),
        )
    )


def find_similar_agreements(
    offers: DataFrame, threshold: Fraction = Fraction(4, 5), min_materials: int = 5
) -> DataFrame:
    """Find pairs of agreements whose material sets have Jaccard similarity >= `threshold`."""
    members = offers.select(AGREEMENT, MATERIAL).dropna().toDF("set", "member")
    return find_similar_sets(members, threshold, min_materials).withColumnsRenamed(
        {"first": "first_agreement", "second": "second_agreement"}
    )


def _with_holder_counts(offers: DataFrame, holders: DataFrame) -> DataFrame:
    """Add each agreement's `holder_rows` to its offers, dropping those with no material or holder."""
    weights = holders.groupBy(AGREEMENT).agg(count("*").alias("holder_rows"))
    rates = offers.dropna(subset=[MATERIAL]).select(
        AGREEMENT, MATERIAL, "net_rate", UNIT
    )
    return join_aggregate(rates, weights, [AGREEMENT])
