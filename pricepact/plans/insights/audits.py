"""Data quality audits explaining which rows the nightly joins silently drop or duplicate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    struct,
    when,
)

from pricepact.columns import (
    AGREEMENT,
    CUSTOMER,
    MATERIAL,
    ORGANIZATION,
    PARENT,
    PRICE_LIST,
    RECORD,
)
from pricepact.functions.codes import is_non_empty
from pricepact.functions.dates import in_force
from pricepact.operators.joins import join_aggregate, semi_join, union_all
from pricepact.operators.ranking import medians
from pricepact.plans.nightly.conditions import (
    MATCH_KEY,
    keyed_conditions,
    explode_material_match_keys,
    passes_source_rule,
)
from pricepact.plans.nightly.pricing import (
    PRICE_KEY,
    filter_agreement_rates,
    is_percent,
    list_prices,
    pricing_day,
)
from pricepact.plans.nightly.stock import STOCK_PRICE
from pricepact.plans.nightly.tables import NightlyTables
from pricepact.sources.extracts import Extracts
from pricepact.sources.scratch import stored

PUBLISHED = "published"

# Maps each referenced (table, key) to the (table, column) pairs that reference it.
FOREIGN_KEYS = {
    ("agreements", "agreement_knuma"): [("agreement_conditions", AGREEMENT)],
    ("condition_rates", RECORD): [
        ("agreement_conditions", RECORD),
        ("price_records", RECORD),
    ],
    ("materials", MATERIAL): [
        ("agreement_conditions", MATERIAL),
        ("price_records", MATERIAL),
        ("stock_valuations", MATERIAL),
        ("invoice_lines", MATERIAL),
    ],
    ("customer_accounts", CUSTOMER): [
        ("agreement_scopes", CUSTOMER),
        ("hierarchy_links", PARENT),
        ("invoice_lines", CUSTOMER),
    ],
}

# Floating-point error from unit conversion must not push a price at the threshold past it.
_ROUNDING_TOLERANCE = 1 + 1e-14


def classify_conditions(tables: NightlyTables) -> DataFrame:
    """Label each condition with its `outcome`: 'published', or the first rule that drops it."""
    conditions = tables.extracts["agreement_conditions"]
    filter_outcome = (
        when(~col(ORGANIZATION).eqNullSafe(tables.organization), "other_organization")
        .when(~in_force(tables.run_day).eqNullSafe(True), "not_in_force")
        .when(~passes_source_rule().eqNullSafe(True), "source_rule")
    )
    labeled = conditions.withColumn("outcome", filter_outcome)
    active = labeled.filter("outcome IS NULL").drop("outcome")
    # Record numbers are not unique, so use all columns to identify an active condition.
    active = active.withColumn("_condition", struct("*"))
    pricing_outcome = (
        when(col("priced"), PUBLISHED)
        .when(col("rated"), "no_list_price")
        .when(col("matched"), "no_rate")
        .otherwise("no_material")
    )
    with_rate_flags = join_aggregate(
        active,
        _check_rate_availability(active.distinct(), tables),
        ["_condition"],
        "left",
    )
    return labeled.filter("outcome IS NOT NULL").unionByName(
        with_rate_flags.select(*conditions.columns, pricing_outcome.alias("outcome"))
    )


def _check_rate_availability(
    active_conditions: DataFrame, tables: NightlyTables
) -> DataFrame:
    """Flag whether each `_condition` that matches a material has a rate and yields a net rate.

    The checks run on match keys to avoid expanding conditions to one row per material.
    """
    materials = tables.extracts["materials"]
    list_price_key = [*MATCH_KEY, PRICE_LIST, "test_date"]
    priced_keys = (
        tables.list_prices(tables.rated_conditions()).select(*PRICE_KEY).distinct()
    )
    listed_keys = (
        explode_material_match_keys(
            materials.join(priced_keys, MATERIAL), PRICE_LIST, "test_date"
        )
        .select(*list_price_key, lit(True).alias("listed"))
        .distinct()
    )
    rate_types = (
        filter_agreement_rates(tables.extracts["condition_rates"])
        .groupBy(RECORD)
        .agg(bool_or(~is_percent()).alias("has_amount"))
    )
    keyed = keyed_conditions(active_conditions, tables.extracts["agreement_scopes"])
    matched = semi_join(keyed, explode_material_match_keys(materials), MATCH_KEY)
    with_pricing_date = matched.withColumn("test_date", pricing_day(tables.run_day))
    return (
        join_aggregate(
            join_aggregate(with_pricing_date, rate_types, [RECORD], "left"),
            listed_keys,
            list_price_key,
            "left",
        )
        .groupBy("_condition")
        .agg(
            lit(True).alias("matched"),
            expr("bool_or(has_amount IS NOT NULL) AS rated"),
            expr(
                "bool_or(has_amount OR (has_amount IS NOT NULL AND listed)) AS priced"
            ),
        )
    )


def summarize_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count conditions and distinct agreements by source and outcome."""
    return outcomes.groupBy("source", "outcome").agg(
        count("*").alias("row_count"),
        count_distinct(AGREEMENT).alias("agreement_count"),
    )


def find_unpriced_terms(
    terms: DataFrame, resolution: DataFrame, rates: DataFrame
) -> DataFrame:
    """Find missing list prices that block percentage terms from publication, with the reason."""
    resolution = stored(resolution)
    required_prices = (
        terms.filter(is_percent())
        .groupBy(*PRICE_KEY)
        .agg(
            count("*").alias("term_count"),
            count_distinct(AGREEMENT).alias("agreement_count"),
        )
    )
    priced_keys = list_prices(resolution, rates).select(*PRICE_KEY).distinct()
    resolved_keys = resolution.select(
        *PRICE_KEY, lit(True).alias("has_record")
    ).distinct()
    reason = (
        when(concat(*PRICE_KEY).isNull(), "incomplete")
        .when(col("has_record"), "no_rate")
        .otherwise("no_record")
    )
    return (
        required_prices.join(priced_keys, list(PRICE_KEY), "left_anti")
        .join(resolved_keys, list(PRICE_KEY), "left")
        .select(*PRICE_KEY, reason.alias("reason"), "term_count", "agreement_count")
    )


def check_referential_integrity(extracts: Extracts) -> DataFrame:
    """Count checked rows, orphaned rows and missing keys for each column in `FOREIGN_KEYS`."""
    reference_names, results = [], []
    for (target, key), references in FOREIGN_KEYS.items():
        fk_values = union_all(
            extracts[table].selectExpr(
                f"'{table}.{column}' AS reference", f"{column} AS value"
            )
            for table, column in references
        ).filter(is_non_empty("value"))
        target_keys = (
            extracts[target].selectExpr(f"{key} AS value", "true AS present").distinct()
        )
        results.append(
            fk_values.groupBy("reference", "value")
            .count()
            .join(target_keys, "value", "left")
        )
        reference_names += [f"{table}.{column}" for table, column in references]
    # Add a zero-count row per foreign key so that columns with no values are still reported.
    placeholders = extracts.spark.range(0, 1, 1, 1).select(
        explode(lit(reference_names)).alias("reference"),
        lit(0).alias("count"),
        lit(True).alias("present"),
    )
    return (
        union_all([*results, placeholders])
        .groupBy("reference")
        .agg(
            F.sum("count").alias("checked_rows"),
            expr("sum(if(present, 0, count)) AS missing_rows"),
            expr("count_if(present IS NULL) AS missing_keys"),
        )
    )


def find_stock_outliers(
    stock_cost: DataFrame, factor: int = 3, min_rows: int = 3
) -> DataFrame:
    """Find stock rows priced above `factor` or below 1/`factor` times their material's median."""
    priced = stored(stock_cost.filter(col(STOCK_PRICE) > 0).drop("mrp_type_dismm"))
    median_prices = medians(priced, [MATERIAL], STOCK_PRICE).filter(
        col("total") >= min_rows
    )
    ratio = col(STOCK_PRICE) / col("median")
    threshold = factor * _ROUNDING_TOLERANCE
    return (
        join_aggregate(priced, median_prices, [MATERIAL])
        .filter((ratio > threshold) | (ratio < 1 / threshold))
        .select(
            *priced.columns,
            col("median").alias("median_price"),
            ratio.alias("price_ratio"),
        )
    )
