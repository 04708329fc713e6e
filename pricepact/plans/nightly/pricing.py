"""Compute material eligibility: the net rate for each agreement and material.

One condition can fan out to hundreds of materials, so rates and texts are joined to the conditions
first. Only list prices, which depend on the material, are joined after the fan-out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    concat_ws,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    when,
)

from pricepact.columns import AGREEMENT, MATERIAL, PRICE_LIST, RATE, RECORD, UNIT
from pricepact.functions.dates import in_force
from pricepact.functions.prices import is_valid_price, exact_price_per_piece
from pricepact.operators.joins import (
    fan_out_join,
    has_hot_key,
    sort_by_keys,
    bloom_prefilter,
    optional_join,
    sorted_left_join,
    with_group_totals,
)
from pricepact.operators.lookups import decode_codes
from pricepact.plans.nightly.conditions import (
    MATCH_COLUMNS,
    MATCH_KEY,
    PRICING_DATE,
    match_materials,
)
from pricepact.rules import NO_DATE
from pricepact.sources.scratch import stored

# Condition types for agreement rates and list prices, and the calculation type for percentages.
AGREEMENT_RATE_TYPES = ("Z008", "Z009", "Z011", "Z013")
LIST_PRICE_TYPE = "ZLIS"
PERCENT = "A"

# Standard price lists, and the source tables for those, for all other lists and for their archive.
STANDARD_LISTS = ("L", "A", "B")
STANDARD_SOURCE = "A729"
OTHER_SOURCE = "A942"
ARCHIVE_SOURCE = "A944"

# Price list to use when a material needs a single list price.
MAIN_LIST = "L"

CALCULATION = "calculation_type_krech"
PRICE_KEY = (MATERIAL, PRICE_LIST, "test_date")
_TITLE_COLUMNS = ("description_botext", "external_description_abrex")


def is_percent() -> Column:
    """Return a predicate for rates that are a percentage off the list price, not a flat amount."""
    return col(CALCULATION) == PERCENT


def pricing_day(run_day: str | Column) -> Column:
    """Return the list price lookup date: the condition's pricing date, or `run_day` if unset."""
    return when(col(PRICING_DATE) == NO_DATE, run_day).otherwise(col(PRICING_DATE))


def filter_agreement_rates(rates: DataFrame) -> DataFrame:
    """Return the non-zero agreement rates that have a calculation type."""
    return rates.filter(
        col("condition_type_kschl").isin(*AGREEMENT_RATE_TYPES)
        & (col(RATE) != 0)
        & col(CALCULATION).isNotNull()
    ).select(RECORD, CALCULATION, UNIT, RATE)


def filter_list_rates(rates: DataFrame) -> DataFrame:
    """Return the non-zero list price rates."""
    is_list_price = (col("condition_type_kschl") == LIST_PRICE_TYPE) & (col(RATE) != 0)
    return rates.filter(is_list_price).select(RECORD, CALCULATION, UNIT, RATE)


def rated_conditions(
    conditions: DataFrame, rates: DataFrame, run_day: str
) -> DataFrame:
    """Join keyed conditions to rates, adding `percentage` and the list price date for discounts."""
    # The ERP stores percentages in thousandths.
    fraction = expr(f"cast({RATE} * 0.001 AS decimal(11,5))")
    return conditions.join(filter_agreement_rates(rates), RECORD).select(
        "*",
        when(is_percent(), fraction).alias("percentage"),
        when(is_percent(), pricing_day(run_day)).alias("test_date"),
    )


def with_texts(
    conditions: DataFrame, agreements: DataFrame, code_texts: DataFrame
) -> DataFrame:
    """Enrich rated conditions with the condition type description and agreement titles."""
    headers = agreements.selectExpr(f"agreement_knuma AS {AGREEMENT}", *_TITLE_COLUMNS)
    type_lookup = {"condition_type_desc": ("condition_type", "condition_type_kschl")}
    return decode_codes(
        conditions.join(headers, AGREEMENT, "left"), code_texts, type_lookup
    )


def agreement_terms(conditions: DataFrame, materials: DataFrame) -> DataFrame:
    """Return one row per rated condition and matching material."""
    terms = match_materials(conditions, materials)
    return terms.select(
        *MATCH_COLUMNS, CALCULATION, UNIT, RATE, "percentage", "test_date"
    )


def get_required_price_keys(conditions: DataFrame, materials: DataFrame) -> DataFrame:
    """Return the (material, list, date) keys that discounts need; `frozen` marks fixed dates."""
    is_frozen = (col(PRICING_DATE) != NO_DATE).alias("frozen")
    required_keys = (
        conditions.filter(is_percent())
        .select(*MATCH_KEY, PRICE_LIST, "test_date", is_frozen)
        .dropna()
    )
    expanded = match_materials(required_keys, materials)
    return expanded.groupBy(*PRICE_KEY).agg(bool_or("frozen").alias("frozen"))


def resolve_list_prices(
    required_keys: DataFrame, price_records: DataFrame
) -> DataFrame:
    """Return the valid list price records for each required material, price list and date.

    The archive is a fallback for frozen dates only, used when the current tables have no record.
    If both have matches, each current record is duplicated once per archived record.
    """
    is_archived = col("r_source") == ARCHIVE_SOURCE
    is_standard = col(PRICE_LIST).isin(*STANDARD_LISTS)
    is_current = col("r_source") == when(is_standard, STANDARD_SOURCE).otherwise(
        OTHER_SOURCE
    )
    records = price_records.withColumnRenamed("source", "r_source").filter(
        is_current | is_archived
    )
    matched = (
        fan_out_join(records, required_keys, [MATERIAL, PRICE_LIST])
        .filter(in_force(col("test_date")) & (col("frozen") | ~is_archived))
        .select(*PRICE_KEY, RECORD, "r_source")
    )
    is_skewed = has_hot_key(price_records, [MATERIAL, PRICE_LIST])
    aggregates = {
        "_archived": count_if(is_archived),
        "_archive_only": bool_and(is_archived),
    }
    num_copies = when(is_archived, 1).otherwise(greatest("_archived", lit(1)))
    return (
        with_group_totals(matched.distinct(), PRICE_KEY, aggregates, is_skewed)
        .filter(col("_archive_only") | ~is_archived)
        .withColumn("_copy", explode(sequence(lit(1), num_copies)))
        .select(*matched.columns)
    )


def list_prices(resolved_records: DataFrame, rates: DataFrame) -> DataFrame:
    """Join resolved records to their list price rates, dropping unmatched records."""
    return resolved_records.join(filter_list_rates(rates), RECORD)


def material_eligibility(
    conditions: DataFrame,
    materials: DataFrame,
    prices: DataFrame,
    by_material: bool = False,
) -> DataFrame:
    """Expand rated conditions and their texts to matching materials and compute `net_rate`.

    A percentage discount takes its record, calculation type and unit from the matching list price
    and is dropped if there is none. A flat rate has a null lookup date, so it never matches a list
    price. If `by_material` is set, the output is sorted by material.
    """
    override_cols = (RECORD, CALCULATION, UNIT)
    price_lookup = prices.selectExpr(
        *PRICE_KEY,
        "r_source",
        f"{RATE} AS price",
        *(f"{name} AS _{name}" for name in override_cols),
    )
    price_exprs = {
        name: expr(f"nvl2(price, _{name}, {name})") for name in override_cols
    }
    price_exprs["source"] = concat_ws("-", "source", "r_source")
    price_exprs["net_rate"] = expr(f"coalesce(price * (1 - percentage), {RATE})").cast(
        "decimal(24,7)"
    )
    price_cols = (CALCULATION, UNIT, "percentage", "price", "net_rate")
    terms = match_materials(conditions, materials)
    price_lookup = stored(price_lookup)
    join_sides = (
        (price_lookup, PRICE_KEY),
        (conditions, MATCH_KEY),
        (materials, [MATERIAL]),
    )
    use_sorted_join = by_material and not any(has_hot_key(*side) for side in join_sides)
    join_fn = sorted_left_join if use_sorted_join else optional_join
    eligibility = (
        join_fn(
            bloom_prefilter(terms, price_lookup, PRICE_KEY), price_lookup, PRICE_KEY
        )
        .filter(~is_percent() | col("price").isNotNull())
        .withColumns(price_exprs)
        .select(*MATCH_COLUMNS, *price_cols, "condition_type_desc", *_TITLE_COLUMNS)
    )
    return (
        sort_by_keys(eligibility, [MATERIAL])
        if by_material and not use_sorted_join
        else eligibility
    )


def get_lowest_costs(eligibility: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the exact lowest positive per-piece `cost` by agreement, material and `extra_keys`."""
    return (
        eligibility.filter(is_valid_price("net_rate", UNIT))
        .dropna(subset=[AGREEMENT, MATERIAL])
        .groupBy(*extra_keys, AGREEMENT, MATERIAL)
        .agg(F.min(exact_price_per_piece("net_rate", UNIT)).alias("cost"))
    )
