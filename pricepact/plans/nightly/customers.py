"""Determine which agreements each customer is eligible for, and by which route.

An agreement is granted to a customer, to a node of the pricing hierarchy, or to a class of trade
within a district or a sales office. All four grant types share the same key schema: route,
beneficiary and territory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, inline, when

from pricepact.columns import (
    AGREEMENT,
    CLASS_OF_TRADE,
    CUSTOMER,
    DELIVERING_PLANT,
    ORGANIZATION,
    ELIGIBILITY_TYPE,
    VALID_FROM,
    VALID_TO,
)
from pricepact.functions.codes import null_if_empty, is_non_empty
from pricepact.operators.joins import fan_out_join, union_all
from pricepact.operators.lookups import decode_codes, lookup
from pricepact.plans.nightly.hierarchy import level_column
from pricepact.rules import (
    BENEFICIARY_SCOPE,
    DIRECT,
    DISTRICT,
    HIERARCHY,
    HOME_ORGANIZATION,
    OFFICE,
    TERRITORY_SCOPE,
)
from pricepact.sources.scratch import materialize_concurrently

# Top-level zones of the location hierarchy, which are never rolled up to a parent zone.
TOP_ZONES = (
    "ZAGA",
    "ZCNC",
    "ZCNJ",
    "ZCOH",
    "ZFCA",
    "ZJIL",
    "ZRMN",
    "ZRVA",
    "ZSMO",
    "ZSTX",
    "ZTFL",
    "ZTMA",
    "ZYOH",
)

# Hierarchy levels whose agreements are inherited by descendant customers.
GRANTING_LEVELS = (2, 3, 4)

# Maps each customer master text column to its (code type, code column).
CUSTOMER_TEXTS = {
    "district_name_bztxt": ("district", "sales_district_bzirk"),
    "vertical_mkt_desc": ("vertical_market", "vertical_mkt_attrib_zzbran6"),
    "cot_desc": ("cot", CLASS_OF_TRADE),
    "customer_market_description": ("customer_market", "customer_market_zzmarket"),
    "customer_submarket_description": (
        "customer_submarket",
        "customer_submarket_zzsubmarket",
    ),
}

_ACCOUNT_COLUMNS = (
    CUSTOMER,
    "name_name1",
    "account_group_ktokd",
    CLASS_OF_TRADE,
    "vertical_mkt_attrib_zzbran6",
    "customer_market_zzmarket",
    "customer_submarket_zzsubmarket",
)
_AREA_COLUMNS = (DELIVERING_PLANT, "sales_district_bzirk", "sales_office_vkbur")
MASTER_COLUMNS = (*_ACCOUNT_COLUMNS, *_AREA_COLUMNS, "zone_zzone", *CUSTOMER_TEXTS)

ROUTE_KEY = (ELIGIBILITY_TYPE, "beneficiary", "territory")
_HEADER_COLUMNS = (AGREEMENT, "customer_valid_from", "customer_valid_to")


def get_served_customers(
    accounts: DataFrame, organization: str = HOME_ORGANIZATION
) -> DataFrame:
    """Return one row per account and sales area in the organization."""
    return (
        accounts.select(*_ACCOUNT_COLUMNS, inline("sales_areas"))
        .filter(col(ORGANIZATION) == organization)
        .select(*_ACCOUNT_COLUMNS, *_AREA_COLUMNS)
    )


def get_zone_parents(
    code_texts: DataFrame, top_zones: Sequence[str] = TOP_ZONES
) -> DataFrame:
    """Return the distinct (location, `parent_zone`) pairs for locations not in `top_zones`."""
    locations = lookup(code_texts, "location", "zone_zzone", parent_zone="zone_zzone")
    return locations.filter(~col("zone_zzone").isin(*top_zones)).distinct()


def customer_master(
    accounts: DataFrame, code_texts: DataFrame, organization: str = HOME_ORGANIZATION
) -> DataFrame:
    """Enrich customer sales areas with code texts and the plant's zone, rolled up one level."""
    plants = lookup(code_texts, "location", DELIVERING_PLANT, zone_zzone="zone_zzone")
    customers_with_zone = (
        get_served_customers(accounts, organization)
        .join(plants, DELIVERING_PLANT, "left")
        .join(get_zone_parents(code_texts), "zone_zzone", "left")
        .withColumn("zone_zzone", coalesce("parent_zone", "zone_zzone"))
    )
    return decode_codes(customers_with_zone, code_texts, CUSTOMER_TEXTS).select(
        *MASTER_COLUMNS
    )


def agreement_headers(
    scopes: DataFrame, organization: str = HOME_ORGANIZATION
) -> DataFrame:
    """Return the agreement beneficiary rows that are not restricted to a ship-to party."""
    return scopes.filter(
        (col("source") == BENEFICIARY_SCOPE)
        & (col(ORGANIZATION) == organization)
        & (col("shipto_party_kunwe") == "")
    ).selectExpr(
        AGREEMENT,
        CUSTOMER,
        "customer_classific_zkukla",
        "customer_hienr",
        f"{VALID_FROM} AS customer_valid_from",
        f"{VALID_TO} AS customer_valid_to",
    )


def build_grants(scopes: DataFrame, organization: str = HOME_ORGANIZATION) -> DataFrame:
    """Return the route keys each agreement is granted to, with the header's validity period.

    Class-of-trade grants have one row per territory and also include the territory's validity period.
    """
    headers = agreement_headers(scopes, organization)
    route_keys = _explode_route_keys(
        (DIRECT, CUSTOMER, "''"), (HIERARCHY, "customer_hienr", "''")
    )
    trade_classes = headers.selectExpr(
        *_HEADER_COLUMNS, "customer_classific_zkukla AS beneficiary"
    )
    class_grants = fan_out_join(
        trade_classes, _get_territories(scopes, organization), [AGREEMENT]
    )
    grants = union_all([headers.select(*_HEADER_COLUMNS, route_keys), class_grants])
    return grants.filter(is_non_empty("beneficiary"))


def explode_customer_route_keys(customers: DataFrame, *routes: str) -> DataFrame:
    """Explode each customer row into one keyed row per route; the hierarchy route is unsupported."""
    keys = {
        DIRECT: (CUSTOMER, "''"),
        DISTRICT: (CLASS_OF_TRADE, "sales_district_bzirk"),
        OFFICE: (CLASS_OF_TRADE, "sales_office_vkbur"),
    }
    return customers.select(
        "*", _explode_route_keys(*((route, *keys[route]) for route in routes))
    )


def customer_eligibility(
    master: DataFrame,
    paths: DataFrame,
    grants: DataFrame,
    levels: Sequence[int] = GRANTING_LEVELS,
) -> DataFrame:
    """Return one row per customer, granted agreement and route, without deduplicating."""
    master, grants = materialize_concurrently(master, grants)
    class_matches = fan_out_join(
        master,
        grants,
        ROUTE_KEY,
        with_keys=lambda df: explode_customer_route_keys(df, DISTRICT, OFFICE),
    )

    def get_route_grants(route: str, key_column: str) -> DataFrame:
        return grants.filter(col(ELIGIBILITY_TYPE) == route).withColumnRenamed(
            "beneficiary", key_column
        )

    stack_args = ", ".join(f"{level_column(level)}, '{level}'" for level in levels)
    ancestors = paths.selectExpr(
        CUSTOMER,
        f"stack({len(levels)}, {stack_args}) AS (hierarchy_num, hierarchy_lvl)",
    )
    inherited_grants = fan_out_join(
        ancestors, get_route_grants(HIERARCHY, "hierarchy_num"), ["hierarchy_num"]
    )
    customer_matches = master.join(
        union_all([get_route_grants(DIRECT, CUSTOMER), inherited_grants]), CUSTOMER
    )
    return union_all([class_matches, customer_matches]).select(
        *master.columns,
        *_HEADER_COLUMNS,
        ELIGIBILITY_TYPE,
        "hierarchy_num",
        "hierarchy_lvl",
    )


def _get_territories(scopes: DataFrame, organization: str) -> DataFrame:
    """Return each agreement's territories: the district, or the sales office if the district is ''."""
    route = when(col("sales_district_bzirk") == "", OFFICE).otherwise(DISTRICT)
    territory = coalesce(null_if_empty("sales_district_bzirk"), "sales_office_vkbur")
    return (
        scopes.filter(
            (col("source") == TERRITORY_SCOPE) & (col(ORGANIZATION) == organization)
        )
        .dropna(subset=["sales_district_bzirk", VALID_FROM, VALID_TO])
        .select(
            AGREEMENT,
            route.alias(ELIGIBILITY_TYPE),
            territory.alias("territory"),
            VALID_FROM,
            VALID_TO,
        )
    )


def _explode_route_keys(*keys: tuple[str, str, str]) -> Column:
    """Build a `stack` expression that emits one row per (route, beneficiary, territory) key.

    Beneficiary and territory are SQL expressions. The territory is '' for routes without one.
    """
    stack_args = ", ".join(
        f"'{route}', {beneficiary}, {territory}"
        for route, beneficiary, territory in keys
    )
    return expr(f"stack({len(keys)}, {stack_args})").alias(*ROUTE_KEY)
