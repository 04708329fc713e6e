"""Match agreement conditions to the materials they cover.

Nine ERP tables identify materials using six match rules. Every rule produces a join key with the
same schema, so a single join handles all nine tables.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    substring,
    when,
)

from pricepact.columns import (
    AGREEMENT,
    MATERIAL,
    ORGANIZATION,
    PRICE_LIST,
    RECORD,
    SUPPLIER,
    VALID_FROM,
    VALID_TO,
)
from pricepact.functions.dates import in_force
from pricepact.operators.joins import (
    fan_out_join,
    semi_join,
    bloom_prefilter,
    union_all,
)
from pricepact.rules import HOME_ORGANIZATION, SUPPLIER_SCOPE
from pricepact.sources.scratch import stored

PRICING_DATE = "conditn_pricing_date_kdatu"

# Start position and length of each of the three product groups in the product hierarchy code.
_PRODUCT_GROUPS = {
    "main_group_prodh1": (1, 5),
    "group_prodh2": (6, 2),
    "subgroup_prodh3": (11, 2),
}
_PRODUCT_GROUP_COLUMNS = tuple(_PRODUCT_GROUPS)
_VENDOR_HIERARCHY_COLUMNS = (
    "vendor_hierarchy_1_zzvendh1",
    "vendor_hierarchy_2_zzvendh2",
)

# Material columns required for matching.
MATCH_ATTRIBUTES = (
    MATERIAL,
    SUPPLIER,
    "product_hierarchy_prdha",
    *_VENDOR_HIERARCHY_COLUMNS,
)


class MatchRule(NamedTuple):
    """A material match rule: the source tables it applies to and its equi-join columns."""

    sources: tuple[str, ...]
    columns: tuple[str, ...]


# Match rules, keyed by the names used in reports.
MATCH_RULES = {
    "Material": MatchRule(("A524", "A586", "A587"), (MATERIAL,)),
    "Product Hierarchy": MatchRule(("A525",), _PRODUCT_GROUP_COLUMNS),
    "Product Hierarchy Group 1/2": MatchRule(("A526",), _PRODUCT_GROUP_COLUMNS[:2]),
    "Product Hierarchy Group 1": MatchRule(("A527",), _PRODUCT_GROUP_COLUMNS[:1]),
    "Vendor Hierarchy 1/2": MatchRule(
        ("A528", "A529"), (SUPPLIER, *_VENDOR_HIERARCHY_COLUMNS)
    ),
    "Vendor Hierarchy 1": MatchRule(
        ("A530",), (SUPPLIER, _VENDOR_HIERARCHY_COLUMNS[0])
    ),
}

# Predicates applied in addition to the validity check, mapped to the source tables they filter.
_SOURCE_RULES = {
    "shipment_category_zzshiptype = 'S'": ("A524", "A528", "A529", "A530"),
    "condition_type_kschl <> 'Z012'": ("A525", "A526", "A527", "A587"),
    "true": ("A586",),
}

# Table-specific columns that no match rule uses.
_UNUSED_COLUMNS = ("vendor_hierarchy_3_zzvendh3", "mnitm_prcrefmatl_upmat")

MATCH_KEY = ("eligibility_type", "key_1", "key_2", "key_3")
_MATERIAL_COLUMNS = (
    MATERIAL,
    SUPPLIER,
    *_PRODUCT_GROUP_COLUMNS,
    *_VENDOR_HIERARCHY_COLUMNS,
)
MATCH_COLUMNS = (
    AGREEMENT,
    *_MATERIAL_COLUMNS,
    "eligibility_type",
    "source",
    RECORD,
    "condition_type_kschl",
    VALID_FROM,
    VALID_TO,
    PRICE_LIST,
    PRICING_DATE,
)


def read_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read and union the nine tables `<source_dir>/<source>.parquet`, each with its own schema."""
    names = sorted(source for rule in MATCH_RULES.values() for source in rule.sources)
    return union_sources(
        {name: spark.read.parquet(f"{source_dir}/{name}.parquet") for name in names}
    )


def union_sources(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union condition tables with different schemas by column name, adding a `source` column."""
    tagged = (
        table.select(lit(name).alias("source"), "*") for name, table in tables.items()
    )
    return union_all(tagged).drop(*_UNUSED_COLUMNS)


def passes_source_rule() -> Column:
    """Return whether a condition passes its source table's rule; unknown sources never pass."""
    predicate = lit(False)
    for rule, sources in _SOURCE_RULES.items():
        predicate |= col("source").isin(*sources) & expr(rule)
    return predicate


def filter_eligible_conditions(
    conditions: DataFrame, organization: str = HOME_ORGANIZATION
) -> DataFrame:
    """Return the organization's conditions that pass their source rule, ignoring validity dates."""
    return conditions.filter(
        (col(ORGANIZATION) == organization) & passes_source_rule()
    ).select(
        "source",
        RECORD,
        AGREEMENT,
        "condition_type_kschl",
        VALID_FROM,
        VALID_TO,
        MATERIAL,
        *_PRODUCT_GROUP_COLUMNS,
        *_VENDOR_HIERARCHY_COLUMNS,
        PRICE_LIST,
        PRICING_DATE,
    )


def active_conditions(
    conditions: DataFrame, run_day: str, organization: str = HOME_ORGANIZATION
) -> DataFrame:
    """Return the eligible conditions that are valid on `run_day`."""
    return filter_eligible_conditions(conditions, organization).filter(
        in_force(run_day)
    )


def keyed_conditions(conditions: DataFrame, scopes: DataFrame) -> DataFrame:
    """Replace each condition's material columns with a match key.

    Vendor hierarchy conditions are expanded to one row per supplier row of their agreement.
    """
    is_vendor_condition = col("source").isin(
        [
            source
            for rule in MATCH_RULES.values()
            if SUPPLIER in rule.columns
            for source in rule.sources
        ]
    )
    suppliers = scopes.filter(col("source") == SUPPLIER_SCOPE).select(
        AGREEMENT, SUPPLIER
    )
    vendor_conditions = fan_out_join(
        conditions.filter(is_vendor_condition), suppliers, [AGREEMENT]
    )
    key = coalesce(
        *(
            when(col("source").isin(*rule.sources), _build_match_key(name))
            for name, rule in MATCH_RULES.items()
        )
    )
    passthrough_columns = [
        column for column in conditions.columns if column not in _MATERIAL_COLUMNS
    ]
    all_conditions = union_all(
        [conditions.filter(~is_vendor_condition), vendor_conditions]
    )
    return all_conditions.withColumn("_key", key).select(*passthrough_columns, "_key.*")


def explode_material_match_keys(
    materials: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Add product group columns and explode each material into one row per match key."""
    groups = {
        name: substring("product_hierarchy_prdha", start, length)
        for name, (start, length) in _PRODUCT_GROUPS.items()
    }
    keys = inline(array(*map(_build_match_key, MATCH_RULES)))
    return materials.withColumns(groups).select(
        *passthrough_columns, *_MATERIAL_COLUMNS, keys
    )


def match_materials(conditions: DataFrame, materials: DataFrame) -> DataFrame:
    """Return one row per keyed condition and matching material, with columns from both sides."""
    conditions = stored(conditions)

    def explode_and_prefilter_keys(df: DataFrame) -> DataFrame:
        return bloom_prefilter(explode_material_match_keys(df), conditions, MATCH_KEY)

    matches = fan_out_join(
        materials, conditions, MATCH_KEY, with_keys=explode_and_prefilter_keys
    )
    return matches.drop(*MATCH_KEY[1:])


def filter_covered_materials(conditions: DataFrame, materials: DataFrame) -> DataFrame:
    """Return the materials covered by any keyed condition, using a semi join to avoid fan-out."""
    return semi_join(
        explode_material_match_keys(materials), conditions, MATCH_KEY
    ).select(MATERIAL)


def _build_match_key(matching: str) -> Column:
    """Build the key struct for the match rule named `matching`, padding unused fields with ''."""
    parts = (f"'{matching}'", *MATCH_RULES[matching].columns, "''", "''")
    fields = ", ".join(f"{part} AS {name}" for part, name in zip(parts, MATCH_KEY))
    return expr(f"struct({fields})")
