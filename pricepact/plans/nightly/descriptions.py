"""Build the denormalized material table: descriptions, supplier, top-item code and current costs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    struct,
    try_divide,
    when,
)

from pricepact.columns import MATERIAL, PRICE_LIST, RATE, RECORD, SUPPLIER, UNIT
from pricepact.functions.dates import in_force
from pricepact.operators.joins import (
    join_aggregate,
    has_hot_key,
    optional_join,
    union_all,
)
from pricepact.operators.lookups import decode_codes, lookup
from pricepact.plans.nightly.pricing import OTHER_SOURCE, STANDARD_SOURCE
from pricepact.sources.scratch import stored

# Language keys under which the ERP stores the description and the full article number.
_DESCRIPTION_LANGUAGE = "Z"
_ARTICLE_LANGUAGE = "E"

# Placeholder for a null material number.
NO_MATERIAL = "NOF/LOT"

# Source tables for supplier net costs and tier costs, and the tier included in the output.
_NET_COST_SOURCE = "A911"
_TIER_SOURCE = "A662"
_TIER = "T3"

# Price lists to pivot, mapped to their output columns.
_LIST_COSTS = {"SD": "sd_cost", "L": "l_cost", "A": "a_cost", "B": "b_cost"}

_COLUMN_RENAMES = {
    SUPPLIER: "supplier_num",
    "manufacturer_part_no_mfrpn": "mfrpn_abbreviated",
    "material_group_matkl": "material_grp_num",
    "product_hierarchy_prdha": "product_hierarchy",
    "vendor_hierarchy_1_zzvendh1": "vendor_hierarchy_1",
    "vendor_hierarchy_2_zzvendh2": "vendor_hierarchy_2",
    "vendor_hierarchy_3_zzvendh3": "vendor_hierarchy_3",
    "eanupc_ean11": "upc",
}
_MATERIAL_TEXTS = {
    "material_grp_desc": ("material_group", "material_grp_num"),
    "material_type": ("material_type", "material_type_mtart"),
    "natl_dno_code": ("material_status", "xplant_matl_status_mstae"),
}


def descriptions_of_material() -> Column:
    """Return a material's descriptions as an array column."""
    return _descriptions_in_language(_DESCRIPTION_LANGUAGE)


def material_attributes(
    materials: DataFrame, top_items: DataFrame, code_texts: DataFrame
) -> DataFrame:
    """Enrich materials with description, full article number, supplier, code texts and top item.

    If a material lacks either a description or an article number, both columns are null.
    """
    descriptions = descriptions_of_material()
    articles = _descriptions_in_language(_ARTICLE_LANGUAGE)
    has_both = expr("size(_descriptions) > 0 AND size(_articles) > 0")
    supplier_cols = {
        "supplier_name": "description",
        "supplier_status": "type_of_industry_j1kftind",
    }
    enriched = (
        join_aggregate(materials, top_items, [MATERIAL], "left")
        .withColumnsRenamed(_COLUMN_RENAMES)
        .withColumns({"_descriptions": descriptions, "_articles": articles})
        .withColumn(
            "material_desc", explode_outer(when(has_both, col("_descriptions")))
        )
        .withColumn("mfrpn", explode_outer(when(has_both, col("_articles"))))
        .join(
            lookup(code_texts, "supplier", "supplier_num", **supplier_cols),
            "supplier_num",
            "left",
        )
    )
    text_cols = (*supplier_cols, *_MATERIAL_TEXTS, "material_desc", "mfrpn")
    decoded = decode_codes(enriched, code_texts, _MATERIAL_TEXTS)
    return decoded.select(MATERIAL, *_COLUMN_RENAMES.values(), *text_cols, "top_item")


def material_costs(
    price_records: DataFrame, rates: DataFrame, run_day: str
) -> DataFrame:
    """Return list prices, supplier net costs and tier costs valid on `run_day`, with any rates."""
    source = col("source")
    cost_kind = (
        when(source.isin(STANDARD_SOURCE, OTHER_SOURCE), "list")
        .when(source == _NET_COST_SOURCE, "net")
        .when((source == _TIER_SOURCE) & (col(PRICE_LIST) == _TIER), "t3")
    )
    columns = (MATERIAL, "cost_kind", PRICE_LIST, "vendor_lifnr", RECORD)
    records = (
        price_records.filter(in_force(run_day))
        .withColumn("cost_kind", cost_kind)
        .dropna(subset=[MATERIAL, "cost_kind"])
        .select(*columns)
    )
    rated = optional_join(records, rates.select(RECORD, RATE, UNIT), [RECORD])
    return rated.select(*columns, RATE, UNIT)


def list_cost_pivot(costs: DataFrame) -> DataFrame:
    """Pivot the mean rates of lists SD, L, A and B to columns for each material on a price list."""
    mean_rates = (
        _mean_rate(price_list).alias(name) for price_list, name in _LIST_COSTS.items()
    )
    list_costs = _select_costs_by_kind(costs, "list", PRICE_LIST, RATE).dropna(
        subset=[PRICE_LIST]
    )
    return list_costs.groupBy(MATERIAL).agg(*mean_rates)


def material_descriptions(attributes: DataFrame, costs: DataFrame) -> DataFrame:
    """Join material attributes with net cost, tier cost and the mean rate of each price list.

    A material on a price list gets one row per distinct combination of costs and unit. The four
    list costs are null for list prices with a null price list and for materials with no list price.
    """
    costs = stored(costs)
    net_costs = _select_costs_by_kind(
        costs, "net", "vendor_lifnr AS supplier_num", f"{RATE} AS natl_net_cost"
    )
    is_skewed = has_hot_key(costs, [MATERIAL])
    join_fn = optional_join if is_skewed else _left_join
    joined = join_fn(
        attributes, _select_costs_by_kind(costs, "t3", f"{RATE} AS t3_cost"), [MATERIAL]
    )
    joined = join_fn(joined, _build_price_list_entries(costs), [MATERIAL])
    joined = (
        join_fn(joined, net_costs, [MATERIAL, "supplier_num"])
        if is_skewed
        else _with_net_costs(joined, net_costs)
    )
    return (
        joined.filter("_entry IS DISTINCT FROM 'unrated'")
        .groupBy(*joined.columns)
        .agg(count("*").alias("_copies"))
        .withColumn(
            "_copy", expr("explode(sequence(1L, if(_entry = 'rated', 1L, _copies)))")
        )
        .select(
            *attributes.columns,
            "natl_net_cost",
            "t3_cost",
            "slab_uom",
            *_LIST_COSTS.values(),
        )
        .fillna({MATERIAL: NO_MATERIAL})
    )


def _left_join(rows: DataFrame, partners: DataFrame, keys: list[str]) -> DataFrame:
    return rows.join(partners, keys, "left")


def _with_net_costs(rows: DataFrame, net_costs: DataFrame) -> DataFrame:
    """Left join net costs on material and supplier, keeping wide rows partitioned by material."""
    supplier_cost = struct("supplier_num", "natl_net_cost")
    costs_by_material = net_costs.groupBy(MATERIAL).agg(
        collect_list(supplier_cost).alias("_offers")
    )
    matching_costs = F.filter(
        "_offers", lambda x: x["supplier_num"] == col("supplier_num")
    )
    net_cost = explode_outer(matching_costs["natl_net_cost"]).alias("natl_net_cost")
    return rows.join(costs_by_material, MATERIAL, "left").select(
        *rows.columns, net_cost
    )


def _build_price_list_entries(costs: DataFrame) -> DataFrame:
    """Build the list price rows to join to each material, classified by `_entry`.

    A material on a price list gets one 'rated' row per unit with a rate, or an 'unrated' row if it
    has no rates. Each price with a null price list gets its own 'listless' row.
    """
    list_costs = _select_costs_by_kind(
        costs, "list", PRICE_LIST, RATE, f"{UNIT} AS slab_uom"
    )
    units = list_costs.dropna(subset=[RATE]).selectExpr(
        MATERIAL, "slab_uom", "'rated' AS _entry"
    )
    pivoted = list_cost_pivot(costs).join(units.distinct(), MATERIAL, "left")
    null_list_costs = list_costs.filter(col(PRICE_LIST).isNull())
    return union_all(
        [
            pivoted.fillna({"_entry": "unrated"}),
            null_list_costs.selectExpr(MATERIAL, "slab_uom", "'listless' AS _entry"),
        ]
    )


def _select_costs_by_kind(costs: DataFrame, cost_kind: str, *columns: str) -> DataFrame:
    return costs.filter(col("cost_kind") == cost_kind).selectExpr(MATERIAL, *columns)


def _descriptions_in_language(language: str) -> Column:
    entries = F.filter("texts", lambda text: text["language_key_spras"] == language)
    return entries["material_description_maktx"]


def _mean_rate(price_list: str) -> Column:
    """Compute the mean rate as exact sum / count, since `avg` on decimals loses precision."""
    rate = when(col(PRICE_LIST) == price_list, col(RATE))
    return try_divide(F.sum(rate).cast("double"), count(rate))
