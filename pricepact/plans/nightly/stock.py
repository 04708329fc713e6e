"""Stock costs per plant, normalized to one price unit per material, and their history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, inline, lit, when

from pricepact.columns import MATERIAL, PLANT, VALID_FROM, VALID_TO
from pricepact.functions.dates import add_days, in_force
from pricepact.functions.prices import (
    is_valid_price,
    exact_price_per_piece,
    convert_pricing_unit,
)
from pricepact.operators.joins import join_aggregate, anti_join, union_all
from pricepact.operators.ranking import most_frequent, top_n_per_group
from pricepact.rules import OPEN_END
from pricepact.sources.scratch import stored

STOCK_PRICE = "standard_price_stprs"
STOCK_UNIT = "price_unit_peinh"
VALUATION_AREA = "valuation_area_bwkey"
COST_HISTORY_TABLE = "stock_cost_history"

# MRP types of materials that a plant does not stock.
NOT_STOCKED = ("ND", "ZD")


def filter_stocked_valuations(
    valuations_df: DataFrame, materials_df: DataFrame
) -> DataFrame:
    """Return valuations with a nonzero price at plants that stock the material."""
    plants_df = materials_df.select(MATERIAL, inline("plants"))
    return (
        valuations_df.filter(col(STOCK_PRICE) != 0)
        .withColumnRenamed(VALUATION_AREA, PLANT)
        .join(
            plants_df.filter(~col("mrp_type_dismm").isin(*NOT_STOCKED)),
            [MATERIAL, PLANT],
        )
    )


def stock_cost(valuations_df: DataFrame, materials_df: DataFrame) -> DataFrame:
    """Convert each stocked valuation to its material's most frequent price unit."""
    stocked_df = stored(filter_stocked_valuations(valuations_df, materials_df))
    common_units_df = (
        stocked_df.groupBy(MATERIAL, STOCK_UNIT)
        .count()
        .groupBy(MATERIAL)
        .agg(most_frequent(STOCK_UNIT, "count").alias("common_per_stock"))
    )
    converted_price = convert_pricing_unit(STOCK_PRICE, STOCK_UNIT, "common_per_stock")
    return join_aggregate(stocked_df, common_units_df, [MATERIAL]).select(
        MATERIAL,
        PLANT,
        converted_price.alias(STOCK_PRICE),
        "mrp_type_dismm",
        "common_per_stock",
    )


def update_cost_history(
    history_df: DataFrame, valuations_df: DataFrame, run_day: str
) -> DataFrame:
    """Apply one day's valuations to the cost history as an idempotent SCD Type 2 update.

    An active period is unchanged if its cost per piece equals the lowest valuation for its material
    and plant. Otherwise it is closed on the previous day, and that valuation opens a new period.
    """
    keys = [MATERIAL, VALUATION_AREA]
    has_cost = is_valid_price(STOCK_PRICE, STOCK_UNIT)
    unit_cost = when(has_cost, exact_price_per_piece(STOCK_PRICE, STOCK_UNIT))
    valid_df = valuations_df.dropna(subset=keys).filter(has_cost)
    snapshot_df = stored(
        top_n_per_group(valid_df, keys, [unit_cost, desc(STOCK_UNIT)], 1).drop(
            "position"
        )
    )

    has_keys = col(MATERIAL).isNotNull() & col(VALUATION_AREA).isNotNull()
    is_active = (has_keys & in_force(run_day)).eqNullSafe(True)
    compared_df = stored(
        history_df.filter(is_active)
        .join(snapshot_df.select(*keys, unit_cost.alias("_cost")), keys, "left")
        .withColumn("_stays", (unit_cost == col("_cost")).eqNullSafe(True))
    )
    unchanged_df = compared_df.filter("_stays")
    expired_df = compared_df.filter(~col("_stays") & (col(VALID_FROM) != run_day))
    validity_columns = {VALID_FROM: lit(run_day), VALID_TO: lit(OPEN_END)}
    output_dfs = [
        history_df.filter(~is_active),
        unchanged_df,
        expired_df.withColumn(VALID_TO, lit(add_days(run_day, -1))),
        anti_join(snapshot_df, unchanged_df, keys).withColumns(validity_columns),
    ]
    return union_all(output_dfs).select(history_df.columns).distinct()
