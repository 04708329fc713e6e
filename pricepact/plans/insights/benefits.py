"""Agreement benefits, measured against the baseline costs that apply without an agreement."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pricepact.columns import AGREEMENT, MATERIAL, PRICE_LIST, RATE, UNIT
from pricepact.functions.prices import is_valid_price, exact_price_per_piece
from pricepact.operators.joins import join_aggregate
from pricepact.plans.nightly.pricing import MAIN_LIST


def find_cost_inversions(
    agreed_costs: DataFrame, material_costs: DataFrame
) -> DataFrame:
    """Find agreed costs above the material's baseline: its lowest main list price or net cost.

    Such a term provides no benefit and often indicates a rate entered for the wrong unit.
    """
    on_main_list = (col("cost_kind") == "list") & (col(PRICE_LIST) == MAIN_LIST)
    baseline_costs = (
        material_costs.filter(on_main_list | (col("cost_kind") == "net"))
        .filter(is_valid_price(RATE, UNIT))
        .groupBy(MATERIAL)
        .agg(F.min(exact_price_per_piece(RATE, UNIT)).alias("open_cost"))
    )
    inversions = join_aggregate(agreed_costs, baseline_costs, [MATERIAL]).filter(
        "cost > open_cost"
    )
    return inversions.selectExpr(
        AGREEMENT,
        MATERIAL,
        "double(cost) AS agreed_cost",
        "double(open_cost) AS open_cost",
        "double(cost) / double(open_cost) AS cost_ratio",
    )
