"""Estimate agreed material costs and customer selling prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    floor,
    greatest,
    isnull,
    lit,
    log,
    log2,
    right,
    substring,
    to_date,
    try_divide,
    when,
)

from pricepact.columns import (
    AGREEMENT,
    CLASS_OF_TRADE,
    CUSTOMER,
    DOCUMENT,
    INVOICE_DATE,
    ITEM,
    MATERIAL,
    MATERIAL_GROUP,
    NET_VALUE,
    PRICE_LIST,
    QUANTITY,
    RATE,
    SUPPLIER,
    UNIT,
)
from pricepact.functions.codes import null_if_empty
from pricepact.functions.dates import parse_date
from pricepact.functions.prices import is_valid_price, price_per_piece
from pricepact.operators.joins import with_group_totals
from pricepact.operators.ranking import medians
from pricepact.plans.models.effects import Effect, fit_and_estimate
from pricepact.plans.nightly.pricing import MAIN_LIST
from pricepact.sources.scratch import stored, force_materialize

_DAYS_PER_PERIOD = 120


def is_held_out() -> Column:
    """Return whether a material is in the holdout set used to evaluate model accuracy."""
    return right(MATERIAL, lit(1)).isin("0", "5")


def estimate_agreed_costs(
    costs: DataFrame, offers: DataFrame, materials: DataFrame
) -> DataFrame:
    """Return the median agreed cost, if any, and its estimate for each material on the main list.

    The model learns the ratio of agreed cost to list cost by supplier and product group.
    """
    list_costs = (
        costs.filter((col("cost_kind") == "list") & (col(PRICE_LIST) == MAIN_LIST))
        .filter(is_valid_price(RATE, UNIT))
        .groupBy(MATERIAL)
        .agg(F.min(price_per_piece(RATE, UNIT)).alias("list_cost"))
    )
    valid_offers = offers.filter(is_valid_price("net_rate", UNIT))
    agreed_costs = valid_offers.withColumn("cost", price_per_piece("net_rate", UNIT))
    features = _get_material_features(
        materials, SUPPLIER, "product_hierarchy_prdha", "vendor_hierarchy_1_zzvendh1"
    )
    model_input = (
        list_costs.join(
            medians(agreed_costs, [MATERIAL], "cost").drop("total"), MATERIAL, "left"
        )
        .join(features, MATERIAL, "left")
        .withColumn("share", when(~is_held_out(), col("median") / col("list_cost")))
        .withColumn("main_group", substring("product_hierarchy_prdha", 1, 5))
    )
    effects = (
        Effect([], shrinkage=0, clip=3),
        Effect([SUPPLIER], clip=0.7),
        Effect(["main_group"], clip=0.15),
        Effect([SUPPLIER, "vendor_hierarchy_1_zzvendh1"], clip=0.05),
    )
    return fit_and_estimate(model_input, "share", effects).select(
        MATERIAL,
        is_held_out().alias("held_out"),
        "list_cost",
        col("median").alias("agreed_cost"),
        (col("list_cost") * col("estimate")).alias("estimated_cost"),
    )


def predict_selling_prices(
    lines: DataFrame, accounts: DataFrame, materials: DataFrame, cutoff_date: str
) -> DataFrame:
    """Return the actual and predicted price per piece for each line on or after `cutoff_date`.

    The model is trained on earlier lines, with factors for material, period price level, class of
    trade, order size, agreement and customer. Predictions use the latest period's price level.
    """
    age_days = datediff(to_date(lit(cutoff_date), "yyyyMMdd"), parse_date(INVOICE_DATE))
    dated_lines = lines.withColumn("age", age_days).dropna(subset=["age"])
    is_training = col("age") > 0
    sales = dated_lines.filter(is_valid_price(NET_VALUE, QUANTITY)).select(
        # Only the lines to predict need their document and item identifiers.
        *(when(~is_training, col(name)).alias(name) for name in (DOCUMENT, ITEM)),
        is_training.alias("is_known"),
        CUSTOMER,
        MATERIAL,
        null_if_empty(AGREEMENT).alias(AGREEMENT),
        price_per_piece(NET_VALUE, QUANTITY).alias("piece_price"),
        floor(greatest("age", lit(0)) / _DAYS_PER_PERIOD).alias("period"),
        floor(log2(QUANTITY)).alias("order_size"),
    )
    sales = force_materialize(sales, "zstd")
    baseline_prices = stored(
        _compute_baseline_prices(sales, materials).withColumnRenamed(
            MATERIAL, "_material"
        )
    )
    price, is_training = col("piece_price"), col("is_known")
    model_input = (
        sales.join(accounts.select(CUSTOMER, CLASS_OF_TRADE), CUSTOMER, "left")
        .join(baseline_prices, col(MATERIAL).eqNullSafe(col("_material")), "left")
        .withColumns(
            {
                "no_agreement": isnull(AGREEMENT),
                "share": when(is_training, price / col("usual_price")),
                "piece_price": when(~is_training, price),
                "usual_price": when(~is_training, col("usual_price")),
            }
        )
        .drop("_material", "is_known")
    )
    effects = (
        Effect(["period"], clip=1),
        Effect([CLASS_OF_TRADE, "order_size", "no_agreement"], shrinkage=5),
        Effect([MATERIAL], shrinkage=0.1),
        Effect([AGREEMENT], shrinkage=2),
        Effect([CUSTOMER], shrinkage=3),
        Effect(["period"]),
    )
    return (
        fit_and_estimate(model_input, "share", effects)
        .filter("share IS NULL")
        .selectExpr(
            DOCUMENT, ITEM, "piece_price", "usual_price * estimate AS predicted_price"
        )
    )


def _compute_baseline_prices(sales: DataFrame, materials: DataFrame) -> DataFrame:
    """Compute the geometric mean of the training prices for each material sold.

    Falls back to the material group's geometric mean, then to 1.
    """
    log_price = when(col("is_known"), log("piece_price"))
    material_totals = (
        sales.groupBy(MATERIAL)
        .agg(F.sum(log_price).alias("total"), count(log_price).alias("lines"))
        .join(_get_material_features(materials, MATERIAL_GROUP), MATERIAL, "left")
        .fillna("", [MATERIAL_GROUP])
    )
    group_aggregates = {"group_mean": try_divide(F.sum("total"), F.sum("lines"))}
    return with_group_totals(
        material_totals, [MATERIAL_GROUP], group_aggregates
    ).selectExpr(
        MATERIAL,
        "exp(coalesce(try_divide(total, lines), group_mean, 0)) AS usual_price",
    )


def _get_material_features(materials: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by material number, taking the minimum non-empty value of each column."""
    min_values = (F.min(null_if_empty(column)).alias(column) for column in columns)
    return materials.groupBy(MATERIAL).agg(*min_values)
