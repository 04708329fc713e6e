"""Supplier rebates: line-level calculation, monthly claims and credit note reconciliation.

Goods are purchased at stock cost. When they are sold under an agreement with a lower agreed cost,
the supplier refunds the difference. Returns reverse the rebate.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    substring,
    when,
)

from pricepact.columns import (
    AGREEMENT,
    CUSTOMER,
    DOCUMENT,
    INVOICE_DATE,
    ITEM,
    MATERIAL,
    NET_VALUE,
    PLANT,
    QUANTITY,
)
from pricepact.functions.codes import null_if_empty, is_non_empty
from pricepact.functions.dates import parse_date
from pricepact.functions.prices import MONEY_TYPE, money_sum, compute_extended_price
from pricepact.operators.joins import join_aggregate, union_all
from pricepact.plans.insights.stock_costs import DatedStockCosts
from pricepact.plans.nightly.dated import DAY, DatedCustomers, DatedMaterials
from pricepact.session import run_concurrently
from pricepact.sources.scratch import stored, force_materialize


def enrich_lines_with_costs(
    lines: DataFrame,
    cost_history: DataFrame,
    customers: DatedCustomers,
    materials: DatedMaterials,
) -> DataFrame:
    """Add unit costs, eligibility, rebate and margin to each line as of its invoice date.

    Lines without a valid date are dropped. The stock cost is the lowest at the line's plant,
    falling back to the material's lowest across all plants.
    """
    required_cols = (
        DOCUMENT,
        ITEM,
        CUSTOMER,
        MATERIAL,
        AGREEMENT,
        PLANT,
        QUANTITY,
        NET_VALUE,
    )
    valid_lines = lines.filter(parse_date(INVOICE_DATE).isNotNull())
    lines = force_materialize(
        valid_lines.select(*required_cols, col(INVOICE_DATE).alias(DAY)), "zstd"
    )
    agreement_lines = lines.filter(is_non_empty(AGREEMENT))
    eligibility_keys = [AGREEMENT, CUSTOMER, DAY]
    stock_costs, agreed_costs, eligibility = run_concurrently(
        lines.sparkSession,
        lambda: DatedStockCosts(cost_history, lines, DAY),
        lambda: stored(materials.agreed_prices(agreement_lines)),
        lambda: stored(
            customers.flag_eligible(
                agreement_lines.select(eligibility_keys).distinct(), DAY, "eligible"
            )
        ),
    )
    flagged_lines = agreement_lines.join(
        eligibility.filter("eligible"), eligibility_keys, "left"
    )
    priced_lines = flagged_lines.join(agreed_costs, [AGREEMENT, MATERIAL, DAY], "left")
    lines = union_all([priced_lines, lines.filter(null_if_empty(AGREEMENT).isNull())])
    stock_cost = col("stock")
    quantity = col(QUANTITY)
    earned_rebate = coalesce(when(col("eligible"), col("rebate")), lit(0))
    return (
        stock_costs.add_to(lines, "stock")
        .withColumn(
            "rebate", compute_extended_price(quantity, stock_cost, less=col("agreed"))
        )
        .select(
            DOCUMENT,
            ITEM,
            col(DAY).alias(INVOICE_DATE),
            CUSTOMER,
            MATERIAL,
            AGREEMENT,
            stock_cost["cost"].cast("double").alias("stock_cost"),
            col("agreed.cost").cast("double").alias("agreed_cost"),
            col("eligible").eqNullSafe(True).alias("customer_eligible"),
            "rebate",
            (
                col(NET_VALUE)
                - compute_extended_price(quantity, stock_cost)
                + earned_rebate
            )
            .cast(MONEY_TYPE)
            .alias("margin"),
        )
    )


def aggregate_monthly_claims(costed_lines: DataFrame) -> DataFrame:
    """Sum claimable rebates and those lost to ineligible customers, by agreement and month."""
    is_eligible = col("customer_eligible")
    rebate = col("rebate")
    return (
        costed_lines.filter(rebate.isNotNull())
        .groupBy(AGREEMENT, substring(INVOICE_DATE, 1, 6).alias("month"))
        .agg(
            count_if(is_eligible).alias("claim_count"),
            money_sum(when(is_eligible, rebate)).alias("claim_value"),
            count_if(~is_eligible).alias("ineligible_count"),
            money_sum(when(~is_eligible, rebate)).alias("ineligible_value"),
        )
    )


def is_valid_credit_note() -> Column:
    """Return a predicate matching credit notes that have both an agreement and an amount."""
    return null_if_empty(AGREEMENT).isNotNull() & col("amount_wrbtr").isNotNull()


def reconcile(claims: DataFrame, credit_notes: DataFrame) -> DataFrame:
    """Compute claims, credits, lump-sum allocations and open balances per agreement and month.

    Credit notes without a month form a lump sum under month '', which is allocated to the oldest
    shortfalls first (FIFO).
    """
    credits = credit_notes.selectExpr(
        AGREEMENT, "coalesce(claim_month, '') AS month", "amount_wrbtr"
    )
    agreement_window = Window.partitionBy(AGREEMENT)
    is_lump_sum, zero = col("month") == "", lit(0)
    unpaid = col("claim_value") - col("credited_value")
    shortfall = when(is_lump_sum, zero).otherwise(greatest(unpaid, zero))
    lump_sum = greatest(
        F.sum(when(is_lump_sum, col("credited_value"))).over(agreement_window), zero
    )
    remaining = greatest(
        lump_sum
        - (F.sum(shortfall).over(agreement_window.orderBy("month")) - shortfall),
        zero,
    )
    total_applied = least(lump_sum, F.sum(shortfall).over(agreement_window))
    applied = when(is_lump_sum, -total_applied).otherwise(least(remaining, shortfall))
    return (
        union_all([claims.filter("claim_count > 0"), credits])
        .groupBy(AGREEMENT, "month")
        .agg(
            money_sum("claim_value").alias("claim_value"),
            money_sum("amount_wrbtr").alias("credited_value"),
        )
        .withColumn("applied_value", applied.cast(MONEY_TYPE))
        .withColumn("open_value", (unpaid - col("applied_value")).cast(MONEY_TYPE))
    )
