"""Entry points for the analyses and audits. Each takes a Spark session and the extracts directory.

Additional options are passed to `open_tables`. If `published_dir` is set, the nightly tables are
read from there instead of being rebuilt.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pricepact.columns import AGREEMENT, CUSTOMER
from pricepact.functions.codes import is_non_empty
from pricepact.functions.dates import add_days, subtract_month
from pricepact.plans.insights import (
    agreements,
    audits,
    benefits,
    competition,
    compliance,
    list_prices,
    networks,
    rebates,
    sales,
)
from pricepact.plans.nightly.customers import get_served_customers
from pricepact.plans.nightly.pricing import (
    agreement_terms,
    is_percent,
    get_lowest_costs,
)
from pricepact.plans.nightly.tables import NightlyTables, open_tables, create_publisher
from pricepact.session import run_concurrently
from pricepact.sources.scratch import stored


def attribute_pick_lists(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List the attribute values a request can filter on, with the customers and agreements of each.

    These populate the web form so that it only offers options that return results.
    """
    tables = open_tables(spark, data_dir, **options)
    return agreements.build_pick_lists(tables.read("customer_eligibility"))


def full_join_size(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the size of the full customer-material join per agreement.

    Shows why the join is not materialized, and which agreements make a request large.
    """
    return agreements.compute_join_size(
        *_load_eligibility(open_tables(spark, data_dir, **options))
    )


def all_customer_rate_stats(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Summarize each material's agreed rates across all eligible customers.

    Serves as a benchmark for the rates in an individual quote.
    """
    tables = open_tables(spark, data_dir, **options)
    return agreements.compute_customer_weighted_rates(*_load_eligibility(tables))


def approx_rate_quantiles(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate each material's agreed cost percentiles across all eligible customers.

    Unlike the mean, the 10th, 50th and 90th percentiles are robust to a mistyped rate.
    """
    tables = open_tables(spark, data_dir, **options)
    return agreements.compute_cost_quantiles(*_load_eligibility(tables))


def approx_customer_reach(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate the number of distinct materials each customer can buy under an agreement.

    Customers with low coverage are candidates for new agreements. The error is about 1%.
    """
    return agreements.estimate_materials_per_customer(
        *_load_eligibility(open_tables(spark, data_dir, **options))
    )


def agreement_win_share(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count how often each agreement is the only or the cheapest one available to its customers.

    An agreement that never wins is not worth renewing. An offer is a customer-material pair.
    """
    return competition.compute_win_share(
        *_load_holdings_and_costs(open_tables(spark, data_dir, **options))
    )


def customer_agreement_coverage(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Count each customer's agreements by eligibility route, including customers with none.

    Identifies customers without special pricing, and agreements granted more than once.
    """
    tables = open_tables(spark, data_dir, **options)
    customer_eligibility, material_eligibility = _load_eligibility(tables)
    return agreements.compute_customer_coverage(
        _load_served_customers(tables), customer_eligibility, material_eligibility
    )


def expiring_agreements(
    spark: SparkSession, data_dir: str, days: int = 30, **options
) -> DataFrame:
    """Find usable agreements that expire within `days` days, with the impact of their expiry.

    These need renegotiating, especially if no other agreement covers their materials.
    """
    tables = open_tables(spark, data_dir, **options)
    customer_eligibility, material_eligibility = _load_eligibility(tables)
    return agreements.find_expiring_agreements(
        customer_eligibility, material_eligibility, add_days(tables.run_day, days)
    )


def supplier_discount_rollup(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Summarize agreement coverage and discounts by supplier and match type, with totals.

    Provides an overview for supplier negotiations.
    """
    material_eligibility = open_tables(spark, data_dir, **options).read(
        "material_eligibility"
    )
    return agreements.summarize_supplier_discounts(material_eligibility)


def material_rate_changes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find agreed costs that were added, removed or changed in the month up to the run date.

    Affected open quotes may need repricing. An equivalent cost in another unit is not a change.
    """
    current = open_tables(spark, data_dir, **options)
    previous = current.on(subtract_month(current.run_day))
    return agreements.find_cost_changes(
        *run_concurrently(
            spark,
            lambda: _load_lowest_costs(previous),
            lambda: _load_lowest_costs(current),
        )
    )


def similar_agreements(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find pairs of agreements that price nearly the same materials and could be merged.

    Both must have at least five materials, with a Jaccard similarity of at least 0.8.
    """
    tables = open_tables(spark, data_dir, **options)
    return agreements.find_similar_agreements(tables.read("material_eligibility"))


def agreed_cost_inversions(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find agreed costs that exceed the material's list price or net cost.

    These terms provide no benefit and often indicate a rate entered for the wrong unit.
    """
    tables = open_tables(spark, data_dir, **options)
    costs = get_lowest_costs(tables.read("material_eligibility"))
    return benefits.find_cost_inversions(costs, tables.material_costs())


def invoice_line_costing(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Enrich invoice lines with stock cost, agreed cost, rebate and margin as of the invoice date.

    Shows the actual profit on each sale. Margin includes the rebate only for eligible customers.
    """
    return _load_costed_lines(open_tables(spark, data_dir, **options))


def supplier_rebate_claims(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Aggregate claimable rebates and those lost to ineligible customers, by agreement and month.

    Costs and eligibility are as of the invoice date, which suppliers use to validate claims.
    """
    tables = open_tables(spark, data_dir, **options)
    return rebates.aggregate_monthly_claims(_load_costed_lines(tables, citing=True))


def rebate_credit_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Reconcile rebate claims with supplier credit notes by agreement and month.

    Open balances need follow-up. Notes without an agreement or an amount cannot be matched and
    are published as `unusable_credit_notes`.
    """
    tables = create_publisher(spark, data_dir, output_dir=output_dir, **options)
    credit_notes = stored(
        tables.extracts["supplier_credit_notes"].dropDuplicates(["credit_note_id"])
    )
    tables.store.publish(
        "unusable_credit_notes",
        credit_notes.filter(~rebates.is_valid_credit_note()),
        tables.run_day,
    )
    claims = rebates.aggregate_monthly_claims(_load_costed_lines(tables, citing=True))
    return rebates.reconcile(
        claims, credit_notes.filter(rebates.is_valid_credit_note())
    )


def condition_drop_funnel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Count conditions by outcome and publish the dropped ones.

    The nightly joins drop rows silently; `dropped_conditions` records the rule that dropped each.
    """
    tables = create_publisher(spark, data_dir, output_dir=output_dir, **options)
    outcomes = stored(audits.classify_conditions(tables))
    dropped = outcomes.filter(col("outcome") != audits.PUBLISHED)
    tables.store.publish("dropped_conditions", dropped, tables.run_day)
    return audits.summarize_outcomes(outcomes)


def unpriced_percent_terms(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find missing list prices that exclude percentage terms from material eligibility.

    The result is a worklist: entering a missing price makes its terms available to quotes.
    """
    tables = open_tables(spark, data_dir, **options)
    percent_conditions = stored(tables.rated_conditions().filter(is_percent()))
    terms = agreement_terms(percent_conditions, tables.extracts["materials"])
    records = tables.list_price_records(percent_conditions)
    return audits.find_unpriced_terms(
        terms, records, tables.extracts["condition_rates"]
    )


def source_integrity_audit(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find orphaned agreement, rate, material and customer foreign keys in the extracts.

    Run this before the refresh to detect incomplete extracts.
    """
    return audits.check_referential_integrity(
        open_tables(spark, data_dir, **options).extracts
    )


def stock_cost_outliers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find plant stock costs that are outliers for their material.

    A cost above three times the median, or below a third of it, usually means a wrong price unit.
    """
    return audits.find_stock_outliers(
        open_tables(spark, data_dir, **options).read("stock_cost")
    )


def price_validity_conflicts(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Find periods in which a material's price has multiple active records, or none.

    Overlaps duplicate material eligibility rows, and gaps drop them.
    """
    extracts = open_tables(spark, data_dir, **options).extracts
    return list_prices.find_validity_conflicts(extracts["price_records"])


def list_price_history(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each material's list price history, with the change from the previous price.

    Percentage terms are based on list prices, so this explains most changes in agreed costs.
    """
    extracts = open_tables(spark, data_dir, **options).extracts
    return list_prices.build_price_history(
        extracts["price_records"], extracts["condition_rates"]
    )


def list_price_realization(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare invoiced value with list value as of the invoice date, by month and plant.

    Shows how much of the list price is lost to discounts.
    """
    tables = open_tables(spark, data_dir, **options)
    records = tables.extracts["price_records"]
    rates = tables.extracts["condition_rates"]
    return list_prices.compute_price_realization(
        tables.current_invoice_lines(), records, rates
    )


def agreement_utilization(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Summarize invoiced sales per agreement, including unused agreements.

    Shows which agreements are worth maintaining. Corrected lines use their latest version.
    """
    tables = open_tables(spark, data_dir, **options)
    return sales.compute_utilization(
        tables.current_invoice_lines(), tables.extracts["agreements"]
    )


def invoice_agreement_audit(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Check whether each line's customer and material were eligible for its referenced agreement.

    Suppliers reject claims for ineligible lines. Each line is checked as of its invoice date.
    """
    tables = open_tables(spark, data_dir, **options)
    return compliance.audit_lines(tables.current_invoice_lines(), *tables.over_time())


def agreement_opportunities(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find off-agreement purchases that customers could now make under an agreement.

    Each row includes the cheapest agreement to use for future purchases.
    """
    tables = open_tables(spark, data_dir, **options)
    purchases, holdings, costs = run_concurrently(
        spark,
        lambda: stored(
            sales.aggregate_off_agreement_purchases(tables.current_invoice_lines())
        ),
        lambda: _load_holdings(tables),
        lambda: _load_lowest_costs(tables),
    )
    return sales.find_agreement_opportunities(purchases, holdings, costs)


def top_materials_by_class(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the ten best-selling materials per class of trade, with their agreement counts.

    Best sellers without an agreement are the top priority for negotiation.
    """
    tables = open_tables(spark, data_dir, **options)
    best_sellers = sales.rank_best_sellers(
        tables.current_invoice_lines(), tables.extracts["customer_accounts"]
    )
    return sales.with_agreement_count(
        *run_concurrently(
            spark,
            lambda: stored(best_sellers),
            lambda: tables.read("material_eligibility"),
        )
    )


def approx_frequent_materials(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Estimate which materials appear most frequently in each plant's invoice lines.

    Materials in at least 0.5% of the rows are candidates for top items.
    """
    extracts = open_tables(spark, data_dir, **options).extracts
    return sales.find_frequent_materials(extracts["invoice_lines"])


def hierarchy_closure(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return every customer with all its ancestors, at any depth.

    Unlike the five-level nightly paths, this has no depth limit. Cycles are tolerated.
    """
    return networks.compute_transitive_closure(
        open_tables(spark, data_dir, **options).read("hierarchy_edges")
    )


def hierarchy_defects(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each node's parent count and depth, and flag cycles and missing accounts.

    These defects drop or duplicate eligibility. Depth is null for nodes unreachable from any root.
    """
    tables = open_tables(spark, data_dir, **options)
    return networks.find_hierarchy_defects(
        tables.read("hierarchy_edges"), tables.extracts["customer_accounts"]
    )


def hierarchy_missed_eligibility(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Find hierarchy agreements that customers fail to inherit through the five-level paths.

    The nightly job grants agreements only to the last node of a path, and only from levels 2 to 4.
    """
    tables = open_tables(spark, data_dir, **options)
    edges = tables.read("hierarchy_edges")
    headers = tables.agreement_headers()
    ancestors, holdings = run_concurrently(
        spark,
        lambda: networks.compute_granted_node_closure(edges, headers),
        lambda: _load_holdings(tables),
    )
    return networks.find_missed_eligibility(
        headers, ancestors, _load_served_customers(tables), holdings
    )


def hierarchy_sales_rollup(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Roll up invoiced value for each hierarchy node and all its descendants.

    Shows a group's total purchasing volume for negotiations.
    """
    tables = open_tables(spark, data_dir, **options)
    edges = tables.read("hierarchy_edges")
    customer_sales = networks.aggregate_sales_by_customer(
        tables.current_invoice_lines()
    )
    return networks.roll_up_sales(edges, customer_sales)


def customer_families(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Group accounts into corporate families connected by hierarchy edges or a shared group key.

    A family can negotiate agreements jointly. It is identified by its lowest customer number.
    """
    tables = open_tables(spark, data_dir, **options)
    return networks.find_corporate_families(
        tables.extracts["customer_accounts"], tables.read("hierarchy_edges")
    )


def duplicate_materials(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Cluster material numbers that refer to the same product.

    Duplicates share a barcode, or a supplier and part number. An agreement on one material number
    does not cover the others.
    """
    return networks.find_duplicate_materials(
        open_tables(spark, data_dir, **options).extracts["materials"]
    )


def _load_eligibility(tables: NightlyTables) -> list[DataFrame]:
    """Load the customer and material eligibility tables concurrently."""
    table_names = ("customer_eligibility", "material_eligibility")
    return run_concurrently(
        tables.spark, *(partial(tables.read, name) for name in table_names)
    )


def _load_costed_lines(tables: NightlyTables, citing: bool = False) -> DataFrame:
    lines = tables.current_invoice_lines().filter(
        is_non_empty(AGREEMENT) if citing else lit(True)
    )
    return rebates.enrich_lines_with_costs(
        lines, tables.extracts["stock_cost_history"], *tables.over_time()
    )


def _load_holdings(tables: NightlyTables) -> DataFrame:
    return stored(
        tables.read("customer_eligibility").select(CUSTOMER, AGREEMENT).distinct()
    )


def _load_lowest_costs(tables: NightlyTables) -> DataFrame:
    return stored(get_lowest_costs(tables.read("material_eligibility")))


def _load_holdings_and_costs(tables: NightlyTables) -> list[DataFrame]:
    return run_concurrently(
        tables.spark, lambda: _load_holdings(tables), lambda: _load_lowest_costs(tables)
    )


def _load_served_customers(tables: NightlyTables) -> DataFrame:
    return get_served_customers(
        tables.extracts["customer_accounts"], tables.organization
    )
