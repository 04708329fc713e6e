"""Entry points for the nightly jobs and their steps, each taking a session and an extracts directory.

Publishing jobs accept the options of `create_publisher`, notably `output_dir`, which defaults to a
scratch directory. The other jobs accept the options of `open_tables`.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricepact.functions.dates import add_days, previous_month_ends
from pricepact.plans.nightly import (
    conditions,
    descriptions,
    history,
    invoices,
    pricing,
    stock,
)
from pricepact.plans.nightly.refresh import refresh, count_table_rows
from pricepact.plans.nightly.tables import NightlyTables, open_tables, create_publisher
from pricepact.rules import RUN_DAY
from pricepact.session import run_concurrently
from pricepact.sources import erp
from pricepact.sources.catalog import load_tables_into_database, create_scratch_database
from pricepact.sources.scratch import stored


def hierarchy_edges(
    spark: SparkSession,
    data_dir: str,
    run_day: str = RUN_DAY,
    output_dir: str | None = None,
    **options,
) -> DataFrame:
    """Publish the active child-to-parent edges of the pricing hierarchy.

    The edges are used to expand requested hierarchy nodes. A parent of '' marks a root.
    """
    tables = create_publisher(spark, data_dir, run_day, output_dir, **options)
    return _publish(tables, "hierarchy_edges")


def pricing_hierarchy_build(
    spark: SparkSession,
    data_dir: str,
    run_day: str = RUN_DAY,
    output_dir: str | None = None,
    **options,
) -> DataFrame:
    """Publish the edges and the hierarchy flattened into paths of up to five named levels.

    An agreement granted to a node applies to the customers at the ends of its paths. Nodes that
    have no account or are unreachable from a root have no path.
    """
    tables = create_publisher(spark, data_dir, run_day, output_dir, **options)
    return _publish(tables, "hierarchy_edges", "pricing_hierarchy")


def customer_eligibility_build(
    spark: SparkSession,
    data_dir: str,
    run_day: str = RUN_DAY,
    output_dir: str | None = None,
    **options,
) -> DataFrame:
    """Publish each customer's agreements, held directly, by hierarchy or by class of trade.

    This is the customer side of every quote: one row per route to an agreement, enriched with
    customer master data. `text_files` can supply the market and submarket descriptions as CSV.
    """
    tables = create_publisher(spark, data_dir, run_day, output_dir, **options)
    return _publish(tables, "customer_eligibility")


def material_eligibility_build(
    spark: SparkSession,
    data_dir: str,
    run_day: str = RUN_DAY,
    output_dir: str | None = None,
    **options,
) -> DataFrame:
    """Publish the materials that each agreement covers, with their net rates.

    This is the material side of every quote. A net rate is a flat amount or the list price less a
    percentage discount. Percentage conditions without a list price are dropped.
    """
    tables = create_publisher(spark, data_dir, run_day, output_dir, **options)
    return _publish(tables, "material_eligibility")


def stock_cost_build(
    spark: SparkSession,
    data_dir: str,
    run_day: str = RUN_DAY,
    output_dir: str | None = None,
    **options,
) -> DataFrame:
    """Publish the cost of each stocked material per plant, normalized to the material's usual unit.

    Plants value a material per 1, 100 or 1000 pieces; a common unit makes their costs comparable.
    """
    tables = create_publisher(spark, data_dir, run_day, output_dir, **options)
    return _publish(tables, "stock_cost")


def invoice_extract_build(
    spark: SparkSession, data_dir: str, catalog_table: str | None = None, **options
) -> DataFrame:
    """Rebuild the managed table of invoice materials, dates and top-item codes.

    This lets the descriptions job read three plain columns instead of the transactional invoice
    table. If `catalog_table` is omitted, the table is written to a new scratch database.
    """
    table_name = catalog_table or f"{create_scratch_database(spark)}.invoice_extract"
    return create_publisher(
        spark, data_dir, catalog_table=table_name, **options
    ).invoice_extract()


def material_descriptions_build(
    spark: SparkSession,
    data_dir: str,
    run_day: str = RUN_DAY,
    output_dir: str | None = None,
    catalog_table: str | None = None,
    **options,
) -> DataFrame:
    """Publish the wide material table, with top-item codes from the managed invoice extract.

    It has every material field shown on a quote: descriptions, supplier, and list, net and tier costs.
    """
    table_name = catalog_table or f"{create_scratch_database(spark)}.invoice_extract"
    tables = create_publisher(
        spark, data_dir, run_day, output_dir, catalog_table=table_name, **options
    )
    return _publish(tables, "material_descriptions")


def nightly_refresh(
    spark: SparkSession,
    data_dir: str,
    run_day: str = RUN_DAY,
    output_dir: str | None = None,
    rebuild: bool = False,
    **options,
) -> DataFrame:
    """Publish all seven tables for the run day, resuming any interrupted run, and return row counts.

    Tables are built in dependency order, so none reads stale input from the previous day.
    Set `rebuild` to also rebuild tables that are already published for the day.
    """
    tables = create_publisher(spark, data_dir, run_day, output_dir, **options)
    refresh(tables, rebuild=rebuild)
    return count_table_rows(tables.store)


def customer_master(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return home-market customers with their plant, zone, district, office and code descriptions.

    Requests select customers by these attributes. A code with several descriptions yields a row for each.
    """
    return open_tables(spark, data_dir, **options).customer_master()


def active_agreement_headers(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Return the active agreement headers for customers, classes of trade and hierarchy nodes.

    They feed all four eligibility routes. Headers specific to one delivery address are excluded.
    """
    return open_tables(spark, data_dir, **options).agreement_headers()


def active_conditions(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the active agreement conditions that satisfy their condition table's rule.

    Only these feed material eligibility, so check here first when debugging a missing price.
    """
    return open_tables(spark, data_dir, **options).active_conditions()


def condition_material_matches(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Match each active condition to materials by material number, product group or product line.

    The result shows an agreement's intended coverage, whether or not a rate exists.
    """
    tables = open_tables(spark, data_dir, **options)
    matches = conditions.match_materials(
        tables.keyed_conditions(), tables.extracts["materials"]
    )
    return matches.select(*conditions.MATCH_COLUMNS)


def agreement_terms(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each covered material with its flat rate, or its percentage and pricing date.

    These are the negotiated terms, before percentages are converted to amounts.
    """
    tables = open_tables(spark, data_dir, **options)
    return pricing.agreement_terms(
        tables.rated_conditions(), tables.extracts["materials"]
    )


def list_price_resolution(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the list price record per material, price list and date used by a percentage condition.

    The result shows which price a percentage was applied to and whether it came from the archive.
    """
    tables = open_tables(spark, data_dir, **options)
    return tables.list_price_records(tables.rated_conditions())


def top_item_codes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each material's top-item code, based on all deliveries since 2012.

    The ERP stores the code only on invoice lines; conflicts resolve to the maximum code.
    """
    return invoices.compute_top_items(
        open_tables(spark, data_dir, **options).read("invoice_extract")
    )


def material_attributes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each material's description, article number, supplier, code labels and top-item code.

    These are the price-independent columns of the material descriptions table.
    """
    return open_tables(spark, data_dir, **options).material_attributes()


def material_costs(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the active list prices, supplier net costs and tier costs, with their rates.

    These are a material's costs when no agreement applies. Units are not converted.
    """
    return open_tables(spark, data_dir, **options).material_costs()


def list_cost_pivot(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Pivot each listed material's mean rate into one column per price list: SD, L, A and B.

    These are the four list price columns of the material descriptions table. Units are not converted.
    """
    return descriptions.list_cost_pivot(
        open_tables(spark, data_dir, **options).material_costs()
    )


def invoice_delta_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Upsert deliveries into a table holding the current version of every invoice line.

    The delta load includes corrections and duplicates, so only each line's highest delivery is kept.
    The first run initializes the table with the deliveries loaded before the run day's year.
    """
    tables = create_publisher(spark, data_dir, output_dir=output_dir, **options)
    deliveries = tables.extracts["invoice_lines"]
    if tables.store.label(invoices.CURRENT_LINES_TABLE) is None:
        is_before_run_year = col("loaded_at") < datetime(
            int(tables.run_day[:4]), 1, 1, tzinfo=UTC
        )
        invoices.merge_deliveries(tables.store, deliveries.filter(is_before_run_year))
        deliveries = deliveries.filter(~is_before_run_year)
    return invoices.merge_deliveries(tables.store, deliveries)


def customer_eligibility_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Merge the run day's holdings into the stored table, flagging changes since the previous day.

    This lets sales tell customers which agreements they gained or lost. Ended holdings are
    soft-deleted. The first run initializes the table with the previous day's holdings.
    """
    tables = create_publisher(spark, data_dir, output_dir=output_dir, **options)
    days = [tables.run_day]
    if tables.store.label(history.HOLDINGS_TABLE) is None:
        days.insert(0, add_days(tables.run_day, -1))
    customer_master_df = stored(tables.customer_master())
    build_tasks = (
        partial(tables.on(day).customer_eligibility, customer_master_df) for day in days
    )
    for day, eligibility in zip(
        days, run_concurrently(spark, *build_tasks), strict=True
    ):
        history.merge_holdings(
            tables.store, history.aggregate_holdings(eligibility), day
        )
    return tables.store.read(history.HOLDINGS_TABLE)


def eligibility_backfill(
    spark: SparkSession,
    data_dir: str,
    months: int = 6,
    rebuild: bool = False,
    output_dir: str | None = None,
    **options,
) -> DataFrame:
    """Backfill month-end snapshots of customer eligibility and return counts by route.

    The history supports point-in-time eligibility lookups. A restart adds only the missing days.
    """
    tables = create_publisher(spark, data_dir, output_dir=output_dir, **options)
    month_ends = previous_month_ends(tables.run_day, months)
    history_path = f"{tables.store.root}/{history.HISTORY_TABLE}"
    history.backfill(tables, history_path, month_ends, rebuild)
    return history.count_by_route(history.read_history(spark, history_path, month_ends))


def stock_cost_history_merge(
    spark: SparkSession,
    data_dir: str,
    run_day: str = RUN_DAY,
    output_dir: str | None = None,
    **options,
) -> DataFrame:
    """Merge the run day's valuations into the stored stock cost history.

    This allows past invoice lines to be costed as of their own date. The first run initializes the
    table with the extracted history. The table stays readable if a merge is interrupted.
    """
    tables = create_publisher(spark, data_dir, run_day, output_dir, **options)
    store = tables.store
    table_name = stock.COST_HISTORY_TABLE
    if store.label(table_name) is None:
        store.publish(table_name, tables.extracts[table_name].distinct())
    merged_df = stock.update_cost_history(
        store.read(table_name), tables.extracts["stock_valuations"], run_day
    )
    return store.publish(table_name, merged_df, run_day)


def erp_catalog_load(
    spark: SparkSession, data_dir: str, database: str | None = None, **options
) -> DataFrame:
    """Load the extracts into a catalog database as the 36 ERP tables and return their row counts.

    Jobs and users familiar with the ERP schema can then read `erp:<database>`. The database may be
    qualified as `<catalog>.<name>` and defaults to a new scratch database.
    """
    erp_tables = erp.split_into_erp_tables(
        open_tables(spark, data_dir, **options).extracts.latest
    )
    return load_tables_into_database(
        spark, database or create_scratch_database(spark), erp_tables
    )


def _publish(tables: NightlyTables, *names: str) -> DataFrame:
    refresh(tables, names, rebuild=True)
    return tables.store.read(names[-1])
