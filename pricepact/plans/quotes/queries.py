"""Entry points for the quote jobs and their steps, each taking a session and the extracts directory.

Each job processes all of `quote_requests`. Reports are written to `output_dir`, one CSV directory
per request, or to a scratch directory if it is unset. Extra options are passed to `open_tables`.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from pricepact.columns import PROJECT
from pricepact.plans.nightly.conditions import filter_covered_materials
from pricepact.plans.nightly.refresh import refresh
from pricepact.plans.nightly.tables import (
    LiveTables,
    NightlyTables,
    open_tables,
    create_publisher,
)
from pricepact.plans.quotes import advice, reports, statistics
from pricepact.plans.quotes.matching import Matches, find_matches, select_holders
from pricepact.plans.quotes.requests import Requests
from pricepact.session import run_concurrently
from pricepact.sources.csv_files import with_lookup_files, write_reports
from pricepact.sources.scratch import run_with_cleanup, new_scratch_path, stored


def quote_request_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    published_dir: str | None = None,
    lookup_files: Mapping[str, str] | None = None,
    **options,
) -> DataFrame:
    """Process every request against the published tables and write its selected reports.

    If `published_dir` is unset, the tables are first published to a scratch directory.
    `lookup_files` maps code kinds to headerless (name, value) CSV files for the customer report.
    """
    tables = create_publisher(spark, data_dir, output_dir=published_dir, **options)
    if published_dir is None:
        refresh(tables, reports.REQUIRED_TABLES, sort=False)
    code_texts = with_lookup_files(tables.extracts["code_texts"], lookup_files or {})
    output_dir = output_dir or new_scratch_path(spark, "reports")
    live_tables = LiveTables(tables.store, tables.organization)
    return run_with_cleanup(
        spark,
        lambda: reports.generate_reports(
            _load_requests(tables), live_tables, code_texts, output_dir
        ),
    )


def material_summary_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Report each requested material with its description, list costs, stock costs and agreed rates.

    Quotes are priced from this report, so unknown materials are included too.
    """
    tables = open_tables(spark, data_dir, **options)
    filtered_tables = tables.for_materials(_load_requests(tables).narrow)
    matches, descriptions, stock_cost = run_concurrently(
        spark,
        lambda: _load_report_matches(tables, reports.SUMMARY),
        lambda: filtered_tables.read("material_descriptions"),
        lambda: filtered_tables.read("stock_cost"),
    )
    report_df = reports.material_summary(matches, descriptions, stock_cost)
    return _write_report(report_df, matches, reports.SUMMARY, output_dir)


def customer_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lookup_files: Mapping[str, str] | None = None,
    **options,
) -> DataFrame:
    """Report each request's customers who hold an agreement for one of its materials.

    These are the customers eligible for a quote. `lookup_files` maps code kinds to headerless
    (name, value) CSV files that override their descriptions.
    """
    tables = open_tables(spark, data_dir, **options)
    code_texts = with_lookup_files(tables.extracts["code_texts"], lookup_files or {})
    matches = _load_report_matches(tables, reports.CUSTOMERS)
    return _write_report(
        reports.customer_list(matches, code_texts),
        matches,
        reports.CUSTOMERS,
        output_dir,
    )


def agreement_report_condensed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Report each request's distinct agreement and material terms, without customers.

    The report lists the available agreements and stays small however many customers hold them.
    """
    matches = _load_report_matches(
        open_tables(spark, data_dir, **options), reports.CONDENSED
    )
    return _write_report(
        reports.condensed_terms(matches), matches, reports.CONDENSED, output_dir
    )


def agreement_report_long(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Report every customer, material and agreement match for each request.

    This is the detail behind the other reports. An agreement appears once per eligibility route.
    """
    matches = _load_report_matches(
        open_tables(spark, data_dir, **options), reports.LONG
    )
    return _write_report(reports.long_lines(matches), matches, reports.LONG, output_dir)


def request_validation(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each request's customer selection mode and status ('ok' or the rejection reason).

    An invalid request gets a rejection reason without failing the rest of the batch.
    """
    requests = _load_requests(open_tables(spark, data_dir, **options))
    return requests.headers.select(PROJECT, "mode", "status")


def request_materials(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each accepted request's uploaded material numbers, zero-padded.

    Users omit the ERP's leading zeros. Empty lines are skipped; values are not trimmed or validated.
    """
    return _load_requests(open_tables(spark, data_dir, **options)).materials()


def request_customers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each accepted request's uploaded customers, or those under its uploaded hierarchy nodes.

    A node expands to the endpoints of its paths, up to four levels deep. Duplicates are kept.
    """
    tables = open_tables(spark, data_dir, **options)
    return _load_requests(tables).customers(tables.read("hierarchy_edges"))


def request_eligibility(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the customer eligibility rows selected by each request.

    Filtering customers first keeps the join with the materials small.
    """
    tables = open_tables(spark, data_dir, **options)
    return select_holders(
        _load_requests(tables), tables, ("zone_zzone", "sales_office_vkbur")
    )


def request_matches(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return all eligible agreements for each request's customers and materials, with net rates.

    This is the core lookup: one row per upload line, term and eligibility route.
    """
    return _load_matches(open_tables(spark, data_dir, **options)).listing()


def request_rate_stats(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return agreed rate statistics per requested material, in the most frequent pricing unit.

    The range shows a quote's pricing flexibility. The mean is weighted by customers and routes.
    """
    return statistics.compute_rate_stats(
        _load_matches(open_tables(spark, data_dir, **options))
    )


def request_stock_stats(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return stock cost statistics per requested material at the matched customers' plants.

    Stock cost is the cost of supplying the material without an agreement.
    """
    return statistics.compute_stock_stats(
        *_load_matches_and_stock(open_tables(spark, data_dir, **options))
    )


def best_agreement_per_quote(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Return the cheapest agreement and the runner-up per request, customer and material.

    This shows which agreement to cite and what losing it would cost. Costs are per piece.
    """
    return advice.find_best_agreements(
        _load_matches(open_tables(spark, data_dir, **options))
    )


def quote_cost_vs_stock(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare each requested material's lowest agreed cost with its stock cost.

    A ratio below 1 means the agreement is cheaper than supplying from stock.
    """
    matches, stock_cost = _load_matches_and_stock(
        open_tables(spark, data_dir, **options)
    )
    return advice.compare_cost_to_stock(
        statistics.compute_rate_stats(matches),
        statistics.compute_stock_stats(matches, stock_cost),
    )


def quote_coverage_gaps(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each requested material that matched no agreement, with the reason.

    The reason indicates whom to contact: the requester, the master data team or the supplier.
    """
    tables = open_tables(spark, data_dir, **options)
    materials = _load_requests(tables).narrow(tables.extracts["materials"])
    matches, covered_materials = run_concurrently(
        spark,
        lambda: _load_matches(tables),
        lambda: stored(filter_covered_materials(tables.keyed_conditions(), materials)),
    )
    return advice.find_coverage_gaps(matches, materials, covered_materials)


def quote_agreement_cover(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return a small set of agreements per request that covers all of its matched materials.

    Uses greedy set cover. Each cited agreement creates a claim to process, so fewer are better.
    """
    return advice.compute_agreement_set_cover(
        _load_matches(open_tables(spark, data_dir, **options))
    )


def co_quoted_materials(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the five materials most often requested together with each material.

    These suggest materials that a request may be missing. A pair must co-occur at least twice.
    """
    tables = open_tables(spark, data_dir, **options)
    return advice.find_co_quoted_materials(
        _load_requests(tables), tables.extracts["materials"]
    )


def _load_requests(tables: NightlyTables) -> Requests:
    return Requests.from_table(tables.extracts["quote_requests"])


def _load_matches(tables: NightlyTables) -> Matches:
    return find_matches(_load_requests(tables), tables)


def _load_matches_and_stock(tables: NightlyTables) -> list:
    return run_concurrently(
        tables.spark, lambda: _load_matches(tables), lambda: tables.read("stock_cost")
    )


def _load_report_matches(tables: NightlyTables, report: reports.Report) -> Matches:
    requests = Requests.from_table(report.chosen_by(tables.extracts["quote_requests"]))
    return find_matches(requests, tables, report.holder_details, report.term_details)


def _write_report(
    df: DataFrame, matches: Matches, report: reports.Report, output_dir: str | None
) -> DataFrame:
    root = output_dir or new_scratch_path(df.sparkSession, "reports")
    projects = matches.requests.accepted().select(PROJECT)
    df, counts = (
        (df, matches.row_counts()) if report == reports.LONG else (stored(df), None)
    )
    write_reports(df, projects, root, report.folder, counts=counts)
    return df
