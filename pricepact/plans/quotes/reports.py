"""The four reports that a request can enable, and the job that writes them."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pricepact.columns import (
    AGREEMENT,
    CLASS_OF_TRADE,
    CUSTOMER,
    DELIVERING_PLANT,
    MATERIAL,
    PRICE_LIST,
    PROJECT,
    UNIT,
    VALID_FROM,
    VALID_TO,
)
from pricepact.functions.codes import is_flag_set
from pricepact.operators.joins import join_aggregate, optional_join, union_all
from pricepact.operators.lookups import decode_codes
from pricepact.plans.nightly.tables import LiveTables
from pricepact.plans.quotes.matching import Matches, find_matches
from pricepact.plans.quotes.requests import OK, Requests
from pricepact.plans.quotes.statistics import (
    RATE_STAT_COLUMNS,
    STOCK_STAT_COLUMNS,
    compute_rate_stats,
    compute_stock_stats,
)
from pricepact.session import run_concurrently
from pricepact.sources.csv_files import write_reports

# Published tables needed to process requests.
REQUIRED_TABLES = (
    "material_eligibility",
    "customer_eligibility",
    "stock_cost",
    "material_descriptions",
    "hierarchy_edges",
)

# Column order matters: report files have no header, so consumers read them by position.
_SUMMARY_COLUMNS = (
    MATERIAL,
    "supplier_name",
    "supplier_num",
    "supplier_status",
    "product_hierarchy",
    "vendor_hierarchy_1",
    "vendor_hierarchy_2",
    "vendor_hierarchy_3",
    "mfrpn",
    "mfrpn_abbreviated",
    "material_desc",
    "material_grp_desc",
    "material_grp_num",
    "material_type",
    "natl_dno_code",
    "t3_cost",
    "l_cost",
    "a_cost",
    "b_cost",
    "sd_cost",
    "natl_net_cost",
    "slab_uom",
    *STOCK_STAT_COLUMNS,
    "top_item",
    "upc",
    *RATE_STAT_COLUMNS,
)
_CUSTOMER_COLUMNS = (CUSTOMER, "sales_office_vkbur", DELIVERING_PLANT, "name_name1")
_CUSTOMER_TEXTS = {
    "class_of_trade": ("cot", CLASS_OF_TRADE),
    "vertical_market": ("vertical_market", "vertical_mkt_attrib_zzbran6"),
    "customer_market": ("customer_market", "customer_market_zzmarket"),
    "customer_submarket": ("customer_submarket", "customer_submarket_zzsubmarket"),
    "district": ("district", "sales_district_bzirk"),
}
_CUSTOMER_DETAILS = (
    *_CUSTOMER_COLUMNS,
    *(code for _, code in _CUSTOMER_TEXTS.values()),
)
_CONDENSED_COLUMNS = (
    "condition_type_desc",
    "condition_type_kschl",
    "eligibility_type",
    "description_botext",
    "external_description_abrex",
    MATERIAL,
    VALID_FROM,
    VALID_TO,
    "percentage",
    "price",
    PRICE_LIST,
    UNIT,
    AGREEMENT,
    "net_rate",
)
_LONG_COLUMNS = {
    "condition_type_description": "condition_type_desc",
    "condition_type": "condition_type_kschl",
    "customer_number": CUSTOMER,
    "eligibility_type": "eligibility_type",
    "material_number": MATERIAL,
    VALID_FROM: VALID_FROM,
    VALID_TO: VALID_TO,
    "spa_rate": "net_rate",
    "percent_discount": "percentage",
    "price": "price",
    "price_list": PRICE_LIST,
    "uom": UNIT,
    "agreement_number": AGREEMENT,
    "external_description": "external_description_abrex",
    "description": "description_botext",
}


class Report(NamedTuple):
    """A report definition, including its flag position in `report_options` and its detail columns."""

    name: str
    switch: int
    folder: str
    holder_details: tuple[str, ...] = ()
    term_details: tuple[str, ...] = ()

    def chosen_by(self, requests: DataFrame) -> DataFrame:
        """Return the requests that enable this report."""
        return requests.filter(is_flag_set("report_options", self.switch))


SUMMARY = Report("material_summary_report", 1, "material_summary")
CUSTOMERS = Report(
    "customer_report", 2, "customer_report", holder_details=_CUSTOMER_DETAILS
)
CONDENSED = Report(
    "agreement_report_condensed",
    3,
    "material_agreement_report_condensed",
    term_details=_CONDENSED_COLUMNS,
)
LONG = Report(
    "agreement_report_long",
    4,
    "material_agreement_report_long",
    term_details=_CONDENSED_COLUMNS,
)


def material_summary(
    matches: Matches, descriptions: DataFrame, stock_cost: DataFrame
) -> DataFrame:
    """Join uploaded materials to their descriptions, stock costs and rates, keeping unknown ones."""
    summary = matches.requests.materials()
    for stats in (
        compute_stock_stats(matches, stock_cost),
        compute_rate_stats(matches),
    ):
        summary = join_aggregate(summary, stats, [PROJECT, MATERIAL], "left")
    enriched_summary = optional_join(
        summary, matches.requests.narrow(descriptions), [MATERIAL]
    )
    return enriched_summary.select(PROJECT, *_SUMMARY_COLUMNS)


def customer_list(matches: Matches, code_texts: DataFrame) -> DataFrame:
    """Return customers who hold an agreement for a requested material, with code descriptions."""
    customers = matches.matched_holders().select(PROJECT, *_CUSTOMER_DETAILS).distinct()
    decoded_customers = decode_codes(customers, code_texts, _CUSTOMER_TEXTS)
    return decoded_customers.select(PROJECT, *_CUSTOMER_COLUMNS, *_CUSTOMER_TEXTS)


def condensed_terms(matches: Matches) -> DataFrame:
    """Return each request's distinct terms, without customer columns."""
    return matches.terms.select(PROJECT, *_CONDENSED_COLUMNS).distinct()


def long_lines(matches: Matches) -> DataFrame:
    """Return all matches with columns renamed for the long report."""
    select_exprs = (f"{column} AS {alias}" for alias, column in _LONG_COLUMNS.items())
    return matches.rows().selectExpr(PROJECT, *select_exprs)


def generate_reports(
    requests: Requests, tables: LiveTables, code_texts: DataFrame, output_dir: str
) -> DataFrame:
    """Write the reports selected by accepted requests, using one set of joins for the whole batch.

    Returns (project_id, report, status, row_count), with the report 'none' for a rejected request.
    Raises `NotPublished` before writing anything if a required table is missing.
    """
    tables.check(*REQUIRED_TABLES)
    matches = find_matches(requests, tables, _CUSTOMER_DETAILS, _CONDENSED_COLUMNS)
    builders = {
        SUMMARY: lambda report_matches: material_summary(
            report_matches,
            tables.read("material_descriptions"),
            tables.read("stock_cost"),
        ),
        CUSTOMERS: partial(customer_list, code_texts=code_texts),
        CONDENSED: condensed_terms,
        LONG: long_lines,
    }

    def generate_report(report: Report) -> DataFrame:
        projects = report.chosen_by(requests.accepted()).select(PROJECT)
        if projects.isEmpty():
            return projects
        report_matches = matches.only(projects)
        df = builders[report](report_matches)
        precomputed_counts = report_matches.row_counts() if report == LONG else None
        counts = write_reports(
            df, projects, output_dir, report.folder, counts=precomputed_counts
        )
        return counts.withColumns({"report": lit(report.name), "status": lit(OK)})

    results = run_concurrently(
        tables.spark, *(partial(generate_report, report) for report in builders)
    )
    rejected_exprs = (PROJECT, "'none' AS report", "status", "0L AS row_count")
    return union_all([requests.rejected().selectExpr(*rejected_exprs), *results])
