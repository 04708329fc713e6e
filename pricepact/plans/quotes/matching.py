"""Find the agreements that a request's customers are eligible for and that cover its materials.

Joining all customers to all materials on the agreement is far too large to materialize, and even a
single request fans out to customers times materials. Matches are therefore kept in factorized form,
as the two join inputs, and are expanded only for results that list every match.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, explode, lit
from pyspark.sql.types import StructType

from pricepact.columns import (
    AGREEMENT,
    CUSTOMER,
    DELIVERING_PLANT,
    MATERIAL,
    PROJECT,
    ELIGIBILITY_TYPE,
    UNIT,
)
from pricepact.functions.codes import is_flag_set
from pricepact.operators.joins import fan_out_join, semi_join, triangle_join, union_all
from pricepact.plans.nightly.tables import Tables
from pricepact.plans.quotes.requests import (
    ATTRIBUTES,
    BY_ATTRIBUTES,
    Requests,
    parse_selected_values,
)
from pricepact.rules import ROUTES
from pricepact.session import run_concurrently
from pricepact.sources.scans import is_plain_scan
from pricepact.sources.scratch import stored

MATCH_SCHEMA = f"""
    {PROJECT} string, {AGREEMENT} string, {CUSTOMER} string, {ELIGIBILITY_TYPE} string,
    {DELIVERING_PLANT} string, {MATERIAL} string, eligibility_type string, {UNIT} int,
    net_rate decimal(24,7)"""

_HOLDER_COLUMNS = (CUSTOMER, AGREEMENT, ELIGIBILITY_TYPE, DELIVERING_PLANT)
_TERM_COLUMNS = (AGREEMENT, MATERIAL, "eligibility_type", UNIT, "net_rate")

_OFFICE = "sales_office"
_OTHER_KEYS = tuple(key for key in ATTRIBUTES if key != _OFFICE)


@dataclass(frozen=True)
class Matches:
    """A batch of requests with its matches in factorized form.

    `holders` are the customer eligibility rows selected by each request. `offers` are the material
    eligibility rows for all requested materials. `terms` are the offers for a request's upload
    lines, limited to agreements with holders in that request; `holder_rows` is the holder count. A
    match is a term joined to a holder on request and agreement.
    """

    requests: Requests
    holders: DataFrame
    offers: DataFrame
    terms: DataFrame

    def only(self, projects: DataFrame) -> "Matches":
        """Filter the matches to the requests in `projects`."""
        return Matches(
            self.requests.only(projects),
            self.holders.join(projects, PROJECT, "left_semi"),
            self.offers,
            self.terms.join(projects, PROJECT, "left_semi"),
        )

    def rows(self) -> DataFrame:
        """Join terms to holders, returning one row per match."""
        holders = self.holders.select(PROJECT, *_HOLDER_COLUMNS)
        return fan_out_join(self.terms, holders, [PROJECT, AGREEMENT])

    def row_counts(self) -> DataFrame:
        """Count matches per request without expanding them. Requests with no matches are omitted."""
        return self.terms.groupBy(PROJECT).agg(F.sum("holder_rows").alias("row_count"))

    def listing(self) -> DataFrame:
        """Return one row per match, with only the columns in `MATCH_SCHEMA`."""
        return self.rows().select(*StructType.fromDDL(MATCH_SCHEMA).names)

    def matched_holders(self) -> DataFrame:
        """Return the holders that have at least one match."""
        return semi_join(self.holders, self.terms, [PROJECT, AGREEMENT])


def find_matches(
    requests: Requests,
    tables: Tables,
    holder_details: Sequence[str] = (),
    term_details: Sequence[str] = (),
) -> Matches:
    """Filter both eligibility tables by the requests before matching them to each other.

    `holder_details` and `term_details` name extra columns to include in the holders and terms.
    """

    def select_offers() -> DataFrame:
        columns = dict.fromkeys((*_TERM_COLUMNS, *term_details))
        offers = tables.read("material_eligibility").select(*columns)
        # For a batch, the join to its upload lines already filters a published table, saving a shuffle.
        return (
            offers
            if is_plain_scan(offers) and not requests.lone
            else requests.narrow(offers)
        )

    holders, offers = run_concurrently(
        tables.spark,
        lambda: stored(select_holders(requests, tables, holder_details)),
        lambda: stored(select_offers()),
    )
    holder_counts = holders.groupBy(PROJECT, AGREEMENT).agg(
        count("*").alias("holder_rows")
    )
    terms = triangle_join(
        requests.materials(), offers, holder_counts, (PROJECT, MATERIAL, AGREEMENT)
    )
    requested_offers = offers if requests.lone else requests.narrow(offers)
    return Matches(requests, holders, requested_offers, stored(terms))


def select_holders(
    requests: Requests, tables: Tables, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the customer eligibility rows matching each request's route flags and customer selection.

    A batch of requests is joined to the table. A single request's criteria are applied as filters
    instead, so they are pushed down to the scan.
    """
    columns = list(dict.fromkeys((PROJECT, *_HOLDER_COLUMNS, *extra_columns)))
    if requests.lone:
        return _select_single_request_holders(requests, tables).select(columns)
    eligibility, listed_customers = run_concurrently(
        tables.spark,
        lambda: tables.read("customer_eligibility"),
        lambda: stored(_get_listed_customers(requests, tables.read("hierarchy_edges"))),
    )
    eligibility = eligibility.select(
        *dict.fromkeys((*columns[1:], *ATTRIBUTES.values()))
    )
    selections = []
    if BY_ATTRIBUTES in requests.modes:
        eligibility = stored(eligibility)
        selections.append(select_customers_by_attributes(requests, eligibility))
    selections.append(fan_out_join(eligibility, listed_customers, [CUSTOMER]))
    return union_all(selections).filter(is_route_enabled()).select(columns)


def is_route_enabled() -> Column:
    """Return a predicate testing whether a request's `eligibility_options` enable the row's route."""
    flag_position = array_position(lit(list(ROUTES)), col(ELIGIBILITY_TYPE)).cast("int")
    return is_flag_set("eligibility_options", flag_position)


def select_customers_by_attributes(
    requests: Requests, customers: DataFrame
) -> DataFrame:
    """Join each customer row to the id and route flags of every request matching its attributes.

    The join key is the sales office, the most granular attribute. The other six are applied as
    filters after the join, so a request that omits an attribute matches no customers.
    """
    selected_values = (
        parse_selected_values(key).alias(f"_{key}") for key in _OTHER_KEYS
    )
    office_col = ATTRIBUTES[_OFFICE]
    requested_offices = (
        requests.accepted()
        .filter(col("mode") == BY_ATTRIBUTES)
        .select(
            PROJECT,
            "eligibility_options",
            *selected_values,
            parse_selected_values(_OFFICE).alias(office_col),
        )
        .withColumn(office_col, explode(office_col))
    )
    attribute_filter = " AND ".join(
        f"array_contains(_{key}, {ATTRIBUTES[key]})" for key in _OTHER_KEYS
    )
    return fan_out_join(customers, requested_offices, [office_col]).filter(
        attribute_filter
    )


def _select_single_request_holders(requests: Requests, tables: Tables) -> DataFrame:
    request = requests.lone
    route_flags = request["eligibility_options"] if requests.modes else ""
    enabled_routes = [route for route, flag in zip(ROUTES, route_flags) if flag == "1"]
    eligibility = tables.read("customer_eligibility").filter(
        col(ELIGIBILITY_TYPE).isin(enabled_routes)
    )
    if request["mode"] == BY_ATTRIBUTES:
        for key, column in ATTRIBUTES.items():
            eligibility = eligibility.filter(
                col(column).isin(request["chosen"][key] or [])
            )
        return eligibility.withColumn(PROJECT, lit(request[PROJECT]))
    listed_customers = stored(requests.customers(tables.read("hierarchy_edges")))
    return fan_out_join(
        requests.skip_others(eligibility, listed_customers, CUSTOMER),
        listed_customers,
        [CUSTOMER],
    )


def _get_listed_customers(requests: Requests, edges: DataFrame) -> DataFrame:
    route_flags = requests.accepted().select(PROJECT, "eligibility_options")
    return requests.customers(edges).join(route_flags, PROJECT)
