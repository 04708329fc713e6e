"""Test boundary cases of the insight queries on small synthetic inputs."""

from decimal import Decimal

from pricepact.plans.insights import queries as insights
from pricepact.plans.quotes import queries as quotes
from tests import rows as r
from tests.support import sort_rows, rows_of, write_extracts


def test_audit_treats_validity_bounds_as_inclusive(spark, tmp_path):
    days = ["20231231", "20240101", "20240131", "20240201", "20240230", None]
    folder = write_extracts(
        tmp_path,
        customer_accounts=[r.make_account("C")],
        agreement_scopes=[
            r.make_header("A", "C", **r.make_validity("20240101", "20240131"))
        ],
        materials=[r.material("M")],
        agreement_conditions=[
            r.make_condition(
                "unrated", "A", "M", **r.make_validity("20240131", "20240201")
            )
        ],
        invoice_lines=[
            *(
                r.make_sale_row(number, "C", "M", "A", day)
                for number, day in enumerate(days)
            ),
            r.make_sale_row(6, None, None, "A", "20240131"),
            r.make_sale_row(7, "C", "M", "", "20240131"),
        ],
    )
    actual = sorted(rows_of(insights.invoice_agreement_audit(spark, folder)))
    assert [row[3:] for row in actual] == [
        *[(False, False), (True, False), (True, True), (False, True)],
        *[(None, None), (None, None), (False, False)],
    ]


def test_reports_only_gaps_and_overlaps_between_valid_periods(spark, tmp_path):
    periods = {
        "january": ("20240101", "20240131"),
        "seamless": ("20240201", "20240228"),
        "after the leap day": ("20240301", "20240331"),
        "on its last day": ("20240331", "99991231"),
        "impossible": ("20240230", "20240401"),
        "reversed": ("20240601", "20240501"),
    }
    records = [
        r.make_price_record(name, "M", **r.make_validity(*bounds))
        for name, bounds in periods.items()
    ]
    folder = write_extracts(tmp_path, price_records=records * 2)
    conflicts_df = insights.price_validity_conflicts(spark, folder)
    assert rows_of(conflicts_df, "first_day", "last_day", "finding", "day_count") == [
        ("20240229", "20240229", "gap", 1),
        ("20240331", "20240331", "overlap", 1),
    ]


def test_realization_uses_lowest_of_latest_list_prices(spark, tmp_path):
    june_validity = r.make_validity("20240610", "20240620")
    folder = write_extracts(
        tmp_path,
        price_records=[
            r.make_price_record("old", "M"),
            r.make_price_record("new", "M", **june_validity),
        ],
        condition_rates=[
            r.make_list_price_row("old", "1"),
            r.make_list_price_row("new", "30", 10),
            r.make_list_price_row("new", "4"),
        ],
        invoice_lines=[
            r.make_sale_row(1, "C", "M", "", "20240609", 2, "1.50"),
            r.make_sale_row(2, "C", "M", "", "20240610", 2, "5"),
            r.make_sale_row(3, "C", "unlisted", "", "20240610"),
            r.make_sale_row(4, "C", "M", "", "20240610", -1),
            r.make_sale_row(5, "C", "unlisted", "", "20240610", plant_werks=None),
        ],
    )
    assert rows_of(insights.list_price_realization(spark, folder)) == [
        ("202406", None, 1, 0, None, None),
        ("202406", "P1", 3, 2, Decimal("6.50"), 8.0),
    ]


def test_agreement_expires_at_earlier_of_scope_and_condition_end_dates(spark, tmp_path):
    folder = write_extracts(
        tmp_path,
        customer_accounts=[r.make_account("C")],
        agreement_scopes=[
            r.make_header("day 30", "C", valid_to_datbi="20240714"),
            r.make_header("day 31", "C", valid_to_datbi="20240715"),
            r.make_header("by term", "C"),
        ],
        materials=[r.material("M"), r.material("N")],
        agreement_conditions=[
            *(r.make_condition("r", "day 30", material) for material in "MNN"),
            r.make_condition("r", "day 31", "M"),
            r.make_condition("r", "by term", "M", valid_to_datbi="20240614"),
            r.make_condition("r", "unheld", "N"),
        ],
        condition_rates=[r.make_rate("r", "1")],
    )
    assert rows_of(insights.expiring_agreements(spark, folder)) == [
        ("by term", "20240614", 1, 1, 0),
        ("day 30", "20240714", 1, 2, 1),
    ]


def test_reports_coverage_gap_reasons_and_counts_stock_once_per_matched_plant(
    spark, tmp_path
):
    customer = "1".zfill(10)
    other_customer = "2".zfill(10)
    matched, ineligible, unpriced, no_condition, unknown = (
        str(number).zfill(18) for number in range(5)
    )
    folder = write_extracts(
        tmp_path,
        customer_accounts=[
            r.make_account(customer),
            r.make_account(other_customer, plant="P2"),
        ],
        agreement_scopes=[r.make_header("A", customer)] * 2
        + [r.make_header("idle", other_customer)],
        materials=[
            *map(r.material, (matched, ineligible, unpriced)),
            r.material(no_condition, {"P1": "PD", "P2": "PD"}),
        ],
        stock_valuations=[
            *(
                r.make_valuation(no_condition, "P1", *price)
                for price in (("10", 10), ("10", 10), ("4", 1))
            ),
            r.make_valuation(no_condition, "P2", "99", 10),
        ],
        agreement_conditions=[
            r.make_condition("r", "A", matched),
            r.make_condition("r", "B", ineligible),
            r.make_condition("none", "A", unpriced),
        ],
        condition_rates=[r.make_rate("r", "1")],
        quote_requests=[
            r.make_request("P", ["1", "2"], [*"012334"]),
            r.make_request("Q", ["9"], [*"03"]),
        ],
    )
    assert rows_of(quotes.quote_coverage_gaps(spark, folder)) == [
        ("P", ineligible, "other_customers_only"),
        ("P", unpriced, "not_priced"),
        ("P", no_condition, "no_condition"),
        ("P", unknown, "unknown_material"),
        ("Q", matched, "no_eligible_customer"),
        ("Q", no_condition, "no_condition"),
    ]
    assert rows_of(quotes.request_stock_stats(spark, folder)) == [
        ("P", no_condition, 10, 20, 40, 10)
    ]


def test_detects_each_hierarchy_defect_type(spark, tmp_path):
    edges = [
        ("root", ""),
        ("root", "up"),
        ("up", "root"),
        ("two", "root"),
        ("two", "up"),
    ]
    edges += [("self", "self"), ("x", "y"), ("y", "x"), ("below", "x"), ("lost", None)]
    folder = write_extracts(
        tmp_path,
        hierarchy_links=[r.make_link(*edge) for edge in edges * 2],
        customer_accounts=[r.make_account("two")],
    )
    assert sorted(rows_of(insights.hierarchy_defects(spark, folder))) == [
        ("below", 1, None, False, False),
        ("lost", 0, None, False, False),
        ("root", 1, 1, True, False),
        ("self", 1, None, True, False),
        ("two", 2, 2, False, True),
        ("up", 1, 2, True, False),
        ("x", 1, None, True, False),
        ("y", 1, None, True, False),
    ]


def test_reports_missed_eligibility_for_internal_nodes_and_root_agreements(
    spark, tmp_path
):
    folder = write_extracts(
        tmp_path,
        customer_accounts=[r.make_account(node) for node in ("root", "mid", "leaf")],
        hierarchy_links=[
            r.make_link("root", ""),
            r.make_link("mid", "root"),
            r.make_link("leaf", "mid"),
        ],
        agreement_scopes=[
            r.make_header("both", node="root"),
            r.make_header("both", node="mid"),
            r.make_header("top", node="root"),
            r.make_header("top", "mid"),
        ],
    )
    assert rows_of(insights.hierarchy_missed_eligibility(spark, folder)) == [
        ("leaf", "top", "root", 2),
        ("mid", "both", "mid", 0),
        ("root", "both", "root", 0),
        ("root", "top", "root", 0),
    ]


def test_price_exactly_at_threshold_is_not_an_outlier(spark, tmp_path):
    prices = {"M": ["0.99", "1", "2", "4", "9", "9.01"], "too few": ["1", "100"]}
    folder = write_extracts(
        tmp_path,
        materials=[r.material(material, {"P": "PD"}) for material in prices],
        stock_valuations=[
            r.make_valuation(material, "P", price, 1)
            for material in prices
            for price in prices[material]
        ],
    )
    outliers_df = insights.stock_cost_outliers(spark, folder)
    assert rows_of(outliers_df, "standard_price_stprs", "median_price") == [
        (0.99, 3.0),
        (9.01, 3.0),
    ]


def test_reports_inversion_only_when_agreed_cost_exceeds_lowest_open_cost(
    spark, tmp_path
):
    rates = {"equal": ("123.00", 1000), "above": ("0.25", 1), "below": ("0.12", 1)}
    folder = write_extracts(
        tmp_path,
        materials=[r.material("M")],
        agreement_conditions=[r.make_condition(name, name, "M") for name in rates],
        price_records=[
            r.make_price_record("list", "M"),
            r.make_price_record("net", "M", "A911", None),
        ],
        condition_rates=[
            *(r.make_rate(name, *price) for name, price in rates.items()),
            r.make_list_price_row("list", "1"),
            r.make_rate("net", "12.30", 100, "ZPN0"),
        ],
    )
    assert rows_of(insights.agreed_cost_inversions(spark, folder)) == sort_rows(
        [("above", "M", 0.25, 0.123, 0.25 / 0.123)]
    )
