"""Test point-in-time costs, rebates and quotes against manually calculated results."""

from decimal import Decimal

import pytest

from pricepact.plans.insights import queries as insights
from pricepact.plans.nightly import queries as nightly
from pricepact.rules import RUN_DAY
from pricepact.sources.publishing import TableStore
from tests import rows as r
from tests.support import rows_of, run_sql, write_extracts


def to_decimals(*amounts: str | None) -> tuple:
    return tuple(amount and Decimal(amount) for amount in amounts)


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    fixed_pricing_date = {"conditn_pricing_date_kdatu": "20240110"}
    return write_extracts(
        tmp_path_factory.mktemp("ledger"),
        customer_accounts=[r.make_account("C")],
        agreement_scopes=[
            r.make_header("A", "C", **r.make_validity("20240101", "20240229"))
        ],
        materials=[r.material("M"), r.material("N")],
        agreement_conditions=[
            r.make_condition("flat", "A", "M"),
            r.make_condition("off", "B", "N"),
            r.make_condition("off", "unrelated", "N", **fixed_pricing_date),
        ],
        price_records=[r.make_price_record("old", "N", "A944")],
        condition_rates=[
            r.make_rate("flat", "0.99", 12),
            r.make_percentage_rate("off", "100"),
            r.make_list_price_row("old", "10"),
        ],
        stock_cost_history=[
            r.make_cost_period_row(
                "M", "P1", "1.00", 12, **r.make_validity("20240101", "20240301")
            ),
            r.make_cost_period_row("M", None, "0.05"),
            r.make_cost_period_row("M", "P1", "0"),
        ],
        invoice_lines=[
            r.make_sale_row(1, "C", "M", "A", "20240101", 1206, "200"),
            r.make_sale_row(2, "C", "M", "A", "20240229", 2400, "300"),
            r.make_sale_row(3, "C", "M", "A", "20240301", -6, "-1"),
            r.make_sale_row(4, "C", "M", "A", "20240302", 10, "1"),
            r.make_sale_row(5, "C", "M", "A", "20240230"),
            r.make_sale_row(6, "C", "N", "B", "20240110"),
            r.make_sale_row(7, "C", "N", "B", "20240111"),
        ],
        supplier_credit_notes=[
            *[r.make_credit_note_row(1, "A", "202401", "0.41")] * 2,
            r.make_credit_note_row(2, "A", None, "1.00"),
            r.make_credit_note_row(3, "A", "202312", "5.00"),
            r.make_credit_note_row(4, "", "202401", "9.00"),
            r.make_credit_note_row(5, "A", "202401", None),
        ],
    )


def test_line_costing_uses_invoice_date_and_rounds_half_away_from_zero(spark, ledger):
    columns = (
        "billing_document_vbeln",
        "agreed_cost",
        "customer_eligible",
        "rebate",
        "margin",
    )
    assert sorted(rows_of(insights.invoice_line_costing(spark, ledger), *columns)) == [
        ("D1", 0.0825, True, *to_decimals("1.01", "100.51")),
        ("D2", 0.0825, True, *to_decimals("2.00", "102.00")),
        ("D3", 0.0825, False, *to_decimals("-0.01", "-0.50")),
        ("D4", 0.0825, False, *to_decimals("0.00", "0.50")),
        ("D6", 9.0, False, None, None),
        ("D7", None, False, None, None),
    ]


def test_rebate_claims_use_eligibility_as_of_invoice_date(spark, ledger):
    assert rows_of(insights.supplier_rebate_claims(spark, ledger)) == [
        ("A", "202401", 1, Decimal("1.01"), 0, 0),
        ("A", "202402", 1, Decimal("2.00"), 0, 0),
        ("A", "202403", 0, 0, 2, Decimal("-0.01")),
    ]


def test_lump_sum_credit_is_allocated_to_oldest_shortfall_first(
    spark, ledger, tmp_path
):
    assert rows_of(
        insights.rebate_credit_reconciliation(spark, ledger, str(tmp_path))
    ) == [
        ("A", "", *to_decimals("0", "1.00", "-1.00", "0")),
        ("A", "202312", *to_decimals("0", "5.00", "0", "-5.00")),
        ("A", "202401", *to_decimals("1.01", "0.41", "0.60", "0")),
        ("A", "202402", *to_decimals("2.00", "0", "0.40", "1.60")),
    ]
    rejected_df = TableStore(spark, str(tmp_path)).read("unusable_credit_notes")
    assert rows_of(rejected_df, "credit_note_id") == [(4,), (5,)]


def test_stock_cost_history_merge_is_idempotent(spark, tmp_path):
    input_dir = write_extracts(
        tmp_path,
        stock_cost_history=[
            *[r.make_cost_period_row("same", "P", "12.30", 100)] * 2,
            r.make_cost_period_row("dearer", "P", "1"),
            r.make_cost_period_row(
                "gone", "P", "1", **r.make_validity(RUN_DAY, RUN_DAY)
            ),
            r.make_cost_period_row("nowhere", None, "1"),
        ],
        stock_valuations=[
            r.make_valuation("same", "P", "123.00", 1000),
            *(
                r.make_valuation("dearer", "P", *price)
                for price in (("2", 1), ("20", 10), ("0", 1))
            ),
        ],
    )
    for _ in range(2):
        merged_df = nightly.stock_cost_history_merge(
            spark, input_dir, output_dir=f"{input_dir}/out"
        )
        assert sorted(rows_of(merged_df)) == [
            ("dearer", "P", "20000101", "20240613", 1, 1),
            ("dearer", "P", "20240614", "99991231", 20, 10),
            ("nowhere", None, "20000101", "99991231", 1, 1),
            ("same", "P", "20000101", "99991231", Decimal("12.30"), 100),
        ]


def build_changed_quotes_sql(input_dir: str) -> str:
    """Build SQL that finds changed quotes by running the full best-offer reference query per request day."""
    request_day_expr = "strftime(submitted_at, '%Y%m%d')"
    request_days = rows_of(
        run_sql(f"SELECT DISTINCT {request_day_expr} FROM quote_requests", input_dir)
    )
    return " UNION ALL ".join(
        f"""(SELECT project_id, customer_kunnr, material_matnr,
            CASE WHEN b.piece_cost IS NULL THEN 'lost' WHEN a.piece_cost IS NULL THEN 'gained'
                WHEN b.piece_cost > a.piece_cost * (1 + 1e-13) THEN 'up'
                WHEN b.piece_cost < a.piece_cost * (1 - 1e-13) THEN 'down'
                WHEN a.sales_deal_knumaag <> b.sales_deal_knumaag THEN 'switched' END AS change,
            a.sales_deal_knumaag AS quoted_agreement, a.piece_cost AS quoted_cost,
            b.sales_deal_knumaag AS current_agreement, b.piece_cost AS current_cost
        FROM best_agreement_per_quote@{day} a
        FULL JOIN best_agreement_per_quote b USING (project_id, customer_kunnr, material_matnr)
        JOIN quote_requests USING (project_id)
        WHERE {request_day_expr} = '{day}' AND change IS NOT NULL)"""
        for (day,) in request_days
    )
