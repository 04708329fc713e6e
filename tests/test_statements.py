"""Check that every job with an exact result matches its reference SQL query on dirty extracts."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pricepact.plans.insights import queries as insights
from pricepact.plans.nightly import queries as nightly
from pricepact.plans.quotes import queries as quotes
from pricepact.statements import build_statement
from tests.support import assert_same_rows, run_sql, get_sample_folder

EXTRACT_JOB_QUERIES = {
    nightly.hierarchy_edges: "hierarchy_edges",
    nightly.pricing_hierarchy_build: "hierarchy_paths",
    nightly.customer_eligibility_build: "customer_eligibility",
    nightly.material_eligibility_build: "material_eligibility",
    nightly.stock_cost_build: "stock_cost",
    nightly.invoice_extract_build: "invoice_extract",
    nightly.material_descriptions_build: "material_descriptions",
    nightly.nightly_refresh: "nightly_table_sizes",
    nightly.customer_master: "customer_master",
    nightly.active_agreement_headers: "agreement_headers",
    nightly.active_conditions: "active_conditions",
    nightly.condition_material_matches: "condition_material_matches",
    nightly.agreement_terms: "agreement_terms",
    nightly.list_price_resolution: "list_price_resolution",
    nightly.top_item_codes: "top_item_codes",
    nightly.material_attributes: "material_attributes",
    nightly.material_costs: "material_costs",
    nightly.list_cost_pivot: "list_cost_pivot",
    nightly.invoice_delta_merge: "current_invoice_lines",
    nightly.customer_eligibility_merge: "overnight_holding_changes",
    nightly.eligibility_backfill: "month_end_eligibility",
    nightly.stock_cost_history_merge: "merged_cost_history",
    insights.invoice_line_costing: "invoice_line_costing",
    insights.rebate_credit_reconciliation: "rebate_credit_reconciliation",
}

PUBLISHED_TABLE_JOB_QUERIES = {
    quotes.quote_request_run: "report_sizes",
    quotes.material_summary_report: "material_summary_report",
    quotes.customer_report: "customer_report",
    quotes.agreement_report_condensed: "agreement_report_condensed",
    quotes.agreement_report_long: "agreement_report_long",
    quotes.request_validation: "request_validation",
    quotes.request_materials: "request_materials",
    quotes.request_customers: "request_customers",
    quotes.request_eligibility: "request_eligibility",
    quotes.request_matches: "request_matches",
    quotes.request_rate_stats: "request_rate_stats",
    quotes.request_stock_stats: "request_stock_stats",
    quotes.best_agreement_per_quote: "best_agreement_per_quote",
    quotes.quote_cost_vs_stock: "quote_cost_vs_stock",
    quotes.quote_coverage_gaps: "quote_coverage_gaps",
    quotes.co_quoted_materials: "co_quoted_materials",
    insights.attribute_pick_lists: "attribute_pick_lists",
    insights.full_join_size: "full_join_size",
    insights.all_customer_rate_stats: "all_customer_rate_stats",
    insights.approx_rate_quantiles: "rate_quantiles",
    insights.agreement_win_share: "agreement_win_share",
    insights.customer_agreement_coverage: "customer_agreement_coverage",
    insights.expiring_agreements: "expiring_agreements",
    insights.supplier_discount_rollup: "supplier_discount_rollup",
    insights.material_rate_changes: "material_rate_changes",
    insights.similar_agreements: "similar_agreements",
    insights.agreed_cost_inversions: "agreed_cost_inversions",
    insights.supplier_rebate_claims: "supplier_rebate_claims",
    insights.condition_drop_funnel: "condition_drop_funnel",
    insights.unpriced_percent_terms: "unpriced_percent_terms",
    insights.source_integrity_audit: "source_integrity_audit",
    insights.stock_cost_outliers: "stock_cost_outliers",
    insights.price_validity_conflicts: "price_validity_conflicts",
    insights.list_price_history: "list_price_history",
    insights.list_price_realization: "list_price_realization",
    insights.agreement_utilization: "agreement_utilization",
    insights.invoice_agreement_audit: "invoice_agreement_audit",
    insights.agreement_opportunities: "agreement_opportunities",
    insights.top_materials_by_class: "top_materials_by_class",
    insights.hierarchy_closure: "hierarchy_closure",
    insights.hierarchy_defects: "hierarchy_defects",
    insights.hierarchy_missed_eligibility: "hierarchy_missed_eligibility",
    insights.hierarchy_sales_rollup: "hierarchy_sales_rollup",
    insights.customer_families: "customer_families",
    insights.duplicate_materials: "duplicate_materials",
}

REFERENCE_QUERIES = EXTRACT_JOB_QUERIES | PUBLISHED_TABLE_JOB_QUERIES


@pytest.fixture(scope="module")
def results(request, spark, rough_sample, published):
    """Yield a future for each selected job. Small jobs are mostly idle, so they run concurrently."""

    def run_job(job):
        options = (
            {"published_dir": published} if job in PUBLISHED_TABLE_JOB_QUERIES else {}
        )
        return job(spark, rough_sample, **options).toArrow()

    selected_tests = (
        test for test in request.session.items if "results" in test.fixturenames
    )
    jobs = [test.callspec.params["job"] for test in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        yield {job: pool.submit(run_job, job) for job in jobs}


@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_job_matches_reference_sql(results, rough_sample, job):
    expected = run_sql(build_statement(REFERENCE_QUERIES[job]), rough_sample)
    assert expected.num_rows > 0
    assert_same_rows(results[job].result(), expected)


def test_summary_from_extracts_with_custom_run_day_and_no_broadcasts(
    spark, no_broadcasts
):
    folder = get_sample_folder("sf0.001")
    run_day = "20240301"
    expected = run_sql(build_statement("material_summary_report", run_day), folder)
    assert_same_rows(
        quotes.material_summary_report(spark, folder, run_day=run_day), expected
    )
