"""Test quote requests, their reports and the CLI."""

import json

import pytest

from pricepact import cli
from pricepact.cli import EXIT_NOT_PUBLISHED, EXIT_REJECTED, main
from pricepact.columns import AGREEMENT, MATERIAL, PROJECT
from pricepact.plans.quotes import queries as quotes
from pricepact.sources.csv_files import write_reports
from pricepact.statements import build_statement
from tests import rows as r
from tests.support import (
    compute_greedy_set_cover,
    read_report_rows,
    rows_of,
    run_sql,
    settings,
    write_extracts,
)

ONE = "1".zfill(10)
TWO = "2".zfill(10)
FUSE = "42".zfill(18)
# Synthetic name containing every kind of character that needs CSV quoting.
SPECIAL_CHARS_NAME = ' Brill, "Zoë" \\ Sons\nsecond line '
ALL_KEYS = "vertical_market:Energy: solar|customer_market:m|customer_submarket:s|cot:c|district:d"


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Return a directory of extracts with the nightly tables built under `published`."""
    attribute_codes = {
        "customer_classific_kukla": "20",
        "vertical_mkt_attrib_zzbran6": "V",
        "customer_market_zzmarket": "M",
        "customer_submarket_zzsubmarket": "S",
    }
    attribute_filters = {
        "all keys": f"{ALL_KEYS}|zone:Y1|sales_office:O1|sales_office:O1|sales_office:O9",
        "no zone": f"{ALL_KEYS}|sales_office:O1",
    }
    input_dir = write_extracts(
        tmp_path_factory.mktemp("shop"),
        customer_accounts=[
            r.make_account(ONE, name_name1=SPECIAL_CHARS_NAME, **attribute_codes),
            r.make_account(TWO),
        ],
        agreement_scopes=[
            r.make_header("A", ONE),
            r.make_header("A", TWO),
            r.make_header("B", ONE),
        ],
        materials=[r.material(FUSE, {"P1": "PD"})],
        stock_valuations=[r.make_valuation(FUSE, "P1", "20", 100)],
        agreement_conditions=[
            r.make_condition("a", "A", FUSE),
            r.make_condition("b", "B", FUSE),
        ],
        condition_rates=[
            r.make_rate("a", "12.30", 100),
            r.make_rate("b", "123.00", 1000),
        ],
        code_texts=[
            r.text("vertical_market", "V", "Energy: solar"),
            r.text("customer_market", "M", "m"),
            r.text("customer_submarket", "S", "s"),
            r.text("cot", "20", "c"),
            r.text("district", "D1", "d"),
            r.text("location", "P1", zone_zzone="Y1"),
        ],
        quote_requests=[
            r.make_request("list", ["1", "02", "", None], ["42", "7"]),
            r.make_request("switched off", ["1"], ["42"], eligibility_options="0111"),
            *(
                r.make_request(
                    project_id,
                    None,
                    ["42"],
                    customer_option="3",
                    customer_attributes=attributes,
                )
                for project_id, attributes in attribute_filters.items()
            ),
        ],
    )
    assert (
        main(
            ["refresh", "--input", input_dir, "--output", f"{input_dir}/published"],
            spark,
        )
        == 0
    )
    return input_dir


@pytest.fixture
def quote(spark, shop, tmp_path):
    """Return a function that submits a quote request from customer and material CSV contents."""

    def submit_request(
        customers_csv: str, materials_csv: str, *extra_args: str, reports="1111"
    ) -> int:
        uploads = {
            tmp_path / "customers.csv": customers_csv,
            tmp_path / "materials.csv": materials_csv,
        }
        for path, content in uploads.items():
            path.write_text(content)
        request_args = ["1", "none", "1111", reports, *map(str, uploads), "P7"]
        dir_args = [
            "--input",
            shop,
            "--published",
            f"{shop}/published",
            "--output",
            str(tmp_path),
        ]
        return main(["quote", *request_args, *dir_args, *extra_args], spark)

    return submit_request


def test_request_validation_reports_first_failed_check(spark, tmp_path):
    requests = [
        r.make_request("ok", [], []),
        r.make_request(
            "bad_eligibility_options", None, None, eligibility_options="1111\n"
        ),
        r.make_request("bad_report_options", None, None, report_options=None),
        r.make_request("no_material_file", None, None),
        r.make_request("no_customer_file", None, [], customer_option="2"),
        r.make_request(
            "bad_attributes",
            None,
            [],
            customer_option=None,
            customer_attributes="cot:x|",
        ),
    ]
    validated_df = quotes.request_validation(
        spark, write_extracts(tmp_path, quote_requests=requests)
    )
    expected = {request["project_id"]: request["project_id"] for request in requests}
    assert dict(rows_of(validated_df, "project_id", "status")) == expected


def test_hierarchy_nodes_expand_to_leaf_customers(spark, tmp_path):
    edges = [("2", "1"), ("3", "2"), ("4", "1"), ("8", "9"), ("9", "8")]
    input_dir = write_extracts(
        tmp_path,
        hierarchy_links=[
            r.make_link(child.zfill(10), parent.zfill(10)) for child, parent in edges
        ],
        quote_requests=[
            r.make_request(
                "P", ["1", "2", "9", "123456789012"], [], customer_option="2"
            )
        ],
    )
    customers = [
        int(customer_id)
        for _, customer_id in rows_of(quotes.request_customers(spark, input_dir))
    ]
    assert customers == [3, 3, 4, 9, 1234567890]


def test_request_eligibility_filters_by_options_and_attributes(spark, shop):
    eligibility_df = quotes.request_eligibility(spark, shop)
    assert dict(rows_of(eligibility_df.groupBy("project_id").count())) == {
        "list": 3,
        "all keys": 2,
    }


def test_equal_costs_in_different_pricing_units_are_tied(spark, shop):
    best_offers_df = quotes.best_agreement_per_quote(spark, shop).filter(
        "project_id = 'list'"
    )
    actual = rows_of(
        best_offers_df,
        "customer_kunnr",
        "sales_deal_knumaag",
        "piece_cost",
        "runner_up_cost",
    )
    assert actual == [(TWO, "A", 0.123, None), (ONE, "A", 0.123, 0.123)]


def test_quote_agreement_cover_matches_greedy_reference(spark, rough_sample, published):
    matches = run_sql(build_statement("request_matches"), rough_sample)
    expected = compute_greedy_set_cover(rows_of(matches, PROJECT, AGREEMENT, MATERIAL))
    cover_df = quotes.quote_agreement_cover(
        spark, rough_sample, published_dir=published
    )
    assert expected and rows_of(cover_df) == expected


def test_report_job_writes_one_directory_per_request(spark, shop, tmp_path):
    quotes.agreement_report_long(spark, shop, output_dir=str(tmp_path))
    expected_counts = {"list": 3, "all keys": 2, "no zone": 0, "switched off": 0}
    for project_id, count in expected_counts.items():
        records = read_report_rows(
            tmp_path, project_id, "material_agreement_report_long"
        )
        assert [len(record) for record in records] == [15] * count


def test_quote_command_writes_reports_from_uploads(quote, tmp_path, capsys):
    lookup_path = tmp_path / "classes.csv"
    lookup_path.write_text('"Farms, large",20\n')
    assert (
        quote("1\r\n2\r\n", "Material\n42\n\n", "--lookup", f"cot={lookup_path}") == 0
    )

    stdout_rows = map(json.loads, capsys.readouterr().out.splitlines())
    assert {row["report"]: row["row_count"] for row in stdout_rows} == {
        "material_summary_report": 2,
        "customer_report": 2,
        "agreement_report_condensed": 2,
        "agreement_report_long": 3,
    }
    first_customer = read_report_rows(tmp_path, "P7", "customer_report")[0]
    assert first_customer[:6] == [
        ONE,
        "O1",
        "P1",
        SPECIAL_CHARS_NAME,
        "Farms, large",
        "Energy: solar",
    ]
    matched_row, unmatched_row = read_report_rows(tmp_path, "P7", "material_summary")
    assert [float(value) for value in matched_row[-6:]] == pytest.approx(
        [2, 1, 12.3, 12.3, 12.3, 100]
    )
    assert unmatched_row == ["Material".rjust(18, "0")] + [""] * 33


def test_rerun_overwrites_report_even_when_result_is_empty(quote, tmp_path):
    for materials_csv, expected_count in (("42\n", 2), ("43\n", 0)):
        assert quote("1\n", materials_csv, reports="0001") == 0
        assert (
            len(read_report_rows(tmp_path, "P7", "material_agreement_report_long"))
            == expected_count
        )
    assert len(list(tmp_path.glob("report=*"))) == 1


def test_writes_no_reports_for_invalid_request_or_unpublished_tables(
    quote, tmp_path, capsys
):
    assert quote("1\n", "42\n", reports="yes") == EXIT_REJECTED
    assert json.loads(capsys.readouterr().out)["status"] == "bad_report_options"
    assert (
        quote("1\n", "42\n", "--published", str(tmp_path / "nowhere"))
        == EXIT_NOT_PUBLISHED
    )
    assert "material_eligibility has not been published" in capsys.readouterr().err
    assert not list(tmp_path.glob("report=*"))


def test_large_report_splits_into_at_most_32_files_and_preserves_other_reports(
    spark, tmp_path
):
    def write_id_report(project_id: str, row_count: int) -> None:
        df = spark.range(row_count).selectExpr(f"'{project_id}' AS project_id", "id")
        write_reports(df, df.select("project_id").distinct(), str(tmp_path), "ids", 10)

    write_id_report("small", 3)
    no_coalesce_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, no_coalesce_conf):
        write_id_report("large", 1000)
    assert 8 < len(list(tmp_path.glob("report=large_ids/*.csv"))) <= 32
    assert read_report_rows(tmp_path, "large", "ids") == sorted(
        [str(row_id)] for row_id in range(1000)
    )
    assert len(read_report_rows(tmp_path, "small", "ids")) == 3


def test_cli_lists_and_runs_jobs_by_name(spark, shop, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "request_materials" in capsys.readouterr().out
    result_path = str(tmp_path / "result")
    assert (
        main(
            ["run", "request_materials", "--input", shop, "--result", result_path],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(result_path).count() == 5


def test_upload_with_unclosed_quote_and_mixed_line_endings_keeps_all_rows(
    quote, tmp_path
):
    assert quote("1\n", '40\n"41\n42\r\n43\r\n44', reports="1000") == 0
    material_ids = [
        int(row[0]) for row in read_report_rows(tmp_path, "P7", "material_summary")
    ]
    assert material_ids == [40, 41, 42, 43, 44]


@pytest.mark.parametrize("option", [["--output", "x"], ["--option", "days=3"]])
def test_unsupported_job_option_raises_usage_error(option, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["run", "request_materials", "--input", "nowhere", *option])
    assert "request_materials takes no" in capsys.readouterr().err


def test_cli_passes_catalog_and_conf_to_spark_session(spark, shop, monkeypatch):
    captured_conf = {}
    monkeypatch.setattr(
        cli,
        "build_session",
        lambda name, extra_conf: captured_conf.update(extra_conf) or spark,
    )
    options = ["--input", shop, "--catalog", "hive", "--conf", "spark.app.name=a=b"]
    assert main(["run", "expiring_agreements", "--option", "days=3", *options]) == 0
    assert captured_conf == {
        "spark.sql.catalogImplementation": "hive",
        "spark.app.name": "a=b",
    }
