"""Tests for extract readers and scratch storage."""

import csv
import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, inline, lit

from pricepact.cli import main
from pricepact.columns import AGREEMENT, MATERIAL
from pricepact.plans.insights.queries import condition_drop_funnel
from pricepact.plans.nightly import queries as nightly
from pricepact.plans.nightly.conditions import MATCH_RULES, union_sources
from pricepact.plans.nightly.customers import get_served_customers
from pricepact.plans.quotes.requests import summarize_uploads
from pricepact.sources.csv_files import read_upload_folders, write_upload_bundles
from pricepact.sources.extracts import Extracts
from pricepact.sources.publishing import TableStore
from pricepact.sources.scratch import (
    get_shared_folder,
    stored,
    materialize_concurrently,
    temporary_steps,
)
from pricepact.statements import build_statement
from tests import rows as r
from tests.support import (
    assert_same_rows,
    sort_rows,
    rows_of,
    run_sql,
    get_sample_folder,
    settings,
    write_extracts,
)

UPLOAD_LINES_SCHEMA = "project_id string, list_kind string, position int, line string"


def test_extracts_are_built_from_erp_tables(spark):
    folder = get_sample_folder("sf0.001")
    extracts = Extracts(spark, folder)
    accounts = extracts["customer_accounts"]
    materials = extracts["materials"]

    def select_texts(
        kind: str, code_column: str, text_column: str, *extra_columns: str
    ):
        texts = extracts["code_texts"].filter(col("kind") == kind)
        return texts.selectExpr(
            f"code AS {code_column}", f"description AS {text_column}", *extra_columns
        )

    tables = {
        "kna1": accounts.drop("sales_areas"),
        "knvv": accounts.select("customer_kunnr", inline("sales_areas")),
        "mara": materials.drop("texts", "plants").withColumn(
            "client_mandt", lit("100")
        ),
        "makt": materials.select("material_matnr", inline("texts")),
        "marc": materials.select("material_matnr", inline("plants")),
        "tkukt": select_texts("cot", "customer_classific_kukla", "description_vtext"),
        "zzbran6t": select_texts(
            "vertical_market", "vertical_mkt_attrib_zzbran6", "description_vtext"
        ),
        "t171t": select_texts(
            "district", "sales_district_bzirk", "district_name_bztxt"
        ),
        "t685t": select_texts("condition_type", "condition_type_kschl", "name_vtext"),
        "t023t": select_texts(
            "material_group", "material_group_matkl", "material_grp_desc_2_wgbez60"
        ),
        "t134t": select_texts(
            "material_type", "material_type_mtart", "material_type_descr_mtbez"
        ),
        "t141t": select_texts(
            "material_status", "plantspmatl_status_mmsta", "description_mtstb"
        ),
        "lfa1": select_texts(
            "supplier", "vendor_lifnr", "name_name1", "type_of_industry_j1kftind"
        ),
        "zvlocation": select_texts(
            "location", "plant_location", "unused", "zone_zzone"
        ),
    }
    for source in ("A729", "A942", "A944", "A911", "A662"):
        tables[source] = (
            extracts["price_records"].filter(col("source") == source).drop("source")
        )
    for name, table in tables.items():
        table.createOrReplaceGlobalTempView(name)

    erp = Extracts(spark, "erp:global_temp")
    assert_same_rows(erp["price_records"], extracts["price_records"].toArrow())
    expected_texts = extracts["code_texts"].filter("kind NOT LIKE 'customer_%market'")
    assert_same_rows(erp["code_texts"], expected_texts.toArrow())
    expected_customers = get_served_customers(accounts).toArrow()
    assert_same_rows(get_served_customers(erp["customer_accounts"]), expected_customers)
    for array_column in ("texts", "plants"):
        actual, expected = (
            set(
                rows_of(
                    table.filter("material_matnr <> ''").select(
                        MATERIAL, inline(array_column)
                    )
                )
            )
            for table in (erp["materials"], materials)
        )
        assert actual == expected


def test_reads_extracts_from_catalog_tables(spark):
    folder = get_sample_folder("sf0.001")
    Extracts(spark, folder)["hierarchy_links"].write.saveAsTable("hierarchy_links")
    edges = nightly.hierarchy_edges(spark, "catalog:default")
    assert_same_rows(edges, run_sql(build_statement("hierarchy_edges"), folder))


def test_reads_market_descriptions_from_csv(spark, tmp_path):
    folder = write_extracts(
        tmp_path,
        customer_accounts=[r.make_account("C", customer_market_zzmarket="007")],
        code_texts=[
            r.text("customer_market", "007", "old"),
            r.text("district", "D1", "North"),
        ],
    )
    csv_path = tmp_path / "markets.csv"
    csv_path.write_text('007,"Refit, large"\n')
    master = nightly.customer_master(
        spark, folder, text_files={"customer_market": str(csv_path)}
    )
    actual = rows_of(master, "customer_market_description", "district_name_bztxt")
    assert actual == [("Refit, large", "North")]


def test_condition_tables_are_unioned_by_column_name(spark):
    tables = {
        "A524": spark.createDataFrame([("1", "M")], "record string, material string"),
        "A527": spark.createDataFrame([("G", "2")], "group string, record string"),
        "A586": spark.createDataFrame(
            [], "record string, mnitm_prcrefmatl_upmat string"
        ),
    }
    combined = union_sources(tables)
    assert combined.columns == ["source", "record", "material", "group"]
    assert set(rows_of(combined)) == {
        ("A524", "1", "M", None),
        ("A527", "2", None, "G"),
    }


def test_dropped_conditions_are_published_with_their_outcome(spark, tmp_path):
    conditions = [
        r.make_condition("flat", "published", "M"),
        r.make_condition(
            "flat", "other_organization", "M", sales_organization_vkorg=None
        ),
        r.make_condition("flat", "not_in_force", "M", valid_to_datbi=None),
        r.make_condition("flat", "source_rule", "M", "A999"),
        r.make_condition("flat", "no_material", "unknown"),
        r.make_condition("none", "no_rate", "M"),
        r.make_condition("off", "no_list_price", "M"),
    ]
    folder = write_extracts(
        tmp_path,
        materials=[r.material("M")],
        agreement_conditions=conditions,
        condition_rates=[
            r.make_rate("flat", "1"),
            r.make_percentage_rate("off", "100"),
        ],
    )
    condition_drop_funnel(spark, folder, output_dir=folder)
    dropped = TableStore(spark, folder).read("dropped_conditions")
    expected = {row[AGREEMENT]: row[AGREEMENT] for row in conditions[1:]}
    assert dict(rows_of(dropped, AGREEMENT, "outcome")) == expected


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, capsys):
    nightly.top_item_codes(spark, get_sample_folder("sf0.001")).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(created_on_erdat,2012)" in plan
    assert "net_value_netwr" not in plan and "Python" not in plan


def test_checkpoints_use_shared_dir_and_temporary_ones_are_deleted(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    persistent_df = stored(spark.range(3).distinct())
    assert stored(persistent_df) is persistent_df
    with temporary_steps(spark):
        (temp_df,) = materialize_concurrently(spark.range(3).distinct())
        temp_file = Path.from_uri(temp_df.inputFiles()[0])
        assert temp_file.exists() and temp_file.is_relative_to(checkpoint_dir)
    assert not temp_file.exists() and persistent_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_nightly_jobs_read_from_loaded_database(spark, tmp_path, capsys):
    folder = write_extracts(
        tmp_path,
        customer_accounts=[r.make_account("C"), r.make_account("", sales_areas=[None])],
        agreement_scopes=[r.make_header("A", "C")] * 2 + [r.make_scope("B", "a516")],
        code_texts=[r.text("district", "D1", "North"), r.text("district", None)],
    )
    for _ in range(2):
        assert main(["load", "--input", folder, "--database", "warehouse"], spark) == 0
    output_rows = [
        json.loads(line).values() for line in capsys.readouterr().out.splitlines()[36:]
    ]
    table_counts = {name: counts for name, *counts in output_rows}
    assert len(table_counts) == 36
    nonzero_counts = {
        name: counts for name, counts in table_counts.items() if counts != [0, 0]
    }
    assert nonzero_counts == {
        "kna1": [2, 2],
        "knvv": [1, 1],
        "a516": [2, 1],
        "t171t": [2, 1],
    }
    eligibility = nightly.customer_eligibility_build(spark, "erp:warehouse")
    assert (
        rows_of(eligibility, AGREEMENT, "district_name_bztxt") == [("A", "North")] * 2
    )


def test_reads_conditions_from_nine_separate_tables(spark, tmp_path):
    folder = write_extracts(
        tmp_path, agreement_conditions=[r.make_condition("r", "A", "M")]
    )
    sources = sorted(source for rule in MATCH_RULES.values() for source in rule.sources)
    for source in sources:
        conditions = Extracts(spark, folder)["agreement_conditions"].drop("source")
        source_df = conditions.drop(MATERIAL) if source == "A527" else conditions
        source_df.write.parquet(f"{folder}/nine/{source}.parquet")
    active = nightly.active_conditions(spark, folder, conditions_dir=f"{folder}/nine")
    assert dict(rows_of(active, "source", MATERIAL)) == dict.fromkeys(sources, "M") | {
        "A527": None
    }


def test_upload_folders_are_read_and_summarized(spark, tmp_path):
    uploads = {"a_b_customer": '7\n007\n"x\ny"\n12345678901\n', "a_b_material": "7\n"}
    for name, content in uploads.items():
        (tmp_path / "uploads" / f"upload={name}").mkdir(parents=True)
        (tmp_path / "uploads" / f"upload={name}" / "list.csv").write_text(content)
    extracts = Extracts(
        spark,
        write_extracts(tmp_path, customer_accounts=[r.make_account("7".zfill(10))]),
    )
    lines = read_upload_folders(spark, str(tmp_path / "uploads"))
    summary = summarize_uploads(
        lines, extracts["customer_accounts"], extracts["materials"]
    )
    assert rows_of(summary) == [
        ("a_b", "customer", 4, 3, 1, 1),
        ("a_b", "material", 1, 1, 0, 0),
    ]


def test_upload_bundles_round_trip_special_characters(spark, tmp_path, no_broadcasts):
    # Synthetic lines and project names covering the characters that need CSV or path escaping.
    edge_cases = [
        "007",
        " ",
        'a,"b"',
        '"',
        "\n",
        "\r",
        "a\r\nb",
        "#7",
        "\\",
        "\0",
        "\ufeff",
        "",
        None,
    ]
    lines = [
        (project, kind, position, line)
        for project in (None, "", "a_b", "a/b=c%20", "twice", "twice", *"0123456789")
        for kind in ("customer", "material")
        for position, line in enumerate([*edge_cases, f"{project} {kind}"])
    ]
    root = str(tmp_path / "uploads")
    small_files_conf = {
        "spark.sql.files.maxRecordsPerFile": "20",
        "spark.sql.files.maxPartitionBytes": "256",
    }
    with settings(spark, small_files_conf):
        write_upload_bundles(spark.createDataFrame(lines, UPLOAD_LINES_SCHEMA), root)
        actual = rows_of(read_upload_folders(spark, root))
    assert actual == sort_rows(
        (project, kind, line) for project, kind, _, line in lines if line
    )


def test_large_upload_is_split_into_single_column_files(spark, tmp_path):
    lines = [("P", "material", n, f"{n:03}") for n in range(60)]
    root = tmp_path / "uploads"
    write_upload_bundles(
        spark.createDataFrame(lines, UPLOAD_LINES_SCHEMA), str(root), lines_per_file=10
    )
    file_rows = sorted(
        list(csv.reader(file.read_text().splitlines())) for file in root.rglob("*.csv")
    )
    assert file_rows == [
        [[line] for *_, line in lines[start : start + 10]] for start in range(0, 60, 10)
    ]
    actual = read_upload_folders(spark, str(root))
    assert rows_of(actual) == [("P", "material", line) for *_, line in lines]


@pytest.mark.parametrize("content", ["2\n", "0\n1\n2\n"])
def test_rejects_bundle_with_record_count_mismatch(spark, tmp_path, content):
    lines = [("P", "customer", 0, "1"), ("P", "customer", 1, "2")]
    root = tmp_path / "uploads"
    write_upload_bundles(spark.createDataFrame(lines, UPLOAD_LINES_SCHEMA), str(root))
    # Simulate a corrupted bundle file.
    next(root.rglob("*.csv")).write_text(content)
    extracts = Extracts(spark, write_extracts(tmp_path))
    uploads = read_upload_folders(spark, str(root))
    with pytest.raises(SparkRuntimeException, match="does not match its index"):
        summarize_uploads(
            uploads, extracts["customer_accounts"], extracts["materials"]
        ).collect()


def test_bundle_writer_accepts_empty_input_and_rejects_existing_dir(spark, tmp_path):
    empty_df = spark.createDataFrame([], UPLOAD_LINES_SCHEMA)
    root = str(tmp_path / "uploads")
    write_upload_bundles(empty_df, root)
    assert rows_of(read_upload_folders(spark, root)) == []
    with pytest.raises(FileExistsError):
        write_upload_bundles(empty_df, root)
