"""Test that failures leave published tables intact and that interrupted jobs can be restarted."""

from decimal import Decimal

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import assert_true, col

from pricepact.plans.nightly import history, queries as nightly
from pricepact.plans.nightly.invoices import merge_deliveries
from pricepact.plans.nightly.refresh import TABLES, refresh
from pricepact.plans.nightly.tables import (
    LiveTables,
    NightlyTables,
    open_tables,
    create_publisher,
)
from pricepact.sources.catalog import rebuild_managed_table
from pricepact.sources.publishing import IncompleteWriteError, NotPublished, TableStore
from pricepact.sources.schemas import SCHEMAS
from tests import rows as r
from tests.support import rows_of, settings, write_extracts


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "published"))


@pytest.fixture
def extracts(spark, tmp_path):
    return write_extracts(
        tmp_path / "extracts",
        customer_accounts=[r.make_account("C")],
        hierarchy_links=[r.make_link("C", "")],
        agreement_scopes=[
            r.make_header("kept", "C"),
            r.make_header("ended", "C", **r.make_validity("20240501", "20240613")),
            r.make_header("added", "C", **r.make_validity("20240614", "20241231")),
            r.make_header("changed", "C", **r.make_validity("20240601", "20240630")),
            r.make_header("changed", "C", **r.make_validity("20240614", "20250630")),
        ],
    )


def count_published_versions(tmp_path, table_name: str) -> int:
    return len(list((tmp_path / "published" / table_name / "live").glob("0*")))


def test_reading_unpublished_table_raises_error_with_table_name(store):
    with pytest.raises(NotPublished, match="stock_cost"):
        store.read("stock_cost")


def test_staged_version_is_discarded_when_validation_fails(spark, store, tmp_path):
    store.publish("numbers", spark.range(1), "monday")
    with pytest.raises(ValueError), store.staging(
        "numbers", spark.range(5), "tuesday"
    ) as staged_df:
        assert (staged_df.count(), store.read("numbers").count()) == (5, 1)
        raise ValueError("too many rows")
    assert (store.label("numbers"), store.read("numbers").count()) == ("monday", 1)
    assert [path.name for path in tmp_path.glob("published/numbers/data-*")] == [
        "data-0"
    ]


def test_failed_write_preserves_previous_version_and_retry_succeeds(spark, store):
    store.publish("numbers", spark.range(1))
    failing_df = spark.range(8).filter(assert_true(col("id") < 7, "bad row").isNull())
    with pytest.raises(Exception, match="bad row"):
        store.publish("numbers", failing_df)
    assert store.read("numbers").count() == 1
    assert store.publish("numbers", spark.range(3)).count() == 3


def test_publish_keeps_previous_version_readable_and_limits_retained_versions(
    spark, store, tmp_path
):
    for row_count in range(1, 6):
        previous_df = store.publish("numbers", spark.range(row_count))
    store.publish("numbers", spark.range(9))
    assert (previous_df.count(), store.read("numbers").count()) == (5, 9)
    assert len(list(tmp_path.glob("published/numbers/data-*"))) == 3


def test_catalog_view_points_to_live_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), database="default")
    for row_count in (1, 2):
        store.publish("numbers", spark.range(row_count))
        with pytest.raises(ValueError), store.staging("numbers", spark.range(9)):
            raise ValueError("too many rows")
        assert spark.table("default.numbers").count() == row_count


def test_restarted_refresh_skips_already_published_tables(
    spark, extracts, store, tmp_path, monkeypatch
):
    def raise_disk_full(tables):
        raise OSError("disk full")

    publisher = create_publisher(spark, extracts, output_dir=store.root)
    store.publish("pricing_hierarchy", spark.range(1), "20240613")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(NightlyTables, "pricing_hierarchy", raise_disk_full)
        refresh(publisher)
    pending_tables = {
        name: store.label(name) for name in TABLES if not publisher.is_published(name)
    }
    assert pending_tables == {
        "pricing_hierarchy": "20240613",
        "customer_eligibility": None,
    }

    refresh(publisher)
    assert store.read("customer_eligibility").count() == 4
    assert [
        name for name in TABLES if count_published_versions(tmp_path, name) != 1
    ] == ["pricing_hierarchy"]


def test_invoice_extract_build_overwrites_managed_table(spark, tmp_path):
    for row_count in (3, 2):
        lines = [r.make_delivery(delivery_id, "D") for delivery_id in range(row_count)]
        input_dir = write_extracts(tmp_path / str(row_count), invoice_lines=lines)
        nightly.invoice_extract_build(spark, input_dir, catalog_table="invoice_extract")
        assert spark.table("invoice_extract").count() == row_count
    assert spark.catalog.getTable("invoice_extract").tableType == "MANAGED"


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_upsert_replaces_invoice_line_only_for_higher_delivery_id(
    spark, store, threshold
):
    first_batch = [
        r.make_delivery(5, "kept"),
        r.make_delivery(1, "fixed"),
        r.make_delivery(2, "untouched"),
    ]
    second_batch = [
        r.make_delivery(3, "kept", value="3"),
        r.make_delivery(4, "fixed", value="4"),
    ] * 2
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        for batch in (first_batch, second_batch, second_batch):
            merged_df = merge_deliveries(
                store, spark.createDataFrame(batch, SCHEMAS["invoice_lines"])
            )
    actual = rows_of(merged_df, "billing_document_vbeln", "net_value_netwr")
    assert actual == [
        ("fixed", Decimal(4)),
        ("kept", Decimal(1)),
        ("untouched", Decimal(1)),
    ]


def test_eligibility_merge_is_idempotent_for_same_run_day(spark, extracts, store):
    for _ in range(2):
        merged_df = nightly.customer_eligibility_merge(
            spark, extracts, output_dir=store.root
        )
        statuses = rows_of(merged_df, "sales_deal_knumaag", "status")
        assert statuses == [
            (status, status) for status in ("added", "changed", "ended", "kept")
        ]


def test_backfill_writes_missing_partitions_and_preserves_others(
    spark, extracts, tmp_path
):
    tables = open_tables(spark, extracts)
    run_days = ["20240430", "20240531"]
    path = tmp_path / "history"
    history.backfill(tables, str(path), run_days[:1])
    april_files = set(path.glob("run_day=20240430/*"))
    # Simulate a partial file that an interrupted write might leave behind.
    (path / "run_day=20240531").mkdir()
    (path / "run_day=20240531" / "part-0.parquet").write_text("half a file")
    history.backfill(tables, str(path), run_days)
    history.backfill(tables, str(path), run_days[1:], rebuild=True)
    counts_df = history.count_by_route(history.read_history(spark, str(path), run_days))
    assert rows_of(counts_df, "run_day", "row_count") == [
        ("20240430", 1),
        ("20240531", 2),
    ]
    assert set(path.glob("run_day=20240430/*")) == april_files


def test_version_with_row_count_mismatch_is_not_published(spark, store, monkeypatch):
    store.publish("numbers", spark.range(1))
    read_parquet = DataFrameReader.parquet
    with monkeypatch.context() as patch, pytest.raises(
        IncompleteWriteError, match="5 rows, but read 4"
    ):
        patch.setattr(
            DataFrameReader,
            "parquet",
            lambda *args: read_parquet(*args).filter("id > 0"),
        )
        store.publish("numbers", spark.range(5))
    assert store.read("numbers").count() == 1


def test_failed_rebuild_preserves_managed_table(spark):
    for row_count in (1, 2, 3):
        rebuild_managed_table(spark.range(row_count), "default.counted")
    spark.sql("ALTER TABLE counted RENAME TO counted_leaving")
    failing_df = spark.range(8).filter(assert_true(col("id") < 7, "bad row").isNull())
    for _ in range(2):
        with pytest.raises(Exception, match="bad row"):
            rebuild_managed_table(failing_df, "default.counted")
        assert spark.table("counted").count() == 2
    assert rebuild_managed_table(spark.range(4), "default.counted").count() == 4


def test_published_tables_are_reused_only_for_same_organization_and_inputs(
    spark, store, tmp_path
):
    links = [
        r.make_link("home", ""),
        r.make_link("abroad", "", sales_organization_vkorg="2000"),
    ]
    input_dir = write_extracts(tmp_path, hierarchy_links=links)
    name = "hierarchy_edges"
    nightly.hierarchy_edges(spark, input_dir, output_dir=store.root)
    other_org_publisher = create_publisher(
        spark, input_dir, output_dir=store.root, organization="2000"
    )
    assert rows_of(other_org_publisher.read(name)) == [("abroad", "")]
    with pytest.raises(NotPublished, match="organization 2000"):
        LiveTables(store, "2000").read(name)
    (tmp_path / "texts.csv").write_text("1,one\n")
    text_files = {"cot": str(tmp_path / "texts.csv")}
    assert not create_publisher(
        spark, input_dir, output_dir=store.root, text_files=text_files
    ).is_published(name)
    refresh(other_org_publisher, [name])
    assert rows_of(LiveTables(store, "2000").read(name)) == [("abroad", "")]


def test_mismatched_run_days_log_warning(spark, store, caplog):
    for name, run_day in (("fresh", "20240614"), ("stale", "20240613")):
        store.publish(name, spark.range(0), run_day, {"organization": "1000"})
    LiveTables(store).check("fresh")
    assert "different run days" not in caplog.text
    LiveTables(store).check("fresh", "stale")
    assert (
        "different run days: {'fresh': '20240614', 'stale': '20240613'}" in caplog.text
    )
