"""Test that streaming results are independent of arrival order, batch boundaries and restarts."""

import random
import shutil
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pricepact.session import configure_session
from pricepact.streaming import queries as streams
from pricepact.streaming.tables import HistoryTable, UpsertTable
from tests import rows as r
from tests.support import sort_rows, rows_of, write_extracts

REFERENCE_QUERIES = {
    streams.stream_top_item: "top_item_deliveries",
    streams.stream_invoice_totals: "invoice_totals",
    streams.stream_load_monitor: "load_monitor",
    streams.stream_lapsed_agreement_alerts: "lapsed_agreement_alerts",
    streams.stream_quote_requests: "request_match_counts",
    streams.stream_material_demand: "material_demand",
    streams.stream_quote_conversion: "quote_conversion",
}
STREAMED_TABLES = ("invoice_lines.parquet", "quote_requests.parquet")
NUM_BATCHES = 3


def write_stream_batch(source_dir: str, target_dir: Path, batch_id: int) -> None:
    """Write a random subset of each streamed table, so corrections can arrive before their originals."""
    for name in STREAMED_TABLES:
        table = pq.read_table(f"{source_dir}/{name}")
        shuffled_indices = random.Random(3).sample(
            range(table.num_rows), table.num_rows
        )
        (target_dir / name).mkdir(exist_ok=True)
        pq.write_table(
            table.take(shuffled_indices[batch_id::NUM_BATCHES]),
            target_dir / name / f"{batch_id}.parquet",
        )


def test_upserts_handle_snapshots_and_replayed_batches(spark, tmp_path):
    schema = "key int, value int"
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], batches_per_snapshot=2)
    assert table.read().isEmpty()
    expected = {}
    for batch_id in (0, 1, 2, 2, 3, 4, 4):
        changes = {batch_id: batch_id, None: batch_id, batch_id % 2: batch_id}
        table.upsert(batch_id, spark.createDataFrame(changes.items(), schema))
        expected |= changes
        assert rows_of(table.read()) == sort_rows(expected.items())


def test_history_table_compacts_by_day_and_prunes_partitions(spark, tmp_path):
    table = HistoryTable(spark, str(tmp_path), "value int", batches_per_fold=2)
    days = [date(2024, 1, day) for day in (1, 2, 3, 3, 2)]
    for batch_id in (0, 1, 2, 2, 3, 4, 4):
        table.write(
            batch_id,
            spark.createDataFrame([(batch_id, days[batch_id])], "value int, day date"),
        )
        assert rows_of(table.read()) == list(enumerate(days))[: batch_id + 1]
    assert len(list(tmp_path.glob("archive/day=2024-01-03/*/*.parquet"))) == 1
    assert len(list(tmp_path.glob("recent/slot=*"))) == 2
    for file in tmp_path.glob("archive/day=2024-01-01/*/*.parquet"):
        file.write_text("deliberately corrupted, so that reading it would fail")
    assert rows_of(table.read([days[1]]), "value") == [(1,), (4,)]
    assert rows_of(table.read(days[1:3], before=3), "value") == [(1,), (2,)]
    assert table.read([]).isEmpty()


@pytest.mark.parametrize("chosen", [None, "their.own.Provider"])
def test_state_store_defaults_to_rocksdb_unless_configured(spark, chosen):
    session = spark.newSession()
    config_key = "spark.sql.streaming.stateStore.providerClass"
    if chosen:
        session.conf.set(config_key, chosen)
    assert (
        configure_session(session)
        .conf.get(config_key)
        .endswith(chosen or "RocksDBStateStoreProvider")
    )


BUYER, FUSE = "1".zfill(10), "42".zfill(18)
EXPECTED_ROWS = {
    streams.stream_top_item: [(FUSE, "B", 5)],
    streams.stream_invoice_totals: [
        ("D1", 2, 1, 8, 1),
        ("D4", 2, 0, 2, 2),
        ("D6", 1, 0, 1, 1),
    ],
    streams.stream_load_monitor: [
        (date(2024, 6, 1), "P1", 3, 0, 1, 4),
        (date(2024, 6, 15), "P1", 3, 1, 2, 14),
    ],
    streams.stream_lapsed_agreement_alerts: [
        (1, "D1", "10", "A", "20240528", "early"),
        (5, "D4", "20", "A", "20240602", "lapsed"),
        (6, "D6", "10", "Z", "20111399", "unknown"),
    ],
    streams.stream_quote_requests: [
        ("bad", "no_material_file", 0, 0, 0, 0),
        ("first", "ok", 2, 1, 1, 1),
        ("six days before", "ok", 0, 0, 0, 0),
    ],
    streams.stream_material_demand: [(date(2024, 5, 26), FUSE, 2)],
    streams.stream_quote_conversion: [("first", BUYER, FUSE, 2, 2)],
}


@pytest.mark.parametrize("job", EXPECTED_ROWS)
def test_stream_handles_boundary_cases(spark, tmp_path, job):
    def line(
        delivery_id: int,
        document: str,
        item: str,
        agreement: str,
        day: str,
        **overrides,
    ) -> dict:
        line_key = {"billing_document_vbeln": document, "item_posnr": item}
        return r.make_sale_row(
            delivery_id, BUYER, FUSE, agreement, day, **line_key, **overrides
        )

    cutoff = r.NOON + timedelta(days=14)
    top_item_col = "material_group_2_mvgr2"
    lines = [
        line(1, "D1", "10", "A", "20240528", **{top_item_col: "B"}),
        line(2, "D1", "10", "", "20240601", value="7", **{top_item_col: "A"}),
        line(3, "D1", "20", "A", "20240529"),
        line(
            4, "D4", "10", "A", "20240601", loaded_at=cutoff - timedelta(microseconds=1)
        ),
        line(5, "D4", "20", "A", "20240602", loaded_at=cutoff),
        line(6, "D6", "10", "Z", "20111399", loaded_at=cutoff, **{top_item_col: "Z"}),
    ]
    data_dir = write_extracts(
        tmp_path,
        invoice_lines=lines[::-1] * 2,
        customer_accounts=[r.make_account(BUYER)],
        agreement_scopes=[
            r.make_header("A", **r.make_validity("20240529", "20240601")),
            r.make_header("B", BUYER),
        ],
        materials=[r.material(FUSE)],
        agreement_conditions=[r.make_condition("r", "B", FUSE)],
        condition_rates=[r.make_rate("r", "1")],
        quote_requests=[
            r.make_request("first", ["1"], ["42", "042"]),
            r.make_request(
                "six days before", [], ["42"], submitted_at=r.NOON - timedelta(days=6)
            ),
            r.make_request("bad", ["1"], None),
        ],
    )
    assert rows_of(job(spark, data_dir)) == EXPECTED_ROWS[job]
