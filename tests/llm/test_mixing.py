"""Tests for source mixing: target sizes, sampling rates and the resulting document copies."""

from collections import Counter

import pytest

from pricepact.llm.mixing import (
    assign_cyclic_weights,
    compute_document_sizes,
    apply_mix_plan,
    plan_mix,
)
from pricepact.llm.queries import source_mix
from tests.llm.corpus import by_id, table
from tests.support import rows_of, settings

DOCS_SCHEMA = "doc_id long, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = sorted(
        ["", "Z", "a", "é", "\uffff", "😀", *(f"s{n}" for n in range(40))]
    ) + [None]
    sizes_df = table(spark, [(source,) for source in sources * 2], "source string")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        weights = dict(rows_of(assign_cyclic_weights(sizes_df, (5, 2, 1))))
    assert weights == {source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)}


def test_redistributes_excess_from_capped_sources(spark):
    word_counts = {"a": 10, "b": 60, "c": 430, "d": 0, None: 500}
    rows = [
        (n, source, "w " * size or None)
        for n, (source, size) in enumerate(word_counts.items())
    ]
    sizes_df = compute_document_sizes(table(spark, rows, DOCS_SCHEMA))
    plan = by_id(
        plan_mix(sizes_df, assign_cyclic_weights(sizes_df, (5, 2, 1))), "source"
    )
    # 'b' exceeds its cap only after the excess from 'a' and 'd' is redistributed.
    expected_targets = {"a": 30, "b": 180, "c": 790 / 3, "d": 0, None: 1580 / 3}
    assert {source: row["target"] for source, row in plan.items()} == pytest.approx(
        expected_targets
    )


def test_copy_counts_use_reproducible_stochastic_rounding(spark, no_broadcasts):
    rows = [(n, "rare" if n < 400 else "common", "some words") for n in range(2_000)]
    docs = table(spark, rows, DOCS_SCHEMA).selectExpr("*", "'x' AS plan", "9 AS rate")
    plan = plan_mix(
        compute_document_sizes(docs),
        table(spark, [("rare", 1.0), ("common", 1.0)], WEIGHTS_SCHEMA),
    )
    mixed_rows = rows_of(apply_mix_plan(docs, plan), "doc_id", "copy", "plan")
    copy_counts = Counter(doc_id for doc_id, _, _ in mixed_rows)
    assert {copy_counts[n] for n in range(400)} == {2, 3}
    assert {copy_counts[n] for n in range(400, 2_000)} == {0, 1}
    assert sum(copy_counts[n] for n in range(400)) == pytest.approx(1_000, abs=5)
    assert len(mixed_rows) == len(set(mixed_rows)) == pytest.approx(2_000, abs=10)
    assert mixed_rows == rows_of(
        apply_mix_plan(docs.repartition(7), plan), "doc_id", "copy", "plan"
    )


def test_handles_edge_case_rows_and_budget_exceeding_all_caps(spark):
    rows = [
        (None, "a", "w"),
        (1, "a", None),
        (2, "a", "w " * 99_999),
        (3, "unweighted", "w"),
    ]
    docs = table(spark, [*rows, rows[1]], DOCS_SCHEMA)
    plan = plan_mix(
        compute_document_sizes(docs),
        table(spark, [("a", 1.0)], WEIGHTS_SCHEMA),
        budget=9.0,
    )
    assert Counter(rows_of(apply_mix_plan(docs, plan), "doc_id")) == {
        (None,): 3,
        (1,): 6,
        (2,): 3,
    }


def test_empty_input_produces_empty_mix(spark):
    sizes_df = compute_document_sizes(table(spark, [], DOCS_SCHEMA))
    assert apply_mix_plan(
        sizes_df, plan_mix(sizes_df, assign_cyclic_weights(sizes_df, (1,)))
    ).isEmpty()


def test_report_counts_each_row_once_with_null_or_duplicate_ids(spark, tmp_path):
    rare_source_rows = [
        (1, "a", "w w"),
        (1, "a", "w w"),
        (1, "a", "w"),
        (None, "a", "w"),
        (2, "a", None),
    ]
    docs = table(
        spark, [*rare_source_rows, *((n, None, "w") for n in range(200))], DOCS_SCHEMA
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    report = rows_of(
        source_mix(spark, str(tmp_path)), "source", "doc_id", "size", "taken"
    )
    expected_upsampled = [(None, 1, 3), (1, 1, 3), (1, 2, 6), (1, 2, 6), (2, 0, 0)]
    assert [row[1:] for row in report if row[0] == "a"] == expected_upsampled
    assert len(report) == 205 and sum(
        sampled_size for *_, sampled_size in report
    ) == pytest.approx(206, abs=2)
