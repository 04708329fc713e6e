"""Tests for detecting and removing benchmark contamination."""

import pytest

from pricepact.llm.decontamination import (
    remove_hit_spans,
    drop_contaminated,
    find_hits,
    mark_contamination,
)
from tests.llm.corpus import by_id, table
from tests.support import rows_of

BENCHMARK_WORDS = [f"q{n}" for n in range(15)]
BENCHMARK = [
    (9, " ".join(BENCHMARK_WORDS)),
    (10, " ".join(BENCHMARK_WORDS[:13])),
    (3, "Élan, vital!"),
]
BENCHMARK += [BENCHMARK[0], (4, ""), (5, None), (None, "nameless item")]


def make_filler_words(count: int) -> list[str]:
    return [f"w{n}" for n in range(count)]


DOCS = [
    (1, "Before: " + "-".join(BENCHMARK_WORDS).upper() + ". After"),
    (2, " ".join(BENCHMARK_WORDS[:12])),
    (3, " ".join(make_filler_words(38) + ["Élan VITAL"])),
    (4, " ".join(make_filler_words(39) + ["Élan vital"])),
    (5, "élan vital"),
    (
        6,
        " ".join(
            make_filler_words(505)
            + BENCHMARK_WORDS[1:14]
            + make_filler_words(50_000)
            + BENCHMARK_WORDS[2:]
        ),
    ),
    (7, None),
    (8, ""),
    (None, "a nameless item"),
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return table(spark, BENCHMARK, "item_id long, text string")


@pytest.fixture(scope="module")
def hits(spark, benchmark):
    return find_hits(table(spark, DOCS * 2), benchmark)


def test_mark_contamination_reports_hit_counts_and_item_ids(spark, hits):
    marked_df = mark_contamination(
        table(spark, DOCS).selectExpr("*", "'x' AS n_hit"), hits
    )
    assert rows_of(
        marked_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == [
        (None, 3, 2, [], True),
        (1, 17, 15, [9, 10], True),
        (2, 12, 0, [], False),
        (3, 40, 2, [3], True),
        (4, 41, 2, [3], False),
        (5, 2, 0, [], False),
        (6, 50_531, 26, [9], False),
        (7, 0, 0, [], False),
        (8, 0, 0, [], False),
    ]


def test_drop_contaminated_distinguishes_rows_with_same_id(spark, hits):
    docs = table(spark, [*DOCS, DOCS[1], (1, "clean")]).selectExpr("1 AS document", "*")
    cleaned_df = drop_contaminated(docs, hits)
    assert cleaned_df.columns == docs.columns
    assert [doc_id for (doc_id,) in rows_of(cleaned_df, "doc_id")] == [
        1,
        2,
        2,
        4,
        5,
        6,
        7,
        8,
    ]


def test_remove_hit_spans_preserves_other_text_and_columns(spark, hits):
    actual = by_id(
        remove_hit_spans(table(spark, DOCS).selectExpr("*", "0 AS finding"), hits)
    )
    assert actual[1] == {"text": "Before: After", "finding": 0}
    assert actual[6]["text"].split() == make_filler_words(505) + make_filler_words(
        50_000
    )
    assert [actual[doc_id]["text"] for doc_id in (5, 7, 8)] == ["élan vital", None, ""]


def test_benchmark_over_broadcast_limit_is_scanned_in_shards(spark, benchmark, hits):
    sharded_hits = find_hits(table(spark, DOCS), benchmark, broadcast_bytes=200)
    assert (
        sharded_hits.exceptAll(hits).isEmpty() and sharded_hits.count() == hits.count()
    )


def test_empty_inputs_produce_no_hits(spark, benchmark):
    assert find_hits(table(spark, []), benchmark).isEmpty()
    assert find_hits(table(spark, DOCS), benchmark.limit(0)).isEmpty()
