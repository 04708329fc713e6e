"""Tests for winnowing-based line deduplication against a brute-force comparison of all runs."""

import random
from itertools import combinations

import duckdb
import pyarrow as pa
import pytest

from pricepact.llm.line_dedup import delete_runs, find_repeated_runs
from pricepact.llm.queries import repeated_line_removal
from pricepact.llm.statements import REPEATED_LINES_SQL
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    find_repeated_positions,
    positions_to_spans,
    table,
    words_of,
)
from tests.support import assert_same_rows, rows_of


def make_line(prefix: str, n_words: int, sep: str = " ") -> str:
    return sep.join(f"{prefix}{n}" for n in range(n_words))


@pytest.mark.parametrize("min_run", [1, 3, 5])
def test_removes_only_later_occurrences_of_repeated_runs(spark, min_run):
    rng = random.Random(min_run)
    choices = "abcdefghijkl"[: 14 - 2 * min_run]
    doc_ids = rng.sample(range(-50, 50), 60)
    lines_by_doc = {
        doc_id: rng.choices(choices, k=rng.randint(1, 25)) for doc_id in doc_ids
    }
    lines_by_doc[99] = [str(n % 9_000) for n in range(12_000)]
    docs = table(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in lines_by_doc.items()]
    )
    actual = by_id(delete_runs(docs, find_repeated_runs(docs, min_run), "runs"))
    for doc_id, removed in find_repeated_positions(
        lines_by_doc, min_run, within=True
    ).items():
        expected_text = "\n".join(
            line for i, line in enumerate(lines_by_doc[doc_id]) if i not in removed
        )
        assert actual[doc_id] == {
            "text": expected_text,
            "runs": positions_to_spans(removed),
        }


@pytest.mark.parametrize("min_run", [2, 3, 5])
def test_removes_repeated_runs_meeting_line_or_word_threshold(spark, min_run):
    rng = random.Random(min_run)
    choices = [
        make_line(prefix, n_words)
        for prefix in "ab"
        for n_words in (1, 2, 13, 25, 26, 50, 51)
    ]
    doc_ids = rng.sample(range(-50, 50), 80)
    lines_by_doc = {
        doc_id: rng.choices(choices, k=rng.randint(1, 12)) for doc_id in doc_ids
    }
    docs = table(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in lines_by_doc.items()]
    )
    actual = by_id(delete_runs(docs, find_repeated_runs(docs, min_run), "runs"))
    seen = set()
    for doc_id, lines in sorted(lines_by_doc.items()):
        removed = set()
        for start, end in combinations(range(len(lines) + 1), 2):
            run = "\n".join(lines[start:end])
            if run in seen and (end - start >= min_run or len(words_of(run)) > 50):
                removed.update(range(start, end))
            seen.add(run)
        expected_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        assert actual[doc_id] == {
            "text": expected_text,
            "runs": positions_to_spans(removed),
        }


def test_job_and_reference_sql_remove_short_runs_over_fifty_words(spark, tmp_path):
    long_line = make_line("a", 51)
    tabbed = make_line("b", 51, "\t")
    at_limit = make_line("c", 50, " \t ")
    first = make_line("d", 25)
    second = make_line("e", 26)
    shorter = make_line("f", 25)
    unchanged = [f"{long_line}\ntail", f"{first}\n{second}", *EDGE_CASE_TEXTS]
    unchanged += [at_limit, f"{first}\n{shorter}"] * 2 + [
        f"{second}\n{first}\nbetween\n{second}"
    ]
    expected_by_input = {
        long_line: "",
        f"{first}\n{second}": "",
        f"top\n\n {long_line}\r\n\nend": "top\n\n\nend",
        f"above\n{first}\n\n{second}\nbelow": "above\nbelow",
        f"head\n{long_line}\ntail": "head",
        f"{tabbed}\nmiddle\n{tabbed}": f"{tabbed}\nmiddle",
    }
    docs = table(spark, enumerate([*unchanged, *expected_by_input]))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    actual_df = repeated_line_removal(spark, str(tmp_path))
    expected_df = table(spark, enumerate([*unchanged, *expected_by_input.values()]))
    assert rows_of(actual_df, "doc_id", "text") == rows_of(expected_df)
    with duckdb.connect() as conn:
        conn.register("documents", docs.toArrow())
        assert_same_rows(actual_df, pa.table(conn.sql(REPEATED_LINES_SQL)))


def test_handles_blank_lines_and_edge_case_rows(spark):
    unchanged = [
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (3, "a\nb\n\n\n\n\nz"),
        (None, "p\nq\nr"),
    ]
    unchanged += list(enumerate(EDGE_CASE_TEXTS, 10))
    with_repeats = [(2, "top\n\n a\r\n\nb\nc\n\nend"), (3, "p\nq\nr")]
    docs = table(spark, unchanged + with_repeats).selectExpr(
        "0 AS document", "*", "1 AS finding"
    )
    cleaned_df = delete_runs(docs, find_repeated_runs(docs))
    assert cleaned_df.columns == docs.columns
    expected_df = table(spark, [*unchanged, (2, "top\n\n\nend"), (3, "")])
    assert rows_of(cleaned_df, "doc_id", "text") == rows_of(expected_df)


def test_empty_input_produces_empty_output(spark):
    docs = table(spark, [])
    assert delete_runs(docs, find_repeated_runs(docs)).isEmpty()
