"""Test suffix array and suffix tree deduplication against a brute-force sliding window."""

import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricepact.llm.repeats import RepeatConfig
from pricepact.llm.string_runs import to_padded_matrix, decode, front_encode, merge
from pricepact.llm.suffix_array import remove_repeated_bytes
from pricepact.llm.suffix_tree import build_tree, remove_repeated_words, with_prefixes
from pricepact.llm.tokens import split_bytes, split_words
from tests.llm.corpus import (
    make_overlapping_corpus,
    by_id,
    random_words,
    find_repeated_positions,
    positions_to_spans,
    table,
    words_of,
)

LOW_LIMIT_OPTIONS = {"suffixes_per_task": 900, "frequent_seed": 4, "shard_bytes": 6_000}
UNITS = {
    "bytes": (remove_repeated_bytes, lambda text: (text or "").encode(), bytes, False),
    "words": (remove_repeated_words, words_of, " ".join, True),
}


def compute_expected(unit: str, docs: list[tuple], length: int) -> dict:
    _, tokenize, detokenize, within_doc = UNITS[unit]
    sequences = {doc_id: tokenize(text) for doc_id, text in docs}
    return {
        doc_id: {
            "size": len(sequences[doc_id]),
            "spans": positions_to_spans(removed),
            "kept": detokenize(
                [token for i, token in enumerate(sequences[doc_id]) if i not in removed]
            ),
        }
        for doc_id, removed in find_repeated_positions(
            sequences, length, within_doc
        ).items()
    }


@pytest.mark.parametrize(
    ("unit", "length", "limits"),
    [
        ("bytes", 50, {}),
        ("bytes", 50, LOW_LIMIT_OPTIONS | {"suffixes_per_task": 3_000}),
        ("bytes", 7, {}),
        ("words", 20, {}),
        ("words", 20, LOW_LIMIT_OPTIONS),
        ("words", 1, {}),
    ],
)
def test_removes_exactly_the_repeated_windows(spark, unit, length, limits):
    docs = make_overlapping_corpus(length + len(limits))
    result_df = UNITS[unit][0](table(spark, docs), length, **limits)
    assert by_id(result_df) == compute_expected(unit, docs, length)


@pytest.mark.parametrize(("unit", "length"), [("bytes", 50), ("words", 20)])
def test_handles_long_texts_duplicate_ids_and_nulls(spark, unit, length):
    words = random_words(random.Random(1), 70_000)
    excerpts = [
        word
        for start in range(32_740, 32_790, 7)
        for word in [*words[start : start + 20], "|"]
    ]
    docs = [
        (1, " ".join(words)),
        (2, " ".join(excerpts + words[-30:])),
        (3, "twice"),
        (4, "greater"),
    ]
    dirty_docs = [
        (3, "twice"),
        (4, "a lesser text"),
        (4, None),
        (None, " ".join(words[:99])),
    ]
    df = table(spark, docs + dirty_docs).selectExpr(
        "*", "1 AS shard", "'x' AS kept", "0 AS position"
    )
    assert by_id(UNITS[unit][0](df)) == compute_expected(unit, docs, length)


@pytest.mark.parametrize("unit", UNITS)
def test_empty_input_returns_no_rows(spark, unit):
    assert by_id(UNITS[unit][0](table(spark, []))) == {}


def test_ignores_matches_below_min_length_or_spanning_document_boundaries(spark):
    text = "".join(chr(code) for code in range(33, 123))
    docs = [
        (1, text[:25]),
        (2, text[25:74]),
        (3, text),
        (4, text[:49]),
        (5, "~" + text[:50] + "~"),
    ]
    actual = by_id(remove_repeated_bytes(table(spark, docs)))
    assert {doc_id: row["kept"] for doc_id, row in actual.items() if row["spans"]} == {
        5: b"~~"
    }


def decode_run(run: list[bytes]):
    strings = split_bytes(pa.array(run, pa.binary()))
    lcp_lengths, suffixes = front_encode(
        to_padded_matrix(strings, 6), strings.sizes(), np.arange(min(len(run), 1))
    )
    return decode(lcp_lengths.tolist(), strings.sizes().tolist(), suffixes.tobytes())


SHORT_STRINGS = st.lists(st.sampled_from([0, 1, 255]), max_size=6).map(bytes)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(SHORT_STRINGS).map(sorted), max_size=9))
def test_loser_tree_merges_front_coded_runs(runs):
    merged = list(merge([decode_run(run) for run in runs]))
    iterators = [iter(run) for run in runs]
    strings = [next(iterators[run_index]) for run_index, _ in merged]
    assert strings == sorted(string for run in runs for string in run)
    adjacent_pairs = zip([b"", *strings], strings)
    assert [lcp for _, lcp in merged] == [
        len(commonprefix(pair)) for pair in adjacent_pairs
    ]


def test_loser_tree_skips_known_common_prefixes():
    # The prefixes are deliberately corrupted after each run's first string.
    first_run = [(0, b"shared-a"), (7, b"zzzzzzzc"), (7, b"0000000e")]
    second_run = [(0, b"shared-b"), (7, b"mmmmmmmd")]
    assert list(merge([iter(first_run), iter(second_run)])) == [
        (0, 0),
        (1, 7),
        (0, 7),
        (1, 7),
        (0, 7),
    ]


def test_suffix_tree_has_nodes_where_suffixes_branch_or_end():
    tree = build_tree(
        split_words(pa.array(["a b c d", "a b c e", "a x", "q", "a b c d"]))
    )
    leaves = [sorted(tree.leaf[tree.node == node]) for node in range(len(tree.depth))]
    assert leaves == [[0, 1, 2, 3, 4], [0, 1, 2, 4], [0, 1, 4], [0, 4]]
    assert (tree.depth.tolist(), tree.parent.tolist()) == ([0, 1, 3, 4], [-1, 0, 1, 2])


def test_extends_prefixes_only_until_subtree_fits_capacity(spark):
    rows = [(f"the the the w{n % 20} {n}", False) for n in range(100)]
    rows += [(f"rare {n} x y z", False) for n in range(8)]
    suffixes_df = table(spark, rows, "suffix string, anchored boolean")
    prefixed_df = with_prefixes(
        suffixes_df, RepeatConfig(split_words, "string", 5, True), capacity=10
    )
    sizes = prefixed_df.groupBy("prefix").count().toArrow()["count"].to_pylist()
    assert sorted(sizes) == [5] * 20 + [8]
