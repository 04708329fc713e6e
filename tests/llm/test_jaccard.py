"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter, defaultdict
from itertools import product

import pytest

from pricepact.llm.jaccard import (
    choose_size_boundary,
    keep_one_per_group,
    find_near_duplicate_groups,
    similarity_join,
)
from tests.llm.corpus import (
    make_overlapping_corpus,
    by_id,
    find_jaccard_clusters,
    find_jaccard_pairs,
    random_words,
    table,
)
from tests.support import rows_of


@pytest.mark.parametrize(
    ("length", "similarity", "boundary"), [(4, "0.85", None), (5, "0.8", 70)]
)
def test_near_duplicate_groups_match_brute_force(spark, length, similarity, boundary):
    docs = make_overlapping_corpus(length, size=150)
    groups_df = find_near_duplicate_groups(
        table(spark, docs), length, float(similarity), boundary
    )
    assert rows_of(groups_df) == find_jaccard_clusters(docs, length, similarity)


@pytest.mark.parametrize("boundary", [0, 7, 1_000])
def test_no_false_negatives_near_similarity_threshold(spark, no_broadcasts, boundary):
    rng = random.Random(boundary)
    word_sets = (
        rng.sample("abcdefghijklmnopqr", rng.randint(1, 11)) for _ in range(300)
    )
    docs = list(enumerate(map(" ".join, word_sets)))
    groups_df = find_near_duplicate_groups(table(spark, docs), 1, 0.7, boundary)
    assert rows_of(groups_df) == find_jaccard_clusters(docs, 1, "0.7")


def test_threshold_is_inclusive_and_edge_case_rows_are_preserved(spark):
    base_words = [f"w{n}" for n in range(24)]
    long_doc = random_words(random.Random(0), 60_000)
    docs = [
        (1, " ".join(base_words)),
        (2, "\n".join(base_words[:20]).upper()),
        (3, " ".join(base_words[5:])),
    ]
    docs += [
        (4, " ".join(long_doc)),
        (5, " ".join(long_doc[900:])),
        (6, None),
        (7, None),
        (8, ""),
    ]
    docs += [docs[0], docs[1], (None, docs[0][1])]
    df = table(spark, docs).selectExpr("0 AS component_id", "*", "1 AS shard")
    deduped_df = keep_one_per_group(df, find_near_duplicate_groups(df))
    assert deduped_df.columns == df.columns
    assert rows_of(deduped_df, "doc_id") == [
        (doc_id,) for doc_id in (None, 1, 1, 3, 4, 6, 7, 8)
    ]


def test_groups_documents_differing_only_in_unique_words(spark):
    def make_variant(family: str, n_shared: int, n_unique: int) -> str:
        words = [f"{family}{n}" for n in range(n_shared)] + [
            str(next(word_ids)) for _ in range(n_unique)
        ]
        return " ".join(words)

    word_ids = iter(range(100))
    # 'a' variants match each other, 'b' variants match only their base text, and 'c' match nothing.
    specs = (
        [("a", 18, 2)] * 3 + [("b", 17, 3)] * 3 + [("b", 17, 0)] + [("c", 17, 3)] * 3
    )
    docs = list(enumerate(make_variant(*spec) for spec in specs))
    actual = rows_of(find_near_duplicate_groups(table(spark, docs), shingle_words=1))
    assert [group_id for *_, group_id in actual] == [0, 0, 0, 3, 3, 3, 3, 7, 8, 9]


@pytest.mark.parametrize(
    ("length", "similarity", "boundary"), [(4, "0.85", None), (1, "0.6", 30)]
)
def test_class_links_expand_to_all_similar_pairs(spark, length, similarity, boundary):
    docs = make_overlapping_corpus(length, size=150)
    result = similarity_join(table(spark, docs), length, float(similarity), boundary)
    members = by_id(result.members)
    classes = defaultdict(list)
    for doc_id, member in members.items():
        classes[member["class_id"]].append(doc_id)
    expanded_pairs = {
        frozenset(pair): score
        for left_class, right_class, score in result.links.collect()
        for pair in product(classes[left_class], classes[right_class])
        if pair[0] != pair[1]
    }
    assert expanded_pairs == find_jaccard_pairs(docs, length, similarity)
    link_counts = Counter(doc_id for pair in expanded_pairs for doc_id in pair)
    assert {doc_id: row["n_links"] for doc_id, row in members.items()} == {
        doc_id: link_counts[doc_id] for doc_id, _ in docs
    }


def test_exact_duplicates_produce_single_link(spark):
    docs = [(doc_id, "the same few words") for doc_id in (None, 0, *range(2_000))] + [
        (-1, None)
    ]
    result = similarity_join(table(spark, docs).selectExpr("*", "1 AS n_links"))
    assert rows_of(result.links) == [(0, 0, 1.0)]
    assert rows_of(result.members) == [
        (-1, 0, -1, 0),
        *((n, 1, 0, 1_999) for n in range(2_000)),
    ]


def test_empty_input_produces_no_groups_or_links(spark):
    assert rows_of(find_near_duplicate_groups(table(spark, []))) == []
    assert list(map(rows_of, similarity_join(table(spark, [])))) == [[], []]


def test_size_boundary_enumerates_short_prefixes_with_long_posting_lists(spark):
    overlapping = [(10, n, [1, 2, 3]) for n in range(200)]
    disjoint = [
        (1_000, n, list(range(1_000 * n, 1_000 * n + 150))) for n in range(1, 5)
    ]
    schema = "size long, family long, prefix array<long>"
    assert (
        10 < choose_size_boundary(table(spark, overlapping + disjoint, schema)) <= 1_000
    )
    assert choose_size_boundary(table(spark, disjoint, schema)) == 0
