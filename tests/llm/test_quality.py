"""Tests for text quality statistics and the decision lists learned from them."""

import random

import numpy as np
from pyspark.sql.functions import col, lit

from pricepact.llm.decision_list import (
    Rule,
    Threshold,
    first_matching_rule,
    learn_rules,
)
from pricepact.llm.quality import (
    BASE_RULES,
    assess_quality,
    filter_by_quality,
    learn_quality_rules,
)
from pricepact.llm.queries import read_table
from tests.llm.corpus import (
    make_overlapping_corpus,
    by_id,
    random_words,
    count_repeated_words,
    table,
    words_of,
)
from tests.support import rows_of, get_sample_folder


def test_statistics_match_reference_implementation(spark):
    long_text = " ".join(random_words(random.Random(0), 20_000) * 2)
    docs = [
        *make_overlapping_corpus(3),
        (900, "a #\n\n \n \na #\na #\r\n<é>|\na #"),
        (901, long_text),
    ]
    actual = by_id(assess_quality(table(spark, docs), []))
    for doc_id, text in docs:
        words = words_of(text)
        lines = [line for line in (text or "").split("\n") if words_of(line)]
        expected = {
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": count_repeated_words(text),
        }
        assert expected.items() <= actual[doc_id]["statistics"].items()


def test_base_rules_handle_boundary_values_and_edge_case_rows(spark):
    def make_text(n_repeated: int, n_words: int) -> str:
        repeated_span = [f"r{n}" for n in range(n_repeated // 2)]
        return " ".join(
            repeated_span
            + [f"w{n}" for n in range(n_words - n_repeated)]
            + repeated_span
        )

    docs = [
        (1, make_text(0, 19)),
        (2, make_text(0, 20)),
        (3, make_text(18, 60)),
        (4, make_text(18, 59)),
        (5, None),
    ]
    df = table(spark, [*docs, docs[1], (None, make_text(0, 30))]).withColumn(
        "statistics", lit(7)
    )
    filtered_df = filter_by_quality(df, BASE_RULES)
    assert rows_of(filtered_df, "doc_id", "statistics") == [
        (None, 7),
        (2, 7),
        (2, 7),
        (3, 7),
    ]


def test_sequential_covering_recovers_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = np.rec.fromarrays(rng.random((6_000, 4)).T, names=list("abcd"))
    true_labels = ((features.a > 0.7) & (features.b < 0.4)) | (features.c > 0.9)
    rules = learn_rules(
        features[:3_000], (true_labels ^ (rng.random(6_000) < 0.02))[:3_000]
    )
    predictions = np.any([rule.holds(features[3_000:]) for rule in rules], axis=0)
    assert (predictions == true_labels[3_000:]).mean() > 0.985
    assert sum(len(rule.thresholds) for rule in rules) <= 12


def test_reports_first_matching_rule(spark):
    range_rule = Rule((Threshold("x", True, 5), Threshold("x", False, 8)))
    rules = [range_rule, Rule((Threshold("x", True, 6),))]
    matches_df = spark.range(5, 9).select(
        "id", first_matching_rule(rules, {"x": col("id")})
    )
    assert [rule for _, rule in rows_of(matches_df)] == [
        None,
        *["x > 5 AND x < 8"] * 2,
        "x > 6",
    ]


def test_learned_rules_generalize_to_held_out_labels(spark):
    folder = get_sample_folder("sf0.01")
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    rules = learn_quality_rules(docs, labels.filter("doc_id % 2 = 0"))
    holdout_df = assess_quality(
        docs.join(labels.filter("doc_id % 2 = 1"), "doc_id"), rules
    )
    assert len(rules) > len(BASE_RULES)
    assert (
        holdout_df.selectExpr(
            "avg(int((rejected_by IS NULL) = (quality = 1)))"
        ).first()[0]
        > 0.96
    )


def test_falls_back_to_base_rules_without_informative_labels(spark):
    docs = table(spark, [(1, " ".join(random_words(random.Random(0), 50))), (2, None)])
    rows = [(1, 1), (1, 1), (2, 0), (3, 0), (None, 0), (1, None)]
    labels = table(spark, rows, "doc_id long, quality int")
    assert learn_quality_rules(docs, labels) == list(BASE_RULES)
    assert learn_quality_rules(docs.limit(0), labels.limit(0)) == list(BASE_RULES)
