"""Tests for the conditional random field (CRF) and language identification."""

from itertools import pairwise, product

import numpy as np
import pytest

from pricepact.llm.crf import forward_backward
from pricepact.llm.language import identify_languages, train_language_crf
from pricepact.llm.queries import read_table
from tests.llm.corpus import by_id, table, words_of
from tests.support import rows_of, get_sample_folder


@pytest.fixture(scope="module")
def docs(spark):
    return read_table(spark, get_sample_folder("sf0.01"), "documents")


@pytest.fixture(scope="module")
def field(docs):
    return train_language_crf(docs.filter("doc_id % 2 = 0"), passages_per_language=400)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1, 5, 3])
    scores = rng.normal(0, 2, (lengths.sum(), 3))
    transitions = rng.normal(0, 2, (3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for positions in np.split(np.arange(len(scores)), lengths.cumsum()[:-1]):
        paths = [list(path) for path in product(range(3), repeat=len(positions))]
        weights = np.exp(
            [
                scores[positions, labels].sum()
                + transitions[labels[:-1], labels[1:]].sum()
                for labels in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    actual = forward_backward(scores, lengths, transitions)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_accuracy_on_held_out_documents(docs, field):
    holdout_df = docs.filter("doc_id % 2 = 1")
    predictions_df = identify_languages(holdout_df, field).join(holdout_df, "doc_id")
    assert predictions_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97
    assert (field.transitions.argmax(axis=1) == np.arange(4)).all()


def test_detects_language_switch_within_three_words(spark, docs, field):
    clean_df = docs.filter(
        "doc_id % 2 = 1 AND n_chars > 2000 AND text NOT RLIKE '[|#!]'"
    )
    words_by_lang = {
        lang: words_of(text)[100:140]
        for lang, text in rows_of(clean_df, "lang", "text")
    }
    mixed_text = " ".join(
        words_by_lang["de"] + ["123"] + words_by_lang["fr"] + words_by_lang["en"]
    )
    segments = by_id(identify_languages(table(spark, [(1, mixed_text)]), field))[1][
        "segments"
    ]
    assert [segment["lang"] for segment in segments] == ["de", "fr", "en"]
    assert [segment["end"] for segment in segments] == pytest.approx(
        [40, 81, 121], abs=3
    )


def test_handles_edge_case_texts(spark, field):
    rows = [
        (1, None),
        (1, ""),
        (None, "12 ?! \u0301"),
        (2, "字"),
        (3, "the and of " * 30_000),
    ]
    actual = rows_of(
        identify_languages(table(spark, rows).selectExpr("*", "1 AS score"), field),
        *("doc_id", "lang_pred", "score"),
    )
    assert actual[:3] == [(None, "und", 0.0), (1, "und", 0.0), (1, "und", 0.0)]
    assert actual[3][1] in field.languages and 0 < actual[3][2] < 1
    assert actual[4][1:] == ("en", pytest.approx(1, abs=0.01))
    assert identify_languages(table(spark, []), field).isEmpty()


def test_predicts_undetermined_without_usable_training_data(spark):
    rows = [(None, "words"), ("en", None), ("en", "42")]
    train_df = table(spark, rows, "lang string, text string")
    predictions_df = identify_languages(
        table(spark, [(1, "words")]), train_language_crf(train_df)
    )
    assert rows_of(predictions_df, "lang_pred", "score") == [("und", 0.0)]
