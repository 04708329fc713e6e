"""Word-level language identification with a linear-chain conditional random field (CRF).

Word features are prefixes, suffixes, character n-grams and lexicon membership. Learned transitions
use context to resolve ambiguous words while still allowing language switches within a text. Labels
are only available per document, so the CRF is trained on sequences built by concatenating passages
from different documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    explode,
    pmod,
    size,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from pricepact.llm.crf import forward_backward
from pricepact.llm.expressions import eval_once, slice_array, index_range, extract_words
from pricepact.llm.tokens import (
    Tokens,
    to_list_array,
    sizes_to_offsets,
    chain_hashes,
    concat_ranges,
    split_words,
)
from pricepact.operators.ranking import top_n_per_group
from pricepact.session import configure_session, run_concurrently
from pricepact.sources.scratch import stored

UNDETERMINED = "und"
PASSAGES_PER_LANGUAGE = 1_000
LEXICON_RARITY = 10_000

_PASSAGE_WORDS = 24
_LONGEST_NGRAM, _LONGEST_AFFIX = 3, 4
_BUCKET_BITS = 18
_EPOCHS = 4
_PASSAGES_PER_STEP = 120
_PASSAGES_PER_CHAIN = 3
_LEARNING_RATE = 0.1
_DECAY = 1e-3

_RESULT_SCHEMA = "lang_pred string, score double, segments array<struct<start:int,end:int,lang:string>>"


@dataclass(frozen=True)
class LanguageCRF:
    """A trained CRF. `weights` has one row per hash bucket, then one per language lexicon."""

    languages: list[str]
    lexicons: list[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray


def train_language_crf(
    docs: DataFrame,
    passages_per_language: int = PASSAGES_PER_LANGUAGE,
    lexicon_rarity: int = LEXICON_RARITY,
) -> LanguageCRF:
    """Train a CRF on the rows with a non-null `lang` and at least one letter in `text`.

    Each lexicon contains the words with a relative frequency of at least 1 / `lexicon_rarity`
    across all rows of its language, so it has at most `lexicon_rarity` entries. The weights are
    fitted on up to `passages_per_language` 24-word passages, from up to that many documents,
    sampled by text hash. Empty input produces a model with no languages.
    """
    spark = configure_session(docs.sparkSession)
    labelled = docs.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    frequent_words, passages = run_concurrently(
        spark,
        lambda: _find_frequent_words(labelled, lexicon_rarity).toArrow(),
        lambda: _sample_passages(labelled, passages_per_language).toArrow(),
    )
    passages = passages.sort_by([("lang", "ascending"), ("text", "ascending")])
    languages = passages["lang"].unique()
    model = LanguageCRF(
        languages.to_pylist(),
        [
            frequent_words.filter(pc.field("lang") == lang)["word"].combine_chunks()
            for lang in languages
        ],
        np.zeros((2**_BUCKET_BITS + len(languages), len(languages)), np.float32),
        np.zeros((len(languages), len(languages))),
    )
    if model.languages:
        labels = pc.index_in(passages["lang"], languages).to_numpy()
        _fit(model, _tokenize_alphabetic(passages["text"].combine_chunks())[0], labels)
    return model


def identify_languages(docs: DataFrame, field: LanguageCRF) -> DataFrame:
    """Return (doc_id, lang_pred, score, segments) for every row, predicted from its full `text`.

    `score` is the expected fraction of words in the most likely language; ties go to the model's
    first tied language. `segments` are spans of whitespace-separated words labelled by language.
    Null texts and texts without letters get 'und' with score 0, as do all texts if the model has no
    languages. Ids are passed through and may be null or duplicated. Other columns are not read.
    """
    configure_session(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(_RESULT_SCHEMA)])
    return texts.mapInArrow(partial(_predict_batches, field), schema)


def _find_frequent_words(labelled: DataFrame, rarity: int) -> DataFrame:
    counts = labelled.mapInArrow(_count_words, "lang string, word string, uses long")
    totals = counts.groupBy("lang", "word").agg(F.sum("uses").alias("uses"))
    return _with_language_total(totals, F.sum("uses")).filter(
        col("uses") >= col("total") / rarity
    )


def _with_language_total(df: DataFrame, agg_expr: Column) -> DataFrame:
    """Add a per-language `total` column. The broadcast side has only one row per language."""
    df = stored(df)
    return df.join(broadcast(df.groupBy("lang").agg(agg_expr.alias("total"))), "lang")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens, _ = _tokenize_alphabetic(batch["text"])
        languages = batch["lang"].dictionary_encode()
        lang_ids = np.repeat(
            languages.indices.to_numpy().astype(np.int64), tokens.sizes()
        )
        pairs, counts = np.unique(lang_ids << 32 | tokens.ids, return_counts=True)
        lang = languages.dictionary.take(pairs >> 32)
        word = tokens.vocabulary.take(pairs % 2**32)
        yield pa.record_batch({"lang": lang, "word": word, "uses": counts})


def _sample_passages(labelled: DataFrame, sample_size: int) -> DataFrame:
    def sample_per_language(df: DataFrame) -> DataFrame:
        """Downsample each language to about 2 * `sample_size` rows before one task ranks them."""
        with_totals = _with_language_total(df.distinct(), count("*"))
        downsampled = with_totals.filter(pmod("draw", "total") < 2 * sample_size)
        return top_n_per_group(downsampled, ["lang"], ["draw"], sample_size).select(
            df.columns
        )

    # Sample documents using only their hashes to avoid shuffling unselected text.
    hashed = labelled.withColumn("draw", xxhash64("text"))
    sampled_keys = stored(sample_per_language(hashed.select("lang", "draw")))
    passages = transform(
        index_range(size("words"), _PASSAGE_WORDS),
        lambda start: concat_ws(" ", slice_array("words", start, _PASSAGE_WORDS)),
    )
    return sample_per_language(
        hashed.join(sampled_keys, ["lang", "draw"], "left_semi")
        .select("lang", eval_once(extract_words("text")).alias("words"))
        .select("lang", explode(passages).alias("text"))
        .filter(col("text").rlike(r"\p{L}"))
        .withColumn("draw", xxhash64("text"))
    )


def _tokenize_alphabetic(texts: pa.Array) -> tuple[Tokens, np.ndarray]:
    """Return non-empty lowercase tokens stripped of non-letters, and their original positions."""
    tokens = split_words(texts)
    lowercased = pc.utf8_lower(tokens.vocabulary)
    needs_cleaning = pc.invert(pc.utf8_is_alpha(lowercased))
    # Keep combining marks only when they follow a letter.
    cleaned = pc.replace_substring_regex(
        lowercased.filter(needs_cleaning), r"(\pL[\pL\pM]*)|\PL", r"\1"
    )
    encoded = pc.replace_with_mask(
        lowercased, needs_cleaning, cleaned
    ).dictionary_encode()
    ids = encoded.indices.to_numpy()[tokens.ids]
    valid_idx = np.flatnonzero(ids != encoded.dictionary.index("").as_py())
    offsets = np.searchsorted(valid_idx, tokens.bounds)
    positions = valid_idx - np.repeat(tokens.bounds[:-1], np.diff(offsets))
    return Tokens(ids[valid_idx], offsets, encoded.dictionary), positions


def _extract_features(
    field: LanguageCRF, vocabulary: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of word indices and weight row indices for each feature type."""
    # Pad each word with spaces so that any n-gram containing a space is a prefix or a suffix.
    padded = "".join(f" {word} " for word in vocabulary.to_pylist())
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.uint64)
    word_idx = np.repeat(
        np.arange(len(vocabulary)), pc.utf8_length(vocabulary).to_numpy() + 2
    )
    is_boundary = code_points == ord(" ")
    hashes = np.ones(len(code_points) + 1, np.uint64)
    for offset in range(_LONGEST_AFFIX + 1):
        hashes = chain_hashes(hashes[:-1], code_points[offset:])
        mask = word_idx[: len(hashes)] == word_idx[offset:]
        if offset >= _LONGEST_NGRAM:
            mask &= is_boundary[: len(hashes)] | is_boundary[offset:]
        yield word_idx[offset:][mask], (
            hashes[mask] >> np.uint64(64 - _BUCKET_BITS)
        ).view(np.int64)
    for lang_idx, lexicon in enumerate(field.lexicons):
        matched_idx = np.flatnonzero(
            pc.is_in(vocabulary, lexicon).to_numpy(zero_copy_only=False)
        )
        yield matched_idx, np.full(len(matched_idx), 2**_BUCKET_BITS + lang_idx)


def _sum_rows(rows: np.ndarray, group_ids: np.ndarray, n_groups: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, n_groups) for column in rows.T]
    )


def _score_words(field: LanguageCRF, features, n_words: int) -> np.ndarray:
    return sum(
        _sum_rows(field.weights.take(row, axis=0), word, n_words)
        for word, row in features
    )


def _fit(field: LanguageCRF, passages: Tokens, labels: np.ndarray) -> None:
    """Maximize the conditional likelihood with AdaGrad, rebuilding the sequences each epoch."""
    rng = np.random.default_rng(0)
    one_hot = np.eye(len(field.languages))
    weight_grad_sq = np.ones_like(field.weights)
    transition_grad_sq = np.ones_like(field.transitions)
    for _ in range(_EPOCHS):
        order = rng.permutation(len(labels))
        for batch_idx in np.array_split(order, -(-len(order) // _PASSAGES_PER_STEP)):
            sizes = passages.sizes()[batch_idx]
            vocab_ids, word_idx = np.unique(
                passages.ids[concat_ranges(passages.bounds[batch_idx], sizes)],
                return_inverse=True,
            )
            features = list(
                _extract_features(field, passages.vocabulary.take(vocab_ids))
            )
            sequence_lengths = np.add.reduceat(
                sizes, np.arange(0, len(sizes), _PASSAGES_PER_CHAIN)
            )
            scores = _score_words(field, features, len(vocab_ids))[word_idx]
            marginals, expected_transitions = forward_backward(
                scores, sequence_lengths, field.transitions
            )

            targets = one_hot[np.repeat(labels[batch_idx], sizes)]
            non_start_idx = np.setdiff1d(
                np.arange(len(targets)), sizes_to_offsets(sequence_lengths)
            )
            grad = (
                targets[non_start_idx - 1].T @ targets[non_start_idx]
                - expected_transitions
            )
            transition_grad_sq += grad**2
            field.transitions[:] += grad / np.sqrt(transition_grad_sq)

            feature_word_idx, row_idx = map(np.concatenate, zip(*features))
            rows, row_idx = np.unique(row_idx, return_inverse=True)
            grad = _sum_rows(
                _sum_rows(targets - marginals, word_idx, len(vocab_ids))[
                    feature_word_idx
                ],
                row_idx,
                len(rows),
            )
            grad -= _DECAY * field.weights[rows]
            weight_grad_sq[rows] += grad**2
            field.weights[rows] += _LEARNING_RATE * grad / np.sqrt(weight_grad_sq[rows])


def _predict_batches(
    field: LanguageCRF, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    label_names = pa.array([*field.languages, UNDETERMINED])
    for batch in batches:
        tokens, positions = _tokenize_alphabetic(batch["text"])
        if field.languages:
            features = _extract_features(field, tokens.vocabulary)
            scores = _score_words(field, features, len(tokens.vocabulary))
            marginals, _ = forward_backward(
                scores[tokens.ids], tokens.sizes(), field.transitions
            )
        else:
            marginals = np.zeros((len(tokens.ids), 1))
        doc_idx = np.repeat(np.arange(len(batch)), tokens.sizes())
        lang_shares = (
            _sum_rows(marginals, doc_idx, len(batch))
            / np.maximum(tokens.sizes(), 1)[:, None]
        )
        doc_labels = np.where(
            tokens.sizes() > 0, lang_shares.argmax(axis=1), len(field.languages)
        )

        word_labels = marginals.argmax(axis=1)
        first_idx = np.flatnonzero(
            np.diff(doc_idx * len(label_names) + word_labels, prepend=-1)
        )
        last_idx = np.flatnonzero(
            np.diff(doc_idx * len(label_names) + word_labels, append=-1)
        )
        segments = pa.StructArray.from_arrays(
            [
                np.int32(positions[first_idx]),
                np.int32(positions[last_idx] + 1),
                label_names.take(word_labels[first_idx]),
            ],
            ["start", "end", "lang"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": label_names.take(doc_labels),
                "score": lang_shares.max(axis=1).clip(0, 1),
                "segments": to_list_array(
                    segments, np.bincount(doc_idx[first_idx], minlength=len(batch))
                ),
            }
        )
