"""Quality filtering with interpretable rules learned from labelled documents.

Statistics and rules are plain column expressions, so filtering is a single scan with no shuffle.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from pricepact.llm.decision_list import (
    Rule,
    Threshold,
    first_matching_rule,
    learn_rules,
)
from pricepact.llm.expressions import (
    WORD_PATTERN,
    covered_positions,
    let,
    eval_once,
    empty_if_null,
    slice_array,
    index_range,
    extract_words,
)

MAX_EXAMPLES = 20_000
REPEAT_WINDOW = 8

BASE_RULES = (
    Rule((Threshold("words", above=False, limit=20),)),
    Rule((Threshold("repeated_word_share", above=True, limit=0.3),)),
)

_COUNTED_CHARACTERS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^\p{L}\p{M}\x20\x09-\x0D]",
}


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    base_rules: Sequence[Rule] = BASE_RULES,
    max_examples: int = MAX_EXAMPLES,
) -> list[Rule]:
    """Return the base rules, followed by learned rules for the bad documents they miss.

    `labels` has `doc_id` and `quality` (0 is bad). Training uses the statistics of at most
    `max_examples` labelled documents, sampled by a hash of their id. Null labels and labels with no
    matching document are ignored, and conflicting labels resolve to the lowest quality. If either
    class has no examples, only the base rules are returned.
    """
    sampled_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("bad"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    features = _quality_features(col("statistics"))
    rows = (
        assess_quality(
            docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id"),
            base_rules,
        )
        .filter("rejected_by IS NULL")
        .select(
            xxhash64("doc_id").alias("draw"),
            "bad",
            array(*features.values()).alias("x"),
        )
        .orderBy("draw", "x")
        .limit(max_examples)
        .collect()
    )
    examples = np.array(
        [tuple(row.x) for row in rows], [(name, float) for name in features]
    )
    return [
        *base_rules,
        *learn_rules(examples, np.array([row.bad for row in rows], bool)),
    ]


def assess_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `statistics` for `text`, and `rejected_by` with the first matching rule or null.

    Each row is assessed independently on its full text, so duplicate rows, null ids, long texts and
    empty tables need no special handling. Null text is treated as empty, and a value exactly at a
    threshold passes. Existing columns with these two names are replaced; all others are preserved.
    """
    with_stats = docs.withColumn("statistics", eval_once(text_statistics(col("text"))))
    return with_stats.withColumn(
        "rejected_by", first_matching_rule(rules, _quality_features(col("statistics")))
    )


def filter_by_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that `assess_quality` does not reject, unchanged."""
    rejected_by = let(
        text_statistics(col("text")),
        lambda stats: first_matching_rule(rules, _quality_features(stats)),
    )
    return docs.filter(rejected_by.isNull())


def text_statistics(text: Column) -> Column:
    """Return a struct of counts over the full text. Line counts exclude lines with no words."""
    text = empty_if_null(text)

    def build_counts(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "n_distinct_words": size(array_distinct(tokens)),
            "word_chars": length(concat_ws("", tokens)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _words_in_repeated_windows(tokens),
            **{
                name: regexp_count(text, lit(pattern))
                for name, pattern in _COUNTED_CHARACTERS.items()
            },
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        extract_words(text),
        lambda tokens: let(non_blank_lines, lambda lines: build_counts(tokens, lines)),
    )


def _words_in_repeated_windows(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Hashes rule out repeats in most texts, so only the rest need to sort the actual n-grams.
    """
    starts = index_range(size(tokens) - (REPEAT_WINDOW - 1))

    def get_ngram(start: Column) -> Column:
        return slice_array(tokens, start, REPEAT_WINDOW)

    def find_duplicates(sorted_entries: Column) -> Column:
        def matches_at(i: Column, entry: Column) -> Column:
            return get(sorted_entries, i)["words"] == entry["words"]

        return F.filter(
            sorted_entries,
            lambda entry, i: matches_at(i - 1, entry) | matches_at(i + 1, entry),
        )

    hashes = transform(starts, lambda start: xxhash64(get_ngram(start)))
    entries = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", get_ngram(start)).alias("words"), start.alias("start")
        ),
    )
    duplicate_starts = let(sort_array(entries), find_duplicates)["start"]
    all_distinct = size(array_distinct(hashes)) == size(starts)
    return when(all_distinct, 0).otherwise(
        size(covered_positions(duplicate_starts, REPEAT_WINDOW))
    )


def _quality_features(statistics: Column) -> dict[str, Column]:
    """Return the features rules can test. Most are ratios, so they compare across text lengths."""

    def ratio(numerator: str, denominator: str) -> Column:
        return statistics[numerator] / greatest(statistics[denominator], lit(1))

    return {
        "words": statistics["n_words"].cast("double"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
        "symbol_share": ratio("n_symbols", "word_chars"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "non_letter_share": ratio("n_non_letters", "word_chars"),
    }
