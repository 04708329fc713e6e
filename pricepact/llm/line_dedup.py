"""Deduplicate repeated runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum line hash in each window of `min_run` lines is a fingerprint, so two copies of a run of
that length are guaranteed to share one. Positions are joined on fingerprint, and matches are
extended in both directions. Because a line can be a whole paragraph, every shorter run with at
least `min_words` words also gets its own fingerprint. Only hashes and positions are shuffled to
find the runs.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from pricepact.llm.expressions import (
    WORD_PATTERN,
    document_key,
    let,
    eval_once,
    exclude_spans,
    slice_array,
    index_range,
    positions_to_spans,
    struct_of,
    join_document_results,
)
from pricepact.operators.joins import join_aggregate
from pricepact.sources.scratch import stored, force_materialize

MIN_RUN = 3
MIN_WORDS = 51


def delete_runs(
    docs: DataFrame, runs: DataFrame, spans_col: str | None = None
) -> DataFrame:
    """Remove the lines found by `find_repeated_runs` from `text`, keeping all rows and columns.

    A text with all its lines removed becomes empty, and a null text stays null. If `spans_col` is
    given, that column is added or replaced with the spans of the deleted lines.
    """

    def build_columns(result: Column) -> dict[str, Column]:
        deduplicated = concat_ws(
            "\n", exclude_spans(split("text", "\n"), result["spans"])
        )
        columns = {"text": when(result.isNull(), col("text")).otherwise(deduplicated)}
        return columns | (
            {spans_col: coalesce(result["spans"], array())} if spans_col else {}
        )

    return join_document_results(docs, runs, build_columns)


def find_repeated_runs(
    docs: DataFrame, min_run: int = MIN_RUN, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return (document, spans) for runs of lines that duplicate an earlier occurrence.

    A run qualifies if it has at least `min_run` lines or at least `min_words` words. An earlier
    occurrence starts in a document with a lower `doc_id` (nulls first), or on an earlier line of
    the same document. Lines are trimmed and compared by 64-bit hash. Blank lines are ignored when
    matching and are only removed from the interior of a run.

    Texts are never truncated. Null texts, empty texts and empty input produce no runs. Identical
    rows count as one document, and texts sharing an id are distinguished and ordered by hash.
    Other columns are not read.
    """
    if min_run < 1:
        raise ValueError("a run has at least one line")
    fingerprints = force_materialize(_compute_fingerprints(docs, min_run, min_words))
    shared = fingerprints.groupBy("fingerprint").count().filter("count > 1")
    matches = _extend_to_runs(
        join_aggregate(fingerprints, shared, ["fingerprint"], "left_semi"), min_run
    )
    # Compare each match only with the run's first occurrence, however many duplicates there are.
    first_occurrences = matches.groupBy("run").agg(F.min("place").alias("first"))
    duplicates = join_aggregate(matches, first_occurrences, ["run"]).filter(
        "place > first"
    )
    line_numbers = array_distinct(
        flatten(collect_set(sequence("place.line", "last_line")))
    )
    return stored(
        duplicates.groupBy(col("place.document").alias("document"))
        .agg(line_numbers.alias("numbers"))
        .select("document", positions_to_spans(col("numbers")).alias("spans"))
    )


def _compute_fingerprints(docs: DataFrame, min_run: int, min_words: int) -> DataFrame:
    """Return (document, fingerprint, around) for each window's minimum hash and each passage.

    `around` contains the lines within one window of the selected line. Longer matches are covered
    by the next fingerprint, so the extensions overlap to form the maximal run. A passage is a run
    shorter than a window with at least `min_words` words; its `around` contains only its own lines.
    """

    def hash_line(line: Column, line_number: Column) -> Column:
        content = btrim(line, lit(string.whitespace))
        n_words = regexp_count(content, lit(WORD_PATTERN))
        return struct_of(number=line_number, hash=xxhash64(content), n_words=n_words)

    def window_argmin(start: Column) -> Column:
        return start + let(
            slice_array("lines", start, min_run)["hash"],
            lambda window: array_position(window, array_min(window)).cast("int") - 1,
        )

    def make_fingerprint(pos: Column) -> Column:
        start = greatest(pos - (min_run - 1), lit(0))
        context = slice_array("lines", start, pos + min_run - start)
        return struct(
            col("lines")[pos]["hash"].alias("fingerprint"), context.alias("around")
        )

    def has_enough_words(run: Column) -> Column:
        return (
            aggregate(run, lit(0), lambda acc, line: acc + line["n_words"]) >= min_words
        )

    def fingerprint_passages(start: Column) -> Column:
        max_length = least(size("lines") - start, lit(min_run - 1))
        runs = transform(
            index_range(max_length), lambda i: slice_array("lines", start, i + 1)
        )
        return transform(
            F.filter(runs, has_enough_words),
            lambda run: struct_of(fingerprint=xxhash64(run["hash"]), around=run),
        )

    blank_hash = xxhash64(lit(""))
    lines = F.filter(
        transform(split("text", "\n"), hash_line),
        lambda line: line["hash"] != blank_hash,
    )
    min_positions = array_distinct(
        transform(index_range(size("lines") - (min_run - 1)), window_argmin)
    )
    passages = flatten(transform(index_range(size("lines")), fingerprint_passages))
    return (
        docs.select(document_key().alias("document"), "text")
        .select("document", eval_once(lines).alias("lines"))
        .select(
            "document",
            inline(concat(transform(min_positions, make_fingerprint), passages)),
        )
        .withColumn(
            "around", transform("around", lambda line: line.dropFields("n_words"))
        )
    )


def _extend_to_runs(fingerprints: DataFrame, min_run: int) -> DataFrame:
    """Return (run, place, last_line) for every full run that contains a fingerprinted line.

    A passage already counts as a full run and is not extended.
    """
    length = least(size("around"), lit(min_run))
    lines = slice_array("around", col("top"), length)
    start_offsets = explode(index_range(size("around") - (length - 1)))
    return fingerprints.withColumn("top", start_offsets).select(
        lines["hash"].alias("run"),
        struct("document", lines[0]["number"].alias("line")).alias("place"),
        lines[length - 1]["number"].alias("last_line"),
    )
