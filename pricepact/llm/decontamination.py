"""Finding benchmark text in training documents, and removing it.

The benchmark's normalised n-grams are broadcast as a hash set. Every window of every document is
looked up by its hash, and a hit counts only if the words are equal too. Only hits are shuffled.

Texts are lower-cased from A to Z and split at ASCII characters that are no letter or digit. An item
shorter than the n-gram is one window; null and empty texts have no words. An item with a null id
contaminates, but is not listed. Rows are told apart by id and text, so each row gets its own result
whether ids are null or repeated. Result columns replace those of the same name; others are kept.
Texts of any length are scanned whole, and if either table is empty there are no hits.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from pricepact.llm.expressions import (
    document_key,
    let,
    lower_ascii,
    eval_once,
    exclude_spans,
    slice_array,
    index_range,
    positions_to_spans,
    unique_column_name,
    join_document_results,
    extract_words,
)
from pricepact.operators.joins import union_all
from pricepact.sources.scratch import stored

NGRAM = 13
MIN_PERCENT = 5
BROADCAST_BYTES = 64 * 2**20

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_BYTES_PER_ENTRY = 64
_WINDOWS_PER_CHUNK = 512


def mark_contamination(
    docs: DataFrame, hits: DataFrame, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Add `n_words`, `n_hit`, the word `hit_spans`, the `item_ids` and `contaminated`."""

    def columns(finding: Column) -> dict[str, Column]:
        return {
            "n_hit": coalesce(finding["n_hit"], lit(0)),
            "hit_spans": coalesce(finding["spans"], array()),
            "item_ids": coalesce(finding["item_ids"], array()),
            "contaminated": coalesce(
                _is_contaminated(finding, min_percent), lit(False)
            ),
        }

    counted = docs.withColumn(
        "n_words", F.size(extract_words("text", _WORD_PATTERN)).cast("long")
    )
    return join_document_results(counted, hits, columns)


def drop_contaminated(
    docs: DataFrame, hits: DataFrame, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """The rows of which less than `min_percent` of the words are hit, unchanged."""
    name = unique_column_name(docs, "document")
    bad = hits.filter(_is_contaminated(hits, min_percent)).select(
        col("document").alias(name)
    )
    return docs.join(bad, document_key() == col(name), "left_anti")


def remove_hit_spans(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """All rows, with each hit word and the separator after it taken out of `text`."""

    def rest(spans: Column, gaps: Column) -> Column:
        pieces = transform(
            extract_words("text", _WORD_PATTERN),
            lambda word, i: concat(word, gaps[i + 1]),
        )
        return concat_ws("", gaps[0], exclude_spans(pieces, spans))

    def columns(finding: Column) -> dict[str, Column]:
        cut = let(
            split("text", _WORD_PATTERN), lambda gaps: rest(finding["spans"], gaps)
        )
        return {"text": when(finding.isNull(), col("text")).otherwise(cut)}

    return join_document_results(docs, hits, columns)


def find_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram: int = NGRAM,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """(document, n_words, n_hit, spans, item_ids) for the documents that hold benchmark windows.

    `benchmark` has `item_id` and `text`. A hash set that would exceed `broadcast_bytes` is split
    into shares that fit, and the documents are scanned once for each.
    """
    item_windows = stored(_build_benchmark_windows(benchmark, ngram))
    known = item_windows.select("hash", "length", "gram").distinct()
    size, lengths = known.agg(
        F.sum(octet_length("gram") + _BYTES_PER_ENTRY), collect_set("length")
    ).first()
    windows = _build_document_windows(docs, sorted(lengths) or [ngram])
    scans = math.ceil((size or 1) / broadcast_bytes)
    found = union_all(
        stored(_verify_hits(windows, known.filter(pmod("hash", lit(scans)) == share)))
        for share in range(scans)
    )
    places = array_distinct(flatten(collect_set(sequence("first", "last"))))
    coverage = (
        found.groupBy("document", "n_words")
        .agg(places.alias("places"))
        .withColumns(
            {
                "n_hit": F.size("places").cast("long"),
                "spans": positions_to_spans(col("places")),
            }
        )
    )
    items = (
        found.select("document", "gram")
        .distinct()
        .join(item_windows, "gram")
        .groupBy("document")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    return stored(coverage.drop("places").join(items, "document"))


def _is_contaminated(hits: DataFrame | Column, min_percent: int) -> Column:
    return 100 * hits["n_hit"] >= min_percent * hits["n_words"]


def _normalized_words() -> Column:
    return eval_once(extract_words(lower_ascii(col("text")), _WORD_PATTERN)).alias(
        "words"
    )


def _build_benchmark_windows(benchmark: DataFrame, ngram: int) -> DataFrame:
    window = slice_array("words", col("start"), col("length"))
    return (
        benchmark.select("item_id", _normalized_words())
        .withColumn("length", least(F.size("words"), lit(ngram)))
        .filter("length > 0")
        .select(
            "item_id",
            "length",
            "words",
            explode(index_range(F.size("words") - col("length") + 1)).alias("start"),
        )
        .withColumns({"hash": xxhash64(window), "gram": concat_ws(" ", window)})
        .select("item_id", "length", "hash", "gram")
        .distinct()
    )


def _build_document_windows(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """A row per window, which refers to a short piece of its document and never to all of it."""

    def piece(offset: Column) -> Column:
        reach = _WINDOWS_PER_CHUNK + max(lengths) - 1
        return struct(
            offset.alias("offset"), slice_array("words", offset, reach).alias("piece")
        )

    pieces = transform(index_range(F.size("words"), _WINDOWS_PER_CHUNK), piece)
    count = least(F.size("piece") - col("width") + 1, lit(_WINDOWS_PER_CHUNK))
    return (
        docs.select(document_key().alias("document"), "text")
        .select("document", _normalized_words())
        .withColumn("n_words", F.size("words").cast("long"))
        .select("document", "n_words", inline(pieces))
        .withColumn("width", explode(lit(lengths)))
        .withColumn("start", explode(index_range(count)))
    )


def _verify_hits(windows: DataFrame, known: DataFrame) -> DataFrame:
    window = slice_array("piece", col("start"), col("width"))
    # As a plain equality this would become a join key, and be spelled out for every window.
    same_words = array_contains(array("gram"), concat_ws(" ", window))
    hits = windows.join(
        broadcast(known), (xxhash64(window) == col("hash")) & same_words
    )
    place = ("offset + start AS first", "offset + start + width - 1 AS last")
    return hits.selectExpr("document", "n_words", "gram", *place)
