"""Exact Jaccard similarity join on word shingles, returning links or their connected components.

Prefix filtering: shingles are sorted by ascending frequency, so the prefixes of two similar sets
must overlap. Candidates come from the size-aware join of Deng, Tao and Li (2018), applied to those
prefixes:

- *Small* sets enumerate all shingle pairs in their prefix and are joined on those pairs.
- *Large* sets, which would generate too many pairs, scan the inverted lists of their shingles.
- The size boundary between the two is chosen to minimize the total estimated cost.

Sets that differ only in shingles unique to them have the same links. They form an equivalence class
with a single representative. Two classes are compared unless the pair is pruned by the size,
positional or bitmap filter (Sandes, Teodoro and Melo, 2020).

When only the components are needed, sets already known to be connected are also skipped. Each
bucket is first compared with a pivot, its most typical member, which connects a group of
near-duplicates in linear time. The remaining cross-group pairs are compared afterwards.
"""

import math
from fractions import Fraction
from functools import partial, reduce
from hashlib import blake2b
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    struct,
    when,
    xxhash64,
)

from pricepact.llm.expressions import index_range
from pricepact.llm.shards import SHARD_BYTES, Shards, FingerprintCounts, get_texts
from pricepact.llm.tokens import sizes_to_offsets, chain_hashes, numbers, split_words
from pricepact.operators.graphs import connected_components
from pricepact.operators.joins import join_aggregate, fan_out_join
from pricepact.operators.ranking import most_frequent
from pricepact.sources.scratch import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8

_SUBSET_SIZE = 2
_BITMAP_WORDS = 4
# Each subset is a row to shuffle and aggregate, whereas an inverted list entry is only scanned.
_LIST_ENTRIES_PER_SUBSET = 8
_SETS_SCHEMA = (
    "doc_id long, size long, n_shared long, typicality double, family long, digest binary, "
    "bitmap array<long>, prefix array<long>, shared array<long>"
)
_CANDIDATE_FILTER = "digest IS NOT NULL"


class SimilarityJoin(NamedTuple):
    """All links between documents, stored per equivalence class to avoid expanding duplicates.

    `members` is (doc_id, n_shingles, class_id, n_links), where `class_id` is the class's lowest id.
    `links` is (class_id, other_id, similarity) with `class_id <= other_id`. Each row links every
    pair of distinct documents drawn from the two classes, at exactly that similarity.
    """

    members: DataFrame
    links: DataFrame


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    boundary: int | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id), identifying each component by its lowest id.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    `similarity`. Words are split on ASCII whitespace and ASCII-lowercased, and shingles are
    compared by 64-bit hash. A text shorter than `shingle_words` forms a single shingle; null and
    empty texts are never linked. Sets with at least `boundary` shingles are treated as large,
    which affects performance but not the result.

    Texts are never truncated. Rows with a null id are dropped, and duplicate ids are resolved by
    taking the maximum text. Other columns are not read. Empty input produces an empty result.
    """
    threshold = _as_fraction(similarity)
    sets, class_members, buckets = _build_index(
        docs, shingle_words, threshold, boundary, shard_bytes
    )
    components = _find_components(buckets, sets, threshold)
    linked_within_class = _meets_threshold(col("n_shared"), 2 * col("size"), threshold)
    assignments = class_members.join(
        components.toDF("original", "lead"), "original", "left"
    ).select(
        "doc_id",
        coalesce("lead", when(linked_within_class, col("original"))).alias("lead"),
    )
    return sets.join(assignments, "doc_id", "left").selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(lead, doc_id) AS component_id"
    )


def similarity_join(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    boundary: int | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> SimilarityJoin:
    """Return all similarity links. See `find_near_duplicate_groups` for arguments and edge cases.

    The output is quadratic in the number of distinct, mutually similar texts, so prefer
    `find_near_duplicate_groups` unless the individual links are needed.
    """
    threshold = _as_fraction(similarity)
    sets, class_members, buckets = _build_index(
        docs, shingle_words, threshold, boundary, shard_bytes
    )
    buckets = stored(buckets)
    probe_entries = buckets.filter("member.probes").toDF("bucket", "prober")
    bucket_pairs = fan_out_join(buckets, probe_entries, ["bucket"]).filter(
        "NOT member.probes OR member.doc_id < prober.doc_id"
    )
    inter_class = _verify_pairs(
        _filter_candidate_pairs(bucket_pairs, "member", "prober", threshold),
        sets,
        threshold,
    )

    classes = stored(class_members.groupBy("original", "size", "n_shared").count())
    pair_stats = (col("n_shared"), 2 * col("size"))
    intra_class = classes.filter(
        (col("count") > 1) & _meets_threshold(*pair_stats, threshold)
    )
    links = inter_class.union(
        intra_class.select("original", "original", _jaccard_similarity(*pair_stats))
    )
    links = stored(links.toDF("class_id", "other_id", "similarity"))

    link_counts = join_aggregate(
        class_members, _count_links(links, classes), ["original"], "left"
    )
    members = sets.join(
        link_counts.select("doc_id", "original", "n_links"), "doc_id", "left"
    )
    class_exprs = (
        "coalesce(original, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
    )
    return SimilarityJoin(
        members.selectExpr("doc_id", "size AS n_shingles", *class_exprs), links
    )


def keep_one_per_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate `docs`, keeping rows with their group's lowest id or a null id unchanged."""
    duplicate_ids = groups.filter("doc_id <> component_id").select("doc_id")
    return docs.join(stored(duplicate_ids), "doc_id", "left_anti").to(docs.schema)


def choose_size_boundary(sets: DataFrame) -> int:
    """Estimate the set size at which scanning inverted lists is cheaper than enumerating subsets.

    Near-duplicates are skipped as a group, so a list's effective length is its number of distinct
    `family` values.
    """
    postings = sets.select(
        "size", "family", posexplode("prefix").alias("place", "shingle")
    )
    list_lengths = postings.groupBy("shingle").agg(
        count_distinct("family").alias("length")
    )
    # The shingle at position n costs either n pairs, or one posting plus a scan of its list.
    extra_cost = (col("place") - 1) * _LIST_ENTRIES_PER_SUBSET - col("length")
    bin_costs = (
        join_aggregate(postings, list_lengths, ["shingle"])
        .groupBy(floor(log2("size") * 4).alias("quarter_octave"))
        .agg(F.sum(extra_cost))
        .collect()
    )
    bin_costs.sort()
    boundaries = [
        0,
        *(math.ceil(2 ** ((size_bin + 1) / 4)) for size_bin, _ in bin_costs),
    ]
    return min(zip(accumulate((cost for _, cost in bin_costs), initial=0), boundaries))[
        1
    ]


def _as_fraction(similarity: float) -> Fraction:
    if not 0 < similarity <= 1:
        raise ValueError("the similarity must lie in (0, 1]")
    return Fraction(similarity).limit_denominator(10_000)


def _build_index(
    docs: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    boundary: int | None,
    shard_bytes: int,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all shingle sets, the candidate sets, and the buckets of the class representatives.

    Each candidate set has the id of its class representative in `original`.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs a word")
    sets = stored(
        Shards(docs, shard_bytes).with_tally(
            lambda shard: _build_shingle_sets(shard, shingle_words)[0],
            partial(_build_ordered_sets, shingle_words, threshold),
            _SETS_SCHEMA,
        )
    )
    candidates = sets.filter(_CANDIDATE_FILTER)
    class_ids = candidates.groupBy("digest").agg(F.min("doc_id").alias("original"))
    class_members = stored(
        join_aggregate(candidates.drop("shared"), class_ids, ["digest"]).drop("digest")
    )
    representatives = class_members.filter("doc_id = original")
    if boundary is None:
        boundary = choose_size_boundary(representatives)
    return sets, class_members, _assign_buckets(representatives, boundary, threshold)


def _count_links(links: DataFrame, classes: DataFrame) -> DataFrame:
    """Return (original, n_links), the number of links per member of each linked class."""
    edges = links.select("class_id", "other_id")
    symmetric_edges = edges.union(
        edges.filter("class_id < other_id").select("other_id", "class_id")
    )
    return (
        symmetric_edges.join(
            classes.selectExpr("original AS other_id", "count"), "other_id"
        )
        .groupBy(col("class_id").alias("original"))
        .agg(expr("sum(count - int(class_id = other_id)) AS n_links"))
    )


def _build_shingle_sets(shard: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the set sizes."""
    tokens = split_words(pc.ascii_lower(get_texts(shard)))
    hashes = np.zeros(len(tokens.ids), np.uint64)
    for block_start, block in tokens.gram_hashes(length):
        hashes[block_start : block_start + len(block)] = block
    is_shingle_start = tokens.starts_window(length)
    for size in np.unique(
        tokens.sizes()[(tokens.sizes() > 0) & (tokens.sizes() < length)]
    ):
        starts = tokens.bounds[:-1][tokens.sizes() == size]
        word_hashes = (
            tokens.hashes_of(tokens.ids[starts + offset]) for offset in range(size)
        )
        hashes[starts] = reduce(
            chain_hashes, word_hashes, np.ones(len(starts), np.uint64)
        )
        is_shingle_start[starts] = True
    hashes = hashes[is_shingle_start]
    offsets = sizes_to_offsets(
        np.maximum(tokens.sizes() - length + 1, tokens.sizes() > 0)
    )
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    duplicate_idx = np.setdiff1d(np.flatnonzero(hashes[1:] == hashes[:-1]) + 1, offsets)
    return np.delete(hashes, duplicate_idx), np.diff(
        offsets - np.searchsorted(duplicate_idx, offsets)
    )


def _build_ordered_sets(
    length: int, threshold: Fraction, shard: pa.Table, tally: FingerprintCounts
) -> pa.Table:
    """Return each set's size, plus its shared shingles if it has enough to meet the threshold."""
    shingles, sizes = _build_shingle_sets(shard, length)
    counts = tally.of(shingles)
    offsets = sizes_to_offsets(sizes)
    n_shared = np.diff(sizes_to_offsets(counts > 1)[offsets])
    slack = n_shared + (-sizes * threshold.numerator) // threshold.denominator
    is_candidate = (slack >= 0) & (sizes > 0)
    n_bits = 64 * _BITMAP_WORDS
    typicality = np.zeros(len(sizes))
    family = np.zeros(len(sizes), np.int64)
    digest, bitmap, prefix, shared = ([None] * len(sizes) for _ in range(4))
    for i in np.flatnonzero(is_candidate):
        doc_slice = slice(offsets[i], offsets[i + 1])
        ordered = shingles[doc_slice][
            np.argsort(counts[doc_slice], kind="stable")
        ].view(np.int64)
        shared[i] = ordered[-n_shared[i] :]
        prefix[i] = shared[i][: slack[i] + _SUBSET_SIZE]
        digest[i] = blake2b(np.append(shared[i], sizes[i]), digest_size=16).digest()
        parities = np.bincount(shared[i] % n_bits, minlength=n_bits) % 2
        bitmap[i] = np.packbits(parities).view(np.int64)
        typicality[i], family[i] = np.log(counts[doc_slice]).mean(), shared[i].min()
    return pa.table(
        {
            "doc_id": numbers(shard, "doc_id"),
            "size": sizes,
            "n_shared": n_shared,
            "typicality": typicality,
            "family": family,
            "digest": pa.array(digest, pa.binary()),
            "bitmap": pa.array(bitmap, pa.list_(pa.int64())),
            "prefix": pa.array(prefix, pa.list_(pa.int64())),
            "shared": pa.array(shared, pa.list_(pa.int64())),
        }
    )


def _assign_buckets(sets: DataFrame, boundary: int, threshold: Fraction) -> DataFrame:
    """Return (bucket, member) rows such that linked sets share a bucket where one `probes`.

    A member's `reach` is the maximum size of a set it could link with, assuming the bucket's
    shingles are the first that the two have in common.
    """
    num = threshold.numerator
    denom = threshold.denominator
    size = col("size")
    # A set that can link through a single shingle may not share a pair, so treat it as large.
    is_large = (size >= boundary) | (size * num <= denom)
    can_match_large = (size * denom >= boundary * num) | (size * num**2 <= denom**2)

    def build_entries(
        df: DataFrame, bucket: Column, n_matched: int, probes: Column
    ) -> DataFrame:
        max_overlap = col("n_shared") - col("place") - 1 + n_matched
        max_match_size = floor(max_overlap * (num + denom) / num) - size
        member_cols = ("typicality", "doc_id", "size", "n_shared", "bitmap")
        member = struct(
            *member_cols, max_match_size.alias("reach"), probes.alias("probes")
        )
        candidates = df.filter(max_match_size * denom >= size * num)
        return candidates.select(bucket.alias("bucket"), member.alias("member"))

    postings = sets.select("*", posexplode("prefix").alias("place", "shingle"))
    shingle_pairs = postings.filter(~is_large).withColumn(
        "earlier", explode(index_range(col("place")))
    )
    pair_hash = xxhash64(col("prefix")[col("earlier")], "shingle")
    list_entries = build_entries(
        postings.filter(can_match_large), col("shingle"), 1, is_large
    )
    return list_entries.union(
        build_entries(shingle_pairs, pair_hash, _SUBSET_SIZE, lit(True))
    )


def _find_components(
    buckets: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return (node, lead), the document id and component id of each set that has a link."""
    pivots = buckets.groupBy("bucket").agg(
        expr("max(if(member.probes, member, NULL)) AS pivot"),
        expr("count(*) > 1 AS is_shared"),
        expr("min(member.size) AS smallest"),
    )
    shared_buckets = join_aggregate(
        buckets, pivots.filter("is_shared AND pivot IS NOT NULL"), ["bucket"]
    )
    entries = stored(shared_buckets.filter("member.reach >= smallest"))
    pivot_pairs = _filter_candidate_pairs(entries, "member", "pivot", threshold)
    pivot_links = _verify_pairs(pivot_pairs, sets, threshold).drop("similarity")
    groups = stored(connected_components(pivot_links).select("node", "lead"))

    labelled = entries.join(groups, expr("member.doc_id = node"), "left").selectExpr(
        "bucket", "member", "coalesce(lead, member.doc_id) AS lead"
    )
    remaining_pairs = _filter_candidate_pairs(
        _cross_group_pairs(stored(labelled)), "member", "outsider", threshold
    )
    cross_group_links = _verify_pairs(remaining_pairs, sets, threshold).drop(
        "similarity"
    )
    return connected_components(cross_group_links.union(groups)).select("node", "lead")


def _cross_group_pairs(entries: DataFrame) -> DataFrame:
    """Pair bucket members from different groups; `outsider` is never in the largest group."""
    mixed_buckets = (
        entries.groupBy("bucket", "lead")
        .count()
        .groupBy("bucket")
        .agg(
            most_frequent("lead", "count").alias("largest"), count("*").alias("groups")
        )
        .filter("groups > 1")
    )
    members = stored(join_aggregate(entries, mixed_buckets, ["bucket"]))
    minority_members = members.filter("lead <> largest").selectExpr(
        "bucket", "member AS outsider", "lead AS outside_lead"
    )
    return fan_out_join(members, minority_members, ["bucket"]).filter(
        "(lead = largest OR lead < outside_lead) AND (member.probes OR outsider.probes)"
    )


def _filter_candidate_pairs(
    pairs: DataFrame, left_col: str, right_col: str, threshold: Fraction
) -> DataFrame:
    """Return the distinct (node, other) pairs whose overlap upper bounds meet the threshold."""
    a, b = col(left_col), col(right_col)
    bitmap_diffs = (
        a["bitmap"][n].bitwiseXOR(b["bitmap"][n]) for n in range(_BITMAP_WORDS)
    )
    max_overlap = (
        a["n_shared"] + b["n_shared"] - sum(map(bit_count, bitmap_diffs))
    ) / 2
    sizes_compatible = (a["size"] <= b["reach"]) & (b["size"] <= a["reach"])
    ids = (a["doc_id"], b["doc_id"])
    return (
        pairs.filter(
            sizes_compatible
            & _meets_threshold(max_overlap, a["size"] + b["size"], threshold)
        )
        .select(least(*ids).alias("node"), greatest(*ids).alias("other"))
        .filter("node <> other")
        .distinct()
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (node, other, similarity) for pairs whose exact similarity meets the threshold."""
    pairs = stored(pairs)
    sets = sets.filter(_CANDIDATE_FILTER)
    for side in ("node", "other"):
        side_sets = sets.selectExpr(
            f"doc_id AS {side}", f"size AS {side}_size", f"shared AS {side}_set"
        )
        pairs = pairs.join(side_sets, side)
    overlap = F.size(array_intersect("node_set", "other_set")).cast("long")
    total_size = col("node_size") + col("other_size")
    matches = pairs.filter(_meets_threshold(overlap, total_size, threshold))
    return matches.select(
        "node", "other", _jaccard_similarity(overlap, total_size).alias("similarity")
    )


def _jaccard_similarity(overlap: Column, total_size: Column) -> Column:
    return overlap / (total_size - overlap)


def _meets_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )
