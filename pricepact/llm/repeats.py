"""Suffix selection and repeat removal shared by the suffix array and the suffix tree.

Indexing every suffix would shuffle dozens of times the corpus size. Both index a sparse set
instead, which still finds every repeated window:

- In each window, the `seed` tokens with the lowest hash form an *anchor* (a minimizer). Identical
  windows have their anchors at the same offset, so only those suffixes are indexed, each with its
  left context, the `lead`.
- An anchor whose seed is unique in the corpus cannot be part of a repeat and is skipped.
- Around a seed with very many distinct contexts, every window is indexed as its own suffix, with no
  lead. This avoids skew: these spread across the index, whereas the anchors would go to one task.
- Suffixes that are identical within a shard, including their lead, are indexed once.

Hashes are only used to prune suffixes. Tokens are removed only after an exact comparison.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from pricepact.llm.shards import Shards, FingerprintCounts, get_texts
from pricepact.llm.tokens import (
    Tokens,
    to_list_array,
    chain_hashes,
    numbers,
    concat_ranges,
    refine_groups,
    sliding_reduce,
)
from pricepact.sources.scratch import stored

FREQUENT_SEED_THRESHOLD = 2_000
MATCHES_SCHEMA = "doc_id long, position int, anchored boolean, start int, end int"

_SUFFIX_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class RepeatConfig:
    """Repeat detection settings. A repeat is a window of `length` tokens that also starts earlier."""

    split: Callable[[pa.Array], Tokens]
    spelled_as: str
    length: int
    within_documents: bool
    frequent_seed: int = FREQUENT_SEED_THRESHOLD

    def __post_init__(self):
        if not 1 <= self.length <= 255:
            raise ValueError("a window has 1 to 255 tokens")

    @property
    def seed(self) -> int:
        return (self.length + 1) // 2

    @property
    def lead(self) -> int:
        return self.length - self.seed


@dataclass(frozen=True)
class SuffixGroups:
    """Suffixes grouped by common prefix: each `member` of a `group` shares `depth` tokens."""

    member: np.ndarray
    group: np.ndarray
    depth: np.ndarray


def remove_repeats(
    shards: Shards,
    windows: RepeatConfig,
    find_matches: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Remove repeated windows and return (doc_id, size, spans, kept) for each document.

    `find_matches` implements the index. It takes suffixes as (doc_id, position, anchored, lead,
    suffix) and returns `MATCHES_SCHEMA` rows: the span around a suffix that is covered by windows
    that also start earlier.
    """
    suffix_schema = (
        f"doc_id long, position int, anchored boolean, lead {windows.spelled_as}, "
        f"suffix {windows.spelled_as}, shift int, end int"
    )
    candidates = stored(
        shards.with_tally(
            partial(_seeds_to_count, windows),
            partial(_select_suffixes, windows),
            suffix_schema,
        )
    )
    matches = stored(
        find_matches(candidates.where("suffix IS NOT NULL").drop("shift", "end"))
    )
    suffix_key = ["doc_id", "position", "anchored"]
    inherited_matches = (
        candidates.where("shift IS NOT NULL").drop("end").join(matches, suffix_key)
    )
    spans = (
        matches.select("doc_id", "start", "end")
        .union(inherited_matches.selectExpr("doc_id", "start + shift", "end + shift"))
        .union(candidates.where("end IS NOT NULL").select("doc_id", "position", "end"))
    )
    output_schema = f"doc_id long, size long, spans array<struct<start:int,end:int>>, kept {windows.spelled_as}"
    return shards.with_rows(spans, partial(_remove_spans, windows), output_schema)


def find_maximal_matches(
    suffixes: pa.Table, leads: Tokens, branches: SuffixGroups, windows: RepeatConfig
) -> pa.Table:
    """Return `MATCHES_SCHEMA` rows by extending the branches left while their tokens match."""
    doc_id = numbers(suffixes, "doc_id")
    position = numbers(suffixes, "position")
    order_key = np.unique(doc_id, return_inverse=True)[1] << 32
    if windows.within_documents:
        order_key += position
    left_extent = np.zeros_like(position)
    right_extent = np.zeros_like(position)
    member = branches.member
    group = branches.group
    depth = branches.depth.astype(position.dtype)
    lead_sizes = leads.sizes()
    for step in range(windows.lead + 1):
        min_order_key = np.full(group.max(initial=0) + 1, np.iinfo(np.int64).max)
        np.minimum.at(min_order_key, group, order_key[member])
        is_later = order_key[member] > min_order_key[group]
        is_repeat = is_later & (depth + step >= windows.length)
        left_extent[member[is_repeat]] = step
        np.maximum.at(right_extent, member[is_repeat], depth[is_repeat])

        has_later_member = np.zeros(len(min_order_key), bool)
        has_later_member[group[is_later]] = True
        can_extend = has_later_member[group] & (lead_sizes[member] > step)
        member = member[can_extend]
        depth = depth[can_extend]
        group = refine_groups(
            group[can_extend], leads.ids[leads.bounds[member + 1] - step - 1]
        )
    matches = suffixes.select(["doc_id", "position", "anchored"])
    matches = matches.append_column("start", [position - left_extent]).append_column(
        "end", [position + right_extent]
    )
    return matches.filter(right_extent > 0)


def _find_anchors(
    tokens: Tokens, windows: RepeatConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of seeds that have the lowest hash in some window."""
    starts_full_window = tokens.starts_window(windows.length)
    positions = [np.empty(0, np.int64)]
    hashes = [np.empty(0, np.uint64)]
    for offset, seed_hashes in tokens.gram_hashes(windows.seed, overlap=windows.lead):
        ranks = (seed_hashes >> np.uint64(32)).astype(np.uint32) | 1
        min_ranks = sliding_reduce(ranks, windows.lead + 1, np.minimum)
        min_ranks = np.pad(
            min_ranks * starts_full_window[offset : offset + len(min_ranks)],
            windows.lead,
        )
        anchor_indices = np.flatnonzero(
            sliding_reduce(min_ranks, windows.lead + 1, np.maximum) == ranks
        )
        positions.append(offset + anchor_indices)
        hashes.append(seed_hashes[anchor_indices])
    unique_positions, first_indices = np.unique(
        np.concatenate(positions), return_index=True
    )
    # Anchor hashes are biased low, so rehash them to distribute them evenly across partitions.
    return unique_positions, chain_hashes(
        np.concatenate(hashes)[first_indices], np.uint64(1)
    )


def _seeds_to_count(windows: RepeatConfig, shard: pa.Table) -> np.ndarray:
    """Return each seed hash about once per index entry, or twice if it repeats within the shard."""
    tokens = windows.split(get_texts(shard))
    positions, hashes = _find_anchors(tokens, windows)
    should_count = ~pd.Index(hashes).duplicated(keep=False)
    for batch in _split_batches(np.flatnonzero(~should_count)):
        contexts = _SuffixContexts(tokens, windows, positions[batch], anchored=True)
        repeats = np.flatnonzero(contexts.is_repeat)
        _, first_repeat_indices = np.unique(contexts.first[repeats], return_index=True)
        should_count[batch[contexts.is_new]] = should_count[
            batch[repeats[first_repeat_indices]]
        ] = True
    return hashes[should_count]


def _split_batches(positions: np.ndarray) -> list[np.ndarray]:
    return np.array_split(positions, len(positions) // _SUFFIX_BATCH_SIZE + 1)


def _select_suffixes(
    windows: RepeatConfig, shard: pa.Table, tally: FingerprintCounts
) -> pa.Table:
    tokens = windows.split(get_texts(shard))
    positions, hashes = _find_anchors(tokens, windows)
    counts = tally.of(hashes)
    frequent_positions = positions[counts > windows.frequent_seed]
    starts, ends = _merge_spans(
        np.maximum(frequent_positions - windows.lead, 0), frequent_positions + 1
    )
    window_starts = concat_ranges(starts, ends - starts)
    window_starts = window_starts[tokens.starts_window(windows.length)[window_starts]]
    anchors = positions[(counts > 1) & (counts <= windows.frequent_seed)]
    return pa.concat_tables(
        _build_suffix_rows(
            _SuffixContexts(tokens, windows, batch, anchored), numbers(shard, "doc_id")
        )
        for candidates, anchored in ((anchors, True), (window_starts, False))
        for batch in _split_batches(candidates)
    )


class _SuffixContexts:
    """Suffixes and their leads at ascending positions. `first` maps each to its first occurrence."""

    def __init__(
        self,
        tokens: Tokens,
        windows: RepeatConfig,
        positions: np.ndarray,
        anchored: bool,
    ):
        self.tokens = tokens
        self.places = positions
        self.anchored = anchored
        text_indices = tokens.text_of(positions)
        self.behind = np.int16(
            np.minimum(positions - tokens.bounds[text_indices], windows.lead * anchored)
        )
        self.ahead = np.int16(
            np.minimum(tokens.bounds[text_indices + 1] - positions, windows.length)
        )
        self.offsets = np.arange(-windows.lead, windows.length + 2, dtype=np.int16)
        self.inside = (self.offsets >= -self.behind[:, None]) & (
            self.offsets < self.ahead[:, None]
        )
        padded = np.pad(tokens.ids, (windows.lead, windows.length + 2))
        self.ids = (
            sliding_window_view(padded, len(self.offsets))[positions] * self.inside
        )
        # Zero is also a valid token, so the two extra columns store the unpadded lengths.
        self.ids[:, -2], self.ids[:, -1] = self.behind, self.ahead
        self.first = _first_equal_rows(self.ids)
        self.is_new = self.first == np.arange(len(positions))
        self.is_repeat = ~self.is_new & (
            windows.within_documents | (text_indices[self.first] != text_indices)
        )


def _build_suffix_rows(contexts: _SuffixContexts, doc_ids: np.ndarray) -> pa.Table:
    """Build rows for first occurrences, references to them, and known repeats.

    The first occurrence of a suffix includes its tokens. A later one is a repeat up to its `end`,
    unless it is in the same document and `within_documents` is false. In that case it inherits the
    first occurrence's matches, offset by `shift`.
    """
    tokens = contexts.tokens
    positions = contexts.places
    is_new = contexts.is_new
    is_repeat = contexts.is_repeat

    def build_rows(
        row_positions: np.ndarray, **columns: np.ndarray | pa.Array
    ) -> pa.Table:
        text_indices = tokens.text_of(row_positions)
        key_columns = {
            "doc_id": doc_ids[text_indices],
            "position": np.int32(row_positions - tokens.bounds[text_indices]),
            "anchored": np.full(len(row_positions), contexts.anchored),
        }
        return pa.table(key_columns | columns)

    ids = contexts.ids[is_new]
    in_bounds = contexts.inside[is_new]
    lead = tokens.spell(
        ids[in_bounds & (contexts.offsets < 0)], contexts.behind[is_new]
    )
    suffix = tokens.spell(
        ids[in_bounds & (contexts.offsets >= 0)], contexts.ahead[is_new]
    )
    referenced_positions = positions[contexts.first[~is_new & ~is_repeat]]
    starts, ends = _merge_spans_by_text(
        tokens,
        (positions - contexts.behind)[is_repeat],
        (positions + contexts.ahead)[is_repeat],
    )
    tables = [
        build_rows(positions[is_new], lead=lead, suffix=suffix),
        build_rows(
            referenced_positions,
            shift=np.int32(positions[~is_new & ~is_repeat] - referenced_positions),
        ),
        build_rows(starts, end=np.int32(ends - tokens.bounds[tokens.text_of(starts)])),
    ]
    return pa.concat_tables(tables, promote_options="default")


def _first_equal_rows(matrix: np.ndarray) -> np.ndarray:
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    packed = pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.ravel())]
    )
    codes = packed.dictionary_encode().indices.to_numpy()
    # Dictionary codes are assigned in order of first appearance.
    return np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))[codes]


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    merge_indices = np.flatnonzero(starts[1:] <= ends[:-1])
    return np.delete(starts, merge_indices + 1), np.delete(ends, merge_indices)


def _merge_spans_by_text(
    tokens: Tokens, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply `_merge_spans` with a gap between texts, so that no span crosses a text boundary."""
    gaps = tokens.text_of(starts)
    starts, ends = _merge_spans(starts + gaps, ends + gaps)
    gaps = (
        np.searchsorted(tokens.bounds + np.arange(len(tokens.bounds)), starts, "right")
        - 1
    )
    return starts - gaps, ends - gaps


def _remove_spans(windows: RepeatConfig, shard: pa.Table, spans: pa.Table) -> pa.Table:
    tokens = windows.split(get_texts(shard))
    doc_ids = numbers(shard, "doc_id")
    doc_offsets = tokens.bounds[np.searchsorted(doc_ids, numbers(spans, "doc_id"))]
    starts, ends = _merge_spans_by_text(
        tokens, *(doc_offsets + numbers(spans, column) for column in ("start", "end"))
    )
    span_bounds = np.column_stack([starts, ends])
    run_lengths = np.diff(span_bounds.ravel(), prepend=0, append=len(tokens.ids))
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    text_indices = tokens.text_of(starts)
    removed_counts = np.bincount(text_indices, ends - starts, len(doc_ids)).astype(
        np.int64
    )
    relative_bounds = (span_bounds - tokens.bounds[text_indices, None]).astype(np.int32)
    span_structs = pa.StructArray.from_arrays(list(relative_bounds.T), ["start", "end"])
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": tokens.sizes(),
            "spans": to_list_array(
                span_structs, np.bincount(text_indices, minlength=len(doc_ids))
            ),
            "kept": tokens.spell(
                tokens.ids[keep_mask], tokens.sizes() - removed_counts
            ),
        }
    )
