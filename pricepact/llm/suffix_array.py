"""Byte-level substring deduplication across documents using a distributed suffix array.

The suffixes selected by `repeats` are sorted with the distributed string merge sort of Bingmann,
Sanders and Schimek (2020). Map tasks sort runs, partition them by shared splitters and front-code
the chunks; each reducer merges its chunks with a loser tree. The merge yields one range of the
suffix array and its longest common prefix (LCP) array, whose intervals identify the repeats.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, substring, when

from pricepact.llm.repeats import (
    FREQUENT_SEED_THRESHOLD,
    MATCHES_SCHEMA,
    SuffixGroups,
    RepeatConfig,
    find_maximal_matches,
    remove_repeats,
)
from pricepact.llm.shards import SHARD_BYTES, Shards, group_round_robin, get_task_count
from pricepact.llm.string_runs import to_padded_matrix, decode, front_encode, merge
from pricepact.llm.tokens import Tokens, to_list_array, sizes_to_offsets, split_bytes

MIN_BYTES = 50
SUFFIXES_PER_TASK = 200_000

# Caps the number of splitters collected and broadcast. Past this limit, ranges grow instead.
_MAX_RANGES = 2_000_000
_SAMPLES_PER_RANGE = 200
_PASSTHROUGH_COLUMNS = ("doc_id", "position", "anchored")
_CHUNK_SCHEMA = (
    "range int, shared binary, sizes binary, tails binary, lead_sizes binary, leads binary, "
    "doc_id array<long>, position array<int>, anchored array<boolean>"
)


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    suffixes_per_task: int = SUFFIXES_PER_TASK,
    frequent_seed: int = FREQUENT_SEED_THRESHOLD,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove byte sequences that also occur in an earlier document.

    Returns (doc_id, size, spans, kept): each text's UTF-8 size, removed spans and remaining bytes.

    A byte is removed if it falls in a window of `min_bytes` bytes that also occurs in a document
    with a smaller `doc_id`. Matching uses the original input, and repeats within a single document
    are preserved. A span may split a multi-byte character, so `kept` is binary. The other
    parameters only affect how the work is partitioned.

    Texts are never truncated, and null texts are treated as empty. Rows with a null ID are dropped;
    for duplicate IDs, the lexicographically greatest text is used. Other columns are ignored, and
    empty input returns no rows.
    """
    windows = RepeatConfig(split_bytes, "binary", min_bytes, False, frequent_seed)
    find_matches = partial(_sort_and_match, windows, suffixes_per_task)
    return remove_repeats(Shards(docs, shard_bytes), windows, find_matches)


def _sort_and_match(
    windows: RepeatConfig, suffixes_per_task: int, suffixes: DataFrame
) -> DataFrame:
    splitters = _sample_range_bounds(suffixes, windows, suffixes_per_task)
    splitters_bc = suffixes.sparkSession.sparkContext.broadcast(splitters)
    build_chunks = partial(
        _iter_sorted_chunks, windows, splitters_bc, suffixes_per_task
    )
    ranges = group_round_robin(
        suffixes.mapInArrow(build_chunks, _CHUNK_SCHEMA), "range", len(splitters) + 1
    )
    return ranges.applyInArrow(
        lambda chunks: _merge_and_match(windows, chunks), MATCHES_SCHEMA
    )


def _sample_range_bounds(
    suffixes: DataFrame, windows: RepeatConfig, suffixes_per_task: int
) -> np.ndarray:
    """Estimate range partition bounds from the quantiles of a sample.

    Anchored suffixes are keyed by their seed so that equal seeds land in the same partition.
    """
    num_suffixes = suffixes.count()
    num_ranges = min(
        get_task_count(suffixes, num_suffixes / suffixes_per_task), _MAX_RANGES
    )
    partition_key = when(col("anchored"), substring("suffix", 1, windows.seed))
    lower_bounds = (
        suffixes.sample(
            min(1.0, num_ranges * _SAMPLES_PER_RANGE / max(num_suffixes, 1)), seed=0
        )
        .select(partition_key.otherwise(col("suffix")).alias("route"))
        .repartitionByRange(num_ranges, "route")
        .groupBy(spark_partition_id())
        .agg(F.min("route").alias("route"))
    )
    return np.unique(
        np.array(lower_bounds.toArrow()["route"].to_pylist(), f"S{windows.length}")
    )


def _iter_sorted_chunks(
    windows: RepeatConfig,
    splitters: Broadcast,
    run_length: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in chain(batches, [None]):
        if batch is not None and len(batch):
            buffer.append(batch)
        if buffer and (batch is None or sum(map(len, buffer)) >= run_length):
            yield _partition_run(
                windows, splitters.value, pa.concat_batches(buffer).sort_by("suffix")
            )
            buffer = []


def _partition_run(
    windows: RepeatConfig, splitters: np.ndarray, run: pa.RecordBatch
) -> pa.RecordBatch:
    """Partition a sorted run into one front-coded row per non-empty range."""
    strings = split_bytes(run["suffix"])
    padded = to_padded_matrix(strings, windows.length)
    partition_keys = padded.copy()
    partition_keys[run["anchored"].to_numpy(zero_copy_only=False), windows.seed :] = 0
    range_ids = np.searchsorted(
        splitters, partition_keys.view(splitters.dtype).ravel(), "right"
    )
    order = np.argsort(range_ids, kind="stable")
    ranges, starts, counts = np.unique(
        range_ids[order], return_index=True, return_counts=True
    )
    run, sizes = run.take(order), strings.sizes()[order]
    lcp, tails = front_encode(padded[order], sizes, starts)
    leads = split_bytes(run["lead"])
    return pa.record_batch(
        {
            "range": ranges.astype(np.int32),
            "shared": strings.spell(lcp.astype(np.uint8), counts),
            "sizes": strings.spell(sizes.astype(np.uint8), counts),
            "tails": strings.spell(tails, np.add.reduceat(sizes - lcp, starts)),
            "lead_sizes": leads.spell(leads.sizes().astype(np.uint8), counts),
            "leads": leads.spell(leads.ids, np.add.reduceat(leads.sizes(), starts)),
            **{
                column: to_list_array(run[column], counts)
                for column in _PASSTHROUGH_COLUMNS
            },
        }
    )


def _merge_and_match(windows: RepeatConfig, chunks: pa.Table) -> pa.Table:
    encoded = (chunks[column].to_pylist() for column in ("shared", "sizes", "tails"))
    merged = np.fromiter(
        chain.from_iterable(merge(list(map(decode, *encoded)))), np.int64
    )
    chunk_ids, lcp = merged[::2], merged[1::2]
    # The merge preserves order within a chunk, so a chunk's n-th output is its n-th suffix.
    suffix_array = np.empty(len(chunk_ids), np.int64)
    suffix_array[np.argsort(chunk_ids, kind="stable")] = np.arange(len(chunk_ids))

    lead_bytes, lead_sizes = (
        split_bytes(chunks[column]).ids for column in ("leads", "lead_sizes")
    )
    suffixes = pa.table(
        {column: pc.list_flatten(chunks[column]) for column in _PASSTHROUGH_COLUMNS}
    )
    intervals = _find_lcp_intervals(suffix_array, lcp, windows)
    return find_maximal_matches(
        suffixes, Tokens(lead_bytes, sizes_to_offsets(lead_sizes)), intervals, windows
    )


def _find_lcp_intervals(
    suffix_array: np.ndarray, lcp: np.ndarray, windows: RepeatConfig
) -> SuffixGroups:
    """Find the maximal suffix array intervals whose LCP is at least the seed length."""
    intervals, num_groups = [], 0
    for depth in range(windows.seed, windows.length + 1):
        interval_ids = np.cumsum(lcp < depth)
        ends_at_depth = np.zeros(len(lcp) + 1, bool)
        ends_at_depth[interval_ids[lcp == depth]] = True
        indices = np.flatnonzero(ends_at_depth[interval_ids])
        unique_ids, group_ids = np.unique(interval_ids[indices], return_inverse=True)
        intervals.append(
            (
                suffix_array[indices],
                num_groups + group_ids,
                np.full(len(indices), depth),
            )
        )
        num_groups += len(unique_ids)
    return SuffixGroups(*map(np.concatenate, zip(*intervals)))
