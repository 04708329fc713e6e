"""Partition a corpus into shards of bounded size and count fingerprints across them.

Most content in a corpus is unique, and the deduplication operators stay cheap by identifying it
early. This is distributed duplicate detection (Sanders, Schlag and Müller, 2013):
each shard sends 32 bits per distinct fingerprint to the task that owns it, and receives counts only
for duplicates. A fingerprint that occurs in every document still costs just one entry per shard.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64

from pricepact.llm.tokens import to_list_array, numbers
from pricepact.session import configure_session

SHARD_BYTES = 8 * 2**20

_MAX_TASKS = 200_000
_BYTES_PER_ROW = 64
_MESSAGE_SCHEMA = "shard int, sender int, cells array<int>, counts array<int>"


def get_task_count(df: DataFrame, min_tasks: float) -> int:
    """Return the larger of the session's shuffle partition count and `min_tasks` rounded up."""
    return max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(min_tasks),
    )


def group_round_robin(df: DataFrame, column: str, num_groups: int) -> GroupedData:
    """Group by an integer id below `num_groups`, assigning groups to partitions round-robin."""
    return df.repartitionById(min(num_groups, _MAX_TASKS), column).groupBy(column)


@dataclass(frozen=True)
class FingerprintCounts:
    """The corpus-wide counts of one shard's fingerprints."""

    cells: pd.Index
    counts: np.ndarray
    owners: int

    def of(self, fingerprints: np.ndarray) -> np.ndarray:
        """Look up the corpus-wide count of each fingerprint.

        Counts are consistent across shards. Rare hash collisions inflate them, but they are never
        too low, so a count of 1 guarantees uniqueness.
        """
        indices = self.cells.get_indexer(_encode_count_keys(fingerprints, self.owners))
        return np.append(self.counts, 1)[indices]


class Shards:
    """A corpus of (doc_id, text), hash-partitioned by id into shards of about `shard_bytes`.

    Callbacks receive a shard as an Arrow table sorted by `doc_id`. Rows with a null id are dropped,
    and rows that share an id are deduplicated by keeping the lexicographically greatest text.
    """

    def __init__(self, docs: DataFrame, shard_bytes: int = SHARD_BYTES):
        configure_session(docs.sparkSession)
        self._docs = docs.selectExpr(
            "bigint(doc_id) AS doc_id", "string(text) AS text"
        ).where("doc_id IS NOT NULL")
        row_bytes = coalesce(octet_length("text"), lit(0)) + _BYTES_PER_ROW
        self.count = get_task_count(
            docs, (self._docs.agg(F.sum(row_bytes)).first()[0] or 0) / shard_bytes
        )

    def with_rows(
        self, df: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Co-partition `df` with the shards by `doc_id` and apply `work(shard, rows)` to each."""
        return self._beside(self._grouped(df), work, schema)

    def with_tally(
        self,
        fingerprint_fn: Callable[[pa.Table], np.ndarray],
        work: Callable[[pa.Table, FingerprintCounts], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count fingerprints across all shards, then apply `work(shard, counts)` to each shard."""
        owners = self.count
        local_counts = self._grouped(self._docs).applyInArrow(
            lambda key, shard: _emit_local_counts(
                key[0].as_py(), fingerprint_fn(_sort_and_deduplicate(shard)), owners
            ),
            _MESSAGE_SCHEMA,
        )
        replies = group_round_robin(
            group_round_robin(local_counts, "shard", owners).applyInArrow(
                _emit_global_counts, _MESSAGE_SCHEMA
            ),
            "shard",
            owners,
        )
        return self._beside(replies, partial(_apply_with_counts, work, owners), schema)

    def _grouped(self, df: DataFrame) -> GroupedData:
        shard = pmod(xxhash64("doc_id"), lit(self.count)).cast("int")
        return group_round_robin(df.withColumn("shard", shard), "shard", self.count)

    def _beside(self, other: GroupedData, work: Callable, schema: str) -> DataFrame:
        cogrouped = self._grouped(self._docs).cogroup(other)
        return cogrouped.applyInArrow(
            lambda shard, rows: work(_sort_and_deduplicate(shard), rows), schema
        )


def get_texts(shard: pa.Table) -> pa.Array:
    return shard["text"].combine_chunks()


def _sort_and_deduplicate(shard: pa.Table) -> pa.Table:
    sorted_shard = shard.sort_by([("doc_id", "ascending"), ("text", "descending")])
    _, first_indices = np.unique(numbers(sorted_shard, "doc_id"), return_index=True)
    return (
        sorted_shard
        if len(first_indices) == len(sorted_shard)
        else sorted_shard.take(first_indices)
    )


def _encode_count_keys(fingerprints: np.ndarray, owners: int) -> np.ndarray:
    """Pack the owning partition (high 32 bits) and the fingerprint's low 32 bits into one key.

    The number of partitions, and so the key space, grows with the corpus.
    """
    shift = np.uint64(32)
    partition_ids = (fingerprints >> shift) * np.uint64(owners) >> shift
    return (partition_ids << shift | fingerprints.astype(np.uint32)).view(np.int64)


def _build_messages(
    sender: int, receivers: np.ndarray, count_keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Build one message row for each run of consecutive entries with the same receiver."""
    run_starts = np.flatnonzero(np.diff(receivers, prepend=-1))
    run_lengths = np.diff(run_starts, append=len(receivers))
    return pa.table(
        {
            "shard": receivers[run_starts].astype(np.int32),
            "sender": np.full(len(run_starts), sender, np.int32),
            "cells": to_list_array(count_keys.astype(np.int32), run_lengths),
            "counts": to_list_array(
                np.minimum(counts, 2**31 - 1).astype(np.int32), run_lengths
            ),
        }
    )


def _get_senders(parcels: pa.Table) -> np.ndarray:
    sizes = parcels["cells"].combine_chunks().value_lengths().to_numpy()
    return np.repeat(numbers(parcels, "sender").astype(np.int64), sizes)


def _emit_local_counts(shard: int, fingerprints: np.ndarray, owners: int) -> pa.Table:
    count_keys, counts = np.unique(
        _encode_count_keys(fingerprints, owners), return_counts=True
    )
    return _build_messages(shard, count_keys >> 32, count_keys, counts)


def _emit_global_counts(key: tuple[pa.Scalar, ...], parcels: pa.Table) -> pa.Table:
    count_keys = numbers(parcels, "cells")
    codes = pd.factorize(count_keys)[0]
    totals = np.bincount(codes, numbers(parcels, "counts"))[codes]
    is_duplicate = totals > 1
    return _build_messages(
        key[0].as_py(),
        _get_senders(parcels)[is_duplicate],
        count_keys[is_duplicate],
        totals[is_duplicate],
    )


def _apply_with_counts(
    work: Callable, owners: int, shard: pa.Table, replies: pa.Table
) -> pa.Table:
    count_keys = _get_senders(replies) << 32 | numbers(replies, "cells").astype(
        np.uint32
    )
    return work(
        shard,
        FingerprintCounts(pd.Index(count_keys), numbers(replies, "counts"), owners),
    )
