"""Word-level substring deduplication using a suffix tree built one subtree at a time.

As in ERA (Mansour, Allam, Skiadopoulos and Kalnis, 2011), the suffixes selected by `repeats` are
partitioned by variable-length prefixes: a prefix is extended until its suffixes fit in one task.
Small subtrees are packed together. Each task builds its subtrees top-down; their deep internal
nodes are the right-maximal repeats, which are then extended to the left.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, substring_index, when, xxhash64

from pricepact.llm.repeats import (
    FREQUENT_SEED_THRESHOLD,
    MATCHES_SCHEMA,
    SuffixGroups,
    RepeatConfig,
    find_maximal_matches,
    remove_repeats,
)
from pricepact.llm.shards import SHARD_BYTES, Shards, group_round_robin, get_task_count
from pricepact.llm.tokens import Tokens, refine_groups, split_words
from pricepact.sources.scratch import stored

MIN_WORDS = 20
SUFFIXES_PER_TASK = 100_000

# Subtrees are hash-partitioned, which only balances tasks if each subtree is a fraction of a task.
_SUBTREES_PER_TASK = 4


@dataclass(frozen=True)
class SuffixTree:
    """A compact trie, stored as its internal nodes and the leaves below each. The root is 0."""

    parent: np.ndarray
    depth: np.ndarray
    node: np.ndarray
    leaf: np.ndarray

    def deep_nodes(self, min_depth: int) -> SuffixGroups:
        mask = self.depth[self.node] >= min_depth
        return SuffixGroups(
            self.leaf[mask], self.node[mask], self.depth[self.node[mask]]
        )


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    suffixes_per_task: int = SUFFIXES_PER_TASK,
    frequent_seed: int = FREQUENT_SEED_THRESHOLD,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove word sequences that also occur earlier in the corpus.

    Returns (doc_id, size, spans, kept): each text's word count, removed spans and remaining words.

    A word is removed if it falls in a window of `min_words` words that also starts earlier, either
    in a document with a smaller `doc_id` or in the same document. Matching uses the original input.
    Words are split on ASCII whitespace, and `kept` joins them with single spaces. The other
    parameters only affect how the work is partitioned.

    Texts are never truncated, and null texts are treated as empty. Rows with a null ID are dropped;
    for duplicate IDs, the lexicographically greatest text is used. Other columns are ignored, and
    empty input returns no rows.
    """
    windows = RepeatConfig(split_words, "string", min_words, True, frequent_seed)
    find_matches = partial(_build_and_match, windows, suffixes_per_task)
    return remove_repeats(Shards(docs, shard_bytes), windows, find_matches)


def with_prefixes(
    suffixes: DataFrame, windows: RepeatConfig, capacity: int
) -> DataFrame:
    """Add a `prefix` key that assigns each suffix to a subtree of at most `capacity` suffixes.

    Each pass counts suffixes per prefix and doubles the prefix length of oversized groups. The
    suffixes are not shuffled as long as those prefixes are few enough to broadcast. Anchored
    suffixes with the same seed must stay in one subtree, as must identical windows; `repeats`
    keeps both kinds of group small.
    """

    def hash_prefix(length: int) -> Column:
        seed_prefix, full_prefix = (
            substring_index("suffix", " ", n)
            for n in (min(length, seed_length), length)
        )
        return xxhash64(
            "anchored", when(col("anchored"), seed_prefix).otherwise(full_prefix)
        )

    seed_length, length = windows.seed, 1
    df = suffixes.withColumns({"prefix": hash_prefix(length), "crowded": lit(True)})
    while length < windows.length:
        counts = df.filter("crowded").groupBy("prefix", "crowded").count()
        oversized = stored(counts.filter(f"count > {capacity}").drop("count"))
        if oversized.isEmpty():
            break
        length *= 2
        next_prefix = when(col("crowded"), hash_prefix(length)).otherwise(col("prefix"))
        df = (
            df.drop("crowded")
            .join(oversized, "prefix", "left")
            .withColumn("prefix", next_prefix)
        )
    return df.drop("crowded")


def build_tree(suffixes: Tokens) -> SuffixTree:
    """Build the tree top-down, one word per level, adding a node where suffixes branch or end."""
    sizes = suffixes.sizes()
    leaves = np.arange(len(sizes))
    path_ids = np.zeros_like(leaves)
    leaf_parents = np.zeros_like(leaves)
    levels = [([-1], [0], leaf_parents, leaves)]
    num_nodes, depth = 1, 0
    while len(leaves):
        has_next = sizes[leaves] > depth
        word_ids = np.full(len(leaves), -1)
        word_ids[has_next] = suffixes.ids[suffixes.bounds[leaves[has_next]] + depth]
        next_path_ids = refine_groups(path_ids, word_ids)
        group_sizes = np.bincount(next_path_ids)[next_path_ids]
        at_node = ((group_sizes < np.bincount(path_ids)[path_ids]) | ~has_next) & (
            depth > 0
        )
        _, first_indices, local_ids = np.unique(
            path_ids[at_node], return_index=True, return_inverse=True
        )
        parents = leaf_parents[at_node][first_indices]
        levels.append(
            (
                parents,
                np.full(len(parents), depth),
                num_nodes + local_ids,
                leaves[at_node],
            )
        )
        leaf_parents = leaf_parents.copy()
        leaf_parents[at_node] = num_nodes + local_ids
        num_nodes = num_nodes + len(parents)
        depth = depth + 1
        active = has_next & (group_sizes > 1)
        leaves = leaves[active]
        path_ids = next_path_ids[active]
        leaf_parents = leaf_parents[active]
    return SuffixTree(*map(np.concatenate, zip(*levels)))


def _build_and_match(
    windows: RepeatConfig, suffixes_per_task: int, suffixes: DataFrame
) -> DataFrame:
    num_suffixes = suffixes.count()
    num_tasks = get_task_count(suffixes, num_suffixes / suffixes_per_task)
    capacity = max(
        num_suffixes // num_tasks // _SUBTREES_PER_TASK, windows.frequent_seed
    )
    assigned = with_prefixes(suffixes, windows, capacity).select(
        *suffixes.columns, pmod("prefix", lit(num_tasks)).cast("int").alias("task")
    )
    return group_round_robin(assigned, "task", num_tasks).applyInArrow(
        lambda table: _match_suffixes(windows, table), MATCHES_SCHEMA
    )


def _match_suffixes(windows: RepeatConfig, suffixes: pa.Table) -> pa.Table:
    tree = build_tree(split_words(suffixes["suffix"].combine_chunks()))
    leads = split_words(suffixes["lead"].combine_chunks())
    return find_maximal_matches(suffixes, leads, tree.deep_nodes(windows.seed), windows)
