"""Flat token arrays for vectorised processing of a batch of texts within a task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# The multipliers of the SplitMix64 generator.
_ODD = np.uint64(0x9E3779B97F4A7C15)
_OTHER_ODD = np.uint64(0xBF58476D1CE4E5B9)

# Block size in tokens, chosen so that each pass fits in the CPU cache.
_CACHED_TOKENS = 1 << 15


@dataclass(frozen=True)
class Tokens:
    """A batch of tokenised texts, stored as a flat array with offsets.

    Text `i` is `ids[bounds[i] : bounds[i + 1]]`. IDs are byte values or vocabulary indices.
    """

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array | None = None

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def starts_window(self, length: int) -> np.ndarray:
        """Return a mask of the positions that start a window of `length` tokens within one text."""
        window_counts = np.maximum(self.sizes() - length + 1, 0)
        run_lengths = np.column_stack(
            [window_counts, self.sizes() - window_counts]
        ).ravel()
        return np.repeat(np.tile([True, False], len(window_counts)), run_lengths)

    def hashes_of(self, ids: np.ndarray) -> np.ndarray:
        """Hash the token for each ID. Hashes are consistent across tasks."""
        if self.vocabulary is None:
            return pd.util.hash_array(ids.astype(np.int64) + 1)
        words = (
            self.vocabulary.take(ids)
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        return pd.util.hash_array(words, categorize=False)

    def gram_hashes(
        self, length: int, overlap: int = 0
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (start position, hashes of the n-grams of `length` tokens) for each block.

        N-grams cross text boundaries. Consecutive blocks overlap by `overlap` positions.
        """
        token_hashes = self.hashes_of(
            np.arange(256 if self.vocabulary is None else len(self.vocabulary))
        )
        for start in range(0, len(self.ids) - length - overlap + 1, _CACHED_TOKENS):
            block = self.ids[start : start + _CACHED_TOKENS + overlap + length - 1]
            yield start, sliding_reduce(token_hashes.take(block), length, chain_hashes)

    def spell(self, ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Decode consecutive ID sequences into byte strings or space-separated words."""
        offsets = sizes_to_offsets(sizes)
        if self.vocabulary is None:
            buffers = [
                None,
                pa.py_buffer(offsets),
                pa.py_buffer(np.ascontiguousarray(ids)),
            ]
            return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
                pa.binary()
            )
        words = self.vocabulary.take(ids).cast(pa.string())
        return pc.binary_join(to_list_array(words, sizes), " ")


def split_bytes(texts: pa.Array) -> Tokens:
    """Tokenise texts into UTF-8 bytes, treating null as empty."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = sizes_to_offsets(pc.binary_length(encoded).to_numpy())
    return Tokens(np.frombuffer(b"".join(encoded.to_pylist()), np.uint8), offsets)


def split_words(texts: pa.Array) -> Tokens:
    """Tokenise texts on ASCII whitespace, treating null as empty."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = word_lists.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    offsets = sizes_to_offsets(word_lists.value_lengths().to_numpy())
    empty_positions = np.flatnonzero(ids == encoded.dictionary.index("").as_py())
    offsets -= np.searchsorted(empty_positions, offsets)
    return Tokens(np.delete(ids, empty_positions), offsets, encoded.dictionary)


def chain_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    mixed = left * _ODD
    mixed += right
    mixed ^= mixed >> np.uint64(31)
    mixed *= _OTHER_ODD
    return mixed


def sliding_reduce(values: np.ndarray, length: int, combine) -> np.ndarray:
    """Reduce each sliding window of `length` values, doubling the width at each step.

    The two halves combined in the last step may overlap.
    """
    width = 1
    while width < length:
        step = min(width, length - width)
        values = combine(values[:-step], values[step:])
        width += step
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def numbers(table: pa.Table, column: str) -> np.ndarray:
    """Return a numeric column as a NumPy array, flattening it if it is a list column."""
    values = table[column]
    return (
        pc.list_flatten(values) if pa.types.is_list(values.type) else values
    ).to_numpy()


def refine_groups(groups: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Split groups by 32-bit IDs and number the resulting subgroups from 0."""
    return pd.factorize((groups.astype(np.int64) << 32) + ids)[0]
