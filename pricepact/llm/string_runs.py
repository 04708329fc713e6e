"""Front coding and longest common prefix (LCP) merging for sorted runs of byte strings."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pricepact.llm.tokens import Tokens

# Strings in ascending order, each paired with the length of its LCP with the previous string.
SortedRun = Iterator[tuple[int, bytes]]

_EXHAUSTED = (-1, b"")


def to_padded_matrix(strings: Tokens, width: int) -> np.ndarray:
    """Return a matrix with one zero-padded row per string."""
    rows = sliding_window_view(np.pad(strings.ids, (0, width)), width)[
        strings.bounds[:-1]
    ]
    return rows * (np.arange(width) < strings.sizes()[:, None])


def front_encode(
    rows: np.ndarray, sizes: np.ndarray, run_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's LCP length with the previous row in its run, and the remaining bytes."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    mismatches[1:, :-1] = rows[1:] != rows[:-1]
    shared = np.minimum(mismatches.argmax(axis=1), np.minimum(sizes, np.roll(sizes, 1)))
    shared[run_starts] = 0
    offsets = np.arange(rows.shape[1])
    return shared, rows[(offsets >= shared[:, None]) & (offsets < sizes[:, None])]


def decode(shared: Iterable[int], sizes: Iterable[int], tails: bytes) -> SortedRun:
    """Decode a front-coded run into (LCP length, string) pairs."""
    string, start = b"", 0
    for lcp, size in zip(shared, sizes):
        end = start + size - lcp
        string = string[:lcp] + tails[start:end]
        start = end
        yield lcp, string


def merge(runs: Sequence[SortedRun]) -> Iterator[tuple[int, int]]:
    """Merge the runs, yielding (run index, LCP length with the previous string) in sorted order.

    This is the LCP loser tree of Bingmann, Eberle and Sanders (2017). Each node stores the losing
    run and its LCP with the winner. After the winner is emitted, every LCP on its path, and that of
    its successor, is relative to the emitted string. The longer LCP therefore wins without a string
    comparison, and ties only need to compare the bytes after the common prefix.
    """
    num_runs = len(runs)
    heads = [b""] * num_runs
    losers, lcps = [-1] * num_runs, [0] * num_runs
    pending_runs = iter(range(num_runs))
    run = next(pending_runs, -1)
    while run >= 0:
        lcp, heads[run] = next(runs[run], _EXHAUSTED)
        node = (run + num_runs) >> 1
        while node and (other_run := losers[node]) >= 0:
            other_lcp = lcps[node]
            if other_lcp > lcp:
                losers[node], lcps[node], run, lcp = run, lcp, other_run, other_lcp
            elif other_lcp == lcp >= 0:
                head, other_head = heads[run], heads[other_run]
                lcps[node] = offset = _first_difference(head, other_head, lcp)
                if other_head[offset : offset + 1] < head[offset : offset + 1]:
                    losers[node], run = run, other_run
            node >>= 1
        if node:
            # During initialisation, an empty node stores the first run to reach it for later comparison.
            losers[node], lcps[node] = run, lcp
            run = next(pending_runs)
        elif lcp >= 0:
            yield run, lcp
        else:
            return


def _first_difference(left: bytes, right: bytes, start: int) -> int:
    end = min(len(left), len(right))
    diff_bits = int.from_bytes(left[start:end]) ^ int.from_bytes(right[start:end])
    return end - (diff_bits.bit_length() + 7) // 8
