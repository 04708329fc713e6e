"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF)."""

import numpy as np

from pricepact.llm.tokens import sizes_to_offsets, concat_ranges


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-token label marginals and expected transition counts summed over all sequences.

    `scores` has one row of log potentials per token, for concatenated sequences of the given
    lengths. Sequences are packed time-major, longest first, so each step uses a contiguous slice.
    """
    rank = np.empty(len(lengths), np.int64)
    rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
    timesteps = concat_ranges(np.zeros_like(lengths), lengths)
    offsets = sizes_to_offsets(np.bincount(timesteps))
    packed_idx = offsets[timesteps] + np.repeat(rank, lengths)

    exp_transitions = np.exp(transitions - transitions.max())
    emissions = np.empty(scores.shape)
    emissions[packed_idx] = np.exp(scores - scores.max(axis=1, keepdims=True))
    ones = np.ones((len(exp_transitions), 1))
    step_slices = [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for prev_start, start, end in zip(
            offsets.tolist(), offsets[1:].tolist(), offsets[2:].tolist()
        )
    ]

    forward = emissions.copy()
    for prev_slice, curr_slice in step_slices:
        curr_forward = forward[curr_slice]
        curr_forward *= forward[prev_slice] @ exp_transitions
        curr_forward /= curr_forward @ ones
    backward = np.ones(scores.shape)
    for prev_slice, curr_slice in reversed(step_slices):
        message = (backward[curr_slice] * emissions[curr_slice]) @ exp_transitions.T
        np.divide(message, message @ ones, out=backward[prev_slice])

    non_initial = np.flatnonzero(timesteps)
    left = forward[packed_idx[non_initial - 1]]
    right = (backward * emissions)[packed_idx[non_initial]]
    left /= (left @ exp_transitions * right) @ ones
    forward *= backward
    return (forward / (forward @ ones))[packed_idx], exp_transitions * (left.T @ right)
