"""Align two tokenizations of the same bytes by divide and conquer on their shared token boundaries.

An alignment is encoded as one step per link (a pair of overlapping tokens), in text order. Each step records which
of the two tokens ends first. A shared boundary, where both tokens end, closes an alignment group.
"""

import numpy as np

from panelrank.llm.arrays import ranges, find_runs

A_ENDS, B_ENDS, BOTH_END = b"ab="


def alignment_steps(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the alignment steps and the index of the step that ends each A token.

    Both arrays of token end offsets must be sorted in ascending order and have the same final offset.
    """
    a_is_shared, b_is_shared = find_shared_boundaries(a_ends, b_ends)
    b_only_ends = b_ends[~b_is_shared]
    a_steps = np.arange(len(a_ends)) + np.searchsorted(b_only_ends, a_ends)
    steps = np.full(len(a_ends) + len(b_only_ends), B_ENDS, np.uint8)
    steps[a_steps] = np.where(a_is_shared, BOTH_END, A_ENDS)
    return steps, a_steps


def find_shared_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks of the A and B tokens that end on a shared boundary.

    Each interval's interior A boundaries are probed from the midpoint outwards, with a binary search of B for each.
    The first match splits the interval, and both halves are processed the same way. An interval with no boundaries
    left to probe is a leaf and forms one group. Each iteration processes all active intervals together and doubles
    the probe count of those without a match, so the number of iterations is logarithmic.
    """
    a_is_shared = np.zeros(len(a_ends), bool)
    b_is_shared = np.zeros(len(b_ends), bool)
    a_is_shared[-1:] = b_is_shared[-1:] = True
    # One column per interval: half-open index ranges of its interior A and B boundaries, and its probe count so far.
    intervals = np.array([[0], [len(a_ends) - 1], [0], [len(b_ends) - 1], [0]])
    while True:
        a_low, a_high, b_low, b_high, n_probed = intervals
        intervals = intervals[:, (n_probed < a_high - a_low) & (b_low < b_high)]
        if not intervals.size:
            return a_is_shared, b_is_shared

        a_low, a_high, b_low, b_high, n_probed = intervals
        n_new_probes = np.clip(n_probed, 1, a_high - a_low - n_probed)
        interval_ids = np.repeat(np.arange(len(n_new_probes)), n_new_probes)
        probes = ranges(n_probed, n_new_probes)
        a_indices = ((a_low + a_high) // 2)[interval_ids] + np.where(
            probes % 2, -(probes + 1) // 2, probes // 2
        )
        b_indices = np.searchsorted(b_ends, a_ends[a_indices])
        matches = np.flatnonzero(b_ends[b_indices] == a_ends[a_indices])
        first_matches = matches[find_runs(interval_ids[matches])[0]]

        split_ids = interval_ids[first_matches]
        a_splits = a_indices[first_matches]
        b_splits = b_indices[first_matches]
        a_is_shared[a_splits] = b_is_shared[b_splits] = True
        n_probed += n_new_probes
        zero_counts = np.zeros_like(split_ids)
        left_halves = [
            a_low[split_ids],
            a_splits,
            b_low[split_ids],
            b_splits,
            zero_counts,
        ]
        right_halves = [
            a_splits + 1,
            a_high[split_ids],
            b_splits + 1,
            b_high[split_ids],
            zero_counts,
        ]
        halves = np.stack([left_halves, right_halves], axis=2).reshape(
            len(intervals), -1
        )
        intervals = np.hstack([halves, np.delete(intervals, split_ids, axis=1)])
