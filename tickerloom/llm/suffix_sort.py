"""Sparse suffix sorting of a byte buffer using hash comparisons.

Prefix hashes test substring equality in constant time, so a binary search finds the longest common prefix (LCP) of
two suffixes, and the next byte determines their order. A merge sort vectorises these comparisons per level. The
result is verified against the raw bytes; if a hash collision broke the order, the sort is retried with another base.
"""

from __future__ import annotations

import random
from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tickerloom.llm.arrays import expand_counts, find_runs
from tickerloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Any odd number has an inverse modulo 2**64 and can serve as a base.
HASH_BASE = 0x9E3779B97F4A7C15
VERIFY_BATCH_BYTES = 1 << 21


class PrefixHashes:
    """Polynomial hashes, modulo 2**64, of the substrings of a byte buffer."""

    def __init__(self, data: np.ndarray, base: int = HASH_BASE) -> None:
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            data * np.cumprod(np.full(len(data), base, np.uint64)), out=self._sums[1:]
        )
        self._shift_back = np.full(len(data) + 1, pow(base, -1, 1 << 64), np.uint64)
        self._shift_back[0] = 1
        np.cumprod(self._shift_back, out=self._shift_back)

    def at(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the hashes of the given substrings."""
        return (self._sums[starts + lengths] - self._sums[starts]) * self._shift_back[
            starts
        ]

    def sliding(self, length: int) -> np.ndarray:
        """Return the hashes of all substrings of the given length, indexed by start offset."""
        return (self._sums[length:] - self._sums[:-length]) * self._shift_back[:-length]

    def common_extensions(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the LCP length for each pair of start offsets, capped at its limit."""
        lcp = limits.copy()
        mismatched = np.flatnonzero(self.at(left, limits) != self.at(right, limits))
        left = left[mismatched]
        right = right[mismatched]
        limits = limits[mismatched]
        match_lengths = np.zeros_like(limits)
        for bit in reversed(range(int(limits.max(initial=0)).bit_length())):
            candidates = np.minimum(match_lengths + (1 << bit), limits)
            match_lengths = np.where(
                self.at(left, candidates) == self.at(right, candidates),
                candidates,
                match_lengths,
            )
        lcp[mismatched] = match_lengths
        return lcp


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    buckets: np.ndarray,
    base: int = HASH_BASE,
) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort the suffixes at `starts`, truncated to `lengths`, by bucket and then by content.

    Returns the suffix array, as indexes into `starts`, and the LCP array, which holds the length of the prefix each
    entry shares with the previous entry in its bucket.
    """
    width = int(lengths.max(initial=0)) + 1
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    bucket_order = np.argsort(buckets, kind="stable")
    _, positions = expand_counts(find_runs(buckets[bucket_order])[1])
    successors = np.flatnonzero(positions)

    def compare(
        left: np.ndarray, right: np.ndarray, compute_lcp: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        limits = np.minimum(lengths[left], lengths[right])
        lcp = compute_lcp(starts[left], starts[right], limits)
        has_smaller_byte = padded[starts[left] + lcp] < padded[starts[right] + lcp]
        return (
            np.where(lcp == limits, lengths[left] < lengths[right], has_smaller_byte),
            lcp,
        )

    def compute_exact_lcp(
        left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        return np.minimum(
            _find_first_mismatches(sliding_window_view(padded, width), left, right),
            limits,
        )

    while True:
        compute_hashed_lcp = PrefixHashes(data, base).common_extensions
        order = _merge_sort(
            bucket_order,
            positions,
            lambda left, right: compare(left, right, compute_hashed_lcp)[0],
        )
        out_of_order, lcp = compare(
            order[successors], order[successors - 1], compute_exact_lcp
        )
        if not out_of_order.any():
            lcp_array = np.zeros(len(order), np.int64)
            lcp_array[successors] = lcp
            return order, lcp_array
        base = random.Random(base).getrandbits(64) | 1


def _merge_sort(
    order: np.ndarray, positions: np.ndarray, less_than: Callable
) -> np.ndarray:
    """Run a bottom-up merge sort on all buckets at once; `positions` holds each entry's index within its bucket.

    To merge two runs, each entry of the right run binary-searches the left run for its insertion point.
    """
    width = 1
    while (right := np.flatnonzero(positions & width)).size:
        rank_in_run = positions[right] % width
        high = right - rank_in_run
        low = high - width
        while (active := np.flatnonzero(low < high)).size:
            middle = (low[active] + high[active]) // 2
            is_less = less_than(order[right[active]], order[middle])
            high[active[is_less]] = middle[is_less]
            low[active[~is_less]] = middle[~is_less] + 1
        # The running maximum is a no-op unless hashes collided, in which case it keeps the result a permutation.
        targets = np.maximum.accumulate(low) + rank_in_run
        from_left = np.ones(len(order), bool)
        from_left[targets] = False
        merged = np.empty_like(order)
        merged[targets], merged[from_left] = order[right], np.delete(order, right)
        order, width = merged, 2 * width
    return order


def _find_first_mismatches(
    windows: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the first column where each pair of `windows` rows differs, or the last column if they are equal."""
    mismatch_offsets = np.empty(len(left), np.int64)
    batch_size = 1 + VERIFY_BATCH_BYTES // windows.shape[1]
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        is_mismatch = windows[left[batch]] != windows[right[batch]]
        is_mismatch[:, -1] = True
        mismatch_offsets[batch] = is_mismatch.argmax(axis=1)
    return mismatch_offsets
