"""Shingle sets, and three lossless filters that prune nearly all candidate pairs from a similarity join.

All three use the same bound: if two sets have a Jaccard similarity of at least t, their symmetric difference is at
most (1 - t) / t times the size of either set.

- *Size bands.* Similar sets have similar sizes, so a set is assigned to the band for its size and probes higher bands
  only if they could contain a match.
- *Partition keys.* Each band splits the hash space into more partitions than the maximum symmetric difference, so
  similar sets are identical in several partitions. Each set emits keys for just enough of its largest partitions to
  include some of the identical ones.
- *Bitmaps.* Each shingle toggles one bit. Every bit that differs between two bitmaps implies a shingle in only one set
  (Sandes, Teodoro and Melo, "Bitmap filter: Speeding up exact set similarity joins with bitwise operations", 2020).
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import xxhash

from tickerloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

# The low bits of a partition key encode its band, which is the bit length of a set's size.
BAND_MASK = 31
HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
HALF_HASH_BITS = np.uint64(32)


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all n-grams of `shingle_words` words.

    The text is lowercased (ASCII only) and split on ASCII whitespace. A text with fewer words is a single shingle.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    width = min(shingle_words, len(words))
    shingles = np.zeros(len(words) - width + 1, np.uint64)
    for offset in range(width):
        shingles += hashes[offset : offset + len(shingles)]
        shingles *= HASH_MULTIPLIER
    shingles ^= shingles >> HALF_HASH_BITS
    shingles.sort()
    return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]


class JaccardThreshold:
    """A minimum Jaccard similarity, stored as an exact fraction, and the candidate filters derived from it."""

    def __init__(self, threshold: float) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        self._shared, self._of = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )

    def is_reached(
        self, overlap: np.ndarray | int, size: int, other_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether sets of these sizes with `overlap` shingles in common meet the threshold."""
        return self._of * overlap >= self._shared * (size + other_size - overlap)

    def most_differences(self, size: int) -> int:
        """Return the maximum size of the symmetric difference between a set of this size and a similar set."""
        return size * (self._of - self._shared) // self._shared

    def spare_keys(self, band: int) -> int:
        """Return how many of its most frequent keys a set may skip in a band. Similar sets share more than this."""
        return 2 + self.most_differences(1 << band) // 8

    def part_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return the partition keys of a non-empty set for its own band and the bands it probes."""
        size = len(shingles)
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
        keys = []
        for band in range(
            size.bit_length(), (size * self._of // self._shared).bit_length() + 1
        ):
            num_spare = self.spare_keys(band)
            parts = np.arange(
                5 * self.most_differences(1 << band) // 4 + num_spare + 2,
                dtype=np.uint64,
            )
            bounds = np.searchsorted(
                (shingles >> HALF_HASH_BITS) * parts[-1] >> HALF_HASH_BITS, parts
            )
            band_keys = (
                np.diff(prefix_sums[bounds]) + parts[1:] * HASH_MULTIPLIER
            ) & ~np.uint64(BAND_MASK) | np.uint64(band)
            largest_first = np.argsort(-np.diff(bounds), kind="stable")
            keys.append(
                band_keys[largest_first[: self.most_differences(size) + num_spare + 1]]
            )
        return np.concatenate(keys)

    def bitmap(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return the set's bitmap as 64-bit words, with at least eight bits per difference allowed in the band."""
        num_bits = max(64, 8 << self.most_differences(1 << band).bit_length())
        toggle_counts = np.bincount(
            (shingles & np.uint64(num_bits - 1)).view(np.int64), minlength=num_bits
        )
        return np.packbits((toggle_counts & 1).astype(bool)).view(np.uint64)


def intersection_size(shingles: np.ndarray, others: np.ndarray) -> int:
    """Return the exact number of shingles shared by two non-empty sets, given as sorted arrays."""
    return np.count_nonzero(
        others.take(np.searchsorted(others, shingles), mode="clip") == shingles
    )


def intersection_upper_bounds(
    bitmap: np.ndarray, size: int, other_bitmaps: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Return an upper bound on a set's intersection size with each of the other sets, based on their bitmaps."""
    return (
        size
        + other_sizes
        - np.bitwise_count(other_bitmaps ^ bitmap).sum(axis=1, dtype=np.int64)
    ) // 2
