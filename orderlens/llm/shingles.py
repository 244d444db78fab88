"""Word shingle sets stored as sorted hash arrays, with utilities to bound and compute their overlap."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import xxhash

# The low byte of a key stores its band and a flag that is set when the key covers only boilerplate.
BAND_MASK = 0x7F
BOILERPLATE_FLAG = 0x80

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LARGEST_SET = 2**31


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all ``width``-word shingles.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    produces a single shingle.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    shingles = hashes[: len(words) - width + 1]
    for offset in range(1, width):
        shingles = (shingles ^ (shingles >> 29)) * _ODD_MULTIPLIER + hashes[
            offset : offset + len(shingles)
        ]
    shingles.sort()
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


class SizeBands:
    """Set-size bands for a Jaccard threshold, with blocking keys that similar sets are guaranteed to share.

    Bands grow geometrically by a factor of at least 1 / threshold. A pair is assigned to the band of its
    smaller set, so each set participates in its own band and possibly the one below.
    """

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {threshold}"
            )
        exact_threshold = Fraction(threshold).limit_denominator(10**6)
        self._above, self._below = exact_threshold.as_integer_ratio()
        self.starts = [1]
        while self.starts[-1] <= _LARGEST_SET:
            self.starts.append(
                math.ceil(self.starts[-1] * max(1 / exact_threshold, Fraction(3, 2)))
            )

    def similar(self, overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        """Return whether pairs with these overlaps and summed sizes meet the threshold, using exact arithmetic."""
        return self._below * overlap >= self._above * (total_size - overlap)

    def keys(self, shingles: np.ndarray, is_rare: np.ndarray) -> np.ndarray:
        """Return blocking keys such that any similar set shares at least one of them.

        Each band splits the hash range into buckets, and a key summarizes a set's shingles in one bucket.
        Similar sets differ in at most d shingles and therefore in at most d buckets. If both sort their
        buckets in a common order, their first d + 1 must overlap (prefix filtering). Buckets with more rare
        shingles sort first, which avoids pairing unrelated sets that share boilerplate.
        """
        size = len(shingles)
        if not size:
            return np.empty(0, np.int64)
        hash_sums = np.zeros(size + 1, np.uint64)
        weight_sums = np.zeros(size + 1, np.int64)
        shingles.cumsum(out=hash_sums[1:])
        np.where(is_rare, _LARGEST_SET, 1).cumsum(out=weight_sums[1:])
        min_match_size = -(-size * self._above // self._below)
        keys = []
        for band in range(self._band_of(min_match_size), self._band_of(size) + 1):
            max_size = self.starts[band + 1] - 1
            n_buckets = (self._most_differences(max_size) + 1) * 3 // 2
            bucket_starts = np.arange(n_buckets, dtype=np.uint64) * np.uint64(
                (2**64 - 1) // n_buckets
            )
            offsets = np.append(shingles.searchsorted(bucket_starts), size)
            weights = weight_sums[offsets[1:]] - weight_sums[offsets[:-1]]
            prefix = (-weights).argsort(kind="stable")[
                : self._most_differences(min(size, max_size)) + 1
            ]
            hashes = (
                hash_sums[offsets[prefix + 1]]
                - hash_sums[offsets[prefix]]
                + bucket_starts[prefix] * _ODD_MULTIPLIER
            )
            low_byte = np.where(
                weights[prefix] < _LARGEST_SET, band | BOILERPLATE_FLAG, band
            )
            keys.append(hashes.view(np.int64) & ~0xFF | low_byte)
        return np.concatenate(keys)

    def _band_of(self, size: int) -> int:
        return bisect_right(self.starts, size) - 1

    def _most_differences(self, overlap: int) -> int:
        return overlap * (self._below - self._above) // self._above


class SortedSets:
    """A collection of sorted arrays concatenated into one flat array."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.values = np.concatenate(sets)
        self.sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        self._starts = self.sizes.cumsum() - self.sizes

    def bitmaps(self) -> np.ndarray:
        """Return a bitmap signature for each set, in which every element toggles one hashed bit.

        Shared elements toggle the same bits, so the Hamming distance between two signatures is a lower bound
        on the size of the sets' symmetric difference. Signatures use about two bits per element of the largest set.
        """
        n_words = int(self.sizes.max()) // 32 + 1
        bitmaps = np.zeros(len(self.sizes) * n_words, np.uint64)
        bitmap_offsets = np.repeat(np.arange(len(self.sizes)) * n_words, self.sizes)
        word_indices = bitmap_offsets + ((self.values >> 6) % n_words).astype(np.int64)
        np.bitwise_xor.at(bitmaps, word_indices, np.uint64(1) << (self.values & 63))
        return bitmaps.reshape(-1, n_words)

    def consensus(self) -> np.ndarray:
        """Return the sorted elements that appear in more than half of the sets."""
        values, counts = np.unique(self.values, return_counts=True)
        return values[2 * counts > len(self.sizes)]

    def overlaps(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        """Return the exact intersection size of the set at ``index`` with each set at ``other_indices``."""
        values = self.values[
            self._starts[index] : self._starts[index] + self.sizes[index]
        ]
        if not len(values) or not len(other_indices):
            return np.zeros(len(other_indices), np.int64)
        sizes = self.sizes[other_indices]
        ends = sizes.cumsum()
        other_values = self.values[
            np.repeat(self._starts[other_indices] - (ends - sizes), sizes)
            + np.arange(ends[-1])
        ]
        match_sums = np.append(
            0,
            (
                values.take(values.searchsorted(other_values), mode="clip")
                == other_values
            ).cumsum(),
        )
        return match_sums[ends] - match_sums[ends - sizes]


@dataclass(frozen=True)
class ShingleGeometry:
    """Compares texts, represented as sets of ``width``-word shingles, against a consensus set."""

    width: int
    bands: SizeBands

    def centre(self, points: np.ndarray) -> bytes:
        """Return the serialized set of shingles that appear in more than half of the texts."""
        return (
            SortedSets([shingle_set(text, self.width) for text in points])
            .consensus()
            .tobytes()
        )

    def is_central(self, point: bytes, centre: bytes) -> bool:
        """Return whether a text is guaranteed to be similar to every other text that passes this check.

        Two sets containing a and b of the centre's c shingles overlap in at least a + b - c. The threshold test
        is linear in the overlap and set sizes, so a pair passes if each set would pass against a set with the
        same counts as its own.
        """
        shingles = shingle_set(point, self.width)
        consensus = np.frombuffer(centre, np.uint64)
        overlap = len(np.intersect1d(shingles, consensus, assume_unique=True))
        return self.bands.similar(2 * overlap - len(consensus), 2 * len(shingles))
