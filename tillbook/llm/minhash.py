"""Shingling and MinHash LSH banding using one-permutation hashing.

Each shingle is hashed once. The hash range is split into bins, and the signature holds the minimum
hash in each (Li, Owen and Zhang, NIPS 2012). An empty bin copies the first non-empty bin in its own
random probe sequence (Shrivastava, "Optimal densification for fast and accurate minwise hashing",
ICML 2017), so the probability that two signatures match in a bin is their sets' Jaccard similarity.
"""

from __future__ import annotations

import math

import numpy as np

from tillbook.llm.hashing import combine, hash_integers, hash_words

# Number of bins probed per iteration. Nearly all empty bins are filled in the first iteration.
_STRIDE = 16


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return sorted, distinct 64-bit shingle hashes. Text shorter than a shingle counts as one."""
    word_hashes = hash_words(text)
    width = min(shingle_words, len(word_hashes))
    num_shingles = len(word_hashes) - width + 1
    shingles = word_hashes[:num_shingles]
    for offset in range(1, width):
        shingles = combine(shingles, word_hashes[offset : offset + num_shingles])
    shingles = np.sort(shingles)
    return np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))


def bands_needed(similarity: float, rows_per_band: int, miss_rate: float) -> int:
    """Return the band count that limits the false negative rate at ``similarity`` to ``miss_rate``."""
    collision_prob = similarity**rows_per_band
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
    )


class OnePermutationHasher:
    """Compute MinHash signatures with ``num_bands * rows_per_band`` bins."""

    def __init__(self, num_bands: int, rows_per_band: int) -> None:
        num_bins = num_bands * rows_per_band
        self._band_seeds = hash_integers(np.arange(1, num_bands + 1))
        self._bin_starts = np.array(
            [(index << 64) // num_bins for index in range(num_bins)], np.uint64
        )
        bin_hashes = hash_integers(np.arange(1, num_bins + 1))
        pair_hashes = combine(
            np.repeat(bin_hashes, num_bins), np.tile(bin_hashes, num_bins)
        )
        self._routes = pair_hashes.reshape(num_bins, num_bins).argsort(axis=1)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the densified signature of a sorted, non-empty shingle set."""
        min_indices = shingles.searchsorted(self._bin_starts)
        is_filled = min_indices < np.append(min_indices[1:], len(shingles))
        empty_bins, offset = np.flatnonzero(~is_filled), 0
        while len(empty_bins):
            probes = self._routes[empty_bins, offset : offset + _STRIDE]
            source_bins = probes[
                np.arange(len(empty_bins)), is_filled[probes].argmax(axis=1)
            ]
            found = is_filled[source_bins]
            min_indices[empty_bins[found]] = min_indices[source_bins[found]]
            empty_bins = empty_bins[~found]
            offset = offset + _STRIDE
        return shingles[min_indices]

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket per band for a sorted shingle set, or no buckets if it is empty."""
        if not len(shingles):
            return shingles
        buckets = self._band_seeds
        for row in self.signature(shingles).reshape(-1, len(buckets)):
            buckets = combine(buckets, row)
        return buckets
