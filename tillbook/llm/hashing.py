"""64-bit word and n-gram hashes that are deterministic across processes."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from xxhash import xxh3_64_intdigest

# The multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def hash_words(text: bytes) -> np.ndarray:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each word."""
    words = text.lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    mixed = first * _GOLDEN
    mixed += second
    mixed ^= mixed >> np.uint64(30)
    mixed *= _FIRST
    mixed ^= mixed >> np.uint64(27)
    return mixed


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Hash each integer. Distinct inputs never collide."""
    mixed = values.astype(np.uint64) * _SECOND
    mixed ^= mixed >> np.uint64(31)
    return mixed


def reduce_sliding_windows(
    values: np.ndarray,
    window_size: int,
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
    covered: int = 1,
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` positions with ``merge``.

    Each input value already spans ``covered`` positions. The span doubles on every pass, and the
    last pass merges two halves that may overlap.
    """
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = merge(values[:-step], values[step:])
        covered += step
    return values
