"""Sort suffixes with a merge sort that compares them using polynomial prefix hashes.

Precomputed prefix hashes allow constant-time equality checks between any two substrings. A binary
search finds the longest common prefix (LCP) of two suffixes, and the next byte determines their
order, so a comparison takes logarithmic time. Comparisons are vectorized within each merge level.
Hashes can collide, so the order is verified against the raw bytes and corrected where needed.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Hashes are computed modulo 2 ** 64, so any large odd base works.
HASH_BASE = 0x9E3779B97F4A7C15

_VERIFY_BATCH_BYTES = 1 << 21


class SuffixSorter:
    """Sorts suffixes of ``data`` by their first ``depth`` bytes. No suffix may be shorter."""

    def __init__(self, data: np.ndarray, depth: int, base: int = HASH_BASE) -> None:
        self._data, self._depth = data, depth
        self._powers = np.full(len(data), base, np.uint64).cumprod()
        self._prefix_hashes = np.append(np.uint64(0), (data * self._powers).cumsum())

    def sort(
        self, starts: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort the suffixes by group and bytes, and a duplicate mask.

        The mask flags each sorted suffix that equals the previous one. ``groups`` must be small
        non-negative integers. The sort is stable.
        """
        keys = groups.astype(np.uint64)
        prefix_bytes = (64 - int(groups.max(initial=0)).bit_length()) // 8
        for offset in range(min(prefix_bytes, self._depth)):
            keys = keys << np.uint64(8) | self._data[starts + offset]
        # Bucket the suffixes by group and leading bytes first, then sort within each bucket.
        order = keys.argsort(kind="stable")
        keys = keys[order]
        bounds = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
        self._merge_sort(order, starts, bounds)

        tie_indices = np.flatnonzero(keys[1:] == keys[:-1]) + 1
        signs = self._compare_bytes(
            starts[order[tie_indices - 1]], starts[order[tie_indices]]
        )
        if (signs > 0).any():
            for bucket in np.unique(
                bounds.searchsorted(tie_indices[signs > 0], "right") - 1
            ):
                self._sort_by_bytes(order[bounds[bucket] : bounds[bucket + 1]], starts)
            signs = self._compare_bytes(
                starts[order[tie_indices - 1]], starts[order[tie_indices]]
            )
        is_duplicate = np.zeros(len(order), bool)
        is_duplicate[tie_indices] = signs == 0
        return order, is_duplicate

    def common_extension(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the hash-based LCP length of each pair of suffixes, capped at the sort depth."""
        lengths = np.full(len(first), self._depth)
        mismatches = np.flatnonzero(~self._hashes_agree(first, second, self._depth))
        first = first[mismatches]
        second = second[mismatches]
        lcp = np.zeros(len(mismatches), np.int64)
        for bit in reversed(range((self._depth - 1).bit_length())):
            candidate = np.minimum(lcp + (1 << bit), self._depth - 1)
            lcp = np.where(self._hashes_agree(first, second, candidate), candidate, lcp)
        lengths[mismatches] = lcp
        return lengths

    def _hashes_agree(
        self, first: np.ndarray, second: np.ndarray, length: np.ndarray | int
    ) -> np.ndarray:
        # Each hash is scaled by the power at its start offset, so cross-multiply to compare them.
        prefix_hashes = self._prefix_hashes
        powers = self._powers
        first_hash = prefix_hashes[first + length] - prefix_hashes[first]
        second_hash = prefix_hashes[second + length] - prefix_hashes[second]
        return first_hash * powers[second] == second_hash * powers[first]

    def _is_after(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        diff_offset = np.minimum(self.common_extension(first, second), self._depth - 1)
        return self._data[first + diff_offset] > self._data[second + diff_offset]

    def _merge_sort(
        self, order: np.ndarray, starts: np.ndarray, bounds: np.ndarray
    ) -> None:
        """Run an in-place, bottom-up merge sort on each bucket of ``order`` given by ``bounds``."""
        bucket_starts = bounds[:-1]
        sizes = np.diff(bounds)
        width = 1
        while (unsorted := sizes > width).any():
            bucket_starts = bucket_starts[unsorted]
            sizes = sizes[unsorted]
            merge_counts = (sizes + width - 1) // (2 * width)
            left = np.repeat(bucket_starts, merge_counts) + 2 * width * concat_aranges(
                merge_counts
            )
            end = np.minimum(
                left + 2 * width, np.repeat(bucket_starts + sizes, merge_counts)
            )
            inverted = self._is_after(
                starts[order[left + width - 1]], starts[order[left + width]]
            )
            self._merge(order, starts, left[inverted], end[inverted], width)
            width *= 2

    def _merge(
        self,
        order: np.ndarray,
        starts: np.ndarray,
        left: np.ndarray,
        end: np.ndarray,
        width: int,
    ) -> None:
        """Merge each sorted run starting at ``left`` with the next run, which stops at ``end``."""
        sizes = end - left
        left_starts = np.repeat(left, sizes - width)
        right_offsets = concat_aranges(sizes - width)
        right = order[left_starts + width + right_offsets]
        # Binary search for each right-run suffix's rank: the number of left-run suffixes <= it.
        ranks = np.zeros(len(right), np.int64)
        step = width
        while step:
            step //= 2
            probe = order[left_starts + ranks + max(step, 1) - 1]
            ranks += max(step, 1) * ~self._is_after(starts[probe], starts[right])

        # Hash collisions can make ranks decrease; the running maximum keeps positions unique.
        base_offsets = np.maximum.accumulate(
            np.repeat(sizes.cumsum() - sizes, sizes - width) + ranks
        )
        from_right = np.zeros(sizes.sum(), bool)
        from_right[base_offsets + right_offsets] = True
        positions = np.repeat(left, sizes) + concat_aranges(sizes)
        order[positions[~from_right]] = order[
            (left[:, None] + np.arange(width)).ravel()
        ]
        order[positions[from_right]] = right

    def _compare_bytes(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Compare each pair of suffixes bytewise, returning a negative, zero or positive value."""
        signs = np.empty(len(first), np.int16)
        batch_size = max(_VERIFY_BATCH_BYTES // self._depth, 1)
        for offset in range(0, len(first), batch_size):
            windows = sliding_window_view(self._data, self._depth)
            left = first[offset : offset + batch_size]
            right = second[offset : offset + batch_size]
            diff_offset = (windows[left] != windows[right]).argmax(axis=1)
            left_byte = self._data[left + diff_offset]
            right_byte = self._data[right + diff_offset]
            signs[offset : offset + batch_size] = (
                left_byte.astype(np.int16) - right_byte
            )
        return signs

    def _sort_by_bytes(self, bucket: np.ndarray, starts: np.ndarray) -> None:
        def sort_key(suffix: int) -> tuple[bytes, int]:
            return (
                self._data[starts[suffix] : starts[suffix] + self._depth].tobytes(),
                suffix,
            )

        bucket[:] = sorted(bucket, key=sort_key)


def concat_aranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``np.arange(n)`` for each ``n`` in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(lengths.cumsum() - lengths, lengths)
