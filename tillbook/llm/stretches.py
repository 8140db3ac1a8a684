"""Split texts into stretches so that equal windows always fall in stretches with the same anchor.

A *window* is any fixed-length byte substring. Its *anchor*, or minimizer, is the minimum hash of
the shorter k-grams inside it (Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003), so it
depends only on the window's bytes. Adjacent windows usually share an anchor, and a *stretch* is a
span of consecutive windows that do. Partitioning stretches by anchor splits a corpus's suffix array
into independent buckets at a fraction of the cost of shuffling every suffix.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillbook.llm.hashing import combine, hash_integers, reduce_sliding_windows
from tillbook.llm.suffix_sort import concat_aranges

# Maximum windows per stretch. Periodic text would otherwise produce unbounded stretches.
MAX_WINDOWS = 128

# Long texts are hashed in chunks that fit in the CPU cache.
_WINDOWS_AT_ONCE = 1 << 15


class Stretches(NamedTuple):
    """Parallel arrays of each stretch's text index, anchor, start offset and window count.

    ``echoes`` is false where the stretch is guaranteed not to contain two equal windows.
    """

    owners: np.ndarray
    anchors: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    echoes: np.ndarray


def split_into_stretches(
    texts: list[bytes], window_size: int, anchor_length: int
) -> Stretches:
    """Split texts into stretches. Every window of a text belongs to exactly one stretch."""
    sizes = np.array([len(text) for text in texts], np.int64)
    text_starts = sizes.cumsum() - sizes
    window_ends = text_starts + np.maximum(sizes - window_size + 1, 0)
    data = b"".join(texts)

    # Hash the concatenated texts, then drop the stretches whose windows cross a text boundary.
    num_windows = max(len(data) - window_size + 1, 0)
    is_start = np.zeros(len(data) + 1, bool)
    ends_with_anchor = np.zeros(num_windows, bool)
    is_start[text_starts] = is_start[window_ends] = True
    anchors = [np.empty(0, np.uint64)]
    prev_anchor = None
    for chunk_start in range(0, num_windows, _WINDOWS_AT_ONCE):
        chunk_end = min(chunk_start + _WINDOWS_AT_ONCE, num_windows)
        hashes = _compute_window_hashes(
            data[chunk_start : chunk_end + window_size - 1], anchor_length
        )
        min_hashes = reduce_sliding_windows(
            hashes, window_size - anchor_length + 1, np.minimum
        )
        is_start[chunk_start:chunk_end] |= np.append(
            min_hashes[0] != prev_anchor, min_hashes[1:] != min_hashes[:-1]
        )
        ends_with_anchor[chunk_start:chunk_end] = (
            hashes[-len(min_hashes) :] == min_hashes
        )
        anchors.append(min_hashes[is_start[chunk_start:chunk_end]])
        prev_anchor = min_hashes[-1]
    starts = np.flatnonzero(is_start[:num_windows])
    text_indices = text_starts.searchsorted(starts, "right") - 1
    window_counts = np.diff(starts, append=num_windows) * (
        starts < window_ends[text_indices]
    )

    # If a stretch contains two equal windows, its anchor occurs at two offsets, so the anchor must
    # enter the sliding window again at some point after the stretch's first window.
    may_have_duplicates = np.zeros(len(starts), bool)
    may_have_duplicates[
        starts.searchsorted(np.flatnonzero(ends_with_anchor & ~is_start[:num_windows]))
        - 1
    ] = True

    num_splits = -(-window_counts // MAX_WINDOWS)
    parents = np.repeat(np.arange(len(num_splits)), num_splits)
    split_offsets = concat_aranges(num_splits) * MAX_WINDOWS
    return Stretches(
        text_indices[parents],
        np.concatenate(anchors)[parents].view(np.int64),
        (starts - text_starts[text_indices])[parents] + split_offsets,
        np.minimum(window_counts[parents] - split_offsets, MAX_WINDOWS),
        may_have_duplicates[parents],
    )


def _compute_window_hashes(data: bytes, length: int) -> np.ndarray:
    """Return the hash of the ``length`` bytes starting at each offset."""
    word_size = 8 if length >= 8 else 1
    words = np.ndarray(len(data) - word_size + 1, f"<u{word_size}", data, strides=(1,))
    return reduce_sliding_windows(
        hash_integers(words), length, combine, covered=word_size
    )
