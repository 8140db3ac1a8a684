"""Test substring deduplication against a brute-force reference that tracks every window."""

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from tests.llm import plain
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
)
from tillbook.llm import stretches
from tillbook.llm.repeats import remove_repeats
from tillbook.llm.suffix_sort import HASH_BASE, SuffixSorter


def assert_matches_reference(result_df, window):
    rows = result_df.orderBy("doc_id", xxhash64("text")).collect()
    distinct_docs = dict.fromkeys((row.doc_id, row.text) for row in rows)
    reference_results = plain.brute_force_remove_repeats(
        [text for _, text in distinct_docs], window
    )
    expected = dict(zip(distinct_docs, reference_results))
    for row in rows:
        removed_spans, kept_bytes = expected[row.doc_id, row.text]
        assert (row.removed, row.kept_bytes) == (removed_spans, kept_bytes)
        assert row.kept_text == kept_bytes.decode(errors="replace")
    return rows


@pytest.mark.parametrize(
    "base", [HASH_BASE, 1], ids=["sound hashes", "colliding hashes"]
)
@pytest.mark.parametrize("depth", [1, 9, 16, 37])
def test_sorts_suffixes_in_byte_order(depth, base):
    rng = random.Random(depth)
    data = b"".join(
        rng.choices([b"aaaaaaaaaaa", b"aaaaaaaab", b"ba", b"\xff\0"], k=300)
    )
    starts = range(len(data) - depth + 1)
    groups = [rng.randrange(2) for _ in starts]
    sorter = SuffixSorter(np.frombuffer(data, np.uint8), depth, base)
    order, is_repeat = sorter.sort(np.array(starts), np.array(groups))

    keys = [(groups[start], data[start : start + depth]) for start in starts]
    assert list(order) == sorted(starts, key=keys.__getitem__)
    assert list(is_repeat) == [
        False,
        *(keys[a] == keys[b] for a, b in itertools.pairwise(order)),
    ]


def test_skips_fallback_sort_without_hash_collisions(monkeypatch):
    monkeypatch.delattr(SuffixSorter, "_sort_by_bytes")
    data = bytes(random.Random(1).choices(b"aaaaaaab", k=3000))
    sorter = SuffixSorter(np.frombuffer(data, np.uint8), 50)
    starts = np.arange(2951)
    order, _ = sorter.sort(starts, np.zeros_like(starts))
    suffixes = [data[start : start + 50] for start in order]
    common_prefix_lengths = [
        len(os.path.commonprefix(pair)) for pair in itertools.pairwise(suffixes)
    ]
    assert suffixes == sorted(suffixes)
    assert list(sorter.common_extension(order[:-1], order[1:])) == common_prefix_lengths


@pytest.mark.parametrize("window, anchor_bytes", [(1, 1), (12, 3), (30, 9), (30, 30)])
def test_equal_windows_share_an_anchor(window, anchor_bytes, monkeypatch):
    monkeypatch.setattr(stretches, "_WINDOWS_AT_ONCE", 53)
    rng = random.Random(window)
    fragments = [rng.randbytes(size) for size in (1, 2, 7, 40)] + [b"ab" * 20]
    texts = [
        b"".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(200)
    ] + [b"z" * 500]

    anchor_by_window, covered_positions = {}, []
    stretch_columns = stretches.split_into_stretches(texts, window, anchor_bytes)
    for doc_index, anchor, offset, count, may_repeat in zip(*stretch_columns):
        windows = [
            texts[doc_index][start : start + window]
            for start in range(offset, offset + count)
        ]
        assert all(
            anchor_by_window.setdefault(content, anchor) == anchor
            for content in windows
        )
        assert count <= stretches.MAX_WINDOWS and (
            may_repeat or len(set(windows)) == count
        )
        covered_positions += [
            (doc_index, start) for start in range(offset, offset + count)
        ]
    window_starts = [range(len(text) - window + 1) for text in texts]
    assert covered_positions == [
        (doc_index, start)
        for doc_index, starts in enumerate(window_starts)
        for start in starts
    ]


def test_handles_duplicates_and_edge_cases_with_skewed_anchor(spark):
    passage = generate_prose("passage", 60)
    unique_text = "".join(random.Random(0).choices("abcdefgh", k=199))
    texts = [
        f"{generate_prose(n, 30)} {passage} {generate_prose(-n - 1000, 20)}"
        for n in range(60)
    ]
    texts += [generate_prose("copy")] * 40
    texts += [generate_prose("line", 20) * 6, "ab" * 51, "é" * 70 + "è", "é" * 70 + "ê"]
    texts += [
        unique_text,
        f"<{unique_text[:100]}>",
        f"<{unique_text[100:]}>",
        unique_text[:60],
        unique_text[60:120],
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result_df = remove_repeats(
        create_documents_df(spark, rows[::-1], clashing=True), stretches_per_sort=16
    )
    assert len(assert_matches_reference(result_df, 100)) == len(rows)
    assert_extra_columns_preserved(result_df, replaced=["removed"])


def test_short_windows_over_binary_alphabet(spark):
    rng = random.Random(6)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(200)))) for n in range(60)]
    assert_matches_reference(
        remove_repeats(create_documents_df(spark, rows), min_bytes=15), 15
    )


def test_empty_input(spark):
    assert remove_repeats(create_documents_df(spark, [])).collect() == []
