"""Tests that near-duplicate clusters match the connected components of an all-pairs comparison."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
    generate_words,
)
from tests.support import create_df, in_order, collect_sorted_rows
from tillbook.llm import star_links
from tillbook.llm.minhash import OnePermutationHasher, bands_needed, hash_shingles
from tillbook.llm.near_duplicates import drop_near_duplicates, find_near_duplicates


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return {tuple(tokens[start : start + width]) for start in starts}


def find_similarity_components(sets, threshold_pct):
    """Return each set's connected component in the Jaccard similarity graph, as a set of indices."""
    components = [{index} for index in range(len(sets))]
    for (i, left), (j, right) in itertools.combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            merged = components[i] | components[j]
            for index in merged:
                components[index] = merged
    return components


def brute_force_near_duplicates(rows, width, threshold_pct):
    sets = [shingles(text, width) for _, text in rows]
    for (doc_id, _), doc_shingles, component in zip(
        rows, sets, find_similarity_components(sets, threshold_pct)
    ):
        min_id = min(
            (rows[i][0] for i in component if rows[i][0] is not None), default=None
        )
        yield doc_id, len(doc_shingles), min_id, doc_id == min_id, len(component)


def make_adversarial_corpus():
    rng = random.Random(8)

    def mutate_tokens(tokens, num_edits):
        mutated = list(tokens)
        for index in rng.sample(range(len(tokens)), num_edits):
            mutated[index] = f"edit{rng.random()}"
        return mutated

    base_tokens = generate_words(rng, 100)
    shared_prefix = generate_words(rng, 80)
    texts = [mutate_tokens(base_tokens, rng.randint(1, 4)) for _ in range(80)]
    texts += [
        shared_prefix + generate_words(rng, rng.randint(5, 40)) for _ in range(80)
    ]
    texts += list(
        itertools.accumulate([2] * 25, mutate_tokens, initial=generate_words(rng, 100))
    )
    texts += [generate_words(rng, 30)] * 100
    # With four-word shingles, one pair is exactly at the similarity threshold and one is just below.
    at_threshold, below_threshold = (
        [f"{prefix}{n}" for n in range(103)] for prefix in "ab"
    )
    texts += [at_threshold, at_threshold[:83], below_threshold, below_threshold[:82]]
    rng.shuffle(texts)
    return [(doc_id, " ".join(tokens)) for doc_id, tokens in enumerate(texts)]


def test_clusters_match_brute_force(spark):
    rows = make_adversarial_corpus() + make_edge_case_rows()
    result_df = find_near_duplicates(
        create_documents_df(spark, rows, clashing=True), shingle_words=4
    )
    assert collect_sorted_rows(result_df) == in_order(
        brute_force_near_duplicates(rows, 4, 80)
    )


def test_finds_edges_missing_from_star_candidates(spark, monkeypatch):
    monkeypatch.setattr(star_links, "_CENTRES_PER_PASS", (1, 8))
    rng = random.Random(5)
    sets = [{-1}, *(set(rng.sample(range(19), rng.randint(8, 13))) for _ in range(70))]
    nodes = range(len(sets))
    memberships_df = create_df(
        spark, [(n, 0, 0) for n in nodes], "node long, bucket long, centre long"
    )
    shingles_df = create_df(
        spark, list(enumerate(map(list, sets))), "node long, shingles array<long>"
    )

    labels = dict(
        star_links.cluster_similar_nodes(
            memberships_df, shingles_df, Fraction(13, 20)
        ).collect()
    )
    components = [
        {m for m in nodes if labels.get(m, m) == labels.get(n, n)} for n in nodes
    ]
    assert components == find_similarity_components(sets, 65)
    assert 10 < len(labels) < 70


@pytest.mark.parametrize("size", [9, 90, 900])
def test_signature_agreement_estimates_jaccard_similarity(size):
    hasher = OnePermutationHasher(40, 6)
    agreement = []
    collisions = []
    for trial in range(100):
        tokens = [f"{trial}-{index}" for index in range(size * 10 // 9)]
        left, right = (
            hash_shingles(" ".join(t).encode(), 1)
            for t in (tokens[:size], tokens[-size:])
        )
        agreement.append(np.mean(hasher.signature(left) == hasher.signature(right)))
        collisions.append(np.mean(hasher.buckets(left) == hasher.buckets(right)))
    assert np.mean(agreement) == pytest.approx(0.8, abs=0.015)
    assert (
        np.mean(collisions) == pytest.approx(0.8**6, abs=0.03) and min(collisions) > 0
    )


def test_band_count_is_minimal_for_false_negative_rate():
    bands = bands_needed(0.8, 6, 1e-6)
    assert (1 - 0.8**6) ** bands <= 1e-6 < (1 - 0.8**6) ** (bands - 1)
    assert bands_needed(1.0, 6, 1e-6) == 1


def test_keeps_exactly_one_row_per_cluster(spark):
    text = generate_prose("copied")
    duplicates = [(3, text.encode().upper().decode()), (2, text + " end"), (None, text)]
    docs = create_documents_df(spark, duplicates + make_edge_case_rows(), clashing=True)
    deduped_df = drop_near_duplicates(docs)
    expected = {duplicates[1], *make_edge_case_rows()} - {(9005, "ONE ")}
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == in_order(
        expected
    )
    assert deduped_df.columns == docs.columns
    assert_extra_columns_preserved(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []
