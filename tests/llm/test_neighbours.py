"""Tests that approximate nearest neighbour search achieves high recall against brute force."""

import math

import numpy as np
import pytest

from tests.llm import plain
from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, collect_sorted_rows
from tillbook.llm.collision_index import CollisionIndex, SearchSettings
from tillbook.llm.neighbours import measure_recall, find_nearest_neighbours

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def generate_unit_vectors(kind, count=3000):
    rng = np.random.default_rng(7)
    points = rng.standard_normal((count, {"flat": 2, "wide": 300}.get(kind, 48)))
    if kind == "clustered":
        points = 0.2 * points + points[rng.integers(0, 20, count)]
    if kind == "uneven norms":
        return points * rng.lognormal(0, 1, (count, 1))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.mark.parametrize(
    "kind", ["uniform", "clustered", "uneven norms", "flat", "wide"]
)
def test_single_index_meets_recall_target(kind):
    points = generate_unit_vectors(kind)
    index = CollisionIndex(np.arange(len(points)), points, SearchSettings())
    expected = [plain.brute_force_top_k(points, query, 10) for query in range(40)]
    for radius in (0.01, index.first_radius(points, 10)):
        actual = [
            index.search(points[query], 10, radius, query)[0] for query in range(40)
        ]
        hits = sum(len(top_k.keys() & set(ids)) for top_k, ids in zip(expected, actual))
        assert hits >= 0.95 * 400


def test_collision_threshold_prunes_most_vectors(monkeypatch):
    points = generate_unit_vectors("uniform")
    settings = SearchSettings()
    candidate_ratios = []
    count_collisions = CollisionIndex._collisions

    def spy_on_collisions(index, centres, radius):
        counts = count_collisions(index, centres, radius)
        candidate_ratios.append(np.mean(counts >= settings.threshold))
        return counts

    monkeypatch.setattr(CollisionIndex, "_collisions", spy_on_collisions)
    index = CollisionIndex(np.arange(len(points)), points, settings)
    for query in range(20):
        index.search(points[query], 10, index.first_radius(points, 10), query)
    assert 0 < np.mean(candidate_ratios) < 0.2


def test_merges_top_k_across_blocks_with_duplicate_vectors(spark):
    points = generate_unit_vectors("uniform", 900)
    points[::3] = points[0]
    vectors_df = create_df(spark, list(enumerate(points.tolist())), VECTOR_SCHEMA)
    queries_df = vectors_df.where("vec_id % 4 = 0")
    actual = collect_sorted_rows(
        find_nearest_neighbours(vectors_df, queries_df, 5, block_values=30_000)
    )

    hits = 0
    for query in range(0, 900, 4):
        neighbours = [row[1:] for row in actual if row[0] == query]
        exact_scores = plain.brute_force_top_k(points, query, 899)
        assert [rank for rank, _, _ in neighbours] == [1, 2, 3, 4, 5]
        assert all(score == exact_scores[vec_id] for _, vec_id, score in neighbours)
        assert neighbours == sorted(neighbours, key=lambda row: (-row[2], row[1]))
        hits += len(
            set(list(exact_scores)[:5]) & {vec_id for _, vec_id, _ in neighbours}
        )
    assert hits >= 0.95 * len(actual)


def test_recall_is_measured_against_brute_force(spark):
    points = generate_unit_vectors("uniform", 600)
    low_recall_settings = SearchSettings(4, half_width=0.2, recall=0.01)
    vectors_df = create_df(spark, list(enumerate(points.tolist())), VECTOR_SCHEMA)
    queries_df = vectors_df.where("vec_id < 20")
    neighbours = find_nearest_neighbours(
        vectors_df, queries_df, 5, settings=low_recall_settings
    ).collect()
    hits = sum(
        row.vec_id in plain.brute_force_top_k(points, row.query_id, 5)
        for row in neighbours
    )
    assert measure_recall(
        vectors_df, queries_df, 5, low_recall_settings
    ) == pytest.approx(hits / 100)


def test_ignores_invalid_vectors_and_null_ids(spark):
    valid_rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [2, 1]),
        (3, [2, -1]),
        (4, [-1e150, 0]),
        (5, [1, 1, 1]),
    ]
    invalid_embeddings = [None, [], [0, -0.0], [1, None], [1, math.nan], [-math.inf, 1]]
    rows = [*valid_rows, *enumerate(invalid_embeddings, 10), (None, [9, 9])]
    vectors_df = with_conflicting_columns(create_df(spark, rows, VECTOR_SCHEMA))
    queries_df = vectors_df.where("vec_id IS NULL OR vec_id NOT IN (2, 3, 4)")
    expected = [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1e150)]
    assert (
        collect_sorted_rows(find_nearest_neighbours(vectors_df, queries_df, 20))
        == expected
    )
    self_match_df = find_nearest_neighbours(
        vectors_df, queries_df.where("vec_id = 5"), 20, exclude_own_id=False
    )
    assert collect_sorted_rows(self_match_df) == [(5, 1, 5, 3.0)]


def test_empty_input_returns_no_rows(spark):
    empty_df = create_df(spark, [], VECTOR_SCHEMA)
    assert find_nearest_neighbours(empty_df, empty_df, 3).collect() == []
