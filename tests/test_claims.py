"""Tests that parallel claim resolution matches processing the requests sequentially."""

import random

import pytest

from tests.support import create_df
from tillbook.operators.claims import NEEDS, TAKES, failed_requests


def assert_claims_match_reference(spark, requests, claims_per_task):
    """Compare with a sequential reference. ``requests`` holds (takes, needs) key lists in arrival order."""
    taken_keys, expected, claims = set(), [], []
    for request_id, (takes, needs) in enumerate(requests):
        if taken_keys.isdisjoint(takes) and taken_keys.issuperset(needs):
            taken_keys.update(takes)
        else:
            expected.append(request_id)
        claims += [(request_id, 0, key, TAKES) for key in takes]
        claims += [(request_id, 0, key, NEEDS) for key in needs]
    claims_df = create_df(
        spark, claims, "request bigint, key_space int, key bigint, role string"
    )
    failed_rows = failed_requests(claims_df, claims_per_task).collect()
    assert sorted(row.request for row in failed_rows) == expected


def make_conflict_chain(start, length):
    """Build requests that each share a key with the previous one, so every other request succeeds."""
    return [([key, key + 1], []) for key in range(start, start + length)]


@pytest.mark.parametrize("claims_per_task", [10, 10_000])
def test_random_conflicts_and_dependencies(spark, claims_per_task):
    rng = random.Random(3)
    requests = []
    for _ in range(400):
        keys = rng.sample(range(300), rng.randint(1, 3))
        num_dependencies = rng.choice([0, 0, 1])
        requests.append((keys[num_dependencies:], keys[:num_dependencies]))
    assert_claims_match_reference(spark, requests, claims_per_task)


def test_long_chain_does_not_need_one_iteration_per_request(spark):
    assert_claims_match_reference(
        spark, make_conflict_chain(0, 5000), claims_per_task=10_000
    )


def test_multiple_chains_with_one_exceeding_task_limit(spark):
    short_chains = [
        request
        for start in range(0, 1000, 100)
        for request in make_conflict_chain(start, 40)
    ]
    dependency_chain = [
        ([key], [key - 1] if key > 5000 else []) for key in range(5000, 5040)
    ]
    assert_claims_match_reference(
        spark,
        short_chains + make_conflict_chain(2000, 90) + dependency_chain,
        claims_per_task=100,
    )


def test_chain_is_resolved_in_growing_batches(spark, monkeypatch):
    batch_sizes = []

    def failed_requests_spy(claims, claims_per_task):
        batch_sizes.append(claims.count())
        return failed_requests(claims, claims_per_task)

    monkeypatch.setattr(
        "tillbook.operators.claims.failed_requests", failed_requests_spy
    )
    assert_claims_match_reference(
        spark, make_conflict_chain(0, 158), claims_per_task=100
    )
    assert batch_sizes[0] <= 100 < batch_sizes[1]


def test_failed_request_does_not_reserve_keys(spark):
    assert_claims_match_reference(
        spark, [([1], []), ([1, 2], []), ([], [2]), ([2], []), ([], [2]), ([], [1])], 0
    )
