"""Tests that connected components match a reference implementation, with and without graph contraction."""

import random

import pytest

from tests.support import create_df
from tillbook.operators.components import connected_components


def find_reference_components(edges):
    components = []
    for edge in ({src, dst} for src, dst in edges if src != dst):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    return sorted(map(sorted, components))


@pytest.mark.parametrize("edges_per_task", [20, 10_000])
def test_chain_star_and_random_graphs_match_reference(spark, edges_per_task):
    rng = random.Random(2)
    chain_edges = [(f"c{i}", f"c{i + 1}") for i in range(500)]
    star_edges = [("hub", f"h{i}") for i in range(300)]
    random_edges = [
        (f"s{rng.randrange(400)}", f"s{rng.randrange(400)}") for _ in range(200)
    ]
    edges = (
        chain_edges
        + star_edges
        + random_edges
        + chain_edges[:9]
        + [("alone", "alone"), ("", "s1")]
    )

    nodes_by_component = {}
    labels_df = connected_components(
        create_df(spark, edges, "a string, b string"), edges_per_task
    )
    for node, component in labels_df.collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(
        map(sorted, nodes_by_component.values())
    ) == find_reference_components(edges)
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_no_edges(spark):
    assert (
        connected_components(create_df(spark, [], "a bigint, b bigint")).collect() == []
    )
