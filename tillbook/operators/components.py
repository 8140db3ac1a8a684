"""Connected components of a graph given as a DataFrame of edges.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020). Each iteration merges every node into the node with the lowest hash among
itself and its neighbours, removing a constant fraction of nodes regardless of topology. Long chains
therefore take logarithmically many iterations. The edges of a high-degree node are only aggregated,
never collected into one task.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillbook.sources.scratch import materialize, materialize_counted

# Once the graph has at most this many edges, it is labelled in a single task.
EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for every node with an edge to another node.

    ``edges`` has two columns of the same type. Each component is identified by an arbitrary member
    node. The result is materialized, so the labels are stable across reads.
    """
    graph, edge_count = materialize_counted(_normalize_edges(edges))
    merge_maps = []
    while edge_count > edges_per_task:
        merge_map = materialize(_choose_merge_targets(graph, seed=len(merge_maps)))
        merge_maps.append(merge_map)
        graph, edge_count = materialize_counted(
            _normalize_edges(_contract_graph(graph, merge_map))
        )

    labels = materialize(_label_with_union_find(graph))
    for merge_map in reversed(merge_maps):
        target_labels = merge_map.join(
            labels.withColumnRenamed("node", "target"), "target", "left"
        )
        labels = materialize(
            target_labels.select(
                "node", coalesce("component", "target").alias("component")
            )
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.columns
    ordered = edges.select(
        least(*endpoints).alias("low"), greatest(*endpoints).alias("high")
    )
    return ordered.where(col("low") != col("high")).distinct()


def _choose_merge_targets(graph: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``target`` with the lowest hash among itself and its neighbours."""
    hashed_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("node"))
        for endpoint in graph.columns
    ]
    node = explode(array("low", "high")).alias("node")
    candidates = graph.select(node, least(*hashed_endpoints).alias("to"))
    return candidates.groupBy("node").agg(F.min("to")["node"].alias("target"))


def _contract_graph(graph: DataFrame, merge_map: DataFrame) -> DataFrame:
    with_low_target = graph.join(merge_map.toDF("low", "low_target"), "low")
    return with_low_target.join(merge_map.toDF("high", "high_target"), "high").drop(
        "low", "high"
    )


def _label_with_union_find(graph: DataFrame) -> DataFrame:
    """Label components using union-find. The caller must check that the graph fits in one task."""

    def label_components(edges: pa.Table) -> pa.Table:
        parent = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for low, high in zip(edges["low"].to_pylist(), edges["high"].to_pylist()):
            parent[find_root(high)] = find_root(low)
        node_type = edges["low"].type
        nodes = pa.array(list(parent), node_type)
        roots = pa.array([find_root(node) for node in parent], node_type)
        return pa.table({"node": nodes, "component": roots})

    return graph.groupBy().applyInArrow(
        label_components, graph.toDF("node", "component").schema
    )
