"""Cluster similar sets that share a bucket, without an all-pairs comparison.

Each bucket generates a star of candidate edges, from every member to the bucket's minimum node.
Edges are verified against the full sets. If all members of a bucket end up in one component, no
other pair in it could change the result. Otherwise two members may be similar to each other but not
to the centre, so the nodes of such buckets go through an exact search, which also uses star edges.

That search uses prefix filtering (Xiao et al., "Efficient similarity joins for near duplicate
detection", WWW 2008). With shingles ordered by ascending frequency, two similar sets must share a
shingle in their prefixes. Boilerplate shared by thousands of documents sorts last in all of them
and generates no candidate edges.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    min_by,
    row_number,
    struct,
)

from tillbook.operators.components import connected_components
from tillbook.operators.joins import lookup_join
from tillbook.operators.ranking import top_k_rows
from tillbook.sources.scratch import materialize, materialize_counted

# Each node is first compared with the few centres it shares the most buckets with. The exact search
# covers the other centres along with all remaining pairs.
_FIRST_CENTRES = 3

# Centres per shingle in each pass of the exact search. Up to the last of these limits, Spark
# applies the top-k in each task before the shuffle, so no task receives all rows of a hot shingle.
_CENTRES_PER_PASS = (4, 32, 256, 999)


def cluster_similar_nodes(
    memberships: DataFrame, shingle_sets: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return ``node`` and ``component`` for each node that is linked to another.

    ``memberships`` holds each ``node`` of a ``bucket`` with the bucket's ``centre``, and
    ``shingle_sets`` holds each node's ``shingles``. Both should be materialized.
    """
    pair_counts = memberships.where("node != centre").groupBy("node", "centre").count()
    candidate_edges = top_k_rows(
        pair_counts, ["node"], [desc("count"), "centre"], _FIRST_CENTRES, "choice"
    )
    verified_edges = materialize(
        _verify_edges(candidate_edges, shingle_sets, similarity)
    )
    components = connected_components(verified_edges)

    members = _with_component(memberships, components)
    unresolved = lookup_join(
        members, _find_multi_component_keys(members, "bucket"), ["bucket"], "semi"
    )
    unresolved_sets = shingle_sets.join(
        unresolved.select("node", "component").distinct(), "node"
    )
    pending, candidate_count = materialize_counted(
        _get_prefix_shingles(unresolved_sets, similarity)
    )

    pass_index = 0
    while candidate_count:
        candidates, candidate_count = materialize_counted(
            _prune_candidates(pending, similarity)
        )
        if not candidate_count:
            break
        num_centres = _CENTRES_PER_PASS[min(pass_index, len(_CENTRES_PER_PASS) - 1)]
        top_candidates = top_k_rows(
            candidates, ["shingle", "leads"], ["skipped", "node"], num_centres, "choice"
        )
        centres = materialize(top_candidates)
        candidate_edges = _build_star_edges(centres, candidates, similarity)
        new_edges, new_edge_count = materialize_counted(
            _verify_edges(candidate_edges, shingle_sets, similarity)
        )
        if new_edge_count:
            verified_edges = verified_edges.union(new_edges)
            components = connected_components(verified_edges)
        remaining = candidates.join(centres, ["shingle", "node"], "anti").drop(
            "component", "leads"
        )
        pending = _with_component(remaining, components)
        pass_index = pass_index + 1
    return components


def _meets_threshold(
    numerator: Column, denominator: Column, similarity: Fraction
) -> Column:
    return (
        numerator.cast("long") * similarity.denominator
        >= denominator.cast("long") * similarity.numerator
    )


def _verify_edges(
    edges: DataFrame, shingle_sets: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return the edges whose shingle sets meet the Jaccard similarity threshold.

    The centre's set is joined last, so that a hot centre shows up in the partition byte sizes and
    Spark can split the skewed partition.
    """
    centre_sets = shingle_sets.select(
        col("node").alias("centre"), col("shingles").alias("others")
    )
    pairs = (
        edges.select("node", "centre")
        .join(shingle_sets, "node")
        .join(centre_sets, "centre")
    )
    # overlap / (total_size - overlap) >= s is equivalent to overlap / total_size >= s / (1 + s),
    # which computes the intersection only once.
    overlap = F.size(array_intersect("shingles", "others"))
    total_size = F.size("shingles") + F.size("others")
    is_similar = _meets_threshold(overlap, total_size, similarity / (1 + similarity))
    return pairs.where(is_similar).select("node", "centre")


def _with_component(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    labelled = nodes.join(groups, "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _find_multi_component_keys(
    members: DataFrame, key: str, *aggregations: Column
) -> DataFrame:
    """Return the keys whose members belong to more than one component."""
    is_mixed = (F.min("component") != F.max("component")).alias("mixed")
    return (
        members.groupBy(key).agg(is_mixed, *aggregations).where("mixed").drop("mixed")
    )


def _get_prefix_shingles(shingle_sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return each ``shingle`` that could be the rarest one a node shares with a similar node.

    ``remaining`` counts the node's shingles from this one onward, and ``skipped`` those before it.
    Shingles that appear in no other component always count as skipped.
    """
    size = F.size("shingles").alias("size")
    shingle = explode("shingles").alias("shingle")
    exploded = (
        shingle_sets.select("node", "component", "shingles", size)
        .select("*", shingle)
        .drop("shingles")
    )
    shared = lookup_join(
        exploded,
        _find_multi_component_keys(exploded, "shingle", count("*").alias("holders")),
        ["shingle"],
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    ranked = shared.withColumn("remaining", row_number().over(frequency_window))
    prefixes = ranked.where(_meets_threshold(col("remaining"), col("size"), similarity))
    skipped = (col("size") - col("remaining")).alias("skipped")
    return prefixes.select("shingle", "node", "component", "remaining", skipped)


def _prune_candidates(waiting: DataFrame, similarity: Fraction) -> DataFrame:
    """Keep the rows that could still match the node with the lowest ``skipped`` for their shingle.

    ``leads`` flags that node's component. Centres are selected both from inside it, to merge many
    unmatched nodes at once, and from outside it, to quickly eliminate the few that never match.
    """
    min_skipped = F.min("skipped").alias("least")
    leader = min_by("component", "skipped").alias("leader")
    joined = lookup_join(
        waiting,
        _find_multi_component_keys(waiting, "shingle", min_skipped, leader),
        ["shingle"],
    )
    min_union_size = col("remaining") + col("skipped") + col("least")
    in_leader_component = (col("component") == col("leader")).alias("leads")
    candidates = joined.where(
        _meets_threshold(col("remaining"), min_union_size, similarity)
    )
    return candidates.select(*waiting.columns, in_leader_component)


def _build_star_edges(
    centres: DataFrame, members: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return the cross-component edges whose similarity upper bound meets the threshold.

    The bound assumes that the shingle a pair is joined on is the rarest one it shares.
    """
    pairs = members.join(
        centres.select("shingle", struct("*").alias("centre")), "shingle"
    )
    max_overlap = least("remaining", "centre.remaining")
    total_skipped = col("skipped") + col("centre.skipped")
    min_union_size = greatest("remaining", "centre.remaining") + total_skipped
    is_cross_component = col("component") != col("centre.component")
    candidates = pairs.where(
        is_cross_component & _meets_threshold(max_overlap, min_union_size, similarity)
    )
    endpoints = ("node", "centre.node")
    return (
        candidates.select(greatest(*endpoints), least(*endpoints))
        .toDF("node", "centre")
        .distinct()
    )
