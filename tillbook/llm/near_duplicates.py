"""Near-duplicate detection using MinHash LSH with verification of candidate pairs.

Two documents are connected if the Jaccard similarity of their word shingle sets meets a threshold,
and each connected component is a duplicate group. Documents with identical sets are deduplicated
into one node first, so any number of exact duplicates costs no more to cluster than one document.
Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    equal_null,
    explode,
    monotonically_increasing_id,
)
from xxhash import xxh3_128_digest

from tillbook.llm.columns import (
    DOCUMENT_KEY,
    document_key_columns,
    text_bytes,
    unwrap_columns,
    wrap_columns,
)
from tillbook.llm.minhash import OnePermutationHasher, bands_needed, hash_shingles
from tillbook.llm.runtime import prepare_workers, releasing_shuffles
from tillbook.llm.star_links import cluster_similar_nodes
from tillbook.operators.joins import lookup_join
from tillbook.operators.key_filter import sparse_lookup_join
from tillbook.operators.rows import deduplicate_by_key
from tillbook.sources.scratch import materialize, materialize_result

# False negative rate: the probability that a pair exactly at the similarity threshold shares no
# bucket. It drops sharply above the threshold.
MISS_RATE = 2e-6

# Use the most rows per band for which a pair at the threshold exceeds this collision probability.
_BAND_COLLISION_PROBABILITY = 0.25


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``group_size`` for each row.

    ``component_id`` is the minimum id in the document's group, ``kept`` is true if the document has
    that id, and ``group_size`` is the group's row count. Text is split on ASCII whitespace and
    ASCII letters are lowercased. The ``similarity`` threshold is inclusive.

    Text is never truncated. Text shorter than a shingle counts as a single shingle, and null or
    blank text matches nothing. Rows that share an id are treated as separate documents, and
    duplicate rows get the same result. ``component_id`` is null only if all ids in the group are
    null. Empty input returns an empty result, and other columns are ignored.
    """
    groups = _find_duplicate_groups(docs, shingle_words, similarity, miss_rate)
    is_canonical = equal_null("doc_id", "component_id").alias("kept")
    return groups.select(
        "doc_id", "n_shingles", "component_id", is_canonical, "group_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicates` group, preserving all columns.

    The retained row has the group's minimum id. Documents with no duplicates are not shuffled.
    """
    groups = _find_duplicate_groups(docs, shingle_words, similarity, miss_rate).where(
        "group_size > 1"
    )
    group_lookup = materialize(
        groups.select(*DOCUMENT_KEY, "group", "component_id").distinct()
    )
    keyed_docs = docs.select(*document_key_columns(), wrap_columns())
    unique_docs = sparse_lookup_join(keyed_docs, group_lookup, DOCUMENT_KEY, "anti")
    min_id_docs = sparse_lookup_join(
        keyed_docs, group_lookup.where("doc_id <=> component_id"), DOCUMENT_KEY
    )
    canonical_docs = deduplicate_by_key(min_id_docs, ["group"], ["text_hash"])
    return unwrap_columns(
        unique_docs.select("row").union(canonical_docs.select("row")), {}
    )


def _find_duplicate_groups(
    docs: DataFrame, shingle_words: int, similarity: float, miss_rate: float
) -> DataFrame:
    if shingle_words < 1 or not 0 < similarity <= 1 or not 0 < miss_rate < 1:
        raise ValueError(
            "shingle_words must be positive, and similarity and miss_rate fractions"
        )
    rows_per_band = max(
        (n for n in range(1, 17) if similarity**n > _BAND_COLLISION_PROBABILITY),
        default=1,
    )
    num_bands = bands_needed(similarity, rows_per_band, miss_rate)
    texts = docs.select(*document_key_columns(), text_bytes().alias("text"))

    def build_groups() -> DataFrame:
        raw_sketches = _compute_sketches(texts, shingle_words, num_bands, rows_per_band)
        sketches = materialize(
            raw_sketches.withColumn("node", monotonically_increasing_id())
        )
        nodes = materialize(
            deduplicate_by_key(sketches.where("n_shingles > 0"), ["digest"], ["node"])
        )
        memberships = materialize(_find_shared_buckets(nodes))
        candidates = nodes.select(*DOCUMENT_KEY, "node").join(
            memberships, "node", "semi"
        )
        shingle_sets = materialize(
            _compute_shingle_sets(texts, materialize(candidates), shingle_words)
        )
        components = cluster_similar_nodes(
            memberships, shingle_sets, Fraction(similarity).limit_denominator(10**6)
        )
        return _assign_groups(sketches, nodes, components)

    prepare_workers(docs.sparkSession)
    with releasing_shuffles(docs.sparkSession):
        return materialize_result(docs.sparkSession, build_groups)


def _compute_sketches(
    texts: DataFrame, shingle_words: int, num_bands: int, rows_per_band: int
) -> DataFrame:
    """Replace each text with the size, ``digest`` and LSH ``buckets`` of its shingle set."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = OnePermutationHasher(num_bands, rows_per_band)
        for batch in batches:
            shingle_sets = [
                hash_shingles(text, shingle_words) for text in batch["text"].to_pylist()
            ]
            columns = {name: batch[name] for name in DOCUMENT_KEY}
            columns["n_shingles"] = pa.array(map(len, shingle_sets), pa.int64())
            columns["digest"] = pa.array(
                map(xxh3_128_digest, shingle_sets), pa.binary()
            )
            columns["buckets"] = _to_int64_list_array(
                [hasher.buckets(shingles) for shingles in shingle_sets]
            )
            yield pa.record_batch(columns)

    schema = "doc_id long, text_hash long, n_shingles long, digest binary, buckets array<long>"
    return texts.mapInArrow(sketch_batches, schema)


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``node``, ``bucket`` and ``centre`` (minimum node id) for buckets with multiple nodes."""
    memberships = nodes.select("node", explode("buckets").alias("bucket"))
    centre = F.min("node").alias("centre")
    size = count("*").alias("size")
    buckets = memberships.groupBy("bucket").agg(centre, size)
    return sparse_lookup_join(
        memberships, materialize(buckets.where("size > 1").drop("size")), ["bucket"]
    )


def _compute_shingle_sets(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute the full set of ``shingles`` for each candidate ``node``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = [
                hash_shingles(text, shingle_words) for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {"node": batch["node"], "shingles": _to_int64_list_array(shingle_sets)}
            )

    candidate_texts = sparse_lookup_join(texts, candidates, DOCUMENT_KEY).select(
        "node", "text"
    )
    return candidate_texts.dropDuplicates(["node"]).mapInArrow(
        shingle_batches, "node long, shingles array<long>"
    )


def _assign_groups(
    sketches: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    """Assign each document to a ``group`` and add the group's minimum id and size."""
    node_components = nodes.join(components, "node", "left")
    digest_groups = node_components.select(
        "digest", coalesce("component", "node").alias("group")
    )
    members = materialize(
        lookup_join(sketches, digest_groups, ["digest"], "left").select(
            *DOCUMENT_KEY, "n_shingles", coalesce("group", "node").alias("group")
        )
    )
    agg_exprs = [F.min("doc_id").alias("component_id"), count("*").alias("group_size")]
    return lookup_join(members, members.groupBy("group").agg(*agg_exprs), ["group"])


def _to_int64_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([array.view(np.int64) for array in arrays], pa.list_(pa.int64()))
