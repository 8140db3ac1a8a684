"""Assign coarse topics to an unlabeled corpus by running k-means on document vocabulary.

A document's feature vector (``profile``) is built by signed feature hashing of its distinct words.
Vectors are mean-centered per language; otherwise the clusters would just reproduce the languages.
Features are integers, so their sums are exact and the topics do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, pmod, posexplode, xxhash64

from tillbook.llm.columns import text_bytes, unwrap_columns, wrap_columns
from tillbook.llm.hashing import hash_words
from tillbook.llm.runtime import prepare_workers
from tillbook.sources.scratch import materialize

_DIMENSIONS = 128

# Languages are hashed into this many buckets to bound the size of the per-language means table.
_LANGUAGE_SLOTS = 4096

# Maps a batch of languages and feature vectors to each document's group and vector to aggregate.
_Grouping = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def with_topics(
    docs: DataFrame,
    topics: int = 8,
    iterations: int = 4,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Add a zero-based ``topic`` and ``n_tokens``, the count of words split on ASCII whitespace.

    Each iteration uses all documents and their full ``text``. Null text is treated as empty, and
    a null ``lang`` as a separate language. ``columns`` (default: all) are retained unless an output
    column has the same name.
    """
    prepare_workers(docs.sparkSession)
    featurize = arrow_udf(_featurize_texts, "n_tokens long, profile binary")
    language = pmod(xxhash64("lang"), _LANGUAGE_SLOTS).alias("language")
    featurized = docs.select(
        wrap_columns(columns), language, featurize(text_bytes()).alias("described")
    )
    materialized = materialize(featurized).select("row", "language", "described.*")
    features = materialized.select("language", "profile")
    language_means = _compute_centroids(
        features, lambda languages, vectors: (languages, vectors)
    )

    def center_by_language(languages: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        unique_languages, inverse = np.unique(languages, return_inverse=True)
        return (
            vectors
            - np.rint([language_means[language] for language in unique_languages])[
                inverse
            ]
        )

    seeds = (
        features.orderBy(xxhash64("profile"), "language").limit(16 * topics).toArrow()
    )
    centroids = np.zeros((1, _DIMENSIONS))
    if len(seeds):
        centroids = np.unique(
            center_by_language(*_to_numpy_arrays(*seeds.columns)), axis=0
        )
        centroids = centroids[
            np.random.default_rng(0).permutation(len(centroids))[:topics]
        ]

    def assign_clusters(
        languages: np.ndarray, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        points = center_by_language(languages, vectors)
        norms = np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
        return (points @ np.rint(1024 * centroids / norms).T).argmax(axis=1), points

    for _ in range(iterations):
        for topic, mean in _compute_centroids(features, assign_clusters).items():
            centroids[topic] = mean

    def predict_topics(languages: pa.Array, vectors: pa.Array) -> pa.Array:
        return pa.array(
            assign_clusters(*_to_numpy_arrays(languages, vectors))[0], pa.int32()
        )

    topic = arrow_udf(predict_topics, "int")("language", "profile")
    return unwrap_columns(materialized, {"topic": topic, "n_tokens": col("n_tokens")})


def _featurize_texts(texts: pa.Array) -> pa.Array:
    word_counts, features = [], []
    for text in texts.to_pylist():
        hashes = np.sort(hash_words(text))
        distinct = np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        buckets = np.bincount(
            distinct.view(np.int64) % (2 * _DIMENSIONS), minlength=2 * _DIMENSIONS
        )
        vector = buckets[:_DIMENSIONS] - buckets[_DIMENSIONS:]
        word_counts.append(len(hashes))
        features.append(
            (127 * vector / max(np.sqrt(vector @ vector), 1)).astype(np.int8).tobytes()
        )
    fields = [pa.array(word_counts, pa.int64()), pa.array(features, pa.binary())]
    return pa.StructArray.from_arrays(fields, ["n_tokens", "profile"])


def _to_numpy_arrays(
    languages: pa.Array, features: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    vectors = np.frombuffer(b"".join(features.to_pylist()), np.int8).reshape(
        -1, _DIMENSIONS
    )
    return languages.to_numpy(), vectors.astype(np.float64)


def _compute_centroids(
    features: DataFrame, group_fn: _Grouping
) -> dict[int, np.ndarray]:
    """Return each group's mean vector, pre-aggregating every batch to one sum per group."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, vectors = group_fn(*_to_numpy_arrays(*batch.columns))
            unique_groups, sizes = np.unique(groups, return_counts=True)
            sums = [vectors[groups == group].sum(axis=0) for group in unique_groups]
            yield pa.record_batch({"group": unique_groups, "size": sizes, "sums": sums})

    partial_sums = features.mapInArrow(
        sum_batches, "group long, size long, sums array<double>"
    )
    exploded = partial_sums.select(
        "group", "size", posexplode("sums").alias("dimension", "sum")
    )
    means_df = exploded.groupBy("group", "dimension").agg(F.sum("sum") / F.sum("size"))
    centroids: dict[int, np.ndarray] = {}
    for group, dimension, mean in means_df.collect():
        centroids.setdefault(group, np.zeros(_DIMENSIONS))[dimension] = mean
    return centroids
