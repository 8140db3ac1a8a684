"""Batch approximate nearest neighbour search by inner product.

Vectors and queries are each hash-partitioned into blocks of bounded size. A task builds a
:class:`~tillbook.llm.collision_index.CollisionIndex` for one vector block and searches it with one
query block, then the top results are merged across blocks. Partitioning ignores vector locality,
so dense clusters and heavily duplicated vectors are spread across all blocks, avoiding skew.
"""

from __future__ import annotations

import dataclasses
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tillbook.llm.collision_index import CollisionIndex, SearchSettings
from tillbook.llm.runtime import prepare_workers
from tillbook.operators.joins import flag_matches
from tillbook.operators.ranking import top_k_rows
from tillbook.sources.scratch import materialize

# Target number of values per block, counting both vector components and projections.
BLOCK_VALUES = 4_000_000

_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    settings: SearchSettings = SearchSettings(),
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return the approximate top ``k`` per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an array ``embedding``. The score is the exact inner
    product in double precision, ranks start at 1, and ties are broken by ascending id. If there are
    fewer than ``k`` candidates, all are returned.

    Rows are skipped if the id is null, or the vector is null, empty, all zeros or contains a null
    or non-finite value. Only vectors of the same dimension are compared. Rows are deduplicated, and
    different queries with the same id share one result list. Empty input returns an empty result,
    and other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")

    def search_block(vector_block: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(vector_block) or not len(query_block):
            return _MATCH_SCHEMA.empty_table()
        index = CollisionIndex(*_to_sorted_arrays(vector_block), settings)
        query_ids, query_vectors = _to_sorted_arrays(query_block)
        radius = index.first_radius(query_vectors, k)
        exclude_ids = query_ids if exclude_own_id else [None] * len(query_vectors)
        ids, scores = zip(
            *(
                index.search(q, k, radius, exclude_id)
                for q, exclude_id in zip(query_vectors, exclude_ids)
            )
        )
        repeated_query_ids = np.repeat(query_ids, [len(match_ids) for match_ids in ids])
        return pa.table(
            [repeated_query_ids, np.concatenate(ids), np.concatenate(scores)],
            schema=_MATCH_SCHEMA,
        )

    spark = vectors.sparkSession
    prepare_workers(spark)
    vector_blocks, num_vector_blocks = _assign_blocks(
        vectors, "vector_block", settings, block_values
    )
    query_blocks, num_query_blocks = _assign_blocks(
        queries, "query_block", settings, block_values
    )
    group_keys = ["length", "vector_block", "query_block"]
    # Groups are compute-heavy for their size, so repartition explicitly to prevent AQE coalescing.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    vector_blocks = vector_blocks.withColumn(
        "query_block", _explode_block_ids(num_query_blocks)
    ).repartition(num_partitions, *group_keys)
    query_blocks = query_blocks.withColumn(
        "vector_block", _explode_block_ids(num_vector_blocks)
    ).repartition(num_partitions, *group_keys)
    cogrouped = vector_blocks.groupBy(*group_keys).cogroup(
        query_blocks.groupBy(*group_keys)
    )
    matches = cogrouped.applyInArrow(
        search_block, "query_id long, vec_id long, score double"
    )
    top_matches = top_k_rows(
        matches, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_matches.select("query_id", col("rank").cast("int"), "vec_id", "score")


def measure_recall(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> float:
    """Return recall@k for ``settings`` against an exhaustive search, or 1 if there are no neighbours."""
    exhaustive_settings = dataclasses.replace(settings, exhaustive=True)
    ground_truth = find_nearest_neighbours(
        vectors, queries, k, settings=exhaustive_settings
    )
    retrieved = find_nearest_neighbours(vectors, queries, k, settings=settings)
    flagged_neighbours = flag_matches(
        ground_truth, retrieved, ["query_id", "vec_id"], "found"
    )
    [(recall,)] = (
        flagged_neighbours.agg(avg(col("found").cast("int"))).fillna(1.0).collect()
    )
    return recall


def _assign_blocks(
    df: DataFrame, block_col: str, settings: SearchSettings, block_values: int
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated rows with their block ids, and the number of blocks."""
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda component: F.abs(component) < math.inf)
    valid_df = df.where(
        isnotnull("vec_id") & is_finite & exists(vector, lambda c: c != 0)
    )
    distinct_df = valid_df.select(
        col("vec_id").cast("long"), vector.alias("embedding")
    ).distinct()
    row_hash = xxhash64("vec_id", "embedding")
    length = size("embedding")
    hashed_df = materialize(
        distinct_df.withColumns({"draw": row_hash, "length": length})
    )
    [(total_values,)] = hashed_df.agg(
        F.sum(col("length") + settings.projections)
    ).collect()
    num_blocks = math.ceil((total_values or 1) / block_values)
    return (
        hashed_df.withColumn(block_col, pmod("draw", num_blocks).cast("int")),
        num_blocks,
    )


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def _to_sorted_arrays(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's ids and vectors, sorted by row hash so that task retries are deterministic."""
    block = block.sort_by("draw")
    components = block["embedding"].combine_chunks().flatten().to_numpy()
    return block["vec_id"].to_numpy(), components.reshape(len(block), -1)
