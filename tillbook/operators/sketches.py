"""Approximate aggregates using mergeable sketches, for when exact results are too expensive.

Each scan task produces one sketch per group. Sketches are merged in two stages, first by *lane* (a
block of consecutive partitions), so no single task has to merge all the sketches of a large table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from tillbook.functions.search import array_literal, count_at_most

TASKS_PER_LANE = 512

# A quantile sketch of this size has a rank error below 0.04% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192


def _aggregate_partial_sketches(
    df: DataFrame, key: Sequence[str], *sketches: Column
) -> DataFrame:
    """Compute ``sketches`` and a ``_rows`` count per key and lane."""
    lane = floor(spark_partition_id() / TASKS_PER_LANE)
    groups = df.withColumn("_lane", lane).groupBy(*key, "_lane")
    return groups.agg(count("*").alias("_rows"), *sketches)


def _row_count(name: str) -> Column:
    return zeroifnull(F.sum("_rows")).alias(name)


def estimate_distinct_counts(
    df: DataFrame, key: Sequence[str], columns: Sequence[str], log2_registers: int = 14
) -> DataFrame:
    """Return ``n_rows`` and each column's approximate non-null distinct count per key.

    The relative error is about 0.8% by default.
    """

    def build_sketch(column: str) -> Column:
        # Hash the values first, because the sketch would otherwise skip empty strings.
        hashed = when(isnotnull(column), xxhash64(column))
        return hll_sketch_agg(hashed, log2_registers).alias(column)

    estimates = [
        hll_sketch_estimate(hll_union_agg(column)).alias(column) for column in columns
    ]
    partials = _aggregate_partial_sketches(df, key, *map(build_sketch, columns))
    return partials.groupBy(*key).agg(_row_count("n_rows"), *estimates)


def _sketch_quantiles(
    df: DataFrame, key: Sequence[str], measure: str, probabilities: Sequence[float]
) -> DataFrame:
    """Return ``n_values`` and the quantile ``values`` at ``probabilities`` per key.

    Supports numbers of up to 15 digits.
    """
    sketch = kll_sketch_agg_double(col(measure).cast("double"), _QUANTILE_SKETCH_SIZE)
    partials = _aggregate_partial_sketches(
        df.where(isnotnull(measure)), key, sketch.alias("sketch")
    )
    merged = partials.groupBy(*key).agg(
        _row_count("n_values"), kll_merge_agg_double("sketch").alias("sketch")
    )
    ranks_sql = ", ".join(f"{probability}D" for probability in probabilities)
    quantiles = kll_sketch_get_quantile_double("sketch", expr(f"array({ranks_sql})"))
    values = when(
        col("n_values") > 0, quantiles.cast(ArrayType(df.schema[measure].dataType))
    )
    return merged.select(*key, "n_values", values.alias("values"))


def estimate_quantiles(
    df: DataFrame,
    key: Sequence[str],
    measure: str,
    percentiles: Sequence[int],
    name: str,
) -> DataFrame:
    """Estimate each percentile ``pct`` per key, with a rank error within ``n_values / 1000``."""
    quantiles = _sketch_quantiles(df, key, measure, [pct / 100 for pct in percentiles])
    pairs = arrays_zip(lit(list(percentiles)), "values")
    exploded = quantiles.select(*key, "n_values", inline(pairs).alias("pct", name))
    return exploded.select(*key, "pct", "n_values", name)


def with_approximate_rank(
    df: DataFrame, measure: str, name: str, num_buckets: int = 500
) -> DataFrame:
    """Approximately rank the ``n`` rows with a non-null ``measure`` in descending order.

    The rank error is within ``2 * n / num_buckets + 1``. One scan estimates evenly spaced
    quantiles, and a second assigns each row to a bucket. The rows themselves are never shuffled.
    """
    non_null_df = df.where(isnotnull(measure))
    quantiles = _sketch_quantiles(
        non_null_df, [], measure, [i / num_buckets for i in range(1, num_buckets)]
    )
    [(bounds_json, row_count)] = quantiles.select(
        to_json("values"), "n_values"
    ).collect()
    bounds = array_literal(bounds_json or "[]", df.schema[measure].dataType)
    buckets_above = (
        num_buckets - 1 - count_at_most(bounds, num_buckets - 1, col(measure))
    )
    return non_null_df.withColumn(
        name, floor(buckets_above * (row_count / num_buckets)) + 1
    )


def find_frequent_values(df: DataFrame, column: str, support: float) -> DataFrame:
    """Find values in over a ``support`` fraction of non-null rows, with ``estimate`` and ``total``.

    The estimation error is below a tenth of ``support``. The reporting threshold is 75% of
    ``support``, so no value above ``support`` is missed and none below half of it is returned.
    """
    # The sketch's error is at most 3.5 * total / max_tracked.
    k = math.ceil(2 / support)
    max_tracked = math.ceil(40 / support)
    sketch = call_function("approx_top_k_accumulate", col(column), lit(max_tracked))
    merged = call_function("approx_top_k_combine", col("sketch"), lit(max_tracked))
    top_k = call_function("approx_top_k_estimate", merged, lit(k))
    return (
        _aggregate_partial_sketches(
            df.where(isnotnull(column)), [], sketch.alias("sketch")
        )
        .groupBy(lit("all"))
        .agg(top_k.alias("leaders"), _row_count("total"))
        .select(inline("leaders"), "total")
        .toDF(column, "estimate", "total")
        .where(col("estimate") >= col("total") * (0.75 * support))
    )
