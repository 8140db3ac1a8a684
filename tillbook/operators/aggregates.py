"""Aggregations and aggregate-based filters. All use partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    length,
    lit,
    struct,
    when,
)

from tillbook.operators.joins import lookup_join


def count_by(df: DataFrame, keys: Sequence[str], alias: str) -> DataFrame:
    """Count rows per key as ``alias``, or count all rows if ``keys`` is empty."""
    return df.groupBy(*keys).agg(count("*").alias(alias))


def total_by(
    df: DataFrame, keys: Sequence[str | Column], measure: str, alias: str
) -> DataFrame:
    """Sum ``measure`` per key as ``alias``. The sum is null if a key has no non-null values."""
    return df.groupBy(*keys).agg(F.sum(measure).alias(alias))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str], alias: str) -> DataFrame:
    """Return keys that appear in more than one row, with their row counts as ``alias``."""
    return count_by(df, keys, alias).where(col(alias) > 1)


def _build_sum_exprs(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Build a sum expression for each non-key column, preserving its name and type."""
    measures = [field for field in df.schema if field.name not in keys]
    return [
        F.sum(field.name).cast(field.dataType).alias(field.name) for field in measures
    ]


def rollup_by_dimension(
    df: DataFrame, dimensions: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Roll up pre-aggregated counts and sums into a grand total and per-dimension subtotals.

    ``breakdown`` is the dimension name or ``overall``, and ``label`` is its value as a string.
    Unlike grouping sets, this returns an overall row even for empty input, with ``count_cols``
    set to 0.
    """
    labels = {"overall": lit(None), **{name: col(name) for name in dimensions}}
    groups = [
        struct(lit(name).alias("breakdown"), label.cast("string").alias("label"))
        for name, label in labels.items()
    ]
    exploded = df.select(inline(array(*groups)), "*").drop(*dimensions)
    zero_row = df.sparkSession.range(1, numPartitions=1).select(
        lit("overall").alias("breakdown"), *(lit(0).alias(name) for name in count_cols)
    )
    keys = ["breakdown", "label"]
    combined = exploded.unionByName(zero_row, allowMissingColumns=True)
    return combined.groupBy(keys).agg(*_build_sum_exprs(exploded, keys))


def is_above_mean(df: DataFrame, measure: str) -> Column:
    """Return a predicate for rows whose ``measure`` is strictly greater than its mean in ``df``.

    Multiplies by the count instead of dividing the sum, so rounding cannot change the result.
    """
    stats = df.select(struct(count(measure).alias("n"), F.sum(measure).alias("total")))
    return col(measure) * stats.scalar()["n"] > stats.scalar()["total"]


def group_maxima(df: DataFrame, key: str, measure: str) -> DataFrame:
    """Return the rows with the maximum ``measure`` per key, including ties and excluding nulls."""
    non_null_df = df.dropna(subset=[key, measure])
    max_df = non_null_df.groupBy(key).agg(F.max(measure).alias(measure))
    return lookup_join(non_null_df, max_df, [key, measure], "semi")


def get_group_max_rows_correlated(df: DataFrame, key: str, measure: str) -> DataFrame:
    """Compute :func:`group_maxima` using a correlated subquery that Spark decorrelates."""
    same_key = col(f"peer.{key}").eqNullSafe(col(f"own.{key}").outer())
    group_max = df.alias("peer").where(same_key).select(F.max(measure)).scalar()
    return df.alias("own").where(isnotnull(key) & (col(measure) == group_max))


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its name, position, type, null count and total row count."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_position"),
            lit(data_type).alias("data_type"),
            count_if(df[name].isNull()).alias("null_count"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    stats = df.agg(
        array(*column_stats).alias("columns"), count("*").alias("total_rows")
    )
    return stats.select(inline("columns"), "total_rows")


def find_overlong_values(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Return the distinct values that exceed their column's character limit, with row counts."""
    overlong = [
        when(length(name) > limit, col(name)).alias(name)
        for name, limit in limits.items()
    ]
    values = (
        df.select(overlong)
        .unpivot([], list(limits), "column_name", "text_value")
        .dropna()
    )
    with_lengths = values.withColumn("text_length", length("text_value"))
    return count_by(with_lengths, with_lengths.columns, "n_rows")
