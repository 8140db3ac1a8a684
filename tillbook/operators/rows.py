"""Helpers for schema conformance, unions, row count metrics and deduplication."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct, zeroifnull
from pyspark.sql.types import StructType


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``, filling missing columns with null."""
    if df.schema.simpleString() == schema.simpleString():
        return df
    missing_cols = {name: lit(None) for name in schema.names if name not in df.columns}
    cast_cols = [col(field.name).cast(field.dataType) for field in schema]
    return df.withColumns(missing_cols).select(cast_cols)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def with_counter(
    df: DataFrame, weight: Column | None = None
) -> tuple[DataFrame, Callable[[], int]]:
    """Return an observed ``df`` and a getter for its row count, or total ``weight``, once written."""
    observation = Observation()
    total = count("*") if weight is None else zeroifnull(F.sum(weight))
    return df.observe(observation, total.alias("rows")), lambda: observation.get["rows"]


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, ordered by the ``order_by`` columns, which must be non-null.

    Partial aggregation means each task shuffles only one row per key, regardless of skew.
    """
    value_cols = [column for column in df.columns if column not in key_cols]
    sort_key = struct(*order_by) if len(order_by) > 1 else col(order_by[0])
    first_rows = df.groupBy(*key_cols).agg(
        min_by(struct(*value_cols), sort_key).alias("_first")
    )
    return first_rows.select(
        [name if name in key_cols else f"_first.{name}" for name in df.columns]
    )
