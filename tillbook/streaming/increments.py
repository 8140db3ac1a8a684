"""Helpers for updating tables incrementally from micro-batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, struct

from tillbook.operators.joins import get_broadcastable_keys, lookup_join
from tillbook.sources.scratch import materialize
from tillbook.sources.store import Version


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas partial aggregation
    combines them before the shuffle. The current timestamp is fixed and checkpointed per
    micro-batch, so a row is new if and only if its first-seen and last-seen timestamps are equal.
    """
    grouped = stream_df.withColumn("_seen", current_timestamp()).groupBy(
        stream_df.columns
    )
    flagged_df = grouped.agg((F.min("_seen") == F.max("_seen")).alias("_is_new"))
    return flagged_df.where("_is_new").drop("_is_new")


def add_stored_totals(
    increment_df: DataFrame, version: Version, table_name: str, key_cols: Sequence[str]
) -> DataFrame:
    """Add the counts and sums stored in ``table_name`` to the matching rows of ``increment_df``."""
    if table_name not in version.tables:
        return increment_df
    measures = [field for field in increment_df.schema if field.name not in key_cols]
    increment_df = materialize(increment_df)
    existing_df = version.read(
        table_name, get_broadcastable_keys(increment_df, key_cols)
    )
    lookup_df = existing_df.select(*key_cols, struct("*").alias("_old"))
    total_exprs = {}
    for field in measures:
        new = col(field.name)
        old = col("_old")[field.name]
        total_exprs[field.name] = coalesce(new + old, new, old).cast(field.dataType)
    return (
        lookup_join(increment_df, lookup_df, key_cols, "left")
        .withColumns(total_exprs)
        .drop("_old")
    )
