"""Many-to-one joins that let adaptive query execution (AQE) split skewed partitions.

Spark splits a skewed join partition only if both inputs come directly from a shuffle, and never
on the null-supplying side of an outer join. Spark decides when a side is small enough to
broadcast; explicit hints are used only for keys whose row count has been checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, equal_null, isnotnull, lit

# Keys are broadcast only if they come from at most this many rows.
FEW_ROWS = 100_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, using null-safe equality.

    Use this to join a per-key aggregate back to its source rows. Plain equality would reuse the
    aggregate's partitioning and leave a hot key in one task. Null-safe keys get a separate
    shuffle, which AQE can split.
    """
    aliases = {column: f"_looked_up_{column}" for column in key_cols}
    conditions = [equal_null(column, alias) for column, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def get_broadcastable_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame | None:
    """Return the keys of ``df`` with a broadcast hint, or None if it has too many rows.

    The keys can filter a large table without a shuffle. This partially evaluates ``df``, so do not
    pass the micro-batch of a stateful stream.
    """
    is_small = df.offset(FEW_ROWS).isEmpty()
    return broadcast(df.select(*key_cols)) if is_small else None


def filter_by_keys(df: DataFrame, keys_df: DataFrame | None) -> DataFrame:
    """Return rows matching ``keys_df`` on all its columns, or all rows if ``keys_df`` is None."""
    return df if keys_df is None else lookup_join(df, keys_df, keys_df.columns, "semi")


def flag_matches(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if a row's non-null key is in ``lookup_df`` (one row per key)."""
    flagged = df.join(
        lookup_df.select(*key_cols, lit(True).alias(flag_col)), list(key_cols), "left"
    )
    return flagged.withColumn(flag_col, isnotnull(flag_col))


def parent_child_join(
    parents: DataFrame, children: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Join parents, unique on ``join_key``, to children: ``inner``, ``left``, ``right`` or ``full``.

    The output ``join_key`` comes from the parent, so it is null for orphaned children. Childless
    parents are found by a separate anti join against the distinct child keys, because a plain left
    or full join would send all children of a hot key to one task.
    """
    if how not in ("inner", "left", "right", "full"):
        raise ValueError(f"unknown kind of join: {how}")
    joined = parents.join(
        children.withColumnRenamed(join_key, "_child_key"),
        col(join_key) == col("_child_key"),
        "right" if how in ("right", "full") else "inner",
    ).drop("_child_key")
    if how in ("inner", "right"):
        return joined
    unmatched_parents = parents.join(
        children.select(join_key).distinct(), join_key, "anti"
    )
    return joined.unionByName(unmatched_parents, allowMissingColumns=True)
