"""Pre-filter selective joins to avoid shuffling wide rows that have no match.

The other side's keys are hashed into a blocked Bloom filter: a table of 64-bit words in which each
key sets three bits of one word. The number of words is fixed, so the filter is safe to broadcast
regardless of key count. It has no false negatives, and an exact join removes false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tillbook.operators.joins import lookup_join

# The filter has at most 2 ** WORD_BITS rows of two longs.
WORD_BITS = 20

# Above this many keys the false positive rate exceeds 25%, so a plain join is used instead.
MAX_KEYS = 20_000_000


def split_by_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches on all columns of ``keys_df``.

    Matching is null-safe. The columns must have the same types on both sides.
    """
    word_index, mask = _hash_to_word_and_mask(keys_df.columns)
    bloom_filter = keys_df.groupBy(word_index.alias("_filter_word")).agg(
        bit_or(mask).alias("_filter_bits")
    )
    might_match = (word_index == col("_filter_word")) & (
        mask.bitwiseAND(col("_filter_bits")) == mask
    )
    bloom_filter = broadcast(bloom_filter)
    return df.join(bloom_filter, might_match, "semi"), df.join(
        bloom_filter, might_match, "anti"
    )


def flag_candidates(df: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Mark possible matches in ``flag_col``. A single-pass variant of :func:`split_by_keys`."""
    word_index, mask = _hash_to_word_and_mask(keys_df.columns)
    bloom_filter = keys_df.groupBy(word_index.alias("_filter_word")).agg(
        bit_or(mask).alias("_filter_bits")
    )
    probed = df.join(broadcast(bloom_filter), word_index == col("_filter_word"), "left")
    might_match = mask.bitwiseAND(col("_filter_bits")).eqNullSafe(mask)
    return probed.withColumn(flag_col, might_match).drop(*bloom_filter.columns)


def sparse_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run :func:`lookup_join` with a Bloom filter, so only possible matches are shuffled.

    ``lookup_df`` should be materialized and match few rows. ``how`` is ``inner``, ``semi``,
    ``left`` or ``anti``. The last two read ``df`` twice.
    """
    if lookup_df.count() > MAX_KEYS:
        return lookup_join(df, lookup_df, key_cols, how)
    candidates, unmatched = split_by_keys(df, lookup_df.select(*key_cols))
    joined = lookup_join(candidates, lookup_df, key_cols, how)
    if how in ("inner", "semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _hash_to_word_and_mask(key_cols: Sequence[str]) -> tuple[Column, Column]:
    key_hash = xxhash64(*key_cols)
    one = lit(1).cast("long")
    shifts = [
        shiftright(key_hash, offset).bitwiseAND(63).cast("int") for offset in (0, 6, 12)
    ]
    mask = reduce(
        Column.bitwiseOR, [call_function("shiftleft", one, shift) for shift in shifts]
    )
    return shiftrightunsigned(key_hash, 64 - WORD_BITS), mask
