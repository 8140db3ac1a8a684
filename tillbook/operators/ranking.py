"""Exact global and per-group ranking without sending a whole table or group to one task.

An unpartitioned window moves every row to a single task. The global rankings here instead split
the sort order into ranges, rank each range in parallel and offset it by the size of the preceding
ranges. Only the range boundaries and one count per range are collected to the driver.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    size,
    sort_array,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType

from tillbook.functions.search import array_literal, count_at_most
from tillbook.operators.aggregates import count_by
from tillbook.operators.joins import lookup_join
from tillbook.sources.scratch import materialize, materialize_counted

# Ranges are hashed to shuffle partitions, so each partition needs many to balance the load.
_BOUNDARIES_PER_PARTITION = 32

# Boundaries are serialized with every task, so their number is scaled to the table size.
_ROWS_PER_BOUNDARY = 2000
_MIN_CUTS, _MAX_CUTS = 256, 100_000

# monotonically_increasing_id stores the row index in these low bits and the partition ID above.
_ROW_BITS = 33


def with_row_number(
    frame: DataFrame, order_by: Sequence[str | Column], name: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from ``start``. ``order_by`` should have no ties.

    The sorted rows are materialized before counting, because Spark resamples range boundaries
    each time it evaluates a plan.
    """
    sorted_df = frame.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", _ROW_BITS)
    row_index = col("_place").bitwiseAND((1 << _ROW_BITS) - 1)
    row_number = (
        sum_preceding_weight(indexed_df, partition_id, lit(1)) + row_index + start
    )
    return indexed_df.withColumn(name, row_number).drop("_place")


def with_rank(
    frame: DataFrame, measure: str, name: str, dense: bool = False
) -> DataFrame:
    """Rank all rows by ``measure`` descending, nulls last. ``dense`` ranks without gaps.

    A large table has far fewer distinct amounts than rows, so only the distinct values are ranked
    and then joined back. As long as the materialized values are small enough to broadcast, the
    table is scanned twice and never shuffled.
    """
    value_counts, distinct_count = materialize_counted(
        count_by(frame, [measure], "_rows")
    )
    bucketed = _with_range_bucket(value_counts, measure, distinct_count)
    weight = lit(1) if dense else col("_rows")
    window = Window.partitionBy("_range").orderBy(desc(measure))
    preceding = (
        sum_preceding_weight(bucketed, col("_range"), weight)
        + F.sum(weight).over(window)
        - weight
    )
    return lookup_join(
        frame, bucketed.select(measure, (preceding + 1).alias(name)), [measure]
    )


def rank_totals(totals: DataFrame, measure: str, name: str) -> DataFrame:
    """Rank like :func:`with_rank`, for expensive-to-compute rows with mostly distinct values.

    The rows are materialized once and ranked directly. A very frequent value, such as zero, is
    almost certain to be sampled and get its own range. All rows in that range tie, so they can be
    salted across any number of tasks.
    """
    materialized, row_count = materialize_counted(totals)
    bucketed = _with_range_bucket(materialized, measure, row_count)
    range_id = col("_range")
    salt = when(range_id % 2 == 1, xxhash64(*totals.columns))
    window = Window.partitionBy(range_id, salt).orderBy(desc(measure))
    rank = sum_preceding_weight(bucketed, range_id, lit(1)) + F.rank().over(window)
    return bucketed.withColumn(name, rank).drop("_range")


def _with_range_bucket(frame: DataFrame, measure: str, row_count: int) -> DataFrame:
    """Add a ``_range`` bucket ID, assigned in descending order of ``measure``.

    Null and each sampled boundary get an odd ID, and the values between boundaries an even one.
    Sampling affects only load balancing, never the ranks.
    """
    num_partitions = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_size = min(
        num_partitions * _BOUNDARIES_PER_PARTITION,
        row_count // _ROWS_PER_BOUNDARY,
        _MAX_CUTS,
    )
    sample_size = max(target_size, _MIN_CUTS)
    sample = frame.select(measure).sample(
        sample_size / max(row_count, sample_size), seed=0
    )
    sorted_values = sort_array(collect_set(measure))
    [(bounds_json, num_bounds)] = sample.agg(
        to_json(sorted_values), size(sorted_values)
    ).collect()
    bounds = array_literal(bounds_json, frame.schema[measure].dataType)
    value = col(measure)

    def to_range_id(position: Column) -> Column:
        return (num_bounds - position) * 2 + get(bounds, position - 1).eqNullSafe(
            value
        ).cast("int")

    return frame.withColumn(
        "_range", count_at_most(bounds, num_bounds, value, then=to_range_id)
    )


def sum_preceding_weight(frame: DataFrame, range_id: Column, weight: Column) -> Column:
    """Return, for each row, the total ``weight`` of rows in ``frame`` with a lower ``range_id``."""
    weight_by_range = dict(frame.groupBy(range_id).agg(F.sum(weight)).collect())
    ordered_weights = (
        weight_by_range.get(i, 0) for i in range(max(weight_by_range, default=0))
    )
    offsets = list(itertools.accumulate(ordered_weights, initial=0))
    return get(array_literal(json.dumps(offsets), LongType()), range_id.cast("int"))


def top_k_rows(
    frame: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str | Column],
    k: int,
    name: str,
) -> DataFrame:
    """Return the first ``k`` rows per key by ``order_by``, numbered from 1 in column ``name``.

    Spark applies this limit (up to 1000 by default) in each task before the shuffle, so even a
    hot key shuffles only ``k`` rows per task.
    """
    numbered = frame.withColumn(
        name, F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    )
    return numbered.where(col(name) <= k).withColumn(name, col(name).cast("long"))


def top_ranks(
    frame: DataFrame, key_cols: Sequence[str], measure: str, k: int, name: str
) -> DataFrame:
    """Return rows in the top ``k`` ranks per key by ``measure`` descending, including ties.

    Any number of rows can tie, and a rank window would send all of a key's ties to one task. The
    values in the top ``k`` ranks all occur in the first ``k`` rows, so only those rows are ranked
    and the ties are recovered with a join.
    """
    top_rows = top_k_rows(
        frame.select(*key_cols, measure), key_cols, [desc(measure)], k, name
    )
    ranks = top_rows.groupBy(*key_cols, measure).agg(F.min(name).alias(name))
    return lookup_join(frame, ranks, [*key_cols, measure])
