"""Validate staged lines against the key and text length constraints of each target table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import chain
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    element_at,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from tillbook.operators.aggregates import find_duplicate_keys
from tillbook.operators.joins import lookup_join
from tillbook.operators.key_filter import flag_candidates
from tillbook.operators.rows import union_all
from tillbook.rules import TEXT_LIMITS
from tillbook.schemas import CUSTOMER_COLUMNS, LEDGER_ORDERS, PRODUCT_COLUMNS
from tillbook.sources.scratch import materialize, materialize_parts

NULL_KEY = "null_key"
TOO_LONG = "too_long"
CONFLICT = "conflict"
DUPLICATE, STORED = "duplicate", "stored"

FramesByTable = Mapping[str, DataFrame]


class TableSpec(NamedTuple):
    """A target table, the ``columns`` it loads, and the column recording each line's ``outcome``.

    Lines are deduplicated by ``key``, or by ``columns`` if there is no key, keeping the first.
    If ``unanimous`` is set and lines with the same key conflict, none of them is stored.
    """

    table: str
    outcome: str
    columns: Sequence[str]
    key: str | None = None
    unanimous: bool = False

    @property
    def compared(self) -> Sequence[str]:
        """The columns used to deduplicate lines."""
        return [self.key] if self.key and not self.unanimous else self.columns


TABLE_SPECS = (
    TableSpec("customers", "customer_outcome", CUSTOMER_COLUMNS),
    TableSpec(
        "products", "product_outcome", PRODUCT_COLUMNS, "product_id", unanimous=True
    ),
    TableSpec("orders", "order_outcome", LEDGER_ORDERS.names, "order_id"),
)


def resolve_keys(lines: DataFrame) -> tuple[FramesByTable, FramesByTable]:
    """Return the accepted lines per table and the conflicting keys per ``unanimous`` table.

    Accepted lines contain ``row_id`` and the deduplication columns. ``lines`` is scanned once.
    """
    parts = materialize_parts(
        _get_first_row_ids(lines), "part", [spec.table for spec in TABLE_SPECS]
    )
    accepted, conflicts = {}, {}
    for spec in TABLE_SPECS:
        first_rows = parts[spec.table].select("row_id", *spec.compared)
        if spec.unanimous:
            conflicting_keys = materialize(
                find_duplicate_keys(first_rows, [spec.key], "versions")
            )
            first_rows = lookup_join(first_rows, conflicting_keys, [spec.key], "anti")
            conflicts[spec.table] = conflicting_keys
        accepted[spec.table] = first_rows
    return accepted, conflicts


def deduplicate_by_row_id(lines: DataFrame) -> DataFrame:
    """Keep one row per ``row_id``, dropping rows where it is null."""
    return lines.where(isnotnull("row_id")).dropDuplicates(["row_id"])


def find_rejected_lines(lines: DataFrame, conflicts: FramesByTable) -> DataFrame:
    """Return each rejected line in full, once per table, ``column_name`` and violated ``rule``."""
    candidates = deduplicate_by_row_id(_find_rejection_candidates(lines, conflicts))
    violations = []
    for spec in TABLE_SPECS:
        rules = _build_line_rules(spec)
        if spec.unanimous:
            versions_column = f"versions_in_{spec.table}"
            conflicting_keys = conflicts[spec.table].withColumnRenamed(
                "versions", versions_column
            )
            candidates = lookup_join(candidates, conflicting_keys, [spec.key], "left")
            rules.append(
                (
                    spec.key,
                    CONFLICT,
                    _passes_line_rules(spec) & (col(versions_column) > 1),
                )
            )
        for column, rule, is_violated in rules:
            labels = {"table_name": spec.table, "column_name": column, "rule": rule}
            violation = struct(
                *(lit(label).alias(name) for name, label in labels.items())
            )
            violations.append(when(is_violated, violation))
    return candidates.select(inline(array_compact(array(*violations))), *lines.columns)


def with_outcomes(
    lines: DataFrame, accepted: FramesByTable, rejected: DataFrame
) -> DataFrame:
    """Deduplicate lines by ``row_id`` and add an outcome column for each table.

    A line that a table neither accepted nor rejected is marked as a duplicate for that table.
    """
    joined = deduplicate_by_row_id(lines).join(
        _resolve_outcomes(accepted, rejected), "row_id", "left"
    )
    return joined.fillna(DUPLICATE, [spec.outcome for spec in TABLE_SPECS])


def _build_line_rules(spec: TableSpec) -> list[tuple[str, str, Column]]:
    """Return the row-level rules, in order, as (column, rule name, violation condition) tuples."""
    key_rules = [(spec.key, NULL_KEY, isnull(spec.key))] if spec.key else []
    limited_columns = [name for name in spec.columns if name in TEXT_LIMITS]
    return key_rules + [
        (name, TOO_LONG, length(name) > TEXT_LIMITS[name]) for name in limited_columns
    ]


def _passes_line_rules(spec: TableSpec) -> Column:
    """Check that a line passes a table's row-level rules, making it eligible for deduplication."""
    first_violation = coalesce(
        *(when(is_violated, rule) for _, rule, is_violated in _build_line_rules(spec))
    )
    return first_violation.isNull()


def _get_first_row_ids(lines: DataFrame) -> DataFrame:
    """Return the lowest ``row_id`` of valid lines, grouped by each table's deduplication columns.

    Each table has its own grouping set, and ``part`` is its index in ``TABLE_SPECS``.
    """
    valid_flags = {
        f"remains_in_{spec.table}": _passes_line_rules(spec) for spec in TABLE_SPECS
    }
    grouping_sets = [
        [flag, *spec.compared] for flag, spec in zip(valid_flags, TABLE_SPECS)
    ]
    grouped = lines.withColumns(valid_flags).groupingSets(
        grouping_sets, *dict.fromkeys(chain(*grouping_sets))
    )
    first_rows = grouped.agg(F.min("row_id").alias("row_id"))
    # A flag is null outside its own grouping set.
    table_index = coalesce(
        *(when(col(flag), index) for index, flag in enumerate(valid_flags))
    )
    return (
        first_rows.withColumn("part", table_index)
        .where(isnotnull("part"))
        .drop(*valid_flags)
    )


def _find_rejection_candidates(lines: DataFrame, conflicts: FramesByTable) -> DataFrame:
    """Return invalid or possibly conflicting lines. Only these are shuffled with all columns."""
    flagged = lines
    conditions = [~_passes_line_rules(spec) for spec in TABLE_SPECS]
    for table, conflicting_keys in conflicts.items():
        flag = f"may_conflict_in_{table}"
        flagged = flag_candidates(flagged, conflicting_keys.drop("versions"), flag)
        conditions.append(col(flag))
    return flagged.where(reduce(or_, conditions)).select(lines.columns)


def _resolve_outcomes(accepted: FramesByTable, rejected: DataFrame) -> DataFrame:
    """Return each table's highest-priority outcome for lines any table accepted or rejected."""
    stored = union_all(
        df.select("row_id", lit(name).alias("table_name"), lit(STORED).alias("verdict"))
        for name, df in accepted.items()
    )
    outcomes = stored.union(rejected.select("row_id", "table_name", "rule"))
    precedence = lit([STORED, NULL_KEY, TOO_LONG, CONFLICT, DUPLICATE])

    def resolve_table_outcome(spec: TableSpec) -> Column:
        is_target_table = col("table_name") == spec.table
        outcome = when(is_target_table, col("verdict")).otherwise(DUPLICATE)
        min_position = F.min(array_position(precedence, outcome)).cast("int")
        return element_at(precedence, min_position).alias(spec.outcome)

    return outcomes.groupBy("row_id").agg(*map(resolve_table_outcome, TABLE_SPECS))
