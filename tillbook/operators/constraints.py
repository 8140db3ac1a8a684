"""Table constraints, validated over whole tables instead of row by row.

Rows are aggregated to one count per value before any join, so a hot key costs no more than a rare
one.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    octet_length,
    struct,
    to_json,
    when,
    zeroifnull,
)

from tillbook.operators.aggregates import count_by, find_duplicate_keys
from tillbook.operators.filters import any_null
from tillbook.operators.joins import lookup_join
from tillbook.operators.key_filter import sparse_lookup_join
from tillbook.operators.rows import union_all

Tables = Mapping[str, DataFrame]

# Broadcast a constraint's violating values if their estimated hash table is at most this large.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_BYTES_PER_ENTRY = 100


@dataclass(frozen=True)
class Constraint(ABC):
    """A named constraint on one or more columns of a table."""

    name: str
    table: str
    columns: tuple[str, ...]

    @abstractmethod
    def violations(self, tables: Tables) -> DataFrame:
        """Return the violating values of ``columns``, with their row counts as ``n_rows``."""

    def key_value(self) -> Column:
        """Serialize ``columns`` to one string, so all constraints share an output schema."""
        is_composite = len(self.columns) > 1
        value = to_json(struct(*self.columns)) if is_composite else col(self.columns[0])
        return value.cast("string").alias("key_value")


class PrimaryKey(Constraint):
    """Require a unique key with no null columns."""

    def violations(self, tables: Tables) -> DataFrame:
        counts = count_by(tables[self.table], self.columns, "n_rows")
        return counts.where((col("n_rows") > 1) | any_null(self.columns))


class Unique(Constraint):
    """Require unique values. Rows with a null in any key column are ignored."""

    def violations(self, tables: Tables) -> DataFrame:
        non_null_df = tables[self.table].where(~any_null(self.columns))
        return find_duplicate_keys(non_null_df, self.columns, "n_rows")


@dataclass(frozen=True)
class ForeignKey(Constraint):
    """Require each value to match a primary key in the parent table. Nulls are allowed."""

    parent: PrimaryKey

    def violations(self, tables: Tables) -> DataFrame:
        child_keys = count_by(
            tables[self.table].where(~any_null(self.columns)), self.columns, "n_rows"
        )
        parent_keys = (
            tables[self.parent.table].select(*self.parent.columns).toDF(*self.columns)
        )
        return child_keys.join(parent_keys.distinct(), list(self.columns), "anti")


class RowConstraint(Constraint):
    """A constraint evaluated independently for each row."""

    @abstractmethod
    def broken(self) -> Column:
        """Return a predicate that is true for violating rows and false or null otherwise."""

    def violations(self, tables: Tables) -> DataFrame:
        return count_by(tables[self.table].where(self.broken()), self.columns, "n_rows")


class NotNull(RowConstraint):
    """Require the columns to be non-null."""

    def broken(self) -> Column:
        return any_null(self.columns)


@dataclass(frozen=True)
class Check(RowConstraint):
    """Require that a SQL condition is never false. As in SQL, a null result passes."""

    condition: str

    def broken(self) -> Column:
        return ~expr(self.condition)


def find_violations(tables: Tables, constraints: Sequence[Constraint]) -> DataFrame:
    """Return ``check_name``, ``key_value`` and ``n_rows`` per violation; empty if all checks pass."""
    return union_all(
        constraint.violations(tables).select(
            lit(constraint.name).alias("check_name"), constraint.key_value(), "n_rows"
        )
        for constraint in constraints
    )


def find_failing_rows(
    tables: Tables, constraints: Sequence[Constraint], violations: DataFrame
) -> DataFrame:
    """Return the source rows for materialized ``violations`` as JSON, once per failed check.

    Checks with few violations share one scan of their table. Every other check pre-filters the
    table with a Bloom filter, so only candidate rows are shuffled. Tables that pass all their
    checks are not read.
    """
    entry_bytes = zeroifnull(octet_length("key_value")) + _BYTES_PER_ENTRY
    bytes_by_check = dict(
        violations.groupBy("check_name").agg(F.sum(entry_bytes)).collect()
    )
    violated = [c for c in constraints if c.name in bytes_by_check]

    def get_violating_keys(constraint: Constraint) -> DataFrame:
        return violations.where(col("check_name") == constraint.name).select(
            "key_value"
        )

    def format_failures(
        df: DataFrame, table: str, check_names: Sequence[Column]
    ) -> DataFrame:
        row_json = to_json(
            struct(*tables[table].columns), {"ignoreNullFields": "false"}
        )
        check_name = explode(array(*check_names).cast("array<string>")).alias(
            "check_name"
        )
        exploded = df.select(
            check_name, lit(table).alias("table_name"), row_json.alias("row")
        )
        return exploded.where(isnotnull("check_name"))

    def find_with_broadcast(table: str) -> DataFrame:
        broadcastable = [
            c
            for c in violated
            if c.table == table and bytes_by_check[c.name] <= MAX_BROADCAST_BYTES
        ]
        df = tables[table] if broadcastable else tables[table].limit(0)
        check_names = []
        for index, constraint in enumerate(broadcastable):
            flag_col = f"_fails_{index}"
            violating_keys = broadcast(
                get_violating_keys(constraint).withColumn(flag_col, lit(True))
            )
            keyed = df.select("*", constraint.key_value())
            df = lookup_join(keyed, violating_keys, ["key_value"], "left").drop(
                "key_value"
            )
            check_names.append(when(col(flag_col), constraint.name))
        return format_failures(df, table, check_names)

    def find_with_bloom_filter(constraint: Constraint) -> DataFrame:
        keyed = tables[constraint.table].select("*", constraint.key_value())
        df = sparse_lookup_join(
            keyed, get_violating_keys(constraint), ["key_value"], "semi"
        )
        return format_failures(df, constraint.table, [lit(constraint.name)])

    oversized = [c for c in violated if bytes_by_check[c.name] > MAX_BROADCAST_BYTES]
    table_names = dict.fromkeys(c.table for c in constraints)
    return union_all(
        [
            *map(find_with_broadcast, table_names),
            *map(find_with_bloom_filter, oversized),
        ]
    )
