"""Validate all declared constraints before loading, and persist the audit results."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from tillbook.operators.aggregates import count_by, total_by
from tillbook.operators.constraints import (
    Constraint,
    Tables,
    find_failing_rows,
    find_violations,
)
from tillbook.operators.rows import conform_to_schema, union_all
from tillbook.plans.order_batches import with_order_date
from tillbook.rules import SHOP_CONSTRAINTS
from tillbook.schemas import INCOMING_TABLE_BY_TARGET
from tillbook.sources.store import Store

VIOLATIONS = "violations"
FAILING_ROWS = "failing_rows"
SUMMARY = "audit_summary"


class AuditResult(NamedTuple):
    """Overall pass/fail status and a per-check summary of checked and failed row counts."""

    passed: bool
    summary: DataFrame


def with_pending_rows(tables: Tables) -> dict[str, DataFrame]:
    """Union each shop table in ``tables`` with all its pending rows."""
    combined_tables = {}
    for name in INCOMING_TABLE_BY_TARGET.keys() & tables.keys():
        existing_df = tables[name]
        pending_df = tables[INCOMING_TABLE_BY_TARGET[name]]
        if name == "shop_orders":
            pending_df = with_order_date(pending_df)
        combined_tables[name] = existing_df.union(
            conform_to_schema(pending_df, existing_df.schema)
        )
    return combined_tables


def run_audit(
    tables: Tables, store: Store, constraints: Sequence[Constraint] = SHOP_CONSTRAINTS
) -> AuditResult:
    """Validate ``tables`` and publish the violations, the failing rows as JSON and the summary.

    Violations are detected using only the constrained columns. Full rows are read afterwards,
    once per table, when the size of the violations side of the join is known.
    """
    draft = store.draft()
    passed = draft.replace(VIOLATIONS, find_violations(tables, constraints)) == 0
    violations_df = draft.read(VIOLATIONS)
    draft.replace(FAILING_ROWS, find_failing_rows(tables, constraints, violations_df))

    checked_counts_df = _count_checked_rows(tables, constraints)
    failed_counts_df = total_by(violations_df, ["check_name"], "n_rows", "rows_failed")
    summary_df = checked_counts_df.join(failed_counts_df, "check_name", "left").fillna(
        0
    )
    draft.replace(SUMMARY, summary_df.withColumn("passed", col("rows_failed") == 0))
    return AuditResult(passed, draft.publish().read(SUMMARY))


def _count_checked_rows(tables: Tables, constraints: Sequence[Constraint]) -> DataFrame:
    """Return each check with its table's row count, counting each table only once."""

    def count_for_table(table_name: str) -> DataFrame:
        check_names = lit(
            [rule.name for rule in constraints if rule.table == table_name]
        )
        count_df = count_by(tables[table_name], [], "rows_checked")
        return count_df.select(explode(check_names).alias("check_name"), "rows_checked")

    return union_all(
        map(count_for_table, dict.fromkeys(rule.table for rule in constraints))
    )
