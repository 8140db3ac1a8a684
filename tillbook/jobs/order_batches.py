"""Apply order batches as transactions that update orders, items and stock atomically.

Each batch is processed once, using the rows available at that time. ``batch_log`` tracks processed
batches and is published with the tables, so a restart resumes exactly from the last commit.
Every input row is applied, rolled back, or quarantined as late-arriving.
"""

from __future__ import annotations

import itertools
import logging
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, lit, percentile_approx, when

from tillbook.errors import TillbookError
from tillbook.jobs.run_log import logged_run
from tillbook.jobs.stock import decrement_stock
from tillbook.operators.joins import get_broadcastable_keys
from tillbook.operators.rows import union_all
from tillbook.plans import order_batches as plans
from tillbook.schemas import SHOP_TABLES, TABLES
from tillbook.sources.store import Draft, Store, Version

logger = logging.getLogger(__name__)

BATCH_LOG = "batch_log"
BATCH_VIOLATIONS = "batch_violations"
PUBLISHED = "published"


class TargetTables(NamedTuple):
    """Target table names for one record type. All except ``shop`` retain the ``batch_id``."""

    shop: str
    applied: str
    rolled_back: str
    late: str


ORDER_TABLES = TargetTables(
    "shop_orders", "applied_orders", "rolled_back_orders", "late_orders"
)
ITEM_TABLES = TargetTables(
    "shop_order_items", "applied_items", "rolled_back_items", "late_items"
)


class CommitStep(NamedTuple):
    """Progress event: step ``done`` has completed in commit number ``commit`` of ``commits``."""

    commit: int
    commits: int
    done: str


def apply_order_batches(
    orders: DataFrame, items: DataFrame, store: Store, commits: int = 1
) -> Version:
    """Apply all pending batches to the four shop tables in ``store``, in ``batch_id`` order.

    Batches are split across at most ``commits`` versions; with more, a failure loses less work.
    """
    with logged_run(store, "apply order batches") as metrics:
        draft = store.draft()
        if late_count := quarantine_late_rows(draft, orders, items):
            draft.publish()
            metrics["rows_late"] = late_count
        for step in iter_commit_steps(orders, items, store, commits):
            logger.info("%s: commit %d of %d: %s", store.root, *step)
            metrics["commits"] += step.done == PUBLISHED
    return store.latest()


def quarantine_late_rows(draft: Draft, orders: DataFrame, items: DataFrame) -> int:
    """Quarantine rows that arrived after their batch was processed, and return their count.

    Replaying a row is a no-op, but duplicates beyond the number previously received count as late.
    """
    if BATCH_LOG not in draft.tables:
        return 0
    late_count = 0
    for df, targets in ((orders, ORDER_TABLES), (items, ITEM_TABLES)):
        keys = get_broadcastable_keys(df, ["batch_id"])
        matched_df = df.join(draft.read(BATCH_LOG, keys), "batch_id", "semi").select(
            df.columns
        )
        if not matched_df.isEmpty():
            existing_dfs = (
                draft.read(name, keys) for name in targets[1:] if name in draft.tables
            )
            late_df = matched_df.exceptAll(union_all(existing_dfs).select(df.columns))
            late_count += draft.append(targets.late, late_df)
    if late_count:
        logger.warning(
            "%d rows came after their batch was decided and are set aside", late_count
        )
    return late_count


def _get_batch_ids(orders: DataFrame, items: DataFrame) -> DataFrame:
    return orders.select("batch_id").union(items.select("batch_id"))


def iter_commit_steps(
    orders: DataFrame, items: DataFrame, store: Store, commits: int = 1
) -> Iterator[CommitStep]:
    """Run the writes of :func:`apply_order_batches` one by one; callers may stop after any step."""
    version = store.latest()
    if (validated := _validate_pending_batches(version, orders, items)) is None:
        return
    orders, items, validation = validated
    range_filters = _build_batch_range_filters(_get_batch_ids(orders, items), commits)
    for commit, in_range in enumerate(range_filters, start=1):
        draft = Draft(version)
        range_validation = plans.BatchValidationResult(
            *(df.where(in_range) for df in validation)
        )
        for table in _write(
            draft, orders.where(in_range), items.where(in_range), range_validation
        ):
            yield CommitStep(commit, len(range_filters), table)
        version = draft.publish()
        yield CommitStep(commit, len(range_filters), PUBLISHED)


def write_batches(draft: Draft, orders: DataFrame, items: DataFrame) -> None:
    """Apply all pending batches to a draft, so the caller can publish them with other changes."""
    quarantine_late_rows(draft, orders, items)
    if validated := _validate_pending_batches(draft, orders, items):
        for table in _write(draft, *validated):
            logger.info("%s: wrote %s", draft.store.root, table)


def _validate_pending_batches(
    version: Version, orders: DataFrame, items: DataFrame
) -> tuple[DataFrame, DataFrame, plans.BatchValidationResult] | None:
    """Return the pending orders, items and validation result, or None if there is nothing to do."""
    orders = version.absent_from(BATCH_LOG, orders, ["batch_id"])
    items = version.absent_from(BATCH_LOG, items, ["batch_id"])
    if BATCH_LOG in version.tables and _get_batch_ids(orders, items).isEmpty():
        return None
    shop_tables = {name: version.read(name) for name in SHOP_TABLES}
    return orders, items, plans.validate_batches_in_sequence(shop_tables, orders, items)


def _build_batch_range_filters(batch_ids: DataFrame, num_ranges: int) -> list[Column]:
    """Build filters that split the batches into contiguous ranges with similar row counts."""
    boundaries = []
    if num_ranges > 1:
        fractions = [i / num_ranges for i in range(1, num_ranges)]
        quantiles = percentile_approx("batch_id", fractions)
        [(boundaries,)] = batch_ids.agg(array_distinct(quantiles)).collect()
    cumulative_filters = [
        lit(False),
        *(col("batch_id") <= boundary for boundary in boundaries or []),
        lit(True),
    ]
    return [
        current & ~previous
        for previous, current in itertools.pairwise(cumulative_filters)
    ]


def _write(
    draft: Draft,
    orders: DataFrame,
    items: DataFrame,
    validation: plans.BatchValidationResult,
) -> Iterator[str]:
    """Write the results of validated batches, yielding a table name after each write step."""
    for df, input_columns, targets in (
        (plans.with_order_date(orders), orders.columns, ORDER_TABLES),
        (items, items.columns, ITEM_TABLES),
    ):
        commit_targets = [
            (targets.shop, TABLES[targets.shop].names),
            (targets.applied, input_columns),
        ]
        draft.append_routed(
            plans.with_commit_status(df, validation.rolled_back),
            when(col("committed"), 0).otherwise(1),
            [commit_targets, [(targets.rolled_back, input_columns)]],
        )
        draft.declare(targets.late, draft.tables[targets.applied].schema)
        yield targets.shop

    decrement_stock(draft, draft.added(ITEM_TABLES.shop))
    yield "shop_products"

    draft.append(BATCH_VIOLATIONS, validation.violations)
    batch_count = draft.append(
        BATCH_LOG, plans.summarize_batch_outcomes(orders, items, validation.rolled_back)
    )
    draft.progress["batches_decided"] = (
        draft.progress.get("batches_decided", 0) + batch_count
    )
    yield BATCH_LOG


def simulate_crash_recovery(
    orders: DataFrame, items: DataFrame, store: Store
) -> Version:
    """Apply the batches with a simulated mid-commit crash to verify that the store recovers.

    The run is aborted during its last commit, after writing the orders but before the items and
    stock. Readers must still see the previous version; the run is then restarted.
    """
    expected_version = store.latest().number
    for step in iter_commit_steps(orders, items, store, commits=2):
        if step.commit == step.commits:
            break
        expected_version += step.done == PUBLISHED
    if store.latest().number != expected_version:
        raise TillbookError(f"{store.root} shows a version that was never completed")
    return apply_order_batches(orders, items, store)
