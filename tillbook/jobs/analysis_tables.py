"""Build the ``clean_sales`` and ``sales_fact`` analysis tables without modifying staging data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size

from tillbook.errors import ReconciliationError
from tillbook.jobs.ledger import CUSTOMERS
from tillbook.jobs.run_log import logged_run
from tillbook.plans import cleaning, ledger
from tillbook.schemas import LEDGER_CUSTOMERS
from tillbook.sources.scratch import materialize_counted, own_scratch
from tillbook.sources.store import Store, Version

CLEAN_SALES = "clean_sales"
INCOMPLETE_LINES = "incomplete_lines"
SALES_FACT = "sales_fact"


def clean_sales(lines_df: DataFrame, store: Store) -> Version:
    """Overwrite ``clean_sales`` with cleaned lines and quarantine the rest in ``incomplete_lines``.

    Counts of read, duplicate, quarantined and written lines are recorded in the version's progress
    metadata and the run log.
    """
    draft = store.draft()
    with logged_run(store, "clean sales") as metrics, own_scratch(store.spark):
        cleaned_df, distinct_count = materialize_counted(cleaning.clean_lines(lines_df))
        is_complete = size("lacks") == 0
        canonical_df = cleaning.canonicalize_spellings(
            cleaned_df.where(is_complete).drop("lacks")
        )
        metrics["lines_read"] = lines_df.count()
        metrics["lines_repeated"] = metrics["lines_read"] - distinct_count
        metrics["lines_set_aside"] = draft.replace(
            INCOMPLETE_LINES, cleaned_df.where(~is_complete)
        )
        metrics["lines_written"] = draft.replace(CLEAN_SALES, canonical_df)
        draft.progress[CLEAN_SALES] = dict(metrics)
        return draft.publish()


def append_sales_fact(lines_df: DataFrame, store: Store) -> Version:
    """Append new customers to ``customers`` and new lines, with customer IDs, to ``sales_fact``.

    Nothing is published unless the appended lines, joined to ``customers``, reconcile with the
    deduplicated new lines on row count and total sales.
    """
    draft = store.draft()
    with logged_run(store, "extend sales fact") as metrics, own_scratch(store.spark):
        draft.declare(CUSTOMERS, LEDGER_CUSTOMERS)
        new_lines_df = draft.absent_from(SALES_FACT, lines_df, ["row_id"])
        new_customers_df = ledger.build_new_customers(
            new_lines_df, draft.read(CUSTOMERS), arrival="row_id"
        )
        metrics["customers_added"] = draft.append(CUSTOMERS, new_customers_df)
        fact_df = ledger.link_lines_to_customers(new_lines_df, draft.read(CUSTOMERS))
        metrics["lines_added"] = draft.append(SALES_FACT, fact_df)

        joined_df = draft.added(SALES_FACT).join(draft.read(CUSTOMERS), "customer_id")
        staged_totals, stored_totals = (
            df.agg(count("*").alias("lines"), F.sum("sales").alias("sales")).first()
            for df in (ledger.deduplicate_lines(new_lines_df, ["sales"]), joined_df)
        )
        if staged_totals != stored_totals:
            raise ReconciliationError(
                f"{staged_totals} was staged, but {stored_totals} is stored"
            )
        return draft.publish()
