"""Load staged sales lines into database tables that enforce key and string length constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, when

from tillbook.errors import ReconciliationError
from tillbook.functions.dates import parse_date
from tillbook.jobs.ledger import CUSTOMERS, ORDERS, PRODUCTS
from tillbook.jobs.run_log import logged_run
from tillbook.operators.rows import with_counter
from tillbook.plans import declared
from tillbook.plans.declared import TABLE_SPECS, STORED, deduplicate_by_row_id
from tillbook.plans.ledger import build_new_customers
from tillbook.schemas import LEDGER_CUSTOMERS, LEDGER_ORDERS, LEDGER_PRODUCTS
from tillbook.sources.catalog import register_tables
from tillbook.sources.scratch import own_scratch
from tillbook.sources.store import Draft, Store, Version

LINE_OUTCOMES = "line_outcomes"
REFUSED_LINES = "refused_lines"

_SCHEMAS = {
    CUSTOMERS: LEDGER_CUSTOMERS,
    PRODUCTS: LEDGER_PRODUCTS,
    ORDERS: LEDGER_ORDERS,
}


def load_declared_tables(lines_df: DataFrame, store: Store, database: str) -> Version:
    """Load ``customers``, ``products`` and ``orders`` from lines that satisfy their constraints.

    ``line_outcomes`` records each line's outcome per table, and ``refused_lines`` records the
    rejection reasons. All tables are replaced atomically, and only if the three target tables
    match their declared schemas and expected row counts.
    """
    draft = store.draft()
    with logged_run(store, "load declared tables") as metrics, own_scratch(store.spark):
        rows_by_table, conflicts = declared.resolve_keys(lines_df)
        draft.replace(
            CUSTOMERS,
            build_new_customers(deduplicate_by_row_id(rows_by_table[CUSTOMERS])),
        )
        draft.replace(
            PRODUCTS, deduplicate_by_row_id(rows_by_table[PRODUCTS]).drop("row_id")
        )
        metrics["refusals"] = draft.replace(
            REFUSED_LINES, declared.find_rejected_lines(lines_df, conflicts)
        )
        outcomes_df = declared.with_outcomes(
            lines_df, rows_by_table, draft.read(REFUSED_LINES)
        )
        metrics["lines"], accepted_counts = _write_orders_and_outcomes(
            draft, outcomes_df
        )

        for name, schema in _SCHEMAS.items():
            stored_df = draft.read(name)
            actual = stored_df.schema.simpleString(), stored_df.count()
            if actual != (schema.simpleString(), accepted_counts[name]):
                raise ReconciliationError(
                    f"{name} is {actual}, but took {accepted_counts[name]} rows"
                )
        metrics.update(accepted_counts)
        version = draft.publish()
    register_tables(version, database, _SCHEMAS)
    return version


def _write_orders_and_outcomes(
    draft: Draft, outcomes_df: DataFrame
) -> tuple[int, dict[str, int]]:
    """Overwrite both tables in one pass. Return the line count and accepted counts per table."""
    is_stored = {spec.table: col(spec.outcome) == STORED for spec in TABLE_SPECS}
    order_exprs = {name: col(name) for name in LEDGER_ORDERS.names}
    order_exprs["order_date"] = parse_date("order_date")
    outcome_columns = ["row_id", *(spec.outcome for spec in TABLE_SPECS)]
    stored_order_exprs = (
        when(is_stored[ORDERS], expr).alias(name) for name, expr in order_exprs.items()
    )

    observation = Observation()
    count_exprs = [
        count_if(condition).alias(name) for name, condition in is_stored.items()
    ]
    output_df, get_row_count = with_counter(
        outcomes_df.select(*outcome_columns, *stored_order_exprs).observe(
            observation, *count_exprs
        )
    )
    outcomes_target = (LINE_OUTCOMES, outcome_columns)
    orders_target = (ORDERS, LEDGER_ORDERS.names)
    route_index = when(is_stored[ORDERS], 0).otherwise(1)
    draft.forget(ORDERS, LINE_OUTCOMES)
    draft.append_routed(
        output_df, route_index, [[orders_target, outcomes_target], [outcomes_target]]
    )
    return get_row_count(), observation.get
