"""Insert rows into the shop tables, enforcing their constraints."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.operators.constraints import (
    Constraint,
    PrimaryKey,
    Unique,
    find_violations,
)
from tillbook.operators.rows import conform_to_schema, union_all
from tillbook.plans.inserts import INSERTED, judge_customers, judge_products
from tillbook.rules import SHOP_CONSTRAINTS
from tillbook.sources.scratch import materialize_counted
from tillbook.sources.store import Draft, Store, Version

CUSTOMER_REQUESTS = "customer_requests"
PRODUCT_REQUESTS = "product_requests"


class InsertResult(NamedTuple):
    """Whether an atomic insert succeeded, and any constraint violations that blocked it."""

    accepted: bool
    violations: DataFrame


def insert_customers(requests: DataFrame, store: Store) -> Version:
    """Insert valid requests into ``shop_customers``; see :func:`judge_customers` for the rules."""
    draft = store.draft()
    write_customers(draft, requests)
    return draft.publish()


def insert_products(requests: DataFrame, store: Store) -> Version:
    """Insert valid requests into ``shop_products``, with unknown stock."""
    draft = store.draft()
    write_products(draft, requests)
    return draft.publish()


def write_customers(draft: Draft, requests: DataFrame) -> None:
    """Like :func:`insert_customers`, but write to a draft that the caller publishes."""
    _process_pending_requests(
        requests, draft, "shop_customers", CUSTOMER_REQUESTS, judge_customers
    )


def write_products(draft: Draft, requests: DataFrame) -> None:
    """Like :func:`insert_products`, but write to a draft that the caller publishes."""
    _process_pending_requests(
        requests, draft, "shop_products", PRODUCT_REQUESTS, judge_products
    )


def get_request_outcomes(version: Version, log_name: str) -> DataFrame:
    """Return every request processed so far, with its ``outcome``."""
    return version.read(f"accepted_{log_name}").union(
        version.read(f"refused_{log_name}")
    )


def _process_pending_requests(
    requests: DataFrame,
    draft: Draft,
    table: str,
    log_name: str,
    validate: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Validate unprocessed requests, insert the accepted rows and log every outcome.

    ``refused_<log_name>`` is the quarantine table. Together with ``accepted_<log_name>``, it
    tracks which requests have been processed.
    """
    accepted_table = f"accepted_{log_name}"
    rejected_table = f"refused_{log_name}"
    if accepted_table in draft.tables:
        requests = requests.join(
            get_request_outcomes(draft, log_name), "request_id", "anti"
        )
    validated_df = validate(draft.read(table), requests)
    draft.append_split(
        validated_df,
        col("outcome") == INSERTED,
        into=(accepted_table, validated_df.columns),
        otherwise=(rejected_table, validated_df.columns),
    )
    draft.append(table, draft.added(accepted_table).drop("request_id", "outcome"))


def insert_atomically(
    df: DataFrame,
    store: Store,
    table: str,
    constraints: Sequence[Constraint] = SHOP_CONSTRAINTS,
) -> InsertResult:
    """Insert all rows of ``df``, or none if any row violates a constraint.

    Missing columns are filled with null. Existing rows are not revalidated, except that keys must
    be unique across existing and new rows.
    """
    draft = store.draft()
    existing_tables = {name: draft.read(name) for name in draft.tables}
    new_df = conform_to_schema(df, existing_tables[table].schema)

    def check_constraint(rule: Constraint) -> DataFrame:
        candidate_df = (
            existing_tables[table].union(new_df)
            if isinstance(rule, PrimaryKey | Unique)
            else new_df
        )
        return find_violations({**existing_tables, table: candidate_df}, [rule])

    all_violations = union_all(
        check_constraint(rule) for rule in constraints if rule.table == table
    )
    violations, violation_count = materialize_counted(all_violations)
    if violation_count == 0:
        draft.append(table, new_df)
        draft.publish()
    return InsertResult(violation_count == 0, violations)
