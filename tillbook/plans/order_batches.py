"""Validate order batches. A batch consists of all orders and items with the same ``batch_id``.

All checks are primary or foreign key constraints, and most keys cannot violate them: they either
already exist and are only referenced, or are new and confined to one batch. A single aggregation
finds the remaining *candidate* keys, and only their usages are validated. Only the key columns of
the shop tables are read, and for a small run they are not shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillbook.operators.aggregates import total_by
from tillbook.operators.claims import NEEDS, TAKES, failed_requests
from tillbook.operators.constraints import Constraint, PrimaryKey, Tables
from tillbook.operators.joins import (
    flag_matches,
    get_broadcastable_keys,
    lookup_join,
    filter_by_keys,
)
from tillbook.operators.rows import union_all
from tillbook.rules import FOREIGN_KEYS, PRIMARY_KEYS
from tillbook.sources.scratch import materialize

# ``key_space`` is the index in PRIMARY_KEYS of the primary key that a value belongs to.
_KEY = ["key_space", "key"]


class BatchValidationResult(NamedTuple):
    """The ``batch_id`` and constraint violations of each rolled-back batch."""

    rolled_back: DataFrame
    violations: DataFrame


def find_violations_in_isolation(
    shop_tables: Tables, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Count failing rows (``n_rows``) per batch and ``check_name``, as if each batch ran alone."""
    return _count_violations(_summarize_candidate_keys(shop_tables, orders, items))


def validate_batches_in_sequence(
    shop_tables: Tables, orders: DataFrame, items: DataFrame
) -> BatchValidationResult:
    """Validate batches as if applied sequentially, with earlier commits visible to each batch."""
    key_usage = materialize(_summarize_candidate_keys(shop_tables, orders, items))
    is_insert = col("n_added") > 0

    # An invalid insert always fails its batch, but an earlier batch may supply a missing key.
    invalid_batches = (
        key_usage.where(_is_invalid_insert()).select("batch_id").distinct()
    )
    claims = lookup_join(
        key_usage.where(~col("stored")), invalid_batches, ["batch_id"], "anti"
    ).select(
        col("batch_id").alias("request"),
        *_KEY,
        when(is_insert, TAKES).otherwise(NEEDS).alias("role"),
    )
    rolled_back = materialize(invalid_batches.union(failed_requests(claims)))

    committed_inserts = key_usage.where(is_insert).join(rolled_back, "batch_id", "anti")
    key_owners = committed_inserts.select(*_KEY, col("batch_id").alias("holder"))
    exists_before_batch = col("stored") | (col("holder") < col("batch_id")).eqNullSafe(
        True
    )
    rolled_back_usage = key_usage.join(rolled_back, "batch_id", "semi").join(
        key_owners, _KEY, "left"
    )
    return BatchValidationResult(
        rolled_back,
        _count_violations(rolled_back_usage.withColumn("stored", exists_before_batch)),
    )


def _summarize_candidate_keys(
    shop_tables: Tables, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Return ``stored``, ``n_added`` and ``n_pointing`` per batch and possibly violating key."""
    references = _extract_key_references(orders, "shop_orders").union(
        _extract_key_references(items, "shop_order_items")
    )
    is_insert = col("adds")
    key_stats = references.groupBy(_KEY).agg(
        count_if(is_insert).alias("n_added"),
        (F.min("batch_id") < F.max("batch_id")).alias("shared"),
    )
    existing_keys = union_all(
        shop_tables[rule.table].select(lit(key_space), *rule.columns).toDF(*_KEY)
        for key_space, rule in enumerate(PRIMARY_KEYS)
    )
    existing_keys = filter_by_keys(
        existing_keys, get_broadcastable_keys(references, _KEY)
    )
    needs_validation = ~col("stored") & (col("shared") | (col("n_added") == 0))
    candidates = flag_matches(key_stats, existing_keys, _KEY, "stored").where(
        _is_invalid_insert() | needs_validation
    )
    return (
        lookup_join(references, candidates.select(*_KEY, "stored"), _KEY)
        .groupBy("batch_id", *_KEY, "stored")
        .agg(
            count_if(is_insert).alias("n_added"),
            count_if(~is_insert).alias("n_pointing"),
        )
    )


def _extract_key_references(df: DataFrame, table: str) -> DataFrame:
    """Return one row per primary key or non-null foreign key in the rows destined for ``table``."""

    def build_reference(
        rule: Constraint, primary_key: PrimaryKey, is_insert: bool
    ) -> Column:
        [column] = rule.columns
        return struct(
            lit(PRIMARY_KEYS.index(primary_key)).alias("key_space"),
            col(column).alias("key"),
            lit(is_insert).alias("adds"),
        )

    inserted_keys = [
        build_reference(rule, rule, True)
        for rule in PRIMARY_KEYS
        if rule.table == table
    ]
    referenced_keys = [
        build_reference(rule, rule.parent, False)
        for rule in FOREIGN_KEYS
        if rule.table == table
    ]
    exploded = df.select("batch_id", inline(array(*inserted_keys, *referenced_keys)))
    return exploded.where(col("adds") | isnotnull("key"))


def _is_invalid_insert() -> Column:
    """Check whether an inserted key is duplicated, is null or already exists."""
    n_added = col("n_added")
    return (n_added > 1) | ((n_added == 1) & (isnull("key") | col("stored")))


def _count_violations(key_usage: DataFrame) -> DataFrame:
    """Count the rows that violate a primary or foreign key, per batch and constraint."""
    fk_name_by_parent = {rule.parent: rule.name for rule in FOREIGN_KEYS}
    pk_check_name = get(lit([rule.name for rule in PRIMARY_KEYS]), "key_space")
    fk_check_name = get(
        lit([fk_name_by_parent.get(rule) for rule in PRIMARY_KEYS]), "key_space"
    )
    is_insert = col("n_added") > 0
    violations = key_usage.where(
        _is_invalid_insert() | (~is_insert & ~col("stored"))
    ).select(
        "batch_id",
        when(is_insert, pk_check_name).otherwise(fk_check_name).alias("check_name"),
        when(is_insert, col("n_added")).otherwise(col("n_pointing")).alias("n_rows"),
    )
    return total_by(violations, ["batch_id", "check_name"], "n_rows", "n_rows")


def with_commit_status(df: DataFrame, rolled_back: DataFrame) -> DataFrame:
    """Add a ``committed`` flag that is true unless the row's batch was rolled back."""
    flagged = flag_matches(df, rolled_back, ["batch_id"], "rolled_back")
    return flagged.withColumn("committed", ~col("rolled_back")).drop("rolled_back")


def summarize_batch_outcomes(
    orders: DataFrame, items: DataFrame, rolled_back: DataFrame
) -> DataFrame:
    """Return each batch's ``committed`` flag, committed totals and ``rows_judged``."""
    units = when(isnotnull("product_id"), col("quantity"))
    batch_rows = orders.select("batch_id", lit(1).alias("orders_added")).unionByName(
        items.select(
            "batch_id", lit(1).alias("items_added"), units.alias("units_taken")
        ),
        allowMissingColumns=True,
    )
    metrics = ["orders_added", "items_added", "units_taken"]
    sums = [F.sum(name).alias(name) for name in metrics]
    batch_totals = batch_rows.groupBy("batch_id").agg(
        *sums, count("*").alias("rows_judged")
    )
    is_committed = col("committed")
    committed_metrics = [
        zeroifnull(when(is_committed, col(name))).alias(name) for name in metrics
    ]
    return with_commit_status(batch_totals, rolled_back).select(
        "batch_id", "committed", *committed_metrics, "rows_judged"
    )


def with_order_date(orders: DataFrame) -> DataFrame:
    """Derive ``order_date`` from ``placed_at`` for pending orders, so reruns are deterministic."""
    return orders.withColumn("order_date", col("placed_at").cast("date"))
