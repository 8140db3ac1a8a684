"""Test inserts, stock updates, audits and date partitioning."""

import json
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests import one_by_one
from tests.support import (
    get_final_plan,
    create_df,
    collect_sorted_rows,
    settings,
    read_table_rows,
)
from tillbook.jobs import audit, inserts
from tillbook.jobs.stock import update_stock
from tillbook.operators.constraints import ForeignKey, PrimaryKey, Unique
from tillbook.queries import changes, integrity
from tillbook.schemas import SHOP_TABLES
from tillbook.sources.clustered import DateClusteredDataset


def test_customer_insert_outcomes_match_sequential_reference(spark, data_dir, store):
    expected = list(one_by_one.insert_customers(data_dir))
    assert (
        collect_sorted_rows(
            changes.insert_customers_validated(spark, data_dir, store.root)
        )
        == expected
    )

    existing = [
        (row["customer_id"], row["email"])
        for row in read_table_rows(data_dir, "shop_customers")
    ]
    inserted = [
        (key, email) for _, key, email, outcome in expected if outcome == "inserted"
    ]
    customers = store.latest().read("shop_customers")
    assert collect_sorted_rows(customers.select("customer_id", "email")) == sorted(
        existing + inserted
    )


@pytest.mark.parametrize(
    "query", [changes.insert_customers_validated, changes.insert_products_validated]
)
def test_insert_requests_are_idempotent(spark, awkward_data, store, query):
    def run_and_snapshot():
        query(spark, awkward_data, store.root)
        version = store.latest()
        return {
            name: collect_sorted_rows(version.read(name)) for name in version.tables
        }

    assert run_and_snapshot() == run_and_snapshot()


def test_rejected_products_are_stored_with_violated_constraint(
    spark, empty_data, store
):
    store.start_from(empty_data, "shop_products")
    prices = [
        (5, Decimal(-50)),
        (5, None),
        (5, Decimal(1)),
        (None, Decimal(1)),
        (6, Decimal(0)),
    ]
    rows = [
        (request_id, key, "Lamp", None, price)
        for request_id, (key, price) in enumerate(prices)
    ]
    version = inserts.insert_products(
        create_df(spark, rows, "incoming_products"), store
    )
    assert collect_sorted_rows(version.read("shop_products")) == [
        (5, "Lamp", None, None, None)
    ]
    assert collect_sorted_rows(
        version.read("refused_product_requests").select("request_id", "outcome")
    ) == [
        (0, "price_positive"),
        (2, "products_pk"),
        (3, "products_pk"),
        (4, "price_positive"),
    ]


def test_atomic_insert_rejects_all_rows_if_one_is_invalid(spark, awkward_data, store):
    before = store.start_from(awkward_data, *SHOP_TABLES)

    def insert(*rows):
        orders = create_df(spark, rows, "order_id int, customer_id int")
        return inserts.insert_atomically(orders, store, "shop_orders")

    rejected = insert((900, 1), (901, 404))
    assert not rejected.accepted
    assert collect_sorted_rows(rejected.violations) == [
        ("orders_customer_fk", "404", 1)
    ]
    assert store.latest().number == before.number

    assert insert((900, 1)).accepted
    inserted = store.latest().added_since("shop_orders", before)
    assert collect_sorted_rows(inserted) == [(900, 1, None, None, None)]


def test_duplicate_items_decrement_stock_once(spark, store):
    draft = store.draft()
    products = create_df(spark, [{"product_id": 7, "stock_qty": 3}], "shop_products")
    draft.replace("shop_products", products)
    draft.publish()

    def update_and_get_stock(*items):
        version = update_stock(create_df(spark, items, "shop_order_items"), store)
        return version.read("shop_products").first().stock_qty

    assert update_and_get_stock((1, 10, 7, 2), (1, 11, 7, 2), (None, 10, 7, 50)) == 1
    assert update_and_get_stock((1, 10, 7, 2), (2, 10, 7, 4)) == -3


def test_audit_stores_each_failing_row_with_check_name(spark, awkward_data, store):
    summary = integrity.shop_integrity_audit(spark, awkward_data, store.root).collect()
    failing_rows = store.latest().read(audit.FAILING_ROWS).collect()
    failure_counts = {check.check_name: check.rows_failed for check in summary}
    assert Counter(row.check_name for row in failing_rows) == failure_counts
    invalid_products = [
        json.loads(row.row)
        for row in failing_rows
        if row.check_name == "price_positive"
    ]
    assert all(product["unit_price"] <= 0 for product in invalid_products)


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10_000])
def test_composite_key_constraints(spark, store, monkeypatch, max_broadcast_bytes):
    monkeypatch.setattr(
        "tillbook.operators.constraints.MAX_BROADCAST_BYTES", max_broadcast_bytes
    )
    primary_key = PrimaryKey("key", "parent", ("a", "b"))
    foreign_key = ForeignKey("link", "child", ("x", "y"), primary_key)
    constraints = [primary_key, Unique("unique", "parent", ("a", "b")), foreign_key]
    tables = {
        "parent": create_df(
            spark, [(1, 1), (1, 1), (1, 2), (1, None), (1, None)], "a int, b int"
        ),
        "child": create_df(spark, [(1, 2), (2, 1), (2, None)], "x int, y int"),
    }
    result = audit.run_audit(tables, store, constraints)
    assert not result.passed
    counts = collect_sorted_rows(result.summary.drop("passed"))
    assert counts == [("key", 5, 4), ("link", 3, 1), ("unique", 5, 2)]
    assert store.latest().read(audit.FAILING_ROWS).count() == 7


def test_date_range_query_prunes_month_partitions(spark, tmp_path):
    days = [None, *(date(2024, 1, 1) + timedelta(offset) for offset in range(366))]
    orders = create_df(spark, list(enumerate(days)), "order_id int, order_date date")
    dataset = DateClusteredDataset(
        spark, str(tmp_path / "by_date"), orders.schema, "order_date"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert dataset.write(orders) == len(days)

    # Corrupt the files in the other month partitions so that reading any of them fails.
    for path in tmp_path.rglob("*.parquet"):
        if not path.parent.name.endswith(("202402", "202403")):
            path.write_bytes(b"not Parquet")
    result = dataset.between(date(2024, 2, 28), date(2024, 3, 1))
    assert collect_sorted_rows(result) == [
        (order_id, days[order_id]) for order_id in (59, 60, 61)
    ]
    assert "GreaterThanOrEqual(order_date,2024-02-28)" in get_final_plan(result)
