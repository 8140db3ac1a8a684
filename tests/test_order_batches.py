"""Order batches are applied atomically and idempotently, and match sequential execution."""

from collections import Counter
from datetime import date, datetime
from functools import partial
from unittest.mock import Mock

import pytest

from tests import one_by_one
from tests.support import (
    in_order,
    collect_sorted_rows,
    read_table_rows,
    write_data_folder,
)
from tillbook.jobs import order_batches, run_log
from tillbook.operators import claims
from tillbook.queries import changes
from tillbook.schemas import SHOP_TABLES, TABLES
from tillbook.sources.tables import read_tables

NOON = datetime(2026, 1, 5, 12)


@pytest.fixture(scope="module")
def small_shop(tmp_path_factory):
    """Create a synthetic shop dataset with six batches whose outcomes depend on each other."""
    return write_data_folder(
        tmp_path_factory.mktemp("shop"),
        shop_customers=[{"customer_id": 1, "email": "someone@example.test"}],
        shop_products=[{"product_id": 7, "stock_qty": 3}, {"product_id": 8}],
        shop_orders=[(10, 1)],
        shop_order_items=[(100, 10, 7, 1)],
        incoming_orders=[
            (1, 11, 404, NOON),  # unknown customer
            (3, 11, 1, NOON),  # corrected retry of batch 1
            (4, 11, 1, NOON),  # duplicate of batch 3, with one more order
            (4, 12, 1, NOON),
            (6, 12, None, None),  # id is still available because batch 4 was rejected
        ],
        incoming_order_items=[
            (1, 101, 11, 7, 2),
            (2, 102, 11, 7, 1),  # parent order does not exist yet
            (3, 101, 11, 7, 2),
            (5, 102, 11, 7, 5),  # parent order now exists
            (5, 103, 10, 8, 1),
            (5, 104, None, None, 9),
        ],
    )


def waiting(spark, data_dir):
    return read_tables(
        spark, data_dir, ["incoming_orders", "incoming_order_items"]
    ).values()


def test_tables_log_and_quarantine_match_sequential_reference(spark, data_dir, store):
    expected = one_by_one.apply_batches(data_dir)
    assert (
        collect_sorted_rows(changes.apply_order_batch(spark, data_dir, store.root))
        == expected.log
    )

    version = store.latest()
    violations = changes.order_batch_violations(spark, data_dir, store.root)
    assert collect_sorted_rows(violations) == in_order(expected.violations)
    assert store.latest().number == version.number
    stock = version.read("shop_products").select("product_id", "stock_qty")
    assert dict(stock.collect()) == expected.stock
    for table, quarantine, key, inserted in [
        ("orders", order_batches.ORDER_TABLES.rolled_back, "order_id", expected.orders),
        (
            "order_items",
            order_batches.ITEM_TABLES.rolled_back,
            "item_id",
            expected.items,
        ),
    ]:
        keys = [
            (row[key],) for row in read_table_rows(data_dir, f"shop_{table}") + inserted
        ]
        assert collect_sorted_rows(version.read(f"shop_{table}").select(key)) == sorted(
            keys
        )
        rejected_count = len(read_table_rows(data_dir, f"incoming_{table}")) - len(
            inserted
        )
        assert version.read(quarantine).count() == rejected_count


@pytest.mark.parametrize("folder", ["awkward_data", "empty_data"])
def test_resumed_run_matches_uninterrupted_run(request, spark, folder, store):
    data_dir = request.getfixturevalue(folder)
    applied = one_by_one.apply_batches(data_dir)
    item_counts = Counter(item["product_id"] for item in applied.items)
    pairs = {(item["product_id"], item["order_id"]) for item in applied.items}
    order_counts = Counter(product for product, order in pairs if order is not None)
    expected = in_order(
        (key, qty, item_counts[key], order_counts[key])
        for key, qty in applied.stock.items()
    )

    assert (
        collect_sorted_rows(changes.resume_order_batch(spark, data_dir, store.root))
        == expected
    )
    final_version = store.latest().number
    assert (
        collect_sorted_rows(changes.resume_order_batch(spark, data_dir, store.root))
        == expected
    )
    assert store.latest().number == final_version
    store.compact("shop_order_items", "shop_products")
    assert (
        collect_sorted_rows(changes.resume_order_batch(spark, data_dir, store.root))
        == expected
    )


def test_outcomes_are_unchanged_when_claims_span_multiple_tasks(
    spark, awkward_data, monkeypatch
):
    sweep_spy = Mock(wraps=claims._sweep)
    monkeypatch.setattr(claims, "_sweep", sweep_spy)
    for plan in ("order_batches", "inserts"):
        parallel_failed_requests = partial(claims.failed_requests, claims_per_task=6)
        monkeypatch.setattr(
            f"tillbook.plans.{plan}.failed_requests", parallel_failed_requests
        )

    for query, expected in [
        (changes.apply_order_batch, one_by_one.apply_batches(awkward_data).log),
        (
            changes.insert_customers_validated,
            list(one_by_one.insert_customers(awkward_data)),
        ),
    ]:
        sweep_spy.reset_mock()
        assert collect_sorted_rows(query(spark, awkward_data)) == expected
        assert sweep_spy.called


def test_end_to_end_load_matches_sequential_reference(spark, awkward_data, tmp_path):
    tables = {name: read_table_rows(awkward_data, name) for name in TABLES}
    stock_before = {
        row["product_id"]: row["stock_qty"] for row in tables["shop_products"]
    }
    inserted = []
    for request_id, key, _, outcome in one_by_one.insert_customers(awkward_data):
        if outcome == "inserted":
            tables["shop_customers"].append({"customer_id": key})
            inserted.append(("customers", key, request_id))
    for request in sorted(
        tables["incoming_products"], key=lambda row: row["request_id"]
    ):
        key, price = request["product_id"], request["unit_price"]
        unavailable_keys = {
            None,
            *(row["product_id"] for row in tables["shop_products"]),
        }
        if key not in unavailable_keys and (price is None or price > 0):
            tables["shop_products"].append({"product_id": key})
            inserted.append(("products", key, request["request_id"]))
    applied = one_by_one.apply_batches(write_data_folder(tmp_path, **tables))
    inserted += [("orders", row["order_id"], row["batch_id"]) for row in applied.orders]
    inserted += [
        ("order_items", row["item_id"], row["batch_id"]) for row in applied.items
    ]

    expected = [
        (table, key, "inserted", source, None) for table, key, source in inserted
    ]
    for key, qty in applied.stock.items():
        if qty != stock_before.get(key):
            expected.append(("products", key, "updated", None, qty))
    assert collect_sorted_rows(
        changes.load_waiting_rows(spark, awkward_data)
    ) == in_order(expected)


def test_writes_are_invisible_until_published(spark, small_shop, store):
    before = store.start_from(small_shop, *SHOP_TABLES)
    for step in order_batches.iter_commit_steps(*waiting(spark, small_shop), store):
        assert (store.latest().number > before.number) == (
            step.done == order_batches.PUBLISHED
        )

    after = store.latest()
    assert collect_sorted_rows(
        after.read(order_batches.BATCH_LOG).drop("rows_judged")
    ) == [
        (1, False, 0, 0, 0),
        (2, False, 0, 0, 0),
        (3, True, 1, 1, 2),
        (4, False, 0, 0, 0),
        (5, True, 0, 3, 6),
        (6, True, 1, 0, 0),
    ]
    order_dates = after.added_since("shop_orders", before).select(
        "order_id", "order_date"
    )
    assert collect_sorted_rows(order_dates) == [(11, date(2026, 1, 5)), (12, None)]
    assert collect_sorted_rows(after.read("shop_products").select("stock_qty")) == [
        (-4,),
        (None,),
    ]
    assert collect_sorted_rows(before.read("shop_products").select("stock_qty")) == [
        (3,),
        (None,),
    ]


def test_late_rows_for_processed_batches_are_quarantined(spark, small_shop, store):
    orders, items = waiting(spark, small_shop)
    store.start_from(small_shop, *SHOP_TABLES)
    on_time = orders.where("NOT (batch_id = 4 AND order_id = 12)"), items.where(
        "item_id != 104"
    )
    baseline = order_batches.apply_order_batches(*on_time, store)

    # Resend batch 5 with a different item but the same item count, and batch 2 with a duplicate.
    resent_items = items.where("item_id != 103").union(items.where("batch_id = 2"))
    version = order_batches.apply_order_batches(orders, resent_items, store)
    assert (
        order_batches.apply_order_batches(orders, resent_items, store).number
        == version.number
    )
    assert collect_sorted_rows(
        version.read("late_orders").select("batch_id", "order_id")
    ) == [(4, 12)]
    assert collect_sorted_rows(
        version.read("late_items").select("batch_id", "item_id")
    ) == [(2, 102), (5, 104)]
    assert all(version.tables[name] == baseline.tables[name] for name in SHOP_TABLES)
    assert (
        sum(version.read(name).count() for name in order_batches.ITEM_TABLES[1:])
        == items.count() + 1
    )
    metrics = [run.figures for run in run_log.read_runs(store).collect()]
    assert metrics == [{}, {"rows_late": 3}, {"commits": 1}]
