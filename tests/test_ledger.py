"""Tests that the normalization jobs are idempotent."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import create_df, collect_sorted_rows
from tillbook import Store
from tillbook.errors import TillbookError
from tillbook.jobs import ledger
from tillbook.queries import all_queries
from tillbook.queries.ingest import csv_to_customer_ranking
from tillbook.schemas import ID, LEDGER_ORDERS, TEXT, schema_of
from tillbook.sources.catalog import create_typed_table

COLUMNS = (
    "row_id order_id order_date customer_name product_id product_name sales".split()
)
LINES = [
    (2, "A", "1/2/2016", "Ana", "P1", "Lamp", Decimal(5)),
    (1, "A", "01-02-2016", "Ana", "P2", "Desk", None),
    (1, "A", "01-02-2016", "Ana", "P2", "Desk", None),
    (3, "B", "2/30/2016", None, "P2", "Table", Decimal(7)),
    (4, None, None, "", None, "Pen", Decimal(9)),
]


@pytest.fixture
def lines(spark):
    return create_df(spark, [dict(zip(COLUMNS, line)) for line in LINES], "sales_raw")


def test_normalize_sales_populates_database_and_is_idempotent(spark, store, lines):
    def normalize_and_collect(staged_df):
        summary = collect_sorted_rows(
            ledger.normalize_sales(staged_df, store, "normalized")
        )
        table_names = (ledger.CUSTOMERS, ledger.PRODUCTS, ledger.ORDERS)
        return summary, *(
            collect_sorted_rows(spark.table(f"normalized.{name}"))
            for name in table_names
        )

    normalize_and_collect(lines.where("row_id = 4"))
    summary, customers, products, orders = normalize_and_collect(lines)
    assert summary == [
        ("customers", 5, 3, 0, None),
        ("orders", 5, 2, 1, 7),
        ("products", 5, 1, 4, None),
    ]
    assert [row[:2] for row in customers] == [(1, None), (2, ""), (3, "Ana")]
    assert products == [("P1", "Lamp", None, None)]
    assert [row[:5] for row in orders] == [
        ("A", date(2016, 1, 2), "Ana", "P2", None),
        ("B", None, None, "P2", 7),
    ]
    assert spark.table("normalized.orders").schema == LEDGER_ORDERS
    assert normalize_and_collect(lines.repartition(3)) == (
        summary,
        customers,
        products,
        orders,
    )


def test_load_orders_is_idempotent(store, lines):
    load_metrics = [
        ledger.load_orders(lines, store).progress[ledger.ORDERS] for _ in range(2)
    ]
    assert load_metrics == [
        {"lines_read": 5, "orders_added": 2, "lines_dropped": 3},
        {"lines_read": 5, "orders_added": 0, "lines_dropped": 5},
    ]
    assert store.latest().read(ledger.ORDERS).count() == 2


def test_new_customers_continue_surrogate_key_sequence(store, lines):
    for staged_df in (lines.where("customer_name = 'Ana'"), lines, lines):
        customers_df = ledger.append_new_customers(staged_df, store).read(
            ledger.CUSTOMERS
        )
    assert [row[:2] for row in collect_sorted_rows(customers_df)] == [
        (1, "Ana"),
        (2, None),
        (3, ""),
    ]


@pytest.mark.parametrize(
    "name, table",
    [
        ("load_orders_ignore", ledger.ORDERS),
        ("extend_customer_dim", ledger.CUSTOMERS),
        ("insert_products_validated", "shop_products"),
    ],
)
def test_inserted_rows_stay_flagged_as_new_after_rerun_and_compaction(
    spark, awkward_data, store, name, table
):
    def run_query():
        return collect_sorted_rows(all_queries()[name](spark, awkward_data, store.root))

    first_result = run_query()
    assert {row[-1] for row in first_result} == {True, False}
    assert run_query() == first_result
    store.compact(table)
    assert run_query() == first_result


def test_typed_table_accepts_new_schema_and_reports_constraint_violations(spark, store):
    source_df = create_df(spark, [(1, "long"), (1, "ok")], "a int, b string")
    create_typed_table(source_df, store, "typed", "t", schema_of(a=ID))
    typed_df = create_typed_table(
        source_df, store, "typed", "t", schema_of(a=ID, b=TEXT), ["a"], {"b": 2}
    )
    assert typed_df.dtypes == [("a", "bigint"), ("b", "string")]
    assert collect_sorted_rows(typed_df) == collect_sorted_rows(source_df)
    violations_df = store.latest().read("t_violations")
    assert collect_sorted_rows(violations_df) == [
        ("b_length", "long", 1),
        ("t_pk", "1", 2),
    ]
    assert store.version(1).read("t").count() == 2


def test_table_owned_by_another_store_is_not_overwritten(spark, store, tmp_path):
    create_typed_table(spark.range(1), store, "taken", "t", schema_of(id=ID))
    other_store = Store(spark, str(tmp_path / "other"))
    with pytest.raises(TillbookError, match="does not show a table of"):
        create_typed_table(spark.range(5), other_store, "taken", "t", schema_of(id=ID))
    assert spark.table("taken.t").count() == 1


def test_ranking_pipeline_resumes_without_reimporting(
    spark, awkward_data, store, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ledger, "write_products", raise_connection_error)
        csv_to_customer_ranking(spark, awkward_data, store.root)
    import_version = store.latest()
    assert ledger.CUSTOMERS not in import_version.tables

    rankings = [
        collect_sorted_rows(csv_to_customer_ranking(spark, awkward_data, store.root))
        for _ in range(2)
    ]
    assert rankings[0] == rankings[1] != []
    assert store.latest().number == import_version.number + 1
    assert store.latest().tables["staging"] == import_version.tables["staging"]
