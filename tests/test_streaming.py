"""Streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import os
import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    create_arrow_table,
    create_df,
    in_order,
    collect_sorted_rows,
    run_sql,
    read_table_rows,
)
from tillbook.errors import TillbookError
from tillbook.jobs import ingest
from tillbook.operators.filters import near_values
from tillbook.queries import streams
from tillbook.schemas import MONEY, TABLES, schema_of
from tillbook.sources.landing import LandingFolder
from tillbook.sources.store import Draft
from tillbook.sources.tables import read_table, stream_table, get_table_path
from tillbook.streaming import sales, shop

# Query name -> (streaming input tables, static input tables).
INPUTS = {
    "stream_orders_ignore": (["sales_raw"], ["ledger_orders"]),
    "stream_customer_sales": (["ledger_orders"], []),
    "stream_monthly_sales": (["sales_raw"], []),
    "stream_stock_levels": (["incoming_order_items"], ["shop_products"]),
    "stream_order_intake": (["incoming_orders"], ["shop_customers"]),
    "stream_order_lines": (
        ["incoming_orders", "incoming_order_items"],
        ["shop_products"],
    ),
}


def add_file(data_dir, table, part_number, rows):
    """Add a Parquet file to a table. Higher part numbers get older modification times."""
    path = Path(get_table_path(data_dir, table), f"part-{part_number}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, TABLES[table]), path)
    os.utime(path, (0, 1.5e9 - part_number * 1e8))


def wait_for_version(query, store, version_number):
    """Wait until a running stream has published the given version and processed all input."""
    deadline = time.monotonic() + 120
    while (
        query.isActive
        and store.latest().number < version_number
        and time.monotonic() < deadline
    ):
        time.sleep(0.2)
    query.processAllAvailable()


def run_with_injected_failure(run_stream, monkeypatch, after_publishing):
    """Fail the stream just before or just after it publishes its next micro-batch."""
    original_publish = Draft.publish

    def failing_publish(draft):
        if not draft.progress:
            return original_publish(draft)
        if after_publishing:
            original_publish(draft)
        raise ConnectionError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the test"
    ):
        patch.setattr(Draft, "publish", failing_publish)
        run_stream()


@pytest.mark.parametrize("name", INPUTS)
def test_stream_matches_sql_with_out_of_order_input_and_restarts(
    spark, sample_data, tmp_path, store, monkeypatch, name
):
    streaming_tables, static_tables = INPUTS[name]
    for table in static_tables:
        add_file(tmp_path, table, 0, read_table_rows(sample_data, table))

    def add_increment(part_number):
        for table in streaming_tables:
            rows = read_table_rows(sample_data, table)
            random.Random(5).shuffle(rows)
            add_file(tmp_path, table, part_number, rows[part_number::3])

    def run_stream():
        return getattr(streams, name)(spark, str(tmp_path), store.root)

    add_increment(0)
    run_with_injected_failure(run_stream, monkeypatch, after_publishing=True)
    add_increment(1)
    run_with_injected_failure(run_stream, monkeypatch, after_publishing=False)
    add_increment(2)

    _, expected = run_sql(sample_data, getattr(streams, f"{name.upper()}_SQL"))
    assert collect_sorted_rows(run_stream()) == in_order(expected)
    assert list(store.latest().progress.values()) == [2]


def test_file_is_imported_only_when_present_and_announced(spark, tmp_path, store):
    landing_dir = tmp_path / "landing"
    contents = ["prize\n0", "price\n1\nN/A", None]
    archive = create_df(
        spark,
        [(n, "a", None, text) for n, text in enumerate(contents)],
        "landing_files",
    )
    landing = LandingFolder(spark, str(landing_dir)).restore(archive)

    def import_and_read_staging():
        sales.import_files(landing, store, schema_of(price=MONEY)).awaitTermination()
        return collect_sorted_rows(
            store.latest().read(ingest.STAGING).select("file_id", "price")
        )

    (landing_dir / "early.csv").write_text("price\n3")
    assert import_and_read_staging() == [(1, 1)]

    (landing_dir / "000000000002.csv").write_text("price\n2")
    os.utime(landing_dir / "000000000002.csv", (0, 1e9))
    landing.announce_new_files()
    assert import_and_read_staging() == [(1, 1), (2, 2), (3, 3)]

    (landing_dir / "000000000000.csv").write_text("price\n0")
    assert (
        import_and_read_staging()
        == import_and_read_staging()
        == [(0, 0), (1, 1), (2, 2), (3, 3)]
    )


def test_stream_can_announce_new_files_automatically(spark, tmp_path, store):
    landing = LandingFolder(spark, str(tmp_path / "landing"))
    query = sales.import_files(
        landing, store, schema_of(price=MONEY), "1 second", announce=True
    )
    try:
        (tmp_path / "monday.csv").write_text("price\n3")
        os.link(tmp_path / "monday.csv", tmp_path / "landing" / "monday.csv")
        wait_for_version(query, store, 1)
    finally:
        query.stop()
    assert collect_sorted_rows(store.latest().read(ingest.STAGING)) == [(1, 1, 3)]


def test_running_stream_ingests_new_files(spark, tmp_path, store):
    order = {"order_id": "A", "customer_name": "Ana"}
    add_file(tmp_path, "ledger_orders", 0, [order])
    orders = stream_table(spark, str(tmp_path), "ledger_orders", files_per_trigger=1)
    query = sales.aggregate_customer_totals(orders, store, every="100 milliseconds")
    try:
        query.processAllAvailable()
        add_file(tmp_path / "next", "ledger_orders", 1, [{**order, "order_id": "B"}])
        relative_path = "ledger_orders.parquet/part-1.parquet"
        os.link(tmp_path / "next" / relative_path, tmp_path / relative_path)
        wait_for_version(query, store, 2)
    finally:
        query.stop()
    assert collect_sorted_rows(store.latest().read(sales.CUSTOMER_TOTALS)) == [
        ("Ana", 2, None, None)
    ]


@pytest.mark.parametrize("few_rows", [0, 100])
def test_late_arriving_first_line_overwrites_order(
    spark, tmp_path, store, monkeypatch, few_rows
):
    monkeypatch.setattr("tillbook.operators.joins.FEW_ROWS", few_rows)
    add_file(tmp_path, "ledger_orders", 0, [("stored", None, "Ana")])
    increments = [
        [(5, "A", None, "second"), (6, "B", None, "first")],
        [(1, "stored", None, "Bo"), (4, "A", None, "first"), (7, "B", None, "second")],
    ]
    for part_number, lines in enumerate(increments):
        add_file(tmp_path, "sales_raw", part_number, lines)
        streams.stream_orders_ignore(spark, str(tmp_path), store.root)
    orders = store.latest().read("orders").select("order_id", "customer_name")
    assert collect_sorted_rows(orders) == [
        ("A", "first"),
        ("B", "first"),
        ("stored", "Ana"),
    ]


def test_very_late_row_does_not_join_against_full_history(
    spark, tmp_path, store, monkeypatch
):
    # Each file holds the orders or items of ten batches, but one item of batch 3 arrives last.
    for file_index in range(20):
        batches = range(10 * file_index, 10 * file_index + 10)
        orders = [(batch, batch) for batch in batches]
        items = [
            (batch, batch, batch, 7) for batch in [*batches, *[3] * (file_index == 19)]
        ]
        add_file(tmp_path, "incoming_orders", -file_index, orders)
        add_file(tmp_path, "incoming_order_items", -file_index, items)
    add_file(tmp_path, "shop_products", 0, [(7, "Lamp")])
    predicates = []

    def near_values_spy(df, column):
        predicates.append(near_values(df, column))
        return predicates[-1]

    monkeypatch.setattr(shop, "near_values", near_values_spy)
    streaming_tables, _ = INPUTS["stream_order_lines"]
    input_streams = [
        stream_table(spark, str(tmp_path), name, files_per_trigger=1)
        for name in streaming_tables
    ]
    products = read_table(spark, str(tmp_path), "shop_products")
    shop.join_order_lines(*input_streams, products, store).awaitTermination()

    version = store.latest()
    lines = version.read(shop.ORDER_LINES).select("batch_id")
    assert collect_sorted_rows(lines) == sorted((batch,) for batch in [*range(200), 3])
    assert len(predicates) == 19
    assert version.read(shop.ARRIVED_ORDERS).where(predicates[-1]).count() == 11


def test_saved_progress_without_checkpoint_raises(spark, empty_data, store):
    draft = store.draft()
    draft.progress["customer_stream"] = 4
    draft.publish()
    with pytest.raises(TillbookError, match="lost its checkpoint"):
        streams.stream_customer_sales(spark, empty_data, store.root)
