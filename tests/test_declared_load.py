"""Tests that loading the declared tables limits input scans and assigns edge cases the correct outcomes."""

from datetime import date

import pytest

from tests.support import (
    create_df,
    collect_sorted_rows,
    settings,
    work_done,
    write_data_folder,
)
from tillbook.jobs.declared import load_declared_tables
from tillbook.jobs.run_log import read_runs
from tillbook.sources.tables import read_table

COLUMNS = (
    "row_id",
    "order_id",
    "order_date",
    "customer_name",
    "product_id",
    "product_name",
)
TABLES = ("customers", "products", "orders", "line_outcomes", "refused_lines")


def records(rows):
    return [dict(zip(COLUMNS, row)) for row in rows]


def test_input_is_scanned_at_most_three_times(spark, store, tmp_path):
    rows = [
        (n, f"O{n % 20}", None, f"C{n % 10}", f"P{n % 5}", "Lamp") for n in range(2000)
    ]
    staged_df = read_table(
        spark, write_data_folder(tmp_path, sales_raw=records(rows)), "sales_raw"
    )
    with work_done(spark) as metrics:
        load_declared_tables(staged_df, store, "declared_reads")
    assert len(rows) <= metrics["rows_read"] < 3.5 * len(rows)


@pytest.mark.parametrize(
    "database, threshold", [("odd_small", "10m"), ("odd_large", "-1")]
)
def test_handles_nulls_duplicates_and_overlong_text(
    spark, store, monkeypatch, database, threshold
):
    monkeypatch.setattr("tillbook.operators.key_filter.WORD_BITS", 1)
    # Synthetic value that exceeds the column length limit.
    long_text = "x" * 256
    rows = [
        (1, None, None, None, None, long_text),
        (2, "", "soon", "", "", None),
        (3, "A", "1/2/2016", None, "P", "Pen"),
        (4, "A", "1/3/2016", "", "P", None),
        (5, "B", "1/4/2016", long_text, "P", long_text),
        (6, "B", "1/5/2016", "Ana", "", None),
        (None, "C", None, "Bo", "Q", "Lamp"),
    ]
    staged_df = create_df(spark, records(rows * 2), "sales_raw")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        first_version, rerun_version = (
            load_declared_tables(staged_df, store, database) for _ in range(2)
        )

    assert collect_sorted_rows(rerun_version.read("line_outcomes")) == [
        (1, "stored", "null_key", "null_key"),
        (2, "stored", "stored", "stored"),
        (3, "duplicate", "conflict", "stored"),
        (4, "duplicate", "conflict", "duplicate"),
        (5, "too_long", "too_long", "too_long"),
        (6, "stored", "duplicate", "stored"),
    ]
    rejected_df = rerun_version.read("refused_lines").select(
        "row_id", "table_name", "column_name", "rule"
    )
    assert collect_sorted_rows(rejected_df) == [
        (1, "orders", "order_id", "null_key"),
        (1, "products", "product_id", "null_key"),
        (1, "products", "product_name", "too_long"),
        (3, "products", "product_id", "conflict"),
        (4, "products", "product_id", "conflict"),
        (5, "customers", "customer_name", "too_long"),
        (5, "orders", "customer_name", "too_long"),
        (5, "products", "product_name", "too_long"),
    ]
    assert collect_sorted_rows(spark.table(f"{database}.orders")) == [
        ("", None, "", "", None, None, None),
        ("A", date(2016, 1, 2), None, "P", None, None, None),
        ("B", date(2016, 1, 5), "Ana", "", None, None, None),
    ]
    assert collect_sorted_rows(spark.table(f"{database}.products")) == [
        ("", None, None, None)
    ]
    customers_df = spark.table(f"{database}.customers").select(
        "customer_id", "customer_name"
    )
    assert collect_sorted_rows(customers_df) == [(1, None), (2, ""), (3, "Ana")]
    assert all(
        collect_sorted_rows(first_version.read(name))
        == collect_sorted_rows(rerun_version.read(name))
        for name in TABLES
    )
    expected_counts = {
        "lines": 6,
        "refusals": 8,
        "customers": 3,
        "products": 1,
        "orders": 3,
    }
    assert read_runs(store).first().figures == expected_counts


def test_saturated_bloom_filter_does_not_reject_valid_products(
    spark, store, monkeypatch
):
    monkeypatch.setattr("tillbook.operators.key_filter.WORD_BITS", 1)
    rows = [(n, "A", None, None, f"P{n % 300}", f"Lamp {n}") for n in range(500)]
    version = load_declared_tables(
        create_df(spark, records(rows), "sales_raw"), store, "crowded"
    )
    assert collect_sorted_rows(
        version.read("line_outcomes").select("row_id", "product_outcome")
    ) == [(n, "stored" if 200 <= n < 300 else "conflict") for n in range(500)]
    assert version.read("refused_lines").count() == 400


def test_differing_rows_are_deduplicated_by_row_id(spark, store):
    rows = [(1, "A", None, "Ana", "P", "Pen"), (1, "B", None, "Bo", "Q", "Lamp")]
    version = load_declared_tables(
        create_df(spark, records(rows), "sales_raw"), store, "one_id"
    )
    assert [version.read(name).count() for name in TABLES] == [1, 1, 1, 1, 0]


def test_empty_input_produces_empty_tables(spark, store):
    version = load_declared_tables(create_df(spark, [], "sales_raw"), store, "no_lines")
    assert all(version.read(name).isEmpty() for name in TABLES)
