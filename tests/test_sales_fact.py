"""Sales lines join to the correct customer without shuffling every line's name and address."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import length

from tests.support import create_df, collect_sorted_rows, settings, write_data_folder
from tests.test_plan_shapes import (
    LARGE_TABLE_CONF,
    get_executed_plan,
    get_shuffle_row_counts,
)
from tillbook.errors import ReconciliationError
from tillbook.jobs.analysis_tables import append_sales_fact
from tillbook.operators.rows import conform_to_schema
from tillbook.plans import ledger
from tillbook.schemas import CUSTOMER_COLUMNS, SALES_RAW


def records(columns, rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def test_customer_join_splits_skew_and_shuffles_lines_without_customer_columns(spark):
    # Some customers differ only in which column is null.
    lines = spark.range(30_000, numPartitions=8).selectExpr(
        "id AS row_id",
        "if(id % 3 = 0, -1, id DIV 3) AS customer_name",
        "if(id % 3 = 1, 'Raba', NULL) AS city",
        "if(id % 3 = 2, 'Raba', NULL) AS state",
    )
    lines = conform_to_schema(lines, SALES_RAW)
    customers = ledger.build_new_customers(lines)
    with settings(spark, {**LARGE_TABLE_CONF, "spark.sql.shuffle.partitions": 64}):
        joined = ledger.link_lines_to_customers(lines, customers)
        assert "skew=true" in get_executed_plan(joined)
        line_shuffles = [
            set(columns)
            for columns, _ in get_shuffle_row_counts(joined)
            if "row_id" in columns
        ]
    assert line_shuffles and all(
        columns.isdisjoint(CUSTOMER_COLUMNS) for columns in line_shuffles
    )


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_append_handles_nulls_empty_strings_and_duplicates(
    spark, store, tmp_path, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(ledger, "_customer_hash", lambda: length("customer_name"))
    existing = records(
        "customer_id customer_name city", [(7, "Ana", "X"), (4, "Ana", "X"), (5,)]
    )
    data_dir = write_data_folder(tmp_path, ledger_customers=existing)
    store.start_from(data_dir, customers="ledger_customers")
    rows = [
        (1, "Ana", "X", None, "1/2/2016"),
        (2, "Ana", None, "X", "2/30/2016"),
        (3, None, None, None, None),
        (4, "", None, None, ""),
        (5, "An", "aX", None, None),
        (6, "Ana", None, "X", None),
    ]
    staged = records("row_id customer_name city state order_date", rows * 2)
    for _ in range(2):
        version = append_sales_fact(create_df(spark, staged, "sales_raw"), store)
        fact_df = version.read("sales_fact").select(
            "row_id", "customer_id", "order_date"
        )
        assert collect_sorted_rows(fact_df) == [
            (1, 4, date(2016, 1, 2)),
            (2, 8, None),
            (3, 5, None),
            (4, 9, None),
            (5, 10, None),
            (6, 8, None),
        ]


def test_distinct_rows_with_same_id_are_not_deduplicated(spark, store):
    def create_staged_df(*rows):
        return create_df(
            spark, records("row_id customer_name sales", rows), "sales_raw"
        )

    with pytest.raises(ReconciliationError):
        append_sales_fact(
            create_staged_df((1, "Ana", Decimal(2)), (1, "Bo", Decimal(2))), store
        )
    version = append_sales_fact(
        create_staged_df((1, "Ana", Decimal(2)), (1, "Ana", Decimal(3))), store
    )
    assert collect_sorted_rows(
        version.read("sales_fact").select("row_id", "sales")
    ) == [(1, 2), (1, 3)]
