"""Tests that cleaning counts all spellings in one scan and canonicalizes each column independently."""

from decimal import Decimal

from tests.support import create_df, collect_sorted_rows, work_done
from tillbook.jobs.analysis_tables import clean_sales
from tillbook.plans.cleaning import CANONICALIZED_COLUMNS, canonicalize_spellings
from tillbook.sources.scratch import materialize

REQUIRED_FIELD_DEFAULTS = {
    "order_id": "A",
    "order_date": "1/2/2016",
    "sales": Decimal(1),
    "profit": Decimal(1),
}


def make_complete_lines(rows):
    return [
        {
            **REQUIRED_FIELD_DEFAULTS,
            **dict(zip(["row_id", *CANONICALIZED_COLUMNS], row)),
        }
        for row in rows
    ]


def test_spellings_are_counted_in_one_scan(spark):
    rows = make_complete_lines(
        (n, "Ana", "West" if n % 3 else "WEST", "Toys") for n in range(100)
    )
    materialized_df = materialize(create_df(spark, rows, "sales_raw"))
    with work_done(spark) as metrics:
        canonicalize_spellings(materialized_df)
    assert metrics["rows_read"] == len(rows)


def test_columns_are_canonicalized_independently_from_distinct_complete_lines(
    spark, store
):
    rows = [
        (1, "west", "WEST", "West"),
        (2, "west", "WEST", None),
        *[(3, "WEST", "wést", " ")] * 5,
        (4, None, "east", ""),
        (5, "", "East", "Toys"),
        (6, None, None, None),
    ]
    incomplete_rows = [
        {"row_id": n, "customer_name": "West", "region": "east"} for n in (7, 7, 8, 9)
    ]
    version = clean_sales(
        create_df(spark, make_complete_lines(rows) + incomplete_rows, "sales_raw"),
        store,
    )
    assert collect_sorted_rows(
        version.read("clean_sales").select("row_id", *CANONICALIZED_COLUMNS)
    ) == [
        (1, "west", "WEST", "West"),
        (2, "west", "WEST", None),
        (3, "west", "WEST", None),
        (4, None, "East", None),
        (5, None, "East", "Toys"),
        (6, None, None, None),
    ]
    assert list(version.progress["clean_sales"].values()) == [14, 5, 3, 6]


def test_empty_input_produces_empty_tables(spark, store):
    version = clean_sales(create_df(spark, [], "sales_raw"), store)
    assert (
        version.read("clean_sales").isEmpty()
        and version.read("incomplete_lines").isEmpty()
    )
    assert list(version.progress["clean_sales"].values()) == [0, 0, 0, 0]
