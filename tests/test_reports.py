"""Test query options and row ordering not covered by the reference SQL comparison."""

from calendar import monthrange
from datetime import date
from decimal import Decimal
from itertools import groupby, product

import pytest

from tests.support import (
    assert_rows_equal,
    create_df,
    in_order,
    collect_sorted_rows,
    run_sql,
)
from tillbook.functions.dates import parse_date
from tillbook.operators.aggregates import is_above_mean
from tillbook.operators.filters import where_equal
from tillbook.plans import customers, sales
from tillbook.queries import all_queries
from tillbook.queries.customers import TOP_CUSTOMERS_SQL
from tillbook.queries.estimates import MONTHLY_SALES_FORECAST_SQL
from tillbook.queries.orders import TOP_RANKS_PER_GROUP_SQL
from tillbook.queries.sales import sales_exploration_report
from tillbook.queries.shop import shop_summary_report


def get_report_sections(report):
    sections = [
        (name, list(rows))
        for name, rows in groupby(report.collect(), lambda row: row.section)
    ]
    assert len(sections) == len(dict(sections))
    return dict(sections)


def test_report_sections_are_contiguous_and_sorted(spark, sample_data):
    sections = get_report_sections(sales_exploration_report(spark, sample_data))
    sections |= get_report_sections(shop_summary_report(spark, sample_data))
    assert [row.label for row in sections["month_sales"]] == [
        *map(str, range(1, 13)),
        None,
    ]
    for name in ("category_profit", "status_revenue"):
        values = [row.figure for row in sections[name]]
        assert values == sorted(values, reverse=True)


def test_parse_date_accepts_only_valid_dates_in_supported_formats(spark):
    valid = dict.fromkeys(["2/9/2016", "02/09/2016", "2-09-2016"], date(2016, 2, 9))
    invalid = [
        "2/29/2015",
        "2/9-2016",
        "2/9/16",
        "2/9/2016 ",
        "2/9/2016\n",
        "2016-02-09",
    ]
    invalid += ["", None]
    expected = {**valid, "2/29/2016": date(2016, 2, 29), **dict.fromkeys(invalid)}
    df = create_df(spark, [(text,) for text in expected], "text string")
    assert dict(df.select("text", parse_date("text")).collect()) == expected


def test_parse_date_matches_calendar_for_every_month_and_day(spark):
    expected = {}
    for year, month, day in product((1900, 2000, 2015, 2016), range(14), range(33)):
        is_valid = 1 <= month <= 12 and 1 <= day <= monthrange(year, month)[1]
        for text in (f"{month}/{day}/{year}", f"{month:02}-{day:02}-{year}"):
            expected[text] = date(year, month, day) if is_valid else None
    df = create_df(spark, [(text,) for text in expected], "text string")
    assert dict(df.select("text", parse_date("text")).collect()) == expected


def test_is_above_mean_does_not_round_mean_up(spark):
    amounts = spark.range(50_000).selectExpr(
        "CAST(if(id = 0, 0.99, 1) AS decimal(10,2)) AS amount"
    )
    assert amounts.where(is_above_mean(amounts, "amount")).count() == 49_999


def test_folding_ignores_case_and_accents_but_not_spaces(spark):
    regions = create_df(
        spark, [("West",), ("wést",), ("West ",), (None,)], "region string"
    )
    assert collect_sorted_rows(where_equal(regions, "region", "West")) == [("West",)]
    assert collect_sorted_rows(where_equal(regions, "region", "West", fold=True)) == [
        ("West",),
        ("wést",),
    ]


@pytest.mark.parametrize(
    "name, options, sql",
    [
        (
            "filter_equals",
            {"table": "sales_raw", "column": "category", "value": "Technology"},
            "FROM sales_raw WHERE category = 'Technology'",
        ),
        (
            "count_rows",
            {"table": "shop_orders", "name": "total_orders"},
            "SELECT count(*) AS total_orders FROM shop_orders",
        ),
        (
            "top_customers",
            {"table": "ledger_orders", "k": 3},
            TOP_CUSTOMERS_SQL.replace("sales_raw", "ledger_orders").replace("10", "3"),
        ),
        (
            "top_ranks_per_group",
            {"ranks": 1500},
            TOP_RANKS_PER_GROUP_SQL.replace("3", "1500"),
        ),
        (
            "monthly_sales_forecast",
            {"horizon": 30},
            MONTHLY_SALES_FORECAST_SQL.replace("13", "31"),
        ),
    ],
    ids=["column", "table", "k", "ranks", "horizon"],
)
def test_queries_respect_parameters(spark, sample_data, name, options, sql):
    result = all_queries()[name](spark, sample_data, **options)
    columns, expected = run_sql(sample_data, sql)
    assert result.columns == columns
    assert_rows_equal(collect_sorted_rows(result), in_order(expected))


def test_duplicate_join_keys_do_not_inflate_sales_without_fan_out(spark):
    schema = "customer_name string, sales decimal(10,2)"
    orders = create_df(
        spark, [("Ana", Decimal(3)), ("Bo", Decimal(5)), ("Cy", Decimal(9))], schema
    )
    customers_df = create_df(
        spark, [("Ana",), ("Ana",), ("Bo",)], "customer_name string"
    )
    assert collect_sorted_rows(
        customers.rank_joined_customers(orders, customers_df)
    ) == [("Ana", 6, 1), ("Bo", 5, 2)]
    without_fan_out = customers.rank_joined_customers(
        orders, customers_df, fan_out=False
    )
    assert collect_sorted_rows(without_fan_out) == [("Ana", 3, 2), ("Bo", 5, 1)]


def test_monthly_sales_can_group_by_year(spark):
    rows = [
        ("3/1/2016", Decimal(1)),
        ("3/1/2015", Decimal(2)),
        ("03-31-2015", Decimal(4)),
    ]
    lines = create_df(spark, rows, "order_date string, sales decimal(10,2)")
    assert sales.monthly_sales(lines).collect() == [(3, 7)]
    assert sales.monthly_sales(lines, by_year=True).collect() == [
        (2015, 3, 6),
        (2016, 3, 1),
    ]
