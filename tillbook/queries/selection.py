"""Scans, projections and filters. String comparisons are exact by default; nulls never match."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.operators import filters
from tillbook.queries.common import ORDER_DATE_SQL
from tillbook.sources.tables import read_table


def scan_table(
    spark: SparkSession, data_dir: str, table: str = "shop_customers"
) -> DataFrame:
    """Read a full table using its declared schema."""
    return read_table(spark, data_dir, table)


SCAN_TABLE_SQL = "FROM shop_customers"


def project_columns(
    spark: SparkSession,
    data_dir: str,
    table: str = "shop_customers",
    columns: Sequence[str] = ("first_name", "last_name", "city"),
) -> DataFrame:
    """Select the given columns from a table (customer name and city by default)."""
    return read_table(spark, data_dir, table).select(*columns)


PROJECT_COLUMNS_SQL = "SELECT first_name, last_name, city FROM shop_customers"


def distinct_values(
    spark: SparkSession,
    data_dir: str,
    table: str = "shop_products",
    columns: Sequence[str] = ("category",),
) -> DataFrame:
    """Return the distinct values of the given columns (product categories by default)."""
    return project_columns(spark, data_dir, table, columns).distinct()


DISTINCT_VALUES_SQL = "SELECT DISTINCT category FROM shop_products"


def preview_rows(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return the first staged lines in export order, for spot-checking an import."""
    return filters.get_first_n_rows(
        read_table(spark, data_dir, "sales_raw"), "row_id", rows
    )


PREVIEW_ROWS_SQL = "FROM sales_raw ORDER BY row_id LIMIT 10"


def filter_equals(
    spark: SparkSession,
    data_dir: str,
    table: str = "shop_orders",
    column: str = "status",
    value: object = "Delivered",
    fold: bool = False,
) -> DataFrame:
    """Return rows where `column` equals `value` (delivered orders by default)."""
    return filters.where_equal(read_table(spark, data_dir, table), column, value, fold)


FILTER_EQUALS_SQL = "FROM shop_orders WHERE status = 'Delivered'"


def filter_greater_than(
    spark: SparkSession, data_dir: str, bound: Decimal = Decimal(1000)
) -> DataFrame:
    """Return order lines with sales greater than `bound`."""
    return filters.where_above(read_table(spark, data_dir, "sales_raw"), "sales", bound)


FILTER_GREATER_THAN_SQL = "FROM sales_raw WHERE sales > 1000"


def filter_conjunction(
    spark: SparkSession,
    data_dir: str,
    category: str = "Electronics",
    above: Decimal = Decimal(2000),
) -> DataFrame:
    """Return products in the given category whose unit price exceeds the threshold."""
    products = read_table(spark, data_dir, "shop_products")
    return filters.where_all(
        products, col("category") == category, col("unit_price") > above
    )


FILTER_CONJUNCTION_SQL = (
    "FROM shop_products WHERE category = 'Electronics' AND unit_price > 2000"
)


def filter_year(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Return customers who joined in the given year."""
    return filters.where_year(
        read_table(spark, data_dir, "shop_customers"), "join_date", year
    )


FILTER_YEAR_SQL = "FROM shop_customers WHERE year(join_date) = 2024"


def filter_year_and_state(
    spark: SparkSession, data_dir: str, year: int = 2024, state: str = "Maharashtra"
) -> DataFrame:
    """Return customers in the given state who joined in the given year."""
    return filters.where_equal(filter_year(spark, data_dir, year), "state", state)


FILTER_YEAR_AND_STATE_SQL = f"{FILTER_YEAR_SQL} AND state = 'Maharashtra'"


def filter_date_between(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 8, 1),
    last: date = date(2024, 8, 31),
) -> DataFrame:
    """Return shop orders in an inclusive date range."""
    orders = read_table(spark, data_dir, "shop_orders")
    return filters.where_between(orders, "order_date", first, last)


FILTER_DATE_BETWEEN_SQL = (
    "FROM shop_orders WHERE strftime(order_date, '%Y-%m') = '2024-08'"
)


def filter_between_not_equal(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 8, 10),
    last: date = date(2024, 8, 25),
    excluded: str = "Cancelled",
) -> DataFrame:
    """Return shop orders in an inclusive date range whose status is neither null nor `excluded`."""
    return filter_date_between(spark, data_dir, first, last).where(
        col("status") != excluded
    )


FILTER_BETWEEN_NOT_EQUAL_SQL = """
FROM shop_orders
WHERE order_date >= DATE '2024-08-10' AND order_date <= DATE '2024-08-25' AND status != 'Cancelled'
"""


def filter_text_date(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2016, 6, 12),
    last: date = date(2016, 7, 17),
) -> DataFrame:
    """Return staged lines in an inclusive date range, preserving the original date strings."""
    lines = read_table(spark, data_dir, "sales_raw")
    return filters.where_text_date_between(lines, "order_date", first, last)


FILTER_TEXT_DATE_SQL = f"FROM sales_raw WHERE {ORDER_DATE_SQL} BETWEEN DATE '2016-06-12' AND DATE '2016-07-17'"


def filter_any_null(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ("sales", "profit")
) -> DataFrame:
    """Return staged lines with a null in any of the given columns."""
    return filters.where_any_null(read_table(spark, data_dir, "sales_raw"), columns)


FILTER_ANY_NULL_SQL = "FROM sales_raw WHERE sales IS NULL OR profit IS NULL"


def loss_making_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged lines with negative profit."""
    return read_table(spark, data_dir, "sales_raw").where(col("profit") < 0)


LOSS_MAKING_LINES_SQL = "FROM sales_raw WHERE profit < 0"
