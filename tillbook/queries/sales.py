"""Exploratory queries over all staged order lines, including duplicates and returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import month

from tillbook.functions import dates
from tillbook.operators import aggregates
from tillbook.plans import sales
from tillbook.queries.common import ORDER_DATE_SQL
from tillbook.sources.tables import read_table


def _read_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_raw")


def count_rows(
    spark: SparkSession,
    data_dir: str,
    table: str = "sales_raw",
    name: str = "total_rows",
) -> DataFrame:
    """Count the rows in a table."""
    return aggregates.count_by(read_table(spark, data_dir, table), [], name)


COUNT_ROWS_SQL = "SELECT count(*) AS total_rows FROM sales_raw"


def profile_columns(
    spark: SparkSession, data_dir: str, table: str = "sales_raw"
) -> DataFrame:
    """Return the position, data type and null count of each column in a table."""
    return aggregates.profile(read_table(spark, data_dir, table))


PROFILE_COLUMNS_SQL = """
WITH filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM sales_raw) ON COLUMNS(*) INTO NAME column_name VALUE n
)
SELECT column_name, CAST(ordinal_position AS INTEGER) AS column_position,
       replace(replace(lower(data_type), 'varchar', 'string'), 'integer', 'int') AS data_type,
       (SELECT count(*) FROM sales_raw) - n AS null_count,
       (SELECT count(*) FROM sales_raw) AS total_rows
FROM information_schema.columns JOIN filled USING (column_name)
WHERE table_name = 'sales_raw'
"""


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's date string and extract the month; both are null if parsing fails."""
    parsed_date = dates.parse_date("order_date").alias("parsed_date")
    order_dates = _read_sales_lines(spark, data_dir).select(
        "row_id", "order_date", parsed_date
    )
    return order_dates.withColumn("order_month", month("parsed_date"))


PARSE_DATE_SQL = f"""
SELECT row_id, order_date, {ORDER_DATE_SQL} AS parsed_date, CAST(month({ORDER_DATE_SQL}) AS INTEGER) AS order_month
FROM sales_raw
"""


def extract_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the month (1-12) from each ledger order's date."""
    orders = read_table(spark, data_dir, "ledger_orders")
    return orders.select(
        "order_id", "order_date", month("order_date").alias("order_month")
    )


EXTRACT_MONTH_SQL = """
SELECT order_id, order_date, CAST(month(order_date) AS INTEGER) AS order_month FROM ledger_orders
"""


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per category."""
    return aggregates.total_by(
        _read_sales_lines(spark, data_dir), ["category"], "sales", "total_sales"
    )


SALES_BY_CATEGORY_SQL = (
    "SELECT category, sum(sales) AS total_sales FROM sales_raw GROUP BY ALL"
)


def quantity_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines by quantity."""
    return aggregates.count_by(
        _read_sales_lines(spark, data_dir), ["quantity"], "total_orders"
    )


QUANTITY_FREQUENCY_SQL = (
    "SELECT quantity, count(*) AS total_orders FROM sales_raw GROUP BY ALL"
)


def avg_profit_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean profit per order line in each region."""
    return sales.mean_profit_by(_read_sales_lines(spark, data_dir), "region")


AVG_PROFIT_BY_REGION_SQL = (
    "SELECT region, avg(profit) AS avg_profit FROM sales_raw GROUP BY ALL"
)


def products_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per product name, in descending order of sales."""
    return sales.totals_descending(
        _read_sales_lines(spark, data_dir), "product_name", "sales"
    )


PRODUCTS_BY_SALES_SQL = """
SELECT product_name, sum(sales) AS total_sales FROM sales_raw
GROUP BY ALL ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST
"""


def categories_by_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total profit per category, in descending order of profit."""
    return sales.totals_descending(
        _read_sales_lines(spark, data_dir), "category", "profit"
    )


CATEGORIES_BY_PROFIT_SQL = """
SELECT category, sum(profit) AS total_profit FROM sales_raw
GROUP BY ALL ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST
"""


def best_sub_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single sub-category with the highest total profit."""
    return sales.totals_descending(
        _read_sales_lines(spark, data_dir), "sub_category", "profit"
    ).limit(1)


BEST_SUB_CATEGORY_SQL = """
SELECT sub_category, sum(profit) AS total_profit FROM sales_raw
GROUP BY ALL ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST LIMIT 1
"""


def monthly_sales(
    spark: SparkSession, data_dir: str, by_year: bool = False
) -> DataFrame:
    """Return sales per calendar month, combining all years by default to show seasonality."""
    return sales.monthly_sales(_read_sales_lines(spark, data_dir), by_year)


MONTHLY_SALES_SQL = f"""
SELECT CAST(month({ORDER_DATE_SQL}) AS INTEGER) AS month, sum(sales) AS monthly_sales FROM sales_raw
GROUP BY ALL ORDER BY 1 NULLS FIRST
"""


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales with month-over-month and year-over-year changes."""
    return sales.monthly_sales_trend(_read_sales_lines(spark, data_dir))


MONTHLY_SALES_TREND_SQL = f"""
WITH months AS (
    SELECT date_trunc('month', {ORDER_DATE_SQL}) AS start, sum(sales) AS total FROM sales_raw GROUP BY ALL
)
SELECT CAST(year(m.start) AS INTEGER) AS order_year, CAST(month(m.start) AS INTEGER) AS order_month,
       m.total AS monthly_sales, m.total - a.total AS month_change, m.total - b.total AS year_change
FROM months m
LEFT JOIN months a ON a.start = m.start - INTERVAL 1 MONTH
LEFT JOIN months b ON b.start = m.start - INTERVAL 1 YEAR
WHERE m.start IS NOT NULL
ORDER BY m.start
"""


def sales_profit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize line count, sales and profit overall, by category and by region."""
    return sales.sales_profit_summary(_read_sales_lines(spark, data_dir))


SALES_PROFIT_SUMMARY_SQL = """
SELECT CASE grouping(category, region) WHEN 1 THEN 'category' WHEN 2 THEN 'region'
            ELSE 'overall' END AS breakdown,
       coalesce(category, region) AS label,
       count(*) AS n_lines, sum(sales) AS total_sales, sum(profit) AS total_profit
FROM sales_raw
GROUP BY GROUPING SETS ((), (category), (region))
"""


def discount_profit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize line count, sales, profit and loss-making line count by discount level."""
    return sales.discount_profit_impact(_read_sales_lines(spark, data_dir))


DISCOUNT_PROFIT_IMPACT_SQL = """
SELECT discount, count(*) AS n_lines, sum(sales) AS total_sales, sum(profit) AS total_profit,
       count(*) FILTER (profit < 0) AS loss_lines
FROM sales_raw GROUP BY ALL
"""


def sales_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for the staged lines as (section, label, figure) rows."""
    return sales.sales_exploration_report(_read_sales_lines(spark, data_dir))


SALES_EXPLORATION_REPORT_SQL = f"""
SELECT section, label, CAST(figure AS DOUBLE) AS figure FROM (
    SELECT 'total_rows', NULL, * FROM ({COUNT_ROWS_SQL})
    UNION ALL SELECT 'category_sales', * FROM ({SALES_BY_CATEGORY_SQL})
    UNION ALL SELECT 'category_profit', * FROM ({CATEGORIES_BY_PROFIT_SQL})
    UNION ALL SELECT 'quantity_lines', * FROM ({QUANTITY_FREQUENCY_SQL})
    UNION ALL SELECT 'region_avg_profit', * FROM ({AVG_PROFIT_BY_REGION_SQL})
    UNION ALL SELECT 'month_sales', * FROM ({MONTHLY_SALES_SQL})
    UNION ALL SELECT 'best_sub_category', * FROM ({BEST_SUB_CATEGORY_SQL})
) AS report (section, label, figure)
"""
