"""Customer sales, ranking and retention queries. Customers are identified by exact name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans import customers
from tillbook.plans.ledger import get_first_line_per_order
from tillbook.queries.common import STAGED_ORDERS_SQL
from tillbook.sources.tables import read_table


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger_orders")


_TOTALS = "SELECT customer_name, sum(sales) AS total_sales"
_RANKED_TOTALS = (
    f"{_TOTALS}, rank() OVER (ORDER BY sum(sales) DESC NULLS LAST) AS sales_rank"
)


def rank_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged lines to one per order and rank customers by total sales."""
    lines = read_table(spark, data_dir, "sales_raw")
    orders = get_first_line_per_order(
        lines.select("row_id", "order_id", "customer_name", "sales")
    )
    return customers.rank_customers(orders)


RANK_CUSTOMERS_SQL = f"{_RANKED_TOTALS} FROM ({STAGED_ORDERS_SQL}) GROUP BY 1"


def rank_customers_joined(
    spark: SparkSession, data_dir: str, fan_out: bool = True
) -> DataFrame:
    """Join ledger orders to ledger customers and rank customer names by total sales."""
    ledger_customers = read_table(spark, data_dir, "ledger_customers")
    return customers.rank_joined_customers(
        _read_orders(spark, data_dir), ledger_customers, fan_out
    )


RANK_CUSTOMERS_JOINED_SQL = f"""
{_RANKED_TOTALS} FROM ledger_orders JOIN ledger_customers USING (customer_name) GROUP BY 1
"""


def customer_sales(
    spark: SparkSession, data_dir: str, table: str = "ledger_orders"
) -> DataFrame:
    """Return total sales per customer."""
    return customers.customer_sales(read_table(spark, data_dir, table))


CUSTOMER_SALES_SQL = f"{_TOTALS} FROM ledger_orders GROUP BY 1"


def top_customers(
    spark: SparkSession, data_dir: str, k: int = 10, table: str = "sales_raw"
) -> DataFrame:
    """Return the top ``k`` customers by sales, highest first, using all staged lines by default."""
    top_k = customers.get_top_customers(customer_sales(spark, data_dir, table), k)
    return top_k.withColumnRenamed("total_sales", "total_purchase")


TOP_CUSTOMERS_SQL = """
SELECT customer_name, sum(sales) AS total_purchase FROM sales_raw
GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST LIMIT 10
"""


def bottom_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the bottom ``k`` customers by total ledger sales, lowest first."""
    return customers.get_bottom_customers(customer_sales(spark, data_dir), k)


BOTTOM_CUSTOMERS_SQL = (
    f"{CUSTOMER_SALES_SQL} ORDER BY 2 NULLS FIRST, 1 NULLS FIRST LIMIT 10"
)


def single_order_customers(
    spark: SparkSession, data_dir: str, orders: int = 1
) -> DataFrame:
    """Return customers with exactly the given number of orders (one by default)."""
    return customers.customers_with_order_count(_read_orders(spark, data_dir), orders)


SINGLE_ORDER_CUSTOMERS_SQL = """
SELECT customer_name, count(*) AS total_orders FROM ledger_orders GROUP BY 1 HAVING total_orders = 1
"""


def above_average_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose total sales exceed the mean total per customer."""
    return customers.above_average_customers(_read_orders(spark, data_dir))


_ABOVE_MEAN = "total_sales * count(total_sales) OVER () > sum(total_sales) OVER ()"

ABOVE_AVERAGE_CUSTOMERS_SQL = f"FROM ({CUSTOMER_SALES_SQL}) QUALIFY {_ABOVE_MEAN}"


def customer_insights_report(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return per-customer totals with top, bottom, single-order and above-average flags."""
    return customers.customer_insights_report(_read_orders(spark, data_dir), k)


CUSTOMER_INSIGHTS_REPORT_SQL = f"""
SELECT *,
       row_number() OVER (ORDER BY total_sales DESC NULLS LAST, customer_name NULLS FIRST) <= 10
           AS is_top,
       row_number() OVER (ORDER BY total_sales NULLS FIRST, customer_name NULLS FIRST) <= 10
           AS is_bottom,
       total_orders = 1 AS is_single_order,
       coalesce({_ABOVE_MEAN}, false) AS is_above_average
FROM ({_TOTALS}, count(*) AS total_orders FROM ledger_orders GROUP BY 1)
"""


def customer_sales_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per customer, ignoring case and accents in names."""
    return customers.sales_by_normalized_name(_read_orders(spark, data_dir))


CUSTOMER_SALES_FOLDED_SQL = """
SELECT min(customer_name) AS customer_name, count(DISTINCT customer_name) AS n_spellings,
       count(*) AS total_orders, sum(sales) AS total_sales
FROM ledger_orders o
GROUP BY lower(strip_accents(o.customer_name))
"""


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and sales for customer cohorts defined by first order month."""
    return customers.cohort_retention(_read_orders(spark, data_dir))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH dated AS (
    SELECT *, CAST(date_trunc('month', min(order_date) OVER (PARTITION BY customer_name)) AS DATE)
              AS cohort_month
    FROM ledger_orders WHERE customer_name IS NOT NULL AND order_date IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_name) AS cohort_size FROM dated GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, order_date) AS INTEGER) AS months_since,
       cohort_size, count(DISTINCT customer_name) AS active_customers,
       active_customers / cohort_size AS retention,
       count(*) AS total_orders, sum(sales) AS total_sales
FROM dated JOIN cohorts USING (cohort_month) GROUP BY 1, 2, 3
"""
