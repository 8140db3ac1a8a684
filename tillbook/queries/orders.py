"""Compare and rank ledger orders by sales. Orders with null sales rank last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tillbook.operators import aggregates, ranking
from tillbook.sources.tables import read_table


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger_orders")


def _read_order_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_orders(spark, data_dir).select("order_id", "customer_name", "sales")


def above_average_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose sales exceed the exact mean across all orders."""
    orders = _read_orders(spark, data_dir)
    return orders.where(aggregates.is_above_mean(orders, "sales"))


ABOVE_AVERAGE_ORDERS_SQL = """
FROM ledger_orders QUALIFY sales * count(sales) OVER () > sum(sales) OVER ()
"""


def group_max_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest orders per non-null customer name, with ties, via a semi join."""
    return aggregates.group_maxima(
        _read_orders(spark, data_dir), "customer_name", "sales"
    )


GROUP_MAX_ORDERS_SQL = """
FROM ledger_orders
WHERE customer_name IS NOT NULL
QUALIFY sales = max(sales) OVER (PARTITION BY customer_name)
"""


def group_max_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest orders per non-null customer name, with ties, via a correlated subquery."""
    return aggregates.get_group_max_rows_correlated(
        _read_orders(spark, data_dir), "customer_name", "sales"
    )


GROUP_MAX_CORRELATED_SQL = GROUP_MAX_ORDERS_SQL

_ORDER_SALES = "(SELECT order_id, customer_name, sales FROM ledger_orders)"
_LARGEST_FIRST = "ORDER BY sales DESC NULLS LAST"


def row_number_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all orders by descending sales, breaking ties by order ID."""
    order_by = [desc("sales"), "order_id"]
    return ranking.with_row_number(
        _read_order_sales(spark, data_dir), order_by, "row_num"
    )


ROW_NUMBER_GLOBAL_SQL = f"""
SELECT *, row_number() OVER ({_LARGEST_FIRST}, order_id) AS row_num FROM {_ORDER_SALES}
"""


def rank_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all orders by sales, with gaps after ties."""
    return ranking.with_rank(_read_order_sales(spark, data_dir), "sales", "sales_rank")


RANK_GLOBAL_SQL = (
    f"SELECT *, rank() OVER ({_LARGEST_FIRST}) AS sales_rank FROM {_ORDER_SALES}"
)


def dense_rank_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all orders by sales, without gaps after ties."""
    return ranking.with_rank(
        _read_order_sales(spark, data_dir), "sales", "sales_dense_rank", dense=True
    )


DENSE_RANK_GLOBAL_SQL = f"""
SELECT *, dense_rank() OVER ({_LARGEST_FIRST}) AS sales_dense_rank FROM {_ORDER_SALES}
"""


def top_row_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single largest order per customer, breaking ties by order ID."""
    orders = _read_order_sales(spark, data_dir)
    return ranking.top_k_rows(
        orders, ["customer_name"], [desc("sales"), "order_id"], 1, "rn"
    )


TOP_ROW_PER_GROUP_SQL = f"""
SELECT DISTINCT ON (customer_name) *, CAST(1 AS BIGINT) AS rn
FROM {_ORDER_SALES} {_LARGEST_FIRST}, order_id
"""


def top_ranks_per_group(
    spark: SparkSession, data_dir: str, ranks: int = 3
) -> DataFrame:
    """Return each customer's orders with a sales rank of at most `ranks`, including ties."""
    orders = _read_order_sales(spark, data_dir)
    return ranking.top_ranks(orders, ["customer_name"], "sales", ranks, "rnk")


TOP_RANKS_PER_GROUP_SQL = f"""
SELECT *, rank() OVER (PARTITION BY customer_name {_LARGEST_FIRST}) AS rnk
FROM {_ORDER_SALES} QUALIFY rnk <= 3
"""
