"""Run a streaming job over all available input and return its output table.

Calling again with the same ``target`` processes only the files added since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tillbook.jobs.ingest import STAGING
from tillbook.jobs.ledger import ORDERS
from tillbook.queries.changes import UNITS_ORDERED
from tillbook.queries.common import (
    ORDER_DATE_SQL,
    STAGED_ORDERS_SQL,
    open_store,
    restore_deliveries,
)
from tillbook.queries.ingest import STAGED_RECORDS
from tillbook.sources.tables import read_table, stream_table
from tillbook.streaming import sales, shop


def stream_csv_import(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest each CSV file into the staging table exactly once, as it arrives."""
    store = open_store(spark, target)
    sales.import_files(restore_deliveries(store, data_dir), store).awaitTermination()
    return store.latest().read(STAGING).drop("record_no")


STREAM_CSV_IMPORT_SQL = f"{STAGED_RECORDS} SELECT * EXCLUDE (record_no) FROM staged"


def stream_orders_ignore(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge a stream of staged order lines into the orders table and return the inserted orders."""
    store = open_store(spark, target)
    store.start_from(data_dir, orders="ledger_orders")
    sales.merge_orders(
        stream_table(spark, data_dir, "sales_raw"), store
    ).awaitTermination()
    return (
        store.latest()
        .read(ORDERS)
        .where(isnotnull(sales.SOURCE_ROW_ID_COLUMN))
        .drop(sales.SOURCE_ROW_ID_COLUMN)
    )


STREAM_ORDERS_IGNORE_SQL = (
    f"FROM ({STAGED_ORDERS_SQL}) ANTI JOIN ledger_orders USING (order_id)"
)


def stream_customer_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally aggregate each customer's order count, total sales and largest order."""
    store = open_store(spark, target)
    sales.aggregate_customer_totals(
        stream_table(spark, data_dir, "ledger_orders"), store
    ).awaitTermination()
    return store.latest().read(sales.CUSTOMER_TOTALS)


STREAM_CUSTOMER_SALES_SQL = """
SELECT customer_name, count(*) AS total_orders, sum(sales) AS total_sales,
       max(sales) AS largest_sales
FROM ledger_orders GROUP BY 1
"""


def stream_monthly_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain deduplicated sales and profit totals by month and region, including late data."""
    store = open_store(spark, target)
    sales.aggregate_monthly_totals(
        stream_table(spark, data_dir, "sales_raw"), store
    ).awaitTermination()
    return store.latest().read(sales.MONTHLY_TOTALS)


STREAM_MONTHLY_SALES_SQL = f"""
SELECT CAST(year(day) AS INTEGER) AS order_year, CAST(month(day) AS INTEGER) AS order_month, region,
       count(*) AS n_lines, sum(sales) AS total_sales, sum(profit) AS total_profit
FROM (SELECT DISTINCT *, {ORDER_DATE_SQL} AS day FROM sales_raw)
WHERE day IS NOT NULL GROUP BY ALL
"""


def stream_stock_levels(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update stock levels of ordered products as items arrive, and flag oversold products."""
    store = open_store(spark, target)
    items = stream_table(spark, data_dir, "incoming_order_items")
    shop.track_stock_levels(
        items, read_table(spark, data_dir, "shop_products"), store
    ).awaitTermination()
    return store.latest().read(shop.STOCK_LEVELS)


STREAM_STOCK_LEVELS_SQL = f"""
SELECT product_id, units_ordered, stock_qty - units_ordered AS stock_left,
       coalesce(stock_left < 0, false) AS oversold
FROM ({UNITS_ORDERED}) JOIN shop_products USING (product_id)
"""


def stream_order_intake(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Track order count, revenue and orders from unknown customers by hour and status."""
    store = open_store(spark, target)
    orders = stream_table(spark, data_dir, "incoming_orders")
    customers = read_table(spark, data_dir, "shop_customers")
    shop.aggregate_order_intake(orders, customers, store).awaitTermination()
    return store.latest().read(shop.ORDER_INTAKE)


STREAM_ORDER_INTAKE_SQL = """
SELECT date_trunc('hour', placed_at) AS hour_start, status, count(*) AS order_count,
       sum(total_amount) AS total_revenue,
       count(o.customer_id) - count(c.customer_id) AS unknown_customer_orders
FROM incoming_orders o LEFT JOIN shop_customers c USING (customer_id)
WHERE placed_at IS NOT NULL GROUP BY 1, 2
"""


def stream_order_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Join the incoming order and item streams into order lines enriched with product names."""
    store = open_store(spark, target)
    orders = stream_table(spark, data_dir, "incoming_orders")
    items = stream_table(spark, data_dir, "incoming_order_items")
    products = read_table(spark, data_dir, "shop_products")
    shop.join_order_lines(orders, items, products, store).awaitTermination()
    return store.latest().read(shop.ORDER_LINES)


STREAM_ORDER_LINES_SQL = """
SELECT batch_id, order_id, customer_id, placed_at, item_id, product_name,
       quantity, i.unit_price, discount_pct
FROM incoming_orders
JOIN incoming_order_items i USING (batch_id, order_id)
JOIN shop_products USING (product_id)
"""
