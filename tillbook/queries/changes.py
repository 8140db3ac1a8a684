"""Shop writes: insert pending rows, apply order batches, update stock and cluster orders by date.

The data directory is never modified. Changes are written as new versions in the target store.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from tillbook.jobs import inserts, order_batches, shop_load, stock
from tillbook.plans.order_batches import find_violations_in_isolation, with_order_date
from tillbook.queries.common import flag_new_rows, open_store
from tillbook.queries.selection import FILTER_DATE_BETWEEN_SQL
from tillbook.schemas import SHOP_TABLES, INCOMING_TABLE_BY_TARGET
from tillbook.sources.clustered import DateClusteredDataset
from tillbook.sources.scratch import new_location
from tillbook.sources.store import Version
from tillbook.sources.tables import read_table, read_tables


def _read_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return list(
        read_tables(
            spark, data_dir, ["incoming_orders", "incoming_order_items"]
        ).values()
    )


def insert_customers_validated(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Insert pending customers, enforcing ID and email constraints, and return each outcome."""
    store = open_store(spark, target)
    store.start_from(data_dir, "shop_customers")
    version = inserts.insert_customers(
        read_table(spark, data_dir, "incoming_customers"), store
    )
    outcomes = inserts.get_request_outcomes(version, inserts.CUSTOMER_REQUESTS)
    return outcomes.select("request_id", "customer_id", "email", "outcome")


def insert_products_validated(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Insert pending products, enforcing ID and price constraints, and return the updated table."""
    store = open_store(spark, target)
    store.start_from(data_dir, "shop_products")
    version = inserts.insert_products(
        read_table(spark, data_dir, "incoming_products"), store
    )
    initial_products = read_table(spark, data_dir, "shop_products")
    return flag_new_rows(version, "shop_products", initial_products, "product_id")


INSERT_PRODUCTS_VALIDATED_SQL = """
SELECT *, false AS is_new FROM shop_products
UNION ALL
SELECT product_id, product_name, category, unit_price, NULL, true
FROM incoming_products ANTI JOIN shop_products USING (product_id)
WHERE product_id IS NOT NULL AND (unit_price > 0) IS NOT FALSE
QUALIFY request_id = min(request_id) OVER (PARTITION BY product_id)
"""


def insert_validated(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Insert pending orders atomically and return any violations that blocked the insert."""
    store = open_store(spark, target)
    store.start_from(data_dir, "shop_customers", "shop_orders")
    orders = with_order_date(read_table(spark, data_dir, "incoming_orders"))
    return inserts.insert_atomically(orders, store, "shop_orders").violations


INSERT_VALIDATED_SQL = """
SELECT 'orders_pk' AS check_name, CAST(order_id AS VARCHAR) AS key_value, count(*) AS n_rows
FROM (SELECT order_id FROM shop_orders UNION ALL SELECT order_id FROM incoming_orders)
GROUP BY order_id HAVING count(order_id) != 1
UNION ALL
SELECT 'orders_customer_fk', CAST(customer_id AS VARCHAR), count(*)
FROM incoming_orders ANTI JOIN shop_customers USING (customer_id)
WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def update_stock(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate pending items and subtract their quantities from each product's stock."""
    store = open_store(spark, target)
    store.start_from(data_dir, "shop_products")
    items = read_table(spark, data_dir, "incoming_order_items")
    return stock.update_stock(items, store).read("shop_products")


# Total units per product across the deduplicated pending items.
UNITS_ORDERED = """
SELECT product_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units_ordered
FROM (SELECT DISTINCT item_id, product_id, quantity FROM incoming_order_items)
WHERE item_id IS NOT NULL GROUP BY 1
"""

UPDATE_STOCK_SQL = f"""
SELECT p.* REPLACE (stock_qty - coalesce(units_ordered, 0) AS stock_qty)
FROM shop_products p LEFT JOIN ({UNITS_ORDERED}) USING (product_id)
"""


def reject_order_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each batch in isolation against the current tables and return its violations."""
    shop_tables = read_tables(spark, data_dir, SHOP_TABLES)
    return find_violations_in_isolation(shop_tables, *_read_batches(spark, data_dir))


REJECT_ORDER_BATCH_SQL = """
SELECT *, count(*) AS n_rows FROM (
    SELECT batch_id, 'orders_pk' AS check_name FROM incoming_orders
    QUALIFY count(order_id) OVER (PARTITION BY batch_id, order_id) != 1
        OR order_id IN (SELECT order_id FROM shop_orders)
    UNION ALL
    SELECT batch_id, 'items_pk' FROM incoming_order_items
    QUALIFY count(item_id) OVER (PARTITION BY batch_id, item_id) != 1
        OR item_id IN (SELECT item_id FROM shop_order_items)
    UNION ALL
    SELECT batch_id, 'orders_customer_fk' FROM incoming_orders
    ANTI JOIN shop_customers USING (customer_id) WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT batch_id, 'items_product_fk' FROM incoming_order_items
    ANTI JOIN shop_products USING (product_id) WHERE product_id IS NOT NULL
    UNION ALL
    SELECT batch_id, 'items_order_fk' FROM incoming_order_items
    ANTI JOIN shop_orders USING (order_id) ANTI JOIN incoming_orders USING (batch_id, order_id)
    WHERE order_id IS NOT NULL
)
GROUP BY 1, 2
"""


def _apply_batches(
    spark: SparkSession, data_dir: str, target: str | None, commits: int
) -> Version:
    store = open_store(spark, target)
    store.start_from(data_dir, *SHOP_TABLES)
    return order_batches.apply_order_batches(
        *_read_batches(spark, data_dir), store, commits
    )


def apply_order_batch(
    spark: SparkSession, data_dir: str, target: str | None = None, commits: int = 1
) -> DataFrame:
    """Apply pending order batches as transactions and return each batch's outcome."""
    log = _apply_batches(spark, data_dir, target, commits).read(order_batches.BATCH_LOG)
    return log.drop("rows_judged")


def order_batch_violations(
    spark: SparkSession, data_dir: str, target: str | None = None, commits: int = 1
) -> DataFrame:
    """Apply pending order batches in sequence and return the violations behind each rollback."""
    return _apply_batches(spark, data_dir, target, commits).read(
        order_batches.BATCH_VIOLATIONS
    )


def resume_order_batch(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Interrupt and resume an order batch run, then return each product's final stock."""
    store = open_store(spark, target)
    store.start_from(data_dir, *SHOP_TABLES)
    version = order_batches.simulate_crash_recovery(
        *_read_batches(spark, data_dir), store
    )
    items = version.read(order_batches.ITEM_TABLES.applied)
    counts = items.groupBy("product_id").agg(
        count("*").alias("items_added"),
        count_distinct("order_id").alias("orders_touched"),
    )
    stocks = version.read("shop_products").select("product_id", "stock_qty")
    return stocks.join(counts, "product_id", "left").fillna(
        0, ["items_added", "orders_touched"]
    )


def load_waiting_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load all pending customers, products and order batches together and return the changes."""
    store = open_store(spark, target)
    store.start_from(data_dir, *SHOP_TABLES)
    version = shop_load.load_waiting_rows(
        read_tables(spark, data_dir, INCOMING_TABLE_BY_TARGET.values()), store
    )
    return shop_load.get_shop_changes(
        version, read_table(spark, data_dir, "shop_products")
    )


def write_date_clustered(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first: date = date(2024, 8, 1),
    last: date = date(2024, 8, 31),
) -> DataFrame:
    """Write shop orders clustered by date, then read a date range from only the relevant files."""
    orders = read_table(spark, data_dir, "shop_orders")
    location = target or new_location(spark, "orders-by-date")
    dataset = DateClusteredDataset(spark, location, orders.schema, "order_date")
    dataset.write(orders)
    return dataset.between(first, last)


WRITE_DATE_CLUSTERED_SQL = FILTER_DATE_BETWEEN_SQL
