"""Reports on the online shop's customers, products, orders and order items."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions import money
from tillbook.operators.aggregates import total_by
from tillbook.operators.filters import where_equal
from tillbook.plans import baskets, shop
from tillbook.sources.tables import read_table


def _read_shop_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, f"shop_{name}") for name in names]


def _read_customers_with_orders(
    spark: SparkSession, data_dir: str, how: str, *columns: str
) -> DataFrame:
    customers, orders = _read_shop_tables(spark, data_dir, "customers", "orders")
    return shop.join_customers_with_orders(customers, orders, how, columns)


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that have a matching customer, with the customer's name."""
    columns = ("order_id", "order_date", "total_amount")
    joined = _read_customers_with_orders(spark, data_dir, "inner", *columns)
    return joined.select(
        "order_id", "order_date", "first_name", "last_name", "total_amount"
    )


JOIN_INNER_SQL = """
SELECT order_id, order_date, first_name, last_name, total_amount
FROM shop_orders JOIN shop_customers USING (customer_id)
"""


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers with their orders, including customers with no orders."""
    columns = ("order_id", "order_date", "status", "total_amount")
    return _read_customers_with_orders(spark, data_dir, "left", *columns)


_CUSTOMER = "shop_customers.customer_id, first_name, last_name"

JOIN_LEFT_SQL = f"""
SELECT {_CUSTOMER}, order_id, order_date, status, total_amount
FROM shop_customers LEFT JOIN shop_orders USING (customer_id)
"""


def join_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders with their customers; customer columns are null for unmatched orders."""
    return _read_customers_with_orders(spark, data_dir, "right", "order_id", "status")


JOIN_RIGHT_SQL = f"""
SELECT {_CUSTOMER}, order_id, status FROM shop_customers RIGHT JOIN shop_orders USING (customer_id)
"""


def join_full_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join customers to orders, keeping unmatched rows from both sides."""
    return _read_customers_with_orders(spark, data_dir, "full", "order_id", "status")


JOIN_FULL_OUTER_SQL = f"""
SELECT {_CUSTOMER}, order_id, status FROM shop_customers FULL JOIN shop_orders USING (customer_id)
"""


def union_outer_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated full outer join of customers and incoming orders.

    Equivalent to the union of the left and right joins, without computing the matches twice.
    """
    customers = read_table(spark, data_dir, "shop_customers")
    incoming_orders = read_table(spark, data_dir, "incoming_orders")
    return shop.join_customers_with_orders(
        customers, incoming_orders, "full", ["order_id", "status"]
    ).distinct()


UNION_OUTER_JOINS_SQL = f"""
SELECT {_CUSTOMER}, order_id, status
FROM shop_customers LEFT JOIN incoming_orders USING (customer_id)
UNION
SELECT {_CUSTOMER}, order_id, status
FROM shop_customers RIGHT JOIN incoming_orders USING (customer_id)
"""


def join_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items with their product names, quantities, prices and discounts."""
    return shop.join_order_items(
        *_read_shop_tables(spark, data_dir, "orders", "order_items", "products")
    )


_ITEMS = """
shop_order_items i JOIN shop_orders USING (order_id) JOIN shop_products p USING (product_id)
"""

JOIN_THREE_WAY_SQL = f"""
SELECT order_id, product_name, quantity, i.unit_price, discount_pct FROM {_ITEMS}
"""


def price_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product as Budget, Mid-Range or Premium by list price."""
    tier = money.price_tier("unit_price").alias("price_tier")
    return read_table(spark, data_dir, "shop_products").select(
        "product_name", "unit_price", tier
    )


_TIER = """CASE WHEN p.unit_price > 3000 THEN 'Premium' WHEN p.unit_price >= 1000 THEN 'Mid-Range'
    WHEN p.unit_price IS NOT NULL THEN 'Budget' END"""

PRICE_TIER_SQL = (
    f"SELECT product_name, unit_price, {_TIER} AS price_tier FROM shop_products p"
)


def delivered_revenue(
    spark: SparkSession, data_dir: str, status: str = shop.DELIVERED_STATUS
) -> DataFrame:
    """Return total revenue from delivered orders, or null if there are none."""
    orders = where_equal(read_table(spark, data_dir, "shop_orders"), "status", status)
    return total_by(orders, [], "total_amount", "total_revenue")


DELIVERED_REVENUE_SQL = """
SELECT sum(total_amount) FILTER (status = 'Delivered') AS total_revenue FROM shop_orders
"""


def conditional_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered orders and orders with any other non-null status."""
    return shop.delivery_counts(read_table(spark, data_dir, "shop_orders"))


CONDITIONAL_COUNTS_SQL = """
SELECT count(*) FILTER (status = 'Delivered') AS delivered_orders,
       count(*) FILTER (status != 'Delivered') AS not_delivered_orders
FROM shop_orders
"""


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and total revenue per status, in descending order of revenue."""
    return shop.status_summary(read_table(spark, data_dir, "shop_orders"))


STATUS_SUMMARY_SQL = """
SELECT status, count(*) AS order_count, sum(total_amount) AS total_revenue FROM shop_orders
GROUP BY ALL ORDER BY 3 DESC NULLS LAST, 1 NULLS FIRST
"""


def avg_price_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean list price per category."""
    prices = shop.category_prices(read_table(spark, data_dir, "shop_products"))
    return prices.select("category", "average_price")


AVG_PRICE_BY_CATEGORY_SQL = """
SELECT category, avg(unit_price) AS average_price FROM shop_products GROUP BY ALL
"""


def having_avg_price(
    spark: SparkSession, data_dir: str, above: Decimal = shop.HIGH_PRICE_THRESHOLD
) -> DataFrame:
    """Return categories whose mean list price exceeds the threshold."""
    prices = shop.category_prices(read_table(spark, data_dir, "shop_products"), above)
    return prices.where("is_costly").select("category", "average_price")


HAVING_AVG_PRICE_SQL = f"FROM ({AVG_PRICE_BY_CATEGORY_SQL}) WHERE average_price > 2000"


def price_range_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum and minimum product price per category."""
    prices = shop.category_prices(read_table(spark, data_dir, "shop_products"))
    price_ranges = prices.select("category", "highest_price", "lowest_price")
    return price_ranges.toDF("category", "most_expensive_product", "cheapest_product")


PRICE_RANGE_BY_CATEGORY_SQL = """
SELECT category, max(unit_price) AS most_expensive_product, min(unit_price) AS cheapest_product
FROM shop_products GROUP BY ALL
"""


def shop_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for the shop as (section, label, figure) rows."""
    return shop.shop_summary_report(
        *_read_shop_tables(spark, data_dir, "orders", "products")
    )


SHOP_SUMMARY_REPORT_SQL = f"""
WITH counts AS ({CONDITIONAL_COUNTS_SQL}),
     statuses AS ({STATUS_SUMMARY_SQL}),
     extremes AS ({PRICE_RANGE_BY_CATEGORY_SQL})
SELECT section, label, CAST(figure AS DOUBLE) AS figure FROM (
    SELECT 'total_orders', CAST(NULL AS VARCHAR), count(*) FROM shop_orders
    UNION ALL SELECT 'delivered_revenue', NULL, * FROM ({DELIVERED_REVENUE_SQL})
    UNION ALL SELECT 'delivered_orders', NULL, delivered_orders FROM counts
    UNION ALL SELECT 'not_delivered_orders', NULL, not_delivered_orders FROM counts
    UNION ALL SELECT 'status_orders', status, order_count FROM statuses
    UNION ALL SELECT 'status_revenue', status, total_revenue FROM statuses
    UNION ALL SELECT 'average_price', * FROM ({AVG_PRICE_BY_CATEGORY_SQL})
    UNION ALL SELECT 'highest_price', category, most_expensive_product FROM extremes
    UNION ALL SELECT 'lowest_price', category, cheapest_product FROM extremes
    UNION ALL SELECT 'costly_category', * FROM ({HAVING_AVG_PRICE_SQL})
) AS report (section, label, figure)
"""


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's recorded total with the sum of its items and report the outcome."""
    return shop.reconcile_order_totals(
        *_read_shop_tables(spark, data_dir, "orders", "order_items")
    )


_VALUE = "CAST(i.unit_price AS DECIMAL(30, 2)) * quantity * (1 - coalesce(discount_pct, 0) * 0.01)"

ORDER_TOTAL_RECONCILIATION_SQL = f"""
SELECT *, CASE WHEN n_items = 0 THEN 'no_items' WHEN total_amount = items_total THEN 'match'
               WHEN total_amount != items_total THEN 'mismatch' ELSE 'unknown' END AS verdict
FROM (
    SELECT order_id, total_amount, count(item_id) AS n_items,
           CASE WHEN count({_VALUE}) = count(*) THEN round(sum({_VALUE}), 2) END AS items_total
    FROM shop_orders LEFT JOIN shop_order_items i USING (order_id)
    GROUP BY 1, 2
)
"""


def revenue_by_category_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivered orders, units and revenue by product category and price tier."""
    tables = _read_shop_tables(spark, data_dir, "orders", "order_items", "products")
    return shop.revenue_by_category_tier(*tables)


REVENUE_BY_CATEGORY_TIER_SQL = f"""
SELECT category, {_TIER} AS price_tier, count(DISTINCT order_id) AS n_orders,
       CAST(sum(quantity) AS BIGINT) AS units, round(sum({_VALUE}), 2) AS revenue
FROM {_ITEMS}
WHERE status = 'Delivered'
GROUP BY 1, 2
"""


def top_products_per_state(
    spark: SparkSession, data_dir: str, ranks: int = 3
) -> DataFrame:
    """Return the top products by delivered revenue in each customer state, including ties."""
    tables = _read_shop_tables(
        spark, data_dir, "customers", "products", "orders", "order_items"
    )
    return shop.top_products_per_state(*tables, k=ranks)


TOP_PRODUCTS_PER_STATE_SQL = f"""
SELECT *, rank() OVER (PARTITION BY state ORDER BY revenue DESC) AS revenue_rank
FROM (
    SELECT state, product_id, product_name, round(sum({_VALUE}), 2) AS revenue
    FROM {_ITEMS} JOIN shop_customers USING (customer_id)
    WHERE status = 'Delivered' AND {_VALUE} IS NOT NULL
    GROUP BY 1, 2, 3
)
QUALIFY revenue_rank <= 3
"""


def shop_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile shop customers and rank them by delivered revenue, including those with no orders."""
    return shop.customer_value(
        *_read_shop_tables(spark, data_dir, "customers", "orders")
    )


SHOP_CUSTOMER_VALUE_SQL = """
SELECT *, rank() OVER (ORDER BY delivered_revenue DESC) AS revenue_rank
FROM (
    SELECT customer_id, count(order_id) AS total_orders,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date,
           coalesce(sum(total_amount) FILTER (status = 'Delivered'), 0) AS delivered_revenue
    FROM shop_customers LEFT JOIN shop_orders USING (customer_id)
    GROUP BY 1
)
"""


def products_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 2
) -> DataFrame:
    """Return product pairs found in at least `min_orders` orders, with confidence and lift."""
    return baskets.products_bought_together(
        *_read_shop_tables(spark, data_dir, "order_items"), min_orders
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT order_id, product_id FROM shop_order_items)
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both,
       a.orders AS orders_a, b.orders AS orders_b,
       orders_both / orders_a AS confidence_a_to_b, orders_both / orders_b AS confidence_b_to_a,
       orders_both * (SELECT count(DISTINCT order_id) FROM baskets) / (orders_a * orders_b) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5 HAVING orders_both >= 2
"""
