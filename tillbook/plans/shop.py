"""Analytical queries over the shop's customers, products, orders and order items."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    lit,
    when,
    zeroifnull,
)

from tillbook.functions.money import (
    item_value,
    price_tier,
    round_to_cents,
    unrounded_mean,
)
from tillbook.operators.aggregates import rollup_by_dimension
from tillbook.operators.filters import where_equal
from tillbook.operators.joins import parent_child_join
from tillbook.operators.ranking import rank_totals, top_ranks
from tillbook.plans.report import Section, build_report

DELIVERED_STATUS = "Delivered"

# A category is flagged ``is_costly`` if its mean list price exceeds this threshold.
HIGH_PRICE_THRESHOLD = Decimal(2000)


def join_customers_with_orders(
    customers: DataFrame, orders: DataFrame, how: str, order_columns: Sequence[str]
) -> DataFrame:
    """Join customer IDs and names to the selected order columns, using join type ``how``."""
    customer_names = customers.select("customer_id", "first_name", "last_name")
    order_details = orders.select("customer_id", *order_columns)
    return parent_child_join(customer_names, order_details, "customer_id", how)


def join_order_items(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return items that match an order and a product, with the product name and item price."""
    product_names = products.select("product_id", "product_name")
    enriched_items = items.join(orders, "order_id", "semi").join(
        product_names, "product_id"
    )
    return enriched_items.select(
        "order_id", "product_name", "quantity", "unit_price", "discount_pct"
    )


def status_summary(orders: DataFrame) -> DataFrame:
    """Return ``order_count`` and ``total_revenue`` per status, sorted by revenue descending."""
    totals = orders.groupBy("status").agg(
        count("*").alias("order_count"), F.sum("total_amount").alias("total_revenue")
    )
    return totals.orderBy(desc("total_revenue"), "status")


def delivery_counts(orders: DataFrame) -> DataFrame:
    """Count delivered and undelivered orders, excluding orders with a null status."""
    is_delivered = col("status") == DELIVERED_STATUS
    return orders.agg(
        count_if(is_delivered).alias("delivered_orders"),
        count_if(~is_delivered).alias("not_delivered_orders"),
    )


def category_prices(
    products: DataFrame, threshold: Decimal = HIGH_PRICE_THRESHOLD
) -> DataFrame:
    """Return mean, max and min list price per category, flagging means above ``threshold``."""
    return products.groupBy("category").agg(
        unrounded_mean("unit_price").alias("average_price"),
        F.max("unit_price").alias("highest_price"),
        F.min("unit_price").alias("lowest_price"),
        (F.sum("unit_price") > count("unit_price") * threshold).alias("is_costly"),
    )


def shop_summary_report(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Build a report of the shop's key metrics, scanning each table once."""
    is_delivered = col("status") == DELIVERED_STATUS
    status_totals = orders.groupBy("status").agg(
        count("*").alias("orders"),
        F.sum("total_amount").alias("revenue"),
        when(is_delivered, F.sum("total_amount")).alias("delivered_revenue"),
        count_if(is_delivered).alias("delivered"),
        count_if(~is_delivered).alias("not_delivered"),
    )
    prices = category_prices(products).withColumnRenamed("category", "label")
    count_columns = ["orders", "delivered", "not_delivered"]
    metrics = rollup_by_dimension(status_totals, ["status"], count_columns).unionByName(
        prices.withColumn("breakdown", lit("category")), allowMissingColumns=True
    )
    filters = {
        name: col("breakdown") == name for name in ("overall", "status", "category")
    }
    sections = [
        Section("total_orders", filters["overall"], "orders"),
        Section("delivered_revenue", filters["overall"], "delivered_revenue"),
        Section("delivered_orders", filters["overall"], "delivered"),
        Section("not_delivered_orders", filters["overall"], "not_delivered"),
        Section("status_orders", filters["status"], "orders"),
        Section("status_revenue", filters["status"], "revenue"),
        Section("average_price", filters["category"], "average_price"),
        Section("highest_price", filters["category"], "highest_price"),
        Section("lowest_price", filters["category"], "lowest_price"),
        Section("costly_category", col("is_costly"), "average_price"),
    ]
    return build_report(metrics, sections)


def reconcile_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compare each order's ``total_amount`` with the sum of its item values, rounded to cents.

    The ``verdict`` is ``no_items``, ``unknown`` (an amount is null), ``match`` or ``mismatch``.
    """
    has_no_nulls = count("value") == count("*")
    item_totals = (
        items.withColumn("value", item_value())
        .groupBy("order_id")
        .agg(
            count("*").alias("n_items"),
            when(has_no_nulls, round_to_cents(F.sum("value"))).alias("items_total"),
        )
    )
    totals_match = col("total_amount") == col("items_total")
    verdict = (
        when(isnull("n_items"), "no_items")
        .when(totals_match, "match")
        .when(~totals_match, "mismatch")
        .otherwise("unknown")
    )
    joined = orders.select("order_id", "total_amount").join(
        item_totals, "order_id", "left"
    )
    return joined.withColumns({"verdict": verdict, "n_items": zeroifnull("n_items")})


def revenue_by_category_tier(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate delivered orders, units and revenue by product category and list price tier."""
    tiers = products.select(
        "product_id", "category", price_tier("unit_price").alias("price_tier")
    )
    return (
        items.join(where_equal(orders, "status", DELIVERED_STATUS), "order_id", "semi")
        .join(tiers, "product_id")
        .groupBy("category", "price_tier")
        .agg(
            count_distinct("order_id").alias("n_orders"),
            F.sum("quantity").alias("units"),
            round_to_cents(F.sum(item_value())).alias("revenue"),
        )
    )


def top_products_per_state(
    customers: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    k: int = 3,
) -> DataFrame:
    """Return the top ``k`` products by delivered revenue per customer state, including ties."""
    states = customers.select("customer_id", "state")
    delivered_orders = where_equal(orders, "status", DELIVERED_STATUS).join(
        states, "customer_id"
    )
    revenues = (
        items.dropna(subset=["quantity", "unit_price"])
        .join(delivered_orders, "order_id")
        .groupBy("state", "product_id")
        .agg(round_to_cents(F.sum(item_value())).alias("revenue"))
        .join(products, "product_id")
        .select("state", "product_id", "product_name", "revenue")
    )
    return top_ranks(revenues, ["state"], "revenue", k, "revenue_rank")


def customer_value(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Rank all customers by delivered revenue, with order count and first and last order dates."""
    delivered_amount = when(col("status") == DELIVERED_STATUS, col("total_amount"))
    order_stats = orders.groupBy("customer_id").agg(
        count("*").alias("total_orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum(delivered_amount).alias("delivered_revenue"),
    )
    zero_filled = {
        name: zeroifnull(name) for name in ("total_orders", "delivered_revenue")
    }
    profiles = customers.select("customer_id").join(order_stats, "customer_id", "left")
    return rank_totals(
        profiles.withColumns(zero_filled), "delivered_revenue", "revenue_rank"
    )
