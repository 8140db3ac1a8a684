"""Market basket analysis. A basket is the set of distinct products in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, max_by

from tillbook.operators.aggregates import count_by
from tillbook.sources.scratch import materialize


def products_bought_together(items: DataFrame, min_orders: int = 2) -> DataFrame:
    """Return product pairs found in at least ``min_orders`` baskets, with confidence and lift.

    The number of pairs is quadratic in basket size, so the self-join excludes infrequent products
    and the largest basket. Every qualifying pair also occurs in another basket, and per-product
    flags determine whether the largest basket contains it.
    """
    if min_orders < 2:
        raise ValueError("min_orders must be at least 2")
    baskets = materialize(items.select("order_id", "product_id").dropna().distinct())
    basket_sizes = count_by(baskets, ["order_id"], "size")
    [(n_baskets, largest_order_id)] = basket_sizes.agg(
        count("*"), max_by("order_id", "size")
    ).collect()
    in_largest = col("order_id") == largest_order_id
    product_counts = baskets.groupBy("product_id").agg(
        count("*").alias("orders"), bool_or(in_largest).alias("in_largest")
    )
    frequent_products = materialize(product_counts.where(col("orders") >= min_orders))

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        base_names = {
            "product_id": "product",
            "orders": "orders",
            "in_largest": "in_largest",
        }
        return df.withColumnsRenamed(
            {old: f"{new}_{suffix}" for old, new in base_names.items()}
        )

    candidates = baskets.where(~in_largest).join(
        frequent_products, "product_id", "semi"
    )
    pairs = (
        add_suffix(candidates, "a")
        .join(add_suffix(candidates, "b"), "order_id")
        .where("product_a < product_b")
    )
    pair_stats = (
        count_by(pairs, ["product_a", "product_b"], "elsewhere")
        .join(add_suffix(frequent_products, "a"), "product_a")
        .join(add_suffix(frequent_products, "b"), "product_b")
    )
    orders_both = col("elsewhere") + (col("in_largest_a") & col("in_largest_b")).cast(
        "int"
    )
    return pair_stats.where(orders_both >= min_orders).select(
        "product_a",
        "product_b",
        orders_both.alias("orders_both"),
        "orders_a",
        "orders_b",
        (orders_both / col("orders_a")).alias("confidence_a_to_b"),
        (orders_both / col("orders_b")).alias("confidence_b_to_a"),
        (
            orders_both * float(n_baskets) / (col("orders_a") * 1.0 * col("orders_b"))
        ).alias("lift"),
    )
