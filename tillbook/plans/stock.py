"""Compute product stock updates from order items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, zeroifnull

from tillbook.operators.aggregates import total_by

# Deduplication key: rows that match on these columns are the same item sent more than once.
MOVEMENT_COLUMNS = ("item_id", "product_id", "quantity")


def get_stock_movements(items: DataFrame) -> DataFrame:
    """Select the stock movement columns of items with non-null ``item_id`` and ``product_id``."""
    return items.where(isnotnull("item_id") & isnotnull("product_id")).select(
        *MOVEMENT_COLUMNS
    )


def reduce_stock(products: DataFrame, items: DataFrame) -> DataFrame:
    """Subtract ordered quantities from ``stock_qty``, returning only the products in ``items``.

    Stock may go negative so that overselling is visible. Null stock stays null.
    """
    units_ordered = total_by(items, ["product_id"], "quantity", "units")
    new_qty = col("stock_qty") - zeroifnull("units")
    return (
        products.join(units_ordered, "product_id")
        .withColumn("stock_qty", new_qty)
        .drop("units")
    )
