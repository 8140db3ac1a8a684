"""Deduct ordered items from stock without inserting their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType

from tillbook.operators.joins import get_broadcastable_keys
from tillbook.plans.stock import MOVEMENT_COLUMNS, reduce_stock, get_stock_movements
from tillbook.sources.store import Draft, Store, Version

STOCK_MOVEMENTS = "stock_movements"


def update_stock(items: DataFrame, store: Store) -> Version:
    """Decrement the stock in ``shop_products`` for each item that has not been applied yet.

    Stock movements are published atomically with the new stock levels, so duplicate items and
    reruns never deduct twice.
    """
    draft = store.draft()
    new_movements = draft.absent_from(
        STOCK_MOVEMENTS, get_stock_movements(items).distinct(), MOVEMENT_COLUMNS
    )
    draft.append(STOCK_MOVEMENTS, new_movements)
    decrement_stock(draft, draft.added(STOCK_MOVEMENTS))
    return draft.publish()


def decrement_stock(draft: Draft, items: DataFrame) -> None:
    """Deduct stored ``items`` from ``shop_products``, upserting only the affected products."""
    key_columns = ["product_id"]
    draft.widen("shop_products", "stock_qty", LongType())
    products = draft.read("shop_products", get_broadcastable_keys(items, key_columns))
    draft.upsert("shop_products", reduce_stock(products, items), key_columns)
