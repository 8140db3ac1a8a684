"""Streaming jobs that process shop orders and order items.

Joins run as a batch query on each micro-batch so that adaptive query execution (AQE) can handle
skewed customer or product keys; AQE is disabled in stateful streaming queries. See
:mod:`tillbook.streaming.sales` for usage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.filters import near_values
from tillbook.operators.joins import (
    flag_matches,
    get_broadcastable_keys,
    filter_by_keys,
)
from tillbook.plans.stock import get_stock_movements
from tillbook.sources.scratch import materialize
from tillbook.sources.store import Draft, Store
from tillbook.streaming.increments import deduplicate_stream, add_stored_totals
from tillbook.streaming.runner import start_merge_query

STOCK_LEVELS = "stock_levels"
ORDER_INTAKE = "order_intake"
ORDER_LINES = "order_lines"
ARRIVED_ORDERS = "arrived_orders"
ARRIVED_ITEMS = "arrived_items"

_ORDER_KEY = ["batch_id", "order_id"]
_FROM_ORDER = ["customer_id", "placed_at"]
_PRICING = ["quantity", "unit_price", "discount_pct"]


def track_stock_levels(
    items: DataFrame, products: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain units ordered, remaining stock and an oversold flag in ``stock_levels``."""
    key_cols = ["product_id"]

    def merge_batch(draft: Draft, batch_df: DataFrame) -> None:
        units_ordered = zeroifnull(F.sum("quantity")).alias("units_ordered")
        increment_df = batch_df.groupBy(key_cols).agg(units_ordered)
        totals_df = materialize(
            add_stored_totals(increment_df, draft, STOCK_LEVELS, key_cols)
        )
        remaining_stock = col("stock_qty") - col("units_ordered")
        stock_levels_df = totals_df.join(
            filter_by_keys(products, get_broadcastable_keys(totals_df, key_cols)),
            key_cols,
        ).select(
            *totals_df.columns,
            remaining_stock.alias("stock_left"),
            (remaining_stock < 0).eqNullSafe(True).alias("oversold"),
        )
        draft.upsert(STOCK_LEVELS, stock_levels_df, key_cols)

    deduplicated_df = deduplicate_stream(get_stock_movements(items))
    return start_merge_query(deduplicated_df, store, "stock_stream", merge_batch, every)


def aggregate_order_intake(
    orders: DataFrame, customers: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Aggregate orders, revenue and unknown-customer orders by hour and status in ``order_intake``."""
    key_cols = ["hour_start", "status"]

    def merge_batch(draft: Draft, batch_df: DataFrame) -> None:
        customer_lookup_df = filter_by_keys(
            customers, get_broadcastable_keys(batch_df, ["customer_id"])
        )
        is_unknown_customer = isnotnull("customer_id") & ~col("known")
        increment_df = (
            flag_matches(batch_df, customer_lookup_df, ["customer_id"], "known")
            .withColumn("hour_start", window("placed_at", "1 hour")["start"])
            .groupBy(key_cols)
            .agg(
                count("*").alias("order_count"),
                F.sum("total_amount").alias("total_revenue"),
                count_if(is_unknown_customer).alias("unknown_customer_orders"),
            )
        )
        draft.upsert(
            ORDER_INTAKE,
            add_stored_totals(increment_df, draft, ORDER_INTAKE, key_cols),
            key_cols,
        )

    projected_df = orders.select("customer_id", "placed_at", "status", "total_amount")
    placed_orders_df = projected_df.where(isnotnull("placed_at"))
    return start_merge_query(
        placed_orders_df, store, "intake_stream", merge_batch, every
    )


def join_order_lines(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Join orders to their items, appending each match to ``order_lines`` once both sides arrive.

    Either side may arrive arbitrarily late, so a stream-stream join could never evict its state,
    and would put all rows of a very large order in one task. Both sides are instead buffered in
    Parquet tables sorted by ``batch_id``, so a micro-batch scans only data near its own batch IDs.
    """
    orders_df = orders.select(*_ORDER_KEY, *_FROM_ORDER)
    items_df = items.select(*_ORDER_KEY, "item_id", "product_id", *_PRICING)
    combined_df = orders_df.withColumn("is_order", lit(True)).unionByName(
        items_df, allowMissingColumns=True
    )
    product_names_df = products.select("product_id", "product_name")

    def merge_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.append_split(
            batch_df,
            col("is_order"),
            into=(ARRIVED_ORDERS, orders_df.columns),
            otherwise=(ARRIVED_ITEMS, items_df.columns),
            order=["batch_id"],
        )
        new_lines_df = materialize(_get_new_order_lines(draft))
        enriched_df = new_lines_df.join(
            filter_by_keys(
                product_names_df, get_broadcastable_keys(new_lines_df, ["product_id"])
            ),
            "product_id",
        )
        output_cols = [*_ORDER_KEY, *_FROM_ORDER, "item_id", "product_name", *_PRICING]
        draft.append(ORDER_LINES, enriched_df.select(output_cols))

    return start_merge_query(
        combined_df.where(isnotnull("order_id")),
        store,
        "line_stream",
        merge_batch,
        every,
    )


def _get_new_order_lines(draft: Draft) -> DataFrame:
    """Return the order-item matches where at least one side was appended in this draft."""
    new_orders_df = draft.added(ARRIVED_ORDERS)
    new_items_df = draft.added(ARRIVED_ITEMS)
    if ARRIVED_ORDERS not in draft.base.tables:
        return new_orders_df.join(new_items_df, _ORDER_KEY)

    batch_keys_df = new_orders_df.select(_ORDER_KEY).union(
        new_items_df.select(_ORDER_KEY)
    )
    batch_id_filter = near_values(batch_keys_df, "batch_id")
    keys_df = get_broadcastable_keys(batch_keys_df, _ORDER_KEY)
    existing_orders_df = draft.base.read(ARRIVED_ORDERS, keys_df).where(batch_id_filter)
    all_items_df = draft.read(ARRIVED_ITEMS, keys_df).where(batch_id_filter)
    return new_orders_df.join(all_items_df, _ORDER_KEY).union(
        existing_orders_df.join(new_items_df, _ORDER_KEY)
    )
