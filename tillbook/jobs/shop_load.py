"""Load pending shop customers and products, then order batches, in a single version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillbook.jobs import inserts, order_batches
from tillbook.jobs.run_log import logged_run
from tillbook.operators.constraints import Tables
from tillbook.operators.rows import conform_to_schema, union_all
from tillbook.schemas import ID, TEXT, schema_of
from tillbook.sources.scratch import own_scratch
from tillbook.sources.store import Store, Version

_CHANGE_SCHEMA = schema_of(
    table_name=TEXT, key_value=ID, change_type=TEXT, source_id=ID, stock_qty=ID
)

# Maps each entity to its insert log table, key column and source id column.
_INSERT_SOURCES = {
    "customers": (f"accepted_{inserts.CUSTOMER_REQUESTS}", "customer_id", "request_id"),
    "products": (f"accepted_{inserts.PRODUCT_REQUESTS}", "product_id", "request_id"),
    "orders": (order_batches.ORDER_TABLES.applied, "order_id", "batch_id"),
    "order_items": (order_batches.ITEM_TABLES.applied, "item_id", "batch_id"),
}


def load_waiting_rows(incoming: Tables, store: Store) -> Version:
    """Process all pending requests and batches, parent tables first, and publish atomically."""
    draft = store.draft()
    with logged_run(store, "load waiting rows"), own_scratch(store.spark):
        inserts.write_customers(draft, incoming["incoming_customers"])
        inserts.write_products(draft, incoming["incoming_products"])
        batches = incoming["incoming_orders"], incoming["incoming_order_items"]
        order_batches.write_batches(draft, *batches)
        return draft.base if draft.tables == draft.base.tables else draft.publish()


def get_shop_changes(version: Version, products_before: DataFrame) -> DataFrame:
    """Return a change log of inserted rows with their source ids, and product stock updates."""

    def to_change_records(table: str, change_type: str, df: DataFrame) -> DataFrame:
        labels = {"table_name": lit(table), "change_type": lit(change_type)}
        return conform_to_schema(df.withColumns(labels), _CHANGE_SCHEMA)

    changes = []
    for table, (log_table, key_column, source_column) in _INSERT_SOURCES.items():
        inserted_df = (
            version.read(log_table)
            .select(key_column, source_column)
            .toDF("key_value", "source_id")
        )
        changes.append(to_change_records(table, "inserted", inserted_df))
    stock_before_df = products_before.select(
        "product_id", col("stock_qty").alias("stock_before")
    )
    joined_df = version.read("shop_products").join(stock_before_df, "product_id")
    updated_df = joined_df.where("stock_qty != stock_before").withColumnRenamed(
        "product_id", "key_value"
    )
    changes.append(to_change_records("products", "updated", updated_df))
    return union_all(changes)
