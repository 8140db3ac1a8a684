"""Helpers shared across query modules, including default targets and SQL fragments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillbook.operators.joins import flag_matches
from tillbook.sources.landing import LandingFolder
from tillbook.sources.scratch import new_location
from tillbook.sources.store import Store, Version
from tillbook.sources.tables import read_table


def open_store(spark: SparkSession, target: str | None) -> Store:
    """Open the store at ``target``, defaulting to a new store in the shared directory."""
    return Store(spark, target or new_location(spark, "store"))


def restore_deliveries(store: Store, data_dir: str) -> LandingFolder:
    """Restore the files archived in ``landing_files`` to a landing folder inside ``store``."""
    landing = LandingFolder(store.spark, store.locate("landing"))
    return landing.restore(read_table(store.spark, data_dir, "landing_files"))


def flag_new_rows(
    version: Version, table_name: str, initial_df: DataFrame, key: str
) -> DataFrame:
    """Return the table with ``is_new`` marking rows added since its initial state, ``initial_df``."""
    table = version.tables[table_name]
    if table.source and not table.changes:
        new_df = version.added_since(table_name, version.store.version(0))
        existing_df = initial_df.withColumn("is_new", lit(False))
        return existing_df.unionByName(
            new_df.withColumn("is_new", lit(True)), allowMissingColumns=True
        )
    # After a rewrite, the table's directories no longer identify new rows, so match on the key.
    flagged_df = flag_matches(version.read(table_name), initial_df, [key], "was_given")
    return flagged_df.select(*table.schema.names, (~col("was_given")).alias("is_new"))


# Parse the ``order_date`` string as a date, or return null if it is invalid.
ORDER_DATE_SQL = """CASE
    WHEN regexp_full_match(order_date, '[0-9]{1,2}(/[0-9]{1,2}/|-[0-9]{1,2}-)[0-9]{4}')
         AND NOT suffix(order_date, '0000')
    THEN CAST(try_strptime(replace(order_date, '-', '/'), '%m/%d/%Y') AS DATE)
END"""

# Deduplicate staged lines by ``order_id``, keeping the first line of each order.
STAGED_ORDERS_SQL = f"""
SELECT order_id, {ORDER_DATE_SQL} AS order_date, customer_name, product_id, sales, quantity, profit
FROM sales_raw
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_id) = 1
"""
