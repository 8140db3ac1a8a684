"""Find rows that violate the declared constraints. An empty result means no violations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillbook import rules
from tillbook.jobs.audit import run_audit, with_pending_rows
from tillbook.operators.aggregates import (
    count_by,
    find_overlong_values,
    find_duplicate_keys,
)
from tillbook.operators.constraints import RowConstraint, Tables
from tillbook.operators.rows import union_all
from tillbook.queries.common import open_store
from tillbook.schemas import SHOP_TABLES, INCOMING_TABLE_BY_TARGET
from tillbook.sources.tables import read_table, read_tables


def _read_stored_and_incoming(
    spark: SparkSession, data_dir: str, *names: str
) -> Tables:
    return with_pending_rows(
        read_tables(
            spark, data_dir, [*names, *map(INCOMING_TABLE_BY_TARGET.get, names)]
        )
    )


def _label_counts(counts: DataFrame, heading: str, label: str) -> DataFrame:
    return counts.select(lit(label), "*").toDF(heading, "key_value", "n_rows")


def _find_failing_ids(
    spark: SparkSession, data_dir: str, rule: RowConstraint, key: str
) -> DataFrame:
    violations = _read_stored_and_incoming(spark, data_dir, rule.table)[
        rule.table
    ].where(rule.broken())
    return _label_counts(count_by(violations, [key], "n_rows"), "check_name", rule.name)


_APPENDED = """
WITH customers AS (FROM shop_customers UNION ALL BY NAME FROM incoming_customers),
     products AS (FROM shop_products UNION ALL BY NAME FROM incoming_products),
     all_orders AS (FROM shop_orders UNION ALL BY NAME FROM incoming_orders),
     items AS (FROM shop_order_items UNION ALL BY NAME FROM incoming_order_items)
"""


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the four shop tables, including incoming rows."""
    tables = _read_stored_and_incoming(spark, data_dir, *SHOP_TABLES)
    return union_all(
        _label_counts(
            rule.violations(tables), "table_name", rule.table.removeprefix("shop_")
        )
        for rule in rules.PRIMARY_KEYS
    )


CHECK_PRIMARY_KEY_SQL = f"""{_APPENDED}
SELECT *, count(*) AS n_rows FROM (
    SELECT 'customers' AS table_name, customer_id AS key_value FROM customers
    UNION ALL SELECT 'products', product_id FROM products
    UNION ALL SELECT 'orders', order_id FROM all_orders
    UNION ALL SELECT 'order_items', item_id FROM items
)
GROUP BY 1, 2 HAVING n_rows > 1 OR key_value IS NULL
"""


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate email addresses across stored and incoming customers."""
    return rules.EMAIL_UNIQUE.violations(
        _read_stored_and_incoming(spark, data_dir, "shop_customers")
    )


CHECK_UNIQUE_SQL = f"""{_APPENDED}
SELECT email, count(email) AS n_rows FROM customers GROUP BY 1 HAVING n_rows > 1
"""


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of stored and incoming customers with a null email address."""
    return _find_failing_ids(spark, data_dir, rules.EMAIL_NOT_NULL, "customer_id")


CHECK_NOT_NULL_SQL = f"""{_APPENDED}
SELECT 'email_not_null' AS check_name, customer_id AS key_value, count(*) AS n_rows
FROM customers WHERE email IS NULL GROUP BY ALL
"""


def check_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of stored and incoming products with a zero or negative price."""
    return _find_failing_ids(spark, data_dir, rules.PRICE_POSITIVE, "product_id")


CHECK_PREDICATE_SQL = f"""{_APPENDED}
SELECT 'price_positive' AS check_name, product_id AS key_value, count(*) AS n_rows
FROM products WHERE unit_price <= 0 GROUP BY ALL
"""


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign key values in the stored shop tables."""
    tables = read_tables(spark, data_dir, SHOP_TABLES)
    return union_all(
        _label_counts(rule.violations(tables), "check_name", rule.name)
        for rule in rules.FOREIGN_KEYS
    )


CHECK_FOREIGN_KEY_SQL = """
SELECT *, count(*) AS n_rows FROM (
    SELECT 'orders_customer_fk' AS check_name, customer_id AS key_value
    FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
    UNION ALL SELECT 'items_order_fk', order_id
    FROM shop_order_items ANTI JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'items_product_fk', product_id
    FROM shop_order_items ANTI JOIN shop_products USING (product_id)
)
WHERE key_value IS NOT NULL GROUP BY 1, 2
"""


def check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged values that exceed the declared column lengths of the normalized tables."""
    return find_overlong_values(
        read_table(spark, data_dir, "sales_raw"), rules.TEXT_LIMITS
    )


CHECK_TEXT_LENGTHS_SQL = """
SELECT column_name, text_value, CAST(length(text_value) AS INTEGER) AS text_length,
       count(*) AS n_rows
FROM (
    UNPIVOT sales_raw
    ON order_id, customer_name, segment, country, city, state, postal_code,
       product_id, product_name, category, sub_category
    INTO NAME column_name VALUE text_value
)
WHERE length(text_value) > CASE column_name
    WHEN 'product_name' THEN 255 WHEN 'customer_name' THEN 100 WHEN 'postal_code' THEN 20 ELSE 50
END
GROUP BY ALL
"""


def duplicate_keys(
    spark: SparkSession, data_dir: str, table: str = "sales_raw", key: str = "order_id"
) -> DataFrame:
    """Return duplicate keys (staged order IDs by default) with their row counts."""
    return find_duplicate_keys(
        read_table(spark, data_dir, table), [key], "duplicate_count"
    )


DUPLICATE_KEYS_SQL = """
SELECT order_id, count(*) AS duplicate_count FROM sales_raw GROUP BY 1 HAVING duplicate_count > 1
"""


def shop_integrity_audit(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Check all shop constraints across stored and incoming rows, and write the violations."""
    tables = _read_stored_and_incoming(spark, data_dir, *SHOP_TABLES)
    return run_audit(tables, open_store(spark, target)).summary


SHOP_INTEGRITY_AUDIT_SQL = f"""{_APPENDED},
outcomes (check_name, failed) AS (
    SELECT 'customers_pk', count(customer_id) OVER (PARTITION BY customer_id) != 1 FROM customers
    UNION ALL SELECT 'products_pk', count(product_id) OVER (PARTITION BY product_id) != 1
        FROM products
    UNION ALL SELECT 'orders_pk', count(order_id) OVER (PARTITION BY order_id) != 1 FROM all_orders
    UNION ALL SELECT 'items_pk', count(item_id) OVER (PARTITION BY item_id) != 1 FROM items
    UNION ALL SELECT 'email_not_null', email IS NULL FROM customers
    UNION ALL SELECT 'email_unique', count(email) OVER (PARTITION BY email) > 1 FROM customers
    UNION ALL SELECT 'price_positive', unit_price <= 0 FROM products
    UNION ALL SELECT 'orders_customer_fk', o.customer_id IS NOT NULL
        AND NOT EXISTS (FROM customers c WHERE c.customer_id = o.customer_id) FROM all_orders o
    UNION ALL SELECT 'items_order_fk', i.order_id IS NOT NULL
        AND NOT EXISTS (FROM all_orders o WHERE o.order_id = i.order_id) FROM items i
    UNION ALL SELECT 'items_product_fk', i.product_id IS NOT NULL
        AND NOT EXISTS (FROM products p WHERE p.product_id = i.product_id) FROM items i
)
SELECT checks.check_name, count(outcomes.check_name) AS rows_checked,
       count(*) FILTER (failed) AS rows_failed, rows_failed = 0 AS passed
FROM unnest({[rule.name for rule in rules.SHOP_CONSTRAINTS]}) AS checks (check_name)
LEFT JOIN outcomes USING (check_name)
GROUP BY 1
"""
