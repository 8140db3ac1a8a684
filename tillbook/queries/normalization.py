"""Normalize staged lines into customer, product and order tables, and measure the data loss."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillbook.jobs import analysis_tables, declared
from tillbook.jobs import ledger as jobs
from tillbook.plans import ledger as plans
from tillbook.plans.cleaning import CANONICALIZED_COLUMNS
from tillbook.queries.common import (
    ORDER_DATE_SQL,
    STAGED_ORDERS_SQL,
    flag_new_rows,
    open_store,
)
from tillbook.rules import TEXT_LIMITS
from tillbook.schemas import (
    CUSTOMER_COLUMNS,
    LEDGER_ORDERS,
    PRODUCT_COLUMNS,
    SALES_RAW,
    TEXT,
)
from tillbook.sources import catalog
from tillbook.sources.tables import read_table


def _read_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_raw")


def _generate_database_name() -> str:
    return f"sales_{uuid.uuid4().hex}"


def build_customer_dim(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write one customer per distinct name, segment and address, with a surrogate key."""
    draft = open_store(spark, target).draft()
    jobs.write_customers(draft, _read_sales_lines(spark, data_dir))
    return draft.publish().read(jobs.CUSTOMERS)


_CUSTOMER = ", ".join(CUSTOMER_COLUMNS)
_POSITION = f"row_number() OVER (ORDER BY {' NULLS FIRST, '.join(CUSTOMER_COLUMNS)} NULLS FIRST)"

BUILD_CUSTOMER_DIM_SQL = f"""
SELECT {_POSITION} AS customer_id, * FROM (SELECT DISTINCT {_CUSTOMER} FROM sales_raw)
"""


def extend_customer_dim(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append new staged customers, preserving existing IDs and continuing from the maximum ID."""
    store = open_store(spark, target)
    store.start_from(data_dir, customers="ledger_customers")
    version = jobs.append_new_customers(_read_sales_lines(spark, data_dir), store)
    existing_customers = read_table(spark, data_dir, "ledger_customers")
    return flag_new_rows(version, jobs.CUSTOMERS, existing_customers, "customer_id")


EXTEND_CUSTOMER_DIM_SQL = f"""
SELECT *, false AS is_new FROM ledger_customers
UNION ALL
SELECT (SELECT coalesce(max(customer_id), 0) FROM ledger_customers) + {_POSITION}, *, true
FROM (SELECT {_CUSTOMER} FROM sales_raw EXCEPT SELECT {_CUSTOMER} FROM ledger_customers)
"""


def build_product_dim(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write products, rejecting IDs whose attributes conflict; return accepted and rejected rows."""
    draft = open_store(spark, target).draft()
    jobs.write_products(draft, _read_sales_lines(spark, data_dir))
    version = draft.publish()
    accepted = version.read(jobs.PRODUCTS).withColumn("accepted", lit(True))
    rejected = version.read(jobs.REFUSED_PRODUCTS).select(*PRODUCT_COLUMNS, lit(False))
    return accepted.union(rejected)


BUILD_PRODUCT_DIM_SQL = f"""
SELECT *, count(product_id) OVER (PARTITION BY product_id) = 1 AS accepted
FROM (SELECT DISTINCT {", ".join(PRODUCT_COLUMNS)} FROM sales_raw)
"""


def load_orders_ignore(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the first staged line of each new order to the orders table, skipping existing IDs."""
    store = open_store(spark, target)
    store.start_from(data_dir, orders="ledger_orders")
    version = jobs.load_orders(_read_sales_lines(spark, data_dir), store)
    existing_orders = read_table(spark, data_dir, "ledger_orders")
    return flag_new_rows(version, jobs.ORDERS, existing_orders, "order_id")


LOAD_ORDERS_IGNORE_SQL = f"""
SELECT *, false AS is_new FROM ledger_orders
UNION ALL
SELECT *, true FROM ({STAGED_ORDERS_SQL}) ANTI JOIN ledger_orders USING (order_id)
"""


def create_typed_table(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Create a database with a typed table of the staged orders, and read it from the catalog."""
    orders = plans.build_orders_from_lines(_read_sales_lines(spark, data_dir))
    store = open_store(spark, target)
    database = database or _generate_database_name()
    return catalog.create_typed_table(
        orders, store, database, jobs.ORDERS, LEDGER_ORDERS, ["order_id"], TEXT_LIMITS
    )


CREATE_TYPED_TABLE_SQL = STAGED_ORDERS_SQL


def normalize_sales(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Normalize staged lines into a database of customers, products and orders, and verify it."""
    store = open_store(spark, target)
    database = database or _generate_database_name()
    return jobs.normalize_sales(_read_sales_lines(spark, data_dir), store, database)


NORMALIZE_SALES_SQL = f"""
WITH products AS (FROM ({BUILD_PRODUCT_DIM_SQL}) WHERE accepted)
SELECT table_name, (SELECT count(*) FROM sales_raw) AS rows_read, * EXCLUDE (table_name) FROM (
    SELECT 'customers', count(*), 0, NULL FROM ({BUILD_CUSTOMER_DIM_SQL})
    UNION ALL
    SELECT 'products', (SELECT count(*) FROM products), count(*), NULL
    FROM sales_raw ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'orders', count(*), (SELECT count(*) FROM sales_raw WHERE order_id IS NULL), sum(sales)
    FROM ({STAGED_ORDERS_SQL})
) AS loaded (table_name, rows_written, rows_refused, total_sales)
"""


def load_declared_tables(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load staged lines, enforcing key and length constraints, and return each line's outcome."""
    store = open_store(spark, target)
    database = database or _generate_database_name()
    version = declared.load_declared_tables(
        _read_sales_lines(spark, data_dir), store, database
    )
    return version.read(declared.LINE_OUTCOMES)


_CUSTOMER_TOO_LONG, _PRODUCT_TOO_LONG, _ORDER_TOO_LONG = (
    " OR ".join(
        f"length({name}) > {TEXT_LIMITS[name]}" for name in names if name in TEXT_LIMITS
    )
    for names in (CUSTOMER_COLUMNS, PRODUCT_COLUMNS, LEDGER_ORDERS.names)
)

LOAD_DECLARED_TABLES_SQL = f"""
SELECT row_id,
       coalesce(c, if(row_id > min(row_id) OVER customer, 'duplicate', 'stored')) customer_outcome,
       coalesce(p, CASE
           WHEN count(DISTINCT [product_name, category, sub_category]) OVER product > 1
           THEN 'conflict' ELSE if(row_id > min(row_id) OVER product, 'duplicate', 'stored')
       END) AS product_outcome,
       coalesce(o, if(row_id > min(row_id) OVER sale, 'duplicate', 'stored')) AS order_outcome
FROM (
    SELECT DISTINCT *, CASE WHEN {_CUSTOMER_TOO_LONG} THEN 'too_long' END AS c,
        CASE WHEN product_id IS NULL THEN 'null_key' WHEN {_PRODUCT_TOO_LONG} THEN 'too_long' END p,
        CASE WHEN order_id IS NULL THEN 'null_key' WHEN {_ORDER_TOO_LONG} THEN 'too_long' END AS o
    FROM sales_raw
)
WINDOW customer AS (PARTITION BY c, {_CUSTOMER}), product AS (PARTITION BY p, product_id),
       sale AS (PARTITION BY o, order_id)
"""


def build_sales_fact(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write every order line with its customer ID so joins neither drop nor double-count sales."""
    store = open_store(spark, target)
    store.start_from(data_dir, customers="ledger_customers")
    version = analysis_tables.append_sales_fact(
        _read_sales_lines(spark, data_dir), store
    )
    return version.read(analysis_tables.SALES_FACT)


BUILD_SALES_FACT_SQL = f"""
WITH lines AS (SELECT DISTINCT *, to_json([{_CUSTOMER}]) AS customer FROM sales_raw),
known AS (
    SELECT to_json([{_CUSTOMER}]) AS customer, min(customer_id) AS customer_id
    FROM ledger_customers GROUP BY 1
),
added AS (
    SELECT customer, (SELECT coalesce(max(customer_id), 0) FROM ledger_customers)
                     + row_number() OVER (ORDER BY min(row_id))
    FROM lines ANTI JOIN known USING (customer) GROUP BY 1
)
SELECT row_id, order_id, {ORDER_DATE_SQL} AS order_date, customer_id, region, product_id,
       sales, quantity, discount, profit
FROM lines JOIN (FROM known UNION ALL FROM added) USING (customer)
"""


def clean_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate staged lines, drop incomplete rows, parse dates and standardize spellings."""
    version = analysis_tables.clean_sales(
        _read_sales_lines(spark, data_dir), open_store(spark, target)
    )
    return version.read(analysis_tables.CLEAN_SALES)


_TRIMMED = ", ".join(
    f"nullif(trim({field.name}, ' '), '') AS {field.name}"
    for field in SALES_RAW
    if field.dataType == TEXT
)
_COUNTED = ", ".join(
    f"count(*) OVER (PARTITION BY {name}) AS n_{name}" for name in CANONICALIZED_COLUMNS
)
_USUAL = ", ".join(
    (
        f"first(k.{name}) OVER (PARTITION BY lower(strip_accents(k.{name})) "
        f"ORDER BY n_{name} DESC, k.{name}) AS {name}"
        if name in CANONICALIZED_COLUMNS
        else name
    )
    for name in SALES_RAW.names
)

CLEAN_SALES_SQL = f"""
WITH trimmed AS (SELECT DISTINCT * REPLACE ({_TRIMMED}) FROM sales_raw),
kept AS (
    SELECT *, {_COUNTED} FROM (SELECT * REPLACE ({ORDER_DATE_SQL} AS order_date) FROM trimmed)
    WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND sales + profit IS NOT NULL
)
SELECT {_USUAL} FROM kept k
"""


def normalization_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and sales lost per customer by keeping only one line per order."""
    return plans.normalization_loss(_read_sales_lines(spark, data_dir))


NORMALIZATION_LOSS_SQL = """
SELECT customer_name,
       count(*) FILTER (kept) AS kept_lines, count(*) FILTER (NOT kept) AS dropped_lines,
       coalesce(sum(sales) FILTER (kept), 0) AS kept_sales,
       coalesce(sum(sales) FILTER (NOT kept), 0) AS dropped_sales
FROM (
    SELECT *, order_id IS NOT NULL AND row_id = min(row_id) OVER (PARTITION BY order_id) AS kept
    FROM (SELECT DISTINCT * FROM sales_raw)
)
GROUP BY 1
"""


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of product IDs linked by shared names, to help resolve conflicts."""
    return plans.product_identity_groups(_read_sales_lines(spark, data_dir))


PRODUCT_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE names AS (
    SELECT DISTINCT product_id, nullif(product_name, '') AS name
    FROM sales_raw WHERE product_id IS NOT NULL
),
reachable (product_id, other) AS (
    SELECT product_id, product_id FROM names
    UNION
    SELECT r.product_id, b.product_id
    FROM reachable r JOIN names a ON a.product_id = r.other JOIN names b ON b.name = a.name
)
SELECT product_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY 1
"""
