"""Table schemas and the column groups that identify entities."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _prepend_id_field(id_column: str, fields: list[StructField]) -> StructType:
    return StructType([StructField(id_column, ID), *fields])


# Denormalized sales export: one row per order line.
SALES_RAW = schema_of(
    row_id=ID,
    order_id=TEXT,
    order_date=TEXT,
    customer_name=TEXT,
    segment=TEXT,
    country=TEXT,
    city=TEXT,
    state=TEXT,
    postal_code=TEXT,
    region=TEXT,
    product_id=TEXT,
    product_name=TEXT,
    category=TEXT,
    sub_category=TEXT,
    sales=MONEY,
    quantity=INT,
    discount=DecimalType(4, 2),
    profit=MONEY,
)

# Archive of CSV deliveries: one row per file, including its full contents.
LANDING_FILES = schema_of(
    file_id=ID, file_name=TEXT, modified_at=TIMESTAMP, csv_text=TEXT
)

# Ledger tables: the normalized form of the sales export.
CUSTOMER_COLUMNS = (
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
)
PRODUCT_COLUMNS = ("product_id", "product_name", "category", "sub_category")

LEDGER_CUSTOMERS = schema_of(customer_id=ID, **dict.fromkeys(CUSTOMER_COLUMNS, TEXT))
LEDGER_PRODUCTS = schema_of(**dict.fromkeys(PRODUCT_COLUMNS, TEXT))
LEDGER_ORDERS = schema_of(
    order_id=TEXT,
    order_date=DATE,
    customer_name=TEXT,
    product_id=TEXT,
    sales=MONEY,
    quantity=INT,
    profit=MONEY,
)

# Online shop tables.
SHOP_CUSTOMERS = schema_of(
    customer_id=ID,
    first_name=TEXT,
    last_name=TEXT,
    email=TEXT,
    city=TEXT,
    state=TEXT,
    join_date=DATE,
)
SHOP_PRODUCTS = schema_of(
    product_id=ID, product_name=TEXT, category=TEXT, unit_price=MONEY, stock_qty=INT
)
SHOP_ORDERS = schema_of(
    order_id=ID, customer_id=ID, order_date=DATE, status=TEXT, total_amount=MONEY
)
SHOP_ORDER_ITEMS = schema_of(
    item_id=ID,
    order_id=ID,
    product_id=ID,
    quantity=INT,
    unit_price=MONEY,
    discount_pct=DecimalType(5, 2),
)

# Unvalidated rows staged for loading into the shop tables.
INCOMING_CUSTOMERS = _prepend_id_field("request_id", SHOP_CUSTOMERS.fields)
INCOMING_PRODUCTS = schema_of(
    request_id=ID, product_id=ID, product_name=TEXT, category=TEXT, unit_price=MONEY
)
INCOMING_ORDERS = schema_of(
    batch_id=ID,
    order_id=ID,
    customer_id=ID,
    placed_at=TIMESTAMP,
    status=TEXT,
    total_amount=MONEY,
)
INCOMING_ORDER_ITEMS = _prepend_id_field("batch_id", SHOP_ORDER_ITEMS.fields)

TABLES = {
    "sales_raw": SALES_RAW,
    "landing_files": LANDING_FILES,
    "ledger_customers": LEDGER_CUSTOMERS,
    "ledger_orders": LEDGER_ORDERS,
    "shop_customers": SHOP_CUSTOMERS,
    "shop_products": SHOP_PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "shop_order_items": SHOP_ORDER_ITEMS,
    "incoming_customers": INCOMING_CUSTOMERS,
    "incoming_products": INCOMING_PRODUCTS,
    "incoming_orders": INCOMING_ORDERS,
    "incoming_order_items": INCOMING_ORDER_ITEMS,
}

# Maps each shop table to the table that stages its incoming rows.
INCOMING_TABLE_BY_TARGET = {
    "shop_customers": "incoming_customers",
    "shop_products": "incoming_products",
    "shop_orders": "incoming_orders",
    "shop_order_items": "incoming_order_items",
}
SHOP_TABLES = tuple(INCOMING_TABLE_BY_TARGET)
