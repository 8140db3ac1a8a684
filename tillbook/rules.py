"""Table integrity constraints. Parquet does not enforce them, so the jobs validate them."""

from tillbook.operators.constraints import (
    Check,
    ForeignKey,
    NotNull,
    PrimaryKey,
    Unique,
)

CUSTOMERS_PK = PrimaryKey("customers_pk", "shop_customers", ("customer_id",))
PRODUCTS_PK = PrimaryKey("products_pk", "shop_products", ("product_id",))
ORDERS_PK = PrimaryKey("orders_pk", "shop_orders", ("order_id",))
ITEMS_PK = PrimaryKey("items_pk", "shop_order_items", ("item_id",))

EMAIL_NOT_NULL = NotNull("email_not_null", "shop_customers", ("email",))
EMAIL_UNIQUE = Unique("email_unique", "shop_customers", ("email",))
PRICE_POSITIVE = Check(
    "price_positive", "shop_products", ("unit_price",), "unit_price > 0"
)

ORDERS_CUSTOMER_FK = ForeignKey(
    "orders_customer_fk", "shop_orders", ("customer_id",), CUSTOMERS_PK
)
ITEMS_ORDER_FK = ForeignKey(
    "items_order_fk", "shop_order_items", ("order_id",), ORDERS_PK
)
ITEMS_PRODUCT_FK = ForeignKey(
    "items_product_fk", "shop_order_items", ("product_id",), PRODUCTS_PK
)

PRIMARY_KEYS = (CUSTOMERS_PK, PRODUCTS_PK, ORDERS_PK, ITEMS_PK)
FOREIGN_KEYS = (ORDERS_CUSTOMER_FK, ITEMS_ORDER_FK, ITEMS_PRODUCT_FK)
SHOP_CONSTRAINTS = (
    *PRIMARY_KEYS,
    EMAIL_NOT_NULL,
    EMAIL_UNIQUE,
    PRICE_POSITIVE,
    *FOREIGN_KEYS,
)

# Declared maximum length, in characters, of each text column in the normalized tables.
TEXT_LIMITS = {
    "order_id": 50,
    "customer_name": 100,
    "segment": 50,
    "country": 50,
    "city": 50,
    "state": 50,
    "postal_code": 20,
    "product_id": 50,
    "product_name": 255,
    "category": 50,
    "sub_category": 50,
}
