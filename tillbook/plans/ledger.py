"""Derive customers, products and orders from staged order lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from tillbook.functions.dates import parse_date
from tillbook.operators.aggregates import count_by, find_duplicate_keys, total_by
from tillbook.operators.components import connected_components
from tillbook.operators.joins import lookup_join
from tillbook.operators.ranking import with_row_number
from tillbook.operators.rows import deduplicate_by_key
from tillbook.schemas import (
    CUSTOMER_COLUMNS,
    LEDGER_CUSTOMERS,
    LEDGER_ORDERS,
    MONEY_TOTAL,
    PRODUCT_COLUMNS,
)
from tillbook.sources.scratch import materialize

# Sort columns that define the arrival order of lines in an export.
EXPORT_ORDER = ("row_id",)


def deduplicate_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``row_id`` and ``columns``, removing duplicates caused by repeated imports."""
    return lines.select("row_id", *columns).distinct()


def get_first_line_per_order(
    lines: DataFrame, arrival: Sequence[str] = EXPORT_ORDER
) -> DataFrame:
    """Return the earliest line of each order. Prune columns first, since all are shuffled."""
    return deduplicate_by_key(lines.where(isnotnull("order_id")), ["order_id"], arrival)


def build_orders_from_lines(
    lines: DataFrame, arrival: Sequence[str] = EXPORT_ORDER
) -> DataFrame:
    """Build one order per id from its earliest line, appending that line's ``arrival`` columns.

    Orders with an unparseable date are kept with a null date.
    """
    first_lines = get_first_line_per_order(
        lines.select(*LEDGER_ORDERS.names, *arrival), arrival
    )
    return first_lines.withColumn("order_date", parse_date("order_date"))


def build_new_customers(
    lines: DataFrame, existing: DataFrame | None = None, arrival: str | None = None
) -> DataFrame:
    """Return each distinct name, segment and address not in ``existing``, with a surrogate key.

    Ids continue from the highest existing id. They are ordered by each customer's minimum
    ``arrival`` value, or by the customer columns if ``arrival`` is not given, so they do not depend
    on partitioning or physical row order.
    """
    first_seen = (F.min(arrival) if arrival else lit(0)).alias("first_seen")
    new_customers = lines.groupBy(*CUSTOMER_COLUMNS).agg(first_seen)
    max_id = 0
    if existing is not None:
        new_customers = lookup_join(
            new_customers,
            existing.select(*CUSTOMER_COLUMNS).distinct(),
            CUSTOMER_COLUMNS,
            "anti",
        )
        [(max_id,)] = existing.agg(zeroifnull(F.max("customer_id"))).collect()
    sort_columns = ["first_seen"] if arrival else CUSTOMER_COLUMNS
    numbered = with_row_number(
        new_customers, sort_columns, "customer_id", start=max_id + 1
    )
    return numbered.select(LEDGER_CUSTOMERS.names)


def link_lines_to_customers(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Deduplicate lines, parse dates and replace customer columns with the lowest matching id.

    ``customers`` must contain the customer of every line, so that a hash that is unique within it
    is an exact join key. Joining on the hash avoids shuffling the name and address. On a hash
    collision, the join falls back to the customer columns.
    """
    id_lookup = customers.groupBy(*CUSTOMER_COLUMNS).agg(
        F.min("customer_id").alias("customer_id")
    )
    ids_by_hash = materialize(
        id_lookup.select(_customer_hash().alias("customer_hash"), "customer_id")
    )
    join_keys = CUSTOMER_COLUMNS
    if find_duplicate_keys(ids_by_hash, ["customer_hash"], "n_customers").isEmpty():
        lines = lines.withColumn("customer_hash", _customer_hash())
        id_lookup = ids_by_hash
        join_keys = ["customer_hash"]

    detail_columns = ["region", "product_id", "sales", "quantity", "discount", "profit"]
    deduplicated = deduplicate_lines(
        lines, ["order_id", "order_date", *join_keys, *detail_columns]
    )
    joined = lookup_join(
        deduplicated.withColumn("order_date", parse_date("order_date")),
        id_lookup,
        join_keys,
    )
    return joined.select(
        "row_id", "order_id", "order_date", "customer_id", *detail_columns
    )


def _customer_hash() -> Column:
    # Spark's hash skips nulls, so include a null indicator for each column.
    return xxhash64(*CUSTOMER_COLUMNS, *map(isnull, CUSTOMER_COLUMNS))


def get_product_versions(lines: DataFrame) -> DataFrame:
    """Return each distinct version of a product's attributes with its ``n_lines``.

    A version is ``accepted`` if its id is non-null and has no other version. Conflicting versions
    are left for manual resolution.
    """
    versions = count_by(lines, PRODUCT_COLUMNS, "n_lines")
    lines_per_id = total_by(versions, ["product_id"], "n_lines", "lines_of_id")
    is_accepted = isnotnull("product_id") & (col("n_lines") == col("lines_of_id"))
    flagged = lookup_join(versions, lines_per_id, ["product_id"]).withColumn(
        "accepted", is_accepted
    )
    return flagged.drop("lines_of_id")


def product_identity_groups(lines: DataFrame) -> DataFrame:
    """Group product ids into connected components based on shared product names.

    Each id gets an edge to the lowest id with the same name. This yields the same components as
    connecting every pair, with only one edge per id and name.
    """
    lines_with_id = lines.where(isnotnull("product_id"))
    products = materialize(
        lines_with_id.select("product_id", "product_name").distinct()
    )
    named_products = products.where(col("product_name") != "")
    min_id_by_name = named_products.groupBy("product_name").agg(
        F.min("product_id").alias("lowest_id")
    )
    edges = lookup_join(named_products, min_id_by_name, ["product_name"]).select(
        "product_id", "lowest_id"
    )

    members = connected_components(edges).toDF("product_id", "component")
    groups = members.groupBy("component").agg(
        F.min("product_id").alias("group_id"), count("*").alias("group_size")
    )
    product_ids = products.select("product_id").distinct()
    return product_ids.join(
        lookup_join(members, groups, ["component"]), "product_id", "left"
    ).select(
        "product_id",
        coalesce("group_id", "product_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def normalization_loss(lines: DataFrame) -> DataFrame:
    """Report the lines and sales kept and dropped per customer when deduplicating by order.

    Dropped amounts are computed as total minus kept, which avoids joining lines to their orders.
    """
    all_lines = deduplicate_lines(lines, ["customer_name", "sales"])
    first_lines = get_first_line_per_order(
        lines.select("order_id", *all_lines.columns)
    ).drop("order_id")
    flagged = all_lines.withColumn("kept", lit(False)).union(
        first_lines.withColumn("kept", lit(True))
    )

    is_kept = col("kept")
    kept_count = count_if(is_kept)
    total_count = count_if(~is_kept)
    kept_sales = zeroifnull(F.sum(when(is_kept, col("sales"))))
    total_sales = zeroifnull(F.sum(when(~is_kept, col("sales"))))
    return flagged.groupBy("customer_name").agg(
        kept_count.alias("kept_lines"),
        (total_count - kept_count).alias("dropped_lines"),
        kept_sales.cast(MONEY_TOTAL).alias("kept_sales"),
        (total_sales - kept_sales).cast(MONEY_TOTAL).alias("dropped_sales"),
    )
