"""Build and extend the ledger's ``customers``, ``products`` and ``orders`` from staged lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, zeroifnull

from tillbook.jobs import ingest
from tillbook.jobs.run_log import logged_run
from tillbook.operators.rows import union_all, with_counter
from tillbook.plans import ledger
from tillbook.plans.customers import rank_joined_customers
from tillbook.schemas import (
    LEDGER_CUSTOMERS,
    LEDGER_ORDERS,
    MONEY_TOTAL,
    PRODUCT_COLUMNS,
)
from tillbook.sources.catalog import register_tables
from tillbook.sources.landing import LandingFolder
from tillbook.sources.store import Draft, Store, Version

CUSTOMERS = "customers"
PRODUCTS = "products"
ORDERS = "orders"
REFUSED_PRODUCTS = "refused_products"
LINES_WITHOUT_ORDER = "lines_without_order"


def write_customers(draft: Draft, lines: DataFrame) -> None:
    """Overwrite the customers table with the distinct customers in ``lines``."""
    draft.replace(CUSTOMERS, ledger.build_new_customers(lines))


def write_products(draft: Draft, lines: DataFrame) -> int:
    """Overwrite the products table with the non-conflicting products and quarantine the rest.

    Returns the number of input lines, counted in the same pass.
    """
    draft.forget(PRODUCTS, REFUSED_PRODUCTS)
    product_versions, get_line_count = with_counter(
        ledger.get_product_versions(lines), col("n_lines")
    )
    draft.append_split(
        product_versions,
        col("accepted"),
        into=(PRODUCTS, PRODUCT_COLUMNS),
        otherwise=(REFUSED_PRODUCTS, [*PRODUCT_COLUMNS, "n_lines"]),
    )
    return get_line_count()


def _publish_ledger(draft: Draft, lines: DataFrame, arrival: Sequence[str]) -> Version:
    """Overwrite all three tables and publish them with the rejected rows and load metrics."""
    with logged_run(draft.store, "normalize") as metrics:
        write_customers(draft, lines)
        lines_read = write_products(draft, lines)
        orders_added = draft.replace(
            ORDERS, ledger.build_orders_from_lines(lines, arrival).drop(*arrival)
        )
        draft.replace(LINES_WITHOUT_ORDER, lines.where(isnull("order_id")))
        draft.progress[ORDERS] = _order_counts(lines_read, orders_added)
        version = draft.publish()
        metrics.update(version.progress[ORDERS])
    return version


def _order_counts(lines_read: int, orders_added: int) -> dict[str, int]:
    return {
        "lines_read": lines_read,
        "orders_added": orders_added,
        "lines_dropped": lines_read - orders_added,
    }


def normalize_sales(
    lines: DataFrame,
    store: Store,
    database: str,
    arrival: Sequence[str] = ledger.EXPORT_ORDER,
) -> DataFrame:
    """Normalize staged lines into three typed tables in ``database`` and return a load summary.

    The tables are overwritten atomically, so the job is idempotent.
    """
    version = _publish_ledger(store.draft(), lines, arrival)
    register_tables(version, database, [CUSTOMERS, PRODUCTS, ORDERS])
    return get_load_summary(version)


def get_load_summary(version: Version) -> DataFrame:
    """Return the read, written and rejected row counts per table, plus total sales for orders."""
    rejected_counts = {
        CUSTOMERS: lit(0),
        PRODUCTS: version.read(REFUSED_PRODUCTS)
        .select(zeroifnull(F.sum("n_lines")))
        .scalar(),
        ORDERS: version.read(LINES_WITHOUT_ORDER).select(count("*")).scalar(),
    }

    def summarize_table(name: str) -> DataFrame:
        sales = F.sum("sales") if name == ORDERS else lit(None).cast(MONEY_TOTAL)
        totals_df = version.read(name).agg(
            count("*").alias("rows"), sales.alias("total_sales")
        )
        return totals_df.select(
            lit(name).alias("table_name"),
            lit(version.progress[ORDERS]["lines_read"]).cast("long").alias("rows_read"),
            col("rows").alias("rows_written"),
            rejected_counts[name].cast("long").alias("rows_refused"),
            "total_sales",
        )

    return union_all(map(summarize_table, rejected_counts))


def append_new_customers(lines: DataFrame, store: Store) -> Version:
    """Append customers in ``lines`` that are not yet stored. Existing rows and ids never change."""
    with logged_run(store, "extend customers") as metrics:
        draft = store.draft()
        draft.declare(CUSTOMERS, LEDGER_CUSTOMERS)
        customers_added = draft.append(
            CUSTOMERS, ledger.build_new_customers(lines, draft.read(CUSTOMERS))
        )
        version = draft.publish()
        metrics["customers_added"] = customers_added
    return version


def load_orders(
    lines: DataFrame, store: Store, arrival: Sequence[str] = ledger.EXPORT_ORDER
) -> Version:
    """Deduplicate to the first line per order and append the orders that are not yet stored.

    The version's progress and the run log report the lines read, orders added and lines dropped.
    """
    with logged_run(store, "load orders") as metrics:
        draft = store.draft()
        draft.declare(ORDERS, LEDGER_ORDERS)
        orders = ledger.build_orders_from_lines(lines, arrival).drop(*arrival)
        orders_added = draft.append(
            ORDERS, orders.join(draft.read(ORDERS), "order_id", "anti")
        )
        draft.progress[ORDERS] = _order_counts(lines.count(), orders_added)
        version = draft.publish()
        metrics.update(version.progress[ORDERS])
    return version


def rank_customers_from_files(landing: LandingFolder, store: Store) -> DataFrame:
    """Import a landing folder, normalize the staged data and rank the stored customers.

    Each stage publishes its own version, so a restart resumes after the last completed stage.
    """
    version = ingest.import_files(landing, store)
    staged_parts = list(version.tables[ingest.STAGING].parts)
    if version.progress.get("normalized_from") != staged_parts:
        draft = Draft(version)
        draft.progress["normalized_from"] = staged_parts
        version = _publish_ledger(
            draft, version.read(ingest.STAGING), ingest.DELIVERY_ORDER
        )
    return rank_joined_customers(version.read(ORDERS), version.read(CUSTOMERS))
