"""Streaming jobs that update the staging table, the ledger and the sales aggregates.

Each function starts and returns a query; see :func:`tillbook.streaming.runner.start` for
``every``. Restarting a query on the same store resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillbook.functions.dates import month_index, parse_date, year_and_month
from tillbook.jobs import ingest
from tillbook.jobs.ledger import ORDERS
from tillbook.operators.joins import get_broadcastable_keys
from tillbook.plans.deliveries import VALID
from tillbook.plans.ledger import build_orders_from_lines
from tillbook.plans.sales import line_totals
from tillbook.schemas import LEDGER_ORDERS, SALES_RAW
from tillbook.sources.landing import LandingFolder
from tillbook.sources.store import Draft, Store
from tillbook.streaming.increments import deduplicate_stream, add_stored_totals
from tillbook.streaming.runner import start, start_merge_query

CUSTOMER_TOTALS = "customer_totals"
MONTHLY_TOTALS = "monthly_totals"

# Row ID of a streamed order's source line; null for orders that were not written by the stream.
SOURCE_ROW_ID_COLUMN = "source_row_id"


def import_files(
    landing: LandingFolder,
    store: Store,
    schema: StructType = SALES_RAW,
    every: str | None = None,
    files_per_trigger: int = ingest.FILES_PER_COMMIT,
    announce: bool = False,
    headings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Ingest files listed in the manifest as they arrive. The file log makes replays idempotent.

    Set ``announce`` to register new files on discovery when senders do not update the manifest.
    A file corrected in place is not detected as new, so rejected files are retried on startup
    and with every micro-batch.
    """

    def get_rejected_files() -> DataFrame | None:
        version = store.latest()
        if ingest.FILE_LOG not in version.tables:
            return None
        file_log_df = version.read(ingest.FILE_LOG)
        return landing.manifest().join(
            file_log_df.where(col("status") != VALID), "file_id", "semi"
        )

    def ingest_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if announce:
            landing.announce_new_files(batch_df)
        manifest_df = landing.manifest().join(batch_df, "stored_as", "semi")
        if (rejected_df := get_rejected_files()) is not None:
            manifest_df = manifest_df.unionByName(rejected_df).distinct()
        ingest.import_files(
            landing, store, schema, headings=headings, announced=manifest_df
        )

    if (rejected_df := get_rejected_files()) is not None:
        ingest.import_files(
            landing, store, schema, headings=headings, announced=rejected_df
        )
    return start(
        landing.arrivals(files_per_trigger), store, "file_stream", ingest_batch, every
    )


def merge_orders(
    lines: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert staged lines into ``orders``, keeping one line per order.

    A streamed order is replaced when one of its earlier lines arrives late. Orders that were not
    written by the stream are never updated.
    """

    def merge_batch(draft: Draft, batch_df: DataFrame) -> None:
        candidates_df = build_orders_from_lines(batch_df).withColumnRenamed(
            "row_id", SOURCE_ROW_ID_COLUMN
        )
        draft.declare(ORDERS, candidates_df.schema)
        existing_df = draft.read(ORDERS, get_broadcastable_keys(batch_df, ["order_id"]))
        existing_ids_df = existing_df.select("order_id", SOURCE_ROW_ID_COLUMN).toDF(
            "stored_id", "stored_row"
        )
        keep_existing = isnull("stored_row") | (
            col("stored_row") <= col(SOURCE_ROW_ID_COLUMN)
        )
        upserts_df = candidates_df.join(
            existing_ids_df,
            (col("order_id") == col("stored_id")) & keep_existing,
            "anti",
        )
        draft.upsert(ORDERS, upserts_df, ["order_id"])

    projected_df = lines.select("row_id", *LEDGER_ORDERS.names)
    return start_merge_query(projected_df, store, "order_stream", merge_batch, every)


def aggregate_customer_totals(
    orders: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain order count, total sales and largest order per customer in ``customer_totals``."""
    totals_df = orders.groupBy("customer_name").agg(
        count("*").alias("total_orders"),
        F.sum("sales").alias("total_sales"),
        F.max("sales").alias("largest_sales"),
    )

    def merge_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.upsert(CUSTOMER_TOTALS, batch_df, ["customer_name"])

    return start_merge_query(totals_df, store, "customer_stream", merge_batch, every)


def aggregate_monthly_totals(
    lines: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain deduplicated line count, sales and profit by month and region in ``monthly_totals``."""
    month = month_index("order_date").alias("month")
    parsed_df = lines.withColumn("order_date", parse_date("order_date"))
    deduplicated_df = deduplicate_stream(
        parsed_df.select("row_id", month, "region", "sales", "profit")
    )
    key_cols = ["order_year", "order_month", "region"]

    def merge_batch(draft: Draft, batch_df: DataFrame) -> None:
        increment_df = (
            batch_df.where(isnotnull("month"))
            .groupBy(*year_and_month(col("month")), "region")
            .agg(*line_totals())
        )
        draft.upsert(
            MONTHLY_TOTALS,
            add_stored_totals(increment_df, draft, MONTHLY_TOTALS, key_cols),
            key_cols,
        )

    return start_merge_query(deduplicated_df, store, "month_stream", merge_batch, every)
