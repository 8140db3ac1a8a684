"""Validate customer and product insert requests.

Each request is a separate insert. Outcomes match those of a database executing the requests
sequentially in ``request_id`` order, so only successful inserts can block later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from tillbook.operators.claims import TAKES, failed_requests
from tillbook.operators.joins import flag_matches, lookup_join
from tillbook.rules import PRICE_POSITIVE, PRODUCTS_PK
from tillbook.sources.scratch import materialize

INSERTED = "inserted"


def judge_products(stored: DataFrame, requests: DataFrame) -> DataFrame:
    """Add an ``outcome`` to each request: ``inserted`` or the name of the violated constraint."""
    is_invalid_price = PRICE_POSITIVE.broken().eqNullSafe(True)
    first_valid_requests = (
        requests.where(~is_invalid_price)
        .groupBy("product_id")
        .agg(F.min("request_id").alias("first"))
    )
    inserted = first_valid_requests.dropna().join(stored, "product_id", "anti")
    outcome = (
        when(is_invalid_price, PRICE_POSITIVE.name)
        .when(col("request_id") == col("first"), INSERTED)
        .otherwise(PRODUCTS_PK.name)
    )
    joined = lookup_join(requests, inserted, ["product_id"], "left")
    return joined.select(*requests.columns, outcome.alias("outcome"))


def judge_customers(stored: DataFrame, requests: DataFrame) -> DataFrame:
    """Add an ``outcome`` to each customer insert request.

    The outcome is the first match among ``null_id``, ``null_email``, ``duplicate_id``,
    ``duplicate_email`` and ``inserted``. A request rejected on one unique column leaves its value
    in the other available to later requests, so keeping the first request per value would be wrong.
    """
    flagged = flag_matches(requests, stored, ["customer_id"], "id_stored")
    flagged = materialize(flag_matches(flagged, stored, ["email"], "email_stored"))

    unique_columns = ["customer_id", "email"]
    candidates = flagged.dropna(subset=unique_columns).where(
        ~col("id_stored") & ~col("email_stored")
    )
    claims = (
        candidates.withColumn("customer_id", col("customer_id").cast("string"))
        .unpivot(col("request_id").alias("request"), unique_columns, "key_space", "key")
        .withColumn("role", lit(TAKES))
    )
    inserted = candidates.join(
        failed_requests(claims).toDF("request_id"), "request_id", "anti"
    )
    key_owners = inserted.select("customer_id", col("request_id").alias("id_holder"))

    request_id = col("request_id")
    owner_request_id = col("id_holder")
    outcome = (
        when(isnull("customer_id"), "null_id")
        .when(isnull("email"), "null_email")
        .when(col("id_stored") | (owner_request_id < request_id), "duplicate_id")
        .when(owner_request_id == request_id, INSERTED)
        .otherwise("duplicate_email")
    )
    joined = flagged.join(key_owners, "customer_id", "left")
    return joined.select(*requests.columns, outcome.alias("outcome"))
