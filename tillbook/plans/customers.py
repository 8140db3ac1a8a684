"""Customer analytics for the ledger. Orders are grouped by customer name, including null."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, desc_nulls_last, lit, trunc

from tillbook.functions.dates import month_index
from tillbook.functions.text import fold_case_and_accents
from tillbook.operators.aggregates import is_above_mean, count_by, total_by
from tillbook.operators.joins import lookup_join
from tillbook.operators.ranking import rank_totals
from tillbook.schemas import MONEY_TOTAL
from tillbook.sources.scratch import materialize

NAME_COLUMN = "customer_name"


def customer_sales(orders: DataFrame) -> DataFrame:
    """Return ``total_sales`` per customer name."""
    return total_by(orders, [NAME_COLUMN], "sales", "total_sales")


def rank_customers(orders: DataFrame) -> DataFrame:
    """Return ``total_sales`` and ``sales_rank`` per customer. Ties share a rank and leave gaps."""
    return rank_totals(customer_sales(orders), "total_sales", "sales_rank")


def rank_joined_customers(
    orders: DataFrame, customers: DataFrame, fan_out: bool = True
) -> DataFrame:
    """Rank customers by total sales over an inner join of orders and customers on name.

    The join counts an order once per matching customer row (for example, once per address);
    ``fan_out=False`` counts it only once. Both sides are pre-aggregated by name and the total is
    multiplied by the customer row count, which avoids a many-to-many join.
    """
    rows_per_name = count_by(customers, [NAME_COLUMN], "customer_rows")
    total = col("total_sales") * (col("customer_rows") if fan_out else 1)
    joined = customer_sales(orders).join(rows_per_name, NAME_COLUMN)
    totals = joined.select(NAME_COLUMN, total.cast(MONEY_TOTAL).alias("total_sales"))
    return rank_totals(totals, "total_sales", "sales_rank")


def get_top_customers(totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` customers by ``total_sales``, nulls last, breaking ties by name."""
    return totals.orderBy(desc_nulls_last("total_sales"), NAME_COLUMN).limit(k)


def get_bottom_customers(totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the bottom ``k`` customers by ``total_sales``, nulls first, breaking ties by name."""
    return totals.orderBy(asc_nulls_first("total_sales"), NAME_COLUMN).limit(k)


def above_average_customers(orders: DataFrame) -> DataFrame:
    """Return customers whose total sales exceed the mean customer total."""
    totals = materialize(customer_sales(orders))
    return totals.where(is_above_mean(totals, "total_sales"))


def customers_with_order_count(orders: DataFrame, count: int = 1) -> DataFrame:
    """Return customers with exactly ``count`` orders."""
    order_counts = orders.groupBy(NAME_COLUMN).agg(
        F.count("order_id").alias("total_orders")
    )
    return order_counts.where(col("total_orders") == count)


def customer_insights_report(orders: DataFrame, k: int = 10) -> DataFrame:
    """Return customer totals with top ``k``, bottom ``k``, single-order and above-average flags."""
    totals = materialize(
        orders.groupBy(NAME_COLUMN).agg(
            F.sum("sales").alias("total_sales"), F.count("*").alias("total_orders")
        )
    )
    report = totals
    for flag, subset in (
        ("is_top", get_top_customers(totals, k)),
        ("is_bottom", get_bottom_customers(totals, k)),
    ):
        report = lookup_join(
            report,
            subset.select(NAME_COLUMN, lit(True).alias(flag)),
            [NAME_COLUMN],
            "left",
        )
    flags = {
        "is_single_order": col("total_orders") == 1,
        "is_above_average": is_above_mean(totals, "total_sales"),
    }
    return report.withColumns(flags).fillna(False)


def sales_by_normalized_name(orders: DataFrame) -> DataFrame:
    """Aggregate by name, ignoring case and accents, and report the spelling that sorts first.

    Orders are pre-aggregated by exact spelling, so the expensive collation runs once per spelling
    instead of once per order.
    """
    totals_by_spelling = orders.groupBy(NAME_COLUMN).agg(
        F.count("*").alias("orders"), F.sum("sales").alias("sales")
    )
    return (
        totals_by_spelling.groupBy(
            fold_case_and_accents(NAME_COLUMN).alias("folded_name")
        )
        .agg(
            F.min(NAME_COLUMN).alias(NAME_COLUMN),
            F.count(NAME_COLUMN).alias("n_spellings"),
            F.sum("orders").alias("total_orders"),
            F.sum("sales").cast(MONEY_TOTAL).alias("total_sales"),
        )
        .drop("folded_name")
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute customer retention and sales by first-order month and months elapsed.

    Orders are pre-aggregated by customer and month, so each window partition has at most one row
    per month.
    """
    month = trunc("order_date", "month").alias("month")
    by_month = orders.dropna(subset=[NAME_COLUMN, "order_date"]).groupBy(
        NAME_COLUMN, month
    )
    monthly_activity = by_month.agg(
        F.count("*").alias("orders"), F.sum("sales").alias("sales")
    )
    with_cohort = monthly_activity.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy(NAME_COLUMN))
    )
    months_since = (month_index("month") - month_index("cohort_month")).alias(
        "months_since"
    )
    cohort_totals = with_cohort.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_customers"),
        F.sum("orders").alias("total_orders"),
        F.sum("sales").cast(MONEY_TOTAL).alias("total_sales"),
    )
    # Every customer is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_totals.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        (col("active_customers") / col("cohort_size")).alias("retention"),
        "total_orders",
        "total_sales",
    )
