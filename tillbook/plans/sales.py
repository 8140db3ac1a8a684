"""Sales analytics on denormalized order lines. Duplicates and returns are included."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    try_divide,
    when,
    year,
)

from tillbook.functions.dates import month_index, parse_date, year_and_month
from tillbook.functions.money import unrounded_mean
from tillbook.operators.aggregates import rollup_by_dimension, total_by
from tillbook.operators.ranking import top_k_rows
from tillbook.plans.report import Section, build_report
from tillbook.schemas import MONEY_TOTAL


def line_totals() -> list[Column]:
    """Return aggregate expressions for ``n_lines``, ``total_sales`` and ``total_profit``."""
    return [
        count("*").alias("n_lines"),
        F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
    ]


def totals_descending(lines: DataFrame, key: str, measure: str) -> DataFrame:
    """Return ``total_<measure>`` per key in descending order, nulls last, breaking ties by key."""
    total_column = f"total_{measure}"
    return total_by(lines, [key], measure, total_column).orderBy(
        desc(total_column), key
    )


def mean_profit_by(lines: DataFrame, key: str) -> DataFrame:
    """Return the mean profit per line (``avg_profit``) for each key."""
    return lines.groupBy(key).agg(unrounded_mean("profit").alias("avg_profit"))


def _daily_sales(lines: DataFrame) -> DataFrame:
    """Aggregate sales by raw date string, so each distinct string is parsed only once."""
    sales_by_raw_date = total_by(lines, ["order_date"], "sales", "sales")
    return sales_by_raw_date.withColumn("order_date", parse_date("order_date"))


def _sales_per(lines: DataFrame, *periods: Column) -> DataFrame:
    total = F.sum("sales").cast(MONEY_TOTAL).alias("monthly_sales")
    return _daily_sales(lines).groupBy(*periods).agg(total)


def monthly_sales(lines: DataFrame, by_year: bool = False) -> DataFrame:
    """Return sales per month of the year, combining all years unless ``by_year`` is set.

    Unparseable dates are grouped under a null month.
    """
    periods = {"year": year("order_date")} if by_year else {}
    periods["month"] = F.month("order_date")
    totals = _sales_per(lines, *(part.alias(name) for name, part in periods.items()))
    return totals.orderBy(*periods)


def monthly_sales_trend(lines: DataFrame) -> DataFrame:
    """Return sales per calendar month with month-over-month and year-over-year changes.

    Each monthly total is exploded to offsets of 0, 1 and 12 months, so a missing comparison month
    yields a null change instead of falling back to an earlier month.
    """
    monthly_totals = _sales_per(lines, month_index("order_date").alias("month"))
    exploded = monthly_totals.withColumn("lag", explode(lit([0, 1, 12])))
    current_sales, prior_month_sales, prior_year_sales = (
        F.max(when(col("lag") == lag, col("monthly_sales"))) for lag in (0, 1, 12)
    )
    return (
        exploded.groupBy(col("month") + col("lag"))
        .agg(
            F.max(when(col("lag") == 0, col("month"))).alias("month"),
            current_sales.alias("monthly_sales"),
            (current_sales - prior_month_sales).cast(MONEY_TOTAL).alias("month_change"),
            (current_sales - prior_year_sales).cast(MONEY_TOTAL).alias("year_change"),
        )
        .where(isnotnull("month"))
        .orderBy("month")
        .select(
            *year_and_month(col("month")),
            "monthly_sales",
            "month_change",
            "year_change",
        )
    )


def discount_profit_impact(lines: DataFrame) -> DataFrame:
    """Return the line count, sales, profit and ``loss_lines`` for each discount level."""
    loss_count = count_if(col("profit") < 0).alias("loss_lines")
    return lines.groupBy("discount").agg(*line_totals(), loss_count)


def sales_profit_summary(
    lines: DataFrame, dimensions: Sequence[str] = ("category", "region")
) -> DataFrame:
    """Return the line count, sales and profit, overall and by each dimension."""
    return rollup_by_dimension(
        lines.groupBy(*dimensions).agg(*line_totals()), dimensions, ["n_lines"]
    )


def sales_exploration_report(lines: DataFrame) -> DataFrame:
    """Build a summary report of key sales metrics.

    All sections except monthly sales share one scan. Monthly sales use a separate column-pruned
    scan, which is cheaper than parsing the date of every line.
    """
    dimensions = ["category", "quantity", "region", "sub_category"]
    base_totals = lines.groupBy(*dimensions).agg(
        *line_totals(), count("profit").alias("n_profits")
    )
    mean_profit = try_divide(col("total_profit").cast("double"), "n_profits")
    filters = {
        name: col("breakdown") == name for name in ("overall", "month", *dimensions)
    }
    # Rank sub-categories together to keep the top one; every other row gets its own rank group.
    rank_group = when(~filters["sub_category"], col("label"))
    aggregates = rollup_by_dimension(base_totals, dimensions, ["n_lines"]).withColumns(
        {"avg_profit": mean_profit, "contest": rank_group}
    )
    sort_columns = [desc("total_profit"), "label"]
    top_rows = top_k_rows(
        aggregates, ["breakdown", "contest"], sort_columns, 1, "place"
    )

    month = F.month("order_date").cast("string").alias("label")
    monthly_totals = _sales_per(lines, month).withColumn("breakdown", lit("month"))
    report_rows = top_rows.unionByName(monthly_totals, allowMissingColumns=True)

    numeric_label = col("label").try_cast("int")
    sections = [
        Section("total_rows", filters["overall"], "n_lines"),
        Section("category_sales", filters["category"], "total_sales"),
        Section("category_profit", filters["category"], "total_profit"),
        Section("quantity_lines", filters["quantity"], "n_lines", numeric_label),
        Section("region_avg_profit", filters["region"], "avg_profit"),
        Section("month_sales", filters["month"], "monthly_sales", numeric_label),
        Section("best_sub_category", filters["sub_category"], "total_profit"),
    ]
    return build_report(report_rows, sections)
