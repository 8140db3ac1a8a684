"""Forecast monthly sales using a linear trend with month-of-year seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    regr_sxx,
    regr_sxy,
    sequence,
    struct,
    try_divide,
    try_element_at,
    zeroifnull,
)

from tillbook.functions.dates import month_index, parse_date, year_and_month
from tillbook.operators.aggregates import total_by
from tillbook.plans.ledger import deduplicate_lines
from tillbook.sources.scratch import materialize


def forecast_monthly_sales(
    lines: DataFrame, group_col: str = "category", horizon: int = 12
) -> DataFrame:
    """Return ``forecast_sales`` per group for ``horizon`` months after the latest month overall.

    Months without sales are treated as missing, not zero. The forecast is null for calendar months
    in which a group has no history.
    """
    models = materialize(
        _fit_seasonal_trend(_aggregate_observed_months(lines, group_col), group_col)
    )
    latest_month = models.select(F.max("last_month")).scalar()
    future_df = models.withColumn("step", explode(sequence(lit(1), lit(horizon))))
    month = col("month")
    centroid = try_element_at("centres", month % 12)
    forecast = centroid["sales"] + col("slope") * (month - centroid["month"])
    return future_df.withColumn("month", latest_month + col("step")).select(
        group_col, *year_and_month(month), forecast.alias("forecast_sales")
    )


def _aggregate_observed_months(lines: DataFrame, group_col: str) -> DataFrame:
    deduped = deduplicate_lines(
        lines.where(isnotnull("sales")), [group_col, "order_date", "sales"]
    )
    daily = total_by(deduped, [group_col, "order_date"], "sales", "sales")
    parsed = daily.withColumn("order_date", parse_date("order_date"))
    monthly = total_by(
        parsed, [group_col, month_index("order_date").alias("month")], "sales", "sales"
    )
    return monthly.where(isnotnull("month")).withColumn(
        "sales", col("sales").cast("double")
    )


def _fit_seasonal_trend(monthly_sales: DataFrame, group_col: str) -> DataFrame:
    """Fit a seasonal linear trend per group using closed-form least squares.

    Each calendar month has its own intercept, so its regression line passes through the centroid
    of its observations. The shared slope is fitted to the deviations from those centroids.
    """
    seasonal_stats = monthly_sales.groupBy(
        group_col, (col("month") % 12).alias("season")
    ).agg(
        struct(avg("month").alias("month"), avg("sales").alias("sales")).alias(
            "centre"
        ),
        regr_sxy("sales", "month").alias("sxy"),
        regr_sxx("sales", "month").alias("sxx"),
        F.max("month").alias("last_month"),
    )
    return seasonal_stats.groupBy(group_col).agg(
        zeroifnull(try_divide(F.sum("sxy"), F.sum("sxx"))).alias("slope"),
        # The collected list is bounded at 12 entries, one per calendar month.
        map_from_entries(collect_list(struct("season", "centre"))).alias("centres"),
        F.max("last_month").alias("last_month"),
    )
