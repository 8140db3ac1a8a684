"""Sketch-based approximations and models trained on the sales history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import forecast, loss_risk, margins, segments
from tillbook.operators import sketches
from tillbook.queries.common import ORDER_DATE_SQL, open_store
from tillbook.sources.tables import read_table

_PERCENTILES = (25, 50, 75, 90, 99)


def _read_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_raw")


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and order counts per region and category."""
    group_by = ["region", "category"]
    counts = sketches.estimate_distinct_counts(
        _read_sales_lines(spark, data_dir), group_by, ["customer_name", "order_id"]
    )
    return counts.toDF(*group_by, "n_lines", "approx_customers", "approx_orders")


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate line-level sales quantiles per category, to choose thresholds for large sales."""
    lines = _read_sales_lines(spark, data_dir)
    return sketches.estimate_quantiles(
        lines, ["category"], "sales", _PERCENTILES, "approx_sales"
    )


def approx_order_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank orders by sales to within 0.5% of the row count, without shuffling the table."""
    orders = read_table(spark, data_dir, "ledger_orders").select("order_id", "sales")
    return sketches.with_approximate_rank(orders, "sales", "approx_rank")


def approx_frequent_products(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find products that appear in more than ``share`` of sales lines, with estimated counts."""
    frequent = sketches.find_frequent_values(
        _read_sales_lines(spark, data_dir), "product_id", share
    )
    return frequent.toDF("product_id", "approx_lines", "total_lines")


def discount_margin_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress margin on discount per sub-category and estimate the break-even discount."""
    return margins.fit_discount_margins(_read_sales_lines(spark, data_dir))


DISCOUNT_MARGIN_MODEL_SQL = """
SELECT sub_category, count(*) AS n_lines,
       CASE WHEN count(DISTINCT discount) > 1 THEN regr_slope(margin, discount) END AS slope,
       CASE WHEN slope IS NOT NULL THEN regr_intercept(margin, discount) END AS intercept,
       CASE WHEN slope < 0 THEN -intercept / slope END AS break_even_discount
FROM (SELECT DISTINCT *, CAST(profit AS DOUBLE) / sales AS margin FROM sales_raw WHERE sales > 0)
WHERE margin IS NOT NULL AND discount IS NOT NULL
GROUP BY 1
"""


def loss_risk_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first_scored_year: int = 2018,
) -> DataFrame:
    """Train a loss classifier on sales lines before ``first_scored_year`` and score later lines."""
    store = open_store(spark, target)
    version = loss_risk.train_and_publish_scores(
        _read_sales_lines(spark, data_dir), store, first_scored_year
    )
    return version.read(loss_risk.LOSS_SCORES).select(
        "row_id", "loss_probability", "is_loss"
    )


def monthly_sales_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 12
) -> DataFrame:
    """Fit trend and seasonality per category and forecast sales for the next ``horizon`` months."""
    return forecast.forecast_monthly_sales(
        _read_sales_lines(spark, data_dir), horizon=horizon
    )


MONTHLY_SALES_FORECAST_SQL = f"""
WITH observed AS (
    SELECT category, year(day) * 12 + month(day) - 1 AS t, CAST(sum(sales) AS DOUBLE) AS y
    FROM (SELECT DISTINCT *, {ORDER_DATE_SQL} AS day FROM sales_raw)
    WHERE day IS NOT NULL AND sales IS NOT NULL GROUP BY ALL
),
slopes AS (
    SELECT category, coalesce(sum(dt * y) / nullif(sum(dt * dt), 0), 0) AS slope
    FROM (SELECT *, t - avg(t) OVER (PARTITION BY category, t % 12) AS dt FROM observed)
    GROUP BY 1
),
ahead AS (SELECT *, (SELECT max(t) FROM observed) + unnest(range(1, 13)) AS t FROM slopes)
SELECT a.category, CAST(a.t // 12 AS INTEGER) AS order_year,
       CAST(a.t % 12 + 1 AS INTEGER) AS order_month, avg(y + slope * (a.t - o.t)) AS forecast_sales
FROM ahead a
LEFT JOIN observed o ON o.category IS NOT DISTINCT FROM a.category AND o.t % 12 = a.t % 12
GROUP BY ALL
"""


def customer_value_segments(
    spark: SparkSession, data_dir: str, k: int = 4
) -> DataFrame:
    """Segment customers by order count, sales and recency."""
    return segments.segment_customers(read_table(spark, data_dir, "ledger_orders"), k)
