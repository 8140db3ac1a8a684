"""Model profit margin as a linear function of discount."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, regr_slope, when

from tillbook.plans.ledger import deduplicate_lines

# Tolerance relative to the mean absolute margin. Smaller slopes are floating-point noise, and
# their sign depends on row order.
_EPSILON = 1e-12


def fit_discount_margins(
    lines: DataFrame, group_col: str = "sub_category"
) -> DataFrame:
    """Fit ``margin = intercept + slope * discount`` per group using least squares.

    ``break_even_discount`` is the discount at which the fitted margin is zero, for negative slopes
    only. Returns and lines with zero sales have no margin and are excluded. A group needs at least
    two distinct discounts to be fitted.
    """
    valid_df = lines.where(
        (col("sales") > 0) & isnotnull("profit") & isnotnull("discount")
    )
    margins = deduplicate_lines(
        valid_df, [group_col, "sales", "profit", "discount"]
    ).select(
        group_col,
        col("discount").cast("double"),
        (col("profit").cast("double") / col("sales").cast("double")).alias("margin"),
    )
    raw_slope = regr_slope("margin", "discount")
    denoised = when(
        F.abs(raw_slope) > _EPSILON * avg(F.abs("margin")), raw_slope
    ).otherwise(0.0)
    slope = when(F.min("discount") < F.max("discount"), denoised)
    coefficients = margins.groupBy(group_col).agg(
        count("*").alias("n_lines"),
        slope.alias("slope"),
        (avg("margin") - slope * avg("discount")).alias("intercept"),
    )
    break_even = when(col("slope") < 0, -col("intercept") / col("slope"))
    return coefficients.withColumn("break_even_discount", break_even)
