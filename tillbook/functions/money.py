"""Price tiers, item values and means. Amounts use decimals so sums do not depend on row order."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

# Tier labels in ascending price order, and the inclusive bounds of the middle tier.
TIER_LABELS = ("Budget", "Mid-Range", "Premium")
MID_RANGE = (1000, 3000)


def price_tier(
    column: str,
    mid_range: tuple[int, int] = MID_RANGE,
    labels: tuple[str, str, str] = TIER_LABELS,
) -> Column:
    """Return a price's tier label, or null for a null price. ``mid_range`` is inclusive."""
    price = col(column)
    low, high = mid_range
    low_label, mid_label, high_label = labels
    return (
        when(price > high, high_label)
        .when(price >= low, mid_label)
        .when(price < low, low_label)
    )


def item_value() -> Column:
    """Compute the exact discounted value of an order item, treating a null discount as zero."""
    percent_paid = 100 - coalesce("discount_pct", lit(Decimal(0)))
    return col("quantity") * col("unit_price") * percent_paid * lit(Decimal("0.01"))


def round_to_cents(amount: Column) -> Column:
    """Round an exact amount to two decimal places, half away from zero."""
    return F.round(amount, 2).cast("decimal(38,2)")


def unrounded_mean(column: str) -> Column:
    """Compute the mean as a double, since Spark's decimal average is limited to six places."""
    return try_divide(F.sum(column).cast("double"), count(column))
