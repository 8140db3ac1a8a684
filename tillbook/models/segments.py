"""Segment customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    unix_date,
    when,
)

from tillbook.errors import TillbookError
from tillbook.sources.scratch import materialize

# K-means occasionally produces an empty cluster, in which case it is retried with a new seed.
_NUM_RESTARTS = 10


def segment_customers(orders: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return order count, total sales, idle days and a k-means ``segment_no`` per customer name.

    Segments are numbered from 1 by ascending mean sales. There are fewer than ``num_segments``
    only if there are not enough distinct customer profiles.
    """
    profiles = _build_customer_profiles(orders)
    scaled_df = _with_scaled_features(profiles)
    k = scaled_df.select("point").distinct().limit(num_segments).count()
    if k < 2:
        return profiles.withColumn("segment_no", lit(1))

    features = scaled_df.withColumn("features", array_to_vector("point"))
    for seed in range(_NUM_RESTARTS):
        model = KMeans(k=k, seed=seed, initSteps=2 + seed, maxIter=100, tol=5e-3).fit(
            features
        )
        clustered = model.transform(features)
        means = (
            clustered.groupBy("prediction")
            .agg(avg("total_sales").alias("mean"))
            .collect()
        )
        if len(means) == k:
            sorted_clusters = [
                row.prediction for row in sorted(means, key=lambda row: row.mean)
            ]
            segment_no = array_position(lit(sorted_clusters), col("prediction")).cast(
                "int"
            )
            return clustered.select(*profiles.columns, segment_no.alias("segment_no"))
    raise TillbookError(
        f"k-means found no {k} non-empty segments in {_NUM_RESTARTS} attempts"
    )


def _build_customer_profiles(orders: DataFrame) -> DataFrame:
    totals = materialize(
        orders.dropna(subset=["customer_name", "order_date", "sales"])
        .groupBy("customer_name")
        .agg(
            count("*").alias("total_orders"),
            F.sum("sales").alias("total_sales"),
            F.max("order_date").alias("last_order"),
        )
    )
    [(latest_day,)] = totals.agg(unix_date(F.max("last_order"))).collect()
    idle_days = lit(latest_day) - unix_date("last_order")
    return totals.withColumn("idle_days", idle_days).drop("last_order")


def _with_scaled_features(profiles: DataFrame) -> DataFrame:
    """Add standardized features as ``point``. Log scaling keeps large accounts from dominating."""
    clipped_sales = greatest("total_sales", lit(0))
    features = [log1p("total_orders"), log1p(clipped_sales), col("idle_days")]
    # Floating-point error can give a constant feature a nonzero standard deviation.
    stat_exprs = [
        struct(avg(feature), when(F.min(feature) < F.max(feature), stddev_pop(feature)))
        for feature in features
    ]
    [stats] = profiles.agg(*stat_exprs).collect()
    scaled = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    ]
    return profiles.withColumn("point", array(*scaled))
