"""Predict whether an order line is unprofitable from its discount and product sub-category.

The model is a lookup table of smoothed loss rates. The rate for each discount and sub-category
is shrunk toward the rate for the discount alone, with less shrinkage as the sample size grows.
The model is fitted in a single aggregation and is easy to interpret.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    substring,
    zeroifnull,
)

from tillbook.functions.dates import parse_date
from tillbook.operators.joins import lookup_join
from tillbook.plans.ledger import deduplicate_lines
from tillbook.sources.scratch import materialize
from tillbook.sources.store import Store, Version

logger = logging.getLogger(__name__)

LOSS_SCORES = "loss_scores"
FEATURES = ("discount", "sub_category")

# Sample size at which the sub-category's rate and the discount-level prior have equal weight.
PRIOR_LINES = 30


@dataclass(frozen=True)
class LossModel:
    """Loss-rate model storing ``lines`` and ``losses`` counts per discount and sub-category."""

    cells: DataFrame

    @classmethod
    def fit(cls, lines: DataFrame) -> LossModel:
        """Fit the model on order lines with non-null profit."""
        counts = (
            lines.where(isnotnull("profit"))
            .groupBy(*FEATURES)
            .agg(count("*").alias("lines"), count_if(col("profit") < 0).alias("losses"))
        )
        return cls(materialize(counts))

    def score(self, lines: DataFrame) -> DataFrame:
        """Add ``loss_probability`` and a discount-only ``baseline`` prediction.

        For a null or unseen discount, the baseline falls back to the overall loss rate, or to 0.5
        if the training set was empty.
        """
        loss_rate = F.sum("losses") / F.sum("lines")
        by_discount = self.cells.groupBy("discount").agg(loss_rate.alias("baseline"))
        baseline = coalesce("baseline", self.cells.select(loss_rate).scalar(), lit(0.5))
        smoothed_losses = zeroifnull("losses") + PRIOR_LINES * col("baseline")
        return (
            lookup_join(
                lines.join(by_discount, "discount", "left"),
                self.cells,
                FEATURES,
                "left",
            )
            .withColumn("baseline", baseline)
            .withColumn(
                "loss_probability",
                smoothed_losses / (zeroifnull("lines") + PRIOR_LINES),
            )
            .drop("lines", "losses")
        )


def evaluate_predictions(scored_df: DataFrame) -> dict[str, float | None]:
    """Return the count, accuracy, and model and baseline Brier scores for labeled rows."""
    label = col("is_loss").cast("int")
    probability = col("loss_probability")
    [metrics] = scored_df.agg(
        count(label).alias("lines"),
        avg((probability - label) ** 2).alias("squared_error"),
        avg((col("baseline") - label) ** 2).alias("baseline_squared_error"),
        avg(((probability > 0.5) == col("is_loss")).cast("int")).alias("accuracy"),
    ).collect()
    return metrics.asDict()


def train_and_publish_scores(
    lines: DataFrame, store: Store, first_scored_year: int
) -> Version:
    """Train on lines before ``first_scored_year`` and publish ``loss_scores`` from that year on.

    Metrics from :func:`evaluate_predictions` on the scored lines are stored in the version's
    ``progress``.
    """
    # Filter on the year first so that each scan parses only the dates in its own split.
    is_test = substring("order_date", -4, 4) >= f"{first_scored_year:04d}"
    has_valid_date = parse_date("order_date").isNotNull()
    train_df, test_df = (
        deduplicate_lines(lines.where(in_split & has_valid_date), [*FEATURES, "profit"])
        for in_split in (~is_test, is_test)
    )
    scored_df = (
        LossModel.fit(train_df).score(test_df).withColumn("is_loss", col("profit") < 0)
    )

    draft = store.draft()
    draft.replace(
        LOSS_SCORES,
        scored_df.select("row_id", "loss_probability", "is_loss", "baseline"),
    )
    draft.progress[LOSS_SCORES] = evaluate_predictions(draft.read(LOSS_SCORES))
    logger.info(
        "loss model on lines from %d: %s",
        first_scored_year,
        draft.progress[LOSS_SCORES],
    )
    return draft.publish()
