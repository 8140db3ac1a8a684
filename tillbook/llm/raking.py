"""Iterative proportional fitting (raking) of sampling rates to multiple marginal targets.

Based on Deming and Stephan (1940). A cell's rate is the product of one factor per level, and the
factors are rescaled one dimension at a time to match that dimension's target totals. Rates are
capped at 1 because documents are sampled without replacement (Deville and Särndal, JASA 1992).

Two implementations give the same solution: one for NumPy arrays and one for DataFrames of any size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from tillbook.operators.joins import lookup_join
from tillbook.sources.scratch import materialize

TOLERANCE = 1e-9

_MAX_SWEEPS = 2000

# Cap the factors so that infeasible targets cannot overflow a double.
_MAX_WEIGHT = 1e12


def attainable_totals(
    shares: np.ndarray, available: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate ``budget`` by ``shares``, redistributing any level's shortfall to the other levels."""
    totals = np.zeros(len(shares))
    is_active = shares > 0
    while is_active.any():
        requested = (
            (budget - totals[~is_active].sum()) * shares / shares[is_active].sum()
        )
        totals[is_active] = np.minimum(requested, available)[is_active]
        is_exhausted = is_active & (requested > available)
        if not is_exhausted.any():
            break
        is_active &= ~is_exhausted
    return totals


def rake(
    tokens: np.ndarray, levels: Sequence[np.ndarray], targets: Sequence[np.ndarray]
) -> tuple[np.ndarray, float]:
    """Return each cell's sampling rate and the maximum marginal error as a fraction of the budget.

    Cell ``i`` has ``tokens[i]`` tokens and belongs to level ``levels[d][i]`` of dimension ``d``.
    ``targets[d]`` holds the target token count per level. If targets conflict, later dimensions
    take precedence.
    """
    weights = np.ones(len(tokens))
    budget = max(max(target.sum() for target in targets), 1.0)

    def compute_marginals(level: np.ndarray, target: np.ndarray) -> np.ndarray:
        return np.bincount(level, tokens * np.minimum(weights, 1), len(target))

    for _ in range(_MAX_SWEEPS):
        for level, target in zip(levels, targets):
            totals = compute_marginals(level, target)
            factors = np.divide(
                target, totals, out=np.zeros(len(target)), where=totals > 0
            )
            weights = np.minimum(weights * factors[level], _MAX_WEIGHT)
        errors = [
            np.abs(compute_marginals(*pair) - pair[1]).max(initial=0)
            for pair in zip(levels, targets)
        ]
        if (max_error := max(errors) / budget) < TOLERANCE:
            break
    return np.minimum(weights, 1), max_error


def with_attainable_totals(levels_df: DataFrame, budget: float) -> DataFrame:
    """Add :func:`attainable_totals` as ``target`` to materialized ``share`` and ``available`` rows."""
    share = col("share")
    available = col("available")
    scale, prev_num_exhausted = 0.0, -1
    while True:
        is_exhausted = scale * share > available
        sums = [F.sum(when(is_exhausted, available)), F.sum(when(~is_exhausted, share))]
        [(num_exhausted, exhausted_total, active_shares)] = levels_df.agg(
            count_if(is_exhausted), *sums
        ).collect()
        if num_exhausted <= prev_num_exhausted or not active_shares:
            return levels_df.withColumn("target", least(scale * share, available))
        scale = (budget - (exhausted_total or 0)) / active_shares
        prev_num_exhausted = num_exhausted


def rake_table(
    cells_df: DataFrame, targets: Mapping[str, DataFrame], budget: float
) -> tuple[DataFrame, float]:
    """Add ``probability`` to materialized ``cell`` and ``tokens`` rows, fitted as in :func:`rake`.

    ``targets`` maps each dimension to its ``level`` and ``target`` rows. Only the factors are
    materialized between steps. Totals are partially aggregated before the shuffle, so a level may
    span any number of cells.
    """
    factors = {
        name: levels_df.withColumn("factor", lit(1.0))
        for name, levels_df in targets.items()
    }
    max_error = math.inf
    for _ in range(_MAX_SWEEPS):
        prev_error, max_error = max_error, 0.0
        for dimension in targets:
            factors[dimension], error = _rescale_factors(
                _compute_cell_probabilities(cells_df, factors),
                dimension,
                factors[dimension],
            )
            max_error = max(max_error, error / max(budget, 1.0))
        # With conflicting targets, the error converges to a nonzero value.
        if min(max_error, abs(prev_error - max_error)) < TOLERANCE:
            break
    return _compute_cell_probabilities(cells_df, factors), max_error


def _compute_cell_probabilities(
    cells_df: DataFrame, factors: Mapping[str, DataFrame]
) -> DataFrame:
    weighted_df = cells_df.withColumn("weight", lit(1.0))
    for dimension, levels_df in factors.items():
        keyed_df = weighted_df.withColumn("level", col("cell")[dimension])
        joined_df = lookup_join(
            keyed_df, levels_df.select("level", "factor"), ["level"]
        )
        weighted_df = joined_df.selectExpr(
            "cell", "tokens", "weight * factor AS weight"
        )
    return weighted_df.selectExpr("cell", "tokens", "least(weight, 1) AS probability")


def _rescale_factors(
    rates_df: DataFrame, dimension: str, levels_df: DataFrame
) -> tuple[DataFrame, float]:
    """Return a dimension's factors rescaled to its targets, and the maximum error before rescaling."""
    level = col("cell")[dimension].alias("level")
    totals_df = rates_df.groupBy(level).agg(
        expr("sum(tokens * probability) AS supplied")
    )
    target = col("target")
    marginal = col("supplied")
    observation = Observation()
    joined_df = lookup_join(levels_df, totals_df, ["level"]).observe(
        observation, F.max(F.abs(marginal - target)).alias("largest")
    )
    factor = col("factor") * zeroifnull(try_divide(target, marginal))
    capped_factor = least(factor, lit(_MAX_WEIGHT)).alias("factor")
    return (
        materialize(joined_df.select("level", "target", capped_factor)),
        observation.get["largest"],
    )
