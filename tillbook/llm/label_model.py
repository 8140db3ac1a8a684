"""Estimate the accuracy of labelling rules without ground-truth labels.

Implements the two-class model of Dawid and Skene (Applied Statistics, 1979). Each document is good
or bad, and each rule has a separate accuracy for each class when it does not abstain.
Expectation-maximisation only needs the count of each vote pattern.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

GOOD, ABSTAIN, BAD = 1, 0, -1

# Priors: most documents are good, rules rarely reject a good one, and each rule detects only some
# kinds of bad ones. The prior's pseudo-count scales with the corpus size. This prevents label
# switching and keeps a corpus with no bad documents from being split into two classes.
PRIOR_GOOD_SHARE = 0.8
PRIOR_ACCURACY_ON_GOOD = 0.998
PRIOR_ACCURACY_ON_BAD = 0.3
PRIOR_WEIGHT, LEAST_PRIOR_DOCUMENTS = 0.05, 20

_MAX_ITERATIONS, _TOLERANCE = 200, 1e-7


@dataclass(frozen=True)
class LabelModel:
    """Model parameters: the fraction of good documents and each rule's per-class accuracy."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    @property
    def prior_log_odds(self) -> float:
        """The log-odds that a document is good if all rules abstain."""
        return math.log(self.good_share / (1 - self.good_share))

    def evidence(self, rule_idx: int) -> list[float]:
        """Return a rule's log-likelihood ratios for BAD, ABSTAIN and GOOD votes, in that order."""
        sensitivity = self.accuracy_on_good[rule_idx]
        specificity = self.accuracy_on_bad[rule_idx]
        return [
            math.log((1 - sensitivity) / specificity),
            0.0,
            math.log(sensitivity / (1 - specificity)),
        ]

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a document is good for each vote pattern."""
        log_odds = np.full(len(patterns), self.prior_log_odds)
        for rule_idx, votes in enumerate(patterns.T):
            log_odds += np.array(self.evidence(rule_idx))[votes - BAD]
        return (1 + np.tanh(log_odds / 2)) / 2


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], num_rules: int
) -> LabelModel:
    """Fit the maximum a posteriori model from the document count of each vote pattern."""
    patterns = np.array(list(pattern_counts), np.int8).reshape(-1, num_rules)
    counts = np.array(list(pattern_counts.values()), np.float64)
    pseudo_count = max(PRIOR_WEIGHT * counts.sum(), LEAST_PRIOR_DOCUMENTS)

    def estimate_accuracies(
        class_counts: np.ndarray, label: int, prior: float
    ) -> tuple[float, ...]:
        correct_votes = class_counts @ (patterns == label)
        total_votes = class_counts @ (patterns != ABSTAIN)
        return tuple(
            (
                (correct_votes + pseudo_count * prior) / (total_votes + pseudo_count)
            ).tolist()
        )

    model = LabelModel(
        PRIOR_GOOD_SHARE,
        (PRIOR_ACCURACY_ON_GOOD,) * num_rules,
        (PRIOR_ACCURACY_ON_BAD,) * num_rules,
    )
    posteriors = model.posterior(patterns)
    for _ in range(_MAX_ITERATIONS):
        good_counts = counts * posteriors
        model = LabelModel(
            float(
                (good_counts.sum() + pseudo_count * PRIOR_GOOD_SHARE)
                / (counts.sum() + pseudo_count)
            ),
            estimate_accuracies(good_counts, GOOD, PRIOR_ACCURACY_ON_GOOD),
            estimate_accuracies(counts - good_counts, BAD, PRIOR_ACCURACY_ON_BAD),
        )
        prev_posteriors = posteriors
        posteriors = model.posterior(patterns)
        if np.abs(posteriors - prev_posteriors).max(initial=0) < _TOLERANCE:
            break
    return model
