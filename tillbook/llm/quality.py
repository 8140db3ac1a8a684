"""Score quality with weak supervision: rules vote or abstain, and a label model weights the votes.

Documents are filtered on the posterior probability of being good, not on any single rule. They are
processed with built-in Spark functions only. The model is fitted on the full dataset using a count
per vote pattern, of which there are at most ``3 ** len(rules)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit, tanh, when

from tillbook.llm.columns import unwrap_columns, sanitized_text, wrap_columns
from tillbook.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from tillbook.llm.signals import STOP_WORDS, compute_text_signals
from tillbook.sources.scratch import materialize


class QualityRule(NamedTuple):
    """A labeling rule defined by SQL predicates on text signals. It abstains if neither matches."""

    name: str
    bad: str
    good: str


RULES = (
    QualityRule("length", "n_words < 50", "n_words >= 100"),
    QualityRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    QualityRule(
        "letters",
        "n_non_letters > 0.2 * word_chars",
        "n_non_letters < 0.08 * word_chars",
    ),
    QualityRule(
        "real_words",
        "n_letterless_words > 0.2 * n_words",
        "n_letterless_words < 0.05 * n_words",
    ),
    QualityRule(
        "digits", "n_digits > 0.25 * word_chars", "n_digits < 0.05 * word_chars"
    ),
    QualityRule(
        "capitals", "n_capitals > 0.3 * word_chars", "n_capitals < 0.1 * word_chars"
    ),
    QualityRule(
        "exclamations",
        "n_exclamations > 0.15 * n_words",
        "n_exclamations < 0.02 * n_words",
    ),
    QualityRule(
        "repeated_lines", "n_dup_lines > 0.3 * n_lines", "n_dup_lines < 0.1 * n_lines"
    ),
    QualityRule(
        "repeated_phrases",
        "n_repeat_words > 0.4 * n_words",
        "n_repeat_words < 0.2 * n_words",
    ),
    QualityRule(
        "vocabulary",
        "n_distinct_words < 2 * sqrt(n_words)",
        "n_distinct_words > 0.5 * n_words",
    ),
    QualityRule("stop_words", "n_stop_words < 2", "n_stop_words >= 6"),
    QualityRule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "n_words > 0 AND word_chars BETWEEN 4 * n_words AND 7 * n_words",
    ),
    QualityRule(
        "sentences",
        "n_words NOT BETWEEN 2 * n_sentence_ends AND 100 * (n_sentence_ends + 1)",
        "n_words > 0 AND n_words BETWEEN 5 * n_sentence_ends AND 40 * n_sentence_ends",
    ),
)

# Hard filter: reject text that is too short or too repetitive, regardless of the rule votes.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


class QualityVotes:
    """Materialized text signals for a set of documents, and the rule votes derived from them.

    ``columns`` lists the input columns to keep alongside the signals (all by default).
    """

    def __init__(
        self,
        docs: DataFrame,
        rules: Sequence[QualityRule] = RULES,
        columns: Sequence[str] | None = None,
        stop_words: Sequence[str] = STOP_WORDS,
    ) -> None:
        signals = compute_text_signals(sanitized_text(), stop_words).alias("signals")
        signals_df = materialize(docs.select(wrap_columns(columns), signals))
        self._signals = signals_df.select("row", "signals.*")
        self._votes = [
            when(expr(rule.bad), BAD).when(expr(rule.good), GOOD).otherwise(ABSTAIN)
            for rule in rules
        ]

    def fit(self) -> LabelModel:
        """Fit a label model on these documents to estimate each rule's accuracy, in rule order."""
        patterns = self._signals.groupBy(array(*self._votes)).count().collect()
        counts = {tuple(votes): count for votes, count in sorted(patterns)}
        return fit_label_model(counts, len(self._votes))

    def scored(self, model: LabelModel, threshold: float = 0.5) -> DataFrame:
        """Return the documents with signals, ``votes``, ``quality``, ``base_failed`` and ``kept``."""
        signal_columns = {
            name: col(name) for name in self._signals.columns if name != "row"
        }
        score_columns = {
            "votes": array(*self._votes),
            "quality": self._quality(model),
            "base_failed": expr(BASE_FAILURE_CONDITION),
            "kept": self._is_kept(model, threshold),
        }
        return unwrap_columns(self._signals, signal_columns | score_columns)

    def kept(self, model: LabelModel, threshold: float = 0.5) -> DataFrame:
        """Return the documents that pass the quality filter, without adding columns."""
        return unwrap_columns(self._signals.where(self._is_kept(model, threshold)), {})

    def _is_kept(self, model: LabelModel, threshold: float) -> Column:
        return ~expr(BASE_FAILURE_CONDITION) & (self._quality(model) >= threshold)

    def _quality(self, model: LabelModel) -> Column:
        log_odds = lit(model.prior_log_odds)
        for rule_index, vote in enumerate(self._votes):
            log_odds += lit(model.evidence(rule_index))[vote - BAD]
        return (1 + tanh(log_odds / 2)) / 2


def score_quality(
    docs: DataFrame,
    threshold: float = 0.5,
    rules: Sequence[QualityRule] = RULES,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Add the text signals, ``votes``, the posterior ``quality`` and the filter flags.

    A document is ``kept`` if its quality is at least ``threshold`` and it is not ``base_failed``.
    Text is never truncated; null or empty text has no words and therefore fails. Duplicate rows each
    count in the fit and get the same result. Empty input returns an empty result. ``columns`` (all
    by default) are preserved, including nulls, unless an output column has the same name.
    """
    votes = QualityVotes(docs, rules, columns)
    return votes.scored(votes.fit(), threshold)


def filter_quality(
    docs: DataFrame, threshold: float = 0.5, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return the documents that :func:`score_quality` marks ``kept``, with all columns unchanged."""
    votes = QualityVotes(docs, rules)
    return votes.kept(votes.fit(), threshold)
