"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Token counts are summed per *cell*, a combination of the three dimensions. Cells are calibrated to
the targets by raking (iterative proportional fitting), and each document is sampled with its
cell's probability. A small cell table is collected and broadcast, which avoids shuffling text and
is unaffected by skew. A large one, such as when every web domain is a source, is raked in Spark
and joined back to the documents.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillbook.llm.columns import unwrap_columns, wrap_columns
from tillbook.llm.raking import (
    attainable_totals,
    rake,
    rake_table,
    with_attainable_totals,
)
from tillbook.llm.topics import with_topics
from tillbook.operators.joins import lookup_join
from tillbook.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_result,
)

logger = logging.getLogger(__name__)

# Maximum number of cells to collect to the driver and broadcast.
CELLS_IN_MEMORY = 1_000_000

_TARGET_ERROR_WARNING_THRESHOLD = 1e-3


@dataclass(frozen=True)
class MixtureSpec:
    """Configuration for sampling ``fraction`` of all ``tokens``, stratified by ``dimensions``.

    ``targets`` maps a dimension to its weights by level; omitted levels are not sampled. A
    dimension without targets is smoothed: each level is weighted by its token count raised to
    ``exponent``. A level with too few tokens is included in full, and the shortfall is
    redistributed across the other levels.
    """

    fraction: float = 0.6
    dimensions: Sequence[str] = ("topic", "lang", "source")
    targets: Mapping[str, Mapping[Any, float]] = field(default_factory=dict)
    exponent: float = 0.7
    tokens: str = "n_tokens"

    def __post_init__(self) -> None:
        if not 0 < self.fraction <= 1:
            raise ValueError("fraction must be above 0 and at most 1")
        if not self.dimensions or not set(self.targets) <= set(self.dimensions):
            raise ValueError("there must be dimensions, and targets only for those")
        if any(
            weight < 0
            for weights in self.targets.values()
            for weight in weights.values()
        ):
            raise ValueError("a target weight must not be negative")


def calibrate(docs: DataFrame, mixture: MixtureSpec = MixtureSpec()) -> DataFrame:
    """Return ``tokens`` and sampling ``probability`` for each ``cell`` (a struct of the dimensions).

    Supports any number of cells. If the targets conflict, later dimensions take precedence and a
    warning is logged.
    """
    spark = docs.sparkSession
    token_sum = (
        F.sum(greatest(col(mixture.tokens), lit(0))).cast("double").alias("tokens")
    )
    cells, num_cells = materialize_counted(
        docs.groupBy(_cell_struct(mixture)).agg(token_sum)
    )
    if num_cells > CELLS_IN_MEMORY:
        return materialize_result(spark, lambda: _calibrate_distributed(cells, mixture))
    calibrated = _calibrate_in_memory(cells.orderBy("cell").toArrow(), mixture)
    return broadcast(spark.createDataFrame(calibrated))


def _calibrate_in_memory(cells: pa.Table, mixture: MixtureSpec) -> pa.Table:
    tokens = cells["tokens"].to_numpy()
    levels, targets = [], []
    for dimension, values in zip(
        mixture.dimensions, cells["cell"].combine_chunks().flatten()
    ):
        encoded = values.dictionary_encode(null_encoding="encode")
        levels.append(encoded.indices.to_numpy())
        available_tokens = np.bincount(levels[-1], tokens, len(encoded.dictionary))
        if (weights := mixture.targets.get(dimension)) is None:
            shares = available_tokens**mixture.exponent
        else:
            shares = np.array(
                [weights.get(level, 0.0) for level in encoded.dictionary.to_pylist()]
            )
        targets.append(
            attainable_totals(shares, available_tokens, mixture.fraction * tokens.sum())
        )

    probabilities, target_error = rake(tokens, levels, targets)
    _warn_on_target_conflict(target_error)
    return cells.append_column("probability", pa.array(probabilities))


def _calibrate_distributed(cells: DataFrame, mixture: MixtureSpec) -> DataFrame:
    [(token_budget,)] = cells.agg(mixture.fraction * F.sum("tokens")).collect()
    targets = {
        dimension: with_attainable_totals(
            materialize(_summarize_levels(cells, dimension, mixture)), token_budget
        )
        for dimension in mixture.dimensions
    }
    calibrated, target_error = rake_table(cells, targets, token_budget)
    _warn_on_target_conflict(target_error)
    return calibrated


def _summarize_levels(
    cells: DataFrame, dimension: str, mixture: MixtureSpec
) -> DataFrame:
    """Return the ``available`` tokens and target ``share`` for each ``level`` of a dimension."""
    level = col("cell")[dimension].alias("level")
    levels = cells.groupBy(level).agg(F.sum("tokens").alias("available"))
    if (weights := mixture.targets.get(dimension)) is None:
        return levels.withColumn("share", F.pow("available", mixture.exponent))
    schema = (
        StructType()
        .add("level", levels.schema["level"].dataType)
        .add("share", "double")
    )
    share_rows = [(value, float(weight)) for value, weight in weights.items()]
    target_shares = cells.sparkSession.createDataFrame(share_rows, schema)
    return lookup_join(levels, target_shares, ["level"], "left").fillna(0, ["share"])


def _warn_on_target_conflict(target_error: float) -> None:
    if target_error > _TARGET_ERROR_WARNING_THRESHOLD:
        logger.warning(
            "the targets conflict: one is missed by %.1f%% of the sample",
            100 * target_error,
        )


def draw_mixture(
    docs: DataFrame,
    mixture: MixtureSpec = MixtureSpec(),
    seed: int = 0,
    key: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add each document's calibrated sampling ``probability`` and a ``selected`` flag.

    Sampling uses a hash of ``seed`` and ``key``, so it is deterministic across runs and retries.
    Rows with the same key, including null, get the same random value. Null is treated as a regular
    level. Null or negative token counts have zero weight, as do empty texts, and levels with no
    tokens are not sampled. Long documents are weighted by their full token count. Empty input
    returns an empty result. Other columns are preserved unless an output column has the same name.
    """
    flagged_docs = _with_selection_flag(docs, mixture, seed, key)
    return unwrap_columns(
        flagged_docs, {name: col(name) for name in ("probability", "selected")}
    )


def sample_mixture(
    docs: DataFrame,
    mixture: MixtureSpec = MixtureSpec(),
    seed: int = 0,
    key: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the documents selected by :func:`draw_mixture`, with all columns unchanged."""
    return unwrap_columns(
        _with_selection_flag(docs, mixture, seed, key).where("selected"), {}
    )


def mix_documents(
    docs: DataFrame, mixture: MixtureSpec = MixtureSpec(), seed: int = 0
) -> DataFrame:
    """Assign topics to documents with a ``source`` and ``lang``, then apply :func:`sample_mixture`.

    Topics and token counts come from :func:`with_topics`. The sampling key is the id and the text.
    """
    wrapped_docs = docs.select(
        "doc_id", "text", "lang", "source", wrap_columns().alias("document")
    )
    docs_with_topics = with_topics(wrapped_docs, columns=["lang", "source", "document"])
    sample = sample_mixture(
        docs_with_topics, mixture, seed, key=["document.doc_id", "document.text"]
    )
    return unwrap_columns(sample.select(col("document").alias("row")), {})


def _with_selection_flag(
    docs: DataFrame, mixture: MixtureSpec, seed: int, key: Sequence[str]
) -> DataFrame:
    uniform = shiftrightunsigned(xxhash64(lit(seed), *key), 11) / float(1 << 53)
    wrapped_docs = docs.select(
        wrap_columns(), _cell_struct(mixture), uniform.alias("uniform")
    )
    docs_with_probability = lookup_join(
        wrapped_docs, calibrate(docs, mixture), ["cell"]
    )
    return docs_with_probability.withColumn(
        "selected", col("uniform") < col("probability")
    )


def _cell_struct(mixture: MixtureSpec) -> Column:
    return struct(*mixture.dimensions).alias("cell")
