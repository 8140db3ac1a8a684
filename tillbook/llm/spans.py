"""Helpers for detecting and redacting sensitive spans in full document texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce
from pyspark.sql.pandas.types import from_arrow_type

from tillbook.llm.columns import sanitized_text
from tillbook.llm.runtime import prepare_workers


class Span(NamedTuple):
    """The code point range ``[start, end)``. A ``base`` span is reported regardless of score."""

    kind: str
    start: int
    end: int
    score: float
    base: bool


_SPANS_TYPE = pa.list_(
    pa.struct(
        zip(
            Span._fields,
            [pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.bool_()],
        )
    )
)


def with_spans(
    docs: DataFrame, find_spans: Callable[[str], list[Span]], prefilter: str
) -> DataFrame:
    """Add a ``spans`` column. The ``prefilter`` regex must match every text that has a span."""
    prepare_workers(docs.sparkSession)
    return docs.withColumn(
        "spans", _apply_prefiltered_udf(find_spans, prefilter, [], _SPANS_TYPE)
    )


def with_rewritten_text(
    docs: DataFrame, rewrite: Callable[[str], str], prefilter: str
) -> DataFrame:
    """Rewrite the texts that match ``prefilter``. Only changed texts are sent back to the JVM."""

    def rewrite_or_none(text: str) -> str | None:
        rewritten = rewrite(text)
        return None if rewritten == text else rewritten

    prepare_workers(docs.sparkSession)
    new_text = _apply_prefiltered_udf(rewrite_or_none, prefilter, None, pa.string())
    return docs.withColumn("text", coalesce(new_text, "text"))


def redact_spans(text: str, spans: Iterable[Span], placeholder: str) -> str:
    """Replace each span with ``placeholder``, which may contain ``{kind}``. Overlaps are merged."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [
                text[cursor : span.start],
                placeholder.format(kind=span.kind.upper()),
            ]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _apply_prefiltered_udf(
    func: Callable[[str], Any], prefilter: str, default: Any, result_type: pa.DataType
) -> Column:
    # Arrow's regex engine rejects the many non-matching texts far faster than Python could.
    def process_batch(texts: pa.Array) -> pa.Array:
        match_mask = pc.match_substring_regex(texts, prefilter).to_pylist()
        pairs = zip(texts, match_mask)
        results = [
            func(text.as_py()) if is_match else default for text, is_match in pairs
        ]
        return pa.array(results, result_type)

    return arrow_udf(process_batch, from_arrow_type(result_type))(sanitized_text())
