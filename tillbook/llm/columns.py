"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)

# Ids may be null or duplicated, so documents use a composite key of id and text hash.
DOCUMENT_KEY = ("doc_id", "text_hash")


def document_key_columns() -> list[Column]:
    """Return the column expressions for :data:`DOCUMENT_KEY`."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def sanitized_text() -> Column:
    """Return the text, treating null as empty and replacing malformed UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return coalesce("text", lit("")).cast("binary")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Pass ``value`` to ``func``, evaluating it once per row even if used per array element."""
    return transform(array(value), lambda bound: func(bound))[0]


def wrap_columns(columns: Sequence[str] | None = None) -> Column:
    """Pack input columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct(*(columns or ["*"])).alias("row")


def unwrap_columns(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Unpack the ``row`` struct and append ``results``, replacing columns with the same name."""
    names = [
        name for name in df.schema["row"].dataType.names if name.lower() not in results
    ]
    passthrough_cols = [col("row")[name].alias(name) for name in names]
    return df.select(
        *passthrough_cols, *(value.alias(name) for name, value in results.items())
    )
