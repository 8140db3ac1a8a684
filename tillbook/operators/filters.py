"""Row filters that allow predicate pushdown to the Parquet scan where possible."""

from __future__ import annotations

import datetime
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnull, lit, log2

from tillbook.functions.dates import parse_date
from tillbook.functions.text import fold_case_and_accents

_MAX_YEARS_PUSHED_DOWN = 10


def where_equal(
    df: DataFrame, column: str, value: object, fold: bool = False
) -> DataFrame:
    """Filter on ``column == value``. ``fold`` ignores case and accents but prevents file skipping."""
    return df.where((fold_case_and_accents(column) if fold else col(column)) == value)


def where_above(df: DataFrame, column: str, threshold: object) -> DataFrame:
    """Return rows where ``column`` is strictly greater than ``threshold``."""
    return df.where(col(column) > threshold)


def where_all(df: DataFrame, *conditions: Column) -> DataFrame:
    """Return rows that satisfy every condition."""
    return reduce(DataFrame.where, conditions, df)


def where_between(
    df: DataFrame, column: str, lower: object, upper: object
) -> DataFrame:
    """Return rows where ``column`` is between ``lower`` and ``upper``, inclusive."""
    return df.where(col(column).between(lower, upper))


def near_values(df: DataFrame, column: str) -> Column:
    """Build a pushdown range predicate covering every integer in ``column`` of ``df``.

    Designed for IDs clustered near the maximum. Values are bucketed by the log of their distance
    from it, so outliers get separate ranges and there are at most 65 ranges.
    """
    distance = df.select(F.max(column)).scalar().cast("double") - col(column)
    buckets = df.select(column, floor(log2(distance + 1)).alias("group")).groupBy(
        "group"
    )
    bounds = buckets.agg(F.min(column), F.max(column)).collect()
    range_predicates = [col(column).between(low, high) for _, low, high in bounds]
    return reduce(operator.or_, range_predicates, lit(False))


def where_year(df: DataFrame, column: str, year: int) -> DataFrame:
    """Filter to ``year`` with a date range, since ``year(column)`` cannot use file statistics."""
    date = col(column)
    return where_all(
        df, date >= datetime.date(year, 1, 1), date < datetime.date(year + 1, 1, 1)
    )


def where_text_date_between(
    df: DataFrame, column: str, start: datetime.date, end: datetime.date
) -> DataFrame:
    """Return rows whose date string parses to a date between ``start`` and ``end``, inclusive."""
    # The year predicate can be pushed down, which skips row groups and avoids most of the parsing.
    year_predicates = [
        col(column).endswith(f"{year:04d}") for year in range(start.year, end.year + 1)
    ]
    if 0 < len(year_predicates) <= _MAX_YEARS_PUSHED_DOWN:
        df = df.where(reduce(operator.or_, year_predicates))
    return df.where(parse_date(column).between(start, end))


def get_first_n_rows(df: DataFrame, column: str, n: int) -> DataFrame:
    """Return the ``n`` rows with the lowest values in ``column``, which must be non-null.

    The cutoff is computed from that column alone, so full rows are read only where they can match.
    """
    cutoff = df.select(column).orderBy(column).limit(n).select(F.max(column)).scalar()
    return df.where(col(column) <= cutoff).orderBy(column).limit(n)


def any_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true if any of ``columns`` is null."""
    return reduce(operator.or_, map(isnull, columns))


def where_any_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a null in any of ``columns``."""
    return df.where(any_null(columns))
