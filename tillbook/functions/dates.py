"""Date string parsing and calendar month arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    month,
    replace,
    substring,
    substring_index,
    when,
    year,
)

# Month, day and four-digit year with matching separators. Year 0 is not a valid calendar year.
_MONTH_DAY_YEAR_PATTERN = r"\A[0-9]{1,2}([/-])[0-9]{1,2}\1(?!0000)[0-9]{4}\z"


def parse_date(column: str) -> Column:
    """Parse a month/day/year or month-day-year string as a date; return null for anything else.

    The string is rearranged to year-month-day and cast. This is faster than parsing with a date
    pattern and does not depend on the session's time zone or parser policy.
    """
    text = col(column)
    month_and_day = substring_index(replace(text, lit("/"), lit("-")), "-", 2)
    year_month_day = concat_ws("-", substring(text, -4, 4), month_and_day)
    return when(text.rlike(_MONTH_DAY_YEAR_PATTERN), year_month_day.try_cast("date"))


def month_index(date: Column | str) -> Column:
    """Return an index that increases by one with each calendar month."""
    return year(date) * 12 + month(date) - 1


def year_and_month(index: Column) -> list[Column]:
    """Convert a :func:`month_index` to ``order_year`` and ``order_month`` columns."""
    return [
        (index / 12).cast("int").alias("order_year"),
        (index % 12 + 1).alias("order_month"),
    ]
