"""Column expressions for parsing CSV text and casting its fields.

Commas separate fields, and LF or CRLF ends a record. A field that starts with a double quote may
contain commas, line breaks and doubled quotes. Quotes elsewhere, unclosed quotes and all
backslashes are treated as literal characters. Empty lines are skipped.

Spark's CSV reader pads or truncates records to fit the schema, rewrites line breaks inside quotes
and does not number records. Reconciling every record of an import requires the original fields,
line breaks and record numbers.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    substr,
    transform,
    when,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType

_OPEN_QUOTE = r'"(?:[^"]++|"")*+'
_QUOTED = rf'{_OPEN_QUOTE}"'
_FIELD = rf"(?:{_QUOTED})?+[^,\n]*+"
_RECORD = rf'([^"\n]*+|{_FIELD}(?:,{_FIELD})*+)(?:\n|\z)'
_CLOSED_FIELD = rf'(?:{_QUOTED}|(?!"))[^,\n]*+'

PLAIN_INTEGER = r"\A-?[0-9]++\z"
PLAIN_NUMBER = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def split_records(text: Column) -> Column:
    """Split CSV text into records. Pass each to :func:`strip_carriage_return`."""
    records = regexp_extract_all(text, lit(_RECORD), 1)
    return array_remove(array_remove(records, ""), "\r")


def strip_carriage_return(record: Column) -> Column:
    """Strip the trailing CR left by a CRLF line ending."""
    return when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )


def ends_inside_quotes(lines: Column, starts_inside: bool) -> Column:
    """Check whether ``lines`` ends inside a quoted field, given whether it starts inside one."""
    pattern = rf"\A(?:{_CLOSED_FIELD}[,\n])*+{_OPEN_QUOTE}\z"
    return (_prepend_quote(lines) if starts_inside else lines).rlike(pattern)


def closes_quotes(lines: Column) -> Column:
    """Check whether ``lines`` would close a previously opened quoted field."""
    return _prepend_quote(lines).rlike(rf"\A{_QUOTED}")


def length_of_open_record(lines: Column) -> Column:
    """Return the remaining record length when ``lines`` starts inside a quoted field.

    The result is null if the record does not end within ``lines``.
    """
    remainder = regexp_substr(
        _prepend_quote(lines), lit(rf"\A(?:{_CLOSED_FIELD},)*+{_CLOSED_FIELD}\n")
    )
    return length(remainder) - 1


def _prepend_quote(lines: Column) -> Column:
    return concat(lit('"'), lines)


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    unquoted_fields = transform(raw_fields, _unquote)
    return when(record.contains('"'), unquoted_fields).otherwise(split(record, ","))


def _unquote(field: Column) -> Column:
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unescaped).otherwise(field)


def names_columns(header: Column, columns: Sequence[str]) -> Column:
    """Check whether a header record matches ``columns`` in order.

    Matching is case-insensitive and treats spaces, hyphens and underscores as equivalent, so
    ``Sub-Category`` and ``Sub Category`` both match ``sub_category``.
    """
    column_patterns = [
        "[ _-]".join(map(re.escape, re.split("[ _-]", name))) for name in columns
    ]
    header_pattern = ",".join(
        f'(?:{pattern}|"{pattern}")' for pattern in column_patterns
    )
    return header.rlike(rf"(?i)\A{header_pattern}\z")


def cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``, returning null if it is empty or invalid for that type.

    Numbers must not contain spaces, plus signs, exponents, currency symbols or thousands
    separators. Decimals are rounded half away from zero and must then fit the target precision.
    """
    if isinstance(data_type, IntegralType):
        has_valid_format = text.rlike(PLAIN_INTEGER)
    elif isinstance(data_type, FractionalType):
        has_valid_format = text.rlike(PLAIN_NUMBER)
    else:
        has_valid_format = text != ""
    return when(has_valid_format, text.try_cast(data_type))
