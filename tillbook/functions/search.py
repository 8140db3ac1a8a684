"""Binary search over a small sorted array embedded in the query plan as a literal."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, lit, try_element_at, when
from pyspark.sql.types import ArrayType, DataType


def array_literal(json_text: str, element_type: DataType) -> Column:
    """Parse a JSON array into a single constant expression, regardless of its length."""
    return from_json(lit(json_text), ArrayType(element_type))


def count_at_most(
    sorted_array: Column,
    length: int,
    value: Column,
    then: Callable[[Column], Column] | None = None,
) -> Column:
    """Count elements <= ``value`` by binary search in an ascending array of size ``length``.

    ``then`` optionally maps the count to the final result, and can reference the count multiple
    times without repeating the search.
    """
    strides = [1 << bit for bit in reversed(range(max(length, 1).bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return when(
            try_element_at(sorted_array, next_index) <= value, next_index
        ).otherwise(index)

    return aggregate(lit(strides), lit(0), advance, then)
