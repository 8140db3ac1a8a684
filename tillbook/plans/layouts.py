"""Infer column names and types for CSV files without a declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    forall,
    get,
    inline,
    lit,
    lower,
    nullif,
    posexplode,
    size,
    struct,
    transform,
    translate,
    try_sum,
    when,
)
from pyspark.sql.types import DecimalType, StructField, StructType

from tillbook.functions.csv_text import split_fields
from tillbook.plans.deliveries import BAD_NUMBER, WRONG_WIDTH
from tillbook.schemas import ID, TEXT

# Any number matching this pattern fits a bigint or the decimal type without loss of precision.
_NUMBER_PATTERN = r"\A-?[0-9]{1,18}(?:\.[0-9]{1,18})?\z"
_DECIMAL = DecimalType(36, 18)


def normalize_column_names(header: Column) -> Column:
    """Split a header into lowercase names, replacing spaces and hyphens with underscores."""
    return transform(
        split_fields(header), lambda name: translate(lower(name), " -", "__")
    )


def names_a_layout(header: Column) -> Column:
    """Check that a header's normalized column names are unique and need no quoting."""
    names = normalize_column_names(header)
    are_valid_identifiers = forall(
        names, lambda name: name.rlike(r"\A[a-z][a-z0-9_]*\z")
    )
    return are_valid_identifiers & (array_distinct(names) == names)


def infer_schema(records: DataFrame, names: Sequence[str]) -> StructType:
    """Infer a schema from the records that have the expected field count.

    A column is numeric if most of its non-empty values are numbers and none is zero-padded.
    """
    well_formed = records.where(size("fields") == len(names))
    values = well_formed.select(posexplode("fields").alias("position", "text")).where(
        "text != ''"
    )
    text = col("text")
    is_number = col("is_number")
    is_zero_padded = is_number & text.rlike(r"\A-?0[0-9]")
    by_column = values.withColumn("is_number", text.rlike(_NUMBER_PATTERN)).groupBy(
        "position"
    )
    column_stats = by_column.agg(
        ((2 * count_if(is_number) > count("*")) & ~bool_or(is_zero_padded)).alias(
            "numeric"
        ),
        bool_or(is_number & text.contains(".")).alias("fractional"),
    )
    numeric_columns = column_stats.where("numeric").collect()
    types = {
        row.position: _DECIMAL if row.fractional else ID for row in numeric_columns
    }
    return StructType(
        [
            StructField(name, types.get(position, TEXT))
            for position, name in enumerate(names)
        ]
    )


def cast_fields(schema: StructType) -> list[Column]:
    """Cast ``fields`` to the columns of an inferred ``schema``. Empty fields become null."""
    raw_columns = (
        nullif(get("fields", position), lit("")) for position in range(len(schema))
    )
    return [
        text.try_cast(field.dataType).alias(field.name)
        for text, field in zip(raw_columns, schema)
    ]


def get_rejection_reason(schema: StructType) -> Column:
    """Return the reason ``fields`` do not match an inferred ``schema``, or null if they match."""
    reason = when(size("fields") != len(schema), WRONG_WIDTH)
    for position, field in enumerate(schema):
        if field.dataType != TEXT:
            text = get("fields", position)
            is_valid_number = (
                text.rlike(_NUMBER_PATTERN) & text.try_cast(field.dataType).isNotNull()
            )
            reason = reason.when((text != "") & ~is_valid_number, BAD_NUMBER)
    return reason


def summarize_columns(df: DataFrame) -> DataFrame:
    """Return each column's ``data_type``, ``n_rows``, ``n_null`` and, if numeric, ``total``."""

    def summarize_column(field: StructField) -> Column:
        value, total = col(field.name), lit(None)
        if field.dataType != TEXT:
            total = coalesce(try_sum(value).cast("double"), F.sum(value.cast("double")))
        return struct(
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString().partition("(")[0]).alias("data_type"),
            count("*").alias("n_rows"),
            count_if(value.isNull()).alias("n_null"),
            total.cast("double").alias("total"),
        )

    return df.agg(array(*map(summarize_column, df.schema)).alias("all")).select(
        inline("all")
    )
