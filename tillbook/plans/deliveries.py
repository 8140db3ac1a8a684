"""Validate delivered CSV files and their records against a declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    count_if,
    format_string,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    size,
    substring_index,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType, StringType, StructType

from tillbook.functions import csv_text
from tillbook.sources.csv_files import HeaderPredicate

VALID = "valid"
NO_RECORDS = "no_records"
WRONG_WIDTH = "wrong_width"
BAD_NUMBER = "bad_number"

EXTRA_FIELDS = "extra_fields"


def describe_files(
    deliveries: DataFrame, headers: DataFrame, is_valid_header: HeaderPredicate
) -> DataFrame:
    """Add ``header``, ``column_count``, ``row_count`` and ``status`` to each delivery.

    The status is the first match among ``missing``, ``empty`` (zero bytes), ``bad_header``
    (the first record fails ``is_valid_header``), ``no_records`` and ``valid``.
    """
    row_count = (col("n_records") - 1).alias("row_count")
    file_metadata = headers.select("file_id", col("record").alias("header"), row_count)
    is_present = isnotnull("size_bytes")
    header = col("header")
    status = (
        when(~is_present, "missing")
        .when(col("size_bytes") == 0, "empty")
        .when(header.isNull() | ~is_valid_header(header), "bad_header")
        .when(col("row_count") == 0, NO_RECORDS)
        .otherwise(VALID)
    )
    column_count = array_size(csv_text.split_fields(header))
    return deliveries.join(file_metadata, "file_id", "left").withColumns(
        {
            "present": is_present,
            "column_count": when(is_present, zeroifnull(column_count)),
            "row_count": when(is_present, zeroifnull("row_count")),
            "status": status,
        }
    )


def with_fields(records: DataFrame) -> DataFrame:
    """Split each CSV record into a ``fields`` array column."""
    return records.withColumn("fields", csv_text.split_fields(col("record")))


def with_raw_columns(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Expand ``fields`` into raw string ``columns`` and add a null rejection ``reason``.

    Empty fields stay empty strings, so null means the field was missing from a short record.
    Fields beyond the last column are kept as a JSON array in ``extra_fields``.
    """
    column_count = len(columns)
    field_count = size("fields")
    raw_columns = {
        name: get("fields", position) for position, name in enumerate(columns)
    }
    raw_columns[EXTRA_FIELDS] = when(
        field_count > column_count,
        to_json(F.slice("fields", column_count + 1, field_count)),
    )
    return records.withColumns(
        {**raw_columns, "reason": lit(None).cast("string")}
    ).drop("fields")


def typed_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Cast fields to the string and numeric columns of ``schema`` and add any rejection ``reason``.

    The reason is ``wrong_width`` if the field count does not match the schema, or ``bad_number``
    if a numeric field is neither empty nor a plain number that fits its column type.
    """
    if not all(
        isinstance(field.dataType, StringType | NumericType) for field in schema
    ):
        raise ValueError(
            "staging columns hold text or numbers; stage anything else as text"
        )
    raw_columns = {
        field.name: get("fields", position) for position, field in enumerate(schema)
    }
    typed_columns = {
        name: csv_text.cast_field(raw_columns[name], schema[name].dataType)
        for name in raw_columns
    }
    reason = when(size("fields") != len(schema), WRONG_WIDTH)
    for field in schema:
        if isinstance(field.dataType, NumericType):
            reason = reason.when(
                isnull(field.name) & (raw_columns[field.name] != ""), BAD_NUMBER
            )
    return (
        records.withColumns(typed_columns).withColumn("reason", reason).drop("fields")
    )


def propose_types(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each column and propose a data type, skipping records with the wrong field count."""
    well_formed = records.where(size("fields") == len(columns))
    values = well_formed.select(posexplode("fields").alias("position", "text"))
    # Add a null placeholder row per column so every column appears even if there are no records.
    placeholders = records.sparkSession.range(len(columns), numPartitions=1).toDF(
        "position"
    )

    text, kind = col("text"), col("kind")
    classified = values.unionByName(placeholders, allowMissingColumns=True).withColumn(
        "kind",
        when(text == "", "empty")
        .when(~text.rlike(csv_text.PLAIN_NUMBER), "other")
        .when(text.contains("."), "decimal")
        .when(text.isNotNull(), "integer"),
    )
    integer_digits = length(substring_index(text, ".", 1)) - text.startswith("-").cast(
        "int"
    )
    fraction_digits = length(substring_index(text, ".", -1))
    kinds = ("empty", "integer", "decimal", "other")
    counts = {f"n_{name}": count_if(kind == name) for name in kinds}
    column_stats = classified.groupBy("position").agg(
        *(count.alias(name) for name, count in counts.items()),
        zeroifnull(F.max(length(text))).alias("max_length"),
        F.max(when(kind.isin("integer", "decimal"), integer_digits)).alias(
            "whole_digits"
        ),
        F.max(when(kind == "decimal", fraction_digits).otherwise(0)).alias("scale"),
        bool_or((kind == "integer") & text.rlike(r"\A-?0[0-9]")).alias("zero_padded"),
    )
    name = get(lit(list(columns)), col("position").cast("int")).alias("column_name")
    return column_stats.orderBy("position").select(
        name, *counts, "max_length", _infer_narrowest_type()
    )


def _infer_narrowest_type() -> Column:
    """Infer the narrowest numeric type for a column.

    Fall back to string if numbers are not the majority of non-empty values, integers have leading
    zeros that a cast would drop, or the precision exceeds 38.
    """
    numeric_count = col("n_integer") + col("n_decimal")
    scale = col("scale")
    precision = col("whole_digits") + scale
    is_string = (
        (numeric_count <= col("n_other")) | col("zero_padded") | (precision > 38)
    )
    return (
        when(is_string, "string")
        .when(
            (scale > 0) | (precision > 18),
            format_string("decimal(%d,%d)", precision, scale),
        )
        .when(precision > 9, "bigint")
        .otherwise("int")
        .alias("proposed_type")
    )
