"""Clean staged line items: trim strings, parse dates, flag nulls and canonicalize spellings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    desc,
    first,
    isnull,
    lit,
    nullif,
    posexplode,
    trim,
    when,
)

from tillbook.functions.dates import parse_date
from tillbook.functions.text import fold_case_and_accents
from tillbook.operators.aggregates import count_by
from tillbook.schemas import TEXT
from tillbook.sources.scratch import materialize_parts

REQUIRED_COLUMNS = ("order_id", "order_date", "sales", "profit")
CANONICALIZED_COLUMNS = ("customer_name", "region", "category")


def clean_lines(
    sales_df: DataFrame, required_cols: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Deduplicate rows, trim strings, parse dates and list null required columns in ``lacks``.

    Strings that are empty after trimming become null.
    """
    string_cols = [field.name for field in sales_df.schema if field.dataType == TEXT]
    trimmed = sales_df.distinct().withColumns(
        {c: nullif(trim(c), lit("")) for c in string_cols}
    )
    null_cols = array_compact(
        array(*(when(isnull(name), name) for name in required_cols))
    )
    return trimmed.withColumn("order_date", parse_date("order_date")).withColumn(
        "lacks", null_cols
    )


def canonicalize_spellings(
    sales_df: DataFrame, columns: Sequence[str] = CANONICALIZED_COLUMNS
) -> DataFrame:
    """Replace case and accent variants with their most frequent spelling.

    Ties go to the spelling that sorts first. ``sales_df`` should be materialized. Only spellings
    that need correcting are joined to it.
    """
    result = sales_df
    for column, corrections in _build_spelling_corrections(sales_df, columns).items():
        joined = result.join(
            corrections.withColumnRenamed("spelling", column), column, "left"
        )
        result = joined.withColumn(column, coalesce("usual", column)).drop("usual")
    return result.select(sales_df.columns)


def _build_spelling_corrections(
    sales_df: DataFrame, columns: Sequence[str]
) -> dict[str, DataFrame]:
    """Map each variant ``spelling`` to its canonical form (``usual``), per column, in one scan.

    Each column's mapping is materialized separately, so small mappings can be broadcast even when
    others are large.
    """
    values = sales_df.select(posexplode(array(*columns)).alias("part", "spelling"))
    spellings = count_by(values, values.columns, "n_lines").withColumn(
        "folded", fold_case_and_accents("spelling")
    )
    window = Window.partitionBy("part", "folded").orderBy(desc("n_lines"), "spelling")
    mappings = spellings.select(
        "part", "spelling", first("spelling").over(window).alias("usual")
    )
    return materialize_parts(
        mappings.where(col("spelling") != col("usual")), "part", columns
    )
