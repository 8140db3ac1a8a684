"""Read Parquet tables from a data directory using their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillbook.schemas import TABLES
from tillbook.session import warn_if_hot_keys_stay_whole
from tillbook.sources.files import UNLIMITED_FILE_AGE

# Maximum files per micro-batch, so that a large backlog is committed incrementally.
FILES_PER_TRIGGER = 10_000


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, skipping schema inference."""
    warn_if_hot_keys_stay_whole(spark)
    return spark.read.schema(TABLES[name]).parquet(get_table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read multiple tables into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Read a table as a file stream that includes both existing and newly added files."""
    options = {
        "maxFileAge": UNLIMITED_FILE_AGE,
        "maxFilesPerTrigger": files_per_trigger,
    }
    reader = spark.readStream.schema(TABLES[name]).options(**options)
    # The file source requires a directory or a glob; a glob also matches a single-file table.
    return reader.parquet(get_table_path(data_dir, f"{{{name}}}"))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that lets the optimizer eliminate joins and unions with it."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )
