"""Scratch space in the cluster's shared folder.

Intermediate results are materialized as Parquet so that they survive executor loss, downstream
steps benefit from column pruning, and the optimizer plans joins with accurate size statistics.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillbook.errors import TillbookError
from tillbook.operators.rows import with_counter
from tillbook.sources import files
from tillbook.sources.tables import empty_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[str, str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be accessible to all executors.

    In local mode the setting is optional and defaults to a temporary folder that is deleted when
    the process exits.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise TillbookError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="tillbook-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{Path(folder).as_posix()}"


def new_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for jobs without an explicit target."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch data on exit, so long-running jobs do not accumulate it."""
    with files.temporary_folder(spark, get_shared_folder(spark)) as folder:
        token = _scoped_folder.set(folder)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared folder; it is deleted on shutdown."""
    parent = get_shared_folder(spark)
    if parent not in _application_folders:
        _application_folders[parent] = files.make_temp_folder(spark, parent)
    return _application_folders[parent]


def new_scratch_location(spark: SparkSession) -> str:
    """Return a unique path scoped to the active :func:`own_scratch` context or the application."""
    return f"{_scoped_folder.get() or get_application_folder(spark)}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, location: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, using a scratch location by default."""
    spark = df.sparkSession
    location = location or new_scratch_location(spark)
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def materialize_parts(
    df: DataFrame, partition_column: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Materialize ``df`` and return one DataFrame per partition, each with its own size statistics.

    ``partition_column`` holds a zero-based index into ``names`` and is dropped from the output.
    """
    spark = df.sparkSession
    schema = df.drop(partition_column).schema
    location = new_scratch_location(spark)
    df.write.parquet(location, partitionBy=partition_column)

    def read_partition(folder: str) -> DataFrame:
        has_rows = files.exists(spark, folder)
        return (
            spark.read.schema(schema).parquet(folder)
            if has_rows
            else empty_table(spark, schema)
        )

    return {
        name: read_partition(f"{location}/{partition_column}={index}")
        for index, name in enumerate(names)
    }


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate scratch data."""
    location = new_scratch_location(spark)
    with own_scratch(spark):
        return materialize(build_df(), location)


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count collected during the write."""
    counted_df, get_row_count = with_counter(df)
    return materialize(counted_df), get_row_count()
