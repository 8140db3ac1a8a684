"""Spark session setup for the corpus operators."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from tillbook.sources import files
from tillbook.sources.scratch import get_application_folder

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Keep batches small: a worker allocates arrays several times the size of its input batch.
BATCH_BYTES = "4m"

_prepared_app_ids: set[str] = set()
_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and cap the Arrow batch size unless already set."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    package_dir = Path(__file__).parents[1]
    app_id = spark.sparkContext.applicationId
    with _lock:
        # If the package is not a directory, it came from an archive submitted with the application.
        if package_dir.is_dir() and app_id not in _prepared_app_ids:
            zip_path = f"{get_application_folder(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
            files.create_file(spark, zip_path, _zip_package(package_dir))
            spark.sparkContext.addPyFile(files.qualify_path(spark, zip_path))
            _prepared_app_ids.add(app_id)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each step's shuffle files as soon as its result is materialized.

    By default they remain until the next garbage collection, so local disks would need room for
    the shuffle files of all steps at once.
    """
    with _lock:
        was_disabled = spark.conf.get(_CLEANUP_SETTING).lower() != "true"
        spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_disabled:
            with _lock:
                spark.conf.set(_CLEANUP_SETTING, "false")
