"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# A ``maxFileAge`` for file streams, which by default skip files a week older than the newest.
UNLIMITED_FILE_AGE = "36500d"


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, with its scheme, so it resolves the same on every node."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def as_uri(spark: SparkSession, location: str) -> str:
    """Return a percent-encoded URI for Arrow file systems, mapping ``s3a``/``s3n`` to ``s3``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return re.sub(
        "^s3[an]:", "s3:", file_system.makeQualified(path).toUri().toASCIIString()
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, location: str, text: str) -> bool:
    """Like :func:`create_file`, for UTF-8 text."""
    return create_file(spark, location, text.encode())


def create_file(spark: SparkSession, location: str, content: bytes) -> bool:
    """Create a small file atomically. Return False if the path already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.tmp")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return not file_system.exists(path) and file_system.rename(temp_path, path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def make_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary subfolder in ``parent``. Only the subfolder is deleted on shutdown."""
    location = f"{parent}/scratch-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return location


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary subfolder in ``parent``. Only the subfolder is deleted on context exit."""
    location = make_temp_folder(spark, parent)
    try:
        yield location
    finally:
        file_system, path = _resolve_hadoop_path(spark, location)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)
