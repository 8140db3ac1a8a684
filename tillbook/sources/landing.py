"""A landing folder containing delivered CSV files and a manifest of registered deliveries.

The manifest is a Parquet table in the ``manifest`` subfolder. Its file IDs define the delivery
order, and it is the only way to detect a missing file. Senders may append to it directly;
:meth:`LandingFolder.announce_new_files` registers files that arrived without a manifest entry.
Files must be written atomically and must not change once loaded.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    lit,
    replace,
    url_decode,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType

from tillbook.operators.ranking import with_row_number
from tillbook.operators.rows import conform_to_schema
from tillbook.schemas import ID, TEXT, TIMESTAMP, schema_of
from tillbook.sources import files
from tillbook.sources.csv_files import HeaderPredicate, read_records
from tillbook.sources.scratch import materialize_counted, own_scratch
from tillbook.sources.tables import empty_table

# ``file_name`` is the sender's file name and is not unique; ``stored_as`` is its name in storage.
MANIFEST_SCHEMA = schema_of(
    file_id=ID, file_name=TEXT, modified_at=TIMESTAMP, stored_as=TEXT
)

# Files up to this size are read by a single task. Larger files are read in parallel blocks.
WHOLE_FILE_BYTES = 16 * 1024 * 1024

_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class LandingFolder:
    """A folder of delivered files that must be accessible to all executors."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        whole_file_bytes: int = WHOLE_FILE_BYTES,
    ) -> None:
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.whole_file_bytes = whole_file_bytes
        self._manifest_location = f"{self.location}/manifest"

    def has_manifest(self) -> bool:
        """Return whether the manifest exists."""
        return files.exists(self.spark, self._manifest_location)

    def manifest(self) -> DataFrame:
        """Return all manifest entries, deduplicated."""
        if not self.has_manifest():
            return empty_table(self.spark, MANIFEST_SCHEMA)
        return (
            self.spark.read.schema(MANIFEST_SCHEMA)
            .parquet(self._manifest_location)
            .distinct()
        )

    def restore(self, archive: DataFrame) -> LandingFolder:
        """Restore archived files byte for byte and register them, skipping known file IDs.

        ``archive`` holds each file's ``csv_text``, or null if the file never arrived. Tasks write
        the files directly because Spark's writers choose their own file names and line endings.
        Existing files, such as those written by a failed task attempt, are not overwritten.
        """
        uri = files.as_uri(self.spark, self.location)

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, folder = arrow_fs.FileSystem.from_uri(uri)
            file_system.create_dir(folder)
            for batch in batches:
                for name, text in zip(
                    batch["stored_as"].to_pylist(), batch["csv_text"]
                ):
                    path = f"{folder}/{name}"
                    if text.is_valid and not file_system.get_file_info(path).is_file:
                        temp_path = f"{folder}/.{uuid.uuid4().hex}"
                        with file_system.open_output_stream(temp_path) as stream:
                            stream.write(text.as_buffer())
                        file_system.move(temp_path, path)
                yield batch.drop_columns("csv_text")

        new_files = archive.join(self.manifest(), "file_id", "anti")
        named_files = new_files.withColumn(
            "stored_as", format_string("%012d.csv", "file_id")
        )
        entries = named_files.select(*MANIFEST_SCHEMA.names, "csv_text").mapInArrow(
            write_files, MANIFEST_SCHEMA
        )
        self._announce(entries)
        return self

    def announce_new_files(self, file_names: DataFrame | None = None) -> LandingFolder:
        """Register new files in the manifest, assigning IDs in order of modification time.

        ``file_names`` holds candidate ``stored_as`` names. If omitted, the folder is listed.
        """
        manifest = self.manifest()
        candidates = self._listing() if file_names is None else file_names.distinct()
        mtime_utc = expr(
            "timestampadd(MILLISECOND, stored_millis, TIMESTAMP_NTZ '1970-01-01')"
        )
        metadata_df = self.with_file_status(
            candidates.join(manifest, "stored_as", "anti")
        ).withColumns({"file_name": col("stored_as"), "modified_at": mtime_utc})
        with own_scratch(self.spark):
            new_files, file_count = materialize_counted(metadata_df)
            if file_count:
                [(max_id,)] = manifest.agg(zeroifnull(F.max("file_id"))).collect()
                sort_columns = ["modified_at", "stored_as"]
                entries = with_row_number(
                    new_files, sort_columns, "file_id", start=max_id + 1
                )
                self._announce(conform_to_schema(entries, MANIFEST_SCHEMA))
        return self

    def _listing(self) -> DataFrame:
        """List the folder's file names on an executor, excluding hidden and in-progress files."""
        uri = files.as_uri(self.spark, self.location)

        def list_folder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, folder = arrow_fs.FileSystem.from_uri(uri)
            for _ in batches:
                infos = file_system.get_file_info(arrow_fs.FileSelector(folder))
                names = pa.array(
                    [info.base_name for info in infos if info.is_file], pa.string()
                )
                yield from pa.table({"stored_as": names}).to_batches(100_000)

        listing = self.spark.range(1, numPartitions=1).mapInArrow(
            list_folder, "stored_as string"
        )
        return listing.where(~col("stored_as").rlike(r"\A[._]|\._COPYING_\z")).hint(
            "rebalance"
        )

    def with_file_status(self, deliveries: DataFrame) -> DataFrame:
        """Add ``size_bytes`` and ``stored_millis`` (mtime); both are null for missing files."""
        uri = files.as_uri(self.spark, self.location)

        def add_file_status(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, folder = arrow_fs.FileSystem.from_uri(uri)
            for batch in batches:
                paths = [f"{folder}/{name}" for name in batch["stored_as"].to_pylist()]
                infos = file_system.get_file_info(paths)
                sizes = [info.size if info.is_file else None for info in infos]
                mtimes = [
                    info.mtime_ns // 1_000_000 if info.is_file else None
                    for info in infos
                ]
                batch_with_sizes = batch.append_column(
                    "size_bytes", pa.array(sizes, pa.int64())
                )
                yield batch_with_sizes.append_column(
                    "stored_millis", pa.array(mtimes, pa.int64())
                )

        new_fields = [StructField("size_bytes", ID), StructField("stored_millis", ID)]
        return deliveries.mapInArrow(
            add_file_status, StructType([*deliveries.schema, *new_fields])
        )

    def records(
        self,
        deliveries: DataFrame,
        header_predicate: HeaderPredicate = lambda header: lit(True),
    ) -> DataFrame:
        """Read CSV records with :func:`read_records`. ``deliveries`` must include file status."""
        uri = files.as_uri(self.spark, self.location)
        return read_records(deliveries, uri, self.whole_file_bytes, header_predicate)

    def headers(self, deliveries: DataFrame) -> DataFrame:
        """Like :meth:`records`, but return only each file's header record."""
        return self.records(deliveries, lambda header: lit(False))

    def arrivals(self, files_per_trigger: int) -> DataFrame:
        """Stream ``stored_as`` names, emitted once on file arrival and once on registration.

        A delivery is complete after both events, in either order. File contents are not read.
        """
        files.make_folder(self.spark, self._manifest_location)
        # Cap listing parallelism: by default the file source launches one task per new file.
        listing_spark = self.spark.newSession()
        listing_spark.conf.set(
            _LISTING_TASKS_SETTING, self.spark.sparkContext.defaultParallelism
        )
        file_stream = (
            listing_spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            .option("maxFilesPerTrigger", files_per_trigger)
            .option("maxFileAge", files.UNLIMITED_FILE_AGE)
            .load(self.location)
        )
        manifest_stream = (
            self.spark.readStream.schema(MANIFEST_SCHEMA)
            .option("maxFileAge", files.UNLIMITED_FILE_AGE)
            .parquet(self._manifest_location)
        )
        return manifest_stream.select("stored_as").union(
            file_stream.select(_get_input_file_name())
        )

    def _announce(self, deliveries: DataFrame) -> None:
        deliveries.write.parquet(self._manifest_location, mode="append")


def _get_input_file_name() -> Column:
    """Return the decoded input file name, which Spark reports percent-encoded."""
    encoded_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    return url_decode(encoded_name).alias("stored_as")
