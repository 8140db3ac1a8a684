"""Ingest files from a landing folder into a store exactly once.

Both the import and the copy job validate a file's metadata and header before loading its records,
and both publish the records, the ``quarantine`` table and the ``file_log`` in a single version.
A logged file is reprocessed only if it was rejected and its size or timestamp has since changed,
for example when a missing file arrives or a sender corrects one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, when, zeroifnull
from pyspark.sql.types import StructType

from tillbook.errors import ReconciliationError
from tillbook.functions.csv_text import names_columns
from tillbook.jobs.run_log import logged_run
from tillbook.operators.filters import where_between
from tillbook.operators.joins import lookup_join
from tillbook.operators.ranking import with_row_number
from tillbook.operators.rows import conform_to_schema
from tillbook.plans import deliveries
from tillbook.plans.deliveries import BAD_NUMBER, VALID, WRONG_WIDTH
from tillbook.schemas import ID, SALES_RAW, schema_of
from tillbook.sources.csv_files import HeaderPredicate
from tillbook.sources.landing import LandingFolder
from tillbook.sources.scratch import materialize, materialize_counted, own_scratch
from tillbook.sources.store import Draft, Store, Version

STAGING = "staging"
COPIES = "copied_records"
QUARANTINE = "quarantine"
FILE_LOG = "file_log"

SALES_HEADER = tuple(SALES_RAW.names)

# Lineage columns that identify a record's source and define the arrival order.
DELIVERY_ORDER = ("file_id", "record_no")

# An interrupted run has to reprocess at most this many files.
FILES_PER_COMMIT = 100_000

# The lines that start within this many bytes are almost always enough to validate a file.
HEAD_BYTES = 1024

_QUARANTINE_COLUMNS = (*DELIVERY_ORDER, "reason", "record")
_ROW_COUNT_COLUMNS = ["rows_wrong_width", "rows_bad_number", "rows_written"]
_FILE_STATE_SCHEMA = schema_of(file_id=ID, size_bytes=ID, stored_millis=ID)
_HEADERS_TABLE = "file_headers"
_RESERVED_COLUMNS = {*_QUARANTINE_COLUMNS, "n_records", "fields"}


def inspect_files(
    landing: LandingFolder, header: Sequence[str] = SALES_HEADER
) -> DataFrame:
    """Profile every file in the manifest from the folder's contents, without loading it."""
    manifest_df = materialize(landing.with_file_status(landing.manifest()))
    return deliveries.describe_files(
        manifest_df, landing.headers(manifest_df), _make_header_test(header)
    )


def check_files(
    landing: LandingFolder, header: Sequence[str] = SALES_HEADER
) -> DataFrame:
    """Return every manifest entry with the ``status`` that :func:`inspect_files` would assign.

    The status depends on a file's first two records, so only its first lines are read. The whole
    file is read if those lines contain fewer records, or if the expected header is multiline.
    """
    manifest_df = materialize(landing.with_file_status(landing.manifest()))
    columns = [*manifest_df.columns, "status"]
    is_valid_header = _make_header_test(header)
    exceeds_head = zeroifnull("size_bytes") > HEAD_BYTES
    bytes_to_read = when(exceeds_head, HEAD_BYTES).otherwise(col("size_bytes"))
    headers_df = landing.headers(manifest_df.withColumn("size_bytes", bytes_to_read))
    head_scan_df = materialize(
        deliveries.describe_files(manifest_df, headers_df, is_valid_header)
    )

    needs_full_scan = exceeds_head & (
        (col("row_count") == 0) | ("\n" in "".join(header))
    )
    inconclusive_df = head_scan_df.where(needs_full_scan).select(manifest_df.columns)
    full_scan_df = deliveries.describe_files(
        inconclusive_df, landing.headers(inconclusive_df), is_valid_header
    )
    return (
        head_scan_df.where(~needs_full_scan)
        .select(columns)
        .union(full_scan_df.select(columns))
    )


def read_data_records(
    landing: LandingFolder, header: Sequence[str] = SALES_HEADER
) -> DataFrame:
    """Read the data records and their ``fields`` from every manifest file with a valid header."""
    manifest_df = materialize(landing.with_file_status(landing.manifest()))
    records = landing.records(manifest_df, _make_header_test(header))
    return deliveries.with_fields(records.where(col("record_no") > 0))


def infer_schema(
    landing: LandingFolder, header: Sequence[str] = SALES_HEADER
) -> DataFrame:
    """Infer each column's type from all values in the valid files."""
    return deliveries.propose_types(read_data_records(landing, header), header)


def get_rejections(version: Version) -> DataFrame:
    """Return all quarantined records and currently rejected files, each with its ``reason``."""
    log_df = version.read(FILE_LOG).where(col("status") != VALID)
    rejected_files = log_df.select("file_id", col("status").alias("reason"))
    return version.read(QUARANTINE).unionByName(
        rejected_files, allowMissingColumns=True
    )


def get_pending_files(
    landing: LandingFolder, version: Version, announced: DataFrame
) -> DataFrame:
    """Return files that are new or have changed since being rejected, with their file status."""
    if FILE_LOG not in version.tables:
        return landing.with_file_status(announced)
    log_df = version.read(FILE_LOG)
    is_loaded = col("status") == VALID
    candidates_df = landing.with_file_status(
        announced.join(log_df.where(is_loaded), "file_id", "anti")
    )
    return lookup_join(
        candidates_df,
        conform_to_schema(log_df.where(~is_loaded), _FILE_STATE_SCHEMA),
        _FILE_STATE_SCHEMA.names,
        "anti",
    )


def _make_header_test(header: Sequence[str]) -> HeaderPredicate:
    return partial(names_columns, columns=header)


def import_files(
    landing: LandingFolder,
    store: Store,
    schema: StructType = SALES_RAW,
    *,
    headings: Mapping[str, str] | None = None,
    announced: DataFrame | None = None,
    files_per_commit: int = FILES_PER_COMMIT,
) -> Version:
    """Append valid records from new files to the typed ``staging`` table, creating it if needed.

    ``headings`` maps schema column names to source header names where they differ, and
    ``announced`` restricts the job to a subset of the manifest.
    """

    def parse_records(records: DataFrame) -> DataFrame:
        return deliveries.typed_records(records, schema)

    header = [(headings or {}).get(name, name) for name in schema.names]
    loader = _FileLoader(landing, header, STAGING, schema.names, parse_records)
    return loader.run(
        store, landing.manifest() if announced is None else announced, files_per_commit
    )


def copy_files(
    landing: LandingFolder,
    store: Store,
    header: Sequence[str] = SALES_HEADER,
    *,
    files_per_commit: int = FILES_PER_COMMIT,
) -> Version:
    """Copy every record of the new valid files to ``copied_records``, with its text unchanged."""

    def parse_records(records: DataFrame) -> DataFrame:
        return deliveries.with_raw_columns(records, header)

    loader = _FileLoader(
        landing, header, COPIES, [*header, deliveries.EXTRA_FIELDS], parse_records
    )
    return loader.run(store, landing.manifest(), files_per_commit)


@dataclass(frozen=True)
class _FileLoader:
    """Load the files that match ``header`` into ``table``.

    ``judge`` adds the table's ``columns`` to each record, and a ``reason`` to rejected records.
    """

    landing: LandingFolder
    header: Sequence[str]
    table: str
    columns: Sequence[str]
    judge: Callable[[DataFrame], DataFrame]

    def run(self, store: Store, announced: DataFrame, files_per_commit: int) -> Version:
        if reserved := _RESERVED_COLUMNS.intersection(map(str.lower, self.columns)):
            raise ValueError(f"map these columns to other names: {sorted(reserved)}")
        version = store.latest()
        has_file_log = FILE_LOG in version.tables
        if has_file_log and self.table not in version.tables:
            raise ValueError(f"{store.root} logs the files of another kind of load")
        with logged_run(store, f"load {self.table}") as metrics, own_scratch(
            store.spark
        ):
            pending_df, file_count = materialize_counted(
                get_pending_files(self.landing, version, announced)
            )
            if has_file_log and file_count == 0:
                return version
            for files in _batch_files(pending_df, file_count, files_per_commit):
                draft = Draft(version)
                file_stats_df = self._write_records(draft, files)
                totals = self._log_and_reconcile(draft, file_stats_df)
                version = draft.publish()
                metrics.update(totals)
        return version

    def _write_records(self, draft: Draft, files: DataFrame) -> DataFrame:
        """Write valid records, rejected records and headers in a single pass over the files."""
        is_valid_header = _make_header_test(self.header)
        validated_df = self.judge(
            deliveries.with_fields(self.landing.records(files, is_valid_header))
        )
        route = when(col("record_no") == 0, 2).otherwise(
            isnotnull("reason").cast("int")
        )
        targets = [
            [(self.table, [*DELIVERY_ORDER, *self.columns])],
            [(QUARANTINE, _QUARANTINE_COLUMNS)],
            [(_HEADERS_TABLE, ["file_id", "record", "n_records"])],
        ]
        output_df = validated_df.withColumn("record", when(route > 0, col("record")))
        draft.append_routed(output_df, route, targets)
        headers_df = draft.read(_HEADERS_TABLE)
        draft.forget(_HEADERS_TABLE)
        return deliveries.describe_files(files, headers_df, is_valid_header)

    def _log_and_reconcile(
        self, draft: Draft, file_stats_df: DataFrame
    ) -> dict[str, int]:
        """Log each file's input and output row counts, and raise if they do not reconcile."""
        written_df = draft.added(self.table).select("file_id")
        rejected_df = draft.added(QUARANTINE).select("file_id", "reason")
        reason = col("reason")
        counts_df = (
            written_df.unionByName(rejected_df, allowMissingColumns=True)
            .groupBy("file_id")
            .agg(
                count_if(reason == WRONG_WIDTH).alias("rows_wrong_width"),
                count_if(reason == BAD_NUMBER).alias("rows_bad_number"),
                count_if(reason.isNull()).alias("rows_written"),
            )
        )
        is_valid = col("status") == VALID
        rows_read = when(is_valid, col("row_count")).otherwise(0).alias("rows_read")
        joined_df = file_stats_df.join(counts_df, "file_id", "left").fillna(
            0, _ROW_COUNT_COLUMNS
        )
        log_df = joined_df.select(
            "file_id",
            "file_name",
            "size_bytes",
            "stored_millis",
            "status",
            rows_read,
            *_ROW_COUNT_COLUMNS,
        )

        totals = Observation()
        observed_df = log_df.observe(
            totals,
            count("*").alias("files"),
            count_if(~is_valid).alias("files_refused"),
            count_if(col("rows_read") != sum(map(col, _ROW_COUNT_COLUMNS))).alias(
                "files_unbalanced"
            ),
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("rows_read", *_ROW_COUNT_COLUMNS)
            ),
        )
        draft.upsert(FILE_LOG, observed_df, ["file_id"])
        if totals.get["files_unbalanced"]:
            raise ReconciliationError(f"records are unaccounted for: {totals.get}")
        return totals.get


def _batch_files(
    files: DataFrame, file_count: int, batch_size: int
) -> Iterator[DataFrame]:
    """Yield batches of at most ``batch_size`` files, each covering a contiguous range of names."""
    if file_count <= batch_size:
        yield files
        return
    numbered_df = with_row_number(files, ["stored_as", "file_id"], "position")
    for start in range(1, file_count + 1, batch_size):
        yield where_between(
            numbered_df, "position", start, start + batch_size - 1
        ).drop("position")
