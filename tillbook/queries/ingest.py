"""Validate, copy and import CSV landing files.

The data directory archives these files in ``landing_files``. Each query restores them unchanged
to a landing folder and processes them the same way the jobs process a live folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillbook.jobs import copy_runs, ingest, new_tables
from tillbook.jobs.ledger import rank_customers_from_files
from tillbook.operators.aggregates import total_by
from tillbook.plans.deliveries import NO_RECORDS, VALID
from tillbook.queries.common import open_store, restore_deliveries
from tillbook.schemas import SALES_RAW
from tillbook.sources.exports import ExportDestination
from tillbook.sources.store import Version

# Shared CTEs: ``records`` holds each record's parsed fields, ``files`` holds per-file metadata,
# and ``body`` holds the data records of files with a valid header.
_PARSED = rf"""
WITH texts AS (
    SELECT file_id, list_filter(
        regexp_extract_all(ltrim(csv_text, chr(65279)), '(?:"[^"]*"|[^"\n])+'),
        lambda record: record != chr(13)
    ) AS written
    FROM landing_files
),
numbered AS (
    SELECT file_id, generate_subscripts(written, 1) - 1 AS record_no, unnest(written) AS record
    FROM texts
),
records AS (
    SELECT file_id, record_no, list_transform(
        regexp_extract_all(regexp_replace(record, '\r$', '') || ',', '((?:"[^"]*")+|[^,]*),', 1),
        lambda field: CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
    ) AS fields
    FROM numbered
),
contents AS (
    SELECT file_id, max(len(fields)) FILTER (record_no = 0) AS width, count(*) - 1 AS n_records,
           bool_or(list_transform(fields, lambda name: translate(lower(name), ' -', '__'))
                   = {SALES_RAW.names}) FILTER (record_no = 0) AS good_header
    FROM records GROUP BY 1
),
files AS (
    SELECT *, CASE WHEN csv_text IS NULL THEN 'missing' WHEN csv_text = '' THEN 'empty'
                   WHEN good_header IS NOT TRUE THEN 'bad_header'
                   WHEN n_records = 0 THEN 'no_records' END AS reason
    FROM landing_files LEFT JOIN contents USING (file_id)
),
body AS (
    SELECT records.* FROM records JOIN contents USING (file_id) WHERE good_header AND record_no > 0
)
"""

_TYPED_FIELDS = ", ".join(
    f"TRY_CAST(nullif(fields[{position}], '') AS {field.dataType.simpleString()}) AS {field.name}"
    for position, field in enumerate(SALES_RAW, start=1)
)

# Extends ``_PARSED`` with ``staged``, which holds the valid records cast to their column types.
STAGED_RECORDS = rf"""{_PARSED},
typed AS (
    SELECT file_id, record_no, fields, {_TYPED_FIELDS}
    FROM body WHERE len(fields) = 18
),
staged AS (
    SELECT * EXCLUDE (fields) FROM typed
    WHERE regexp_full_match(
            concat_ws(' ', fields[1], fields[16], fields[15], fields[17], fields[18], ''),
            '((-?[0-9]+)? ){{2}}((-?[0-9]+(\.[0-9]+)?)? ){{3}}')
      AND list_count([row_id, sales, quantity, discount, profit])
          = len(list_filter([fields[1]] || fields[15:18], lambda field: field != ''))
)
"""


def file_metadata(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return each file's name, modification time, presence, size, and column and row counts."""
    metadata = ingest.inspect_files(
        restore_deliveries(open_store(spark, target), data_dir)
    )
    return metadata.select(
        "file_id",
        "file_name",
        "modified_at",
        "present",
        "size_bytes",
        "column_count",
        "row_count",
    )


FILE_METADATA_SQL = f"""{_PARSED}
SELECT file_id, file_name, modified_at, csv_text IS NOT NULL AS present,
       strlen(csv_text) AS size_bytes,
       CASE WHEN present THEN CAST(coalesce(width, 0) AS INTEGER) END AS column_count,
       CASE WHEN present THEN coalesce(n_records, 0) END AS row_count
FROM files
"""


def validate_file_metadata(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return whether each landing file passes validation, with the reason for any failure."""
    results = ingest.check_files(
        restore_deliveries(open_store(spark, target), data_dir)
    )
    is_valid = col("status") == VALID
    reason = when(~is_valid, col("status"))
    return results.select(
        "file_id", "file_name", is_valid.alias("ok"), reason.alias("reason")
    )


VALIDATE_FILE_METADATA_SQL = f"""{_PARSED}
SELECT file_id, file_name, reason IS NULL AS ok, reason FROM files
"""


def infer_csv_schema(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Profile the value types in each column of the landing files and infer a compatible type."""
    return ingest.infer_schema(restore_deliveries(open_store(spark, target), data_dir))


def landing_copy(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Copy valid landing files to a destination and return the outcome of every file."""
    store = open_store(spark, target)
    log = ingest.copy_files(restore_deliveries(store, data_dir), store).read(
        ingest.FILE_LOG
    )
    rows_copied = col("rows_written").alias("rows_copied")
    outcomes = log.select("file_id", "file_name", "status", rows_copied)
    return outcomes.replace(VALID, "copied", ["status"])


LANDING_COPY_SQL = f"""{_PARSED}
SELECT file_id, file_name, coalesce(reason, 'copied') AS status,
       CASE WHEN reason IS NULL THEN n_records ELSE 0 END AS rows_copied
FROM files
"""


def copy_dataset(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    sink: str | None = None,
    sink_format: str = "parquet",
    sink_mode: str = "overwrite",
) -> DataFrame:
    """Copy valid landing files and return their records, optionally exporting them to ``sink``."""
    store = open_store(spark, target)
    copied = ingest.copy_files(restore_deliveries(store, data_dir), store).read(
        ingest.COPIES
    )
    if sink:
        ExportDestination(spark, sink, sink_format).write(copied, sink_mode)
    return copied


_TEXT_FIELDS = ", ".join(
    f"fields[{n}] AS {name}" for n, name in enumerate(SALES_RAW.names, 1)
)

COPY_DATASET_SQL = f"""{_PARSED}
SELECT file_id, record_no, {_TEXT_FIELDS},
       CASE WHEN len(fields) > 18 THEN CAST(to_json(fields[19:]) AS VARCHAR) END AS extra_fields
FROM body
"""


def copy_run_history(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    modes: tuple[str, ...] = ("error", "append", "ignore", "error", "overwrite"),
    file_format: str = "parquet",
) -> DataFrame:
    """Copy landing files to one destination with each write mode in turn and return the run log."""
    store = open_store(spark, target)
    landing = restore_deliveries(store, data_dir)
    destination = ExportDestination(spark, store.locate("destination"), file_format)
    for mode in modes:
        copy_runs.copy_to(landing, destination, mode)
    return destination.store.latest().read(copy_runs.COPY_RUNS)


COPY_RUN_HISTORY_SQL = f"""{_PARSED}
SELECT run_no, write_mode, outcome, CASE outcome WHEN 'written' THEN n ELSE 0 END AS rows_written,
       copies * n AS rows_after, CAST(copies * chars AS BIGINT) AS chars_after
FROM (
    VALUES (1, 'error', 'written', 1), (2, 'append', 'written', 2), (3, 'ignore', 'skipped', 2),
           (4, 'error', 'failed', 2), (5, 'overwrite', 'written', 1)
) AS runs (run_no, write_mode, outcome, copies),
(SELECT count(*) AS n, coalesce(sum(length(array_to_string(fields, ''))), 0) AS chars FROM body)
"""


def csv_to_new_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Import landing files into a new typed table per distinct header and summarize the columns."""
    store = open_store(spark, target)
    version = new_tables.import_new_tables(restore_deliveries(store, data_dir), store)
    return new_tables.summarize_tables(version)


CSV_TO_NEW_TABLES_SQL = rf"""{_PARSED},
layouts AS (
    SELECT file_id, names, min(file_id) OVER (PARTITION BY names) AS table_id
    FROM (
        SELECT *, list_transform(fields, lambda name: translate(lower(name), ' -', '__')) AS names
        FROM records WHERE record_no = 0
    )
    WHERE len(names) = list_unique(
        list_filter(names, lambda name: regexp_full_match(name, '[a-z][a-z0-9_]*')))
),
cells AS (
    SELECT *, regexp_full_match(value, '-?[0-9]{{1,18}}(\.[0-9]{{1,18}})?') AS is_number
    FROM (
        SELECT table_id, file_id, record_no, unnest(names) AS column_name,
               unnest(list_transform(fields, lambda field: nullif(field, ''))) AS value
        FROM records JOIN layouts USING (file_id) WHERE record_no > 0 AND len(fields) = len(names)
    )
),
types AS (
    SELECT table_id, column_name, CASE
        WHEN 2 * count(*) FILTER (is_number) <= count(value)
             OR bool_or(is_number AND regexp_matches(value, '^-?0[0-9]')) THEN 'string'
        WHEN bool_or(is_number AND contains(value, '.')) THEN 'decimal' ELSE 'bigint'
    END AS data_type
    FROM (SELECT DISTINCT table_id, unnest(names) AS column_name FROM layouts)
    LEFT JOIN cells USING (table_id, column_name) GROUP BY 1, 2
),
loaded AS (
    SELECT cells.* FROM cells JOIN types USING (table_id, column_name)
    QUALIFY bool_and(data_type = 'string' OR is_number IS NOT FALSE)
            OVER (PARTITION BY file_id, record_no)
)
SELECT table_id, column_name, data_type, count(file_id) AS n_rows, n_rows - count(value) AS n_null,
       fsum(TRY_CAST(value AS DOUBLE)) FILTER (data_type != 'string') AS total
FROM types LEFT JOIN loaded USING (table_id, column_name) GROUP BY 1, 2, 3
"""


def _import_deliveries(
    spark: SparkSession, data_dir: str, target: str | None
) -> Version:
    store = open_store(spark, target)
    return ingest.import_files(restore_deliveries(store, data_dir), store)


def csv_import(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Import landing files into the typed staging table, quarantining invalid files and records."""
    return (
        _import_deliveries(spark, data_dir, target)
        .read(ingest.STAGING)
        .select(SALES_RAW.names)
    )


CSV_IMPORT_SQL = f"{STAGED_RECORDS} SELECT * EXCLUDE (file_id, record_no) FROM staged"


def import_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Import landing files and return the rejected files and records so senders can fix them."""
    return ingest.get_rejections(_import_deliveries(spark, data_dir, target))


IMPORT_QUARANTINE_SQL = rf"""{STAGED_RECORDS}
SELECT file_id, record_no, CASE len(fields) WHEN 18 THEN 'bad_number' ELSE 'wrong_width' END reason,
       regexp_replace(record, '\r$', '') AS record
FROM body JOIN numbered USING (file_id, record_no) ANTI JOIN staged USING (file_id, record_no)
UNION ALL
SELECT file_id, NULL, reason, NULL FROM files WHERE reason IS NOT NULL
"""


def reconcile_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Import landing files and reconcile row counts: read, written, and rejected by reason."""
    version = _import_deliveries(spark, data_dir, target)
    log = version.read(ingest.FILE_LOG)
    valid_header_files = log.where(col("status").isin(VALID, NO_RECORDS))
    sales = total_by(
        version.read(ingest.STAGING), ["file_id"], "sales", "sales_written"
    )
    row_counts = valid_header_files.drop(
        "file_name", "size_bytes", "stored_millis", "status"
    )
    return row_counts.join(sales, "file_id", "left")


RECONCILE_LOAD_SQL = f"""{STAGED_RECORDS}
SELECT file_id, count(fields) AS rows_read,
       count(*) FILTER (len(fields) != 18) AS rows_wrong_width,
       count(*) FILTER (len(fields) = 18 AND staged.file_id IS NULL) AS rows_bad_number,
       count(staged.file_id) AS rows_written, sum(sales) AS sales_written
FROM contents LEFT JOIN body USING (file_id) LEFT JOIN staged USING (file_id, record_no)
WHERE good_header
GROUP BY 1
"""


def csv_to_customer_ranking(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline: import landing files, normalize them and rank customers."""
    store = open_store(spark, target)
    return rank_customers_from_files(restore_deliveries(store, data_dir), store)


CSV_TO_CUSTOMER_RANKING_SQL = f"""{STAGED_RECORDS}
SELECT customer_name, sum(sales) AS total_sales,
       rank() OVER (ORDER BY sum(sales) DESC NULLS LAST) AS sales_rank
FROM (
    SELECT DISTINCT ON (order_id) customer_name, sales
    FROM staged WHERE order_id IS NOT NULL ORDER BY file_id, record_no
)
JOIN (SELECT DISTINCT customer_name, segment, country, city, state, postal_code FROM staged)
    USING (customer_name)
GROUP BY 1
"""
