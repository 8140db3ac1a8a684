"""Import CSV files with arbitrary columns into one new typed table per header layout.

Files with the same column names are loaded into ``table_<id>``, where the id is their lowest
``file_id``. The schema is inferred when the table is created and enforced on later files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, isnotnull, isnull, lit, struct, when
from pyspark.sql.types import DoubleType

from tillbook.errors import TillbookError
from tillbook.jobs.ingest import FILE_LOG, QUARANTINE, get_pending_files
from tillbook.jobs.run_log import logged_run
from tillbook.operators.rows import union_all
from tillbook.plans import deliveries, layouts
from tillbook.plans.deliveries import NO_RECORDS, VALID
from tillbook.schemas import ID, TEXT, schema_of
from tillbook.sources.landing import LandingFolder
from tillbook.sources.scratch import materialize, materialize_counted, own_scratch
from tillbook.sources.store import Draft, Store, Version
from tillbook.sources.tables import empty_table

# More layouts than this in one run is treated as bad input, such as files without headers.
MAX_LAYOUTS = 1000

_LAYOUTS_TABLE = "layouts"
_REJECTED_TABLE = "refused_records"
_QUARANTINE_SCHEMA = schema_of(file_id=ID, record_no=ID, reason=TEXT, record=TEXT)
_SUMMARY_SCHEMA = schema_of(
    table_id=ID,
    column_name=TEXT,
    data_type=TEXT,
    n_rows=ID,
    n_null=ID,
    total=DoubleType(),
)


def import_new_tables(landing: LandingFolder, store: Store) -> Version:
    """Load each new file once, and publish the tables with the quarantine and the file log."""
    draft = store.draft()
    if FILE_LOG in draft.tables and _LAYOUTS_TABLE not in draft.progress:
        raise ValueError(f"{store.root} logs the files of another kind of load")
    with logged_run(store, "import new tables") as metrics, own_scratch(store.spark):
        files, file_count = materialize_counted(
            get_pending_files(landing, draft, landing.manifest())
        )
        if FILE_LOG in draft.tables and file_count == 0:
            return draft.base
        file_stats_df = materialize(_describe_file_layouts(landing, files))
        table_ids = dict(draft.progress.get(_LAYOUTS_TABLE, {}))
        draft.declare(QUARANTINE, _QUARANTINE_SCHEMA)
        for layout, min_file_id in _collect_layouts(file_stats_df):
            table = f"table_{table_ids.setdefault(layout, min_file_id)}"
            records = landing.records(file_stats_df.where(col("layout") == layout))
            _load_table(
                draft, table, layout.split(","), records.where(col("record_no") > 0)
            )
        draft.progress[_LAYOUTS_TABLE] = table_ids
        log_columns = [
            "file_id",
            "file_name",
            "size_bytes",
            "stored_millis",
            "status",
            "row_count",
        ]
        draft.upsert(FILE_LOG, file_stats_df.select(log_columns), ["file_id"])
        metrics.update(files=file_count, tables=len(table_ids))
        return draft.publish()


def summarize_tables(version: Version) -> DataFrame:
    """Return each imported table's column types and statistics, computed from the stored rows."""
    summaries = [empty_table(version.store.spark, _SUMMARY_SCHEMA)]
    for table_id in version.progress[_LAYOUTS_TABLE].values():
        column_stats_df = layouts.summarize_columns(version.read(f"table_{table_id}"))
        summaries.append(column_stats_df.withColumn("table_id", lit(table_id)))
    return union_all(summaries)


def _describe_file_layouts(landing: LandingFolder, files: DataFrame) -> DataFrame:
    file_stats_df = deliveries.describe_files(
        files, landing.headers(files), layouts.names_a_layout
    )
    layout = array_join(layouts.normalize_column_names(col("header")), ",")
    return file_stats_df.withColumn(
        "layout", when(col("status").isin(VALID, NO_RECORDS), layout)
    )


def _collect_layouts(file_stats_df: DataFrame) -> list[tuple[str, int]]:
    min_file_ids_df = (
        file_stats_df.where(isnotnull("layout")).groupBy("layout").min("file_id")
    )
    layout_rows = min_file_ids_df.limit(MAX_LAYOUTS + 1).collect()
    if len(layout_rows) > MAX_LAYOUTS:
        raise TillbookError(f"the files have more than {MAX_LAYOUTS} different headers")
    return layout_rows


def _load_table(
    draft: Draft, table: str, columns: Sequence[str], records: DataFrame
) -> None:
    records = deliveries.with_fields(records)
    existing_table = draft.tables.get(table)
    schema = (
        existing_table.schema
        if existing_table
        else layouts.infer_schema(records, columns)
    )
    validated_df = records.withColumn("reason", layouts.get_rejection_reason(schema))
    # Avoid collisions: source columns can have any name that starts with a letter, including the
    # quarantine column names.
    rejection = when(isnotnull("reason"), struct(*_QUARANTINE_SCHEMA.names)).alias(
        "_refused"
    )
    draft.append_split(
        validated_df.select(*layouts.cast_fields(schema), rejection),
        isnull("_refused"),
        into=(table, columns),
        otherwise=(_REJECTED_TABLE, ["_refused"]),
    )
    if draft.tables[_REJECTED_TABLE].parts:
        draft.append(QUARANTINE, draft.read(_REJECTED_TABLE).select("_refused.*"))
    draft.forget(_REJECTED_TABLE)
