"""Test helpers for building small tables and comparing rows."""

import math
import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.schemas import TABLES
from tillbook.sources.tables import get_table_path


def create_arrow_table(rows, schema):
    """Create an Arrow table from dicts or tuples, filling missing values with null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, rows, schema):
    """Create a DataFrame. `schema` is a declared table name or a DDL string."""
    schema = TABLES.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_data_folder(data_dir, **tables):
    """Write all declared tables to Parquet and return the directory. Omitted tables are empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            get_table_path(data_dir, name),
        )
    return str(data_dir)


def read_table_rows(data_dir, name):
    return pq.read_table(get_table_path(data_dir, name)).to_pylist()


def run_sql(data_dir, sql):
    """Run SQL in DuckDB against the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(get_table_path(data_dir, name)).create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def in_order(rows):
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def collect_sorted_rows(df):
    return in_order(df.collect())


def assert_rows_equal(actual, expected):
    """Assert that rows match in order, value and type, comparing floats within a tolerance."""
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"


def _values_equal(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-6)
    return type(got) is type(wanted) and got == wanted


@contextmanager
def settings(spark, values):
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def work_done(spark):
    """Yield a Counter of rows read and bytes shuffled by the block's jobs, populated on exit."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        try:
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        except Py4JJavaError:
            # In a long session, Spark evicts skipped stages from the status store.
            continue
        metrics.update(
            rows_read=stage.inputRecords(), bytes_shuffled=stage.shuffleWriteBytes()
        )


def get_store_path(store):
    return Path(store.root.removeprefix("file:"))
