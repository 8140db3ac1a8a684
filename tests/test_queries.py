"""Queries match their expected schemas and reference SQL on sample, edge-case and empty data."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.result_types import RESULT_TYPES
from tests.support import assert_rows_equal, in_order, run_sql
from tillbook.queries import all_queries

QUERIES = all_queries()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

# Row order is part of the expected result for these queries.
ORDERED_QUERIES = {
    "preview_rows",
    "products_by_sales",
    "categories_by_profit",
    "monthly_sales",
    "monthly_sales_trend",
    "status_summary",
    "top_customers",
    "bottom_customers",
}


def format_schema_ddl(dtypes):
    return ", ".join(f"{column} {data_type}" for column, data_type in dtypes.items())


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Map each selected query to a future of (dtypes, rows). They are small, so run concurrently."""

    def run_query(name):
        result = QUERIES[name](spark, data_dir)
        return dict(result.dtypes), result.collect()

    tests = [item for item in request.session.items if "results" in item.fixturenames]
    names = dict.fromkeys(item.callspec.params["name"] for item in tests)
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in names}


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(results, data_dir, name):
    dtypes, rows = results[name].result()
    expected_columns, expected = run_sql(data_dir, SQL[name])
    normalize = list if name in ORDERED_QUERIES else in_order
    assert list(dtypes) == expected_columns
    assert name not in RESULT_TYPES or format_schema_ddl(dtypes) == RESULT_TYPES[name]
    assert_rows_equal(normalize(rows), normalize(expected))


@pytest.mark.parametrize("name", [name for name in RESULT_TYPES if name not in SQL])
def test_query_without_reference_sql_has_expected_schema(spark, empty_data, name):
    assert (
        format_schema_ddl(dict(QUERIES[name](spark, empty_data).dtypes))
        == RESULT_TYPES[name]
    )
