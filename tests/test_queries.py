"""Test the catalog queries against their reference SQL definitions and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from kithlens import catalog
from kithlens.session import settings
from kithlens.storage.scratch import scratch_scope
from tests.support import (
    LARGE_DATA_OPTIONS,
    to_multiset,
    connect_duckdb,
    collect_multiset,
)

QUERIES = catalog.queries()
SQL_DEFINITIONS = catalog.sql_definitions()

SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "string": "VARCHAR",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
}

# These queries return summary rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "run_all_reports": 10,
    "mean_degree": 1,
    "table_counts": 1,
    "nationality_hobby_totals": 1,
}


def run_selected_queries(request, spark, dataset):
    """Concurrently run the queries of the selected tests that use a fixture. Errors are deferred to each test."""

    def run_query(name):
        with scratch_scope():
            result_df = QUERIES[name](spark, dataset)
            return result_df.dtypes, collect_multiset(result_df)

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in (test.callspec.params["name"] for test in tests)
        }


@pytest.fixture(scope="module")
def on_small(request, spark, small_dataset):
    return run_selected_queries(request, spark, small_dataset)


@pytest.fixture(scope="module")
def on_unruly(request, spark, unruly_dataset):
    with settings(spark, LARGE_DATA_OPTIONS):
        return run_selected_queries(request, spark, unruly_dataset)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dataset):
    return run_selected_queries(request, spark, empty_dataset)


def assert_matches_reference_sql(futures, name, dataset):
    dtypes, rows = futures[name].result()
    expected = connect_duckdb(dataset).sql(SQL_DEFINITIONS[name])
    assert [column for column, _ in dtypes] == expected.columns
    assert [SQL_TYPES[dtype] for _, dtype in dtypes] == [
        str(dtype) for dtype in expected.types
    ]
    assert rows == to_multiset(expected.fetchall())


def test_every_sql_definition_has_a_query():
    assert SQL_DEFINITIONS.keys() <= QUERIES.keys()


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_matches_reference_sql(on_small, small_dataset, name):
    assert_matches_reference_sql(on_small, name, small_dataset)


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_matches_reference_sql_on_dirty_data_with_skew_handling(
    on_unruly, unruly_dataset, name
):
    assert_matches_reference_sql(on_unruly, name, unruly_dataset)


@pytest.mark.parametrize("name", QUERIES)
def test_runs_on_empty_tables(on_empty, name):
    _, rows = on_empty[name].result()
    assert rows.total() == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
