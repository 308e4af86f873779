"""Test that every query with a SQL equivalent returns the same rows as DuckDB."""

import importlib
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support.awkward import write_tables
from tests.support.frames import LARGE_DATA_CONF, assert_matches_sql, run_sql, settings
from tillbook.queries.catalog import get_query_registry

QUERIES = get_query_registry()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), ""
        )
    )
}


def run_selected_queries(request, spark, data_dir: str) -> dict[str, Future]:
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in tests]

    def run_query(name: str):
        result_df = QUERIES[name](spark, data_dir)
        return spark.createDataFrame(result_df.toArrow(), result_df.schema)

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.fixture(scope="module")
def on_sample(request, spark, data_root):
    return run_selected_queries(request, spark, str(data_root / "sf0.001"))


@pytest.fixture(scope="module")
def on_awkward_rows(request, spark, awkward_dir):
    with settings(spark, LARGE_DATA_CONF):
        return run_selected_queries(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    return run_selected_queries(
        request, spark, write_tables(tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_sample_tables(on_sample, data_root, name):
    assert_matches_sql(
        on_sample[name].result(), data_root / "sf0.001", SQL_STATEMENTS[name]
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_cases_with_large_data_conf(
    on_awkward_rows, awkward_dir, name
):
    _, expected = run_sql(awkward_dir, SQL_STATEMENTS[name])
    assert expected, "the awkward rows should give every query something to find"
    assert_matches_sql(
        on_awkward_rows[name].result(), awkward_dir, SQL_STATEMENTS[name]
    )


@pytest.mark.parametrize("name", QUERIES)
def test_returns_no_rows_on_empty_tables(on_empty_tables, name):
    assert on_empty_tables[name].result().isEmpty()
