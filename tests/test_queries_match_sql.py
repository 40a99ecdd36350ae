"""Check that every query with a SQL equivalent matches DuckDB on both sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from barflow.cli import discover_queries
from tests.support import assert_same_rows, run_sql

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name.lower(): statement
    for package in ("operators", "plans", "reports", "analytics", "streaming")
    for name, statement in vars(import_module(f"barflow.{package}.sql")).items()
    if name.lower() in QUERIES
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected queries in a thread pool, since a single query on so little data would leave cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_matches_sql
    ]

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_query_matches_sql(request, results, name, folder):
    expected = run_sql(SQL_STATEMENTS[name], request.getfixturevalue(folder))
    assert expected.num_rows, "these rows do not exercise the query"
    assert_same_rows(results[name, folder].result(), expected)
