"""Test that every query with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from fragboard.queries.catalog import get_all_queries
from tests.support import assert_matches_sql


def discover_queries_with_sql():
    """Yield each query with the same-named statement from its sibling `_sql` module, or None."""
    for name, query in get_all_queries().items():
        sql_module_name = f"{query.__module__}_sql"
        statements = (
            vars(import_module(sql_module_name)) if find_spec(sql_module_name) else {}
        )
        yield query, statements.get(name.upper())


QUERIES_WITH_SQL = [
    pytest.param(q, sql, id=q.__name__) for q, sql in discover_queries_with_sql() if sql
]
QUERIES_WITHOUT_SQL = [
    pytest.param(q, id=q.__name__) for q, sql in discover_queries_with_sql() if not sql
]


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future per selected case, run concurrently because small queries leave cores idle."""

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    cases = [test.callspec.params for test in selected_tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["query"], case["data"]): pool.submit(
            run_query, case["query"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "sql"), QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "lone_dir", "empty_dir"])
def test_query_matches_reference_sql(request, results, data, query, sql):
    assert_matches_sql(
        results[query, data].result(), sql, request.getfixturevalue(data)
    )


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("data", ["empty_dir"])
def test_query_without_sql_returns_no_rows_for_empty_input(results, data, query):
    assert results[query, data].result().num_rows == 0
