"""Test that every query with a SQL equivalent returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from capstrata.queries.catalog import discover_queries
from capstrata.queries.equivalent_sql import equivalent_sql, list_queries_with_sql
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def results(spark, request):
    """Map each selected test case to a future. Queries run concurrently because one leaves most cores idle."""

    def run_query(name, data_dir):
        return discover_queries()[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["hostile_dir", "sample_dir"])
@pytest.mark.parametrize("name", list_queries_with_sql())
def test_query_matches_equivalent_sql(request, results, name, tables):
    expected = run_sql(equivalent_sql(name), request.getfixturevalue(tables))
    assert expected.num_rows > 0
    assert_same_rows(results[name, tables].result(), expected)
