"""Check that every query with a SQL equivalent matches DuckDB on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from tests.sql_cases import SQL_BY_QUERY


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Submit all selected comparisons to a thread pool, since Spark is mostly idle on small data."""

    def compare(query, data_dir):
        assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["query"], case["tables"]): pool.submit(
            compare, case["query"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(comparisons, query, tables):
    comparisons[query, tables].result()
