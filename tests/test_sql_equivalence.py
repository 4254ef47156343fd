"""Check that every query with reference SQL matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fieldpace.queries import catalog, streams
from tests.support.comparison import assert_same_rows, run_sql

# Streaming queries are compared with their SQL over multiple batches in test_streams.py.
QUERIES = {
    name: query
    for name, query in catalog.all_queries().items()
    if query.__module__ != streams.__name__
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield futures for the selected queries, run concurrently because one small query leaves most cores idle."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda query: query(spark, data_dir).toArrow(), QUERIES[name])
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list(filter(catalog.has_sql, QUERIES)))
def test_query_matches_reference_sql(results, data_dir, name):
    expected = run_sql(catalog.sql(name), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)
