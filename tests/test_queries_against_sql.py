"""Check that each catalog query with reference SQL matches DuckDB on recorded, edge-case and empty tables."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tidegauge.queries.catalog import discover_queries

QUERIES = {
    name: (query, statement)
    for name, query in discover_queries().items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def comparisons(request, spark, tables):
    """Yield a future per selected comparison, run concurrently because each is too small to keep the cores busy."""
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]

    def compare_with_sql(name):
        query, statement = QUERIES[name]
        assert_matches_sql(query(spark, tables), tables, statement)

    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(compare_with_sql, name)
        for name in dict.fromkeys(selected_names)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
