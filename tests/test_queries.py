"""Test that every query with reference SQL returns the same rows as DuckDB."""

import pytest

from offerpath.queries.index import all_queries, sql_for
from tests.support import assert_rows, database, running_queries

SQL_BY_QUERY = {
    name: sql_for(query) for name, query in all_queries().items() if sql_for(query)
}


@pytest.fixture(scope="module")
def results(request, spark, shop):
    tests = [test for test in request.session.items if test.module is request.module]
    selected_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with running_queries(spark, shop, selected_names) as futures:
        yield futures


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(name, results, shop):
    rows = results[name].result()
    expected = database(shop).sql(SQL_BY_QUERY[name])
    assert list(rows[0].asDict()) == expected.columns
    assert_rows(rows, expected.fetchall())
