"""Tests that each query with a reference SQL implementation returns the same result."""

import pytest

from farehouse.queries import sql
from farehouse.queries.catalog import get_all_queries
from tests.support.tables import assert_same_rows, run_sql

QUERIES = [query for name, query in get_all_queries().items() if name in sql.names()]


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference_sql(data, query):
    actual = data.table(query)
    expected = run_sql(data.folder, query.__name__)
    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
