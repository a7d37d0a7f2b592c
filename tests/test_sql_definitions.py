"""Tests that every query with a SQL definition returns the same rows as that SQL run in DuckDB."""

import pytest

from refillbook.catalog import all_queries
from refillbook.sql_definitions import build_definition_sql, definition_files
from tests.helpers import to_multiset, connect_duckdb

DEFINITIONS = {name: name for name in all_queries() if name in definition_files()} | {
    "stream_claims_flatten": "claims_flatten",
    "stream_store_upsert": "loaded_items",
}


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_definition(rows, data_dir, name):
    connection = connect_duckdb(data_dir)
    expected = connection.sql(build_definition_sql(DEFINITIONS[name]))

    assert rows, "the tables give this query nothing to get wrong"
    assert list(rows[0].asDict()) == expected.columns
    assert to_multiset(rows) == to_multiset(expected.fetchall())
