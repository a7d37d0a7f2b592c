"""Test that every query runs on empty input tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from refillbook.catalog import all_queries

SINGLE_ROW_QUERIES = {"store_count", "store_drop"}


@pytest.fixture(scope="module")
def results(run_queries, odd_dir, tmp_path_factory):
    empty_tables_dir = tmp_path_factory.mktemp("empty")
    for path in Path(odd_dir).iterdir():
        pq.write_table(pq.read_schema(path).empty_table(), empty_tables_dir / path.name)
    return run_queries(str(empty_tables_dir))


@pytest.mark.parametrize("name", all_queries())
def test_query_runs_on_empty_tables(rows, name):
    assert len(rows) == (name in SINGLE_ROW_QUERIES)
