"""Tests that corpus queries match their reference SQL and handle empty tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from refillbook.llm import queries

SQL_DEFINED_QUERIES = [
    queries.similar_documents,
    queries.filter_interactions,
    queries.near_duplicate_groups,
    queries.exact_duplicate_groups,
    queries.nearest_vectors,
    queries.url_verdicts,
]
ALL_QUERIES = [
    corpus_pipeline.run,
    *SQL_DEFINED_QUERIES,
    queries.document_languages,
    queries.page_texts,
    queries.packed_documents,
    queries.quality_scores,
    queries.source_mix,
    queries.whitened_embeddings,
]


def run_all(spark, query_fns, data_dir):
    with ThreadPoolExecutor(4) as pool:
        return {
            f: pool.submit(lambda f=f: f(spark, data_dir).collect()) for f in query_fns
        }


@pytest.fixture(scope="module")
def on_samples(spark, medium_dir):
    return run_all(spark, SQL_DEFINED_QUERIES, medium_dir)


@pytest.fixture(scope="module")
def on_nothing(spark, small_dir, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "pages", "embeddings", "labels"):
        schema = pq.read_schema(Path(small_dir, f"{name}.parquet"))
        pq.write_table(schema.empty_table(), empty_dir / f"{name}.parquet")
    return run_all(spark, ALL_QUERIES, str(empty_dir))


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_returns_no_rows_for_empty_tables(on_nothing, query):
    assert on_nothing[query].result() == []
