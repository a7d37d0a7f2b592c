"""Tests that MaxScore top-k search exactly matches brute-force search."""

import math
from collections import Counter

import numpy as np
import pytest

from refillbook.llm.maxscore import Segment
from refillbook.llm.search import top_inner_products
from tests.helpers import to_multiset, make_df
from tests.llm.corpus import with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(rows, query_ids, k):
    weights = {vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows}
    for query_id in query_ids:
        scores = [
            (-sum(x * y for x, y in zip(weights[query_id], candidate)), vec_id)
            for vec_id, candidate in weights.items()
            if vec_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -neg_score if abs(neg_score) < 2**63 else None


def test_non_essential_terms_are_probed_not_traversed():
    vectors = np.array(
        [[9, 1, -2, 5], [0, 2, 1, 5], [8, 0, 0, 5], [1, 1, -3, 5]], float
    )
    segment = Segment(np.arange(4), vectors, Counter())
    query = np.array([2.0, 1, -1, 0])
    assert [part.tolist() for part in segment.bounds(query)] == [
        [1, 2, 0],
        [0, 2, 5, 23],
    ]
    assert list(zip(*segment.beating(query, 23))) == [] and not segment.work
    assert list(zip(*segment.beating(query, 16))) == [(0, 21)]
    assert segment.work == {"traversed": 4, "probed": 4}
    assert list(zip(*segment.beating(query, 6))) == [(0, 21), (2, 16)]


def dense_vectors(draw):
    return draw.normal(size=(20_000, 32)) / 6


def word_weights(draw):
    """Generate sparse vectors with terms weighted by inverse document frequency (IDF)."""
    frequency = 0.9 / np.arange(1, 101)
    return (draw.random((20_000, 100)) < frequency) * -np.log(frequency)


@pytest.mark.parametrize(
    ("make", "share"), [(dense_vectors, 0.65), (word_weights, 0.25)]
)
def test_search_reads_fewer_postings_than_full_scan(spark, make, share):
    vectors = make(np.random.default_rng(4))
    vectors_df = make_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    postings_read = spark.sparkContext.accumulator(0)
    result_df = top_inner_products(
        vectors_df.filter("vec_id < 50"), vectors_df, 5, postings_read=postings_read
    )

    weights = np.floor(256 * vectors)
    scores = weights[:50] @ weights.T
    np.fill_diagonal(scores, -np.inf)
    expected_ids = np.argsort(-scores, kind="stable")[:, :5]
    assert [
        row.vec_id for row in sorted(result_df.collect())
    ] == expected_ids.ravel().tolist()
    full_scan_postings = ((weights[:50] != 0) @ np.count_nonzero(weights, axis=0)).sum()
    assert 0 < postings_read.value < share * full_scan_postings


def test_returns_top_k_per_query_for_large_batch(spark):
    rows = list(
        enumerate((np.random.default_rng(2).integers(-9, 4, (1200, 8)) / 256).tolist())
    )
    rows[0] = (0, [1.0] * 8)
    vectors_df = make_df(spark, rows, VECTORS_SCHEMA)
    result_df = top_inner_products(vectors_df.filter("vec_id < 300"), vectors_df, 3)
    assert to_multiset(result_df) == to_multiset(brute_force_top_k(rows, range(300), 3))


@pytest.mark.parametrize(
    "values", [np.arange(-40, 40) / 100, [0, 0, 0, 0.5, -0.5]], ids=["dense", "ties"]
)
def test_top_k_is_exact_across_shards_and_blocks(spark, values):
    rows = list(
        enumerate(np.random.default_rng(1).choice(values, (3000, 12)).tolist(), -100)
    )
    vectors_df = make_df(spark, rows, VECTORS_SCHEMA)
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    result_df = top_inner_products(
        queries_df, vectors_df, 5, block_rows=4, shard_rows=1000
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_top_k(rows, range(-100, 2900, 100), 5)
    )


@pytest.mark.parametrize("largest", [1.0, 3e6 + 0.01, 1e30])
def test_handles_invalid_duplicate_and_extreme_vectors(spark, largest):
    valid_rows = list(
        enumerate([[largest, 0.01], [largest, -0.001], [], [-1.0, 0, 7.0], [0.0]], 1)
    )
    invalid_rows = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (None, [1.0]),
    ]
    rows = [*valid_rows, *invalid_rows, valid_rows[0], (5, [2.0])]
    vectors_df = with_conflicting_columns(
        make_df(spark, rows, VECTORS_SCHEMA), "shard", "score", "rank"
    )
    result_df = top_inner_products(vectors_df, vectors_df, 9)
    assert to_multiset(result_df) == to_multiset(
        brute_force_top_k(valid_rows, range(1, 6), 9)
    )


def test_query_without_other_candidates_returns_no_rows(spark):
    vectors_df = make_df(spark, [(1, [1.0])], VECTORS_SCHEMA)
    assert top_inner_products(vectors_df, vectors_df, 5).collect() == []
