"""Tests that signatures estimate Jaccard similarity and near-duplicate groups match brute force."""

import random
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pytest

from refillbook.llm import near_dedup
from refillbook.llm.components import find_connected_components
from refillbook.llm.minmax import SimilarityConfig
from refillbook.llm.near_dedup import (
    DOCUMENT_WEIGHT,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.helpers import to_multiset, make_df
from tests.llm.corpus import documents, prose, with_conflicting_columns, words_of
from tests.plain_python import components

ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def make_numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


def brute_force_near_dedup(rows, shingle_width, threshold_percent):
    def get_shingles(text):
        words = words_of((text or "").translate(ASCII_LOWERCASE_TABLE))
        starts = range(max(len(words) - shingle_width + 1, 1))
        return {tuple(words[start : start + shingle_width]) for start in starts} - {()}

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    edges = [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in combinations(shingle_sets, 2)
        if (overlap := len(left_set & right_set))
        and 100 * overlap >= threshold_percent * (len(left_set | right_set))
    ]
    component_ids = {
        doc_id: min(group) for group in components(edges) for doc_id in group
    }
    return [
        (n, len(shingles), component_ids.get(n, n), component_ids.get(n, n) == n)
        for n, shingles in shingle_sets
    ]


def edited(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["", "x", "y"])
    return " ".join(words)


@pytest.fixture
def meetings(monkeypatch):
    """Record the number of documents per task for each comparison pass."""
    task_sizes = []
    original_map_groups = near_dedup.map_groups

    def record_task_sizes(df, key, *args):
        task_sizes.append([count for _, count in df.groupBy(key).count().collect()])
        return original_map_groups(df, key, *args)

    monkeypatch.setattr(near_dedup, "map_groups", record_task_sizes)
    return task_sizes


def test_min_and_max_hashes_are_unbiased_similarity_estimators():
    config = SimilarityConfig(width=1, threshold=0.8)
    starts = [
        pair_start + shift for pair_start in range(0, 50_000, 50) for shift in (0, 5)
    ]
    texts = [make_numbered_words(start, start + 45) for start in starts]
    shingle_sets = config.shingle_sets(pa.array(texts))
    signatures = config.signatures(shingle_sets)
    min_matches, max_matches = np.hsplit(signatures[::2] == signatures[1::2], 2)
    assert [min_matches.mean(), max_matches.mean()] == pytest.approx(
        [0.8, 0.8], abs=0.005
    )
    buckets = config.buckets(shingle_sets).values.reshape(len(texts), -1)
    bucket_matches = buckets[::2] == buckets[1::2]
    assert bucket_matches.mean() == pytest.approx(0.8**config.band_length, abs=0.01)
    assert bucket_matches.any(axis=1).all()


def test_edge_cases_transitive_chains_and_threshold_pairs_match_brute_force(spark):
    long_text = prose(1, 60_000)
    texts = [
        None,
        "",
        " \n",
        None,
        "One",
        "one ",
        "one two",
        "É",
        "é",
        "a a a a a",
        "a a a",
    ]
    texts += [
        make_numbered_words(0, 22),
        make_numbered_words(0, 19),
        make_numbered_words(100, 122),
        make_numbered_words(100, 118),
    ]
    texts += [
        make_numbered_words(start, start + 100) for start in range(1060, 1000, -6)
    ]
    texts += [long_text, "new start " + long_text, long_text + " " + prose(2, 20_000)]
    rows = [*enumerate(texts, -5), (7, texts[12]), (8, "one two")]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (None, "one")]), "bucket", "component", "digest"
    )

    result_df = find_near_duplicates(docs_df, SimilarityConfig(width=3, threshold=0.85))

    assert to_multiset(result_df) == to_multiset(
        [*brute_force_near_dedup(rows, 3, 85), (None, 1, None, True)]
    )


def test_sparse_cluster_split_across_blocks_matches_brute_force(spark, meetings):
    rng, texts = random.Random(4), [prose(1, 80)]
    for _ in range(300):
        texts.append(edited(rng.choice(texts), rng.randint(1, 3), rng))
    rng.shuffle(texts)
    expected = brute_force_near_dedup(enumerate(texts), 5, 80)

    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)), block_weight=10 * DOCUMENT_WEIGHT
    )

    assert (
        to_multiset(result_df) == to_multiset(expected)
        and 50 < sum(row[3] for row in expected) < 250
    )
    assert len(meetings) == 2 and max(meetings[1]) < 50


def test_large_near_duplicate_group_is_connected_with_linear_work(spark, meetings):
    passage = prose(1, 100)
    rows = [(n, f"{passage} {n % 1500}") for n in range(3000)]
    result_df = find_near_duplicates(
        documents(spark, rows), block_weight=100 * DOCUMENT_WEIGHT
    )
    assert to_multiset(result_df.select("component_id")) == {(0,): 3000}
    assert len(meetings) == 1 and max(meetings[0]) < 150 and sum(meetings[0]) < 1700


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    expected_rows = [
        (1, prose(1, 90)),
        (2, prose(2, 90)),
        (4, None),
        (5, None),
        (None, prose(1, 90)),
    ]
    rows = [*expected_rows, (3, prose(1, 89)), expected_rows[1]]
    docs_df, expected_df = (
        with_conflicting_columns(documents(spark, data), "kept")
        for data in (rows, expected_rows)
    )
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(expected_df)


@pytest.mark.parametrize("task_edges", [1000, 40])
def test_components_are_labelled_with_minimum_id(spark, task_edges):
    rng = random.Random(5)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(130)]
    result = find_connected_components(
        make_df(spark, edges, "source long, target long"), task_edges
    )
    groups = components(edges)
    assert to_multiset(result.rows) == to_multiset(
        (n, min(g)) for g in groups for n in g if n != min(g)
    )
