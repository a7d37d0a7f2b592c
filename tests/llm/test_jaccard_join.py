"""Tests that the block-matrix Jaccard join matches a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest

from refillbook.llm import incidence
from refillbook.llm import jaccard_join as join_module
from refillbook.llm.incidence import JaccardMeasure
from refillbook.llm.jaccard_join import jaccard_join
from refillbook.llm.ragged import Ragged
from refillbook.session import session_options
from tests.helpers import to_multiset, fail_first_task_attempts
from tests.llm.corpus import documents, prose, with_conflicting_columns, words_of


def get_shingles(text, width):
    words = words_of((text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_join(rows, width=5, threshold=0.8):
    sets = [get_shingles(row[1], width) for row in rows]
    cutoff = Fraction(str(threshold))
    nodes = [i for i, row in enumerate(rows) if row[0] is not None and sets[i]]
    neighbors = {
        a: {
            b
            for b in nodes
            if len(sets[a] & sets[b]) >= cutoff * len(sets[a] | sets[b])
        }
        - {a}
        for a in nodes
    }
    result = []
    for i, (doc_id, *_) in enumerate(rows):
        visited = frontier = {i}
        while frontier := {b for a in frontier for b in neighbors.get(a, ())} - visited:
            visited = visited | frontier
        component_id = min(rows[node][0] for node in visited)
        result.append((doc_id, len(sets[i]), component_id, len(neighbors.get(i, ()))))
    return result


def edited(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words[: len(words) - rng.choice([0, 0, 5, 12])])


def make_mixed_corpus():
    passage = prose("passage", 60)
    long_text = prose("chain", 400).split()
    texts = [edited(prose("group", 130), seed, seed % 4) for seed in range(90)]
    texts += [edited(prose(i // 3, 40 + i // 3), i, i % 2) for i in range(60)]
    texts += [f"{passage} {prose(seed, seed % 25)}" for seed in range(50)]
    texts += [" ".join(long_text[start : start + 100]) for start in range(0, 300, 9)]
    texts += [prose(f"alone {seed}", 80) for seed in range(30)]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, -20))


@pytest.mark.parametrize("density", [0.002, 0.05, 0.9])
def test_block_product_matches_dense_product(monkeypatch, density):
    monkeypatch.setattr(incidence, "_STEP_VALUES", 500)
    monkeypatch.setattr(incidence, "_STRIP_ROWS", 64)
    left, right = (
        np.random.default_rng(rows).random((rows, 300)) < density for rows in (150, 90)
    )
    blocks = [
        Ragged(np.nonzero(matrix)[1], matrix.sum(axis=1)) for matrix in (left, right)
    ]
    product = np.vstack(
        [counts for _, counts in incidence.compute_overlaps(*blocks, 300)]
    )
    assert (product == left.astype(int) @ right.T).all()


@pytest.mark.parametrize("width, threshold", [(5, 0.8), (2, 0.5)])
def test_join_with_small_blocks_counts_each_edge_exactly_once(spark, width, threshold):
    rows = make_mixed_corpus()
    actual = jaccard_join(
        documents(spark, rows), JaccardMeasure(width, threshold), block_entries=9000
    )
    assert to_multiset(actual) == to_multiset(brute_force_join(rows, width, threshold))


def test_non_broadcast_plan_tolerates_task_retries(spark, monkeypatch):
    rows = make_mixed_corpus()[:120]
    monkeypatch.setattr("refillbook.llm.tables.BROADCAST_ROWS", 0)
    fail_first_task_attempts(monkeypatch)
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert to_multiset(jaccard_join(documents(spark, rows))) == to_multiset(
            brute_force_join(rows)
        )


def test_handles_edge_case_rows_and_similarities_at_threshold(spark):
    words = [f"w{i}" for i in range(14)]
    long_text = prose(1, 40_000)
    texts = [
        None,
        "",
        " \n",
        "One",
        "oNE\t",
        "É",
        "é",
        "a b c d",
        "a b c d e",
        "a\xa0b c d",
    ]
    texts += [" ".join(words[:size]) for size in (14, 12, 11, 9)]
    texts += [long_text, edited(long_text, 1, 300), edited(long_text, 2, 3000)]
    rows = [*enumerate(texts), (3, "One"), (3, "a b c d"), (None, "one"), (None, None)]
    docs = with_conflicting_columns(
        documents(spark, rows), "row", "key", "of", "n_shingles", "component_id"
    )
    assert to_multiset(jaccard_join(docs)) == to_multiset(brute_force_join(rows))


def test_templates_and_boilerplate_add_no_matrix_product_work(spark, monkeypatch):
    template = prose("template", 100)
    passage = prose("passage", 60)
    input_counts = []
    texts = [f"{template} order{i}" for i in range(1500)] + ["same text"] * 1500
    texts += [f"{passage} own{seed} {prose(seed, 40)}" for seed in range(1500)]
    original_products = join_module._products

    def spy_products(df, *args):
        input_counts.append(df.count())
        return original_products(df, *args)

    monkeypatch.setattr(join_module, "_products", spy_products)
    actual = to_multiset(
        jaccard_join(documents(spark, enumerate(texts))).select(
            "component_id", "n_links"
        )
    )
    assert actual == {(0, 1499): 1500, (1500, 1499): 1500} | {
        (n, 0): 1 for n in range(3000, 4500)
    }
    assert input_counts == [1]


def test_rejects_invalid_measure_parameters():
    for options in ({"width": 0}, {"threshold": 0}, {"threshold": 1.1}):
        with pytest.raises(ValueError):
            JaccardMeasure(**options)
