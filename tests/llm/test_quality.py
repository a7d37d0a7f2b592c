"""Tests for the factorisation machine: scoring, gradients, training and held-out accuracy."""

import zlib
from itertools import combinations

import numpy as np
import pytest

from refillbook.llm import quality
from refillbook.llm.factorization import (
    SparseRows,
    compute_loss_gradient,
    compute_margins,
)
from refillbook.llm.quality import fit_quality_model, filter_by_quality, score_quality
from refillbook.llm.queries import quality_scores, fit_text_quality_model
from refillbook.llm.ragged import Ragged
from refillbook.llm.tables import read_corpus_table
from tests.helpers import to_multiset, make_df, fetch_sql_rows
from tests.llm.corpus import documents, junk, prose, with_conflicting_columns

LABELS_SCHEMA = "doc_id long, quality int"
SIZES = np.array([3, 0, 4])
ROWS = SparseRows(
    Ragged(np.array([0, 2, 5, 0, 1, 2, 3]), SIZES),
    Ragged(np.array([1, 0.5, -2, 1, 0.3, 0.7, 1.5]), SIZES),
)
PARAMETERS = np.random.default_rng(1).normal(0, 0.5, (4, 6))


def test_linear_time_margins_match_pairwise_sum():
    weights = PARAMETERS[0]
    factors = PARAMETERS[1:].T
    expected = []
    for row in range(len(SIZES)):
        entries = list(zip(ROWS.features[row], ROWS.values[row]))
        pairwise_sum = sum(
            factors[i] @ factors[j] * x * y
            for (i, x), (j, y) in combinations(entries, 2)
        )
        expected.append(sum(weights[i] * x for i, x in entries) + pairwise_sum)
    assert compute_margins(PARAMETERS, ROWS)[0] == pytest.approx(expected)


def test_gradient_matches_finite_differences():
    labels = np.array([1.0, 0.0, 0.0])

    def log_loss(parameters):
        log_odds = compute_margins(parameters, ROWS)[0]
        return np.mean(np.logaddexp(0, log_odds) - labels * log_odds)

    active_features, gradient = compute_loss_gradient(PARAMETERS, ROWS, labels)
    deltas = 1e-7 * np.eye(PARAMETERS.size).reshape(-1, *PARAMETERS.shape)
    finite_diffs = [
        (log_loss(PARAMETERS + delta) - log_loss(PARAMETERS)) / 1e-7 for delta in deltas
    ]
    assert gradient == pytest.approx(
        np.reshape(finite_diffs, PARAMETERS.shape)[:, active_features], abs=1e-5
    )


def test_learns_non_additive_word_metadata_interaction(spark):
    languages = ["north", "south"]
    rows = [
        (n, prose(n, 30, languages[n % 2]), languages[n // 2 % 2]) for n in range(400)
    ]
    labels = [(n, int(n % 2 == n // 2 % 2)) for n in range(400)]
    docs = documents(spark, rows)
    model = fit_quality_model(
        docs, make_df(spark, labels[:300], LABELS_SCHEMA), metadata=["lang"]
    )
    scored_df = score_quality(docs.filter("doc_id >= 300"), model)
    assert to_multiset(
        scored_df.selectExpr("doc_id", "int(score > 0.5)")
    ) == to_multiset(labels[300:])


def test_scores_edge_case_rows_and_keeps_clean_documents(spark):
    rows = [(n, (junk if n % 4 == 0 else prose)(n, 20 + 7 * n)) for n in range(120)]
    labels = [(n, int(n % 4 > 0)) for n in range(120)] + [
        (1, 1),
        (200, None),
        (None, 0),
        (999, 0),
    ]
    text_with_junk_suffix = prose(1, 500) + " " + junk(1, 300_000)
    edge_cases = [
        (200, None),
        (201, ""),
        (202, text_with_junk_suffix),
        *[(None, prose(300, 50))] * 2,
        rows[1],
    ]
    docs = with_conflicting_columns(
        documents(spark, rows + edge_cases), "score", "label", "draw", "quality"
    )

    model = fit_quality_model(
        docs, with_conflicting_columns(make_df(spark, labels, LABELS_SCHEMA), "text")
    )

    scores = dict(score_quality(docs, model).select("doc_id", "score").collect())
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[200] == scores[201]
    )
    filtered_df = filter_by_quality(docs.filter("text <> ''"), model, 0.3)
    assert filtered_df.schema == docs.schema
    clean_ids = [None, None, 1, *[n for n in range(120) if n % 4]]
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(zip(clean_ids))
    refitted_model = fit_quality_model(
        docs.coalesce(1), make_df(spark, labels[::-1], LABELS_SCHEMA)
    )
    assert np.array_equal(refitted_model.parameters, model.parameters)


def test_scores_default_to_half_without_labels(spark):
    docs = documents(spark, [(1, prose(1, 9)), (2, None)])
    model = fit_quality_model(docs, make_df(spark, [], LABELS_SCHEMA))
    assert to_multiset(score_quality(docs, model).select("score")) == {(0.5,): 2}


def test_training_set_is_capped_at_max_examples(spark, monkeypatch):
    monkeypatch.setattr(quality, "fit_machine", lambda examples, *_: examples.count())
    docs = documents(spark, [(n, prose(n, 5)) for n in range(500)])
    labels = make_df(spark, [(n, n % 2) for n in range(400)], LABELS_SCHEMA)
    assert [fit_quality_model(docs, labels, max_examples=n)[0] for n in (50, 450)] == [
        50,
        400,
    ]


def test_scores_match_pairwise_sum_and_ignore_held_out_labels(
    spark, small_dir, tmp_path
):
    docs, labels = (
        read_corpus_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    is_held_out = "crc32(string(doc_id)) % 5 = 0"
    model = fit_text_quality_model(docs, labels.filter(f"NOT {is_held_out}"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    flipped_labels = labels.selectExpr(
        "doc_id", f"if({is_held_out}, 1 - quality, quality) AS quality"
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")

    rows_by_id = {
        row.doc_id: row for row in quality_scores(spark, str(tmp_path)).collect()
    }

    schema = "features array<int>, values array<float>"
    features_col = quality._apply_feature_udf(
        spark, model.metadata, quality._to_struct_array, schema
    )
    for doc_id, (features, values) in docs.select("doc_id", features_col).collect():
        weights, *factors = model.parameters[:, features] * values
        log_odds = weights.sum() + np.triu(np.transpose(factors) @ factors, 1).sum()
        assert rows_by_id[doc_id].score == pytest.approx(
            1 / (1 + np.exp(-log_odds)), abs=1e-4
        )
        assert rows_by_id[doc_id].predicted == (rows_by_id[doc_id].score >= 0.3)
        assert rows_by_id[doc_id].held_out == (
            zlib.crc32(str(doc_id).encode()) % 5 == 0
        )


def test_held_out_sample_meets_per_class_recall_thresholds(spark, medium_dir):
    true_labels = dict(fetch_sql_rows(medium_dir, "SELECT doc_id, quality FROM labels"))
    rows = quality_scores(spark, medium_dir).filter("held_out").collect()
    confusion = to_multiset(
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.doc_id in true_labels
    )
    assert confusion[1, 1] >= 0.98 * (confusion[1, 1] + confusion[1, 0]) > 0
    assert confusion[0, 0] >= 0.85 * (confusion[0, 0] + confusion[0, 1]) > 0
