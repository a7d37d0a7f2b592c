"""Tests for language mixtures: weight estimation, language selection and held-out accuracy."""

import random
from itertools import product

import numpy as np
import pytest

from refillbook.llm.language import (
    fit_language_model,
    fit_mixture_weights,
    identify_languages,
    select_mixtures,
)
from refillbook.llm.queries import document_languages
from refillbook.llm.ragged import Ragged
from tests.helpers import to_multiset, fetch_sql_rows
from tests.llm.corpus import SYLLABLES, documents, prose, with_conflicting_columns


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, prose(n, 200, language), language)
        for language in SYLLABLES
        for n in range(5)
    ]
    rows += [
        (None, None, "north"),
        (7, prose(7, 50), None),
        (8, "12 34", "digits"),
        rows[0],
    ]
    return fit_language_model(
        with_conflicting_columns(documents(spark, rows), "language", "cell")
    )


def run_language_id(spark, model, texts):
    docs_df = with_conflicting_columns(
        documents(spark, enumerate(texts)), "score", "languages"
    )
    rows = identify_languages(docs_df, model).drop("text").collect()
    return sorted(rows, key=lambda row: row.doc_id)


def test_expectation_maximisation_matches_grid_search():
    likelihoods = np.array([[0.9, 0.02, 0.5, 0.01], [0.02, 0.8, 0.4, 0.7]])
    word_counts = np.array([6.0, 3.0, 1.0, 1.0])
    weights, log_likelihood = fit_mixture_weights(
        likelihoods, Ragged(word_counts, np.array([4])), np.ones((2, 1))
    )
    grid = np.linspace(0, 1, 1001)
    grid_scores = (
        np.log(np.outer(grid, likelihoods[0]) + np.outer(1 - grid, likelihoods[1]))
        @ word_counts
    )
    assert weights[0, 0] == pytest.approx(grid[grid_scores.argmax()], abs=0.001)
    assert log_likelihood[0] == pytest.approx(grid_scores.max(), abs=1e-4)


def test_detects_both_of_two_similar_languages():
    first = np.random.default_rng(1).dirichlet(np.full(200, 5.0))
    second = first * np.random.default_rng(2).lognormal(0, 0.3, 200)
    likelihoods = np.array([first, second / second.sum()])
    word_counts = Ragged(40_000 * (np.array([0.8, 0.2]) @ likelihoods), np.array([200]))
    assert select_mixtures(likelihoods, word_counts, 2.0)[:, 0] == pytest.approx(
        [0.8, 0.2], abs=0.001
    )


def test_selected_languages_match_exhaustive_subset_search():
    rng = np.random.default_rng(3)
    vocab_size = 60
    num_docs = 150
    families = rng.dirichlet(np.full(vocab_size, 0.5), 3).repeat(2, axis=0)[:5]
    word_probs = families * rng.lognormal(0, 0.7, families.shape) + 1e-4
    word_probs /= word_probs.sum(axis=1, keepdims=True)
    mixtures = rng.dirichlet(np.full(5, 0.4), num_docs) @ word_probs
    word_counts = np.array(
        [rng.multinomial(rng.integers(5, 3000), mixture) for mixture in mixtures], float
    )

    def penalised_log_likelihood(subset):
        subset_probs = word_probs[list(subset)]
        weights = np.full((num_docs, len(subset_probs)), 1 / len(subset_probs))
        for _ in range(1500):
            weights *= (
                (word_counts / (weights @ subset_probs))
                @ subset_probs.T
                / word_counts.sum(axis=1, keepdims=True)
            )
        penalty = 2.0 * (len(subset_probs) - 1) * np.log1p(word_counts.sum(axis=1))
        return (word_counts * np.log(weights @ subset_probs)).sum(axis=1) - penalty

    subsets = np.array(list(product([False, True], repeat=5))[1:])
    best_subsets = subsets[
        np.argmax([penalised_log_likelihood(subset) for subset in subsets], axis=0)
    ]
    ragged_counts = Ragged(word_counts.ravel(), np.full(num_docs, vocab_size))
    assert set(best_subsets.sum(axis=1)) >= {1, 2, 3, 4}
    assert (
        select_mixtures(np.tile(word_probs, num_docs), ragged_counts, 2.0).T > 0
    ).tolist() == best_subsets.tolist()


def test_identifies_languages_and_weights_in_multilingual_documents(spark, model):
    mixtures = [
        {"south": 300},
        {"north": 210, "east": 90},
        {"east": 150, "south": 90, "north": 60},
        {"north": 400, "south": 1},
    ]
    texts = [
        " ".join(prose(99, n, language) for language, n in mixture.items())
        for mixture in mixtures
    ]
    predictions = run_language_id(spark, model, texts)
    for mixture, row in zip(mixtures[:3], predictions):
        assert [entry.lang for entry in row.languages] == list(mixture)
        assert dict(row.languages) == pytest.approx(
            {k: n / 300 for k, n in mixture.items()}, abs=0.03
        )
        assert row.lang_pred == row.languages[0].lang
    assert predictions[3].languages == [("north", 1.0)]


def test_text_without_spaces_is_weighted_by_length(spark, model):
    (row,) = run_language_id(
        spark, model, [prose(1, 200, "east").replace(" ", "") + " " + prose(1, 20)]
    )
    assert [entry.lang for entry in row.languages] == ["east", "north"]


def test_handles_edge_case_texts(spark, model):
    mostly_east_text = prose(1, 1000) + " " + (prose(1, 1000, "east") + " ") * 400
    texts = [None, "", " \n", "12 + 3 = 15!", "КАРОНИ", mostly_east_text, "未知"]
    predictions = run_language_id(spark, model, texts)
    assert model.languages == ["east", "north", "south"]
    assert [row.lang_pred for row in predictions[:-1]] == ["und"] * 4 + ["east"] * 2
    assert predictions[-1].lang_pred in model.languages
    assert all((row.score, row.languages) == (0, []) for row in predictions[:4])
    assert 0 < predictions[4].score < predictions[5].score <= 1


def test_model_without_labelled_examples_predicts_undetermined(spark):
    empty_model = fit_language_model(documents(spark, [(1, "skal", None)]))
    assert [row.lang_pred for row in run_language_id(spark, empty_model, ["skal"])] == [
        "und"
    ]


def test_model_distinguishes_300_languages(spark):
    def make_text(label, seed):
        rng = random.Random(seed)
        letters = [chr(0x4E00 + 5 * label + n) for n in range(5)]
        return " ".join("".join(rng.choices(letters, k=3)) for _ in range(40))

    rows = [(label, make_text(label, label), f"l{label}") for label in range(300)]
    large_model = fit_language_model(documents(spark, rows))
    predictions = run_language_id(
        spark,
        large_model,
        [
            make_text(7, 0),
            f"{make_text(299, 1)} {make_text(299, 2)} {make_text(20, 3)}",
        ],
    )
    assert [list(dict(row.languages)) for row in predictions] == [
        ["l7"],
        ["l299", "l20"],
    ]
    assert (
        len(large_model.languages) == 300
        and large_model.log_odds.values.nbytes < 1 << 20
    )


def test_ties_are_broken_by_language_name(spark):
    tied_model = fit_language_model(
        documents(spark, [(1, "ab", "y"), (2, "ab", "x"), (3, "cd", "z")])
    )
    monolingual, bilingual = run_language_id(
        spark, tied_model, ["ab ab", "cd ab " * 20]
    )
    assert monolingual.languages == [("x", 1.0)]
    assert dict(bilingual.languages) == pytest.approx({"x": 0.5, "z": 0.5}, abs=0.01)


def test_identifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    rows = document_languages(spark, medium_dir).drop("languages").collect()
    true_labels = dict(fetch_sql_rows(medium_dir, "SELECT doc_id, lang FROM documents"))
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == len(true_labels) and len(held_out) > len(rows) / 4
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) >= 0.99
    )

    spark.read.parquet(f"{medium_dir}/documents.parquet").selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 3 = 1, 'wrong', lang) AS lang"
    ).write.parquet(str(tmp_path / "documents.parquet"))
    assert to_multiset(
        document_languages(spark, str(tmp_path)).drop("languages")
    ) == to_multiset(rows)
