"""Tests for eigenvector refinement and whitening against exact arithmetic and a direct solver."""

from fractions import Fraction
from math import floor, inf, nan

import numpy as np
import pyarrow.parquet as pq
import pytest

from refillbook.llm import eigen
from refillbook.llm.queries import whitened_embeddings
from refillbook.llm.whitening import (
    fit_whitening,
    identity_error,
    prepare_valid_vectors,
    whiten,
)
from tests.helpers import make_df
from tests.llm.corpus import with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"
SPECTRA = {
    "spread": np.linspace(1, 2, 40),
    "clustered": np.r_[1 + 1e-9 * np.arange(10), 2 + 1e-7 * np.arange(10), 3, 4],
    "repeated": np.repeat([5.0, 1.0, 0.0], 12),
    "graded": 10.0 ** -np.arange(14),
    "beyond single precision": 1e60 * np.arange(1, 9),
    "wide": 1 / np.arange(1, 400),
    "single": np.array([3.0]),
}


def make_matrix_with_spectrum(eigenvalues, seed=0):
    basis = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues),) * 2)
    ).Q
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2, basis


def run_whitening_query(spark, data_dir, rows):
    vectors_df = with_conflicting_columns(
        make_df(spark, rows, EMBEDDINGS_SCHEMA), "point", "whitened", "n", "at"
    )
    vectors_df.repartition(3).write.parquet(str(data_dir / "embeddings.parquet"))
    return whitened_embeddings(spark, str(data_dir)).collect()


def assert_equals_direct_solution(actual, valid_rows):
    points = {
        vec_id: tuple(floor(64 * c) + 1_000_000 for c in vector)
        for vec_id, vector in valid_rows
    }
    unique_points = np.array(sorted(set(points.values())), object)
    n = len(unique_points)
    sums = unique_points.sum(axis=0)
    covariance = (
        (n * unique_points - sums).T @ (n * unique_points - sums) * Fraction(1, n**3)
    ).astype(float)
    eigenvalues, eigenvectors = (
        part[..., ::-1][..., :16] for part in np.linalg.eigh(covariance)
    )
    signs = {}
    assert len(actual) == len(valid_rows) * len(eigenvalues)
    for row in actual:
        scaled = n * np.array(points[row.vec_id], object) - sums
        index = row.component - 1
        expected = (
            scaled.astype(float)
            / n
            @ eigenvectors[:, index]
            / np.sqrt(eigenvalues[index])
        )
        sign = signs.setdefault(index, np.sign(expected * row.whitened))
        assert (row.n, row.deviation) == (n, scaled @ scaled)
        assert abs(row.whitened - sign * expected) < 1e-10
        assert abs(row.explained - eigenvalues[index] / covariance.trace()) < 1e-13
        assert row.identity_error < 1e-12


@pytest.mark.parametrize("name", SPECTRA)
def test_single_precision_eigenvectors_are_refined_to_double_precision(name):
    for seed in range(5):
        matrix, _ = make_matrix_with_spectrum(SPECTRA[name], seed)
        eigenvalues, eigenvectors, errors = eigen.compute_eigensystem(matrix)
        tolerance = 1e-13 * SPECTRA[name].max()
        assert np.abs(eigenvalues - np.sort(SPECTRA[name])[::-1]).max() < tolerance
        assert (
            np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() < tolerance
        )
        assert (
            np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max()
            < 1e-12
        )
        assert name == "single" or (errors[0] > 1e-9 and len(errors) <= 5)


def test_well_separated_eigenvalues_converge_without_cluster_solver(monkeypatch):
    monkeypatch.delattr(eigen, "_solve_cluster")
    errors = eigen.compute_eigensystem(
        make_matrix_with_spectrum(SPECTRA["spread"])[0]
    ).errors
    assert errors[1] < 1e-4 * errors[0]


def test_refinement_separates_cluster_unresolved_in_single_precision():
    matrix, basis = make_matrix_with_spectrum(SPECTRA["clustered"])
    float32_vectors = np.linalg.eigh(matrix.astype(np.float32)).eigenvectors
    assert np.abs((float32_vectors * basis).sum(axis=0)).min() < 0.9
    refined_vectors = eigen.compute_eigensystem(matrix).vectors[:, ::-1]
    assert np.abs((refined_vectors * basis).sum(axis=0)).min() > 1 - 1e-9


def test_sample_embeddings_match_direct_solution(spark, small_dir):
    table = pq.read_table(f"{small_dir}/embeddings.parquet").to_pydict()
    actual = whitened_embeddings(spark, small_dir).collect()
    assert_equals_direct_solution(
        actual, list(zip(table["vec_id"], table["embedding"]))
    )


def test_drops_invalid_vectors_and_fits_on_deduplicated_vectors(spark, tmp_path):
    vectors = np.random.default_rng(1).normal(size=(30, 5)).astype(np.float32).tolist()
    valid_rows = [
        *enumerate(vectors + vectors[:1] * 40),
        (3, vectors[3]),
        (None, vectors[4]),
    ]
    invalid_rows = [
        (100, None),
        *[(101, [0.0, 1.0, 2.0, 3.0, value]) for value in (None, nan, inf, -inf)],
    ]
    assert_equals_direct_solution(
        run_whitening_query(spark, tmp_path, valid_rows + invalid_rows), valid_rows
    )


@pytest.mark.parametrize(
    "vectors, expected",
    [
        ([[1.0, 2.0]] * 3, []),
        ([[], []], []),
        ([[1.0, 1.0, 0.0], []], [(0, 8192, 1.0), (1, 8192, -1.0)]),
        ([[3e38], [-3e38]], [(0, None, 1.0), (1, None, -1.0)]),
    ],
)
def test_handles_zero_variance_short_and_extreme_vectors(
    spark, tmp_path, vectors, expected
):
    actual = run_whitening_query(spark, tmp_path, list(enumerate(vectors)))
    assert (
        sorted((row.vec_id, row.deviation, round(row.whitened, 12)) for row in actual)
        == expected
    )


def test_whitens_equal_variance_real_vectors_and_preserves_columns(spark):
    corners = [
        (index, [1e9 + (index >> bit & 1) for bit in range(4)]) for index in range(16)
    ]
    df = with_conflicting_columns(
        make_df(spark, corners, "id long, v array<double>"), "entry", "whitened"
    )
    df = prepare_valid_vectors(df, "v")
    model = fit_whitening(df, "v")
    whitened_df = whiten(df, "v", model)
    assert model.explained == pytest.approx([0.25] * 4)
    assert whitened_df.columns == df.columns
    assert identity_error(whitened_df) < 1e-14
    assert identity_error(df.selectExpr("v AS whitened")) == 0.75
