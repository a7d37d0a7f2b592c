"""Eigenvectors of a symmetric matrix, computed in single precision and refined to double precision.

Refinement needs only matrix products and converges quadratically (Ogita and Aishima, "Iterative
refinement for symmetric eigenvalue decomposition", 2018). Each step divides by the gaps between
eigenvalues, so it can't separate eigenvalues that are closer than the current error. Each such
cluster is solved separately in the subspace spanned by its vectors (part II, "Clustered
eigenvalues", 2019).
"""

from typing import NamedTuple

import numpy as np

EPSILON = np.finfo(np.float64).eps

# Only use gaps of at least this multiple of the error, which keeps every correction small.
_GAP_MARGIN = 16
_MAX_REFINEMENT_STEPS = 64


class Eigensystem(NamedTuple):
    """Descending eigenvalues, unit eigenvectors as columns, and the error before each step."""

    values: np.ndarray
    vectors: np.ndarray
    errors: list[float]


def _solve_cluster(matrix: np.ndarray, basis: np.ndarray, shift: float) -> np.ndarray:
    """Rotate a cluster's basis into eigenvectors. Shifting it to zero widens the relative gaps."""
    shifted = basis.T @ (matrix @ basis - shift * basis)
    return basis @ np.linalg.eigh((shifted + shifted.T) / 2).eigenvectors


def refine_eigenvectors(matrix: np.ndarray, rough: np.ndarray) -> Eigensystem:
    """Refine approximate eigenvectors until only double-precision rounding error remains."""
    size = len(matrix)
    vectors = rough.astype(np.float64)
    errors = []
    tolerance = 8 * EPSILON * (size + 4)
    for _ in range(_MAX_REFINEMENT_STEPS):
        ortho_residual = np.eye(size) - vectors.T @ vectors
        projected = vectors.T @ matrix @ vectors
        projected = (projected + projected.T) / 2
        values = projected.diagonal() / (1 - ortho_residual.diagonal())
        order = np.argsort(-values, kind="stable")
        scale = np.abs(values).max(initial=0) or 1.0
        diagonalization_error = np.linalg.norm(projected - np.diag(values)) / scale
        errors.append(float(diagonalization_error + np.linalg.norm(ortho_residual)))
        if errors[-1] <= tolerance:
            return Eigensystem(values[order], vectors[:, order], errors)

        min_gap = scale * max(2 * _GAP_MARGIN * errors[-1], np.sqrt(EPSILON))
        gaps = values - values[:, None]
        correction = np.divide(
            projected + ortho_residual * values,
            gaps,
            out=ortho_residual / 2,
            where=np.abs(gaps) > min_gap,
        )
        vectors += vectors @ correction
        for cluster in np.split(
            order, np.flatnonzero(-np.diff(values[order]) > min_gap) + 1
        ):
            if len(cluster) > 1:
                shift = values[cluster].mean()
                vectors[:, cluster] = _solve_cluster(matrix, vectors[:, cluster], shift)
    raise ArithmeticError(
        f"the eigenvectors don't converge; their error is {errors[-1]:.3g}"
    )


def compute_eigensystem(matrix: np.ndarray) -> Eigensystem:
    """Eigendecompose a symmetric matrix. Each eigenvector's largest-magnitude entry is positive."""
    if not matrix.size:
        return Eigensystem(np.empty(0), matrix, [])
    scale = np.abs(matrix).max() or 1.0
    initial_vectors = np.linalg.eigh((matrix / scale).astype(np.float32)).eigenvectors
    values, vectors, errors = refine_eigenvectors(matrix / scale, initial_vectors)
    dominant_entries = vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))]
    return Eigensystem(values * scale, vectors * np.sign(dominant_entries), errors)
