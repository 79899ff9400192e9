"""Symmetric eigendecomposition, solved in single precision and refined to double precision.

Uses the method of Ogita and Aishima (Iterative refinement for symmetric eigenvalue decomposition,
parts I and II). Each iteration consists of matrix products and converges quadratically, but cannot
separate eigenvalues that are closer together than the current error. Each such cluster is solved
as a subproblem, shifted to its centre to increase the relative gaps.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

MAX_STEPS = 20

# Eigenvalues are treated as distinct only if their gap exceeds this multiple of the current error.
_CLUSTER_MARGIN = 16
_EPSILON = float(np.finfo(np.float64).eps)
_SINGLE_EPSILON = float(np.finfo(np.float32).eps)


def compute_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order and the unit eigenvectors as columns.

    Signs are chosen so that each eigenvector's largest-magnitude entry is positive.
    """
    if not matrix.size:
        return np.zeros(0), np.zeros((0, 0))
    vectors = _approximate_eigenvectors(matrix)
    values = np.sum(vectors * (matrix @ vectors), axis=0)
    dominant_entries = vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))]
    descending = np.argsort(-values, kind="stable")
    return values[descending], (vectors * np.sign(dominant_entries))[:, descending]


def refine_eigenvectors(matrix: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Refine approximate eigenvectors until only double-precision rounding error remains."""
    vectors = vectors.astype(np.float64)
    identity = np.eye(len(matrix))
    for _ in range(MAX_STEPS):
        ortho_error = identity - vectors.T @ vectors
        projected = _symmetrize(vectors.T @ matrix @ vectors)
        values = np.diag(projected) / (1 - np.diag(ortho_error))
        norm = np.abs(values).max()
        errors = np.abs(projected - np.diag(values)) + norm * np.abs(ortho_error)
        if errors.max() <= 8 * norm * _EPSILON * np.sqrt(len(matrix)):
            return vectors

        min_gap = max(
            _CLUSTER_MARGIN * errors.sum(axis=0).max(), norm * _SINGLE_EPSILON
        )
        gaps = values - values[:, None]
        correction = ortho_error / 2
        np.divide(
            projected + ortho_error * values,
            gaps,
            out=correction,
            where=np.abs(gaps) > min_gap,
        )
        vectors = vectors + vectors @ correction
        for cluster in _clusters(values, min_gap):
            basis = vectors[:, cluster]
            centre = values[cluster].mean()
            shifted = basis.T @ ((matrix - centre * identity) @ basis)
            vectors[:, cluster] = basis @ _approximate_eigenvectors(shifted)
    raise ArithmeticError(f"the eigenvectors have not settled after {MAX_STEPS} steps")


def _approximate_eigenvectors(matrix: np.ndarray) -> np.ndarray:
    """Compute eigenvectors in single precision, then refine them.

    Shifting and scaling bring any matrix into float32 range without changing its eigenvectors.
    """
    diagonal = np.diag(matrix)
    identity = np.eye(len(matrix))
    shifted = _symmetrize(matrix) - (diagonal.min() + diagonal.max()) / 2 * identity
    if not shifted.any():
        return identity
    scaled = shifted / np.abs(shifted).max()
    return refine_eigenvectors(
        scaled, np.linalg.eigh(scaled.astype(np.float32)).eigenvectors
    )


def _clusters(values: np.ndarray, min_gap: float) -> list[np.ndarray]:
    ascending = np.argsort(values)
    split_points = np.flatnonzero(np.diff(values[ascending]) > min_gap) + 1
    bounds = pairwise([0, *split_points, len(values)])
    return [ascending[start:stop] for start, stop in bounds if stop - start > 1]


def _symmetrize(matrix: np.ndarray) -> np.ndarray:
    return (matrix + matrix.T) / 2
