"""Symmetric eigendecomposition by spectral divide and conquer (Nakatsukasa and Higham, 2013).

The polar factor of A - sI has the same eigenvectors as A, with eigenvalue 1 above the shift s and
-1 below it. This yields a projector onto the upper part of the spectrum, which splits A into two
smaller matrices. The factor is computed by QR-based dynamically weighted Halley (QDWH) iteration.
"""

from collections.abc import Iterator

import numpy as np

_EPSILON = np.finfo(float).eps
_MAX_ITERATIONS = 30
_MAX_SHIFT_ATTEMPTS = 20


def eigen_decomposition(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order, and unit eigenvectors as columns."""
    scale = np.abs(matrix).max(initial=0) or 1.0
    matrix = (matrix / scale + matrix.T / scale) / 2
    tolerance = 10 * _EPSILON * np.linalg.norm(matrix)
    values, vectors = _divide_and_conquer(matrix, tolerance, np.random.default_rng(0))
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, vectors[:, order]


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Return the orthogonal polar factor of a nonsingular symmetric matrix.

    ``bound`` is a lower bound on the singular values. Each iteration's weights maximise this
    bound, which takes it from machine epsilon to 1 in six iterations.
    """
    size, bound = len(matrix), _EPSILON
    factor = matrix / np.linalg.norm(matrix)
    for _ in range(_MAX_ITERATIONS):
        a, b, c = _compute_halley_weights(bound)
        q = np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(size)])).Q
        next_factor = b / c * factor + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        delta = np.linalg.norm(next_factor - factor)
        factor = (next_factor + next_factor.T) / 2
        bound = min(1.0, bound * (a + b * bound**2) / (1 + c * bound**2))
        # Convergence is cubic, so the next update would be below machine precision.
        if delta**3 < _EPSILON and 1 - bound < 10 * _EPSILON:
            break
    return factor


def _compute_halley_weights(bound: float) -> tuple[float, float, float]:
    bound_sq = bound**2
    gamma = np.cbrt(4 * (1 - bound_sq) / bound_sq**2)
    sqrt_term = np.sqrt(1 + gamma)
    a = sqrt_term + np.sqrt(2 - gamma + 2 * (2 - bound_sq) / (bound_sq * sqrt_term))
    b = (a - 1) ** 2 / 4
    return a, b, a + b - 1


def _divide_and_conquer(
    matrix: np.ndarray, tolerance: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    diagonal = np.diag(matrix)
    if np.linalg.norm(matrix - np.diag(diagonal)) <= tolerance:
        return diagonal, np.eye(len(matrix))
    values, vectors = [], []
    for basis in _find_invariant_subspaces(matrix, tolerance, rng):
        block = basis.T @ matrix @ basis
        block_values, block_vectors = _divide_and_conquer(
            (block + block.T) / 2, tolerance, rng
        )
        values.append(block_values)
        vectors.append(basis @ block_vectors)
    return np.concatenate(values), np.hstack(vectors)


def _find_invariant_subspaces(
    matrix: np.ndarray, tolerance: float, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return bases of two invariant subspaces, retrying if a shift is too near an eigenvalue."""
    identity, splits = np.eye(len(matrix)), []
    centred = matrix - np.diag(matrix).mean() * identity
    for shift in _iter_shifts(centred, rng):
        projector = (polar_factor(centred - shift * identity) + identity) / 2
        rank = round(np.trace(projector))
        if 0 < rank < len(matrix):
            upper = np.linalg.qr(projector @ rng.normal(size=(len(matrix), rank))).Q
            upper, lower = np.hsplit(
                np.linalg.qr(projector @ upper, "complete").Q, [rank]
            )
            splits.append((np.linalg.norm(lower.T @ centred @ upper), [upper, lower]))
            if splits[-1][0] <= tolerance:
                break
    return min(splits, key=lambda split: split[0])[1]


def _iter_shifts(centred: np.ndarray, rng: np.random.Generator) -> Iterator[float]:
    """Yield the diagonal's median as a mid-spectrum estimate, then random Rayleigh quotients."""
    yield np.median(np.diag(centred))
    for direction in rng.normal(size=(_MAX_SHIFT_ATTEMPTS, len(centred))):
        yield direction @ centred @ direction / (direction @ direction)
