"""Symmetric eigendecomposition by spectral divide and conquer (Nakatsukasa and Higham, 2013).

The orthogonal polar factor of ``A - shift * I`` acts as +1 on eigenvectors with eigenvalues above the shift
and as -1 on those below. Averaging it with the identity therefore gives a projector onto the upper invariant
subspace. Bases of that subspace and its complement split ``A`` into two smaller matrices, which are solved
recursively. The polar factor is computed with the QR-based dynamically weighted Halley iteration (QDWH),
which requires no matrix inversion.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_EPSILON = np.finfo(np.float64).eps
# Tolerance for off-diagonal entries, relative to the norm of the full matrix.
_TOLERANCE = 50 * _EPSILON
_MAX_SHIFT_ATTEMPTS = 64


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` largest eigenvalues in descending order, and their unit eigenvectors as columns.

    Subspaces containing none of them are not split further. Each vector's largest-magnitude entry is positive.
    For repeated eigenvalues, the vectors are an arbitrary but deterministic orthonormal basis of the eigenspace.
    """
    scale = np.abs(matrix).max(initial=0) or 1.0
    block = _symmetrize(matrix / scale)
    values, vectors = _solve_eigenpairs(
        block, count, _TOLERANCE * np.linalg.norm(block), np.random.default_rng(0)
    )
    order = np.argsort(-values, kind="stable")[:count]
    signs = [np.sign(vector[np.abs(vector).argmax()]) for vector in vectors.T[order]]
    return values[order] * scale, vectors[:, order] * signs


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute the orthogonal factor ``U`` of ``matrix = U H``. The matrix must be nonsingular to working precision.

    Each iteration applies to the singular values the rational function of its degree that maps
    ``[lower_bound, 1]`` closest to 1. Six iterations suffice even for the smallest ``lower_bound`` that
    double precision can resolve.
    """
    size, lower_bound = len(matrix), _EPSILON
    factor = matrix / np.linalg.norm(matrix)
    while 1 - lower_bound > 5 * _EPSILON:
        a, b, c = _halley_weights(lower_bound)
        basis, _ = np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(size)]))
        factor = (
            b / c * factor + (a - b / c) / np.sqrt(c) * basis[:size] @ basis[size:].T
        )
        lower_bound *= (a + b * lower_bound**2) / (1 + c * lower_bound**2)
    return factor


def _halley_weights(lower_bound: float) -> tuple[float, float, float]:
    d = np.cbrt(4 * (1 - lower_bound**2) / lower_bound**4)
    a = (
        np.sqrt(1 + d)
        + np.sqrt(
            8 - 4 * d + 8 * (2 - lower_bound**2) / (lower_bound**2 * np.sqrt(1 + d))
        )
        / 2
    )
    b = (a - 1) ** 2 / 4
    return a, b, a + b - 1


def _solve_eigenpairs(
    block: np.ndarray, count: int, tolerance: float, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Recursively compute eigenpairs of ``block``, including at least the ``count`` leading ones."""
    if np.linalg.norm(block - np.diag(np.diag(block))) <= tolerance:
        return np.diag(block), np.eye(len(block))
    values, vectors = [], []
    for basis in _split_spectrum(block, tolerance, rng):
        subspace_values, subspace_vectors = _solve_eigenpairs(
            _symmetrize(basis.T @ block @ basis), count, tolerance, rng
        )
        values.append(subspace_values)
        vectors.append(basis @ subspace_vectors)
        if (count := count - basis.shape[1]) <= 0:
            break
    return np.concatenate(values), np.hstack(vectors)


def _split_spectrum(
    block: np.ndarray, tolerance: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal bases of an upper and a lower invariant subspace.

    A shift equal to an eigenvalue gives an invalid projector. The result then fails validation and the next
    shift is tried.
    """
    size = len(block)
    # The QR steps do not pivot, so rotate to a random basis to keep them numerically stable.
    rotation, _ = np.linalg.qr(rng.standard_normal((size, size)))
    for shift in _iter_shifts(block, rng):
        sign = polar_factor(rotation.T @ (block - shift * np.eye(size)) @ rotation)
        projector = (_symmetrize(sign) + np.eye(size)) / 2
        rank = round(np.trace(projector))
        if 0 < rank < size:
            initial_basis, _ = np.linalg.qr(
                projector @ rng.standard_normal((size, rank))
            )
            upper, lower = np.hsplit(
                rotation @ np.linalg.qr(projector @ initial_basis, mode="complete")[0],
                [rank],
            )
            if np.linalg.norm(lower.T @ block @ upper) <= tolerance:
                return upper, lower
    raise np.linalg.LinAlgError("No shift divides the spectrum.")


def _iter_shifts(block: np.ndarray, rng: np.random.Generator) -> Iterator[float]:
    """Yield the median of the diagonal, which tends to bisect the spectrum, then random shifts near the mean eigenvalue."""
    yield np.median(np.diag(block))
    mean = np.trace(block) / len(block)
    spread = np.linalg.norm(block - mean * np.eye(len(block))) / len(block)
    yield from mean + spread * rng.uniform(-1, 1, _MAX_SHIFT_ATTEMPTS)


def _symmetrize(matrix: np.ndarray) -> np.ndarray:
    return (matrix + matrix.T) / 2
