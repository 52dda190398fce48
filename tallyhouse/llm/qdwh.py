"""Symmetric eigendecomposition by spectral divide and conquer (Nakatsukasa and Higham, 2013).

The polar factor of ``A - shift * I`` has the eigenvectors of ``A``, with eigenvalue 1 above the shift and -1 below.
It therefore gives a projector that splits the space into two invariant subspaces, which are split recursively.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np

_EPSILON = np.finfo(float).eps
# Up to this weight the normal equations are as accurate as a QR factorisation, and cheaper.
_CONDITIONING_THRESHOLD = 100
_MAX_SHIFT_ATTEMPTS = 40


def _halley_weights(floor: float) -> tuple[float, float, float]:
    """Return the weights ``a, b, c`` for which ``x (a + b x^2) / (1 + c x^2)`` maps ``[floor, 1]`` closest to 1."""
    gamma = np.cbrt(4 * (1 - floor**2) / floor**4)
    root = np.sqrt(1 + gamma)
    a = root + np.sqrt(2 - gamma + 2 * (2 - floor**2) / (floor**2 * root))
    b = (a - 1) ** 2 / 4
    return a, b, a + b - 1


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute a square, non-singular matrix's orthogonal factor by QR-based dynamically weighted Halley iteration."""
    size = len(matrix)
    factor = matrix / np.linalg.norm(matrix)
    floor = _EPSILON
    while 1 - floor > 4 * _EPSILON:
        a, b, c = _halley_weights(floor)
        if c > _CONDITIONING_THRESHOLD:
            q, _ = np.linalg.qr(np.vstack((np.sqrt(c) * factor, np.eye(size))))
            damped = q[:size] @ q[size:].T / np.sqrt(c)
        else:
            damped = np.linalg.solve(np.eye(size) + c * factor.T @ factor, factor.T).T
        factor = b / c * factor + (a - b / c) * damped
        floor = floor * (a + b * floor**2) / (1 + c * floor**2)
    return factor


def _candidate_shifts(block: np.ndarray, rng: np.random.Generator) -> Iterator[float]:
    """Yield a median eigenvalue estimate, then random shifts near the mean, guaranteed to lie inside the spectral range."""
    size, mean = len(block), np.diag(block).mean()
    yield np.median(np.diag(block))
    spread = np.linalg.norm(block - mean * np.eye(size)) / size
    yield from mean + spread * rng.uniform(-0.5, 0.5, _MAX_SHIFT_ATTEMPTS)


def _split_spectrum(
    block: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal bases of the invariant subspaces above and below a shift, retrying if it hits an eigenvalue."""
    size, rng = len(block), np.random.default_rng(0)
    for shift in _candidate_shifts(block, rng):
        projector = (polar_factor(block - shift * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(projector))
        if not 0 < rank < size or abs(np.sum(projector**2) - rank) > 0.01:
            continue
        basis = rng.standard_normal((size, size))
        for _ in range(2):
            basis, _ = np.linalg.qr(projector @ basis[:, :rank], mode="complete")
        upper, lower = basis[:, :rank], basis[:, rank:]
        if (
            np.linalg.norm(lower.T @ block @ upper) <= tolerance
            and np.linalg.norm(projector @ lower) < 0.01
        ):
            return upper, lower
    raise np.linalg.LinAlgError("no shift separates the eigenvalues")


def _iter_eigenpairs_descending(
    matrix: np.ndarray,
) -> Iterator[tuple[float, np.ndarray]]:
    """Lazily yield eigenpairs in descending order. Lower subspaces are only split if the caller reaches them."""
    tolerance = eigenvalue_tolerance(matrix)
    stack = [(matrix, np.eye(len(matrix)))]
    while stack:
        block, basis = stack.pop()
        diagonal = np.diag(block)
        if np.linalg.norm(block - np.diag(diagonal)) <= tolerance:
            yield from (
                (diagonal[i], basis[:, i]) for i in np.argsort(-diagonal, kind="stable")
            )
        else:
            for subspace in reversed(_split_spectrum(block, tolerance)):
                projected = subspace.T @ block @ subspace
                stack.append(((projected + projected.T) / 2, basis @ subspace))


def eigenvalue_tolerance(matrix: np.ndarray) -> float:
    """Return the tolerance within which eigenvalues are numerically indistinguishable from each other or from zero."""
    return 8 * _EPSILON * np.sqrt(len(matrix)) * np.linalg.norm(matrix)


def leading_eigenpairs(
    matrix: np.ndarray, count: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``count`` eigenvalues (descending) and unit eigenvector columns (largest-magnitude entry positive)."""
    pairs = list(islice(_iter_eigenpairs_descending(matrix), count))
    vectors = [vector * np.sign(vector[np.abs(vector).argmax()]) for _, vector in pairs]
    return (
        np.array([value for value, _ in pairs]),
        np.array(vectors).reshape(len(pairs), len(matrix)).T,
    )
