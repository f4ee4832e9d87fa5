"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of a shifted matrix has the eigenvalue 1 for every eigenvalue above the shift and -1 for
every one below. So it gives the projector on the space of the greater ones, and the matrix falls into two
smaller ones, which are split in turn. The polar factor comes from the dynamically weighted Halley iteration
of Nakatsukasa, Bai and Gygi (2010), which needs products, QR and linear systems only.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(np.float64).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix; itself symmetric."""
    size = len(matrix)
    one, x = np.eye(size), matrix / np.linalg.norm(matrix)
    least = _EPS  # no singular value that counts is smaller
    for _ in range(30):
        d = np.cbrt(4 * (1 - least**2) / least**4)
        root = np.sqrt(1 + d)
        a = root + np.sqrt(max(8 - 4 * d + 8 * (2 - least**2) / (least**2 * root), 0)) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        if c > 100:
            q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, one]))
            new = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        else:
            new = b / c * x + (a - b / c) * np.linalg.solve(one + c * x.T @ x, x.T).T
        new = (new + new.T) / 2
        least = min(least * (a + b * least**2) / (1 + c * least**2), 1.0)
        moved, x = np.linalg.norm(new - x), new
        if moved < 1e-14 * size:
            break
    return x


def _split(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the spaces of greater and of lesser eigenvalues; None if all are equal to rounding."""
    size, mean = len(matrix), np.trace(matrix) / len(matrix)
    spread = np.linalg.norm(matrix - mean * np.eye(size)) / np.sqrt(size)
    if spread <= 4 * _EPS * size * max(abs(mean), spread):
        return None
    # The mean has eigenvalues on both sides. Another shift is needed only if one of them is the mean itself.
    for step in (0, 0.05, -0.05, 0.1, -0.1, 0.02, -0.02, 0.2, -0.2):
        projector = (polar_factor(matrix - (mean + step * spread) * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(projector))
        if 0 < rank < size and np.linalg.norm(projector @ projector - projector) < 1e-10 * size:
            start = np.random.default_rng(size).standard_normal((size, rank))
            basis, _ = np.linalg.qr(projector @ start)
            basis, _ = np.linalg.qr(projector @ basis, mode="complete")
            return basis[:, :rank], basis[:, rank:]
    return None


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` greatest eigenvalues, falling, and their unit eigenvectors as columns.

    Of a space with equal eigenvalues, any basis is as good as another. The greatest entry of each vector is positive.
    """
    found, open_ = [], [(matrix, np.eye(len(matrix)))]
    while open_ and len(found) < count:
        part, basis = open_.pop()
        bases = _split(part) if len(part) > 1 else None
        if bases is None:
            found += list(basis.T)
        else:
            upper, lower = bases
            open_ += [(b.T @ part @ b, basis @ b) for b in (lower, upper)]  # the greater ones come next
    vectors = np.array(found).reshape(-1, len(matrix)).T
    values = np.einsum("ij,ik,kj->j", vectors, matrix, vectors)
    order = np.argsort(-values, kind="stable")[:count]
    vectors = vectors[:, order]
    return values[order], vectors * np.sign(vectors[np.abs(vectors).argmax(0), np.arange(vectors.shape[1])])
