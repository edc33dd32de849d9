"""Eigendecomposition of a symmetric matrix that grows by one vector's outer product at a time.

For a matrix Q diag(d) Q' plus v v', the new eigenvalues are the roots of a secular
equation, one between each two neighbours of d. Components of Q'v that are zero, or
that share an eigenvalue with another, are deflated first: their eigenvalues stay.
"""

from __future__ import annotations

import numpy as np

EPSILON = np.finfo(np.float64).eps
# Halving an interval this often leaves no doubles between its ends.
HALVINGS = 64


def add_vector(values: np.ndarray, vectors: np.ndarray, added: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues (ascending) and eigenvectors (columns) after adding `added` times itself."""
    z = vectors.T @ added
    scale = max(values[-1], z @ z)
    if scale == 0:
        return values, vectors
    values, vectors, z = values.copy(), vectors.copy(), z.copy()
    _merge_equal(values, vectors, z, 8 * EPSILON * scale)
    live = np.flatnonzero(z * z > (EPSILON * scale / 64) * EPSILON * len(z))
    if len(live):
        roots, rotation = _solve(values[live], z[live])
        values[live], vectors[:, live] = roots, vectors[:, live] @ rotation
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def _merge_equal(values: np.ndarray, vectors: np.ndarray, z: np.ndarray, tolerance: float) -> None:
    """Within each run of equal eigenvalues, turn the vectors so that only the last one meets `z`."""
    ends = np.flatnonzero(np.diff(values) > tolerance) + 1
    for start, end in zip([0, *ends], [*ends, len(values)], strict=True):
        length = np.linalg.norm(z[start:end])
        if end - start < 2 or length == 0:
            continue
        # the reflection that maps this part of z onto the last axis
        mirror = z[start:end] / length
        sign = 1.0 if mirror[-1] >= 0 else -1.0
        mirror[-1] += sign
        block = vectors[:, start:end]
        vectors[:, start:end] = block - np.outer(block @ mirror, mirror) * (2 / (mirror @ mirror))
        z[start:end] = 0
        z[end - 1] = -sign * length


def _solve(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(z_j^2 / (d_j - x)) = 0 and the eigenvectors of diag(d) + z z'."""
    squares = z * z
    gaps = d[None, :] - d[:, None]  # gaps[i, j] = d_j - d_i
    low, high = np.zeros(len(d)), np.append(np.diff(d), squares.sum())
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        with np.errstate(divide="ignore"):
            above = 1 + (squares / (gaps - middle[:, None])).sum(axis=1) > 0
        low, high = np.where(above, low, middle), np.where(above, middle, high)
    step = np.where(low > 0, low, high)  # each root's distance from its d
    apart = gaps - step[:, None]  # d_j - root_i
    # z as these roots have it exactly, which keeps the vectors orthogonal
    ratios = -apart / np.where(np.eye(len(d), dtype=bool), 1, gaps.T)
    exact = np.sqrt(np.abs(np.prod(ratios, axis=0))) * np.where(z < 0, -1, 1)
    columns = (exact / apart).T
    return d + step, columns / np.linalg.norm(columns, axis=0)
