"""Eigenvectors of small symmetric matrices by spectral divide and conquer.

The polar factor of a shifted matrix has the eigenvalues 1 and -1, so it gives the projector on all
eigenvectors above the shift. Both parts are then smaller matrices that are divided in turn. Polar
factors come from the QR-based dynamically weighted Halley iteration (QDWH).
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric, non-singular matrix, which is symmetric too."""
    n = len(a)
    x = a / np.linalg.norm(a)
    low = max(1 / np.linalg.norm(np.linalg.inv(x)), _EPS / n)  # at most the smallest singular value
    for _ in range(30):
        if abs(1 - low) < 4 * _EPS:
            break
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        weight = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        b = (weight - 1)**2 / 4
        c = weight + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(n)]))
        x = b / c * x + (weight - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        x = (x + x.T) / 2
        low = min(1.0, low * (weight + b * square) / (1 + c * square))
    return x @ (3 * np.eye(n) - x @ x) / 2  # one step of Newton and Schulz takes off the last rounding errors


def _parts(a: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of two invariant subspaces, larger eigenvalues first; None if all eigenvalues are the same."""
    n = len(a)
    mean = np.trace(a) / n
    spread = np.linalg.norm(a - mean * np.eye(n))
    if spread <= 4 * n * _EPS * scale:
        return None
    # The mean always has eigenvalues on both sides; other shifts serve where it meets one.
    for shift in (np.median(np.diag(a)), mean, *(mean + spread / n * np.array([0.1, -0.1, 0.03, -0.03, 0.01, -0.01]))):
        try:
            above = (np.eye(n) + polar_factor(a - shift * np.eye(n))) / 2
        except np.linalg.LinAlgError:
            continue
        size = int(round(np.trace(above)))
        if not 0 < size < n or not np.linalg.norm(above @ above - above) < 1e-10:
            continue
        start = np.random.default_rng(n).standard_normal((n, size))
        for _ in range(2):
            basis, _ = np.linalg.qr(above @ start, mode="complete")
            start = basis[:, :size]
        if np.linalg.norm(basis[:, size:].T @ a @ basis[:, :size]) <= 1e-12 * scale:
            return basis[:, :size], basis[:, size:]
    raise np.linalg.LinAlgError("no shift divides the spectrum")


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in falling order, and unit eigenvectors as columns."""
    scale = np.linalg.norm(a)
    found, open_parts = [], [np.eye(len(a))]
    while open_parts:
        basis = open_parts.pop()
        inner = basis.T @ a @ basis
        parts = _parts((inner + inner.T) / 2, scale) if basis.shape[1] > 1 else None
        if parts is None:
            found.append(basis)
        else:
            open_parts += [basis @ p for p in parts]
    vectors = np.concatenate(found, axis=1)
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order]
    # Either sign would do; the largest entry is positive.
    return values[order], vectors * np.where(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(a))] < 0, -1.0, 1.0)
