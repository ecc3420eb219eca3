"""Eigenvectors of symmetric matrices by spectral divide and conquer."""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of ``a`` by dynamically weighted Halley steps on QR factors (QDWH)."""
    size = len(a)
    x = a / np.linalg.norm(a)
    # Any bound below the smallest singular value will do; it takes six steps at most.
    low = EPS
    for _ in range(12):
        square = low * low
        root = np.cbrt(4 * (1 - square) / square ** 2)
        first = np.sqrt(1 + root) + np.sqrt(8 - 4 * root + 8 * (2 - square) / (square * np.sqrt(1 + root))) / 2
        second = (first - 1) ** 2 / 4
        third = first + second - 1
        q = np.linalg.qr(np.vstack([np.sqrt(third) * x, np.eye(size)]))[0]
        before, x = x, second / third * x + (first - second / third) / np.sqrt(third) * q[:size] @ q[size:].T
        low = min(low * (first + second * square) / (1 + third * square), 1.0)
        if 1 - low < 10 * EPS and np.linalg.norm(x - before) < 1e-5 * np.sqrt(size):
            break
    return x


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of the symmetric ``a``, falling, and unit eigenvectors in columns.

    The polar factor of ``a`` less a shift has eigenvalues 1 and -1 only, so it projects
    on the eigenvectors above the shift.  That splits the space in two that ``a`` maps to
    themselves, and each is split in the same way.
    """
    basis = _split(a, np.linalg.norm(a) * EPS)
    values = np.einsum("ij,ij->j", basis, a @ basis)
    order = np.argsort(-values, kind="stable")
    return values[order], basis[:, order]


def _split(a: np.ndarray, tiny: float) -> np.ndarray:
    size = len(a)
    a = (a + a.T) / 2
    rest = a - np.diag(np.diag(a))
    if size == 1 or np.linalg.norm(rest) <= tiny:
        return np.eye(size)
    middle, spread = np.trace(a) / size, np.linalg.norm(a - np.eye(size) * np.trace(a) / size) / np.sqrt(size)
    # The mean always has eigenvalues on both sides.  One that lies on a shift belongs to neither; the next shift avoids it.
    for shift in (0, 0.11, -0.13, 0.29, -0.31, 0.05, -0.07, 0.47, -0.53):
        projector = (polar_factor(a - np.eye(size) * (middle + shift * spread)) + np.eye(size)) / 2
        above = round(float(np.trace(projector)))
        if 0 < above < size and np.linalg.norm(projector @ projector - projector) < 1e-10 * size:
            break
    else:
        raise ArithmeticError("no shift separates the eigenvalues")
    start = np.random.default_rng(size).normal(size=(size, above))
    inside = np.linalg.qr(projector @ start)[0]
    whole = np.linalg.qr(projector @ inside, mode="complete")[0]
    upper, lower = whole[:, :above], whole[:, above:]
    return np.hstack([part @ _split(part.T @ a @ part, tiny) for part in (upper, lower)])
