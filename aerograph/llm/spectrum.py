"""Leading eigenvalues of a covariance matrix by spectrum slicing.

The pivots of a shifted matrix's LDL' factorisation tell how many eigenvalues
lie above the shift.  Halving intervals by these counts isolates each leading
eigenvalue; Rayleigh quotient iteration then finds it and its vector, and the
counts around the result certify its number.
"""

from __future__ import annotations

import numpy as np

_EXACT = np.finfo(float).eps


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are greater than ``shift``."""
    rest = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(rest):
        diagonal = np.diag(rest)
        aside = np.abs(rest)
        np.fill_diagonal(aside, 0)
        single, pair = int(np.abs(diagonal).argmax()), np.unravel_index(aside.argmax(), aside.shape)
        if abs(diagonal[single]) >= 0.64 * aside[pair]:
            if diagonal[single] == 0:
                break
            pivot = [single]
            positive += int(diagonal[single] > 0)
        else:
            # A pivot of two rows has one eigenvalue of either sign.
            pivot = list(pair)
            positive += 1
        beside = np.delete(rest[:, pivot], pivot, 0)
        rest = np.delete(np.delete(rest, pivot, 0), pivot, 1) - beside @ np.linalg.solve(rest[np.ix_(pivot, pivot)], beside.T)
    return positive


def _solve(matrix: np.ndarray, shift: float, vector: np.ndarray, size: float) -> np.ndarray:
    try:
        return np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
    except np.linalg.LinAlgError:
        return np.linalg.solve(matrix - (shift + 4 * _EXACT * size) * np.eye(len(matrix)), vector)


def _iterate(matrix: np.ndarray, shift: float, found: np.ndarray, size: float) -> tuple[float, np.ndarray, float]:
    """Inverse iteration at ``shift``, then at the Rayleigh quotient: value, unit vector and residual."""
    vector = np.random.default_rng(len(found)).normal(size=len(matrix))
    value = shift
    for step in range(20):
        vector = vector - found.T @ (found @ vector)
        vector = _solve(matrix, shift if step < 3 else value, vector / np.linalg.norm(vector), size)
        vector = vector - found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        residual = float(np.linalg.norm(matrix @ vector - value * vector))
        if residual <= 4 * _EXACT * size:
            break
    return value, vector, residual


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues, falling, and their unit vectors as rows.

    ``matrix`` is symmetric without negative eigenvalues.  Equal eigenvalues
    get orthogonal vectors.
    """
    width = len(matrix)
    size = float(np.trace(matrix))
    if size <= 0:
        return np.zeros(min(count, width)), np.eye(width)[:count]
    values, vectors = np.zeros(min(count, width)), np.empty((0, width))
    for k in range(len(values)):
        low, high = -size * 1e-3, size * 1.001
        below, above = width, 0
        while True:
            narrow = high - low <= 16 * _EXACT * size
            if narrow or (below, above) == (k + 1, k):
                value, vector, residual = _iterate(matrix, (low + high) / 2, vectors, size)
                margin = 8 * width * _EXACT * size
                certain = residual <= margin and count_above(matrix, value + margin) <= k < count_above(matrix, value - margin)
                if certain or narrow:
                    break
            middle = (low + high) / 2
            there = count_above(matrix, middle)
            if there > k:
                low, below = middle, there
            else:
                high, above = middle, there
        values[k], vectors = max(value, 0.0), np.vstack([vectors, vector])
    return values, vectors
