"""Leading eigenvectors of a symmetric matrix by slicing its spectrum.

An LDLᵀ factorisation of the shifted matrix tells how many eigenvalues lie above
the shift (Sylvester's law of inertia). Halving intervals by such counts
isolates each eigenvalue, Rayleigh quotient iteration then converges to it, and
a last pair of counts certifies which eigenvalue it is.
"""

from __future__ import annotations

import numpy as np

PIVOT = (1 + 17**0.5) / 8  # a diagonal entry of this share of the largest entry makes a stable pivot
CLOSE = 1e-12  # eigenvalues nearer than this share of the largest can't be told apart


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues are at least ``shift``."""
    rest, below = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        i, j = np.unravel_index(size.argmax(), size.shape)
        k = np.diagonal(size).argmax()
        if size[i, j] == 0:
            break
        # A pair of an off-diagonal entry larger than its diagonal ones has one eigenvalue of either sign.
        pivot = [k] if size[k, k] >= PIVOT * size[i, j] else [i, j]
        below += int(rest[k, k] < 0) if len(pivot) == 1 else 1
        others = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
    return len(matrix) - below


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` eigenvalues in falling order and their unit vectors as columns.

    Eigenvalues that rounding can't tell from zero are left out, so a matrix of
    lower rank gives fewer. Of equal eigenvalues, any orthogonal vectors are
    returned.
    """
    top = float(np.abs(matrix).sum(1).max(initial=0))
    values, vectors = [], np.empty((len(matrix), 0))
    while len(values) < min(count, len(matrix)) and top > 0:
        low, high = _isolated(matrix, len(values) + 1, 0.0, values[-1] * (1 + CLOSE) + top * CLOSE if values else top * (1 + CLOSE), top)
        value, vector = _converged(matrix, vectors, len(values) + 1, low, high, top)
        if value <= len(matrix) * CLOSE * top:
            break
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def _isolated(matrix: np.ndarray, number: int, low: float, high: float, top: float) -> tuple[float, float]:
    """An interval that holds the eigenvalue of this number alone, or is too narrow to be cut further."""
    above_low, above_high = len(matrix), number - 1
    while high - low > CLOSE * top and above_low - above_high > 1:
        middle = (low + high) / 2
        above = count_above(matrix, middle)
        if above >= number:
            low, above_low = middle, above
        else:
            high, above_high = middle, above
    return low, high


def _converged(matrix: np.ndarray, found: np.ndarray, number: int, low: float, high: float, top: float) -> tuple[float, np.ndarray]:
    """The eigenvalue within the interval and its vector, at right angles to those found before."""
    slack = 2 * CLOSE * top
    while True:
        shift = (low + high) / 2
        vector = _turned(np.cos(np.arange(len(matrix)) ** 2 + 1.0), found)
        for step in range(12):
            vector = _turned(np.linalg.solve(matrix - (shift + 2.0**-50 * top) * np.eye(len(matrix)), vector), found)
            value = float(vector @ matrix @ vector)
            if np.linalg.norm(matrix @ vector - value * vector) <= 2.0**-46 * top:
                break
            if step:
                shift = value
        if high - low <= slack or (low - slack <= value <= high + slack
                                   and count_above(matrix, value - slack) >= number > count_above(matrix, value + slack)):
            return value, vector
        middle = (low + high) / 2
        low, high = (middle, high) if count_above(matrix, middle) >= number else (low, middle)


def _turned(vector: np.ndarray, found: np.ndarray) -> np.ndarray:
    for _ in range(2):
        vector = vector / np.linalg.norm(vector)
        vector = vector - found @ (found.T @ vector)
    return vector / np.linalg.norm(vector)
