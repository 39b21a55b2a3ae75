"""Leading eigenpairs of a symmetric matrix by spectrum slicing."""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
#: Bunch and Parlett's bound for taking a single pivot rather than a pair.
_PIVOT = (1 + 17**0.5) / 8


def negative_pivots(matrix: np.ndarray) -> int:
    """How many eigenvalues of a symmetric matrix are negative, from the signs of D in its LDL^T factors."""
    rest, count = np.array(matrix, dtype=float), 0
    while len(rest):
        diagonal = np.abs(rest.diagonal())
        i = int(diagonal.argmax())
        outside = np.abs(rest)
        np.fill_diagonal(outside, 0)
        r, s = divmod(int(outside.argmax()), len(rest))
        if max(diagonal[i], outside[r, s]) == 0:
            break
        if diagonal[i] >= _PIVOT * outside[r, s]:
            pivot = [i]
            count += rest[i, i] < 0
        else:
            pivot = [r, s]  # such a pair has one positive and one negative eigenvalue
            count += 1
        keep = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(keep, pivot)]
        rest = rest[np.ix_(keep, keep)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
    return int(count)


def _refined(matrix: np.ndarray, low: float, high: float, found: np.ndarray, scale: float) -> tuple[float, np.ndarray]:
    """The eigenpair that Rayleigh quotient iteration reaches from the middle of an interval, apart from those found."""
    size = len(matrix)
    vector = np.random.default_rng(size).normal(size=size)
    shift = value = (low + high) / 2
    for step in range(30):
        vector -= found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        if step > 2:  # the first steps, with a fixed shift, turn the vector towards this interval
            value = float(vector @ matrix @ vector)
            if np.linalg.norm(matrix @ vector - value * vector) <= 4 * _EPS * scale and step > 4:
                break
            shift = value
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(size), vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (shift + 4 * _EPS * scale) * np.eye(size), vector)
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest eigenvalues above rounding error, falling, and their unit eigenvectors as rows.

    Inertia counts at shifts isolate each eigenvalue by bisection, and counts on
    both sides of the refined one certify its number.  Eigenvalues too close to
    separate get orthogonal vectors of their common space.
    """
    size = len(matrix)
    scale = float(np.abs(matrix).sum(axis=1).max()) if size else 0.0
    values, vectors = [], np.zeros((0, size))
    close = 8 * max(size, 8) * _EPS * scale

    def above(shift: float) -> int:
        return size - negative_pivots(matrix - shift * np.eye(size))

    while scale and len(values) < min(most, size):
        number = len(values) + 1
        low, high = close, 1.01 * scale
        n_low, n_high = above(low), 0
        if n_low < number:
            break
        while True:
            apart = n_low == number and n_high == number - 1
            if apart or high - low <= close:
                value, vector = _refined(matrix, low, high, vectors, scale)
                certain = above(value - close) >= number and above(value + close) < number
                if certain or high - low <= close:
                    break
            middle = (low + high) / 2
            count = above(middle)
            low, n_low, high, n_high = (middle, count, high, n_high) if count >= number else (low, n_low, middle, count)
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors
