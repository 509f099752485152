"""Leading eigenvalues and eigenvectors of a symmetric matrix by spectrum slicing.

A factorisation LDL' of the matrix less a shift has as many positive pivots
as there are eigenvalues above the shift.  Such counts close in on each
leading eigenvalue until it is alone in its interval; Rayleigh quotient
iteration then finds it in a few steps, and counts on both sides of the
result prove its number.
"""

from __future__ import annotations

import numpy as np

EPS = float(np.finfo(float).eps)
# Least ratio of the largest diagonal to the largest other entry for a single pivot (Bunch and Parlett).
SINGLE_PIVOT = (1 + 17 ** 0.5) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues above ``shift``: the positive pivots of an LDL' factorisation."""
    a = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(a):
        own = np.abs(np.diagonal(a))
        other = np.abs(a)
        np.fill_diagonal(other, -1.0)
        i, j = divmod(int(other.argmax()), len(a))
        k = int(own.argmax())
        if own[k] >= SINGLE_PIVOT * other[i, j]:
            if own[k] == 0:
                break
            picked, positive = [k], positive + int(a[k, k] > 0)
        else:
            picked, positive = [i, j], positive + 1
        rest = np.delete(np.arange(len(a)), picked)
        side = a[np.ix_(rest, picked)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(picked, picked)], side.T)
        a = (a + a.T) / 2
    return positive


def _refine(matrix: np.ndarray, shift: float, found: list[np.ndarray], scale: float) -> tuple[float, np.ndarray]:
    """Eigenpair near ``shift``, at right angles to those found: inverse steps first, then Rayleigh quotients."""
    x = np.random.default_rng(len(found)).standard_normal(len(matrix))
    near, best = shift, (np.inf, shift, x)
    for step in range(14):
        try:
            x = np.linalg.solve(matrix - near * np.eye(len(matrix)), x)
        except np.linalg.LinAlgError:
            near += 4 * EPS * scale
            continue
        for _ in range(2):
            for u in found:
                x = x - (u @ x) * u
            x = x / np.linalg.norm(x)
        value = float(x @ matrix @ x)
        off = float(np.linalg.norm(matrix @ x - value * x))
        if off < best[0]:
            best = off, value, x
        elif step > 4:
            break
        if step > 1:
            near = value
    return best[1:]


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``matrix`` has no negative eigenvalue.  Those that rounding cannot tell
    from zero are left out.  Equal eigenvalues get vectors at right angles.
    The largest entry of each vector is positive.
    """
    scale = float(np.trace(matrix))
    slack = 64 * EPS * scale * max(len(matrix), 1)
    if not scale > 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    counts = {slack: count_above(matrix, slack), scale + slack: 0}

    def count(shift: float) -> int:
        if shift not in counts:
            counts[shift] = count_above(matrix, shift)
        return counts[shift]

    values, vectors = [], []
    for number in range(1, min(most, counts[slack]) + 1):
        while True:
            low = max(s for s, n in counts.items() if n >= number)
            high = min(s for s, n in counts.items() if n < number and s > low)
            close = high - low <= 2 * slack
            if close or (count(low) == number and count(high) == number - 1):
                value, vector = _refine(matrix, (low + high) / 2, vectors, scale)
                proven = count(value - slack) >= number > count(value + slack)
                if proven and low - slack <= value <= high + slack:
                    break
                if close:
                    raise ArithmeticError(f"eigenvalue {number} near {value} could not be proven")
            count((low + high) / 2)
        values.append(value)
        vectors.append(vector * np.sign(vector[np.abs(vector).argmax()]))
    return np.array(values), np.array(vectors).reshape(len(values), len(matrix)).T
