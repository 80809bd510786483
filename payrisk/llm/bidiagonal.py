"""Singular values and right singular vectors of a small square matrix, to high accuracy.

The matrix is first made bidiagonal by Householder reflections.  The squared entries of that
form are the input of the quotient-difference algorithm with shifts (dqds), which finds every
singular value without subtracting close numbers.  A factorisation twisted at the right row
then gives each vector in one pass.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
#: Squared singular values closer than this share count as equal; their vectors are made
#: orthogonal to each other.
CLOSE = 1e-8


def _reflect(x: np.ndarray) -> tuple[np.ndarray, float]:
    """A unit vector u and a number a so that x - 2 u (u.x) = (a, 0, ..., 0)."""
    size = np.linalg.norm(x)
    u = x.copy()
    if size == 0:
        return u, 0.0
    to = -np.copysign(size, x[0])
    u[0] -= to
    return u / np.linalg.norm(u), to


def bidiagonalize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal ``a`` and upper diagonal ``b`` of U' M V for some orthogonal U, and V."""
    m = np.array(matrix, float)
    n = len(m)
    right = np.eye(n)
    a, b = np.zeros(n), np.zeros(max(0, n - 1))
    for k in range(n):
        u, a[k] = _reflect(m[k:, k])
        m[k:, k + 1 :] -= 2 * np.outer(u, u @ m[k:, k + 1 :])
        if k < n - 1:
            v, b[k] = _reflect(m[k, k + 1 :])
            m[k + 1 :, k + 1 :] -= 2 * np.outer(m[k + 1 :, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return a, b, right


def _safe_shift(q: np.ndarray, e: np.ndarray) -> float:
    """A lower bound of the smallest value: one over the trace of the inverse."""
    column = total = 0.0
    for i, diagonal in enumerate(q):
        if diagonal <= 0:
            return 0.0
        column = (1 + (e[i - 1] * column if i else 0.0)) / diagonal
        total += column
    return (1 - 8 * len(q) * EPS) / total if np.isfinite(total) else 0.0


def _sweep(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray]:
    """One dqds step: the qd form of the same values, each less by ``shift``."""
    new_q, new_e = np.zeros_like(q), np.zeros_like(e)
    d = q[0] - shift
    for i in range(len(e)):
        new_q[i] = d + e[i]
        if new_q[i] == 0:
            d = q[i + 1] - shift
        else:
            t = q[i + 1] / new_q[i]
            new_e[i] = e[i] * t
            d = d * t - shift
    new_q[-1] = max(d, 0.0)
    return new_q, new_e


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, largest first, by dqds.

    The shift never passes the smallest value, so all numbers stay positive.  The matrix is cut
    where an entry off the diagonal has become negligible.
    """
    found, parts = [], [(a**2, b**2, 0.0)]
    while parts:
        q, e, shifted = parts.pop()
        small = np.flatnonzero(e <= EPS**2 * (shifted + np.minimum(q[:-1], q[1:])))
        if len(small):
            cut = int(small[-1]) + 1
            parts += [(q[:cut], e[: cut - 1], shifted), (q[cut:], e[cut:], shifted)]
        elif len(q) == 1:
            found.append(shifted + q[0])
        else:
            shift = _safe_shift(q, e)
            parts.append((*_sweep(q, e, shift), shifted + shift))
    return np.sort(found)[::-1]


def _twisted(d: np.ndarray, low: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factorise L D L' - value from the top and from the bottom.

    Returns the multipliers from the top, those from the bottom, and for each row what is left
    there when both meet in it.
    """
    n, tiny = len(d), np.finfo(float).tiny
    top, bottom, s, p = np.zeros(n - 1), np.zeros(n - 1), np.zeros(n), np.zeros(n)
    s[0] = -value
    for i in range(n - 1):
        top[i] = low[i] * d[i] / ((d[i] + s[i]) or tiny)
        s[i + 1] = top[i] * low[i] * s[i] - value
    p[-1] = d[-1] - value
    for i in range(n - 2, -1, -1):
        p[i + 1] = p[i + 1] or tiny
        t = d[i] / ((d[i] * low[i] ** 2 + p[i + 1]) or tiny)
        bottom[i] = low[i] * t
        p[i] = p[i + 1] * t - value
    return top, bottom, s + p + value


def right_vectors(a: np.ndarray, b: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors of a bidiagonal matrix, as columns, for the given squared values.

    Each comes from the factorisation twisted where least is left.  Equal values use the next
    best rows, so that their vectors span the whole space.
    """
    n = len(a)
    scale = max(np.abs(a).max(initial=0), np.abs(b).max(initial=0)) or 1.0
    a, b, values = a / scale, b / scale, values / scale**2
    a = np.where(np.abs(a) < 1e-60, 1e-60, a)
    d, low = a**2, b / a[:-1]
    out = np.zeros((n, len(values)))
    for k, value in enumerate(values):
        with np.errstate(over="ignore", invalid="ignore"):
            top, bottom, left = _twisted(d, low, value)
        close = [j for j in range(k) if abs(values[j] - value) <= CLOSE * value]
        best = 0.0
        for row in np.argsort(np.abs(np.nan_to_num(left, nan=np.inf)))[: len(close) * 4 + 1]:
            z = np.zeros(n)
            z[row] = 1.0
            for i in range(row - 1, -1, -1):
                z[i] = -top[i] * z[i + 1]
            for i in range(row, n - 1):
                z[i + 1] = -bottom[i] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= out[:, close] @ (out[:, close].T @ z)
            size = np.linalg.norm(z)
            if size > best:
                best, out[:, k] = size, z / size
            if best > 0.1:
                break
    return out


def right_singular(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values, largest first, and the right vectors, as columns, of the first
    ``most`` of them that are not zero but for rounding."""
    a, b, right = bidiagonalize(matrix)
    values = squared_singular_values(a, b)
    real = values > (len(values) * EPS) ** 2 * values.max(initial=0)
    return values, right @ right_vectors(a, b, values[real][:most])
