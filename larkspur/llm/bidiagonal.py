"""Singular values and right singular vectors of a small matrix, to full precision.

Householder reflections bring the matrix to bidiagonal form.  The differential
quotient-difference algorithm with shifts (dqds) then finds the singular values, small
ones as accurately as large ones, and a twisted factorisation at each of them gives its
vector.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps

#: Singular values closer than this, relative to themselves, get their vectors together.
_CLOSE = 1e-3


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right factor V of ``matrix`` = U B V' (square, B upper bidiagonal)."""
    a, n = matrix.astype(float).copy(), len(matrix)
    right = np.eye(n)
    for i in range(n):
        v = _reflector(a[i:, i])
        a[i:, i:] -= np.outer(v, v @ a[i:, i:])
        if i + 2 < n:
            v = _reflector(a[i, i + 1:])
            a[i:, i + 1:] -= np.outer(a[i:, i + 1:] @ v, v)
            right[:, i + 1:] -= np.outer(right[:, i + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _reflector(x: np.ndarray) -> np.ndarray:
    """v with (I - v v') x on the first axis."""
    size = np.linalg.norm(x)
    v = x.copy()
    if size == 0:
        return v
    v[0] += size if v[0] >= 0 else -size
    return v * (np.sqrt(2) / np.linalg.norm(v))


def _qd_step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, float]:
    """One dqds transform; the least of its pivots is negative if the shift was too large."""
    new_q, new_e = np.empty_like(q), np.empty_like(e)
    d = least = q[0] - shift
    for i in range(len(e)):
        new_q[i] = d + e[i]
        ratio = q[i + 1] / new_q[i] if new_q[i] else 0.0
        new_e[i] = e[i] * ratio
        d = d * ratio - shift
        least = min(least, d)
        if least < 0:
            break
    new_q[-1] = d
    return new_q, new_e, least


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, largest first."""
    found: list[float] = []
    parts = [(diagonal ** 2, above ** 2, 0.0)]
    while parts:
        q, e, total = parts.pop()
        while len(q):
            if len(q) == 1:
                found.append(total + q[0])
                break
            tiny = np.flatnonzero(e <= _EPS ** 2 * (total + np.minimum(q[1:], q[:-1])))
            if not len(tiny) and e[-1] <= _EPS * _EPS * total:
                tiny = np.array([len(e) - 1])
            if len(tiny):
                at = tiny[-1]
                parts.append((q[:at + 1], e[:at], total))
                q, e = q[at + 1:], e[at + 1:]
                continue
            if q[0] < q[-1] / 2:  # small values converge at the end
                q, e = q[::-1].copy(), e[::-1].copy()
            # The smaller value of the last two rows is at least the least of all.
            half = (q[-2] + e[-1] + q[-1]) / 2
            shift = q[-2] * q[-1] / (half + np.sqrt(max(half * half - q[-2] * q[-1], 0.0))) if half else 0.0
            for guess in (shift * (1 - 1e-9), shift / 2, shift / 16, 0.0):
                new_q, new_e, least = _qd_step(q, e, guess)
                if least >= 0 or guess == 0.0:
                    break
            q, e, total = np.maximum(new_q, 0.0), new_e, total + guess
    return np.sort(found)[::-1]


class _Twisted:
    """Twisted factorisation of B'B - value I: from both ends to the row where least is left."""

    def __init__(self, diagonal: np.ndarray, above: np.ndarray, value: float) -> None:
        n, self.value = len(diagonal), max(value, np.finfo(float).tiny / _EPS)

        def pivot(x: float) -> float:  # a zero pivot counts as one far below rounding
            return x if abs(x) > _EPS * self.value else _EPS * self.value

        d, ratio = diagonal ** 2, above / diagonal[:-1]
        down, self.lower = np.empty(n), np.empty(n - 1)
        up, self.upper = np.empty(n), np.empty(n - 1)
        top, bottom = np.empty(n), np.empty(n)
        top[0], bottom[-1] = -value, pivot(d[-1] - value)
        for i in range(n - 1):
            down[i] = pivot(top[i] + d[i])
            self.lower[i] = d[i] * ratio[i] / down[i]
            top[i + 1] = self.lower[i] * ratio[i] * top[i] - value
        for i in range(n - 2, -1, -1):
            up[i + 1] = pivot(d[i] * ratio[i] ** 2 + bottom[i + 1])
            self.upper[i] = d[i] * ratio[i] / up[i + 1]
            bottom[i] = pivot(bottom[i + 1] * d[i] / up[i + 1] - value)
        left = top + bottom + value
        self.at = int(np.argmin(np.abs(left)))
        self.pivots = np.concatenate((down[:self.at], [left[self.at]], up[self.at + 1:]))

    def vector(self) -> np.ndarray:
        """The unit vector that the factorised matrix shrinks most."""
        start = np.zeros(len(self.pivots))
        start[self.at] = 1.0
        return self._outwards(start)

    def solve(self, right: np.ndarray) -> np.ndarray:
        """Direction of the solution for ``right``: one step of inverse iteration."""
        y, at = right.copy(), self.at
        for i in range(at):
            y[i + 1] -= self.lower[i] * y[i]
        for i in range(len(y) - 2, at - 1, -1):
            y[i] -= self.upper[i] * y[i + 1]
        floor = _EPS * self.value  # equal values: no direction of their space outweighs the others
        pivots = np.where(np.abs(self.pivots) < floor, floor, self.pivots)
        return self._outwards(y * (np.abs(pivots).min() / pivots))

    def _outwards(self, x: np.ndarray) -> np.ndarray:
        for i in range(self.at - 1, -1, -1):
            x[i] -= self.lower[i] * x[i + 1]
        for i in range(self.at, len(x) - 1):
            x[i + 1] -= self.upper[i] * x[i]
        return x / np.linalg.norm(x)


def right_singular_vectors(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values (largest first) of a square matrix and its first ``most`` right vectors.

    The vectors are the columns of the second result.  Values that are equal share a
    space; any orthogonal vectors of it are returned.
    """
    size = np.abs(matrix).max(initial=0.0)
    if not size:
        return np.zeros(len(matrix)), np.eye(len(matrix))[:, :most]
    diagonal, above, right = bidiagonalise(matrix / size)
    least = _EPS * np.hypot(diagonal, np.append(above, 0.0)).max()
    # Changes within rounding of the matrix: no zero on the diagonal, no weak link beside it.
    diagonal = np.where(np.abs(diagonal) < least, least, diagonal)
    above = np.where(np.abs(above) < least, 0.0, above)
    values = squared_singular_values(diagonal, above)
    vectors = np.empty((len(matrix), min(most, len(matrix))))
    random, first = np.random.default_rng(0), 0
    for k in range(vectors.shape[1]):
        factors = _Twisted(diagonal, above, values[k])
        x = factors.vector()
        if k and values[k - 1] - values[k] > _CLOSE * values[k - 1]:
            first = k
        if first < k:
            # Close values have nearly the same vector: step away from the earlier ones and iterate.
            x += random.standard_normal(len(x)) / np.sqrt(len(x))
            for _ in range(4):
                for _ in range(2):
                    x -= vectors[:, first:k] @ (vectors[:, first:k].T @ x)
                x = factors.solve(x / np.linalg.norm(x))
            for _ in range(2):
                x -= vectors[:, first:k] @ (vectors[:, first:k].T @ x)
            x /= np.linalg.norm(x)
        vectors[:, k] = x
    return values * size ** 2, right @ vectors
