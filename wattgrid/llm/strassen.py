"""Exact integer matrix products by Strassen's recursion."""

from __future__ import annotations

import numpy as np

# Tiles with a side of this length or less are multiplied directly.
SMALLEST = 32
_EXACT_DOUBLE = 2.0 ** 53


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for int64 matrices, exact where the results fit 64 bits.

    Sides are padded with zeros to an even length at each step of the
    recursion, which takes seven products of half-size tiles instead of
    eight. All additions are of integers.
    """
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= SMALLEST:
        return _direct(a, b)
    a, b = _even(a), _even(b)
    i, j, k = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :k], b[:j, k:], b[j:, :k], b[j:, k:]
    m1 = product(a11 + a22, b11 + b22)
    m2 = product(a21 + a22, b11)
    m3 = product(a11, b12 - b22)
    m4 = product(a22, b21 - b11)
    m5 = product(a11 + a12, b22)
    m6 = product(a21 - a11, b11 + b12)
    m7 = product(a12 - a22, b21 + b22)
    out = np.empty((2 * i, 2 * k), np.int64)
    out[:i, :k] = m1 + m4 - m5 + m7
    out[:i, k:] = m3 + m5
    out[i:, :k] = m2 + m4
    out[i:, k:] = m1 - m2 + m3 + m6
    return out[:rows, :columns]


def _even(x: np.ndarray) -> np.ndarray:
    odd = x.shape[0] % 2, x.shape[1] % 2
    return np.pad(x, ((0, odd[0]), (0, odd[1]))) if any(odd) else x


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Multiply by doubles, which are faster, where these hold every sum exactly."""
    if not a.size or not b.size:
        return np.zeros((a.shape[0], b.shape[1]), np.int64)
    most = float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1]
    if most < _EXACT_DOUBLE:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b
