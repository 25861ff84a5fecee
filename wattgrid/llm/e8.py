"""Points of the E8 lattice: the nearest one, and its nearest neighbours."""

from __future__ import annotations

from itertools import combinations, product

import numpy as np


def _shortest() -> np.ndarray:
    """The 240 shortest vectors of the lattice, doubled so that they are whole numbers."""
    out = []
    for i, j in combinations(range(8), 2):
        for a, b in product((2, -2), repeat=2):
            v = [0] * 8
            v[i], v[j] = a, b
            out.append(v)
    out += [v for v in product((1, -1), repeat=8) if v.count(-1) % 2 == 0]
    return np.array(out, np.int16)


SHORTEST = _shortest()


def nearest(x: np.ndarray) -> np.ndarray:
    """The lattice point nearest to each row of ``x`` (n, 8), doubled."""
    whole, half = _even(x), _even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1)
    return np.where(closer[:, None], 2 * whole, 2 * half).astype(np.int16)


def _even(x: np.ndarray) -> np.ndarray:
    """The nearest point with whole coordinates and an even sum."""
    out = np.rint(x)
    odd = np.flatnonzero(out.sum(1) % 2)
    rest = (x - out)[odd]
    worst = np.abs(rest).argmax(1)
    out[odd, worst] += np.where(rest[np.arange(len(odd)), worst] >= 0, 1, -1)
    return out
