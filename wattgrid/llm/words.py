"""Words and word hashes of Arrow text columns, computed a batch at a time with numpy."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\x0b\x0c\r"

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(WHITESPACE)] = True
_IS_MARK = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)
# Keeps the first n bytes of a little-endian 8-byte load.
KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * _M1
    h = (h ^ (h >> np.uint64(27))) * _M2
    return h ^ (h >> np.uint64(31))


def multipliers(n: int, seed: int) -> np.ndarray:
    """``n`` odd 64-bit constants derived from ``seed``."""
    with np.errstate(over="ignore"):
        return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                   + np.uint64(seed)) | np.uint64(1)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its values; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data else np.zeros(0, np.uint8)
    return raw, at - at[0]


@dataclass
class Words:
    """Words of a batch of texts: byte spans, and the first word of each text."""

    data: np.ndarray    # the bytes the spans refer to
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray   # words of text i are first[i] to first[i + 1]

    def loads(self) -> np.ndarray:
        """The 8 bytes from each byte on as a number, whatever word they belong to."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))

    def heads(self) -> np.ndarray:
        """The first 8 bytes of each word as a number, zeros after a shorter word."""
        return self.loads()[self.starts] & KEEP[np.minimum(self.ends - self.starts, 8)]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        loads = self.loads()
        size = self.ends - self.starts
        out = mix(loads[self.starts] & KEEP[np.minimum(size, 8)]) if len(size) else np.zeros(0, np.uint64)
        out ^= size.astype(np.uint64)
        rest, at = np.flatnonzero(size > 8), 8
        while len(rest):
            left = size[rest] - at
            out[rest] = mix(out[rest] * _M2 + (loads[self.starts[rest] + at] & KEEP[np.minimum(left, 8)]))
            at += 8
            rest = rest[left > 8]
        return mix(out)


# Which code points below 0x20000 are neither letters, digits nor marks on letters, eight to a byte.
_SIGNS = np.packbits([unicodedata.category(chr(i))[0] not in "LMN" for i in range(0x20000)])


def _sign_bytes(data: np.ndarray) -> np.ndarray:
    """Places of the bytes of non-ASCII signs in UTF-8 ``data``."""
    at = np.flatnonzero(data >= 0xC2)
    lead = data[at]
    size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    code = lead & (0x7F >> size)
    code = code.astype(np.int32)
    for k in range(1, 4):
        more = size > k
        code[more] = code[more] << 6 | data[at[more] + k] & 0x3F
    sign = (code < 0x20000) & (_SIGNS[np.minimum(code, 0x1FFFF) >> 3] >> (~code & 7) & 1).astype(bool)
    at, size = at[sign], size[sign]
    return np.concatenate([at[size > k] + k for k in range(4)])


def split_words(column: pa.Array, lower: bool = False, letters: bool = False, signs: bool = False) -> Words:
    """Maximal runs of bytes other than ASCII white space; ``lower`` folds A-Z first.

    With ``letters``, other ASCII characters than letters and digits part words too;
    with ``signs``, so do punctuation, spaces and symbols beyond ASCII.
    """
    data, at = text_bytes(column)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not((_IS_MARK if letters else _IS_SPACE)[data], out=inside[1:-1])
    if signs:
        inside[_sign_bytes(data) + 1] = False
    begins = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    cut = at[1:-1]                       # a text's end parts words that touch it
    cut = cut[inside[cut] & inside[cut + 1]]
    begins[cut] = True
    stops[cut] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(data, starts, ends, np.searchsorted(starts, at))


def window_hashes(words: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Hash of the ``size`` words from each position (none for the last ``size - 1``)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k, c in enumerate(multipliers(size, seed)):
        out += words[k:k + n] * c
    return mix(out)
