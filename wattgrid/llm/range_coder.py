"""Adaptive range coding of token ids.

At every id the model offers the id that followed the last two ids before
(order 2) and the one that followed the last id (order 1). Otherwise the id is
coded by how often it was so far among the ids that neither offer gave
(order 0), and a new one as equally likely as any. The chances of these four
choices depend on how often in a row the offers were right.

Ids are cut into blocks, which are coded side by side, one id of each at a
time, so that numpy works on whole columns. All blocks share one model. It
learns from the ids coded so far in rounds: at first after every step, later
after up to ``_ROUND`` steps. Within a round nothing changes, so the encoder
looks up all its ids at once.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np

BLOCK = 1024        # ids of a block
MOST_ID = (1 << 20) - 1
_TWO, _ONE, _KNOWN, _NEW = range(4)     # choices: order 2, order 1, order 0, an id not met by order 0
_BITS = 31          # the shares of all ids in an interval add up to 2 ** _BITS
_ID_BITS = 18       # of these, bits for the shares of ids in order 0 (more if ids are greater)
_PAIRS = 1 << 18    # remembered successors of two ids, by hash
_SURE = 3           # an offer's times right in a row are counted up to this
_ROUND = 32
_VERSION = 4
_HEAD = "<4sIIII"       # mark, version, ids, blocks, greatest id; then size and checksum of each block
_HEAD_BYTES = struct.calcsize(_HEAD)
_LOW = np.uint64((1 << 31) - 1)
_31, _32 = np.uint64(31), np.uint64(32)


def _shares(counts: np.ndarray, whole: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut ``whole`` in proportion to ``counts``, at least 1 for each: begins and sizes, by the last axis."""
    n = counts.shape[-1]
    ends = np.cumsum(counts, -1)
    ends = np.arange(1, n + 1) + ends * (whole - n) // ends[..., -1:]
    sizes = np.diff(ends, prepend=0)
    return ends - sizes, sizes


class _Model:
    """What the coded ids tell about the next ones."""

    def __init__(self, most: int):
        self.n = most + 1
        self.bits = max(_ID_BITS, most.bit_length())
        self.after_one = np.zeros(self.n, np.int32)     # an id, and in the last two bits how sure it is
        self.after_two = np.zeros(_PAIRS, np.int32)
        self.counts = np.zeros(self.n, np.int64)
        self.choices = np.ones((16, 4), np.int64)       # by how sure both offers are
        # Shares of ids, first as known, then as new ones, and whose share a place is in.
        spare = self.bits - most.bit_length()
        self.begin, self.size = np.zeros(2 * self.n, np.int64), np.full(2 * self.n, 1 << spare)
        self.begin[self.n:] = np.arange(self.n) << spare
        self.at = np.zeros(2 << self.bits, np.int32)
        self.at[1 << self.bits:] = self.n + np.minimum(np.arange(1 << self.bits) >> spare, most)
        self._share()

    def _share(self) -> None:
        begin, size = _shares(self.choices, 1 << (_BITS - self.bits))
        self.choice_at = np.repeat(np.tile(np.arange(4), 16), size.ravel())
        self.choice_begin, self.choice_size = begin.ravel() << self.bits, size.ravel()
        known = np.flatnonzero(self.counts)
        if len(known):
            self.begin[known], size = _shares(self.counts[known], 1 << self.bits)
            self.size[known] = size
            self.at[:1 << self.bits] = np.repeat(known.astype(np.int32), size)

    def offers(self, before: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Offers of order 2 and 1, how sure both are, and where the first is remembered."""
        pair = (before * 40503 + last * 31337) >> 3 & (_PAIRS - 1)
        two, one = self.after_two.take(pair), self.after_one.take(last)
        return two >> 2, one >> 2, (two & 3) << 2 | one & 3, pair

    def interval(self, pick: np.ndarray, choice: np.ndarray, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and size of an id's share; ``entry`` is its place among the shares of order 0."""
        size, offered = self.choice_size.take(pick), choice < _KNOWN
        return (self.choice_begin.take(pick) + np.where(offered, 0, size * self.begin.take(entry)),
                size * np.where(offered, 1 << self.bits, self.size.take(entry)))

    def look(self, rows: np.ndarray) -> tuple[np.ndarray, ...]:
        """A round's ids with their contexts and choices; ``rows`` has the two steps before it, too."""
        last, ids = rows[1:-1], rows[2:]
        two, one, sure, pair = self.offers(rows[:-2], last)
        order_0 = np.where(self.counts.take(ids) > 0, _KNOWN, _NEW)
        choice = np.where(two == ids, _TWO, np.where(one == ids, _ONE, order_0))
        return last, pair, ids, two, one, sure, choice

    def learn(self, last: np.ndarray, pair: np.ndarray, ids: np.ndarray, two: np.ndarray, one: np.ndarray,
              sure: np.ndarray, choice: np.ndarray) -> None:
        self.after_two[pair] = ids << 2 | np.where(two == ids, np.minimum((sure >> 2) + 1, _SURE), 0)
        self.after_one[last] = ids << 2 | np.where(one == ids, np.minimum((sure & 3) + 1, _SURE), 0)
        self.choices += np.bincount((sure << 2 | choice).ravel(), minlength=64).reshape(16, 4)
        self.counts += np.bincount(ids[choice >= _KNOWN], minlength=self.n)
        self._share()


def _rounds(steps: int) -> Iterator[tuple[int, int]]:
    a = 0
    while a < steps:
        b = min(steps, a + min(_ROUND, a // 4 + 1))
        yield a, b
        a = b


def encode(ids: np.ndarray) -> bytes:
    """Code ``ids`` (0 to ``MOST_ID``) as blocks, each with its length and checksum."""
    most = int(ids.max(initial=0))
    if len(ids) and (ids.min() < 0 or most > MOST_ID):
        raise ValueError(f"token ids must be from 0 to {MOST_ID}")
    lanes = -(-len(ids) // BLOCK)
    steps = min(BLOCK, len(ids))
    whole = np.zeros(lanes * BLOCK, np.int64)
    whole[:len(ids)] = ids
    rows = np.zeros((steps + 2, lanes), np.int64)
    rows[2:] = whole.reshape(lanes, BLOCK).T[:steps]
    model = _Model(most)
    digits = np.zeros((steps + 1) * lanes, np.uint64)       # 32 bits each, and a carry
    at = np.arange(lanes)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 1 << 63, np.uint64)
    for a, b in _rounds(steps):
        seen = model.look(rows[a:b + 2])
        now, sure, choice = seen[2], seen[5], seen[6]
        begins, sizes = model.interval(sure << 2 | choice, choice, now + model.n * (choice == _NEW))
        for begin, size in zip(begins.view(np.uint64), sizes.view(np.uint64)):
            width >>= _31
            low += width * begin
            width *= size
            full = np.flatnonzero(width <= _LOW)
            done, place = low[full], at[full]
            digits[place] = done >> _31
            at[full] = place + lanes
            low[full] = (done & _LOW) << _32
            width[full] <<= _32
        model.learn(*seen)
    digits[at] = (low + _LOW) >> _31
    used = at // lanes + 1
    digits = digits.reshape(steps + 1, lanes)[:used.max(initial=1)]
    for k in range(len(digits) - 1, 0, -1):
        digits[k - 1] += digits[k] >> _32
    blocks = [block[:n].tobytes() for n, block in zip(used, np.ascontiguousarray(digits.astype("<u4").T))]
    table = np.array([(len(b), zlib.crc32(b)) for b in blocks], "<u4").tobytes()
    return struct.pack(_HEAD, b"WTOK", _VERSION, len(ids), lanes, most) + table + b"".join(blocks)


def decode(data: bytes) -> np.ndarray:
    """The ids that :func:`encode` was given; raises ValueError on damaged data."""
    if len(data) < _HEAD_BYTES:
        raise ValueError("token data is cut short")
    mark, version, n, lanes, most = struct.unpack_from(_HEAD, data)
    if (mark, version) != (b"WTOK", _VERSION) or len(data) < _HEAD_BYTES + 8 * lanes:
        raise ValueError("not token data of a known version")
    table = np.frombuffer(data, "<u4", 2 * lanes, _HEAD_BYTES).reshape(-1, 2).astype(np.int64)
    ends = _HEAD_BYTES + 8 * lanes + np.cumsum(table[:, 0])
    digits = np.zeros((lanes, int(table[:, 0].max(initial=0)) // 4 + 3), np.uint32)
    for i, (end, (size, check)) in enumerate(zip(ends.tolist(), table.tolist())):
        block = data[end - size:end]
        if len(block) != size or zlib.crc32(block) != check:
            raise ValueError(f"block {i} of token data is damaged")
        digits[i, :size // 4] = np.frombuffer(block, "<u4")
    # The first 63 bits of each block, and after them 32 at a time.
    code = digits[:, 0].astype(np.uint64) << _31 | digits[:, 1] >> np.uint32(1)
    digits = (digits[:, 1:-1] << np.uint32(31) | digits[:, 2:] >> np.uint32(1))
    at, digits = np.arange(lanes) * digits.shape[1], digits.ravel()
    steps = min(BLOCK, n)
    model = _Model(most)
    rows = np.zeros((steps + 2, lanes), np.int64)
    width = np.full(lanes, 1 << 63, np.uint64)
    for a, b in _rounds(steps):
        for k in range(a, b):
            two, one, sure, _ = model.offers(rows[k], rows[k + 1])
            width >>= _31
            place = (code // width).view(np.int64)
            choice = model.choice_at.take((sure.astype(np.int64) << (_BITS - model.bits)) + (place >> model.bits))
            pick = sure << 2 | choice
            new = choice == _NEW
            # Numbers below 2 ** 31 are divided exactly by floating point, which is faster.
            inside = ((place - model.choice_begin.take(pick)) / model.choice_size.take(pick)).astype(np.int64)
            entry = model.at.take(inside + (new << model.bits))
            begin, size = model.interval(pick, choice, entry)
            code -= width * begin.view(np.uint64)
            width *= size.view(np.uint64)
            full = np.flatnonzero(width <= _LOW)
            place = at[full]
            code[full] = code[full] << _32 | digits[place]
            at[full] = place + 1
            width[full] <<= _32
            rows[k + 2] = np.where(choice == _TWO, two, np.where(choice == _ONE, one, entry - model.n * new))
        model.learn(*model.look(rows[a:b + 2]))
    out = np.zeros((lanes, BLOCK), np.int32)
    out[:, :steps] = rows[2:].T
    return out.ravel()[:n]
