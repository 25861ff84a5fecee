"""How often hashed windows occur in a whole corpus, without shuffling them one by one.

A count-min sketch in one row, as wide as the corpus needs: each part of it
has 2^32 cells, and parts are added as the input grows, so that the share of
colliding windows stays below a thousandth at any size. Documents are dealt
into blocks by their id. A block sends the cells that its windows fall into,
a few bits each; merging the blocks' cells part by part gives each cell's
count, and every block gets back a two-bit level for each of its own cells.
Counts are never too low: a window that repeats always gets a level over 0.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.llm.batches import packed

BLOCK_BYTES = 8 << 20
PART_WINDOWS = 2 << 20
# A cell's level is the number of these counts that it reaches.
LEVEL_COUNTS = (2, 4, 16)


def in_blocks(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> tuple[DataFrame, int]:
    """Add ``block``, a number derived from the id, and estimate the sketch parts needed."""
    spark = docs.sparkSession
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(total // BLOCK_BYTES + 1, least)
    return (docs.withColumn("block", F.pmod(F.xxhash64(doc_id), F.lit(blocks))),
            max(total // 4 // PART_WINDOWS + 1, least))


def window_levels(docs: DataFrame, parts: int, windows: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Merge the sketches of all blocks of ``docs`` (with column ``block``).

    ``windows`` gives the window hashes of a block's documents. Returns
    ``block``, ``part`` and ``levels``, to be read with :func:`levels_of`.
    """
    def send(docs: pa.Table) -> pa.Table:
        key, _, count = np.unique(_keys(windows(docs), parts), return_inverse=True, return_counts=True)
        part = (key >> np.uint64(32)).astype(np.int64)
        found, at = np.unique(part, return_index=True)
        cells, many = [], []
        for a, b in zip(at, [*at[1:], len(key)]):
            gaps = np.diff(key[a:b].astype(np.uint32), prepend=np.uint32(0))
            cells.append(gaps.view("<u2").reshape(-1, 2).T.tobytes())   # mostly zeros in the second half
            many.append(np.packbits(count[a:b] > 1).tobytes())
        return pa.table({"part": pa.array(found, pa.int64()),
                         "block": pa.array(np.full(len(found), docs.column("block")[0].as_py()), pa.int64()),
                         "cells": pa.array(cells, pa.binary()), "many": pa.array(many, pa.binary())})

    def merge(rows: pa.Table) -> pa.Table:
        cells = [np.cumsum(np.ascontiguousarray(x.reshape(2, -1).T).view("<u4").ravel(), dtype=np.uint32)
                 for x in packed(rows.column("cells").combine_chunks(), "<u2")]
        sizes = [len(x) for x in cells]
        many = np.concatenate([np.unpackbits(x, count=n) for x, n in
                               zip(packed(rows.column("many").combine_chunks(), np.uint8), sizes)])
        _, cell = np.unique(np.concatenate(cells), return_inverse=True)
        count = np.bincount(cell, weights=many + 1.0)
        level = np.searchsorted(LEVEL_COUNTS, count, side="right").astype(np.uint8)[cell]
        levels = [np.packbits(np.stack([x >> 1, x & 1], 1).ravel()).tobytes()
                  for x in np.split(level, np.cumsum(sizes)[:-1])]
        return pa.table({"block": rows.column("block"), "part": rows.column("part"),
                         "levels": pa.array(levels, pa.binary())})

    sent = docs.groupBy("block").applyInArrow(send, "part long, block long, cells binary, many binary")
    return sent.groupBy("part").applyInArrow(merge, "block long, part long, levels binary")


def levels_of(hashes: np.ndarray, parts: int, levels: pa.Table) -> np.ndarray:
    """The level of each window hash of a block, from that block's rows of the merged sketch."""
    key, inverse = np.unique(_keys(hashes, parts), return_inverse=True)
    if not len(key):
        return np.zeros(0, np.uint8)
    order = np.argsort(levels.column("part").to_numpy())
    got = packed(levels.column("levels").combine_chunks(), np.uint8)
    sizes = np.unique(key >> np.uint64(32), return_counts=True)[1]
    bits = [np.unpackbits(got[i], count=2 * n).reshape(-1, 2) for i, n in zip(order, sizes, strict=True)]
    level = np.concatenate(bits)
    return (2 * level[:, 0] + level[:, 1])[inverse]


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The sketch part that each hash belongs to."""
    return (((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)


def _keys(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Part and cell of each hash, as one sortable number."""
    high, low = hashes >> np.uint64(32), hashes & np.uint64(0xFFFFFFFF)
    return ((high * np.uint64(parts)) & ~np.uint64(0xFFFFFFFF)) | low
