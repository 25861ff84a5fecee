"""Removal of passages that occur more than once in a corpus.

A window is a fixed number of consecutive words of one document. The first
pass merges count-min sketches of all windows; they can overestimate a count
and never underestimate it. The second pass groups exactly, by a second and
wider hash, only the windows estimated to repeat, so none is lost. The third
drops every word that lies in a repeated window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.llm.batches import one_row_per_id, packed, rows_of, stored
from wattgrid.llm.sketch import in_blocks, levels_of, part_of, window_levels
from wattgrid.llm.words import Words, split_words, window_hashes


def without_repeats(docs: DataFrame, size: int = 50, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Texts of ``docs`` without the passages that occur elsewhere too.

    Words are runs of anything but ASCII white space, compared unchanged. A
    word goes when a window of ``size`` words around it also starts at any
    other place, in the same document or in another; all copies go, and
    windows are judged on the input.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed`` and
    ``text``, the kept words joined by single spaces. Null texts have no
    words; texts shorter than a window lose none. Ids must be integers; of
    rows that repeat one, only that with the greatest text counts. Other
    columns are ignored.
    """
    docs = rows_of(docs, doc_id=doc_id, text=text).withColumn("doc_id", F.col("doc_id").cast("long"))
    docs = one_row_per_id(docs, "doc_id")
    blocks, parts = in_blocks(docs)
    by_block = blocks.groupBy("block")
    levels = stored(window_levels(blocks, parts, lambda block: _windows(block, size)[1]), "levels")
    likely = by_block.cogroup(levels.groupBy("block")).applyInArrow(
        lambda block, levels: _send(block, levels, parts, size), "part long, block long, keys binary, many binary")
    exact = likely.groupBy("part").applyInArrow(_count, "block long, part long, repeated binary")
    answers = levels.withColumn("repeated", F.lit(None).cast("binary")).unionByName(exact, allowMissingColumns=True)
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(
        lambda block, answers: _keep(block, answers, parts, size),
        "doc_id long, n_words long, n_removed long, text string")


def _windows(block: pa.Table, size: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a block, and the hash, a second hash and the first word of each window."""
    words = split_words(block.column("text"))
    hashes = words.hashes()
    last = np.repeat(words.first[1:], np.diff(words.first)) - size
    at = np.flatnonzero(np.arange(len(hashes)) <= last)
    return words, window_hashes(hashes, size, 1)[at], window_hashes(hashes, size, 2)[at], at


def _likely(block: pa.Table, levels: pa.Table, parts: int, size: int) -> tuple:
    """Words, and part, key and first word of the windows estimated to repeat, in the order they are sent."""
    words, hashes, keys, at = _windows(block, size)
    chosen = levels_of(hashes, parts, levels) > 0
    part, keys, at = part_of(hashes[chosen], parts), keys[chosen], at[chosen]
    order = np.lexsort((keys, part))
    part, keys, at = part[order], keys[order], at[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (part[1:] != part[:-1])
    return words, part, keys, at, new


def _send(block: pa.Table, levels: pa.Table, parts: int, size: int) -> pa.Table:
    _, part, keys, _, new = _likely(block, levels, parts, size)
    count = np.diff(np.append(np.flatnonzero(new), len(keys)))
    part, keys = part[new], keys[new]
    found, at = np.unique(part, return_index=True)
    to = [*at[1:], len(keys)]
    return pa.table({
        "part": pa.array(found, pa.int64()),
        "block": pa.array([block.column("block")[0].as_py()] * len(found), pa.int64()),
        "keys": pa.array([keys[a:b].tobytes() for a, b in zip(at, to)], pa.binary()),
        "many": pa.array([np.packbits(count[a:b] > 1).tobytes() for a, b in zip(at, to)], pa.binary())})


def _count(rows: pa.Table) -> pa.Table:
    keys = packed(rows.column("keys").combine_chunks(), "<u8")
    sizes = [len(x) for x in keys]
    many = np.concatenate([np.unpackbits(x, count=n) for x, n in
                           zip(packed(rows.column("many").combine_chunks(), np.uint8), sizes)])
    _, key = np.unique(np.concatenate(keys), return_inverse=True)
    repeated = (np.bincount(key, weights=many + 1.0) > 1)[key]
    return pa.table({"block": rows.column("block"), "part": rows.column("part"), "repeated": pa.array(
        [np.packbits(x).tobytes() for x in np.split(repeated, np.cumsum(sizes)[:-1])], pa.binary())})


def _keep(block: pa.Table, answers: pa.Table, parts: int, size: int) -> pa.Table:
    exact = answers.filter(answers.column("repeated").is_valid()).sort_by("part")
    levels = answers.filter(answers.column("levels").is_valid())
    words, part, _, at, new = _likely(block, levels, parts, size)
    n = len(words.starts)
    removed = np.zeros(n + 1, np.int64)
    if len(at):
        sizes = np.unique(part[new], return_counts=True)[1]
        bits = [np.unpackbits(x, count=m) for x, m in
                zip(packed(exact.column("repeated").combine_chunks(), np.uint8), sizes, strict=True)]
        begin = at[np.concatenate(bits).astype(bool)[np.cumsum(new) - 1]]
        np.add.at(removed, begin, 1)
        np.subtract.at(removed, begin + size, 1)
    keep = np.cumsum(removed)[:n] == 0
    starts, sizes = words.starts[keep], (words.ends - words.starts)[keep] + 1
    ends = np.cumsum(sizes)
    out = np.append(words.data, np.uint8(32))[
        np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]
    out[ends - 1] = 32
    kept = np.concatenate([[0], np.cumsum(keep)])[words.first]
    edge = np.concatenate([[0], ends])[kept]
    whole = out.tobytes()
    texts = [whole[a:max(a, b - 1)] for a, b in zip(edge, edge[1:])]
    count = np.diff(words.first)
    return pa.table({"doc_id": block.column("doc_id"), "n_words": count, "n_removed": count - np.diff(kept),
                     "text": pa.array(texts, pa.binary()).cast(pa.string())})
