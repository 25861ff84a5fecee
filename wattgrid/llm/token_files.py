"""Token ids of documents in compressed files.

Documents are dealt by ranges of their ids, tokenized, and coded by
:mod:`range_coder` in segments of whole documents. A file is a Parquet table
of segments, so that it is written and committed like any other table and
survives lost executors; a segment's ``data`` holds the coded blocks.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm.batches import rows_of, slices
from wattgrid.llm.range_coder import decode, encode
from wattgrid.llm.words import WHITESPACE, Words, text_bytes

SEGMENT_IDS = 1 << 21
KNOWN_CHARS = 1 << 24      # a task remembers the ids of that much text
PIECES = 1 << 18           # looked up at a time
SEGMENTS = "part long, first long, doc_id array<long>, n_tokens array<int>, data binary"

_SPACE, _WORD, _SIGN, _QUOTE, _WIDE = range(5)      # kinds of bytes; wide: of characters beyond ASCII
_KINDS = np.array([_WIDE if i > 127 else _WORD if chr(i).isalnum() else _SIGN for i in range(256)], np.uint8)
_KINDS[list(WHITESPACE)] = _SPACE
_KINDS[ord("'")] = _QUOTE
# Neighbours that are never in one token. An apostrophe may belong to the letters after it.
_PARTED = np.zeros(64, bool)
for _left, _right in ((_WORD, _SPACE), (_SIGN, _SPACE), (_QUOTE, _SPACE), (_WIDE, _SPACE),
                      (_WORD, _SIGN), (_WORD, _QUOTE), (_SIGN, _WORD)):
    _PARTED[_left << 3 | _right] = True
_WIDE_SPACES = np.array([int.from_bytes(chr(i).encode(), "big") for i in range(128, 0x3001) if chr(i).isspace()])


def _cuts_by_word(tokenizer: str) -> bool:
    """Whether the ids of a text are those of its words, in a row.

    Byte-level tokenizers never join a word with the white space after it.
    """
    parts = json.loads(tokenizer)
    cut = parts.get("pre_tokenizer") or {}
    return (cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space", True)
            and not any(parts.get(k) for k in ("normalizer", "post_processor", "truncation", "padding"))
            and all(token["special"] for token in parts.get("added_tokens", [])))


def _piece_starts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where pieces of UTF-8 ``data`` begin, in which texts begin at ``at``: words with the space before, and signs."""
    kinds = _KINDS[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = _PARTED[kinds[:-1] << 3 | kinds[1:]]
    after = np.flatnonzero((kinds[:-1] == _WIDE) & (kinds[1:] == _SPACE)) + 1
    two = data[after - 2].astype(np.int64) << 8 | data[after - 1]
    three = data[np.maximum(after - 3, 0)].astype(np.int64) << 16 | two
    begins[after[np.isin(two, _WIDE_SPACES) | np.isin(three, _WIDE_SPACES)]] = False     # a run of white space stays whole
    begins[at] = True
    return np.flatnonzero(begins[:-1])


class _KnownIds:
    """The ids of pieces met before, found by the hash of a piece in a table with open addressing."""

    def __init__(self):
        self.hashes, self.numbers = np.zeros(1 << 16, np.uint64), np.zeros(1 << 16, np.int32)
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)      # piece n has ids ends[n] to ends[n + 1]
        self.chars = 0

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each hash, or the free one where it belongs."""
        last = len(self.hashes) - 1
        slots = (hashes & np.uint64(last)).astype(np.int64)
        there = self.hashes[slots]
        rest = np.flatnonzero((there != hashes) & (there != 0))
        while len(rest):
            slots[rest] = (slots[rest] + 1) & last
            there = self.hashes[slots[rest]]
            rest = rest[(there != hashes[rest]) & (there != 0)]
        return slots

    def _place(self, hashes: np.ndarray, numbers: np.ndarray) -> None:
        while len(hashes):
            slots = self.slots(hashes)
            self.hashes[slots] = hashes
            placed = self.hashes[slots] == hashes       # of several in one free slot, one stays
            self.numbers[slots[placed]] = numbers[placed]
            hashes, numbers = hashes[~placed], numbers[~placed]

    def add(self, hashes: np.ndarray, ids: Iterator[list[int]]) -> None:
        """Remember the ids of new pieces with distinct hashes."""
        n = len(self.ends) - 1
        if 2 * (n + len(hashes)) > len(self.hashes):
            held = np.flatnonzero(self.hashes)
            old, numbers = self.hashes[held], self.numbers[held]
            size = 1 << (4 * (n + len(hashes))).bit_length()
            self.hashes, self.numbers = np.zeros(size, np.uint64), np.zeros(size, np.int32)
            self._place(old, numbers)
        self._place(hashes, np.arange(n, n + len(hashes), dtype=np.int32))
        new, ends = array("i"), []
        for own in ids:
            new.extend(own)
            ends.append(len(new))
        self.ends = np.concatenate([self.ends, np.array(ends) + len(self.ids)])
        self.ids = np.concatenate([self.ids, np.frombuffer(new, np.int32)])


def _encoder(tokenizer: str) -> Callable[[list[str]], Iterator[np.ndarray]]:
    """A function from texts to their ids, which remembers the ids of pieces until they are too many."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"     # Spark runs a task on every core already
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_str(tokenizer)
    encoder.encode_special_tokens = True
    known = _KnownIds()

    def encoded(texts: list[str]) -> Iterator[list[int]]:
        return (x.ids for a in range(0, len(texts), 256)
                for x in encoder.encode_batch_fast(texts[a:a + 256], add_special_tokens=False))

    def ids_of_pieces(pieces: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and how many each has."""
        nonlocal known
        if known.chars > KNOWN_CHARS:
            known = _KnownIds()
        hashes = np.maximum(pieces.hashes(), np.uint64(1))      # 0 marks a free slot
        slots = known.slots(hashes)
        new = np.flatnonzero(known.hashes[slots] == 0)
        if len(new):
            new = new[np.unique(hashes[new], return_index=True)[1]]
            data = pieces.data.tobytes()
            texts = [data[a:b].decode() for a, b in zip(pieces.starts[new].tolist(), pieces.ends[new].tolist())]
            known.add(hashes[new], encoded(texts))
            known.chars += sum(map(len, texts)) + 16 * len(texts)
            slots = known.slots(hashes)
        numbers = known.numbers[slots]
        first = known.ends[numbers]
        sizes = known.ends[numbers + 1] - first
        ends = np.cumsum(sizes)
        return known.ids[np.repeat(first - ends + sizes, sizes) + np.arange(ends[-1])], sizes

    def ids_by_word(texts: list[str]) -> Iterator[np.ndarray]:
        data, at = text_bytes(pa.array(texts, pa.large_string()))
        starts = _piece_starts(data, at)
        ends = np.append(starts[1:], len(data))
        ids, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for a in range(0, len(starts), PIECES):
            own, to = starts[a:a + PIECES], ends[a:a + PIECES]
            found = ids_of_pieces(Words(data[own[0]:to[-1]], own - own[0], to - own[0], at))
            ids.append(found[0])
            sizes.append(found[1])
        ids, edges = np.concatenate(ids), np.cumsum(np.concatenate(sizes))[np.searchsorted(starts, at)]
        return (ids[a:b] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()))

    return ids_by_word if _cuts_by_word(tokenizer) else lambda texts: (np.array(x, np.int32) for x in encoded(texts))


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, text: str = "text",
                 doc_id: str = "doc_id") -> None:
    """Tokenize whole texts and write their ids to the new folder ``path``, by ascending ``doc_id``.

    ``tokenizer`` is the content of a ``tokenizers`` JSON file. Control
    strings inside a text are ordinary text, and ``end_id`` follows each
    document. Null and empty texts have only that id. Rows with equal ids
    are all written, next to each other; other columns are ignored.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _encoder(tokenizer)
        part, first, names, sizes, ids, held = TaskContext.get().partitionId(), 0, [], [], [], 0

        def segment() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([first]), pa.array([names], pa.list_(pa.int64())),
                 pa.array([sizes], pa.list_(pa.int32())), pa.array([encode(np.concatenate(ids))], pa.binary())],
                ["part", "first", "doc_id", "n_tokens", "data"])

        for batch in slices(batches, "text", 1 << 20):
            texts = [x or "" for x in batch.column("text").to_pylist()]
            for name, own in zip(batch.column("doc_id").to_pylist(), ids_of(texts)):
                own = np.append(own, np.int32(end_id))
                names.append(name)
                sizes.append(len(own))
                ids.append(own)
                held += len(own)
                if held >= SEGMENT_IDS:
                    yield segment()
                    first, names, sizes, ids, held = first + held, [], [], [], 0
        if names:
            yield segment()

    rows = rows_of(docs, doc_id=doc_id, text=text).select(F.col("doc_id").cast("long"), "text")
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(segments, SEGMENTS)
     .write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files in ``path``.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids``, the ids as little-endian unsigned 32-bit
    integers. Damaged blocks raise an error.
    """
    files = spark.read.schema(SEGMENTS).parquet(path)
    sizes = files.select("part", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    before, starts = 0, []
    for part, n in sorted(sizes.groupBy("part").agg(F.sum("n")).collect()):    # one row per written file
        starts.append((part, before))
        before += n
    starts = spark.createDataFrame(starts, "part long, before long")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for before, first, names, sizes, data in zip(*(batch.column(c) for c in (
                    "before", "first", "doc_id", "n_tokens", "data"))):
                ids = decode(data.as_py()).astype("<u4")
                names, sizes = names.values, sizes.values.to_numpy().astype(np.int64)
                ends = np.cumsum(sizes)
                starts = ends - sizes + (before.as_py() + first.as_py())
                for a in range(0, len(sizes), 256):
                    part = slice(a, a + 256)
                    own = [ids[e - n:e].tobytes() for e, n in zip(ends[part], sizes[part])]
                    yield pa.RecordBatch.from_arrays(
                        [names[part], pa.array(starts[part]), pa.array(sizes[part]), pa.array(own, pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])

    return files.join(starts, "part").select("before", "first", "doc_id", "n_tokens", "data").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids binary")


def token_digests(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write the tokens of ``docs`` to ``path`` and read them back.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, the
    checksum of the document's ids as they were read.
    """
    write_tokens(docs, path, tokenizer, end_id)
    return read_tokens(docs.sparkSession, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
