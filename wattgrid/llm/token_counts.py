"""Token counts of whole texts, without tokenizing most of their words.

Byte-level tokenizers first cut a text into pieces: a word with the space
before it, a number, a run of signs. Which vocabulary strings come back from
the tokenizer as exactly one token is proved once, before the job starts. In
the tasks, pieces found among those strings count as one token each; only the
other pieces are merged by the tokenizer, each distinct one once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.llm.batches import rows_of
from wattgrid.llm.words import WHITESPACE, Words, text_bytes

WINDOW_BYTES = 2 << 20      # text cut into pieces at a time
KNOWN_PIECES = 1 << 19      # merged pieces that a task remembers

SIGN, LETTER, NUMBER, SPACE = range(4)
_CLASSES = {LETTER: r"\p{L}", NUMBER: r"\p{N}", SPACE: r"\s"}
_QUOTE = ord("'")
_ENDINGS = ("s", "t", "m", "d", "re", "ve", "ll")   # after an apostrophe, pieces of their own


class TokenCounter:
    """Counts the tokens of texts as the ``tokenizers`` library gives them, special strings included.

    ``tokenizer`` is the content of its JSON file. Only byte-level tokenizers
    that cut texts by the usual pattern are supported; others raise an error.
    """

    def __init__(self, tokenizer: str):
        parts = json.loads(tokenizer)
        cut, special = parts.get("pre_tokenizer") or {}, parts.get("added_tokens") or []
        if (cut.get("type") != "ByteLevel" or not cut.get("use_regex", True) or cut.get("add_prefix_space", True)
                or parts.get("normalizer") or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in special)):
            raise ValueError("only byte-level tokenizers without a normalizer are supported")
        self.tokenizer = tokenizer
        names = sorted((t["content"] for t in special), key=len, reverse=True)
        self.special = "|".join(re.escape(name) for name in names)
        library = self._library()
        self.kinds, self.kind_runs = _character_kinds()
        self.single = _proved_single(library)
        self._start()

    def _library(self):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"     # Spark runs a task on every core already
        from tokenizers import Tokenizer

        library = Tokenizer.from_str(self.tokenizer)
        library.no_truncation()
        library.no_padding()
        return library

    def _start(self) -> None:
        self.merge, self.kind = self._library(), np.repeat(self.kinds, self.kind_runs)
        self.known, self.known_tokens = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def __getstate__(self) -> dict:
        return {k: self.__dict__[k] for k in ("tokenizer", "special", "kinds", "kind_runs", "single")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; none in nulls."""
        if self.special and (pc.any(pc.match_substring_regex(texts, self.special)).as_py()):
            parts = pc.split_pattern_regex(pc.fill_null(texts, ""), self.special)
            sizes = pc.list_value_length(parts).to_numpy()
            inside = np.append(self._pieces_counted(parts.flatten()), 0)
            return np.add.reduceat(inside, np.cumsum(sizes) - sizes) + sizes - 1
        return self._pieces_counted(texts)

    def _pieces_counted(self, texts: pa.Array) -> np.ndarray:
        data, at = text_bytes(texts)
        out = np.zeros(len(texts), np.int64)
        for a, b in _windows(data):
            edges = at[np.searchsorted(at, a, "right"):np.searchsorted(at, b)]
            pieces = self._cut(data[a:b], edges - a)
            text = np.searchsorted(at, pieces.starts + a, "right") - 1
            out += np.bincount(text, self._tokens(pieces), len(out)).astype(np.int64)
        return out

    def _cut(self, data: np.ndarray, edges: np.ndarray) -> Words:
        """The pieces of UTF-8 ``data``, in which texts begin at 0 and at ``edges``."""
        at = np.flatnonzero(data & 0xC0 != 0x80)            # characters, by their first byte
        lead = data[at]
        kind = self.kind[lead]
        wide = np.flatnonzero(lead >= 0xC0)
        kind[wide] = self.kind[_code_points(data, at[wide])]
        n = len(at)
        first = np.zeros(n + 1, bool)                       # where texts begin, and the end
        first[[0, n]] = True
        first[np.searchsorted(at, edges)] = True
        begins = first.copy()
        begins[1:n] |= kind[1:] != kind[:-1]
        # White space before something else gives away its last character, a plain space to the next piece.
        last = np.flatnonzero((kind == SPACE) & begins[1:] & ~first[1:])
        begins[last] = True
        begins[last[lead[last] == ord(" ")] + 1] = False
        quote = np.flatnonzero((lead == _QUOTE) & begins[:-1] & begins[1:] & ~first[1:])
        padded = np.concatenate([lead, np.zeros(2, np.uint8)])
        for ending in _ENDINGS:
            found = quote + 1
            for k, letter in enumerate(ending):
                found = found[(padded[np.minimum(found + k, n)] == ord(letter)) & ~first[np.minimum(found + k, n)]]
            begins[found] = False
            begins[found + len(ending)] = True
        starts = at[np.flatnonzero(begins[:n])]
        return Words(data, starts, np.append(starts[1:], len(data)), np.zeros(0, np.int64))

    def _tokens(self, pieces: Words) -> np.ndarray:
        """Tokens of each piece: one if proved so, otherwise what merging it gives."""
        hashes = pieces.hashes()
        out = np.ones(len(hashes), np.int64)
        rest = np.flatnonzero(~_found(self.single, hashes))
        distinct, at, inverse = np.unique(hashes[rest], return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_PIECES:
            held = np.isin(self.known, distinct, assume_unique=True)
            self.known, self.known_tokens = self.known[held], self.known_tokens[held]
        new = np.flatnonzero(~_found(self.known, distinct))
        texts = [pieces.data[a:b].tobytes().decode() for a, b in zip(pieces.starts[rest[at[new]]], pieces.ends[rest[at[new]]])]
        merged = [len(x) for a in range(0, len(texts), 4096)
                  for x in self.merge.encode_batch_fast(texts[a:a + 4096], add_special_tokens=False)]
        place = np.searchsorted(self.known, distinct[new])
        self.known = np.insert(self.known, place, distinct[new])
        self.known_tokens = np.insert(self.known_tokens, place, merged)
        out[rest] = self.known_tokens[np.searchsorted(self.known, distinct)][inverse]
        return out


def _character_kinds() -> tuple[np.ndarray, np.ndarray]:
    """Letter, number, white space or sign for every code point, in runs, as the library's own patterns say."""
    from tokenizers import Regex
    from tokenizers.normalizers import Replace

    codes = np.concatenate([np.arange(1, 0xD800), np.arange(0xE000, 0x110000)]).astype("<u4")
    characters, kind = codes.tobytes().decode("utf-32-le"), np.zeros(0x110000, np.uint8)
    for value, pattern in _CLASSES.items():
        marked = Replace(Regex(pattern), "\0").normalize_str(characters)
        kind[codes[np.frombuffer(marked.encode("utf-32-le"), "<u4") == 0]] = value
    edges = np.flatnonzero(np.diff(kind)) + 1
    return kind[np.concatenate([[0], edges])], np.diff(np.concatenate([[0], edges, [len(kind)]]))


def _proved_single(library) -> np.ndarray:
    """Hashes, in order, of the vocabulary strings that the tokenizer encodes as themselves alone."""
    ids = list(library.get_vocab(with_added_tokens=False).values())
    texts = library.decode_batch([[i] for i in ids])
    encoded = library.encode_batch_fast(texts, add_special_tokens=False)
    data, at = text_bytes(pa.array([text for i, text, x in zip(ids, texts, encoded) if x.ids == [i]], pa.string()))
    return np.sort(Words(data, at[:-1], at[1:], at).hashes())


def _found(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which ``values`` are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _code_points(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Code points of the multi-byte characters that begin at ``at``."""
    lead = data[at].astype(np.int32)
    size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    code = lead & (0x7F >> size)
    for k in range(1, 4):
        more = size > k
        code[more] = code[more] << 6 | data[at[more] + k] & 0x3F
    return code


def _windows(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut ``data`` where ASCII white space follows an ASCII word, which always parts pieces."""
    space = np.zeros(256, bool)
    space[list(WHITESPACE)] = True
    a, b = 0, WINDOW_BYTES
    while b < len(data):
        near = data[b - 1:b + WINDOW_BYTES]
        parted = np.flatnonzero(space[near[1:]] & ~space[near[:-1]] & (near[:-1] < 0x80))
        if len(parted):
            b += int(parted[0])
            yield a, b
            a = b
        b += WINDOW_BYTES
    if a < len(data):
        yield a, len(data)


def token_counts(docs: DataFrame, tokenizer: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Count the tokens of each whole text, without begin, end or added tokens, truncation or padding.

    ``tokenizer`` is the content of a ``tokenizers`` JSON file. Strings of its
    special tokens inside a text count as those tokens, the library's default.
    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8) and
    ``n_tokens``. Null and empty texts have neither; repeated rows are counted
    alike; other columns are ignored.
    """
    counter = TokenCounter(tokenizer)
    counted = F.arrow_udf(lambda texts: pa.array(counter.count(texts)), "long")
    return rows_of(docs, doc_id=doc_id, text=text).select(
        F.col("doc_id").cast("long"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        counted("text").alias("n_tokens"))
