"""Token counts equal those of the tokenizer library on whole texts."""

from __future__ import annotations

import json
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from wattgrid.llm import token_counts as module
from wattgrid.llm.token_counts import TokenCounter, token_counts

# Made-up bits of text at which pieces begin, end or join in unusual ways.
PARTS = ["it", "'", "'s", "'re", "'LL", "'", " ", "  ", "\n", "\t", "\x85", "\xa0", " ", "​", "ß", "é", "é",
         "中文", "١", "²", "Ⅷ", "😀", "\x00", "12", "!?", "<|endoftext|>", "<|endof", "Zyxwvutsrq"]


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def counters(tokenizer):
    return TokenCounter(tokenizer), Tokenizer.from_str(tokenizer)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.none() | st.text(max_size=20) | st.lists(st.sampled_from(PARTS), max_size=12).map("".join), max_size=6))
def test_counts_equal_the_library(counters, texts):
    counter, library = counters
    expected = [len(library.encode(text or "", add_special_tokens=False)) for text in texts]
    assert counter.count(pa.array(texts, pa.string())).tolist() == expected


def test_long_texts_are_cut_between_pieces(counters, monkeypatch):
    counter, library = counters
    monkeypatch.setattr(module, "WINDOW_BYTES", 16)
    monkeypatch.setattr(module, "KNOWN_PIECES", 10)
    texts = ["".join(PARTS[i * k % len(PARTS)] for i in range(400)) for k in (1, 3, 5)] + ["x" * 100, "", " " * 70]
    expected = [len(library.encode(text, add_special_tokens=False)) for text in texts]
    assert counter.count(pa.array(texts)).tolist() == expected


def test_table(spark, counters, tokenizer):
    texts = {1: "Hello, world", 2: None, 3: "", 4: "é<|endoftext|>", 5: "word " * 100_000}
    docs = spark.createDataFrame([(i, t, 7) for i, t in [*texts.items(), (1, texts[1])]], "doc_id int, text string, n_tokens int")
    got = sorted(tuple(r) for r in token_counts(docs, tokenizer).collect())
    expected = [(i, len((t or "").encode()), len(counters[1].encode(t or "", add_special_tokens=False))) for i, t in texts.items()]
    assert got == sorted([*expected, expected[0]])
    assert token_counts(docs.limit(0), tokenizer).count() == 0


def test_other_tokenizers_are_refused(tokenizer):
    parts = json.loads(tokenizer)
    parts["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(json.dumps(parts))
