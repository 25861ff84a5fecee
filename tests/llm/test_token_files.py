"""Token ids survive coding and files unchanged; damage is noticed."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wattgrid.llm import token_files
from wattgrid.llm.range_coder import BLOCK, MOST_ID, decode, encode
from wattgrid.llm.token_files import _encoder, read_tokens, write_tokens


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(0, MOST_ID), max_size=300), st.integers(1, 12))
def test_round_trip(ids, times):
    ids = np.array(ids * times, np.int64)
    assert decode(encode(ids)).tolist() == ids.tolist()


def test_blocks_and_damage():
    ids = np.random.default_rng(0).zipf(1.3, 3 * BLOCK + 5) % 50_000
    data = encode(ids)
    assert decode(data).tolist() == ids.tolist()
    assert len(data) < 2 * len(ids)
    with pytest.raises(ValueError, match="damaged"):
        decode(data[:-9] + bytes([data[-9] ^ 1]) + data[-8:])
    with pytest.raises(ValueError):
        decode(data[:10])
    with pytest.raises(ValueError):
        encode(np.array([MOST_ID + 1]))


def test_frequent_ids_take_fewer_bits():
    draw = np.random.default_rng(1)
    ids = draw.permutation(50_000)[draw.geometric(0.03, 20 * BLOCK)]    # no id tells the next; entropy 6.5 bits
    data = encode(ids)
    assert decode(data).tolist() == ids.tolist()
    assert 8 * len(data) < 9 * len(ids)


def test_blocks_learn_from_each_other():
    draw = np.random.default_rng(2)
    ids = draw.permutation(50_000)[draw.geometric(0.002, 1 << 17)]      # entropy 10.4 bits; a block alone tells little
    data = encode(ids)
    assert decode(data).tolist() == ids.tolist()
    assert 8 * len(data) < 11.5 * len(ids)


TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def coders():
    """The library's own encoder, and one that tokenizes word by word."""
    from tokenizers import Tokenizer

    with open(TOKENIZER, encoding="utf-8") as file:
        tokenizer = file.read()
    whole = Tokenizer.from_str(tokenizer)
    whole.encode_special_tokens = True
    return whole, _encoder(tokenizer)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(st.sampled_from(" \n\t\r\x0b\x1c\x1f\x85\xa0\u200b\u2003\u3000\ufeffab'stéß1²!?|<\x00中"), max_size=40)
                | st.text(max_size=30) | st.just("it's <|endoftext|> we'll"), max_size=4))
def test_words_have_the_ids_of_whole_texts(coders, texts):
    whole, by_word = coders
    assert [x.tolist() for x in by_word(texts)] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_forgotten_words_are_tokenized_again(coders, monkeypatch):
    monkeypatch.setattr(token_files, "KNOWN_CHARS", 40)
    whole, by_word = coders
    for texts in (["one two three four"], ["two five  six"], ["one six\n", ""], ["seven two one"]):
        assert [x.tolist() for x in by_word(texts)] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_many_different_words(coders):
    whole, by_word = coders
    texts = [" ".join(f"w{i * 7919 % 99_991:x}{end}" for i in range(a, a + 20_000)) for a, end in ((0, ""), (10_000, ","), (0, ""))]
    for part in (texts[:1], texts[1:]):
        assert [x.tolist() for x in by_word(part)] == [whole.encode(t, add_special_tokens=False).ids for t in part]


def test_files(spark, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer = file.read()
    texts = {5: "Hello, world! #2", 1: None, 2: "", 9: "é <|endoftext|> " * 3000, 7: "same", 8: "same"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, part string")
    write_tokens(docs, f"{scratch}/tokens", tokenizer, 2)
    coder, start = Tokenizer.from_str(tokenizer), 0
    coder.encode_special_tokens = True
    got = {r.doc_id: r for r in read_tokens(spark, f"{scratch}/tokens").collect()}
    for i in sorted(texts):
        ids = [*coder.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        assert (got[i].start, got[i].n_tokens) == (start, len(ids))
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids
        start += len(ids)
    write_tokens(docs.limit(0), f"{scratch}/none", tokenizer, 2)
    assert read_tokens(spark, f"{scratch}/none").count() == 0
