"""N-gram links, repeated passages and benchmark passages equal plain loops over small rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from wattgrid.llm.decontaminate import benchmark_hits
from wattgrid.llm.lattice import similar_vectors
from wattgrid.llm.ngram_join import similar_documents
from wattgrid.llm.repeats import without_repeats
from wattgrid.llm.warc import archived_pages

SCHEMA = "doc_id long, text string, blocks int, levels int"
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def corpus():
    """Made-up texts: copies, near copies, shared passages, very short and odd ones."""
    draw = random.Random(3)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"Word{i}-averylongtail" if i % 5 == 0 else f"x{i}" for i in range(400)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(30, 90))) for _ in range(60)]
    shared = " ".join(draw.choices(vocabulary, k=40))
    for text in texts[:25]:
        near = text.split()
        for _ in range(draw.randint(0, 2)):
            near[draw.randrange(len(near))] = draw.choice(vocabulary)
        texts.append("\t".join(near))
    texts += [f"{texts[i]} {shared} {texts[i + 1]}" for i in range(30, 40)]
    texts += [texts[3].upper(), texts[3], texts[3], None, "", " \n\t", "one", "One", "one two three", "one two three",
              "a " * 200, "b c", " ".join(draw.choices(vocabulary, k=4000))]
    return [(i * 3 + 1, t, 1, 2) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3).cache()


def test_similar_documents(docs):
    size, percent = 3, 80
    sets = {}
    for i, text, *_ in corpus():
        own = words((text or "").translate(LOWER))
        sets[i] = {tuple(own[k:k + size]) for k in range(max(1, len(own) - size + 1))} if own else set()
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, size, percent).collect()}
    assert got == {i: (len(s), find(i)) for i, s in sets.items()}
    assert len({c for _, c in got.values()}) < len(got) - 20


@pytest.mark.parametrize("size", [1, 6, 35])
def test_repeated_passages(docs, size):
    split = {i: words(t) for i, t, *_ in corpus()}
    count = Counter(tuple(w[k:k + size]) for w in split.values() for k in range(len(w) - size + 1))
    expected = {}
    for i, w in split.items():
        gone = {k + n for k in range(len(w) - size + 1) if count[tuple(w[k:k + size])] > 1 for n in range(size)}
        expected[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in without_repeats(docs, size).collect()}
    assert got == expected


def test_benchmark_passages(spark, docs):
    window, rows = 8, corpus()
    items = [(1, rows[0][1]), (2, rows[35][1].upper()), (2, rows[35][1]), (10, "one two"), (11, None), (None, rows[5][1]),
             (12, "--"), (13, "never seen here at all")]

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    windows = defaultdict(set)
    for item, text in items:
        own = split(text)
        for k in range(max(len(own) - window + 1, 1) if own else 0):
            windows[tuple(own[k:k + window])].add(item)
    expected = {}
    for i, text, *_ in rows:
        own, hit, found = split(text), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(own) - n + 1):
                if tuple(own[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(own[k:k + n])]
        expected[i] = (len(own), len(hit), sorted(str(x) for x in found if x is not None))
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in benchmark_hits(docs, table, window).collect()}
    assert got == expected
    assert sum(n > 0 for _, n, _ in got.values()) >= 5
    assert {r.n_hit for r in benchmark_hits(docs, table.limit(0), window).collect()} == {0}


def test_repeated_ids(spark, scratch):
    """Of rows that repeat an id, the greatest counts alone."""
    copy = " ".join(f"w{i}" for i in range(30))
    rows = [(1, copy), (1, "a"), (1, copy), (2, copy), (3, None), (3, None), (3, "b"), (None, "c"), (None, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    once = spark.createDataFrame([(1, copy), (2, copy), (3, "b"), (None, "d")], docs.schema)
    items = spark.createDataFrame([(7, copy)], "item_id long, text string")
    for job in (similar_documents, lambda d: without_repeats(d, 9), lambda d: benchmark_hits(d, items, 9)):
        got, expected = (sorted(map(str, job(table).where("doc_id is not null").collect())) for table in (docs, once))
        assert got == expected and len(got) == 3
    vectors = spark.createDataFrame([(1, [1.0, 2.0]), (1, [0.0, 9.0]), (1, [1.0, 2.0]), (2, [2.0, 4.0])], "vec_id long, embedding array<double>")
    assert sorted(map(tuple, similar_vectors(vectors).collect())) == [(1, 1, 1, True), (2, 1, 1, False)]
    pages = spark.createDataFrame([(1, "u", "x" * 200), (1, "u", "y"), (1, "a", "z"), (2, "u", "y")], "page_id long, url string, html string")
    got = {r.page_id: (r.payload_bytes, r.record_type) for r in archived_pages(pages, f"{scratch}/archive").collect()}
    assert got == {1: (1, "response"), 2: (1, "response")}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert similar_documents(none).count() == 0
    assert without_repeats(none).count() == 0
    assert benchmark_hits(none, spark.createDataFrame([(1, "a b")], "item_id long, text string")).count() == 0
