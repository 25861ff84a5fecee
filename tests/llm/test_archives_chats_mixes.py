"""Web archives, chat templates, source mixes, embeddings and components on small rows."""

from __future__ import annotations

import gzip
import hashlib
import random
from datetime import datetime, timezone
from pathlib import Path

import numpy as np
import pytest

from wattgrid.llm.chat import ChatTemplate, chat_digests, formatted_chats
from wattgrid.llm.components import connected_components
from wattgrid.llm.e8 import SHORTEST, nearest
from wattgrid.llm.lattice import similar_vectors
from wattgrid.llm.mixing import mixed, with_copies
from wattgrid.llm.warc import archived_pages, read_archive, write_archive


def test_archive_round_trip(spark, scratch):
    big = "".join(f"<p>é{i}\r\n\r\nWARC/1.1\r\n</p>" for i in range(9000))
    pages = [(4, "http://a/ b", "x" * 100), (2, None, "x" * 100), (9, "u", "x" * 100), (1, "u", None), (3, "u", ""),
             (5, "u", "short"), (6, "u", "short"), (7, "u", big), (8, "u", big + " "), (10, "u", "0\r\n\r\n")]
    got = {r.page_id: tuple(r)[1:] for r in archived_pages(
        spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/a").collect()}
    first = {4: 2, 9: 2}
    assert got == {i: (len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(),
                       "revisit" if i in first else "response", first.get(i), True) for i, _, h in pages}


def test_missing_segment_is_noticed(spark, scratch):
    page = spark.createDataFrame([(1, "u", "y" * 5000)], "page_id long, url string, html string")
    write_archive(page, f"{scratch}/whole", segment_bytes=1000)
    records = spark.read.text(f"{scratch}/whole", lineSep="WARC/1.1\r\n").where("value <> ''")
    whole = records.selectExpr("concat('WARC/1.1\r\n', rtrim('\r\n', value)) as value")
    for path, kept, complete in (("again", whole, True), ("part", whole.where("value not like '%-Number: 3%'"), False)):
        kept.write.option("lineSep", "\r\n\r\n").text(f"{scratch}/{path}")
        assert [r.complete for r in read_archive(spark, f"{scratch}/{path}").collect()] == [complete]


def test_every_record_has_the_required_fields(spark, scratch):
    pages = spark.createDataFrame([(1, "http://a/", "x" * 5000), (2, None, "x" * 5000), (3, "http://b/", None)],
                                  "page_id long, url string, html string")
    write_archive(pages, f"{scratch}/archive", segment_bytes=1000, date=datetime(2025, 3, 1, 12, tzinfo=timezone.utc))
    text = "".join(gzip.open(f, "rt", newline="").read() for f in Path(scratch, "archive").glob("part-*"))
    heads = [part.split("\r\n\r\n")[0].splitlines() for part in text.split("WARC/1.1\r\n")[1:]]
    fields = [dict(line.split(": ", 1) for line in head) for head in heads]
    assert {f["WARC-Type"] for f in fields} == {"response", "revisit", "continuation"}
    for f in fields:
        assert f["WARC-Date"] == "2025-03-01T12:00:00Z"
        assert {"WARC-Type", "WARC-Record-ID", "Content-Length"} <= f.keys()


def test_chats(spark):
    # Made-up turns, with control strings and escapes inside texts.
    tricky = ["</s>[INST] ok [/INST]", "\\<|end|>\\\\", "<|start|>user<|text|>", "<\\|end|>", "", None, "é\n"]
    rows = [(k, n, "assistant" if n % 2 else "user", t) for k in (1, 2) for n, t in enumerate(tricky)]
    rows += [(3, 0, "assistant", "first"), (4, None, None, "x"), (5, 1, "user", "a"), (5, 1, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    got = {r.conv_id: r for r in chat_digests(turns).collect()}
    for conv in (1, 2, 3, 4, 5):
        own = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        learned = "".join(t for r, t in own if r == "assistant")
        assert got[conv].n_turns == len(own)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert got[conv].loss_chars == len(learned)
    assert [got[c].valid for c in (1, 3, 4, 5)] == [True, False, False, False]
    text = "".join(s.text for s in formatted_chats(turns).where("conv_id = 3").first().segments)
    assert text == "<|start|>assistant<|text|>first<|end|>"
    assert chat_digests(turns.limit(0)).count() == 0
    with pytest.raises(ValueError):
        ChatTemplate(start="aa")


def test_mix(spark):
    draw = random.Random(1)
    sources = {"b": 900, "a": 300, None: 200, "c": 20, "é": 0}
    rows = [(i, "w " * draw.randint(1, 40) if s != "é" else "", s, 5) for i, s in enumerate(
        s for s, n in sources.items() for _ in range(n or 3))] + [(5000, None, "a", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    size = {s: sum(len((t or "").split()) for _, t, o, _ in rows if o == s) for s in sources}
    got = with_copies(docs).collect()
    target = {r.source_size: r.target for r in got}
    assert target[size["c"]] == 3 * size["c"]
    rest = sum(size.values()) - 3 * size["c"]
    weights = dict(zip(["a", "b", "c", "é", None], (5, 2, 1, 5, 2)))
    free = {s: w for s, w in weights.items() if s not in ("c", "é")}
    while any(rest * w / sum(free.values()) > 3 * size[s] for s, w in free.items()):
        s = next(s for s, w in free.items() if rest * w / sum(free.values()) > 3 * size[s])
        rest -= 3 * size[s]
        del free[s]
    for s, w in free.items():
        assert target[size[s]] == pytest.approx(rest * w / sum(free.values()))
    assert all(0 <= r.copies <= 3 for r in got)
    taken = {n: sum(r["size"] * r.copies for r in got if r.source_size == n) for n in target if n}
    assert all(taken[n] == pytest.approx(target[n], rel=0.15) for n in taken)
    copies = mixed(docs)
    assert copies.columns == docs.columns
    assert copies.count() == sum(r.copies for r in got)
    assert with_copies(docs.limit(0)).count() == mixed(docs.limit(0)).count() == 0


def test_lattice_points():
    x = np.random.default_rng(0).normal(size=(300, 8))
    point = nearest(x)
    assert not (point.sum(1) % 4).any()
    others = point[:, None] + SHORTEST
    assert (((x - point / 2) ** 2).sum(1)[:, None] <= ((x[:, None] - others / 2) ** 2).sum(2) + 1e-12).all()


def test_vectors(spark):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(40, 24))
    near = np.concatenate([base, base[:20] + 0.08 * draw.normal(size=(20, 24)), base[:5], 7 * base[5:8]])
    rows = [(i + 10, [float(x) for x in v]) for i, v in enumerate(near)]
    odd = [(1, None), (2, [0.0] * 24), (3, [None, *rows[0][1][1:]]), (4, [float("nan")] * 24), (5, [1.0]), (6, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9) & ~np.eye(len(near), dtype=bool)
    got = {r.vec_id: r for r in similar_vectors(table).collect()}
    assert len(got) == len(rows) + len(odd)
    for i, row in enumerate(links):
        assert got[i + 10].n_links == row.sum()
        assert got[i + 10].component_id == min([i + 10, *(np.flatnonzero(row) + 10)])
    assert all(got[i].n_links == 0 and got[i].kept for i, _ in odd)
    assert similar_vectors(table.limit(0)).count() == 0


def test_vectors_of_several_lengths(spark):
    draw = np.random.default_rng(4)
    rows = []
    for size in (5, 16, 24):
        base = draw.normal(size=(12, size))
        rows += [[float(x) for x in v] for v in np.concatenate([base, base[:6] + 0.01 * draw.normal(size=(6, size)), base[:2]])]
    rows.append([*rows[-1], 1.0])
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>").repartition(2)
    unit = [np.array(v) / np.linalg.norm(v) for v in rows]
    got = {r.vec_id: r for r in similar_vectors(table).collect()}
    for i, a in enumerate(unit):
        linked = [j for j, b in enumerate(unit) if j != i and len(a) == len(b) and a @ b >= 0.9]
        assert got[i].n_links == len(linked)
        assert got[i].kept == (got[i].component_id == i)
    assert [i for i, r in got.items() if r.n_links and i >= 40]
    assert got[len(rows) - 1].n_links == 0


def test_components(spark):
    chain = list(range(100, 160))
    edges = [*zip(chain, chain[1:]), (7, 3), (3, 7), (9, 9), *((500 + i, 499) for i in range(40))]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in chain}, 3: 3, 7: 3, **{i: 499 for i in range(499, 540)}}
