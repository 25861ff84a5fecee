"""What each stage of the corpus pipeline keeps, and what the ready-to-run jobs return."""

import hashlib
import os
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from wattgrid.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
STAGES = dict(corpus_pipeline.STAGES)
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of made-up tables: unrelated texts, near copies, repeated passages and benchmark items."""
    draw = random.Random(11)
    pool = [f"term{i}" for i in range(900)]
    texts = {i: " ".join(draw.choices(pool, k=draw.randint(80, 140))) for i in range(1, 61)}
    for i in range(1, 11):
        texts[100 + i] = texts[i] + " onemore"
    items = {f"b{i}": " ".join(draw.choices(pool, k=14)) for i in range(6)}
    for i in range(20, 26):
        texts[i] += " " + items[f"b{i - 20}"] + " " + items["b0"]
    passage = " ".join(draw.choices(pool, k=50))
    for i in range(40, 45):
        texts[i] = f"{texts[i]} {passage} tail{i}"
    texts |= {200: None, 201: "", 202: "one two"}
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", None if i % 7 == 0 else f"site{i % 3}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(items.items()), "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, items


def kept(spark, folder, stage):
    docs = jobs.table(spark, folder, "documents")
    out = STAGES[stage](spark, docs, folder)
    assert out.columns == docs.columns
    return [r.doc_id for r in out.select("doc_id").collect()]


def test_toxic_documents_go(spark, data_dir):
    # The insults of four languages take some hundred labelled toxic texts to learn; smaller tables hold about 50.
    folder = os.path.join(data_dir, "sf0.1")
    labels = {r.doc_id: r.toxic for r in jobs.table(spark, folder, "labels").collect()}
    ids = set(kept(spark, folder, "toxicity"))
    toxic = {i for i, label in labels.items() if label == 1}
    clean = {i for i, label in labels.items() if label == 0}
    assert len(toxic - ids) >= 0.8 * len(toxic)
    assert len(clean & ids) >= 0.99 * len(clean)


def test_one_document_of_each_class_stays(spark, corpus):
    folder, texts, _ = corpus
    assert sorted(kept(spark, folder, "near_copies")) == sorted(i for i in texts if not 100 < i <= 110)


def test_documents_with_benchmark_passages_go(spark, corpus):
    folder, texts, _ = corpus
    assert sorted(kept(spark, folder, "decontamination")) == sorted(i for i in texts if not 20 <= i < 26)


def test_mix_repeats_documents_up_to_three_times(spark, corpus):
    folder, texts, _ = corpus
    copies = Counter(kept(spark, folder, "mixing"))
    taken = {r.doc_id: (r.size, r.taken) for r in jobs.source_mix(spark, folder).collect()}
    assert taken.keys() == texts.keys() and max(copies.values()) <= 3
    for i, text in texts.items():
        size = len(WORD.findall(text or ""))
        assert taken[i] == (size, size * copies[i])


def test_tokens_are_those_of_the_tokenizer(spark, corpus):
    folder, texts, _ = corpus
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected, start = {}, 0
    for i in sorted(texts):
        ids = tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [jobs.END_ID]
        expected[i] = (start, len(ids), crc32(b"".join(n.to_bytes(4, "little") for n in ids)))
        start += len(ids)
    docs = jobs.table(spark, folder, "documents")
    assert {r.doc_id: tuple(r)[1:4] for r in STAGES["tokens"](spark, docs, folder).collect()} == expected


def test_kept_words_equal_a_plain_loop(spark, corpus):
    folder, texts, _ = corpus
    split = {i: WORD.findall(t or "") for i, t in texts.items()}
    count = Counter(tuple(w[k:k + 35]) for w in split.values() for k in range(len(w) - 34))
    expected = {}
    for i, w in split.items():
        gone = {j for k in range(len(w) - 34) if count[tuple(w[k:k + 35])] > 1 for j in range(k, k + 35)}
        left = " ".join(x for j, x in enumerate(w) if j not in gone)
        expected[i] = (len(w), len(gone), hashlib.sha256(left.encode()).hexdigest())
    assert {r.doc_id: tuple(r)[1:4] for r in jobs.documents_without_repeats(spark, folder).collect()} == expected


def test_benchmark_hits_equal_a_plain_loop(spark, corpus):
    folder, texts, items = corpus
    windows = {}
    for name, text in items.items():
        words = text.split()
        for k in range(len(words) - 9):
            windows.setdefault(tuple(words[k:k + 10]), set()).add(name)
    expected = {}
    for i, text in texts.items():
        words, hit, names = (text or "").split(), set(), set()
        for k in range(len(words) - 9):
            if found := windows.get(tuple(words[k:k + 10])):
                hit |= set(range(k, k + 10))
                names |= found
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        expected[i] = (len(words), len(hit), len(names), digest, bool(hit))
    assert {r.doc_id: tuple(r)[1:6] for r in jobs.benchmark_contamination(spark, folder).collect()} == expected


def test_held_out_documents_follow_from_their_ids(spark, medium_dir):
    for job, folds, fold in ((jobs.document_quality, 3, 1), (jobs.document_toxicity, 5, 0)):
        rows = job(spark, medium_dir).collect()
        assert len(rows) == jobs.table(spark, medium_dir, "documents").count()
        for r in rows:
            assert r.held_out == (crc32(str(r.doc_id).encode()) % folds == fold)
            assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)
