"""Quality and toxicity models on made-up texts, held-out rows included."""

from __future__ import annotations

import math
import random

import pyarrow as pa
import pytest

from wattgrid.llm.quality import fit_quality, quality_scores
from wattgrid.llm.samples import labelled_sample
from wattgrid.llm.toxicity import ToxicityModel, fit_toxicity, toxicity_scores, without_toxic

ODD = [(-1, None), (-2, ""), (-3, " \n"), (-4, "plain " * 30_000), (-5, "plain words"), (-5, "plain words")]


def made_up(seed, mark):
    """Half of the texts hold words that ``mark`` gives."""
    draw = random.Random(seed)
    out = []
    for i in range(240):
        text = [draw.choice("alder birch cedar maple willow hazel rowan aspen".split()) + draw.choice("ab cd ef gh".split())
                for _ in range(draw.randint(20, 60))]
        if i % 2:
            for _ in range(4):
                text.insert(draw.randrange(len(text)), mark(draw))
        out.append((i, " ".join(text), i % 2))
    return out


@pytest.mark.parametrize("fit, score, mark, label", [
    (fit_quality, quality_scores, lambda d: d.choice("!!! ### $$$".split()), 0),
    (fit_toxicity, toxicity_scores, lambda d: "zonk" + d.choice("er ling ard y".split()), 1)])
def test_held_out_accuracy(spark, fit, score, mark, label):
    rows = [(i, t, y if label else 1 - y) for i, t, y in made_up(5, mark)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    docs = table.drop("label")
    model = fit(docs, table.where("doc_id % 3 <> 0"))
    truth = {i: y for i, _, y in rows if i % 3 == 0}
    got = {r.doc_id: r.score for r in score(table.where("doc_id % 3 = 0").drop("label"), model).collect()}
    assert got.keys() == truth.keys()
    assert sum((got[i] >= 0.5) == (y == 1) for i, y in truth.items()) >= 0.95 * len(truth)
    odd = score(spark.createDataFrame(ODD, "doc_id long, text string"), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert score(table.limit(0), model).count() == 0
    assert 0 <= score(table.limit(1), fit(docs, table.limit(0))).first().score <= 1


@pytest.mark.parametrize("letters, insult, stop", [
    ("天地山水火木金土日月星云风雨雪花草石田林", "咕噜怪", "。"),
    ("абвгдежиклмнопрст", "зюкель", " ")])
def test_insults_inside_words(spark, letters, insult, stop):
    """Made-up insults follow other letters of the same word."""
    draw = random.Random(7)
    rows = []
    for i in range(240):
        words = ["".join(draw.choices(letters, k=draw.randint(5, 12))) for _ in range(20)]
        if i % 2:
            for k in draw.sample(range(20), 3):
                words[k] += insult
        rows.append((i, stop.join(words), i % 2))
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = fit_toxicity(table.drop("label"), table.where("doc_id % 3 <> 0"))
    got = {r.doc_id: r.score >= 0.5 for r in toxicity_scores(table.where("doc_id % 3 = 0"), model).collect()}
    assert sum(got[i] == (y == 1) for i, _, y in rows if i % 3 == 0) >= 0.95 * len(got)


def test_signs_part_words():
    plain, *quoted = ToxicityModel().scores(pa.array(["what an idiot", "what an “idiot”", "what an—idiot…", "¡idiota!"]))
    assert quoted == [plain] * 3


def test_clauses_not_words():
    """Negation, speech and an address change what an insult counts for."""
    plain, aimed, negated, reported, threat, idle, clean = ToxicityModel().scores(pa.array([
        "what an idiot", "you are an idiot", "he is not an idiot", "she said an idiot came", "I will kill you",
        "kill the lights", "you are kind"]))
    assert aimed > plain > negated > clean
    assert plain > reported
    assert threat > 0.5 > idle
    assert idle == clean


def test_long_clauses_and_words():
    """An address counts however far it is from the insult; words are told apart by all their letters."""
    far = " and so on" * 12
    plain, aimed, parted = ToxicityModel().scores(pa.array([f"what{far} an idiot", f"you{far} are an idiot", f"you{far}. an idiot"]))
    assert aimed > plain == parted
    threat, other = ToxicityModel().scores(pa.array(["dich umbringen", "dich umbringest"]))
    assert threat > other


def test_filter_keeps_rows_and_columns(spark):
    rows = [(1, "you idiot, you moron", "x"), (2, "good day", "y"), (3, None, None), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    kept = without_toxic(docs, ToxicityModel())
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 3]


def test_long_texts_leave_the_rarer_label(spark):
    rows = [(i, f"{i:03} " * 250, int(i % 10 == 0)) for i in range(100)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    for characters, rare, common in ((20_000, 10, 10), (8_000, 4, 4), (1_000_000, 10, 90)):
        sample, shift = labelled_sample(table.drop("label"), table.drop("text"), 100, characters)
        label = sample.column("label").to_pylist()
        assert (label.count(1), label.count(0)) == (rare, common)
        assert math.exp(shift) * rare / common == pytest.approx(10 / 90)
    assert labelled_sample(table.drop("label"), table.drop("text").limit(0), 100, 1000)[0].num_rows == 0


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_bounded_characters(spark, fit):
    table = spark.createDataFrame(made_up(5, lambda d: "zonker"), "doc_id long, text string, label int")
    assert fit(table.drop("label"), table.drop("text"), characters=20_000).scores(pa.array(["zonker " * 9])).shape == (1,)
