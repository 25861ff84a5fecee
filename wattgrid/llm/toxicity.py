"""Toxicity of texts by a weighted finite-state grammar over clauses.

Words are read as symbols: insult, threat, target (the person addressed),
negation, speech verb, or other. Small transducers rewrite a clause's
symbols: one binds threats to a target, one marks what a negation covers,
one marks reported speech, and one marks insults that meet a target. They are
composed into a single machine, whose outputs are counted over the matched
clauses of a text and weighed.

Insults are word beginnings, and parts at any place in a word, learned from
labelled texts, with a few plain words built in; so are the weights of the
outputs. Parts find insults inside compounds and in scripts without spaces,
where a whole sentence is one word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.llm.batches import rows_of, slices, text_score
from wattgrid.llm.samples import labelled_sample
from wattgrid.llm.words import KEEP, Words, mix, split_words

INSULTS = "idiot idiots moron morons imbecile scum trottel idiota imbécile connard estúpido cabrón".split()
THREATS = "kill murder strangle stab töten umbringen erwürgen tuerai égorger matar mataré".split()
TARGETS = "you your yourself du dich dir euch dein deine tu toi vous ton votre tú vosotros usted".split()
NEGATIONS = "not never no nicht nie kein keine pas jamais nunca".split()
SPEECH = "said says wrote called sagte schrieb nannte dit écrivait dijo escribió llamó".split()

OTHER, INSULT, THREAT, TARGET, NEGATION, SPOKEN = "other", "insult", "threat", "target", "negation", "speech"
SHORTEST = 4    # bytes of a learned word beginning
PARTS = (6, 8)  # bytes of a learned part: two or more Chinese characters, three or four Cyrillic letters
CLAUSE_ENDS = frozenset(".,;:!?\n…。，、；：！？｡､،؛؟।॥")
OUTPUTS = ("insult", "aimed insult", "negated insult", "reported insult", "aimed threat", "negated threat",
           "reported threat")
# Weights of one, and of each further, matched clause part before any learning.
PRIOR = np.array([2.5, 3.5, 1.0, 1.0, 3.0, 0.5, 0.5])
BIAS = -2.0


@dataclass(frozen=True)
class Transducer:
    """Rewrites symbols one by one; pairs without an arc keep state and symbol."""

    arcs: dict[tuple[object, str], tuple[object, str]]
    start: object = 0

    def step(self, state: object, symbol: str) -> tuple[object, str]:
        return self.arcs.get((state, symbol), (state, symbol))

    def then(self, other: Transducer, symbols: tuple[str, ...]) -> Transducer:
        """The machine that feeds this one's output to ``other``."""
        start = (self.start, other.start)
        arcs, seen, todo = {}, {start}, [start]
        while todo:
            a, b = todo.pop()
            for symbol in symbols:
                to_a, middle = self.step(a, symbol)
                to_b, out = other.step(b, middle)
                arcs[(a, b), symbol] = (to_a, to_b), out
                if (to_a, to_b) not in seen:
                    seen.add((to_a, to_b))
                    todo.append((to_a, to_b))
        return Transducer(arcs, start)


def _grammar() -> Transducer:
    """Threats need a target; negation covers the next three words; speech verbs cover the rest."""
    threats = Transducer({(0, TARGET): (1, TARGET), (1, THREAT): (1, "aimed threat"), (0, THREAT): (2, OTHER),
                          (2, TARGET): (1, "aimed threat"), (2, THREAT): (2, OTHER)})
    covered = {INSULT: "negated insult", "aimed threat": "negated threat"}
    negation = {(k, NEGATION): (3, OTHER) for k in range(4)}
    for k in (1, 2, 3):
        negation |= {(k, s): (k - 1, covered.get(s, s)) for s in (OTHER, TARGET, SPOKEN, *covered)}
    reported = {(0, SPOKEN): (1, OTHER), (1, INSULT): (1, "reported insult"),
                (1, "aimed threat"): (1, "reported threat")}
    aimed = {(0, TARGET): (1, OTHER), (1, INSULT): (1, "aimed insult")}
    symbols = (OTHER, INSULT, THREAT, TARGET, NEGATION, SPOKEN)
    machine = threats
    for arcs in (negation, reported, aimed):
        machine = machine.then(Transducer(arcs), symbols)
    return machine


GRAMMAR = _grammar()


def _head(word: str) -> int:
    """The first 8 bytes of a word, as :meth:`Words.heads` gives them."""
    return int.from_bytes(word.encode()[:8].ljust(8, b"\0"), "little")


_CONTEXT = {w.encode(): s for s, words in ((THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS), (SPOKEN, SPEECH))
            for w in words}


@dataclass
class ToxicityModel:
    """Insulting word beginnings and parts by length in bytes, and the weights of the grammar's outputs."""

    beginnings: dict[int, np.ndarray] = field(
        default_factory=lambda: {8: np.unique(np.array([_head(w) for w in INSULTS], np.uint64))})
    parts: dict[int, np.ndarray] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: PRIOR.copy())
    bias: float = BIAS

    def insults(self, words: Words, heads: np.ndarray) -> np.ndarray:
        """Which words begin like an insult or hold a part of one."""
        maybe = np.zeros(1 << 16, bool)
        for values in (*self.beginnings.values(), np.array([_head(w) for w in THREATS], np.uint64)):
            maybe[_slot(values)] = True
        near = np.flatnonzero(maybe[_slot(heads)])
        found = np.zeros(len(near), bool)
        for size, values in self.beginnings.items():
            found |= np.isin(heads[near] & KEEP[size], values)
        return np.union1d(near[found], self._holders(words))

    def _holders(self, words: Words) -> np.ndarray:
        if not self.parts or not len(words.starts):
            return np.zeros(0, np.int64)
        maybe = np.zeros(1 << 16, bool)
        for values in self.parts.values():
            maybe[_part_slot(values)] = True
        loads = words.loads()
        at = np.flatnonzero(maybe[_part_slot(loads)])
        word = np.maximum(np.searchsorted(words.starts, at, side="right") - 1, 0)
        found = np.zeros(len(at), bool)
        for size, values in self.parts.items():
            found |= np.isin(loads[at] & KEEP[size], values) & (at + size <= words.ends[word])
        return word[found]

    def features(self, texts: pa.Array) -> np.ndarray:
        """Grammar outputs of each text, the counts dampened."""
        words = split_words(texts, lower=True, letters=True, signs=True)
        heads = words.heads()
        spans = words.data.tobytes()
        out = np.zeros((len(texts), len(OUTPUTS)))
        insults = self.insults(words, heads)
        threats = np.flatnonzero(np.isin(heads, np.array([_head(w) for w in THREATS], np.uint64)))
        marked = set(insults.tolist())
        at = np.union1d(insults, threats)
        text = np.searchsorted(words.first, at, side="right") - 1
        done = -1
        for i, t in zip(at.tolist(), text.tolist()):
            if i <= done:
                continue
            begin, done = _clause(words, i, words.first[t], words.first[t + 1])
            state = GRAMMAR.start
            for k in range(begin, done + 1):
                symbol = INSULT if k in marked else _CONTEXT.get(spans[words.starts[k]:words.ends[k]], OTHER)
                state, symbol = GRAMMAR.step(state, symbol)
                if symbol in _OUTPUT:
                    out[t, _OUTPUT[symbol]] += 1
        return np.log2(out + 1)

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.features(texts) @ self.weights + self.bias)))


_OUTPUT = {name: i for i, name in enumerate(OUTPUTS)}


def _slot(heads: np.ndarray) -> np.ndarray:
    return (mix(heads & KEEP[SHORTEST]) >> np.uint64(48)).astype(np.int64)


def _part_slot(loads: np.ndarray) -> np.ndarray:
    """A 16-bit hash of the first 6 bytes, those of the shortest part."""
    return (loads << np.uint64(16)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)


def _clause(words: Words, at: int, first: int, last: int) -> tuple[int, int]:
    """First and last word of the clause around ``at``, which punctuation or the text's ends bound."""
    def parted(k: int) -> bool:
        return not CLAUSE_ENDS.isdisjoint(words.data[words.ends[k]:words.starts[k + 1]].tobytes().decode())

    begin = end = at
    while begin > first and not parted(begin - 1):
        begin -= 1
    while end + 1 < last and not parted(end):
        end += 1
    return begin, end


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 12_000, characters: int = 40_000_000) -> ToxicityModel:
    """Learn insults and weights from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label`` 1: toxic).

    At most ``rows`` labelled documents are used, whole, and fewer if they hold more than about
    ``characters`` in all; the rarer label may then fill half of that. Without both kinds of
    labels the built-in words and weights remain.
    """
    sample, shift = labelled_sample(docs, labels, rows, characters)
    label = sample.column("label").to_numpy() == 1
    model = ToxicityModel()
    if not label.any() or label.all():
        return model
    model.beginnings, model.parts = _learned(sample, label)
    features = np.concatenate([model.features(b.column("text")) for b in slices(sample.to_batches(), "text")])
    model.weights, model.bias = _logistic(features, label)
    model.bias += shift
    return model


def _readings(sample: pa.Table) -> Iterator[tuple[tuple[bool, int], np.ndarray, np.ndarray]]:
    """Word beginnings, then parts, of each length: whether parts and the length, number of the text, bytes."""
    before = 0
    for batch in slices(sample.to_batches(), "text"):
        words = split_words(batch.column("text"), lower=True, letters=True, signs=True)
        text = np.repeat(np.arange(batch.num_rows), np.diff(words.first)) + before
        heads, loads = words.heads(), words.loads()
        for size in range(SHORTEST, 9):
            yield (False, size), text, heads & KEEP[size]
        for size in PARTS:
            room = np.maximum(words.ends - words.starts - size + 1, 0)
            at = np.arange(room.sum()) + np.repeat(words.starts - np.cumsum(room) + room, room)
            whole = words.data[at] & 0xC0 != 0x80       # not from within a character
            yield (True, size), np.repeat(text, room)[whole], loads[at[whole]] & KEEP[size]
        before += batch.num_rows


def _learned(sample: pa.Table, label: np.ndarray, enough: int = 3) -> tuple[dict[int, np.ndarray], dict[int, np.ndarray]]:
    """Word beginnings and parts that toxic texts have far more often than others.

    The most common ones come first, and each has to help texts with fewer
    than ``enough`` of them so far. So words that only copies of one toxic
    text share are left out.
    """
    n, toxic = len(label), defaultdict(list)
    for kind, text, value in _readings(sample.filter(pa.array(label))):
        toxic[kind].append((text, value))
    known = {}
    for kind in list(toxic):
        text, value = (np.concatenate(x) for x in zip(*toxic.pop(kind)))
        value, at = np.unique(value, return_inverse=True)
        at, text = np.divmod(np.unique(at * n + text), n)
        bad = np.bincount(at, minlength=len(value))
        common = bad >= 4
        known[kind] = value[common], bad[common], text[common[at]], np.zeros(common.sum(), np.int64)
    least = 30 * label.mean() / (1 - label.mean())
    for kind, text, value in _readings(sample.filter(pa.array(~label))):
        values, bad, _, good = known[kind]
        left = np.flatnonzero(bad + 0.5 > least * (good + 0.5))      # counts of others only grow
        if len(left):
            at = np.minimum(np.searchsorted(values[left], value), len(left) - 1)
            same = values[left][at] == value
            good += np.bincount(np.unique(left[at[same]] * n + text[same]) // n, minlength=len(good))
    found = []
    for kind, (values, bad, text, good) in known.items():
        ends = np.cumsum(bad)
        found += [(-int(bad[i]), *kind, int(values[i]), text[ends[i] - bad[i]:ends[i]])
                  for i in np.flatnonzero(bad + 0.5 > least * (good + 0.5))]
    have, begin, hold = np.zeros(label.sum(), np.int64), {8: [_head(w) for w in INSULTS]}, {}
    for _, part, size, value, holders in sorted(found, key=lambda x: x[:4]):
        out = hold if part else begin
        if any(value & int(KEEP[k]) in shorter for k, shorter in out.items() if k < size):
            continue
        if (have[holders] < enough).sum() >= 4:
            have[holders] += 1
            out.setdefault(size, []).append(value)
    return tuple({size: np.unique(np.array(values, np.uint64)) for size, values in out.items()} for out in (begin, hold))


def _logistic(x: np.ndarray, y: np.ndarray, pull: float = 0.5, steps: int = 60) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton's method, its weights pulled towards the prior ones."""
    x = np.column_stack([x, np.ones(len(x))])
    prior = np.append(PRIOR, BIAS)
    w = prior.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull * np.eye(len(w)),
                               x.T @ (p - y) + pull * (w - prior))
        w = w - np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def toxicity_scores(docs: DataFrame, model: ToxicityModel, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Score the whole text of each document.

    Returns ``doc_id`` and ``score``, 0 to 1, higher for toxic texts. Null
    and empty texts get the score of a text without matches. Repeated rows
    are scored alike; other columns are ignored.
    """
    rows = rows_of(docs, doc_id=doc_id, text=text)
    return rows.select(F.col("doc_id").cast("long"), text_score(model.scores, "text").alias("score"))


def without_toxic(docs: DataFrame, model: ToxicityModel, least: float = 0.5, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose score is below ``least``, unchanged; null texts stay."""
    return docs.where(text_score(model.scores, text) < least)
