"""Text quality by supervised subword embeddings.

A text is the average of learned vectors of its words, plus the average of
those of its character n-grams, plus the vector of how repetitive it is; a
softmax layer turns the sum into class probabilities. Vectors are found by
hash, so any word has one. Training is stochastic gradient descent in numpy
on a bounded sample of labelled texts. For scoring, each vector is folded
into the one number it adds to the difference of the two classes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.llm.batches import rows_of, slices, text_score
from wattgrid.llm.samples import labelled_sample
from wattgrid.llm.words import multipliers, split_words, text_bytes, window_hashes

BUCKETS = 1 << 17       # vectors of words, and as many of n-grams
LEVELS = 16             # vectors of repetitiveness
CHARACTERS = (3, 4)     # n-gram lengths in bytes


@dataclass
class QualityModel:
    """What each word, n-gram and repetition level adds to the score, before the softmax."""

    words: np.ndarray
    grams: np.ndarray
    levels: np.ndarray
    bias: float = 0.0

    def scores(self, texts: pa.Array) -> np.ndarray:
        total = np.full(len(texts), self.bias) + self.levels[_levels(texts)]
        for table, (at, first) in ((self.words, _word_buckets(texts)), (self.grams, _gram_buckets(texts))):
            sums = np.concatenate([[0.0], np.cumsum(table[at], dtype=np.float64)])
            total += (sums[first[1:]] - sums[first[:-1]]) / np.maximum(np.diff(first), 1)
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return (words.hashes() & np.uint64(BUCKETS - 1)).astype(np.int32), words.first


def _gram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte n-grams of each text; those that run into the next text are left out."""
    data, at = text_bytes(texts)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    loads = np.ndarray((len(data),), "<u4", padded, strides=(1,))
    out = np.empty((len(data), len(CHARACTERS)), np.int32)
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)
    for k, (size, by) in enumerate(zip(CHARACTERS, (0x9E3779B1, 0x85EBCA6B))):
        keep = np.uint32((1 << (8 * size)) - 1)
        out[:, k] = ((loads & keep) * np.uint32(by)) >> shift
    inside = np.ones(len(data), bool)
    for back in range(1, max(CHARACTERS)):
        ends = at[1:] - back
        inside[ends[ends >= at[:-1]]] = False
    return out[inside].ravel(), np.concatenate([[0], np.cumsum(inside)])[at] * len(CHARACTERS)


def _levels(texts: pa.Array) -> np.ndarray:
    """How repetitive each text is: the share of its word pairs that are new, in steps."""
    words = split_words(texts, lower=True)
    pairs = window_hashes(words.hashes(), 2, 2)
    out = np.zeros(len(texts), np.int64)
    for i, (a, b) in enumerate(zip(words.first, words.first[1:] - 1)):
        if b > a:
            own = np.sort(pairs[a:b])
            new = 1 + np.count_nonzero(own[1:] != own[:-1])
            out[i] = 1 + (LEVELS - 2) * new // (b - a)
    return out


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = 6_000, size: int = 8, epochs: int = 4, rate: float = 0.5,
                batch: int = 16, seed: int = 1, characters: int = 20_000_000) -> QualityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, and ``label`` 1 for good texts).

    At most ``rows`` labelled documents are used, whole, and fewer if they hold more than about
    ``characters`` in all; the rarer label may then fill half of that. Without any, every text
    scores one half; the order of training follows from ``seed``.
    """
    sample, shift = labelled_sample(docs, labels, rows, characters)
    label = sample.column("label").to_numpy()
    n = len(label)
    start = (multipliers((2 * BUCKETS + LEVELS) * size, seed) >> np.uint64(11)).astype(np.float64) / (1 << 53) - 0.5
    vectors = (start.reshape(-1, size) / size).astype(np.float32)
    layer, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    if n:
        bias[:] = np.log((np.bincount(label, minlength=2) + 1) / (n + 2))
    features = []
    for part in slices(sample.to_batches(), "text") if n else ():
        texts = part.column("text")
        groups = (_word_buckets(texts), _gram_buckets(texts))
        for i, level in enumerate(_levels(texts)):
            ids, share = [np.array([2 * BUCKETS + level])], [np.ones(1, np.float32)]
            for k, (at, first) in enumerate(groups):
                own, count = np.unique(at[first[i]:first[i + 1]], return_counts=True)
                ids.append(own + k * BUCKETS)
                share.append((count / max(count.sum(), 1)).astype(np.float32))
            features.append((np.concatenate(ids).astype(np.int32), np.concatenate(share)))
    order = np.argsort(multipliers(n, seed))
    steps = max(epochs * n, 20_000) if n else 0
    for k in range(0, steps, batch):
        step = rate * (1 - k / steps)
        chosen = order[np.arange(k, min(k + batch, steps)) % n]
        means = np.stack([features[i][1] @ vectors[features[i][0]] for i in chosen])
        logits = means @ layer + bias
        wrong = np.exp(logits - logits.max(1, keepdims=True))
        wrong /= wrong.sum(1, keepdims=True)
        wrong[np.arange(len(chosen)), label[chosen]] -= 1
        back = wrong @ layer.T
        layer -= step * means.T @ wrong / len(chosen)
        bias -= step * wrong.mean(0)
        for i, b in zip(chosen, back):     # the shares make single steps small; vectors learn faster
            ids, share = features[i]
            vectors[ids] -= (10 * step * share / share.max())[:, None] * b / len(chosen)
    adds = vectors @ (layer[:, 1] - layer[:, 0])
    return QualityModel(adds[:BUCKETS], adds[BUCKETS:2 * BUCKETS], adds[2 * BUCKETS:],
                        float(bias[1] - bias[0]) + shift if n else 0.0)


def quality_scores(docs: DataFrame, model: QualityModel, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Score the whole text of each document.

    Returns ``doc_id`` and ``score``, 0 to 1, higher for better texts. Null
    and empty texts get the score of a text without words. Repeated rows are
    scored alike; other columns are ignored.
    """
    rows = rows_of(docs, doc_id=doc_id, text=text)
    return rows.select(F.col("doc_id").cast("long"), text_score(model.scores, "text").alias("score"))
