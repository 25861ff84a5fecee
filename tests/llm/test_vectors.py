"""Near-duplicate vectors: recall, and work that grows with the number of vectors."""

import numpy as np
import pyarrow as pa
import pytest

from wattgrid.llm.lattice import _cells, cell_width, similar_vectors, tables_needed


def pairs_at(cosine, pairs, length, seed):
    """Made-up vectors: each of the first ``pairs`` has a partner at ``cosine``, all else is unrelated."""
    draw = np.random.default_rng(seed)
    a, b = draw.normal(size=(2, pairs, length))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    return a, cosine * a + np.sqrt(1 - cosine ** 2) * b


@pytest.mark.parametrize("length", [16, 300])
def test_recall_of_pairs_just_above_the_threshold(spark, length):
    a, b = pairs_at(0.9001, 1000, length, 5)
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([a, b]))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in similar_vectors(table).collect()}
    every = np.concatenate([a, b])
    true = (every @ every.T >= 0.9).sum(1) - 1
    assert sum(got.values()) >= 0.95 * true.sum()
    assert all(got[i] <= true[i] for i in got)


def compared(count):
    """How many pairs of ``count`` unrelated vectors meet in a cell, and how many tables there are."""
    width = cell_width(count, 5)
    tables = tables_needed(width, 5, 0.9, 0.99)
    vectors = np.random.default_rng(1).normal(size=(count, 64))
    batch = pa.RecordBatch.from_arrays(
        [pa.array(np.arange(count)), pa.array(list(vectors), pa.list_(pa.float64()))], ["first", "vector"])
    cells = np.concatenate([b.column("cell").to_numpy() for b in _cells(iter([batch]), tables, 5, width, 0)])
    sizes = np.unique(cells, return_counts=True)[1]
    return (sizes * (sizes - 1) // 2).sum(), tables


def test_compared_pairs_grow_with_the_vectors():
    few, tables = compared(4000)
    many, more_tables = compared(16000)
    assert many / few < 4 * 1.6        # all pairs would be 16 times as many
    assert tables <= more_tables <= 2 * tables
