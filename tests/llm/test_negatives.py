"""Integer products are exact, and hard negatives equal those of plain loops."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wattgrid.llm import negatives, strassen
from wattgrid.llm.negatives import hard_negatives


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 21), st.integers(0, 21), st.integers(0, 21), st.sampled_from([3, 1000, 1 << 29]), st.integers(0, 99))
def test_products_are_exact(rows, inner, columns, most, seed):
    draw = np.random.default_rng(seed)
    a, b = draw.integers(-most, most, (rows, inner)), draw.integers(-most, most, (inner, columns))
    before, strassen.SMALLEST = strassen.SMALLEST, 2
    try:
        assert strassen.product(a, b).tolist() == (a @ b).tolist()
    finally:
        strassen.SMALLEST = before


def vectors():
    """Made-up vectors: clusters, copies, ties, two lengths, and components that are null, infinite or NaN."""
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(4, 6))
    rows = [(i, (centres[i % 4] + draw.normal(size=6) / 2).tolist(), i % 3) for i in range(240)]
    rows += [(1000 + i, rows[8][1], i % 3) for i in range(60)]
    rows += [(2000, [1.0] * 9, 0), (2010, [0.5, 0.5], 1), (2020, [], 0), (2030, [math.nan] + [1.0] * 5, 1), (2040, None, 1),
             (2050, [1.0, None, 2.0], 1), (2060, [1.0, math.inf], 2), (2070, [1.0] * 6, None), (None, [1.0] * 6, 1),
             (2080, [0.0] * 6, 2), (0, rows[0][1], 0)]
    return rows


def expected(rows, every, positives=5, negatives=10):
    sound = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
             if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, label, own in sound:
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(own, v)), i, other == label) for i, other, v in sound if i != anchor)
        for p, positive, _ in [x for x in scored if x[2]][:positives]:
            near = [(n, i) for n, i, same in scored if not same and -30 * p <= -100 * n <= -90 * p][:negatives]
            out += [(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("values", [1 << 20, 60])
def test_equals_plain_loops(spark, monkeypatch, values):
    monkeypatch.setattr(negatives, "GROUP_VALUES", values)
    monkeypatch.setattr(negatives, "TILE", (3, 50))
    rows = vectors()
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id int, embedding array<double>, label int, rank string, score int")
    got = hard_negatives(table.repartition(3), F.col("vec_id") % 40 == 0)
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, 40)
    assert hard_negatives(table.limit(0), F.col("vec_id") % 40 == 0).count() == 0
