"""Approximate jobs stay within their stated error bounds on the sample tables."""

from __future__ import annotations

import math
import os
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.compare import duckdb_rows
from wattgrid import runs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_devices_error_bound(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = {(r.date, r.area): r.devices
           for r in runs.approx_distinct_devices_by_area_day(spark, folder).collect()}
    _, exact = duckdb_rows(folder, 'SELECT CAST("timestamp" AS DATE), area, count(DISTINCT device_id) '
                                   "FROM electricity GROUP BY 1, 2")
    assert len(got) == len(exact)
    within = 0
    for d, a, n in exact:
        est = got[(d, a)]
        if n <= 10:
            assert est == n
        assert abs(est - n) <= 0.10 * n + 1
        within += abs(est - n) <= max(1, 0.05 * n)
    assert within >= 0.99 * len(exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_profile_rank_error(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = {(r.timestamp, r.area): r for r in runs.daily_power_profile_approx(spark, folder).collect()}
    exact = {(r.timestamp, r.area): r for r in runs.daily_power_profile(spark, folder).collect()}
    _, lists = duckdb_rows(folder, 'SELECT CAST("timestamp" AS DATE), area, '
                                   "list(power ORDER BY power) FILTER (WHERE power IS NOT NULL) "
                                   "FROM electricity GROUP BY 1, 2")
    assert set(got) == set(exact)
    for d, a, vals in lists:
        r = got[(d, a)]
        e = exact[(d, a)]
        for name in ("min", "max", "mean"):
            x, y = getattr(r, name), getattr(e, name)
            assert (x is None and y is None) or (math.isnan(x) and math.isnan(y)) or \
                math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
        if not vals:
            assert r.p50 is None
            continue
        n = len(vals)
        for name, q in (("p95", 0.95), ("p50", 0.5), ("p05", 0.05)):
            target = int(Decimal(repr((n - 1) * q)).quantize(Decimal(1), rounding=ROUND_HALF_UP)) + 1
            v = getattr(r, name)
            positions = [i + 1 for i, x in enumerate(vals)
                         if (math.isnan(v) and math.isnan(x)) or x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n, (d, a, name)
