"""Profiles: nearest-index percentiles, NaN and null rules, exactness against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wattgrid.operators.profile import approx_profile, exact_profile
from wattgrid.plans.power import daily_power_profile, power_profile_by_area
from wattgrid.plans.profiles import daily_activity_profile

ELECTRICITY_DDL = "timestamp timestamp_ntz, area string, power double"


def nearest(values, q):
    """Brute-force nearest-index percentile: sort (NaN last), take round((n-1)*q)."""
    vals = sorted((v for v in values if v is not None),
                  key=lambda v: (math.isnan(v), v if not math.isnan(v) else 0.0))
    if not vals:
        return None
    idx = int(Decimal(repr((len(vals) - 1) * q)).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return vals[idx]


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)


def boundary_rows():
    t = dt.datetime
    return [
        (t(2024, 1, 1, 10, 0, 0), "kitchen", 10.0),
        (t(2024, 1, 1, 10, 0, 59, 999999), "kitchen", 20.0),
        (t(2024, 1, 1, 10, 1, 0), "kitchen", 30.0),
        (t(2024, 1, 1, 23, 59, 59, 999999), "kitchen", 40.0),
        (t(2024, 1, 1, 10, 0, 30), "office", 60.0),
        (t(2024, 1, 1, 10, 0, 30), "office", None),
        (t(2024, 1, 2, 0, 0, 0), "kitchen", -5.0),
        (t(2024, 1, 2, 8, 0, 0), "garage", None),
        (t(2024, 1, 2, 9, 0, 0), None, 7.0),
        (None, "office", 3.0),
    ]


def test_daily_profile_boundaries_and_null_keys(spark):
    df = spark.createDataFrame(boundary_rows(), ELECTRICITY_DDL)
    got = {(r.timestamp, r.area): tuple(r)[2:] for r in daily_power_profile(df).collect()}
    d = dt.date
    expected = {
        (None, "office"): (3, 3, 3, 3, 3, 3),
        (d(2024, 1, 1), "kitchen"): (10, 25, 40, 40, 30, 10),
        (d(2024, 1, 1), "office"): (60, 60, 60, 60, 60, 60),
        (d(2024, 1, 2), None): (7, 7, 7, 7, 7, 7),
        (d(2024, 1, 2), "garage"): (None,) * 6,
        (d(2024, 1, 2), "kitchen"): (-5, -5, -5, -5, -5, -5),
    }
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert all(same(a, None if b is None else float(b)) for a, b in zip(got[k], v)), k


@pytest.mark.parametrize("n,p95,p50,p05", [(2, 2, 2, 1), (4, 4, 3, 1), (6, 6, 4, 1),
                                           (11, 11, 6, 2), (31, 30, 16, 3)])
def test_quantile_ties_follow_nearest_index(spark, n, p95, p50, p05):
    df = spark.createDataFrame([("g", float(v)) for v in range(1, n + 1)], "k string, v double")
    row = exact_profile(df, ["k"], "v").first()
    assert (row.p95, row.p50, row.p05) == (p95, p50, p05)


def test_nan_rules(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", float("nan")),
                                ("b", float("nan"))], "k string, v double")
    rows = {r.k: r for r in exact_profile(df, ["k"], "v").collect()}
    a, b = rows["a"], rows["b"]
    assert (a.min, a.max, a.p50, a.p05) == (1.0, 2.0, 2.0, 1.0)
    assert math.isnan(a.mean) and math.isnan(a.p95)
    assert all(math.isnan(x) for x in (b.min, b.mean, b.max, b.p95, b.p50, b.p05))


def test_integer_values_keep_integer_min_max(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 0, 1), 1, 5), (dt.datetime(2025, 1, 1, 0, 2), 1, 7),
                                (dt.datetime(2025, 1, 1, 0, 3), 1, None)],
                               "TIMESTAMP timestamp_ntz, DEVICE_ID bigint, RAW_INTENSITY int")
    out = daily_activity_profile(df)
    types = dict(out.dtypes)
    assert types["min"] == "int" and types["max"] == "int" and types["p50"] == "double"
    r = out.first()
    assert (r.min, r.max, r.mean, r.p50) == (5, 7, 6.0, 7.0)


def test_integer_power_is_widened(spark):
    df = spark.createDataFrame([("x", 3), ("x", 4)], "area string, power int")
    r = power_profile_by_area(df).first()
    assert (r.min, r.mean, r.max) == (3.0, 3.5, 4.0)


def test_empty_input_gives_no_rows(spark):
    df = spark.createDataFrame([], ELECTRICITY_DDL)
    assert daily_power_profile(df).count() == 0


def test_session_time_zone_does_not_move_dates(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 45), "a", 1.0),
                                    (dt.datetime(2024, 11, 3, 23, 59, 59), "a", 2.0)],
                                   ELECTRICITY_DDL)
        dates = sorted(r.timestamp for r in daily_power_profile(df).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert dates == [dt.date(2024, 3, 10), dt.date(2024, 11, 3)]


values = st.one_of(st.none(), st.just(float("nan")),
                   st.integers(-5, 5).map(float), st.floats(-1e6, 1e6, allow_nan=False))


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), values), max_size=60),
       st.integers(1, 6))
def test_exact_profile_equals_brute_force(spark, rows, slices):
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r for r in exact_profile(df, ["k"], "v", slices=slices).collect()}
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    assert set(got) == set(groups)
    for k, vs in groups.items():
        r = got[k]
        for name, q in (("p95", 0.95), ("p50", 0.5), ("p05", 0.05)):
            assert same(getattr(r, name), nearest(vs, q)), (k, name, vs)
        finite = [v for v in vs if v is not None and not math.isnan(v)]
        nonnull = [v for v in vs if v is not None]
        if finite:
            assert r.min == min(finite) and r.max == max(finite)
        # order of the finite statistics
        if finite and len(finite) == len(nonnull):
            assert r.min <= r.p05 <= r.p50 <= r.p95 <= r.max


def test_hot_group_is_split_across_slices(spark):
    # One group holds most of the values: the answer must not depend on how
    # many slices its values are spread over.
    rng = random.Random(7)
    rows = [("hot", float(rng.randint(0, 5000))) for _ in range(20000)]
    rows += [(f"cold{i}", float(rng.randint(0, 50))) for i in range(300) for _ in range(3)]
    df = spark.createDataFrame(rows, "k string, v double")
    one = {r.k: tuple(r) for r in exact_profile(df, ["k"], "v", slices=1).collect()}
    many = {r.k: tuple(r) for r in exact_profile(df, ["k"], "v", slices=16).collect()}
    assert one == many
    hot = sorted(v for k, v in rows if k == "hot")
    assert many["hot"][4] == nearest(hot, 0.95)


def test_approx_profile_within_one_percent_of_rank(spark):
    rng = random.Random(3)
    rows = [(f"g{g}", float(rng.randint(0, 10 ** 6))) for g in range(4)
            for _ in range([5, 150, 2000, 30000][g])]
    rows += [("g1", float("nan"))] * 3 + [("g4", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r for r in approx_profile(df, ["k"], "v").collect()}
    assert got["g4"].p50 is None
    for k in ("g0", "g1", "g2", "g3"):
        vals = sorted((v for kk, v in rows if kk == k),
                      key=lambda v: (math.isnan(v), v if not math.isnan(v) else 0))
        n = len(vals)
        for name, q in (("p95", 0.95), ("p50", 0.5), ("p05", 0.05)):
            target = int(Decimal(repr((n - 1) * q)).quantize(Decimal(1), rounding=ROUND_HALF_UP)) + 1
            got_v = getattr(got[k], name)
            positions = [i + 1 for i, v in enumerate(vals) if same(v, got_v)]
            assert positions, (k, name)
            assert min(abs(p - target) for p in positions) <= 0.01 * n, (k, name)


def read_schemas(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"ReadSchema: (struct<[^>]*>)", plan)


def test_profile_plan_stays_in_the_jvm_and_reads_pinned_counts(spark, medium_dir):
    df = spark.read.parquet(f"{medium_dir}/electricity.parquet")
    out = daily_power_profile(df)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "MapInPandas" not in plan
    # after the counts are pinned, the raw table is not scanned again
    assert not read_schemas(out), plan
    assert "ExistingRDD" in plan


def test_minute_plans_prune_columns(spark, medium_dir):
    from wattgrid.plans.alignment import power_by_minute
    df = spark.read.parquet(f"{medium_dir}/electricity.parquet")
    schemas = read_schemas(power_by_minute(df))
    assert schemas == ["struct<timestamp:timestamp_ntz,power:double>"]


def test_exact_profile_does_not_depend_on_planner_settings(spark):
    rng = random.Random(13)
    rows = [(f"k{rng.randint(0, 40)}", float(rng.randint(0, 300))) for _ in range(6000)]
    rows += [("hot", float(rng.randint(0, 3000))) for _ in range(6000)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(6)
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    settings = [
        {},
        {"spark.sql.adaptive.enabled": "false"},
        {"spark.sql.adaptive.localShuffleReader.enabled": "false"},
        {"spark.sql.exchange.reuse": "false"},
        {"spark.sql.autoBroadcastJoinThreshold": "-1"},
    ]
    for conf in settings:
        before = {key: spark.conf.get(key) for key in conf}
        for key, value in conf.items():
            spark.conf.set(key, value)
        try:
            got = {r.k: r for r in exact_profile(df, ["k"], "v", slices=7).collect()}
        finally:
            for key, value in before.items():
                spark.conf.set(key, value)
        for k, vs in groups.items():
            for name, q in (("p95", 0.95), ("p50", 0.5), ("p05", 0.05)):
                assert same(getattr(got[k], name), nearest(vs, q)), (conf, k, name)
