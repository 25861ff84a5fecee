"""Minute buckets and full-outer alignment: boundaries, null times, empty inputs, time zones."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wattgrid.functions.time import floor_hour, floor_minute, utc_date, utc_wall_clock
from wattgrid.plans.alignment import (
    daily_power_activity_correlation,
    minute_join_coverage,
    power_activity_by_minute,
    power_activity_climate_by_minute,
    power_occupancy_by_minute_and_area,
)
from tests.test_profile import ELECTRICITY_DDL, boundary_rows

ACTIVITY_DDL = "TIMESTAMP timestamp_ntz, RAW_INTENSITY int"
T = dt.datetime


def activity_rows():
    return [(T(2024, 1, 1, 10, 0, 5), 1), (T(2024, 1, 1, 10, 0, 45), 2),
            (T(2024, 1, 1, 10, 2, 0), 9), (T(2024, 1, 2, 9, 0, 10), None), (None, 4)]


def frames(spark, electricity=True, activity=True):
    e = spark.createDataFrame(boundary_rows() if electricity else [], ELECTRICITY_DDL)
    a = spark.createDataFrame(activity_rows() if activity else [], ACTIVITY_DDL)
    return e, a


def test_power_activity_by_minute_rows_and_order(spark):
    e, a = frames(spark)
    rows = [tuple(r) for r in power_activity_by_minute(e, a).collect()]
    assert [r[0] for r in rows[:2]] == [None, None]
    assert sorted(rows[:2], key=lambda r: r[1] is None) == [(None, 3.0, None), (None, None, 4.0)]
    assert rows[2:] == [
        (T(2024, 1, 1, 10, 0), 30.0, 1.5),
        (T(2024, 1, 1, 10, 1), 30.0, None),
        (T(2024, 1, 1, 10, 2), None, 9.0),
        (T(2024, 1, 1, 23, 59), 40.0, None),
        (T(2024, 1, 2, 0, 0), -5.0, None),
        (T(2024, 1, 2, 8, 0), None, None),
        (T(2024, 1, 2, 9, 0), 7.0, None),
    ]


@pytest.mark.parametrize("with_e,with_a,count", [(True, True, 9), (True, False, 7),
                                                 (False, True, 4), (False, False, 0)])
def test_empty_inputs(spark, with_e, with_a, count):
    e, a = frames(spark, with_e, with_a)
    assert power_activity_by_minute(e, a).count() == count


def test_minute_floor_keeps_wall_clock_in_any_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(T(2024, 3, 10, 2, 30, 45, 500000),),
                                    (T(1969, 12, 31, 23, 59, 59, 500000),)], "ts timestamp_ntz")
        out = df.select(floor_minute("ts").alias("m"), floor_hour("ts").alias("h"))
        assert dict(out.dtypes) == {"m": "timestamp_ntz", "h": "timestamp_ntz"}
        rows = out.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.m for r in rows] == [T(2024, 3, 10, 2, 30), T(1969, 12, 31, 23, 59)]
    assert [r.h for r in rows] == [T(2024, 3, 10, 2, 0), T(1969, 12, 31, 23, 0)]


def test_zoned_times_are_taken_in_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.sql("SELECT TIMESTAMP'2025-01-01 23:30:00 UTC' AS ts")
        r = df.select(utc_wall_clock("ts").alias("w"), utc_date("ts").alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r.w == T(2025, 1, 1, 23, 30) and r.d == dt.date(2025, 1, 1)


def test_three_way_alignment_null_rows_per_input(spark):
    e, a = frames(spark)
    c = spark.createDataFrame([(T(2024, 1, 1, 10, 0, 10, tzinfo=dt.timezone.utc), 20.5), (None, 19.0)],
                              "timestamp timestamp, temperature double")
    rows = power_activity_climate_by_minute(e, a, c).collect()
    nulls = [r for r in rows if r.minute is None]
    assert len(nulls) == 3
    ten = [r for r in rows if r.minute == T(2024, 1, 1, 10, 0)][0]
    assert (ten.avg_power, ten.avg_raw_intensity, ten.avg_temperature) == (30.0, 1.5, 20.5)


def test_power_occupancy_null_parts_never_match(spark):
    e = spark.createDataFrame([(T(2025, 1, 1, 0, 0, 1), "a", 1.0), (T(2025, 1, 1, 0, 0, 2), None, 2.0),
                               (None, "a", 3.0)], ELECTRICITY_DDL)
    m = spark.createDataFrame([(T(2025, 1, 1, 0, 0, 30), "a", True), (T(2025, 1, 1, 0, 0, 40), "a", None),
                               (T(2025, 1, 1, 0, 0, 50), None, False), (None, "a", True)],
                              "timestamp timestamp_ntz, area string, occupancy boolean")
    rows = sorted(tuple(r) for r in power_occupancy_by_minute_and_area(e, m).collect()
                  if r.minute is not None and r.area is not None)
    assert rows == [(T(2025, 1, 1, 0, 0), "a", 1.0, 1.0)]
    assert power_occupancy_by_minute_and_area(e, m).count() == 5


def test_coverage_adds_up_to_alignment(spark):
    e, a = frames(spark)
    cov = minute_join_coverage(e, a).first()
    assert tuple(cov) == (2, 4, 1, 2)
    assert sum(cov) == power_activity_by_minute(e, a).count()


def test_correlation_rules(spark):
    base = T(2025, 1, 1, 0, 0)
    e_rows, a_rows = [], []
    for i, (p, a) in enumerate([(1.0, 2), (2.0, 4), (3.0, 6)]):
        e_rows.append((base + dt.timedelta(minutes=i), "x", p))
        a_rows.append((base + dt.timedelta(minutes=i), a))
    # day two: constant power, so no correlation
    for i in range(3):
        e_rows.append((base + dt.timedelta(days=1, minutes=i), "x", 5.0))
        a_rows.append((base + dt.timedelta(days=1, minutes=i), i))
    # day three: one pair only
    e_rows.append((base + dt.timedelta(days=2), "x", float("nan")))
    e_rows.append((base + dt.timedelta(days=2, minutes=1), "x", 1.0))
    a_rows += [(base + dt.timedelta(days=2), 1), (base + dt.timedelta(days=2, minutes=1), 1)]
    e = spark.createDataFrame(e_rows, ELECTRICITY_DDL)
    a = spark.createDataFrame(a_rows, ACTIVITY_DDL)
    got = {r.date: (r.minutes, r.correlation) for r in daily_power_activity_correlation(e, a).collect()}
    assert math.isclose(got[dt.date(2025, 1, 1)][1], 1.0)
    assert got[dt.date(2025, 1, 2)] == (3, None)
    assert got[dt.date(2025, 1, 3)] == (1, None)


def test_alignment_is_a_single_shuffle(spark, medium_dir):
    e = spark.read.parquet(f"{medium_dir}/electricity.parquet")
    a = spark.read.parquet(f"{medium_dir}/activity_sample.parquet")
    plan = power_activity_by_minute(e, a, sort=False)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "SortMergeJoin" not in plan


def test_arrival_delay_ignores_daylight_saving(spark):
    from wattgrid.plans.power import arrival_seconds

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(T(2024, 3, 10, 1, 30), T(2024, 3, 10, 3, 30)),
                                    (T(2024, 11, 3, 0, 30), T(2024, 11, 3, 2, 30)),
                                    (T(2024, 3, 10, 2, 30), T(2024, 3, 10, 4, 30)),
                                    (None, T(2024, 1, 1))],
                                   "timestamp timestamp_ntz, received_at timestamp_ntz")
        rows = [tuple(r) for r in arrival_seconds(df).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows == [(dt.date(2024, 3, 10), 7200.0), (dt.date(2024, 11, 3), 7200.0),
                    (dt.date(2024, 3, 10), 7200.0), (None, None)]


def _minute_of(ts):
    return None if ts is None else ts.replace(second=0, microsecond=0)


times = st.one_of(st.none(), st.datetimes(min_value=T(2025, 1, 1), max_value=T(2025, 1, 1, 0, 20)))


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(times, st.one_of(st.none(), st.floats(-10, 10, allow_nan=False))),
                max_size=25),
       st.lists(st.tuples(times, st.one_of(st.none(), st.integers(0, 255))), max_size=25))
def test_aligned_minutes_are_the_union_of_both_inputs(spark, power_rows, activity_rows_):
    e = spark.createDataFrame([(t, "a", p) for t, p in power_rows], ELECTRICITY_DDL)
    a = spark.createDataFrame(activity_rows_, ACTIVITY_DDL)
    rows = power_activity_by_minute(e, a).collect()
    minutes = [r.minute for r in rows if r.minute is not None]
    assert len(minutes) == len(set(minutes))
    assert set(minutes) == ({_minute_of(t) for t, _ in power_rows if t is not None}
                            | {_minute_of(t) for t, _ in activity_rows_ if t is not None})
    null_inputs = (any(t is None for t, _ in power_rows)
                   + any(t is None for t, _ in activity_rows_))
    assert sum(1 for r in rows if r.minute is None) == null_inputs
    for r in rows:
        if r.minute is None:
            continue
        ps = [p for t, p in power_rows if _minute_of(t) == r.minute and p is not None]
        assert (r.avg_power is None) if not ps else math.isclose(r.avg_power, sum(ps) / len(ps),
                                                                   rel_tol=1e-9, abs_tol=1e-9)
