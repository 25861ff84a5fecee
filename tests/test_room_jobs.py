"""As-of joins, time-weighted means, overlaps, level shifts, forecasts and silences on small rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random
import subprocess
import sys
from collections import defaultdict

import pytest

from tests.test_streaming import deliver
from wattgrid.functions.rooms import room_label
from wattgrid.operators.asof import latest_before
from wattgrid.plans.fleet import active_devices, hourly_active_devices
from wattgrid.plans.forecast import hourly_power_forecast
from wattgrid.plans.levels import activity_power_change_points
from wattgrid.plans.sequences import time_weighted_hourly_power
from wattgrid.sources.schemas import ACTIVITY_SCHEMA, ELECTRICITY_SCHEMA
from wattgrid.streaming.silences import alert_silences, read_silence_alerts

T = dt.datetime
START = T(2025, 3, 29, 22)
HOUR = dt.timedelta(hours=1)


def readings(rows):
    """Electricity rows from (time, power, device) and made-up other values."""
    return [(t, "x", p, d, 1.0, 230.0, 90, t or START) for t, p, d in rows]


def test_room_labels(spark):
    typed = ["Küche ", "KÜCHE", "\xa0küche\t", "", " ", None, "Büro 2", "İ"]
    df = spark.createDataFrame([(t,) for t in typed], "area string")
    assert [r[0] for r in df.select(room_label("area")).collect()] == ["küche"] * 3 + ["", "", None, "büro 2", "i̇"]


def test_latest_before_equals_a_plain_loop(spark):
    draw = random.Random(1)
    rows = [(i, draw.choice("aaab") if i % 11 else None, None if i % 13 == 0 else START + draw.randint(0, 300) * HOUR / 2)
            for i in range(300)]
    events = {(draw.choice("aac"), START + draw.randint(-60, 300) * HOUR / 2): i for i in range(80)}
    left = spark.createDataFrame(rows, "n int, key string, time timestamp_ntz").repartition(3)
    right = spark.createDataFrame([(k, t, v) for (k, t), v in events.items()] + [(None, START, -1), ("a", None, -2)],
                                  "key string, at timestamp_ntz, v int")
    got = {r.n: r.latest and r.latest.v for r in latest_before(left, right, "key", "time", "at").collect()}
    for n, key, time in rows:
        before = [(t, v) for (k, t), v in events.items() if time and k == key and t <= time]
        assert got[n] == (max(before)[1] if before else None)
    assert len(got) == len(rows)


def test_time_weighted_power_equals_a_plain_loop(spark):
    """Uneven gaps, readings across midnight and on the hour, repeats, and values that don't count."""
    draw = random.Random(2)
    rows, time = [], START
    for _ in range(200):
        time += dt.timedelta(seconds=draw.choice([0, 0.25, 40, 700, 3600, 3601, 9000, 90_000]))
        rows.append((time, draw.choice([0.0, 5.5, 80.0]), 1))
    rows += [(T(2025, 4, 20), 7.0, 2), (T(2025, 4, 20, 23, 59, 59), 9.0, 2), (T(2025, 4, 21, 0, 59, 58), 3.0, 2),
             (None, 1.0, 2), (START, None, 2), (START, math.nan, 2), (START, math.inf, 2)]
    held = defaultdict(lambda: defaultdict(float))
    for device in (1, 2):
        power = {}
        for t, p, d in rows:
            if d == device and t and p is not None and math.isfinite(p):
                power[t] = max(p, power.get(t, p))
        times = sorted(power)
        for t, following in zip(times, [*times[1:], None]):
            end = min(t + HOUR, following or t + HOUR)
            while t < end:
                hour = t.replace(minute=0, second=0, microsecond=0)
                until = min(end, hour + HOUR)
                held[device, hour][power[max(x for x in times if x <= t)]] += (until - t).total_seconds()
                t = until
    df = time_weighted_hourly_power(spark.createDataFrame(readings(rows + rows[:50]), ELECTRICITY_SCHEMA).repartition(3))
    got = {(r.device_id, r.hour): (r.mean_power, r.covered_seconds) for r in df.collect()}
    assert got.keys() == held.keys()
    for key, parts in held.items():
        total = sum(parts.values())
        assert got[key] == pytest.approx((sum(p * s for p, s in parts.items()) / total, total))


def best_segments(level):
    """Try every way to cut a series."""
    n = len(level)
    noise = sum((a - b) ** 2 for a, b in zip(level, level[1:])) / (n - 1) / 2 if n > 1 else 0
    penalty = max(3 * math.log(n) * noise, 0.001)
    ways = []
    for count in range(n):
        for cuts in itertools.combinations(range(1, n), count):
            parts = [level[a:b] for a, b in zip((0, *cuts), (*cuts, n))]
            cost = sum(sum((x - sum(p) / len(p)) ** 2 for x in p) + penalty for p in parts)
            ways.append((round(cost, 6), count, cuts))
    return [b - a for a, b in zip((0, *min(ways)[2]), (*min(ways)[2], n))]


def test_level_shifts(spark):
    draw = random.Random(3)
    series = {1: [5.0] * 9, 2: [3.0] * 5 + [40.0] * 4, 3: [1.0], 4: [1.0, 1.5] * 2 + [9.0, 9.5] * 3, 5: [0.0, 10.0, 0.0],
              **{10 + i: [draw.choice([1.0, 2.0, 30.0]) for _ in range(8)] for i in range(12)}}
    first = T(2025, 1, 1, 12)
    power = [(first + 3 * k * dt.timedelta(days=1), p, d) for d, level in series.items() for k, p in enumerate(level)]
    power += [(first, 65535.0, 1), (first, -1.0, 1), (first, math.nan, 1), (T(1970, 1, 2), 9.0, 1), (None, 9.0, 1)]
    activity = [(first + k * dt.timedelta(days=1), 1, 1, 20 if k < 15 else 90, 0, 0, 70) for k in range(30)]
    got = activity_power_change_points(spark.createDataFrame(readings(power), ELECTRICITY_SCHEMA),
                                       spark.createDataFrame(activity, ACTIVITY_SCHEMA))
    found = defaultdict(list)
    for r in got.orderBy("first_date").collect():
        found[r.source, r.device_id].append(r)
    for device, level in series.items():
        parts = found["power", device]
        assert [r.days for r in parts] == best_segments(level)
        assert parts[0].first_date == first.date() and parts[0].level == pytest.approx(sum(level[:parts[0].days]) / parts[0].days)
    assert [(r.days, r.level) for r in found["activity", 1]] == [(15, 20.0), (15, 90.0)]


def test_forecast_uses_earlier_dates_only(spark):
    draw = random.Random(4)
    rows = [(T(2025, 3, 1) + k * HOUR, 50.0 + 30 * (k % 24 > 17) + draw.gauss(0, 10), d) for k in range(20 * 24) for d in (1, 2, 3)]
    rows += [(T(2025, 3, 20, 5), 12.0, 4), (T(2024, 1, 1, 5), 33.0, 5), (T(2025, 3, 18, 7), 1.0, 5)]

    def forecasts(changed):
        df = hourly_power_forecast(spark.createDataFrame(readings(changed), ELECTRICITY_SCHEMA))
        return {(r.device_id, r.hour): r for r in df.collect()}

    got = forecasts(rows)
    assert {h.date() for _, h in got} == {dt.date(2025, 3, 14 + k) for k in range(7)}
    full = [r for r in got.values() if None not in (r.actual, r.yesterday, r.forecast)]
    assert sum(abs(r.actual - r.forecast) for r in full) < 0.9 * sum(abs(r.actual - r.yesterday) for r in full)
    assert got[4, T(2025, 3, 20, 5)].forecast is None
    assert got[5, T(2025, 3, 18, 7)].forecast == pytest.approx(33.0)
    other = forecasts([(t, p + 500 * (t.date() == dt.date(2025, 3, 17)), d) for t, p, d in rows])
    for key, row in got.items():
        if key[1].date() <= dt.date(2025, 3, 17):
            assert other[key].forecast == row.forecast
    assert any(other[k].forecast != r.forecast for k, r in got.items())


def test_active_devices_of_any_period(spark):
    draw = random.Random(6)
    rows = [(T(2025, 1, 1) + draw.randint(0, 60 * 24) * HOUR, 1.0, draw.randint(0, 40) ** 2) for _ in range(500)]
    rows += [(T(2025, 1, 15, 3), 1.0, i) for i in range(3000)]
    summaries = hourly_active_devices({"electricity": spark.createDataFrame(readings(rows + rows[:9]), ELECTRICITY_SCHEMA)})
    exact = defaultdict(set)
    for t, _, d in rows:
        day = t.date()
        for period, starts in (("day", day), ("week", day - dt.timedelta(days=day.weekday())), ("month", day.replace(day=1))):
            exact[period, starts].add(d)
    got = {(r.period, r.starts): r.devices for r in active_devices(summaries).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - len(v)) <= (0 if len(v) <= 10 else 0.05 * len(v)) for k, v in exact.items())


def test_alerts_are_raised_and_taken_back(spark, scratch):
    def alerts():
        alert_silences(spark, f"{scratch}/in/*", f"{scratch}/tables", f"{scratch}/checkpoint")
        return {(r.device_id, r.silent_since): r.alert_at for r in read_silence_alerts(spark, f"{scratch}/tables").collect()}

    def send(rows, number):
        deliver(spark, readings([(t, 1.0, d) for t, d in rows]), ELECTRICITY_SCHEMA, f"{scratch}/in", number)

    at = T(2025, 3, 29, 22, 30)
    send([(at, 1), (at, 2), (at + HOUR, 2)], 0)
    assert alerts() == {}                                           # an hour exactly is no silence
    send([(at + 5 * HOUR, 2)], 1)
    raised = {(1, at): at + HOUR, (2, at + HOUR): at + 2 * HOUR}
    assert alerts() == raised                                       # plug 1 has not reported again
    assert alerts() == raised
    send([(at + HOUR / 2, 1), (at + 100 * HOUR, 3)], 2)             # late rows, and a jump of four days
    assert alerts() == {(1, at + HOUR / 2): at + 1.5 * HOUR, (2, at + HOUR): at + 2 * HOUR,
                        (2, at + 5 * HOUR): at + 6 * HOUR}


SCRIPT = """
import sys
sys.path.append(sys.argv[1])        # this process only; Python workers don't inherit it
from wattgrid import runs
from wattgrid.session import build_session

spark = build_session("local[4]", conf={"spark.sql.shuffle.partitions": "4"})
for job in (runs.daily_room_summary, runs.activity_power_change_points):
    assert job(spark, sys.argv[2]).toArrow().num_rows > 0, job
print("all jobs ran")
"""


def test_executors_need_no_package(small_dir, tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT, root, os.path.abspath(small_dir)], cwd=tmp_path, env=env,
                          capture_output=True, text=True, timeout=600)
    assert done.stdout.strip().endswith("all jobs ran"), done.stderr[-3000:]
