"""Anomaly scores, load clusters and latest samples: brute force, held-out shapes, round trips."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import statistics

from pyspark.sql import functions as F

from wattgrid.plans.anomalies import power_anomaly_scores
from wattgrid.plans.samples import latest_samples, sync_order
from wattgrid.sources.schemas import ACTIVITY_SCHEMA, ACTIVITY_SYNC_SCHEMA
from wattgrid.streaming import read_upserted, upsert_activity_samples
from wattgrid.streaming.continuous import read_synced, upsert_synced_samples

T = dt.datetime
DDL = "timestamp timestamp_ntz, area string, power double, device_id bigint"


def nearest_median(values):
    vals = sorted(values)
    return vals[int(math.floor((len(vals) - 1) * 0.5 + 0.5))]


def test_anomaly_scores_equal_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for device in (1, 2):
        for day in range(10):
            for hour in (3, 19):
                base = 5.0 if hour == 3 else 120.0
                rows.append((T(2025, 1, 1 + day, hour, rng.randint(0, 59)), "a",
                             base + rng.choice([-1.0, 0.0, 1.0, 2.0]), device))
    rows.append((T(2025, 1, 20, 3, 5), "a", 65535.0, 1))       # a stuck reading
    rows.append((T(2025, 1, 20, 3, 6), "a", float("nan"), 1))
    rows.append((T(2025, 1, 20, 3, 7), "a", None, 2))
    rows.append((None, "a", 4.0, 2))
    df = spark.createDataFrame(rows, DDL)
    out = {(r.timestamp, r.device_id, r.power if r.power is None or not math.isnan(r.power) else "nan"): r
           for r in power_anomaly_scores(df).collect()}
    assert len(out) == len(rows)
    groups = {}
    for ts, _, p, d in rows:
        if ts is not None and p is not None and not math.isnan(p):
            groups.setdefault((d, ts.hour), []).append(p)
    for (ts, _, p, d) in rows:
        r = out[(ts, d, p if p is None or not math.isnan(p) else "nan")]
        if ts is None or p is None or math.isnan(p):
            assert r.score is None and r.is_anomaly is False
            continue
        vals = groups[(d, ts.hour)]
        med = nearest_median(vals)
        mad = nearest_median([abs(v - med) for v in vals])
        spread = mad / 0.6745 if mad > 0 else statistics.fmean(abs(v - med) for v in vals) / 0.7979
        assert math.isclose(r.score, (p - med) / spread, rel_tol=1e-9)
        assert r.is_anomaly == (abs((p - med) / spread) > 3.5)
    stuck = out[(T(2025, 1, 20, 3, 5), 1, 65535.0)]
    assert stuck.is_anomaly


def test_latest_sample_wins_in_stream_and_batch(spark, scratch):
    base = T(2025, 1, 1, 8, 0)
    first = [(base, 1, 1, 10, 5, 1, 70), (base + dt.timedelta(minutes=1), 1, 1, 11, 5, 1, 71),
             (None, 2, 2, 1, 0, 0, 0)]
    # re-synced: same device and minute, new values; one sample off the whole minute
    second = [(base + dt.timedelta(seconds=20), 1, 1, 99, 9, 1, 80), (None, 2, 2, 2, 0, 0, 0)]
    for i, part in enumerate([first, second]):
        spark.createDataFrame(part, ACTIVITY_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/b{i}")
        upsert_activity_samples(spark, f"{scratch}/in/*", f"{scratch}/t", f"{scratch}/c")
    got = sorted((tuple(r) for r in read_upserted(spark, f"{scratch}/t").collect()),
                 key=lambda r: (r[0] is not None, r[0] or base, r[2], r[4]))
    assert [(r[0], r[2], r[4]) for r in got] == [        # samples without a time are all kept
        (None, 2, 1), (None, 2, 2), (base, 1, 99), (base + dt.timedelta(minutes=1), 1, 11)]
    both = spark.createDataFrame(first + second, ACTIVITY_SCHEMA)
    order = F.monotonically_increasing_id()
    batch = sorted((tuple(r) for r in latest_samples(both.coalesce(1), order).collect()),
                   key=lambda r: (r[0] is not None, r[0] or base, r[2], r[4]))
    assert batch == got


def test_sample_order_ignores_file_times(spark, scratch):
    from wattgrid.plans.samples import file_arrival_order

    for i in range(4):
        row = (T(2025, 1, 1, 8), 1, 1, i, 0, 0, 0)
        path = f"{scratch}/in/delivery-{i}"
        spark.createDataFrame([row], ACTIVITY_SCHEMA).coalesce(1).write.parquet(path)
        for file in os.listdir(path):
            os.utime(f"{path}/{file}", (1e9 - i, 1e9 - i))
    got = latest_samples(spark.read.schema(ACTIVITY_SCHEMA).parquet(f"{scratch}/in/*"), file_arrival_order())
    assert [r.RAW_INTENSITY for r in got.collect()] == [3]


def test_order_of_deliveries_does_not_matter(spark, scratch):
    base, rows = T(2025, 1, 1, 8), []
    for i in range(60):                     # made-up samples: minutes synced again, some twice in one sync
        rows.append((base + dt.timedelta(minutes=i % 9, seconds=i % 2), 1, 1, i * 7 % 50, i, 1, 70,
                     base + dt.timedelta(days=i * 5 % 7)))
    rows += [(None, 2, 2, 5, 1, 0, 0, base)] * 2
    results = []
    for name, order in (("a", rows), ("b", rows[::-1])):
        for k in range(3):
            (spark.createDataFrame(order[k::3], ACTIVITY_SYNC_SCHEMA).coalesce(1)
             .write.parquet(f"{scratch}/{name}/in/{k}"))
            upsert_synced_samples(spark, f"{scratch}/{name}/in/*", f"{scratch}/{name}/t", f"{scratch}/{name}/c")
        results.append(sorted(map(str, read_synced(spark, f"{scratch}/{name}/t").collect())))
    whole = spark.createDataFrame(rows, ACTIVITY_SYNC_SCHEMA)
    latest = latest_samples(whole, sync_order(), F.monotonically_increasing_id())
    assert results[0] == results[1] == sorted(map(str, latest.collect()))
    assert len(results[0]) == 9 + 2


def test_daily_steps_count_each_minute_once(spark, medium_dir):
    import pyarrow.parquet as pq

    from wattgrid import runs

    got = {(r.date, r.USER_ID): (r.devices, r.minutes, r.steps)
           for r in runs.daily_steps_by_wearer(spark, medium_dir).collect()}
    table = pq.read_table(f"{medium_dir}/activity_sync.parquet").to_pylist()
    values = ("SYNCED_AT", "RAW_INTENSITY", "STEPS", "RAW_KIND", "HEART_RATE", "USER_ID", "TIMESTAMP")
    table.sort(key=lambda row: [(row[c] is not None, row[c] if row[c] is not None else 0) for c in values])
    latest = {}
    for i, row in enumerate(table):        # the latest sync wins, then the greater values
        ts = row["TIMESTAMP"]
        minute = ts.replace(second=0, microsecond=0) if ts is not None else None
        latest[(row["DEVICE_ID"], minute, None if ts is not None else i)] = row
    expected = {}
    for (device, minute, _), row in latest.items():
        key = (minute.date() if minute else None, row["USER_ID"])
        devices, minutes, steps = expected.get(key, (set(), 0, 0))
        devices.add(device)
        expected[key] = (devices, minutes + 1, steps + (row["STEPS"] or 0))
    assert got == {k: (len(d), m, s) for k, (d, m, s) in expected.items()}
