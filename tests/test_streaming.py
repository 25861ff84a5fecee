"""Streaming jobs equal their batch counterparts after late, null-time and one-sided arrivals."""

from __future__ import annotations

import datetime as dt
import glob
import os
import re

import pytest

from tests.compare import assert_same_rows
from tests.test_alignment import ACTIVITY_DDL, activity_rows
from tests.test_profile import boundary_rows
from wattgrid.plans import assets
from wattgrid.plans.alignment import activity_by_minute, power_activity_by_minute, power_by_minute
from wattgrid.plans.power import daily_power_profile, deduplicated_readings
from wattgrid.sources import keys as K
from wattgrid.sources import versions
from wattgrid.sources.folder import warehouse
from wattgrid.sources.schemas import ACTIVITY_SCHEMA, ELECTRICITY_SCHEMA
from wattgrid.streaming import (
    deduplicate_electricity,
    ingest_electricity,
    maintain_minute_means,
    read_deduplicated,
    read_ingested,
    read_minute_means,
    refresh_power_and_activity,
    refresh_power_profile,
)

T = dt.datetime


def electricity_rows():
    """The boundary rows with the eight source columns, plus a repeated delivery."""
    rows = []
    for i, (ts, area, power) in enumerate(boundary_rows()):
        rows.append((ts, area, power, i % 3, 1.0, 230.0, 100, T(2024, 2, 1, 0, 0, i)))
    rows.append(rows[0][:-1] + (T(2024, 2, 2),))          # re-delivered later
    rows.append(rows[1][:-1] + (T(2024, 1, 31),))          # re-delivered with an earlier arrival
    rows.append((T(2024, 1, 1, 10, 0, 2), "kitchen", float("nan"), 0, 1.0, 230.0, 100, T(2024, 2, 3)))
    return rows


def deliver(spark, rows, schema, folder, seq):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/arrival-{seq:03d}")


def stored_files(folder):
    return sorted((p, os.path.getmtime(p)) for p in glob.glob(f"{folder}/**/*.parquet", recursive=True))


def test_profile_refresh_equals_batch_after_late_rows_and_restarts(spark, scratch):
    rows = electricity_rows()
    # late arrivals first, null timestamps in the middle, a batch touching old dates last
    order = [rows[6:9], rows[9:10] + rows[0:2], rows[2:6] + rows[10:]]
    incoming, state = f"{scratch}/in", f"{scratch}/state"
    outputs = warehouse(f"{scratch}/wh")
    for i, part in enumerate(order):
        deliver(spark, part, ELECTRICITY_SCHEMA, incoming, i)
        refresh_power_profile(spark, f"{incoming}/*", outputs, state)
        so_far = spark.createDataFrame([r for p in order[:i + 1] for r in p], ELECTRICITY_SCHEMA)
        assert_same_rows([tuple(r) for r in assets.read_power_profile(spark, outputs).collect()],
                         [tuple(r) for r in daily_power_profile(so_far).collect()])
    table = outputs.path(K.POWER_BY_AREA_AND_DATE)
    before = stored_files(table)
    refresh_power_profile(spark, f"{incoming}/*", outputs, state)      # nothing new arrived
    assert stored_files(table) == before


def test_minute_refresh_with_one_sided_arrivals(spark, scratch):
    e_rows, a_rows = electricity_rows(), activity_rows()
    e_in, a_in, state = f"{scratch}/e", f"{scratch}/a", f"{scratch}/state"
    outputs = warehouse(f"{scratch}/wh")
    deliver(spark, e_rows[:5], ELECTRICITY_SCHEMA, e_in, 0)
    deliver(spark, [], ACTIVITY_SCHEMA, a_in, 0)
    refresh_power_and_activity(spark, f"{e_in}/*", f"{a_in}/*", outputs, state)
    deliver(spark, [(t, 7, 7, v, 0, 0, 0) for t, v in a_rows], ACTIVITY_SCHEMA, a_in, 1)
    refresh_power_and_activity(spark, f"{e_in}/*", f"{a_in}/*", outputs, state)
    deliver(spark, e_rows[5:], ELECTRICITY_SCHEMA, e_in, 1)
    refresh_power_and_activity(spark, f"{e_in}/*", f"{a_in}/*", outputs, state)
    e = spark.createDataFrame(e_rows, ELECTRICITY_SCHEMA)
    a = spark.createDataFrame(a_rows, ACTIVITY_DDL)
    assert_same_rows([tuple(r) for r in assets.read_power_and_activity(spark, outputs).collect()],
                     [tuple(r) for r in power_activity_by_minute(e, a).collect()])


def test_minute_means_stream_equals_batch(spark, scratch):
    rows = electricity_rows()
    incoming = f"{scratch}/in"
    for i, part in enumerate([rows[8:], rows[:4], rows[4:8]]):
        deliver(spark, part, ELECTRICITY_SCHEMA, incoming, i)
        maintain_minute_means(spark, f"{incoming}/*", ELECTRICITY_SCHEMA, "timestamp", "power",
                              "avg_power", f"{scratch}/table", f"{scratch}/ckpt")
    batch = power_by_minute(spark.createDataFrame(rows, ELECTRICITY_SCHEMA))
    assert_same_rows([tuple(r) for r in read_minute_means(spark, f"{scratch}/table", "avg_power").collect()],
                     [tuple(r) for r in batch.collect()])
    acts = [(t, 1, 1, v, 0, 0, 0) for t, v in activity_rows()]
    deliver(spark, acts, ACTIVITY_SCHEMA, f"{scratch}/act", 0)
    maintain_minute_means(spark, f"{scratch}/act/*", ACTIVITY_SCHEMA, "TIMESTAMP", "RAW_INTENSITY",
                          "avg_raw_intensity", f"{scratch}/atable", f"{scratch}/ackpt")
    assert_same_rows(
        [tuple(r) for r in read_minute_means(spark, f"{scratch}/atable", "avg_raw_intensity").collect()],
        [tuple(r) for r in activity_by_minute(spark.createDataFrame(acts, ACTIVITY_SCHEMA)).collect()])


def test_ingest_is_exactly_once_across_restarts(spark, scratch):
    rows = electricity_rows()
    incoming = f"{scratch}/in"
    for i, part in enumerate([rows[:6], rows[6:]]):
        deliver(spark, part, ELECTRICITY_SCHEMA, incoming, i)
        ingest_electricity(spark, f"{incoming}/*", f"{scratch}/table", f"{scratch}/ckpt")
        ingest_electricity(spark, f"{incoming}/*", f"{scratch}/table", f"{scratch}/ckpt")
    got = [tuple(r) for r in read_ingested(spark, f"{scratch}/table").collect()]
    assert len(got) == len(rows)
    assert_same_rows([r[:8] for r in got], rows)
    assert all(r[8] == (r[0].date() if r[0] else None) for r in got)


def test_dedup_stream_keeps_earliest_arrival_across_batches(spark, scratch):
    rows = electricity_rows()
    incoming = f"{scratch}/in"
    for i, part in enumerate([rows[:10], rows[10:11], rows[11:]]):
        deliver(spark, part, ELECTRICITY_SCHEMA, incoming, i)
        deduplicate_electricity(spark, f"{incoming}/*", f"{scratch}/table", f"{scratch}/ckpt")
    got = [tuple(r) for r in read_deduplicated(spark, f"{scratch}/table").collect()]
    expected = deduplicated_readings(spark.createDataFrame(rows, ELECTRICITY_SCHEMA))
    assert_same_rows(got, [tuple(r) for r in expected.collect()])
    assert len(got) == len(rows) - 2


def test_dedup_stream_shuffles_a_batch_once(spark, scratch, monkeypatch):
    """One shuffle brings copies together and rows to their partitions."""
    rows, write, shuffles = electricity_rows(), versions.write_version, []

    def counted(df, path, partition_by=(), gather=True):
        plan = df._jdf.queryExecution().executedPlan().toString()
        shuffles.append(len(re.findall(r"(?<!Broadcast)Exchange ", plan)) + gather)
        return write(df, path, partition_by, gather)

    monkeypatch.setattr(versions, "write_version", counted)
    for i, part in enumerate([rows[:6], rows[:8]]):
        deliver(spark, part, ELECTRICITY_SCHEMA, f"{scratch}/in", i)
        deduplicate_electricity(spark, f"{scratch}/in/*", f"{scratch}/table", f"{scratch}/ckpt")
    assert shuffles == [1, 1]


def test_bounded_batches_give_the_same_profile(spark, scratch):
    rows = electricity_rows()
    incoming = f"{scratch}/in"
    for i in range(0, len(rows), 4):
        spark.createDataFrame(rows[i:i + 4], ELECTRICITY_SCHEMA).coalesce(1) \
            .write.parquet(f"{incoming}/arrival-{i:03d}")
    outputs = warehouse(f"{scratch}/wh")
    refresh_power_profile(spark, f"{incoming}/*", outputs, f"{scratch}/state",
                          max_files_per_trigger=1)
    assert_same_rows([tuple(r) for r in assets.read_power_profile(spark, outputs).collect()],
                     [tuple(r) for r in daily_power_profile(
                         spark.createDataFrame(rows, ELECTRICITY_SCHEMA)).collect()])


def drop_last_commit(checkpoint: str) -> None:
    """Make the last batch look uncommitted, as after a crash, so a restart runs it again."""
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    checksum = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def test_profile_refresh_replay_after_crash_counts_nothing_twice(spark, scratch):
    rows = electricity_rows()
    incoming, state = f"{scratch}/in", f"{scratch}/state"
    outputs = warehouse(f"{scratch}/wh")
    deliver(spark, rows[:7], ELECTRICITY_SCHEMA, incoming, 0)
    refresh_power_profile(spark, f"{incoming}/*", outputs, state)
    deliver(spark, rows[7:], ELECTRICITY_SCHEMA, incoming, 1)
    refresh_power_profile(spark, f"{incoming}/*", outputs, state)
    drop_last_commit(f"{state}/checkpoints/electricity")
    refresh_power_profile(spark, f"{incoming}/*", outputs, state)
    assert_same_rows([tuple(r) for r in assets.read_power_profile(spark, outputs).collect()],
                     [tuple(r) for r in daily_power_profile(
                         spark.createDataFrame(rows, ELECTRICITY_SCHEMA)).collect()])


def test_dedup_stream_replay_after_crash_writes_nothing_twice(spark, scratch):
    rows = electricity_rows()
    incoming, table, ckpt = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ckpt"
    deliver(spark, rows[:10], ELECTRICITY_SCHEMA, incoming, 0)
    deduplicate_electricity(spark, f"{incoming}/*", table, ckpt)
    deliver(spark, rows[10:], ELECTRICITY_SCHEMA, incoming, 1)
    deduplicate_electricity(spark, f"{incoming}/*", table, ckpt)
    before = sorted(map(tuple, read_deduplicated(spark, table).collect()), key=repr)
    # the last batch wrote its rows, then the job died before committing it
    drop_last_commit(ckpt)
    deduplicate_electricity(spark, f"{incoming}/*", table, ckpt)
    after = sorted(map(tuple, read_deduplicated(spark, table).collect()), key=repr)
    assert_same_rows(after, before)
    expected = deduplicated_readings(spark.createDataFrame(rows, ELECTRICITY_SCHEMA))
    assert_same_rows(after, [tuple(r) for r in expected.collect()])


def test_minute_refresh_replay_after_crash(spark, scratch):
    e_rows, a_rows = electricity_rows(), activity_rows()
    acts = [(t, 7, 7, v, 0, 0, 0) for t, v in a_rows]
    e_in, a_in, state = f"{scratch}/e", f"{scratch}/a", f"{scratch}/state"
    outputs = warehouse(f"{scratch}/wh")
    deliver(spark, e_rows[:6], ELECTRICITY_SCHEMA, e_in, 0)
    deliver(spark, acts[:2], ACTIVITY_SCHEMA, a_in, 0)
    refresh_power_and_activity(spark, f"{e_in}/*", f"{a_in}/*", outputs, state)
    deliver(spark, e_rows[6:], ELECTRICITY_SCHEMA, e_in, 1)
    deliver(spark, acts[2:], ACTIVITY_SCHEMA, a_in, 1)
    refresh_power_and_activity(spark, f"{e_in}/*", f"{a_in}/*", outputs, state)
    drop_last_commit(f"{state}/checkpoints/electricity")
    drop_last_commit(f"{state}/checkpoints/activity")
    refresh_power_and_activity(spark, f"{e_in}/*", f"{a_in}/*", outputs, state)
    e = spark.createDataFrame(e_rows, ELECTRICITY_SCHEMA)
    a = spark.createDataFrame(a_rows, ACTIVITY_DDL)
    assert_same_rows([tuple(r) for r in assets.read_power_and_activity(spark, outputs).collect()],
                     [tuple(r) for r in power_activity_by_minute(e, a).collect()])


class Stopped(Exception):
    pass


def stop_at(monkeypatch, publication: int, when: str) -> None:
    """Stop the job before, during or after the given publication of a table version."""
    publish, seen = versions.publish_version, []

    def stopping(spark, path, name, *args):
        seen.append(name)
        if len(seen) != publication:
            return publish(spark, path, name, *args)
        if when == "during":
            with open(f"{path}/{name}/{versions.PUBLISHED}.unfinished", "w") as f:
                f.write("{")
        elif when == "after":
            publish(spark, path, name, *args)
        raise Stopped

    monkeypatch.setattr(versions, "publish_version", stopping)


@pytest.mark.parametrize("publication", [1, 2])
@pytest.mark.parametrize("when", ["before", "during", "after"])
def test_profile_refresh_stopped_at_a_publication(spark, scratch, monkeypatch, publication, when):
    rows = electricity_rows()
    incoming, state = f"{scratch}/in", f"{scratch}/state"
    outputs = warehouse(f"{scratch}/wh")
    deliver(spark, rows[:7], ELECTRICITY_SCHEMA, incoming, 0)
    refresh_power_profile(spark, f"{incoming}/*", outputs, state)
    deliver(spark, rows[7:], ELECTRICITY_SCHEMA, incoming, 1)
    with monkeypatch.context() as patch:
        stop_at(patch, publication, when)
        with pytest.raises(Exception, match="Stopped"):
            refresh_power_profile(spark, f"{incoming}/*", outputs, state)
    if (publication, when) != (2, "after"):
        old = daily_power_profile(spark.createDataFrame(rows[:7], ELECTRICITY_SCHEMA))
        assert_same_rows([tuple(r) for r in assets.read_power_profile(spark, outputs).collect()],
                         [tuple(r) for r in old.collect()])
    refresh_power_profile(spark, f"{incoming}/*", outputs, state)
    assert_same_rows([tuple(r) for r in assets.read_power_profile(spark, outputs).collect()],
                     [tuple(r) for r in daily_power_profile(
                         spark.createDataFrame(rows, ELECTRICITY_SCHEMA)).collect()])


@pytest.mark.parametrize("when", ["before", "after"])
def test_dedup_and_minute_streams_stopped_at_a_publication(spark, scratch, monkeypatch, when):
    rows = electricity_rows()
    incoming = f"{scratch}/in"

    def deduplicate():
        deduplicate_electricity(spark, f"{incoming}/*", f"{scratch}/table", f"{scratch}/ckpt")

    def minutes():
        maintain_minute_means(spark, f"{incoming}/*", ELECTRICITY_SCHEMA, "timestamp", "power",
                              "avg_power", f"{scratch}/minutes", f"{scratch}/mckpt")

    deliver(spark, rows[:10], ELECTRICITY_SCHEMA, incoming, 0)
    deduplicate()
    minutes()
    deliver(spark, rows[10:], ELECTRICITY_SCHEMA, incoming, 1)
    for job in (deduplicate, minutes):
        with monkeypatch.context() as patch:
            stop_at(patch, 1, when)
            with pytest.raises(Exception, match="Stopped"):
                job()
        job()
    df = spark.createDataFrame(rows, ELECTRICITY_SCHEMA)
    assert_same_rows([tuple(r) for r in read_deduplicated(spark, f"{scratch}/table").collect()],
                     [tuple(r) for r in deduplicated_readings(df).collect()])
    assert_same_rows([tuple(r) for r in read_minute_means(spark, f"{scratch}/minutes", "avg_power").collect()],
                     [tuple(r) for r in power_by_minute(df).collect()])


def test_ingest_writes_one_file_for_each_small_date(spark, scratch):
    rows = [(T(2024, 1, 1 + i % 3, 5), "a", float(i), 1, 1.0, 230.0, 100, T(2024, 2, 1)) for i in range(90)]
    spark.createDataFrame(rows, ELECTRICITY_SCHEMA).repartition(8).write.parquet(f"{scratch}/in/a")
    ingest_electricity(spark, f"{scratch}/in/*", f"{scratch}/table", f"{scratch}/ckpt")
    assert len(stored_files(f"{scratch}/table")) == 3
    assert read_ingested(spark, f"{scratch}/table").count() == 90
