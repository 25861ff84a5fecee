"""Jobs that order a plug's readings sort them, which spills to disk, and keep no table of all times in memory."""

from __future__ import annotations

import datetime as dt
import re

from tests.test_room_jobs import HOUR, START, readings
from wattgrid.plans.occupancy import appliances_on_in_empty_rooms
from wattgrid.plans.sequences import appliance_runs, appliance_use_sequences, time_weighted_hourly_power
from wattgrid.sources.schemas import ELECTRICITY_SCHEMA

DEVICES = "device_id long, area string"


def groups_by_time(df) -> bool:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return re.search(r"Aggregate \[device_id[^\]]*\btimestamp#", plan) is not None


def test_appliance_runs(spark):
    minute = dt.timedelta(minutes=1)
    rows = [(START, 0.0, 1), (START, 9.0, 1), (START + minute, 7.0, 1), (START + minute, 7.0, 1),
            (START + minute, 1.0, 1), (START + 2 * minute, 4.0, 1), (START + 3 * minute, 6.0, 1)]
    runs = appliance_runs(spark.createDataFrame(readings(rows), ELECTRICITY_SCHEMA).repartition(3))
    assert not groups_by_time(runs)
    assert sorted(map(tuple, runs.collect())) == [
        (1, START, START + minute, 2, 8.0, 9.0), (1, START + 3 * minute, START + 3 * minute, 1, 6.0, 6.0)]


def test_time_weighted_hourly_power(spark):
    rows = [(START, 50.0, 1), (START, 10.0, 1), (START + HOUR / 2, 20.0, 1)]
    power = time_weighted_hourly_power(spark.createDataFrame(readings(rows), ELECTRICITY_SCHEMA).repartition(3))
    assert not groups_by_time(power)
    assert sorted(map(tuple, power.collect())) == [(1, START, 35.0, 3600.0), (1, START + HOUR, 20.0, 1800.0)]


def test_appliances_on_in_empty_rooms(spark):
    electricity = spark.createDataFrame(readings([(START, 50.0, 1), (START + HOUR, 50.0, 1)]), ELECTRICITY_SCHEMA)
    motion = spark.createDataFrame([(START, "x", False), (START + HOUR / 2, "x", True)],
                                   "timestamp timestamp_ntz, area string, occupancy boolean")
    alone = appliances_on_in_empty_rooms(electricity, motion, spark.createDataFrame([(1, "X ")], DEVICES))
    assert not groups_by_time(alone)
    assert [tuple(r) for r in alone.collect()] == [(1, "x", START, START, START + HOUR / 2, 50.0)]


def test_appliance_use_sequences(spark):
    rows = [(START + 24 * day * HOUR + wait, 50.0, device) for day in range(3) for device, wait in ((1, 0 * HOUR), (2, HOUR / 2))]
    habits = appliance_use_sequences(spark.createDataFrame(readings(rows), ELECTRICITY_SCHEMA),
                                     spark.createDataFrame([(1, "X "), (2, "x")], DEVICES))
    assert not groups_by_time(habits)
    assert [tuple(r) for r in habits.collect()] == [("x", 1, 2, 3, 1.0, 1800.0)]
