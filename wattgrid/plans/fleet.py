"""Fleet health: when each registered device last reported, and how many devices are active.

Readings of every sensor table are reduced to one row per device and table
(partial aggregation before the shuffle), so a device that sends a third
of all readings adds one row per task, and the registry join moves one row
per device.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.functions.time import as_wall_clock, floor_hour, wall_date


def device_last_seen(readings: Mapping[str, DataFrame], devices: DataFrame) -> DataFrame:
    """Per registered device: readings received, first and last reading time.

    ``readings`` maps table names to reading tables with ``device_id`` and
    ``timestamp`` (zoned times are taken as UTC wall-clock time). Devices
    without readings (bulbs, buttons) keep zero readings and null times.
    Columns: device_id, friendly_name, kind, readings, first_reading,
    last_reading, sources (names of the tables it reported in, sorted).
    """
    parts = []
    for name, df in readings.items():
        ts = as_wall_clock(F.col("timestamp"), df.schema["timestamp"].dataType)
        parts.append(df.groupBy("device_id").agg(
            F.count(F.lit(1)).alias("readings"), F.min(ts).alias("first_reading"),
            F.max(ts).alias("last_reading")).withColumn("source", F.lit(name)))
    per_table = parts[0]
    for p in parts[1:]:
        per_table = per_table.unionByName(p)
    per_device = per_table.groupBy("device_id").agg(
        F.sum("readings").alias("readings"), F.min("first_reading").alias("first_reading"),
        F.max("last_reading").alias("last_reading"),
        F.array_sort(F.collect_set("source")).alias("sources"))
    registry = devices.select("device_id", "friendly_name", "kind")
    return (registry.join(per_device, "device_id", "left")
            .select("device_id", "friendly_name", "kind",
                    F.coalesce(F.col("readings"), F.lit(0)).cast("long").alias("readings"),
                    "first_reading", "last_reading",
                    F.coalesce(F.col("sources"), F.array().cast("array<string>")).alias("sources")))


def hourly_active_devices(readings: Mapping[str, DataFrame], lg_config_k: int = 14) -> DataFrame:
    """A mergeable summary of the devices that reported in each clock hour: hour, devices.

    ``readings`` is as for :func:`device_last_seen`. A summary is a distinct
    count sketch, a few bytes for few devices and at most about 16 KB; it
    is exact up to a few hundred devices, and within about 1% beyond.
    """
    times = None
    for df in readings.values():
        ts = as_wall_clock(F.col("timestamp"), df.schema["timestamp"].dataType)
        part = df.where("timestamp is not null").select(floor_hour(ts).alias("hour"), "device_id")
        times = part if times is None else times.union(part)
    return times.groupBy("hour").agg(F.hll_sketch_agg("device_id", lg_config_k).alias("devices"))


def active_devices(summaries: DataFrame) -> DataFrame:
    """Devices active in each day, week (from Monday) and month, from hourly summaries alone.

    Columns: period ('day', 'week' or 'month'), starts, devices.
    """
    date = wall_date("hour")
    monday = F.date_sub(date, F.weekday(date))
    periods = F.array(*(F.struct(F.lit(name).alias("period"), start.alias("starts")) for name, start in (
        ("day", date), ("week", monday), ("month", F.date_sub(date, F.dayofmonth(date) - 1)))))
    return (summaries.select("devices", F.inline(periods)).groupBy("period", "starts")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("devices")))
