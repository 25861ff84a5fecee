"""Power profiles from smart-plug readings.

All profiles share one rule set (see ``wattgrid.operators.profile``): every
row counts, repeats included; min and max skip NaN; the mean is NaN if any
value is NaN; percentiles are nearest-index with NaN sorted last; a group
without non-null values gets nulls. Group keys are compared exactly (room
labels that differ in case, spacing or Unicode form stay apart) and null
keys form their own groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.functions.time import floor_hour, wall_date
from wattgrid.operators.dedup import keep_earliest
from wattgrid.operators.profile import approx_profile, exact_profile

# Columns that identify one physical reading; received_at is only its arrival.
READING_IDENTITY = ("timestamp", "area", "power", "device_id", "energy", "voltage", "linkquality")


def daily_power_profile(electricity: DataFrame) -> DataFrame:
    """Profile of power per calendar date and area.

    The date keeps the name of the time column, ``timestamp``; it is the
    date of the wall-clock reading time, whatever the session time zone.
    Columns: timestamp DATE, area, min, mean, max, p95, p50, p05.
    """
    df = electricity.select(wall_date("timestamp").alias("timestamp"), "area",
                            F.col("power").cast("double").alias("power"))
    return exact_profile(df, ["timestamp", "area"], "power")


def daily_power_profile_approx(electricity: DataFrame) -> DataFrame:
    """``daily_power_profile`` with sketch-based percentiles for very large groups."""
    df = electricity.select(wall_date("timestamp").alias("timestamp"), "area",
                            F.col("power").cast("double").alias("power"))
    return approx_profile(df, ["timestamp", "area"], "power")


def power_profile_by_area(electricity: DataFrame) -> DataFrame:
    """All-time profile of power per area, every row whatever its time."""
    df = electricity.select("area", F.col("power").cast("double").alias("power"))
    return exact_profile(df, ["area"], "power")


def hourly_power_profile(electricity: DataFrame) -> DataFrame:
    """Profile of power per wall-clock hour and area."""
    df = electricity.select(floor_hour("timestamp").alias("hour"), "area",
                            F.col("power").cast("double").alias("power"))
    return exact_profile(df, ["hour", "area"], "power")


def daily_power_profile_by_device(electricity: DataFrame) -> DataFrame:
    """Profile of power per calendar date and plug, whatever the rows' area labels."""
    df = electricity.select(wall_date("timestamp").alias("date"), "device_id",
                            F.col("power").cast("double").alias("power"))
    return exact_profile(df, ["date", "device_id"], "power")


def daily_power_profile_by_model(electricity: DataFrame, devices: DataFrame) -> DataFrame:
    """Profile of power per calendar date and plug model from the device registry.

    Readings of devices missing from the registry keep a null model and
    still count. The readings are first reduced to counts of equal
    ``(date, device, power)``, so the join with the registry moves distinct
    values rather than raw rows, and a plug that sends a third of all
    readings does not make one join task hold them all. The registry has one
    row per device, so the left join keeps every count once.
    """
    counted = (electricity
               .select(wall_date("timestamp").alias("date"), "device_id",
                       F.col("power").cast("double").alias("power"))
               .groupBy("date", "device_id", "power").agg(F.count(F.lit(1)).alias("_rows")))
    registry = devices.select("device_id", "model")
    joined = counted.join(registry, "device_id", "left")
    return exact_profile(joined, ["date", "model"], "power", weight="_rows")


def deduplicated_readings(electricity: DataFrame) -> DataFrame:
    """One row per physical reading, with its earliest arrival time."""
    return keep_earliest(electricity, READING_IDENTITY, "received_at")


def daily_power_profile_deduplicated(electricity: DataFrame) -> DataFrame:
    """``daily_power_profile`` counting each physical reading once."""
    return daily_power_profile(deduplicated_readings(electricity))


def arrival_seconds(electricity: DataFrame) -> DataFrame:
    """Reading date and delay (received_at minus timestamp, in seconds) per row."""
    # The difference of two wall-clock times is an interval that no time zone changes.
    delay = (F.col("received_at") - F.col("timestamp")).cast("interval second").cast("decimal(18, 6)")
    return electricity.select(wall_date("timestamp").alias("date"),
                              delay.cast("double").alias("delay"))


def arrival_delay_profile(electricity: DataFrame) -> DataFrame:
    """Profile of arrival delays per reading date, to size refresh windows.

    Columns: date, rows, min, mean, max, p95, p50, p05 (seconds). Negative
    delays (device clocks ahead) are kept.
    """
    return exact_profile(arrival_seconds(electricity), ["date"], "delay", rows_column="rows")


def daily_power_profile_for_dates(electricity: DataFrame, first: str, last: str) -> DataFrame:
    """``daily_power_profile`` restricted to dates ``first`` to ``last`` inclusive.

    The bound is stated on the raw timestamp so that Parquet row groups and
    date partitions outside the range are skipped; the date test then keeps
    exactly the dates of the range (null dates lie in no range).
    """
    lo = F.lit(first).cast("date")
    hi = F.lit(last).cast("date")
    ts = F.col("timestamp")
    window = (ts >= lo.cast("timestamp_ntz")) & (ts < F.date_add(hi, 1).cast("timestamp_ntz"))
    return daily_power_profile(electricity.where(window))
