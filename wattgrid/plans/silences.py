"""Plugs that stopped reporting: silences of over an hour between arrivals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.functions.time import floor_hour

HOUR = "INTERVAL 1 HOUR"


def reporting_hours(electricity: DataFrame) -> DataFrame:
    """First and last arrival of each plug in each clock hour: device_id, hour, first, last.

    No silence of an hour fits between them, so they tell all that alerts
    need, in one row per hour however often a plug reports.
    """
    return merged_hours(electricity.where("received_at is not null").select(
        "device_id", floor_hour("received_at").alias("hour"), F.col("received_at").alias("first"),
        F.col("received_at").alias("last")))


def merged_hours(hours: DataFrame, *others: str) -> DataFrame:
    """Hours of several deliveries as one row per plug and hour (and ``others``)."""
    return hours.groupBy("device_id", "hour", *others).agg(F.min("first").alias("first"), F.max("last").alias("last"))


def silence_alerts(hours: DataFrame, latest: datetime | None) -> DataFrame:
    """An alert for each arrival that nothing from the same plug followed for over an hour.

    ``latest`` is the last arrival of any plug: a plug's last silence counts
    once it is more than an hour away. Columns: device_id, silent_since,
    alert_at.
    """
    following = F.lead("first").over(Window.partitionBy("device_id").orderBy("hour"))
    alert_at = F.col("last") + F.expr(HOUR)
    return (hours.withColumn("following", F.coalesce(following, wall_clock(latest)))
            .where(F.col("following") > alert_at)
            .select("device_id", F.col("last").alias("silent_since"), alert_at.alias("alert_at")))


def wall_clock(time: datetime | None) -> Column:
    """A wall-clock time as a literal, whatever the session time zone."""
    return F.lit(time and time.isoformat(" ")).cast("timestamp_ntz")
