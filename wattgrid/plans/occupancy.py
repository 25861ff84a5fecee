"""Power readings next to the motion reports of the same room."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.functions.rooms import room_label
from wattgrid.functions.time import floor_hour, wall_date
from wattgrid.operators.asof import latest_before
from wattgrid.plans.sequences import appliance_runs


def room_reports(motion: DataFrame) -> DataFrame:
    """Whether each room was occupied at each time it has motion reports for: ``room``, ``reported_at``, ``occupied``.

    Of several reports at one time, one that saw motion wins. Reports
    without a time, area or occupancy are left out.
    """
    return (motion.where("timestamp is not null and area is not null and occupancy is not null")
            .groupBy("area", "timestamp").agg(F.max("occupancy").alias("occupancy"))
            .groupBy(room_label("area").alias("room"), F.col("timestamp").alias("reported_at"))
            .agg(F.max("occupancy").alias("occupied")))


def occupancy_at_power_reading(electricity: DataFrame, motion: DataFrame) -> DataFrame:
    """Each power reading with the last motion report of its room at or before it, however old.

    Columns: device_id, timestamp, area, power, occupied, reported_at. The
    last two are null without such a report, and for readings without a time
    or area.
    """
    readings = electricity.select("device_id", "timestamp", "area", "power", room_label("area").alias("room"))
    found = latest_before(readings, room_reports(motion), "room", "timestamp", "reported_at", "report")
    return found.select("device_id", "timestamp", "area", "power", "report.occupied", "report.reported_at")


def empty_periods(reports: DataFrame) -> DataFrame:
    """When each room was empty: ``room``, ``empty_from``, ``empty_until``.

    A period goes from a report without motion, after one with motion or
    none, to the next report with motion, or else to the room's last report.
    Reports are ordered day by day; a few facts of each day settle the periods
    that reach beyond it.
    """
    reports = reports.withColumn("day", wall_date("reported_at"))
    seen = F.when(F.col("occupied"), F.col("reported_at"))
    days = reports.groupBy("room", "day").agg(
        F.max_by("occupied", "reported_at").alias("_state"), F.min(seen).alias("_seen"),
        F.max("reported_at").alias("_last"))
    room = Window.partitionBy("room").orderBy("day")
    days = days.select(
        "room", "day", F.lag("_state").over(room).alias("_before"),
        F.first("_seen", ignorenulls=True).over(room.rowsBetween(1, Window.unboundedFollowing)).alias("_after"),
        F.max("_last").over(Window.partitionBy("room")).alias("_last"))
    within = Window.partitionBy("room", "day").orderBy("reported_at")
    return (reports.withColumn("_before_it", F.lag("occupied").over(within))
            .withColumn("_seen", F.first(seen, ignorenulls=True).over(within.rowsBetween(0, Window.unboundedFollowing)))
            .join(days, ["room", "day"])
            .where(~F.col("occupied") & F.coalesce("_before_it", "_before", F.lit(True)))
            .select("room", F.col("reported_at").alias("empty_from"),
                    F.coalesce("_seen", "_after", "_last").alias("empty_until")))


def appliances_on_in_empty_rooms(electricity: DataFrame, motion: DataFrame, devices: DataFrame) -> DataFrame:
    """The times that an appliance's run shares with an empty period of its room.

    Runs are those of :func:`appliance_runs`; a run's room is the area that
    the registry has for its plug. Columns: device_id, room, started,
    alone_from, alone_until, mean_power.

    A run meets the period that holds its start by an as-of join, and those
    that begin later by the clock hours that it lasts. Periods are disjoint,
    so each is found once, however long it or the run is.
    """
    rooms = devices.where("area is not null").select("device_id", room_label("area").alias("room"))
    runs = appliance_runs(electricity).select("device_id", "started", "ended", "mean_power").join(rooms, "device_id")
    periods = empty_periods(room_reports(motion))
    at_start = latest_before(runs, periods, "room", "started", "empty_from", "period").where("period is not null").select(
        *runs.columns, F.col("started").alias("alone_from"), F.col("period.empty_until").alias("empty_until"))
    hours = F.sequence(floor_hour("started"), floor_hour("ended"), F.expr("INTERVAL 1 HOUR"))
    later = (runs.withColumn("hour", F.explode(hours))
             .join(periods.withColumn("hour", floor_hour("empty_from")), ["room", "hour"])
             .where("empty_from > started")
             .select(*runs.columns, F.col("empty_from").alias("alone_from"), "empty_until"))
    return (at_start.unionByName(later)
            .withColumn("alone_until", F.least("ended", "empty_until")).where("alone_until > alone_from")
            .select("device_id", "room", "started", "alone_from", "alone_until", "mean_power"))
