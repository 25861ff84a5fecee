"""What a device's readings tell in time order: energy use, appliance runs, silences.

Each job orders readings within one device and day, so no task holds all
readings of a device that sends a large share of them. What crosses midnight
is settled afterwards between the first and last readings of the days, a few
rows for each device and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.functions.rooms import room_label
from wattgrid.functions.time import floor_hour, utc_wall_clock, wall_date

_HOUR = "INTERVAL 1 HOUR"


def _finite(value: str) -> Column:
    return ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))


def energy_by_area_day(electricity: DataFrame) -> DataFrame:
    """Energy used per calendar date and area, from the plugs' cumulative counters.

    A reading's use is the rise of its plug's counter since the reading
    before, however long ago, and belongs to the reading's own date and area;
    a day with one reading thus gets the use since the one before. A counter
    that fell was reset, and its new value is the use. A plug's first reading
    has no use. Readings without a time or with a missing, negative or
    infinite counter are left out. Columns: date, area, energy_kwh.
    """
    counted = (electricity.where(F.col("timestamp").isNotNull() & _finite("energy")
                                 & (F.col("energy") >= 0))
               .select("device_id", wall_date("timestamp").alias("date"), "timestamp", "energy", "area"))
    within = Window.partitionBy("device_id", "date").orderBy("timestamp", "energy", "area")
    before, energy = F.col("_before"), F.col("energy")
    use = F.when(energy < before, energy).otherwise(energy - before)
    by_area = (counted.withColumn("_before", F.lag("energy").over(within))
               .withColumn("_after", F.lead("energy").over(within))
               .groupBy("device_id", "date", "area")
               .agg(F.sum(use).alias("_use"),
                    F.max(F.when(before.isNull(), energy)).alias("energy"),
                    F.max(F.when(F.col("_after").isNull(), energy)).alias("_last")))
    earlier_days = Window.partitionBy("device_id").orderBy(F.unix_date("date").cast("long")).rangeBetween(
        Window.unboundedPreceding, -1)
    return (by_area.withColumn("_before", F.last("_last", ignorenulls=True).over(earlier_days))
            .groupBy("date", "area")
            .agg(F.sum(F.coalesce("_use", F.lit(0.0)) + F.coalesce(use, F.lit(0.0))).alias("energy_kwh")))


def appliance_runs(electricity: DataFrame, on_watts: float = 5.0) -> DataFrame:
    """Each plug's runs: neighbouring times with at least ``on_watts``, at most an hour apart.

    Of several readings of a plug at one time, the highest counts. Readings
    without a time or finite power are left out. Columns: device_id, started,
    ended, readings, mean_power, peak_power.
    """
    times = (electricity.where(F.col("timestamp").isNotNull() & _finite("power"))
             .select("device_id", wall_date("timestamp").alias("_day"), "timestamp", "power"))
    # Sorted once, the highest power of a time comes last: no table of all times is built in memory.
    day = Window.partitionBy("device_id", "_day")
    following = F.lead("timestamp").over(day.orderBy("timestamp", "power"))
    times = (times.withColumn("_following", following)
             .where(F.col("_following").isNull() | (F.col("_following") > F.col("timestamp"))).drop("_following"))
    within = day.orderBy("timestamp")
    on = F.col("power") >= F.lit(on_watts)
    follows = ((F.lag("power").over(within) >= F.lit(on_watts))
               & (F.col("timestamp") <= F.lag("timestamp").over(within) + F.expr(_HOUR)))
    pieces = (times.withColumn("_starts", (on & ~F.coalesce(follows, F.lit(False))).cast("int"))
              .withColumn("_first", F.lag("timestamp").over(within).isNull())
              .withColumn("_last", F.lead("timestamp").over(within).isNull())
              .withColumn("_piece", F.sum("_starts").over(within))
              .where(on).groupBy("device_id", "_day", "_piece")
              .agg(F.min("timestamp").alias("started"), F.max("timestamp").alias("ended"),
                   F.count(F.lit(1)).alias("readings"), F.sum("power").alias("_sum"),
                   F.max("power").alias("peak_power"),
                   F.max("_first").alias("_first"), F.max("_last").alias("_last")))
    # Pieces away from midnight are whole runs and stay in groups of their own.
    whole = F.when(~F.col("_first") & ~F.col("_last"), F.col("started"))
    across = Window.partitionBy("device_id", "_whole").orderBy("started")
    joins = (F.col("_first") & F.lag("_last").over(across)
             & (F.col("started") <= F.lag("ended").over(across) + F.expr(_HOUR)))
    return (pieces.withColumn("_whole", whole)
            .withColumn("_starts", (~F.coalesce(joins, F.lit(False))).cast("int"))
            .withColumn("_run", F.sum("_starts").over(across))
            .groupBy("device_id", "_whole", "_run")
            .agg(F.min("started").alias("started"), F.max("ended").alias("ended"),
                 F.sum("readings").alias("readings"),
                 (F.sum("_sum") / F.sum("readings")).alias("mean_power"),
                 F.max("peak_power").alias("peak_power"))
            .drop("_whole", "_run"))


def appliance_use_sequences(electricity: DataFrame, devices: DataFrame, least_days: int = 3,
                            least_share: float = 0.2) -> DataFrame:
    """Appliances that follow one another: switched on next in the same room, within an hour, on many days.

    Runs are those of :func:`appliance_runs`, rooms those of the registry. A
    pair counts once a day, and is a habit from ``least_days`` days and
    ``least_share`` of the days on which its first appliance was used at all.
    Each run is only compared with the next one in its room that day.
    Columns: room, first_device, then_device, days, share, mean_seconds (from
    one switching on to the other).
    """
    rooms = devices.select("device_id", room_label("area").alias("room"))
    used = (appliance_runs(electricity).select("device_id", "started").join(rooms, "device_id")
            .withColumn("date", wall_date("started")))
    within = Window.partitionBy("room", "date").orderBy("started", "device_id")
    pairs = (used.withColumn("then_device", F.lead("device_id").over(within))
             .withColumn("_wait", F.lead("started").over(within) - F.col("started"))
             .where(F.col("then_device").isNotNull() & (F.col("then_device") != F.col("device_id"))
                    & (F.col("_wait") <= F.expr(_HOUR)))
             .groupBy("room", "device_id", "then_device").agg(
                 F.countDistinct("date").alias("days"), F.avg(_seconds(F.col("_wait"))).alias("mean_seconds")))
    days_used = used.groupBy("device_id").agg(F.countDistinct("date").alias("_used"))
    share = F.col("days") / F.col("_used")
    return (pairs.join(days_used, "device_id").where((F.col("days") >= least_days) & (share >= least_share))
            .select("room", F.col("device_id").alias("first_device"), "then_device", "days", share.alias("share"),
                    "mean_seconds"))


def time_weighted_hourly_power(electricity: DataFrame) -> DataFrame:
    """Each plug's mean power per clock hour, every power weighted by the time it held.

    A power holds until the plug's next reading, but at most an hour; what it
    holds beyond the start of a clock hour counts there. Of several readings
    at one time, the highest counts. Readings without a time or finite power
    are left out. Columns: device_id, hour, mean_power, covered_seconds.

    Readings are ordered within one device and day. Those of a day's first
    hour are also shown to the day before, whose last reading may hold until
    then. Of readings at one time the highest comes last, so the others hold
    for no time and drop out.
    """
    hour = F.expr(_HOUR)
    day = wall_date("timestamp")
    days = F.array(day, F.when(wall_date(F.col("timestamp") - hour) < day, F.date_sub(day, 1)))
    times = (electricity.where(F.col("timestamp").isNotNull() & _finite("power"))
             .select("device_id", "timestamp", "power", F.explode(F.array_compact(days)).alias("_day")))
    following = F.lead("timestamp").over(Window.partitionBy("device_id", "_day").orderBy("timestamp", "power"))
    until = F.least(following, F.col("timestamp") + hour)
    begins = floor_hour("timestamp")
    parts = F.array(*(F.struct(at.alias("hour"), _seconds(end - start).alias("seconds")) for at, start, end in (
        (begins, F.col("timestamp"), F.least("_until", begins + hour)), (begins + hour, begins + hour, F.col("_until")))))
    return (times.withColumn("_until", until).where(F.col("_day") == day)
            .select("device_id", "power", F.inline(parts)).where("seconds > 0")
            .groupBy("device_id", "hour")
            .agg((F.sum(F.col("power") * F.col("seconds")) / F.sum("seconds")).alias("mean_power"),
                 F.sum("seconds").alias("covered_seconds")))


def _seconds(interval: Column) -> Column:
    """An interval between wall-clock times in seconds, microseconds included."""
    return interval.cast("interval second").cast("decimal(18, 6)").cast("double")


def device_outages(electricity: DataFrame, climate: DataFrame, devices: DataFrame) -> DataFrame:
    """Silences of over an hour between two readings of a registered plug or climate sensor.

    Readings timed before the device was first seen come from a reset clock
    and do not count. Climate times are taken in UTC. Columns: device_id,
    friendly_name, silent_from, silent_until, seconds.
    """
    registry = devices.select("device_id", "friendly_name", "first_seen")
    time = F.col("silent_until")
    times = (electricity.select("device_id", F.col("timestamp").alias("silent_until"))
             .unionByName(climate.select("device_id", utc_wall_clock("timestamp").alias("silent_until")))
             .where(time.isNotNull()).join(registry, "device_id")
             .where(F.col("first_seen").isNull() | (time >= F.col("first_seen")))
             .withColumn("_day", wall_date(time)))
    within = Window.partitionBy("device_id", "_day").orderBy("silent_until")
    before = F.col("silent_from")
    # At most 23 silences begin and end within a day, so few rows are left for each device.
    edges = (times.withColumn("silent_from", F.lag(time).over(within))
             .withColumn("_after", F.lead(time).over(within))
             .where(before.isNull() | F.col("_after").isNull() | (time > before + F.expr(_HOUR))))
    across = Window.partitionBy("device_id").orderBy("silent_until", F.col("silent_from").asc_nulls_first())
    silence = _seconds(time - before)
    return (edges.withColumn("silent_from", F.coalesce(before, F.lag(time).over(across)))
            .where(time > before + F.expr(_HOUR))
            .select("device_id", "friendly_name", "silent_from", "silent_until", silence.alias("seconds")))
