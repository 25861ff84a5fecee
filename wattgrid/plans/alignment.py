"""One-minute downsampling and alignment of power, activity, climate and motion.

``minute`` is always the reading time floored to the start of its minute,
with the same wall-clock value and type (no zone shift); a null time gives
a null minute. Minutes without rows are absent, never filled. Means skip
nulls and propagate NaN; a side without rows in a bucket gives null, not
zero. Aligned tables are full outer joins in effect, built as a single
aggregation over the union of the inputs (see ``wattgrid.operators.align``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.functions.time import as_wall_clock, floor_minute, wall_date
from wattgrid.operators.align import Series, align

MINUTE = "minute"


def _minute(ts: str = "timestamp") -> F.Column:
    return floor_minute(ts).alias(MINUTE)


def power_by_minute(electricity: DataFrame) -> DataFrame:
    """Mean power per minute, all areas and devices pooled."""
    return (electricity.groupBy(_minute("timestamp"))
            .agg(F.avg(F.col("power").cast("double")).alias("avg_power")))


def power_by_minute_and_area(electricity: DataFrame) -> DataFrame:
    """Mean power per minute and area."""
    return (electricity.groupBy(_minute("timestamp"), F.col("area"))
            .agg(F.avg(F.col("power").cast("double")).alias("avg_power")))


def activity_by_minute(activity: DataFrame) -> DataFrame:
    """Mean raw intensity per minute, all devices and wearers pooled, repeats counted."""
    return (activity.groupBy(_minute("TIMESTAMP"))
            .agg(F.avg(F.col("RAW_INTENSITY").cast("double")).alias("avg_raw_intensity")))


def activity_by_minute_and_device(activity: DataFrame) -> DataFrame:
    """Mean raw intensity per minute and wearable; re-synced copies all count."""
    return (activity.groupBy(_minute("TIMESTAMP"), F.col("DEVICE_ID"))
            .agg(F.avg(F.col("RAW_INTENSITY").cast("double")).alias("avg_raw_intensity")))


def heart_rate_by_minute(activity: DataFrame) -> DataFrame:
    """Mean heart rate per minute and wearable, leaving out no-reading markers.

    A value is a reading when it lies between 1 and 254; 255, 0 and negative
    values mean that the device took none. Buckets without readings stay,
    with ``readings`` 0 and a null mean.
    """
    hr = F.col("HEART_RATE")
    reading = F.when(hr.between(1, 254), hr.cast("double"))
    return (activity.groupBy(_minute("TIMESTAMP"), F.col("DEVICE_ID"))
            .agg(F.count(reading).alias("readings"), F.avg(reading).alias("avg_heart_rate")))


def occupancy_by_minute_and_area(motion: DataFrame) -> DataFrame:
    """Reports per minute and room, and the share of them that saw motion."""
    occ = F.col("occupancy")
    return (motion.groupBy(_minute("timestamp"), F.col("area"))
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.avg(occ.cast("double")).alias("occupied_share")))


def _power_series(electricity: DataFrame) -> Series:
    return Series(electricity.select(_minute("timestamp"), "power"),
                  means={"avg_power": F.col("power")})


def _activity_series(activity: DataFrame) -> Series:
    return Series(activity.select(_minute("TIMESTAMP"), "RAW_INTENSITY"),
                  means={"avg_raw_intensity": F.col("RAW_INTENSITY")})


def power_activity_by_minute(electricity: DataFrame, activity: DataFrame,
                             sort: bool = True) -> DataFrame:
    """Mean power and mean raw intensity per minute, full outer aligned.

    One row per minute present in either input. Null times never match:
    null-time power rows give one null-minute row and null-time activity
    rows another. Sorted by minute ascending, nulls first, unless ``sort``
    is off (stored copies are read back unordered anyway).
    """
    out = align([_power_series(electricity), _activity_series(activity)], [MINUTE])
    out = out.select(MINUTE, "avg_power", "avg_raw_intensity")
    return out.orderBy(F.col(MINUTE).asc_nulls_first()) if sort else out


def power_activity_climate_by_minute(electricity: DataFrame, activity: DataFrame,
                                     climate: DataFrame) -> DataFrame:
    """Power, activity and room temperature aligned on one minute timeline.

    Zoned climate times are taken as UTC wall-clock time before flooring.
    """
    ts_type = climate.schema["timestamp"].dataType
    climate_minutes = climate.select(
        floor_minute(as_wall_clock(F.col("timestamp"), ts_type)).alias(MINUTE), "temperature")
    out = align([_power_series(electricity), _activity_series(activity),
                 Series(climate_minutes, means={"avg_temperature": F.col("temperature")})],
                [MINUTE])
    return out.select(MINUTE, "avg_power", "avg_raw_intensity", "avg_temperature")


def power_occupancy_by_minute_and_area(electricity: DataFrame, motion: DataFrame) -> DataFrame:
    """Per-room mean power next to per-room occupancy share, per minute.

    Buckets match only when minute and area are both non-null and equal; a
    bucket with a null part appears once per input.
    """
    power = Series(electricity.select(_minute("timestamp"), "area", "power"),
                   means={"avg_power": F.col("power")})
    occupancy = Series(motion.select(_minute("timestamp"), "area", "occupancy"),
                       means={"occupied_share": F.col("occupancy").cast("double")})
    out = align([power, occupancy], [MINUTE, "area"])
    return out.select(MINUTE, "area", "avg_power", "occupied_share")


def minute_join_coverage(electricity: DataFrame, activity: DataFrame) -> DataFrame:
    """How many aligned minutes have both series, only power or only activity.

    ``null_minute_rows`` is the number of inputs that have rows with a null
    time (0, 1 or 2); the four counts add up to the rows of
    ``power_activity_by_minute``.
    """
    aligned = align([_power_series(electricity), _activity_series(activity)], [MINUTE],
                    presence=True)
    m = F.col(MINUTE)
    both = F.col("_in_0") & F.col("_in_1")
    return aligned.agg(
        F.count(F.when(m.isNotNull() & both, 1)).alias("both_minutes"),
        F.count(F.when(m.isNotNull() & F.col("_in_0") & ~F.col("_in_1"), 1)).alias("power_only_minutes"),
        F.count(F.when(m.isNotNull() & ~F.col("_in_0") & F.col("_in_1"), 1)).alias("activity_only_minutes"),
        F.count(F.when(m.isNull(), 1)).alias("null_minute_rows"),
    )


def daily_power_activity_correlation(electricity: DataFrame, activity: DataFrame) -> DataFrame:
    """Per day, Pearson correlation of minute mean power and minute mean intensity.

    Paired minutes are non-null minutes where both means are non-null and
    not NaN. The correlation is null with fewer than two pairs or when
    either series is constant over the day.
    """
    aligned = power_activity_by_minute(electricity, activity, sort=False)
    p, a = F.col("avg_power"), F.col("avg_raw_intensity")
    paired = aligned.where(F.col(MINUTE).isNotNull() & p.isNotNull() & a.isNotNull()
                           & ~F.isnan(p) & ~F.isnan(a))
    # Built from population moments with a guarded division: the built-in
    # corr raises on a zero variance when ANSI mode is on.
    daily = paired.groupBy(wall_date(MINUTE).alias("date")).agg(
        F.count(F.lit(1)).alias("minutes"),
        F.try_divide(F.covar_pop(p, a), F.sqrt(F.var_pop(p) * F.var_pop(a))).alias("_corr"),
        F.min(p).alias("_p_lo"), F.max(p).alias("_p_hi"),
        F.min(a).alias("_a_lo"), F.max(a).alias("_a_hi"))
    defined = ((F.col("minutes") >= 2) & (F.col("_p_lo") < F.col("_p_hi"))
               & (F.col("_a_lo") < F.col("_a_hi")))
    return daily.select("date", "minutes", F.when(defined, F.col("_corr")).alias("correlation"))
