"""Daily profiles of wearable intensity and room climate.

Same rules as the power profiles (``wattgrid.plans.power``). Climate sensors
report zoned instants; their calendar date is the date in UTC, whatever the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid.functions.time import utc_date, wall_date
from wattgrid.operators.profile import exact_profile


def reading_date(df: DataFrame, column: str) -> Column:
    """Calendar date of a reading time: UTC date for zoned, as written for naive."""
    if isinstance(df.schema[column].dataType, T.TimestampType):
        return utc_date(column)
    return wall_date(column)


def daily_activity_profile(activity: DataFrame) -> DataFrame:
    """Raw-intensity profile per date and wearable; min and max stay integers."""
    df = activity.select(wall_date("TIMESTAMP").alias("date"), "DEVICE_ID", "RAW_INTENSITY")
    return exact_profile(df, ["date", "DEVICE_ID"], "RAW_INTENSITY")


def _climate_profile(climate: DataFrame, value: str) -> DataFrame:
    df = climate.select(reading_date(climate, "timestamp").alias("date"), "area",
                        F.col(value).cast("double").alias(value))
    return exact_profile(df, ["date", "area"], value)


def daily_temperature_profile(climate: DataFrame) -> DataFrame:
    """Temperature profile per UTC date and area, sensor reset values included."""
    return _climate_profile(climate, "temperature")


def daily_humidity_profile(climate: DataFrame) -> DataFrame:
    """Relative-humidity profile per UTC date and area, values above 100 included."""
    return _climate_profile(climate, "humidity")
