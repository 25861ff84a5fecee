"""Ingestion monitoring and validation of the raw tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid.functions.rooms import room_label
from wattgrid.functions.time import utc_date, wall_date
from wattgrid.operators.dedup import distinct_rows
from wattgrid.plans.power import READING_IDENTITY, deduplicated_readings
from wattgrid.plans.profiles import reading_date
from wattgrid.sources.schemas import READINGS_SCHEMA, conform
from wattgrid.sources.store import TableStore

ELECTRICITY_COLUMNS = READING_IDENTITY + ("received_at",)
STUCK_POWER = 65535.0       # what a plug with a broken meter reports


def usable_power(power: str) -> Column:
    """Whether a power value can be true: finite, not negative, and not the stuck value."""
    value = F.col(power)
    return F.coalesce((value >= 0) & (value < float("inf")) & (value != STUCK_POWER), F.lit(False))


def electricity_readings(electricity: DataFrame) -> DataFrame:
    """The three columns the derived tables use, with their types enforced.

    ``timestamp`` becomes wall-clock ``TIMESTAMP_NTZ`` (a zoned input is
    expressed in UTC), ``area`` a string, ``power`` a double (integers
    widen exactly). Every row is kept. Raises ``SchemaError`` naming the
    column when one is missing or cannot be cast.
    """
    return conform(electricity, READINGS_SCHEMA, "electricity")


def electricity_deduplicated(electricity: DataFrame) -> DataFrame:
    """One row per physical reading, received_at the earliest of its copies."""
    return deduplicated_readings(electricity)


def clean_electricity_load(electricity: DataFrame) -> DataFrame:
    """One row per physical reading, with its room in one spelling and its fault, if any.

    Deliveries that differ only in the spelling of the room or in their
    arrival are one reading: ``received_at`` is the earliest, ``copies`` their
    number. ``fault`` is 'timestamp' without a time or with that of a reset
    clock (before 1971), 'power' for a power that cannot be true, else null.
    """
    # Copies with one spelling merge before any label is looked at.
    merged = electricity.groupBy(*READING_IDENTITY).agg(
        F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("copies"))
    identity = [c if c != "area" else "room" for c in READING_IDENTITY]
    fault = (F.when(F.coalesce(F.year("timestamp") < 1971, F.lit(True)), "timestamp")
             .when(~usable_power("power"), "power"))
    return (merged.withColumn("room", room_label("area")).groupBy(*identity)
            .agg(F.min("received_at").alias("received_at"), F.sum("copies").alias("copies"))
            .withColumn("fault", fault))


def electricity_quality_report(electricity: DataFrame) -> DataFrame:
    """Counts of missing, invalid and repeated readings, in one row.

    ``repeated_rows`` is the row count minus the number of distinct rows
    over all eight columns (null equals null, NaN equals NaN). Everything is
    counted from the distinct rows and their multiplicities: one
    aggregation with partial aggregation before its shuffle, so repeats
    collapse where they are read, then one small global sum.
    """
    distinct = distinct_rows(electricity, ELECTRICITY_COLUMNS)
    copies = F.col("_copies")
    p = F.col("power")

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, copies)), F.lit(0)).cast("long")

    return distinct.agg(
        rows_where(F.lit(True)).alias("row_count"),
        rows_where(F.col("timestamp").isNull()).alias("null_timestamp"),
        rows_where(F.col("area").isNull()).alias("null_area"),
        rows_where(p.isNull()).alias("null_power"),
        rows_where(F.isnan(p)).alias("nan_power"),
        rows_where((p < 0) & ~F.isnan(p)).alias("negative_power"),
        (F.coalesce(F.sum(copies), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
    )


def daily_row_counts(sources: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows received per source and calendar date of the reading time.

    ``sources`` maps the reported source name to the table and its time
    column. Zoned times count on their UTC date.
    """
    parts = []
    for name, (df, ts) in sources.items():
        parts.append(df.groupBy(reading_date(df, ts).alias("date"))
                     .agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("source"), "date", "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dates_touched_after(electricity: DataFrame, cutoff: str) -> DataFrame:
    """Reading dates of rows received strictly after ``cutoff``.

    The set an incremental refresh has to recompute: per date, the number
    of such rows and their earliest reading time.
    """
    late = electricity.where(F.col("received_at") > F.lit(cutoff).cast(T.TimestampNTZType()))
    return (late.groupBy(wall_date("timestamp").alias("date"))
            .agg(F.count(F.lit(1)).alias("new_rows"),
                 F.min("timestamp").alias("earliest_timestamp")))


def orphan_device_readings(readings: Mapping[str, DataFrame], devices: DataFrame) -> DataFrame:
    """Readings whose device is missing from the registry, per reading table.

    Each table is first reduced to one row per device (partial aggregation
    before the shuffle), so the join with the registry moves one row per
    device, and a device sending a third of all readings costs nothing
    extra. One row per table, even when counts are zero.
    """
    registry = devices.select("device_id").distinct().withColumn("_known", F.lit(True))
    parts = []
    for name, df in readings.items():
        per_device = df.groupBy("device_id").agg(F.count(F.lit(1)).alias("_rows"))
        flagged = per_device.join(registry, "device_id", "left")
        orphan = F.col("_known").isNull()
        parts.append(flagged.agg(
            F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count(F.when(orphan, F.col("device_id"))).cast("long").alias("orphan_devices"),
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("total_rows"))
            .select(F.lit(name).alias("source"), "orphan_rows", "orphan_devices", "total_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_row_counts(spark: SparkSession, store: TableStore, keys: list[str]) -> DataFrame:
    """Current row count of each source, read by key from its domain's root."""
    parts = [store.read(spark, key).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(key).alias("key"), "row_count") for key in keys]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_distinct_devices_by_area_day(electricity: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated number of distinct reporting plugs per date and area.

    One mergeable HLL sketch per group (partial aggregation, fixed size
    whatever the group's row count). At small cardinalities the sketch
    keeps exact hashes, so counts up to a few hundred come back exact; above
    that the relative standard error is about ``1.04 / sqrt(2 ** lg_config_k)``.
    """
    return (electricity.groupBy(wall_date("timestamp").alias("date"), F.col("area"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("device_id", lg_config_k))
                 .alias("devices")))


def climate_sensor_resets(climate: DataFrame) -> DataFrame:
    """Readings at the sensors' reset values (85.0 and -40.0 degrees) per UTC date and device.

    Only device-days with such a reading appear. Columns: date, device_id,
    high_resets, low_resets, readings (all rows of the device-day).
    """
    high, low = F.count_if(F.col("temperature") == 85.0), F.count_if(F.col("temperature") == -40.0)
    return (climate.groupBy(utc_date("timestamp").alias("date"), "device_id")
            .agg(high.alias("high_resets"), low.alias("low_resets"), F.count(F.lit(1)).alias("readings"))
            .where("high_resets + low_resets > 0"))
