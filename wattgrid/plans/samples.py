"""One stored wearable sample per device and minute.

Wearables re-sync minutes they already delivered, sometimes with different
values. The stored table keeps one sample per ``(DEVICE_ID, minute)``,
``minute`` being the sample time floored to its minute: the sample that
arrived last replaces the ones before it. Samples without a time cannot be
told to be re-syncs of one another, so each of them is kept.

Where samples carry the time of their sync (``SYNCED_AT``), that decides which
came last (``sync_order``), in whatever order files and rows are read.
Without it, the order of files and rows has to (``file_arrival_order``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattgrid.functions.time import floor_minute

SAMPLE_COLUMNS = ["TIMESTAMP", "DEVICE_ID", "USER_ID", "RAW_INTENSITY", "STEPS", "RAW_KIND",
                  "HEART_RATE"]
SYNCED_AT = "SYNCED_AT"
ORIGIN = "origin"
KEY = ["DEVICE_ID", "minute", ORIGIN]


def file_arrival_order(synced_at: Column | None = None) -> Column:
    """Arrival position of a row read from files: delivery folder, file name, row number.

    Deliveries must have names that sort in the order they came. File times
    play no part: tasks of one write finish in any order, and copying a
    folder changes them. ``synced_at``, where rows carry a sync time, comes
    before all of these.
    """
    place = [F.col("_metadata.file_path"), F.col("_metadata.row_index")]
    return F.struct(*([synced_at] if synced_at is not None else []), *place)


def sync_order() -> Column:
    """The order of samples by the time of their sync.

    Of samples that one sync delivered for the same minute, the one with the
    greater values counts as the last: intensity first, then steps, kind,
    heart rate, wearer and time.
    """
    return F.struct(SYNCED_AT, "RAW_INTENSITY", "STEPS", "RAW_KIND", "HEART_RATE", "USER_ID", "TIMESTAMP")


def keyed_samples(activity: DataFrame, arrival: Column, place: Column | None = None) -> DataFrame:
    """``latest_samples`` with the column ``origin``, which completes the key of a stored sample.

    It is null, or the ``place`` that a sample without a time was read from,
    by default its arrival position.
    """
    columns = [c for c in activity.columns if c in (*SAMPLE_COLUMNS, SYNCED_AT)]
    latest = (activity.select(F.struct(*columns).alias("_sample"), arrival.alias("_arrival"),
                              (arrival if place is None else place).alias("_place"),
                              floor_minute("TIMESTAMP").alias("minute"))
              .withColumn(ORIGIN, F.when(F.col("minute").isNull(), F.col("_place").cast("string")))
              .groupBy(F.col("_sample.DEVICE_ID").alias("DEVICE_ID"), "minute", ORIGIN)
              .agg(F.max_by("_sample", "_arrival").alias("_sample")))
    return latest.select("minute", *[F.col("_sample")[c].alias(c) for c in columns], ORIGIN)


def latest_samples(activity: DataFrame, arrival: Column, place: Column | None = None) -> DataFrame:
    """The last-arrived sample of every device and minute, and every sample without a time.

    ``arrival`` orders the rows by arrival, without ties (for example
    ``file_arrival_order()`` on a file scan). One aggregation with partial
    aggregation before the shuffle; a minute re-synced many times costs one
    row per task.
    """
    return keyed_samples(activity, arrival, place).drop(ORIGIN)


def daily_steps_by_wearer(activity: DataFrame, arrival: Column, place: Column | None = None) -> DataFrame:
    """Steps per wearer and calendar date, each device-minute counted once.

    Re-synced minutes are first reduced to their last-arrived sample
    (``latest_samples``), then steps are summed per wearer over all their
    devices. Samples without a time count under a null date, each as a
    minute. Columns: date, USER_ID, devices, minutes, steps.
    """
    latest = latest_samples(activity, arrival, place)
    return (latest.groupBy(F.to_date("minute").alias("date"), "USER_ID")
            .agg(F.countDistinct("DEVICE_ID").alias("devices"),
                 F.count(F.lit(1)).alias("minutes"),
                 F.coalesce(F.sum("STEPS"), F.lit(0)).cast("long").alias("steps")))
