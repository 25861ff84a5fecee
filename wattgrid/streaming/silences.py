"""Alerts for plugs that fall silent, kept current as readings arrive.

Two versioned tables: ``hours`` holds the first and last arrival of each plug
in each clock hour, ``alerts`` the alerts that stand. A batch adds its hours
in partitions of its own and works out anew the alerts of the days that it
can have changed: those it touched, the days before them, and those since the
latest arrival known so far, whose last silences have grown. An alert is thus
raised while its plug is still silent, and taken back if rows that arrive
later disprove it. First and last arrivals stay the same however often a
batch runs, so a restart neither loses nor repeats an alert.
"""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid.functions.time import wall_date
from wattgrid.plans.silences import merged_hours, reporting_hours, silence_alerts
from wattgrid.sources.schemas import ELECTRICITY_SCHEMA
from wattgrid.sources.versions import (
    current_partitions,
    distinct_values,
    read_current,
    read_version,
    replace_partitions,
)
from wattgrid.streaming.refresh import DAY, read_appended, run_until_idle, start_batches
from wattgrid.streaming.state import BATCH, merge_old_batches

log = logging.getLogger("wattgrid.silences")

_TIME = T.TimestampNTZType()
HOURS_SCHEMA = T.StructType([
    T.StructField("device_id", T.LongType()), T.StructField("hour", _TIME), T.StructField("first", _TIME),
    T.StructField("last", _TIME), T.StructField(DAY, T.DateType()), T.StructField(BATCH, T.LongType())])
ALERTS_SCHEMA = T.StructType([
    T.StructField("device_id", T.LongType()), T.StructField("silent_since", _TIME), T.StructField("alert_at", _TIME),
    T.StructField(DAY, T.DateType())])


def alert_silences(spark: SparkSession, source_path: str, table_dir: str, checkpoint: str,
                   available_now: bool = True) -> None:
    """Keep the alerts below ``table_dir`` in step with the electricity rows under ``source_path``."""
    hours_path, alerts_path = f"{table_dir}/hours", f"{table_dir}/alerts"

    def apply(batch: DataFrame, batch_id: int) -> None:
        hours = reporting_hours(batch).withColumn(DAY, wall_date("hour")).withColumn(BATCH, F.lit(batch_id).cast("long"))
        known = _latest(spark, hours_path, batch_id)
        version = replace_partitions(hours.select(*HOURS_SCHEMA.fieldNames()), hours_path, [DAY, BATCH])
        own = read_version(spark, hours_path, version, HOURS_SCHEMA)
        touched, newest = set(distinct_values(own, DAY)), own.agg(F.max("last")).first()[0]
        if not touched:
            return
        merge_old_batches(spark, hours_path, HOURS_SCHEMA, DAY, list(touched), batch_id,
                          lambda rows: merged_hours(rows, DAY, BATCH))
        latest, day = max(newest, known or newest), timedelta(days=1)
        since = (known or newest) - timedelta(hours=1)
        changed = [d for d in _days(spark, hours_path)
                   if d in touched or d + day in touched or since.date() <= d <= latest.date()]
        near = merged_hours(read_current(spark, hours_path, HOURS_SCHEMA, DAY, list({*changed, *(d + day for d in changed)})))
        alerts = silence_alerts(near, latest).withColumn(DAY, wall_date("silent_since"))
        replace_partitions(alerts.where(F.col(DAY).isin(changed)), alerts_path, [DAY], emptied=changed)
        log.info("batch %d: alerts of %d days are current", batch_id, len(changed))

    stream = read_appended(spark, source_path, ELECTRICITY_SCHEMA)
    run_until_idle(lambda: start_batches(stream, apply, checkpoint, "append", available_now))


def read_silence_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The alerts that stand: device_id, silent_since, alert_at."""
    return read_current(spark, f"{table_dir}/alerts", ALERTS_SCHEMA).drop(DAY)


def _days(spark: SparkSession, path: str, but: int | None = None) -> list[date]:
    """The days that the table at ``path`` has rows for, other than those of batch ``but``."""
    names = (name.split("/") for name in current_partitions(spark, path) or {})
    return sorted({date.fromisoformat(day.split("=")[1]) for day, batch in names if batch != f"{BATCH}={but}"})


def _latest(spark: SparkSession, path: str, batch_id: int):
    """The latest arrival that earlier batches stored."""
    days = _days(spark, path, but=batch_id)
    if not days:
        return None
    newest = read_current(spark, path, HOURS_SCHEMA, DAY, days[-1:])
    return newest.where(F.col(BATCH) != batch_id).agg(F.max("last")).first()[0]
