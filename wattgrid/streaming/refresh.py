"""Keep the stored derived tables current as source rows arrive.

The sources are append-only folders of Parquet files. Rows may arrive in
any order and arbitrarily late, including rows without a time, so no
watermark is used (it would drop late rows).

* daily power profile: each micro-batch adds the counts of its distinct
  ``(date, area, power)`` values to a counts table, in partitions of its
  own. The profile of the dates it touched is recomputed from all their
  counts (exact percentiles need the whole distribution of a date, which
  the counts are) and replaces the rows of those dates in the stored
  profile. Nothing is kept in streaming state. What earlier batches left
  for a date is merged as it grows in number.
* power and activity by minute: a stateful streaming aggregation keeps the
  running mean per minute of each input, stored in one minute table per
  input (partitioned by day). After a batch of either input, the touched
  days are re-aligned from both minute tables and replace the rows of those
  days in the stored table.

After every update the blocking non-empty check runs on the stored table.
All tables are versioned (``wattgrid.sources.versions``), so a job may stop
at any point: the restart runs the unfinished batch again, which writes the
same partitions and values as before. With ``availableNow`` a run consumes
what has arrived and stops; a run with nothing new starts no batch and
rewrites nothing.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid.functions.time import floor_minute, wall_date
from wattgrid.operators.align import Series, align
from wattgrid.operators.checks import enforce
from wattgrid.operators.profile import exact_profile
from wattgrid.plans import assets
from wattgrid.sources import keys as K
from wattgrid.sources.schemas import ACTIVITY_SCHEMA, ELECTRICITY_SCHEMA
from wattgrid.sources.store import TableStore
from wattgrid.sources.versions import (
    distinct_values,
    read_current,
    read_version,
    replace_partitions,
)
from wattgrid.streaming.state import BATCH, merge_changed, merge_old_batches

log = logging.getLogger("wattgrid.refresh")

DAY = "day"


def read_appended(spark: SparkSession, path: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files appended under ``path``, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_until_idle(start: Callable[[], object]) -> None:
    """Start a streaming query and wait for it; re-raise its failure."""
    query = start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_batches(stream: DataFrame, apply, checkpoint: str, mode: str, available_now: bool):
    """Start ``stream`` with ``apply`` run on every micro-batch (``foreachBatch``)."""
    writer = (stream.writeStream.outputMode(mode).foreachBatch(apply)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


VALUE_COUNTS_SCHEMA = T.StructType([
    T.StructField("timestamp", T.DateType()),
    T.StructField("area", T.StringType()),
    T.StructField("power", T.DoubleType()),
    T.StructField("rows", T.LongType()),
    T.StructField(BATCH, T.LongType()),
])


def refresh_power_profile(spark: SparkSession, electricity_path: str, outputs: TableStore,
                          state_dir: str, available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> None:
    """Apply newly arrived electricity rows to the stored daily power profile.

    ``max_files_per_trigger`` bounds each micro-batch, so a large backlog is
    worked off in several bounded batches (``availableNow`` honours it).
    """
    counts_path = f"{state_dir}/value_counts/electricity"
    stream = read_appended(spark, electricity_path, ELECTRICITY_SCHEMA, max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        counts = (batch.groupBy(wall_date("timestamp").alias("timestamp"), F.col("area"),
                                F.col("power").cast("double").alias("power"))
                  .agg(F.count(F.lit(1)).alias("rows"))
                  .withColumn(BATCH, F.lit(batch_id).cast("long")))
        version = replace_partitions(counts, counts_path, ["timestamp", BATCH])
        dates = (read_version(spark, counts_path, version, VALUE_COUNTS_SCHEMA)
                 .select("timestamp").distinct())
        touched = distinct_values(dates, "timestamp")
        merge_old_batches(spark, counts_path, VALUE_COUNTS_SCHEMA, "timestamp", touched, batch_id,
                          lambda rows: rows.groupBy("timestamp", "area", "power", BATCH)
                          .agg(F.sum("rows").alias("rows")))
        stored = read_current(spark, counts_path, VALUE_COUNTS_SCHEMA, "timestamp", touched)
        profile = exact_profile(stored, ["timestamp", "area"], "power", weight="rows")
        assets.replace_profile_rows(outputs, profile, {
            "stale": dates.select(F.struct(F.col("timestamp").alias("v")).alias("_stale")),
            "stale_of": F.struct(F.col("timestamp").alias("v")),
            "touched": assets.months_of(dates, "timestamp")})
        result = enforce(assets.power_profile_check(spark, outputs),
                         f"{K.POWER_BY_AREA_AND_DATE} not empty")
        log.info("batch %d: profile holds %d rows", batch_id, result["row_count"])

    run_until_idle(lambda: start_batches(stream, apply, f"{state_dir}/checkpoints/electricity",
                                         "append", available_now))


def minute_table_schema(column: str) -> T.StructType:
    return T.StructType([T.StructField("minute", T.TimestampNTZType()),
                         T.StructField(column, T.DoubleType()),
                         T.StructField(DAY, T.DateType())])


def minute_means(stream: DataFrame, time_column: str, value: str, column: str) -> DataFrame:
    """Streaming running mean of ``value`` per minute (update mode emits changed minutes)."""
    return (stream.groupBy(floor_minute(time_column).alias("minute"))
            .agg(F.avg(F.col(value).cast("double")).alias(column))
            .select("minute", column, wall_date("minute").alias(DAY)))


def refresh_power_and_activity(spark: SparkSession, electricity_path: str, activity_path: str,
                               outputs: TableStore, state_dir: str,
                               max_files_per_trigger: int | None = None) -> None:
    """Apply newly arrived rows of either input to the stored minute table.

    The inputs are consumed one after the other, each with its own
    checkpoint and minute table. Each batch re-aligns the days it touched
    from both minute tables, so the order of arrivals does not change the
    final table.
    """
    inputs = {
        "electricity": (electricity_path, ELECTRICITY_SCHEMA, "timestamp", "power", "avg_power"),
        "activity": (activity_path, ACTIVITY_SCHEMA, "TIMESTAMP", "RAW_INTENSITY",
                     "avg_raw_intensity"),
    }
    tables = {name: f"{state_dir}/minutes/{name}" for name in inputs}

    def realign(days: DataFrame) -> None:
        series, touched = [], distinct_values(days, DAY)
        for name, (_, _, _, _, column) in inputs.items():
            schema = minute_table_schema(column)
            minutes = read_current(spark, tables[name], schema, DAY, touched)
            series.append(Series(minutes.select("minute", column), means={column: F.col(column)}))
        rows = align(series, ["minute"]).select(*assets.MINUTE_SCHEMA.fieldNames())
        assets.replace_minute_rows(outputs, rows, {
            "stale": days.select(F.struct(F.col(DAY).alias("v")).alias("_stale")).distinct(),
            "stale_of": F.struct(wall_date("minute").alias("v")),
            "touched": assets.months_of(days, DAY)})
        enforce(assets.power_and_activity_check(spark, outputs),
                f"{K.POWER_AND_ACTIVITY_BY_MINUTE} not empty")

    def apply_for(name: str, column: str):
        def apply(changed: DataFrame, batch_id: int) -> None:
            changed = changed.persist()
            try:
                if changed.isEmpty():
                    return
                merged = merge_changed(spark, tables[name], minute_table_schema(column), changed,
                                       ["minute"], DAY)
                realign(merged.select(DAY).distinct())
            finally:
                changed.unpersist()
        return apply

    for name, (path, schema, ts, value, column) in inputs.items():
        means = minute_means(read_appended(spark, path, schema, max_files_per_trigger),
                             ts, value, column)
        run_until_idle(lambda: start_batches(means, apply_for(name, column),
                                             f"{state_dir}/checkpoints/{name}", "update", True))
