"""Streaming jobs over the raw electricity and activity streams.

* ``maintain_minute_means``: one-minute means kept current by a stateful
  streaming aggregation. The state holds one running sum and count per
  minute (bounded by the time span, not by the row count), so late rows of
  any age update their minute; no watermark, so nothing is dropped. Each
  micro-batch emits the minutes it changed (update mode), and those rows
  replace their predecessors in a table partitioned by day.
* ``ingest_electricity``: lands the raw stream in a date-partitioned table
  with the declared schema, each batch in partitions of its own, so a batch
  that runs again after a stop replaces its rows instead of adding them.
* ``deduplicate_electricity``: keeps each physical reading once, with its
  earliest arrival time, however far apart its copies arrive. The stored
  table itself is the state: a batch appends the readings it sees first
  and corrects arrival times of stored ones, and a replayed batch writes
  the same rows again.
* ``upsert_activity_samples``: one stored wearable sample per device and
  minute, a re-synced sample replacing the one stored before it.
* ``upsert_synced_samples``: the same where samples carry the time of their
  sync, which then decides, however late a sync is delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid.functions.time import wall_date
from wattgrid.operators.dedup import keep_earliest
from wattgrid.plans.power import READING_IDENTITY
from wattgrid.plans.samples import KEY, ORIGIN, file_arrival_order, keyed_samples, sync_order
from wattgrid.sources.schemas import ACTIVITY_SCHEMA, ACTIVITY_SYNC_SCHEMA, ELECTRICITY_SCHEMA
from wattgrid.sources.versions import (
    distinct_values,
    merge_into_partitions,
    read_current,
    read_version,
    replace_partitions,
)
from wattgrid.streaming.refresh import (
    DAY,
    minute_means,
    minute_table_schema,
    read_appended,
    run_until_idle,
    start_batches,
)
from wattgrid.streaming.state import BATCH, merge_changed, merge_old_batches


def maintain_minute_means(spark: SparkSession, source_path: str, schema: T.StructType,
                          time_column: str, value: str, output_column: str,
                          table_path: str, checkpoint: str, available_now: bool = True) -> None:
    """Keep ``table_path`` holding the mean of ``value`` per minute of ``time_column``.

    The table has columns ``minute``, ``output_column`` and the partition
    column ``day`` (date of the minute, null for the null minute).
    """
    means = minute_means(read_appended(spark, source_path, schema), time_column, value,
                         output_column)
    table_schema = minute_table_schema(output_column)

    def apply(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        try:
            if not changed.isEmpty():
                merge_changed(spark, table_path, table_schema, changed, ["minute"], DAY)
        finally:
            changed.unpersist()

    run_until_idle(lambda: start_batches(means, apply, checkpoint, "update", available_now))


def read_minute_means(spark: SparkSession, table_path: str, output_column: str) -> DataFrame:
    """The minute table kept by ``maintain_minute_means``, without its partition column."""
    return (read_current(spark, table_path, minute_table_schema(output_column))
            .select("minute", output_column))


INGESTED_SCHEMA = T.StructType(ELECTRICITY_SCHEMA.fields + [T.StructField("date", T.DateType())])
_INGESTED_PARTS = T.StructType(INGESTED_SCHEMA.fields + [T.StructField(BATCH, T.LongType())])


def ingest_electricity(spark: SparkSession, source_path: str, table_path: str, checkpoint: str,
                       available_now: bool = True) -> None:
    """Land the electricity stream, typed and partitioned by reading date and batch, exactly once.

    A batch writes one file for each date it holds, and more only where a
    date's rows exceed the advisory partition size. Files of earlier batches
    are merged as they grow in number.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*ELECTRICITY_SCHEMA.fieldNames(), wall_date("timestamp").alias("date"),
                            F.lit(batch_id).cast("long").alias(BATCH))
        version = replace_partitions(rows, table_path, ["date", BATCH])
        dates = distinct_values(read_version(spark, table_path, version, _INGESTED_PARTS), "date")
        merge_old_batches(spark, table_path, _INGESTED_PARTS, "date", dates, batch_id)

    stream = read_appended(spark, source_path, ELECTRICITY_SCHEMA)
    run_until_idle(lambda: start_batches(stream, apply, checkpoint, "append", available_now))


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested electricity table, columns in declared order."""
    return read_current(spark, table_path, INGESTED_SCHEMA)


# The de-duplicated table is partitioned by reading day and by the batch
# that first delivered the reading. Copies of a reading share its timestamp
# and so its day; a batch appends its new readings in partitions of its own
# and leaves every earlier partition alone, unless a copy arrives with an
# earlier arrival time than the stored one (a correction).
DEDUPLICATED_SCHEMA = T.StructType(ELECTRICITY_SCHEMA.fields
                                   + [T.StructField(DAY, T.DateType()),
                                      T.StructField(BATCH, T.LongType())])


def deduplicate_electricity(spark: SparkSession, source_path: str, table_path: str,
                            checkpoint: str, available_now: bool = True) -> None:
    """Keep ``table_path`` holding each electricity reading once, earliest arrival kept.

    Each batch is put together with the stored readings of the days it
    touches, written by earlier batches, and grouped by reading:

    * readings not stored yet go to the batch's own ``(day, batch)``
      partitions;
    * readings stored with a later arrival time get the earlier one: only
      the partitions holding them (one earlier batch's rows of one day) are
      written anew.

    Both become visible at once. A replayed batch ignores its own partitions
    in the comparison and so writes exactly what its first attempt wrote.
    Partitions of earlier batches are merged as they grow in number.

    Readings are dealt to tasks by time, so copies meet and each task holds few
    days: one shuffle serves both the comparison and the partitioned write.
    """
    identity = list(READING_IDENTITY)
    stored_at, stored_batch = F.col("_stored_at"), F.col("_stored_batch")

    def apply(batch: DataFrame, batch_id: int) -> None:
        days = distinct_values(batch.select(wall_date("timestamp").alias(DAY)), DAY)
        stored = (read_current(spark, table_path, DEDUPLICATED_SCHEMA, DAY, days)
                  .where(F.col(BATCH) != F.lit(batch_id))
                  .select(*identity, F.col("received_at").alias("_stored_at"), F.col(BATCH).alias("_stored_batch")))
        readings = (batch.select(*identity, "received_at").unionByName(stored, allowMissingColumns=True)
                    .repartitionByRange("timestamp", "device_id", "linkquality")
                    .groupBy(*identity)
                    .agg(F.min("received_at").alias("received_at"), F.min(stored_at).alias("_stored_at"),
                         F.max(stored_batch).alias("_stored_batch"), F.max(stored_batch.isNull()).alias("_arrived")))
        changed = (readings.where(F.col("_arrived") & (stored_batch.isNull() | (F.col("received_at") < stored_at)))
                   .withColumn(DAY, wall_date("timestamp"))
                   .withColumn(BATCH, F.coalesce(stored_batch, F.lit(batch_id).cast("long"))))
        merge_into_partitions(changed.select(*DEDUPLICATED_SCHEMA.fieldNames()), table_path, [DAY, BATCH],
                              DEDUPLICATED_SCHEMA,
                              lambda rows: keep_earliest(rows, [*identity, DAY, BATCH], "received_at"))
        merge_old_batches(spark, table_path, DEDUPLICATED_SCHEMA, DAY, days, batch_id)

    stream = read_appended(spark, source_path, ELECTRICITY_SCHEMA)
    run_until_idle(lambda: start_batches(stream, apply, checkpoint, "append", available_now))


def read_deduplicated(spark: SparkSession, table_path: str) -> DataFrame:
    """The table kept by ``deduplicate_electricity``, columns as in the source."""
    return (read_current(spark, table_path, DEDUPLICATED_SCHEMA)
            .select(*ELECTRICITY_SCHEMA.fieldNames()))


UPSERTED_SCHEMA = T.StructType(
    [T.StructField("minute", T.TimestampNTZType())] + ACTIVITY_SCHEMA.fields
    + [T.StructField(ORIGIN, T.StringType()), T.StructField(DAY, T.DateType())])


def upsert_activity_samples(spark: SparkSession, source_path: str, table_path: str,
                            checkpoint: str, available_now: bool = True) -> None:
    """Keep ``table_path`` holding the last-arrived sample per device and minute.

    Each batch keeps its own latest sample per key (see ``file_arrival_order``)
    and replaces those keys in the day partitions they fall in; later batches
    always win. Samples without a time are all kept, known by the place they
    were read from. Replaying a batch writes the same rows again.
    """
    stream = read_appended(spark, source_path, ACTIVITY_SCHEMA).select(
        "*", file_arrival_order().alias("_arrival"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        latest = (keyed_samples(batch, F.col("_arrival"))
                  .withColumn(DAY, wall_date("minute")).persist())
        try:
            if not latest.isEmpty():
                merge_changed(spark, table_path, UPSERTED_SCHEMA, latest, KEY, DAY)
        finally:
            latest.unpersist()

    run_until_idle(lambda: start_batches(stream, apply, checkpoint, "append", available_now))


def read_upserted(spark: SparkSession, table_path: str) -> DataFrame:
    """The table kept by ``upsert_activity_samples``."""
    return (read_current(spark, table_path, UPSERTED_SCHEMA)
            .select("minute", *ACTIVITY_SCHEMA.fieldNames()))


SYNCED_SCHEMA = T.StructType(
    [T.StructField("minute", T.TimestampNTZType())] + ACTIVITY_SYNC_SCHEMA.fields
    + [T.StructField(ORIGIN, T.StringType()), T.StructField(DAY, T.DateType())])


def upsert_synced_samples(spark: SparkSession, source_path: str, table_path: str,
                          checkpoint: str, available_now: bool = True) -> None:
    """Keep ``table_path`` holding the last-synced sample per device and minute (see ``sync_order``).

    A batch is compared with the stored samples of the days it touches, and
    only those days are written anew. Neither the order of deliveries nor
    running a batch again changes the table.
    """
    stream = read_appended(spark, source_path, ACTIVITY_SYNC_SCHEMA).select(
        "*", file_arrival_order().alias("_place"))
    columns = SYNCED_SCHEMA.fieldNames()

    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh = keyed_samples(batch, sync_order(), F.col("_place")).withColumn(DAY, wall_date("minute")).persist()
        try:
            days = distinct_values(fresh, DAY)
            both = read_current(spark, table_path, SYNCED_SCHEMA, DAY, days).unionByName(fresh.select(*columns))
            latest = both.groupBy(*KEY).agg(F.max_by(F.struct(*columns), sync_order()).alias("_sample"))
            if days:
                replace_partitions(latest.select("_sample.*"), table_path, [DAY])
        finally:
            fresh.unpersist()

    run_until_idle(lambda: start_batches(stream, apply, checkpoint, "append", available_now))


def read_synced(spark: SparkSession, table_path: str) -> DataFrame:
    """The table kept by ``upsert_synced_samples``."""
    return read_current(spark, table_path, SYNCED_SCHEMA).select("minute", *ACTIVITY_SYNC_SCHEMA.fieldNames())
