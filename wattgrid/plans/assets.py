"""The two stored derived tables: build, check, backfill.

* ``home-automation/bronze/power_by_area_and_date``: the daily power
  profile.
* ``home-automation/silver/power_and_activity_by_minute``: power and
  activity by minute.

Both are stored partitioned by calendar month (an extra ``month`` column
that readers drop): a few dozen rows per day would make daily partitions
a pile of tiny files, while a month is still a small unit to rewrite when
late rows change some of its days.

Each build reads its inputs by key, replaces the whole stored table, logs
the row count and runs its blocking non-empty check on the stored files.
A failing check raises ``CheckFailed`` and the previous version of the
table stays current. The two tables do not depend on each other: the
minute table reads the raw electricity table, not the profile.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid.functions.time import wall_date
from wattgrid.operators.checks import CheckFailed, enforce, non_empty
from wattgrid.plans.alignment import power_activity_by_minute
from wattgrid.plans.power import daily_power_profile, daily_power_profile_for_dates
from wattgrid.sources import keys as K
from wattgrid.sources.store import TableStore

log = logging.getLogger("wattgrid.assets")

PROFILE_SCHEMA = T.StructType([
    T.StructField("timestamp", T.DateType()),
    T.StructField("area", T.StringType()),
    T.StructField("min", T.DoubleType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("max", T.DoubleType()),
    T.StructField("p95", T.DoubleType()),
    T.StructField("p50", T.DoubleType()),
    T.StructField("p05", T.DoubleType()),
])
PARTITION = "month"
_PROFILE_STORED = T.StructType(PROFILE_SCHEMA.fields + [T.StructField(PARTITION, T.DateType())])

MINUTE_SCHEMA = T.StructType([
    T.StructField("minute", T.TimestampNTZType()),
    T.StructField("avg_power", T.DoubleType()),
    T.StructField("avg_raw_intensity", T.DoubleType()),
])
_MINUTE_STORED = T.StructType(MINUTE_SCHEMA.fields + [T.StructField(PARTITION, T.DateType())])


@dataclass
class Outcome:
    asset: str
    row_count: int
    passed: bool


def read_power_profile(spark: SparkSession, store: TableStore) -> DataFrame:
    """The stored daily power profile, columns in their published order."""
    return store.read(spark, K.POWER_BY_AREA_AND_DATE, schema=_PROFILE_STORED,
                      columns=PROFILE_SCHEMA.fieldNames())


def read_power_and_activity(spark: SparkSession, store: TableStore) -> DataFrame:
    """The stored power and activity by minute table (unordered: sort on read)."""
    return store.read(spark, K.POWER_AND_ACTIVITY_BY_MINUTE, schema=_MINUTE_STORED,
                      columns=MINUTE_SCHEMA.fieldNames())


def profile_rows_for_storage(df: DataFrame) -> DataFrame:
    """Profile rows with their storage partition (month of the date)."""
    return df.select(*PROFILE_SCHEMA.fieldNames(),
                     F.trunc("timestamp", "month").alias(PARTITION))


def minute_rows_for_storage(df: DataFrame) -> DataFrame:
    """Minute rows with their storage partition (month of the minute)."""
    return df.select(*MINUTE_SCHEMA.fieldNames(),
                     F.trunc(wall_date("minute"), "month").alias(PARTITION))


def months_between_dates(spark: SparkSession, first: str, last: str) -> DataFrame:
    """The storage partitions (months) of the dates ``first`` to ``last``."""
    lo, hi = F.lit(first).cast("date"), F.lit(last).cast("date")
    return spark.range(1).select(F.explode(F.sequence(
        F.trunc(lo, "month"), F.trunc(hi, "month"), F.expr("INTERVAL 1 MONTH"))).alias(PARTITION))


def months_of(dates: DataFrame, column: str) -> DataFrame:
    """The storage partitions (months) of a column of dates."""
    return dates.select(F.trunc(F.col(column), "month").alias(PARTITION)).distinct()


def replace_profile_rows(store: TableStore, rows: DataFrame, stale) -> None:
    """Put recomputed profile rows in place of the stale ones (see ``TableStore.replace_rows``)."""
    store.replace_rows(profile_rows_for_storage(rows), K.POWER_BY_AREA_AND_DATE, PARTITION,
                       _PROFILE_STORED, **stale)


def replace_minute_rows(store: TableStore, rows: DataFrame, stale) -> None:
    """Put recomputed minute rows in place of the stale ones (see ``TableStore.replace_rows``)."""
    store.replace_rows(minute_rows_for_storage(rows), K.POWER_AND_ACTIVITY_BY_MINUTE, PARTITION,
                       _MINUTE_STORED, **stale)


def power_profile_check(spark: SparkSession, store: TableStore) -> DataFrame:
    """Blocking non-empty check of the stored daily power profile."""
    return non_empty(read_power_profile(spark, store))


def power_and_activity_check(spark: SparkSession, store: TableStore) -> DataFrame:
    """Blocking non-empty check of the stored power and activity table."""
    return non_empty(read_power_and_activity(spark, store))


def _publish(df: DataFrame, store: TableStore, key: str, partition: str) -> Outcome:
    try:
        result = store.publish(df, key, partition_by=[partition], check=non_empty,
                               check_name=f"{key} not empty")
    except CheckFailed as failed:
        log.error("%s: check failed, previous version kept: %s", key, failed.result)
        raise
    log.info("%s: published %d rows", key, result["row_count"])
    return Outcome(key, int(result["row_count"]), bool(result["passed"]))


def build_power_profile(spark: SparkSession, sources: TableStore, outputs: TableStore) -> Outcome:
    """Recompute the daily power profile from ``electricity`` and publish it."""
    electricity = sources.read(spark, K.ELECTRICITY)
    return _publish(profile_rows_for_storage(daily_power_profile(electricity)), outputs,
                    K.POWER_BY_AREA_AND_DATE, PARTITION)


def build_power_and_activity(spark: SparkSession, sources: TableStore,
                             outputs: TableStore) -> Outcome:
    """Recompute power and activity by minute from both roots and publish it."""
    electricity = sources.read(spark, K.ELECTRICITY)
    activity = sources.read(spark, K.ACTIVITY_SAMPLE)
    rows = power_activity_by_minute(electricity, activity, sort=False)
    return _publish(minute_rows_for_storage(rows), outputs, K.POWER_AND_ACTIVITY_BY_MINUTE,
                    PARTITION)


def materialize_all(spark: SparkSession, sources: TableStore, outputs: TableStore) -> DataFrame:
    """Build both derived tables with their checks; one outcome row per table.

    The tables do not depend on each other, so both builds are submitted at
    once (two driver threads, two concurrent Spark jobs sharing the
    executors). Both run to the end even if one fails its check; afterwards
    the run fails (``CheckFailed``) if either check failed.
    """
    builds = ((build_power_profile, K.POWER_BY_AREA_AND_DATE),
              (build_power_and_activity, K.POWER_AND_ACTIVITY_BY_MINUTE))
    with ThreadPoolExecutor(max_workers=len(builds)) as pool:
        futures = [(key, pool.submit(build, spark, sources, outputs)) for build, key in builds]
        outcomes, failures = [], []
        for key, future in futures:
            try:
                outcomes.append(future.result())
            except CheckFailed as failed:
                failures.append(failed)
                outcomes.append(Outcome(key, int(failed.result.get("row_count", 0)), False))
    if failures:
        raise failures[0]
    return spark.createDataFrame(
        [(o.asset, o.row_count, o.passed) for o in outcomes],
        "asset string, row_count bigint, passed boolean")


def backfill_power_profile(spark: SparkSession, sources: TableStore, outputs: TableStore,
                           first: str, last: str) -> DataFrame:
    """Recompute the profile for dates ``first`` to ``last`` and replace only those.

    Returns the recomputed rows as stored. Rows of other dates stay as they
    were (the months holding the range are rewritten with them unchanged).
    The non-empty check then runs on the whole stored table.
    """
    electricity = sources.read(spark, K.ELECTRICITY)
    rows = daily_power_profile_for_dates(electricity, first, last)
    lo, hi = F.lit(first).cast("date"), F.lit(last).cast("date")
    replace_profile_rows(outputs, rows, {"stale": F.col("timestamp").between(lo, hi),
                                         "touched": months_between_dates(spark, first, last)})
    enforce(power_profile_check(spark, outputs), f"{K.POWER_BY_AREA_AND_DATE} not empty")
    return read_power_profile(spark, outputs).where(F.col("timestamp").between(lo, hi))


def backfill_power_and_activity(spark: SparkSession, sources: TableStore, outputs: TableStore,
                                first: str, last: str) -> DataFrame:
    """Recompute power and activity for days ``first`` to ``last``; replace only those days."""
    lo, hi = F.lit(first).cast("date"), F.lit(last).cast("date")
    start, end = lo.cast("timestamp_ntz"), F.date_add(hi, 1).cast("timestamp_ntz")
    electricity = sources.read(spark, K.ELECTRICITY)
    activity = sources.read(spark, K.ACTIVITY_SAMPLE)
    e = electricity.where((F.col("timestamp") >= start) & (F.col("timestamp") < end))
    a = activity.where((F.col("TIMESTAMP") >= start) & (F.col("TIMESTAMP") < end))
    rows = power_activity_by_minute(e, a, sort=False)
    replace_minute_rows(outputs, rows, {"stale": wall_date("minute").between(lo, hi),
                                        "touched": months_between_dates(spark, first, last)})
    enforce(power_and_activity_check(spark, outputs),
            f"{K.POWER_AND_ACTIVITY_BY_MINUTE} not empty")
    stored = read_power_and_activity(spark, outputs)
    return (stored.where(wall_date("minute").between(lo, hi))
            .orderBy(F.col("minute").asc_nulls_first()))
