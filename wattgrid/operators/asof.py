"""As-of join: the latest event before each row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.functions.time import wall_date


def latest_before(rows: DataFrame, events: DataFrame, key: str, row_time: str, event_time: str,
                  name: str = "latest") -> DataFrame:
    """Add to each of ``rows`` the latest event of its ``key`` at or before its time, however old.

    The event comes as the struct ``name``, null if there is none or if the
    row's key or time is null. ``events`` has at most one row for each key
    and time; those without a key or time are ignored.

    Rows and events are ordered together within each key and day, so no task
    holds all rows of a key. What a day takes over from earlier days is one
    event, found among the last events of the days.
    """
    has_place = F.col(key).isNotNull() & F.col(row_time).isNotNull()
    placed = rows.where(has_place).select(F.col(key).alias("key"), F.col(row_time).alias("time"),
                                          F.struct(*rows.columns).alias("row"))
    known = events.where(F.col(key).isNotNull() & F.col(event_time).isNotNull()).select(
        F.col(key).alias("key"), F.col(event_time).alias("time"), F.struct(*events.columns).alias("event"))
    placed, known = (df.withColumn("day", wall_date("time")) for df in (placed, known))
    last = F.struct("time", "event")
    days = (known.groupBy("key", "day").agg(F.max_by(last, "time").alias("last"))
            .unionByName(placed.select("key", "day").distinct(), allowMissingColumns=True)
            .groupBy("key", "day").agg(F.max_by("last", "last.time").alias("last")))
    earlier = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    taken_over = (days.select("key", "day", F.last("last", ignorenulls=True).over(earlier).alias("last"))
                  .where("last is not null").select("key", "day", "last.*"))
    together = known.unionByName(taken_over).unionByName(placed, allowMissingColumns=True)
    so_far = (Window.partitionBy("key", "day").orderBy("time", F.col("row").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (together.withColumn("event", F.last("event", ignorenulls=True).over(so_far))
             .where("row is not null").select("row.*", F.col("event").alias(name)))
    others = rows.where(~has_place)
    return found.unionByName(others, allowMissingColumns=True)
