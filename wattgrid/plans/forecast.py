"""Hourly power of each plug a day ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.functions.time import floor_hour, wall_date
from wattgrid.plans.quality import usable_power


def hourly_power_forecast(electricity: DataFrame, test_days: int = 7, keep: float = 0.85) -> DataFrame:
    """Forecast the last ``test_days`` dates, each from earlier dates only, next to what happened.

    A forecast is the mean of the plug's earlier days at the same hour, a day
    counting ``keep`` times as much as the one after it; hours that the plug
    never reported take its mean over all hours. Faulty readings and those of
    reset clocks are left out. Columns: device_id, hour, actual, yesterday
    (the same hour one day earlier), forecast.

    Each earlier hour is dealt to the test dates it helps to forecast and
    summed up there, so no series is ever held whole.
    """
    usable = electricity.where(usable_power("power") & (F.year("timestamp") >= 1971))
    latest = usable.agg(F.max(wall_date("timestamp"))).first()[0]
    date = wall_date("hour")
    first = F.greatest(date, F.date_sub(F.lit(latest).cast("date"), test_days - 1))
    hours = usable.groupBy("device_id", floor_hour("timestamp").alias("hour")).agg(F.avg("power").alias("power"))
    dealt = hours.select("device_id", "power", "hour", F.explode(F.sequence(first, F.lit(latest).cast("date"))).alias("date"))
    age = F.date_diff("date", date)
    weight = F.when(age > 0, F.greatest(F.pow(F.lit(keep), age), F.lit(1e-12)))     # old days count a little for ever
    target = F.col("hour") + F.make_dt_interval(age)
    sums = dealt.groupBy("device_id", "date", target.alias("hour")).agg(
        F.max(F.when(age == 0, F.col("power"))).alias("actual"), F.max(F.when(age == 1, F.col("power"))).alias("yesterday"),
        F.sum(weight * F.col("power")).alias("sum"), F.sum(weight).alias("weight"))
    all_hours = Window.partitionBy("device_id", "date")
    level = F.sum("sum").over(all_hours) / F.sum("weight").over(all_hours)
    return (sums.withColumn("forecast", F.coalesce(F.col("sum") / F.col("weight"), level)).where("actual is not null")
            .select("device_id", "hour", "actual", "yesterday", "forecast"))
