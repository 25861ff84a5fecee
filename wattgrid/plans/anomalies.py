"""Unusual power readings, measured against their own plug's habits.

Each plug draws differently at different times of day, so a reading is
compared with the readings of the same plug in the same hour of day. The
baseline is robust to the outliers it is meant to find: the median and the
median absolute deviation (MAD) of that plug-hour, both exact nearest-index
medians computed with the distributed rank selection of
``wattgrid.operators.profile`` (a plug that sends a third of all readings
is split across many tasks). The score is the modified z-score

    score = 0.6745 * (power - median) / MAD

and a reading is flagged when ``|score| > 3.5``. When the MAD is zero (a
plug-hour that is almost always at the same value, typically standby) the
mean absolute deviation takes its place, scaled by 0.7979; when both are
zero, readings equal to the median score 0 and any other reading is
flagged with an infinite score. Readings without a usable value (null or
NaN power, null time) get a null score and are not flagged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.operators.profile import exact_profile
from wattgrid.sources.partitions import cut_lineage

# Constants of the modified z-score: 0.6745 is the 75th percentile of the
# standard normal (so MAD / 0.6745 estimates the standard deviation),
# 0.7979 is sqrt(2 / pi) for the mean absolute deviation, and 3.5 is the
# usual flagging threshold.
MAD_SCALE = 0.6745
MEAN_AD_SCALE = 0.7979
THRESHOLD = 3.5

KEYS = ["device_id", "hour_of_day"]


def _value_counts(electricity: DataFrame) -> DataFrame:
    """Usable readings reduced to counts of equal (plug, hour of day, power)."""
    p = F.col("power").cast("double")
    usable = F.when(F.col("timestamp").isNotNull() & ~F.isnan(p), p)
    return (electricity.select("device_id", F.hour("timestamp").alias("hour_of_day"),
                               usable.alias("power"))
            .groupBy(*KEYS, "power").agg(F.count(F.lit(1)).alias("_rows")))


def plug_hour_baselines(electricity: DataFrame) -> DataFrame:
    """Per plug and hour of day: readings, median, MAD and mean absolute deviation.

    Both medians are computed from pinned counts of equal values, so the raw
    readings are read once and every later step moves distinct values only.
    """
    counts = cut_lineage(_value_counts(electricity))
    med = exact_profile(counts, KEYS, "power", quantiles=[("median", 0.5)], weight="_rows") \
        .select(*KEYS, "median")
    # Null hours and plugs without a usable reading have no median to deviate from.
    dev = (counts.join(med, KEYS)
           .select(*KEYS, F.abs(F.col("power") - F.col("median")).alias("deviation"), "_rows"))
    mad = exact_profile(dev, KEYS, "deviation", quantiles=[("mad", 0.5)], rows_column="readings",
                        weight="_rows") \
        .select(*KEYS, "readings", "mad", F.col("mean").alias("mean_abs_deviation"))
    return med.join(mad, KEYS)


def power_anomaly_scores(electricity: DataFrame) -> DataFrame:
    """Every reading with its plug-hour baseline, its score and an anomaly flag."""
    hour = F.hour("timestamp")
    base = plug_hour_baselines(electricity)
    rows = electricity.withColumn("hour_of_day", hour)
    joined = rows.join(base, KEYS, "left")
    p = F.col("power").cast("double")
    usable = F.col("timestamp").isNotNull() & p.isNotNull() & ~F.isnan(p)
    diff = p - F.col("median")
    spread = (F.when(F.col("mad") > 0, F.col("mad") / F.lit(MAD_SCALE))
              .when(F.col("mean_abs_deviation") > 0,
                    F.col("mean_abs_deviation") / F.lit(MEAN_AD_SCALE)))
    score = (F.when(~usable | F.col("median").isNull(), F.lit(None).cast("double"))
             .when(spread.isNotNull(), diff / spread)
             .when(diff == 0, F.lit(0.0))
             .otherwise(F.when(diff > 0, F.lit(float("inf"))).otherwise(F.lit(float("-inf")))))
    return joined.select(
        *electricity.columns, "hour_of_day",
        F.col("median").alias("baseline_median"), F.col("mad").alias("baseline_mad"),
        score.alias("score"),
        F.coalesce(F.abs(score) > F.lit(THRESHOLD), F.lit(False)).alias("is_anomaly"))
