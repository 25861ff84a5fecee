"""Dates on which the usual level of a device's readings shifts.

The readings of a device shrink to one mean a day before they are looked at
together, so a series is as long as its calendar, whatever the number of rows.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.functions.time import wall_date
from wattgrid.plans.quality import usable_power

SEGMENTS = "source string, device_id long, first_date date, last_date date, days long, level double"


def daily_means(electricity: DataFrame, activity: DataFrame) -> DataFrame:
    """Mean power of each plug and mean intensity of each wearable per date: source, device_id, date, level."""
    power = electricity.where(usable_power("power")).select(
        F.lit("power").alias("source"), "device_id", "timestamp", F.col("power").alias("value"))
    intensity = activity.where("RAW_INTENSITY is not null").select(
        F.lit("activity").alias("source"), F.col("DEVICE_ID").alias("device_id"), F.col("TIMESTAMP").alias("timestamp"),
        F.col("RAW_INTENSITY").cast("double").alias("value"))
    return (power.unionByName(intensity).where(F.year("timestamp") >= 1971)
            .groupBy("source", "device_id", wall_date("timestamp").alias("date")).agg(F.avg("value").alias("level")))


def activity_power_change_points(electricity: DataFrame, activity: DataFrame) -> DataFrame:
    """Segments of dates over which a plug's power or a wearable's intensity stays at one level.

    A series of daily means is cut where that lowers the squared deviations
    from the segments' means by more than a penalty per segment, which grows
    with the noise between neighbouring days. Faulty readings and those of
    reset clocks are left out. Columns: source ('power' or 'activity'),
    device_id, first_date, last_date, days, level.
    """
    def segments(key: tuple, rows: pa.Table) -> pa.Table:
        import numpy as np

        rows = rows.sort_by("date")
        level, dates = rows.column("level").to_numpy(), rows.column("date").to_pylist()
        n = len(level)
        steps = np.diff(level)
        noise = float(np.mean(steps ** 2)) / 2 if n > 1 else 0.0
        penalty = max(3 * np.log(n) * noise, 0.001)
        shifted = level - level.mean()
        total, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (shifted, shifted ** 2))
        # The best way to cut the first k means: its cost, then the number of segments, then the cuts.
        costs, best = np.zeros(n + 1), [(0, ())]
        for k in range(1, n + 1):
            start = np.arange(k)
            spread = squares[k] - squares[:k] - (total[k] - total[:k]) ** 2 / (k - start)
            cost = costs[:k] + np.maximum(spread, 0) + penalty
            ties = np.flatnonzero(cost <= cost.min() + 1e-9 * max(squares[k], penalty))
            number, cuts, i = min((best[i][0] + 1, (*best[i][1], int(i)), i) for i in ties.tolist())
            costs[k] = cost[i]
            best.append((number, cuts))
        first = best[n][1]
        last = [*first[1:], n]
        return pa.table({
            "source": [key[0].as_py()] * len(first), "device_id": pa.array([key[1].as_py()] * len(first), pa.int64()),
            "first_date": [dates[a] for a in first], "last_date": [dates[b - 1] for b in last],
            "days": pa.array([b - a for a, b in zip(first, last)], pa.int64()),
            "level": [float(level[a:b].mean()) for a, b in zip(first, last)]})

    return daily_means(electricity, activity).groupBy("source", "device_id").applyInArrow(segments, SEGMENTS)
