"""Rooms across the sensor tables, whichever way their labels were typed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.functions.rooms import room_label
from wattgrid.functions.time import utc_date, wall_date
from wattgrid.plans.quality import usable_power
from wattgrid.plans.sequences import energy_by_area_day

# Temperatures that climate sensors send when they reset.
RESET_TEMPERATURES = (85.0, -40.0)


def daily_room_summary(electricity: DataFrame, climate: DataFrame, motion: DataFrame) -> DataFrame:
    """One row per date and room of any table: power, energy, climate and occupancy.

    Means leave out faulty values; a column without values is null. Readings
    without an area form one room. Columns: date, room, mean_power,
    energy_kwh, mean_temperature, mean_humidity, occupied_share.

    Each table shrinks to sums per date and typed label first, so labels are
    compared, and tables put together, on few rows.
    """
    temperature, humidity = F.col("temperature"), F.col("humidity")
    finite = ~F.isnan(temperature) & (F.abs(temperature) < float("inf")) & ~temperature.isin(*RESET_TEMPERATURES)
    values = {
        "power": F.when(usable_power("power"), F.col("power")),
        "temperature": F.when(finite, temperature),
        "humidity": F.when(humidity.between(0, 100), humidity),
        "occupancy": F.col("occupancy").cast("double")}

    def sums(table: DataFrame, date, *names: str) -> DataFrame:
        return table.where("timestamp is not null").groupBy(date.alias("date"), "area").agg(
            *(F.sum(values[n]).alias(f"{n}_sum") for n in names), *(F.count(values[n]).alias(f"{n}_n") for n in names))

    parts = sums(electricity, wall_date("timestamp"), "power")
    for other in (sums(climate, utc_date("timestamp"), "temperature", "humidity"),
                  sums(motion, wall_date("timestamp"), "occupancy"), energy_by_area_day(electricity)):
        parts = parts.unionByName(other, allowMissingColumns=True)

    def mean(name: str):
        return F.sum(f"{name}_sum") / F.nullif(F.sum(f"{name}_n"), F.lit(0))

    return parts.groupBy("date", room_label("area").alias("room")).agg(
        mean("power").alias("mean_power"), F.sum("energy_kwh").alias("energy_kwh"),
        mean("temperature").alias("mean_temperature"), mean("humidity").alias("mean_humidity"),
        mean("occupancy").alias("occupied_share"))
