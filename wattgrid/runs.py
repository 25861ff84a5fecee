"""Ready-to-run jobs over a folder of source tables.

Each function takes a session and a folder holding the raw tables as one
Parquet file per table (``electricity.parquet``, ``activity_sample.parquet``,
``temperature_humidity.parquet``, ``motion_sensor.parquet``,
``zigbee_devices.parquet``) and returns the job's result as a DataFrame.

Jobs that store tables write them under the warehouse folder named by the
session setting ``wattgrid.warehouse.dir``; when it is unset they use a
fresh folder below the session's checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.operators.checks import CheckFailed, ordered_percentiles
from wattgrid.plans import (
    alignment,
    anomalies,
    assets,
    clusters,
    fleet,
    forecast,
    levels,
    occupancy,
    power,
    profiles,
    quality,
    rooms,
    samples,
    sequences,
    silences,
)
from wattgrid.session import new_work_dir
from wattgrid.sources import keys as K
from wattgrid.sources.folder import folder_sources, read_source, warehouse
from wattgrid.sources.partitions import cut_lineage
from wattgrid.sources.store import TableStore

WAREHOUSE_SETTING = "wattgrid.warehouse.dir"


def warehouse_store(spark: SparkSession) -> TableStore:
    """The store derived tables are published to."""
    root = spark.conf.get(WAREHOUSE_SETTING, None) or new_work_dir(spark, "warehouse")
    return warehouse(root)


def _e(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, "electricity")


def _a(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, "activity_sample")


def _c(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, "temperature_humidity")


def _m(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, "motion_sensor")


def _d(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, "zigbee_devices")


# -- stored derived tables -------------------------------------------------

def daily_power_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Build, publish and check the daily power profile; return the stored table."""
    store = warehouse_store(spark)
    assets.build_power_profile(spark, folder_sources(folder), store)
    return assets.read_power_profile(spark, store)


def power_activity_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Build, publish and check power and activity by minute; stored rows, sorted."""
    store = warehouse_store(spark)
    assets.build_power_and_activity(spark, folder_sources(folder), store)
    return (assets.read_power_and_activity(spark, store)
            .orderBy(F.col("minute").asc_nulls_first()))


def _check_after_build(spark: SparkSession, build, check) -> DataFrame:
    """Build and publish a table, then return its check counted on the stored files.

    A failing check blocks the build: ``CheckFailed`` stops the publish, the
    error is logged and nothing downstream runs. The check's own row
    (``passed`` false, ``row_count``) is returned so the outcome can be
    reported and stored.
    """
    store = warehouse_store(spark)
    try:
        build(store)
    except CheckFailed as failed:
        return spark.createDataFrame(
            [(bool(failed.result.get("passed", False)), int(failed.result.get("row_count", 0)))],
            "passed boolean, row_count bigint")
    return check(spark, store)


def daily_power_profile_check(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty check of the daily power profile, counted on the stored table."""
    return _check_after_build(
        spark, lambda store: assets.build_power_profile(spark, folder_sources(folder), store),
        assets.power_profile_check)


def power_activity_by_minute_check(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty check of power and activity by minute, counted on the stored table."""
    return _check_after_build(
        spark, lambda store: assets.build_power_and_activity(spark, folder_sources(folder), store),
        assets.power_and_activity_check)


def materialize_all_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Build both derived tables with their blocking checks; one outcome row each."""
    return assets.materialize_all(spark, folder_sources(folder), warehouse_store(spark))


def source_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each source present in the folder, read by key."""
    keys = [K.ELECTRICITY, K.TEMPERATURE_HUMIDITY, K.MOTION_SENSOR, K.ZIGBEE_DEVICES,
            K.ACTIVITY_SAMPLE]
    return quality.source_row_counts(spark, folder_sources(folder), keys)


# -- profiles --------------------------------------------------------------

def daily_power_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Daily power profile per area with sketch-based percentiles, for very large groups."""
    return power.daily_power_profile_approx(_e(spark, folder))


def power_profile_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """All-time power profile per area, every reading whatever its time."""
    return power.power_profile_by_area(_e(spark, folder))


def hourly_power_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Power profile per wall-clock hour and area."""
    return power.hourly_power_profile(_e(spark, folder))


def daily_power_profile_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Daily power profile per plug, whatever the rows' area labels."""
    return power.daily_power_profile_by_device(_e(spark, folder))


def daily_power_profile_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Daily power profile per plug model from the device registry."""
    return power.daily_power_profile_by_model(_e(spark, folder), _d(spark, folder))


def daily_power_profile_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Daily power profile counting each physical reading once."""
    return power.daily_power_profile_deduplicated(_e(spark, folder))


def daily_power_profile_invariants(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each daily profile row keeps min <= p05 <= p50 <= p95 <= max."""
    return ordered_percentiles(power.daily_power_profile(_e(spark, folder)))


def arrival_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How late readings arrive, per reading date, to size refresh windows."""
    return power.arrival_delay_profile(_e(spark, folder))


def daily_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Daily raw-intensity profile per wearable."""
    return profiles.daily_activity_profile(_a(spark, folder))


def daily_temperature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Daily temperature profile per area, on UTC dates."""
    return profiles.daily_temperature_profile(_c(spark, folder))


def daily_humidity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Daily relative-humidity profile per area, on UTC dates."""
    return profiles.daily_humidity_profile(_c(spark, folder))


# -- minute series ---------------------------------------------------------

def power_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute mean power, all areas and devices pooled."""
    return alignment.power_by_minute(_e(spark, folder))


def power_by_minute_and_area(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute mean power per area."""
    return alignment.power_by_minute_and_area(_e(spark, folder))


def activity_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute mean wearable intensity, all devices pooled."""
    return alignment.activity_by_minute(_a(spark, folder))


def activity_by_minute_and_device(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute mean intensity per wearable."""
    return alignment.activity_by_minute_and_device(_a(spark, folder))


def heart_rate_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute mean heart rate per wearable, no-reading markers left out."""
    return alignment.heart_rate_by_minute(_a(spark, folder))


def occupancy_by_minute_and_area(spark: SparkSession, folder: str) -> DataFrame:
    """Share of motion reports that saw motion, per minute and room."""
    return alignment.occupancy_by_minute_and_area(_m(spark, folder))


def power_activity_climate_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Power, activity and room temperature on one minute timeline."""
    return alignment.power_activity_climate_by_minute(
        _e(spark, folder), _a(spark, folder), _c(spark, folder))


def power_occupancy_by_minute_and_area(spark: SparkSession, folder: str) -> DataFrame:
    """Per-room power next to per-room occupancy, per minute."""
    return alignment.power_occupancy_by_minute_and_area(_e(spark, folder), _m(spark, folder))


def minute_join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many aligned minutes have both series, only power or only activity."""
    return alignment.minute_join_coverage(_e(spark, folder), _a(spark, folder))


def daily_power_activity_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, correlation of minute mean power and minute mean intensity."""
    return alignment.daily_power_activity_correlation(_e(spark, folder), _a(spark, folder))


# -- ingestion and quality -------------------------------------------------

def electricity_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The electricity columns the derived tables use, schema validated."""
    return quality.electricity_readings(_e(spark, folder))


def electricity_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Each physical power reading once, with its earliest arrival."""
    return quality.electricity_deduplicated(_e(spark, folder))


def electricity_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of missing, invalid and repeated power readings."""
    return quality.electricity_quality_report(_e(spark, folder))


def daily_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows received per source and reading date, to watch ingestion gaps."""
    return quality.daily_row_counts({
        "electricity": (_e(spark, folder), "timestamp"),
        "activity_sample": (_a(spark, folder), "TIMESTAMP"),
        "temperature_humidity": (_c(spark, folder), "timestamp"),
        "motion_sensor": (_m(spark, folder), "timestamp"),
    })


def climate_sensor_resets(spark: SparkSession, folder: str) -> DataFrame:
    """Climate readings at the sensors' reset values, per date and device."""
    return quality.climate_sensor_resets(_c(spark, folder))


def orphan_device_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of devices missing from the registry, per reading table."""
    return quality.orphan_device_readings({
        "electricity": _e(spark, folder),
        "temperature_humidity": _c(spark, folder),
        "motion_sensor": _m(spark, folder),
    }, _d(spark, folder))


def approx_distinct_devices_by_area_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct reporting plugs per date and area."""
    return quality.approx_distinct_devices_by_area_day(_e(spark, folder))


# -- parameterised jobs ----------------------------------------------------

def dates_touched_after(spark: SparkSession, folder: str, cutoff: str) -> DataFrame:
    """Reading dates touched by rows received after ``cutoff`` (a received_at value)."""
    return quality.dates_touched_after(_e(spark, folder), cutoff)


def daily_power_profile_backfill(spark: SparkSession, folder: str, from_date: str, to_date: str,
                                 store: TableStore | None = None) -> DataFrame:
    """Recompute the stored daily power profile for a date range, replacing only those dates."""
    return assets.backfill_power_profile(spark, folder_sources(folder),
                                         store or warehouse_store(spark), from_date, to_date)


def power_activity_by_minute_backfill(spark: SparkSession, folder: str, from_date: str,
                                      to_date: str, store: TableStore | None = None) -> DataFrame:
    """Recompute stored power and activity by minute for a day range, replacing only those days."""
    return assets.backfill_power_and_activity(spark, folder_sources(folder),
                                              store or warehouse_store(spark), from_date, to_date)


# -- per-reading scores, load shapes, latest samples -----------------------

def power_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every power reading scored against its plug's readings at the same hour of day."""
    return anomalies.power_anomaly_scores(_e(spark, folder))


def daily_load_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Area-days grouped into typical 24-hour load shapes."""
    return clusters.daily_load_clusters(_e(spark, folder))


def activity_sample_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The last-synced sample per wearable and minute."""
    df = read_source(spark, folder, "activity_sync")
    return samples.latest_samples(df, samples.sync_order(), samples.file_arrival_order())


def daily_steps_by_wearer(spark: SparkSession, folder: str) -> DataFrame:
    """Steps per wearer and day, re-synced minutes counted once (the latest sync wins)."""
    df = read_source(spark, folder, "activity_sync")
    return samples.daily_steps_by_wearer(df, samples.sync_order(), samples.file_arrival_order())


def device_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Per registered device: reading count and first and last reading time."""
    return fleet.device_last_seen({
        "electricity": _e(spark, folder),
        "temperature_humidity": _c(spark, folder),
        "motion_sensor": _m(spark, folder),
    }, _d(spark, folder))


# -- readings in time order ------------------------------------------------

def energy_by_area_day(spark: SparkSession, folder: str) -> DataFrame:
    """Energy used per date and area, from the plugs' cumulative counters."""
    return sequences.energy_by_area_day(_e(spark, folder))


def appliance_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Each plug's appliance runs, from switching on to switching off."""
    return sequences.appliance_runs(_e(spark, folder))


def device_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Silences of over an hour between readings of registered plugs and climate sensors."""
    return sequences.device_outages(_e(spark, folder), _c(spark, folder), _d(spark, folder))


def time_weighted_hourly_power(spark: SparkSession, folder: str) -> DataFrame:
    """Each plug's mean power per clock hour, every power weighted by the time it held."""
    return sequences.time_weighted_hourly_power(_e(spark, folder))


def appliance_use_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Appliances of a room that are habitually switched on one after another."""
    return sequences.appliance_use_sequences(_e(spark, folder), _d(spark, folder))


def device_silence_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """An alert for each plug from which nothing arrived for over an hour."""
    hours = silences.reporting_hours(_e(spark, folder))
    return silences.silence_alerts(hours, hours.agg(F.max("last")).first()[0])


# -- rooms, levels and forecasts -------------------------------------------

def occupancy_at_power_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the room of each power reading was occupied, by its last motion report."""
    return occupancy.occupancy_at_power_reading(_e(spark, folder), _m(spark, folder))


def appliances_on_in_empty_rooms(spark: SparkSession, folder: str) -> DataFrame:
    """Times at which an appliance was running while its room was empty."""
    return occupancy.appliances_on_in_empty_rooms(_e(spark, folder), _m(spark, folder), _d(spark, folder))


def daily_room_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Power, energy, climate and occupancy per date and room, however its label was typed."""
    return rooms.daily_room_summary(_e(spark, folder), _c(spark, folder), _m(spark, folder))


def activity_power_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of dates with one level of power per plug, and of intensity per wearable."""
    return levels.activity_power_change_points(_e(spark, folder), _a(spark, folder))


def hourly_power_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each plug's hourly power on the last seven dates, forecast from earlier dates."""
    return forecast.hourly_power_forecast(_e(spark, folder))


# -- stored summaries and clean readings -----------------------------------

def active_devices_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Store a summary of active devices per hour; count those of days, weeks and months from it."""
    store = warehouse_store(spark)
    store.publish(fleet.hourly_active_devices({
        "electricity": _e(spark, folder),
        "temperature_humidity": _c(spark, folder),
        "motion_sensor": _m(spark, folder),
    }), K.HOURLY_ACTIVE_DEVICES, check=None)
    return fleet.active_devices(store.read(spark, K.HOURLY_ACTIVE_DEVICES))


def clean_electricity_load(spark: SparkSession, folder: str) -> DataFrame:
    """Store clean readings and, apart from them, faulty ones with their fault; return both."""
    store = warehouse_store(spark)
    readings = cut_lineage(quality.clean_electricity_load(_e(spark, folder)))
    store.publish(readings.where("fault is null"), K.CLEAN_ELECTRICITY, check=None)
    store.publish(readings.where("fault is not null"), K.FAULTY_ELECTRICITY, check=None)
    return store.read(spark, K.CLEAN_ELECTRICITY).unionByName(store.read(spark, K.FAULTY_ELECTRICITY))
