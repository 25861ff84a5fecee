"""Sources delivered as one Parquet file (or folder) per table in one folder.

Exports of the raw tables often arrive flat: ``<folder>/electricity.parquet``,
``<folder>/activity_sample.parquet`` and so on. ``folder_sources`` maps the
source keys onto such a folder, with the folder as the storage root of both
domains, so every job can still read its inputs by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattgrid.sources import keys as K
from wattgrid.sources.store import TableStore

# File name of each source key in a flat export folder.
FLAT_FILES = {
    K.ELECTRICITY: "electricity.parquet",
    K.ACTIVITY_SAMPLE: "activity_sample.parquet",
    K.ACTIVITY_SYNC: "activity_sync.parquet",
    K.TEMPERATURE_HUMIDITY: "temperature_humidity.parquet",
    K.MOTION_SENSOR: "motion_sensor.parquet",
    K.ZIGBEE_DEVICES: "zigbee_devices.parquet",
}

# The same tables by their short names.
SHORT_NAMES = {
    "electricity": K.ELECTRICITY,
    "activity_sample": K.ACTIVITY_SAMPLE,
    "activity_sync": K.ACTIVITY_SYNC,
    "temperature_humidity": K.TEMPERATURE_HUMIDITY,
    "motion_sensor": K.MOTION_SENSOR,
    "zigbee_devices": K.ZIGBEE_DEVICES,
}


def folder_sources(folder: str) -> TableStore:
    """A store reading the source keys from a flat export folder."""
    folder = folder.rstrip("/")
    return TableStore(roots={K.HOME: folder, K.WEARABLE: folder}, locations=dict(FLAT_FILES))


def warehouse(root: str) -> TableStore:
    """A store for derived tables with one sub-folder per domain under ``root``."""
    root = root.rstrip("/")
    return TableStore(roots={K.HOME: f"{root}/{K.HOME}", K.WEARABLE: f"{root}/{K.WEARABLE}"})


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table of a flat export folder by its short name."""
    return folder_sources(folder).read(spark, SHORT_NAMES[name])
