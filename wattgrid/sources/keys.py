"""Table keys: ``domain/layer/name``.

Every table is addressed by a key. The domain picks the storage root, the
layer and name pick the folder below it. Hyphenated names are valid keys;
they are read by path, never through the session catalog.
"""

from __future__ import annotations

from dataclasses import dataclass

HOME = "home-automation"
WEARABLE = "gadgetbridge"

# The raw home-automation tables declared as sources, by name.
RAW_HOME_TABLES = [
    "air-quality",
    "buttons",
    "contact-sensors",
    "electricity",
    "habitat",
    "iot_device_uptime",
    "motion-sensor",
    "multi-presence",
    "presence",
    "smart-bulbs",
    "temperature-and-humidity",
    "zigbee-devices",
]

ELECTRICITY = f"{HOME}/raw/electricity"
TEMPERATURE_HUMIDITY = f"{HOME}/raw/temperature-and-humidity"
MOTION_SENSOR = f"{HOME}/raw/motion-sensor"
ZIGBEE_DEVICES = f"{HOME}/raw/zigbee-devices"
ACTIVITY_SAMPLE = f"{WEARABLE}/bronze/huami_extended_activity_sample"

ACTIVITY_SYNC = f"{WEARABLE}/bronze/activity_sync"

SOURCE_KEYS = [f"{HOME}/raw/{name}" for name in RAW_HOME_TABLES] + [ACTIVITY_SAMPLE]

# Derived tables.
POWER_BY_AREA_AND_DATE = f"{HOME}/bronze/power_by_area_and_date"
POWER_AND_ACTIVITY_BY_MINUTE = f"{HOME}/silver/power_and_activity_by_minute"
CLEAN_ELECTRICITY = f"{HOME}/silver/clean_electricity"
FAULTY_ELECTRICITY = f"{HOME}/silver/faulty_electricity"
HOURLY_ACTIVE_DEVICES = f"{HOME}/silver/hourly_active_devices"


@dataclass(frozen=True)
class TableKey:
    domain: str
    layer: str
    name: str

    @classmethod
    def parse(cls, key: str) -> TableKey:
        parts = key.strip("/").split("/")
        if len(parts) != 3 or not all(parts):
            raise ValueError(f"table key must be domain/layer/name, got {key!r}")
        return cls(*parts)

    def __str__(self) -> str:
        return f"{self.domain}/{self.layer}/{self.name}"
