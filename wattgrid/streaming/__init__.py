"""Structured Streaming jobs that keep derived tables current."""

from wattgrid.streaming.continuous import (
    deduplicate_electricity,
    ingest_electricity,
    maintain_minute_means,
    read_deduplicated,
    read_ingested,
    read_minute_means,
    read_upserted,
    upsert_activity_samples,
)
from wattgrid.streaming.refresh import (
    read_appended,
    refresh_power_and_activity,
    refresh_power_profile,
)

__all__ = [
    "deduplicate_electricity",
    "ingest_electricity",
    "maintain_minute_means",
    "read_appended",
    "read_deduplicated",
    "read_ingested",
    "read_minute_means",
    "refresh_power_and_activity",
    "refresh_power_profile",
    "read_upserted",
    "upsert_activity_samples",
]
