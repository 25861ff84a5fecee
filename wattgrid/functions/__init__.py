"""Column expressions shared by the operators."""

from wattgrid.functions.stats import count_if, nan_aware_max
from wattgrid.functions.time import (
    as_wall_clock,
    floor_hour,
    floor_minute,
    utc_date,
    utc_wall_clock,
    wall_date,
)

__all__ = [
    "as_wall_clock",
    "count_if",
    "floor_hour",
    "floor_minute",
    "nan_aware_max",
    "utc_date",
    "utc_wall_clock",
    "wall_date",
]
