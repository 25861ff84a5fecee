"""Reusable DataFrame operators."""

from wattgrid.operators.align import Series, align
from wattgrid.operators.checks import CheckFailed, enforce, non_empty, ordered_percentiles
from wattgrid.operators.dedup import distinct_rows, keep_earliest
from wattgrid.operators.profile import DEFAULT_QUANTILES, approx_profile, exact_profile

__all__ = [
    "DEFAULT_QUANTILES",
    "CheckFailed",
    "Series",
    "align",
    "approx_profile",
    "distinct_rows",
    "enforce",
    "exact_profile",
    "keep_earliest",
    "non_empty",
    "ordered_percentiles",
]
