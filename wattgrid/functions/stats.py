"""Aggregate expressions with the NaN and null rules of the profiles.

Spark orders NaN above every other double, so ``min`` already skips NaN
unless every value is NaN. ``max`` would return NaN as soon as one value is
NaN; ``nan_aware_max`` returns the largest non-NaN value instead, and NaN
only when all non-null values are NaN. ``avg`` skips nulls and propagates
NaN, which is the rule for means.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_aware_max(v: Column, fractional: bool = True) -> Column:
    if not fractional:
        return F.max(v)
    return F.coalesce(F.max(F.when(~F.isnan(v), v)), F.max(v))


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))
