"""Removal of repeated deliveries.

A reading delivered twice (an exact copy, or re-sent with a later arrival
time) is one physical reading. Grouping by the identifying columns treats
null as equal to null and NaN as equal to NaN (Spark normalises floating
point grouping keys), and compares strings exactly. Partial aggregation
collapses copies before the shuffle, so even a reading repeated millions of
times costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_earliest(df: DataFrame, identity: Sequence[str], arrival: str) -> DataFrame:
    """One row per distinct ``identity`` tuple, with the earliest ``arrival``."""
    identity = list(identity)
    return df.groupBy(*identity).agg(F.min(arrival).alias(arrival)).select(*identity, arrival)


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct tuples of ``columns`` (null equals null, NaN equals NaN)."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
