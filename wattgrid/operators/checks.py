"""Data-quality checks on tables.

A check produces a one-row DataFrame (``passed`` and its measures) so that
it can be stored and inspected like any other result. ``enforce`` turns a
failed check into an exception: a blocking check stops the job before
anything downstream runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.functions.stats import count_if


class CheckFailed(RuntimeError):
    """A blocking data check did not pass."""

    def __init__(self, name: str, result: dict):
        super().__init__(f"check {name!r} failed: {result}")
        self.name = name
        self.result = result


def non_empty(df: DataFrame) -> DataFrame:
    """One row: ``passed`` (row_count > 0) and ``row_count``. No values are read."""
    return (df.select(F.lit(1).alias("_one")).agg(F.count(F.lit(1)).alias("row_count"))
            .select((F.col("row_count") > 0).alias("passed"), F.col("row_count")))


def enforce(check: DataFrame, name: str) -> dict:
    """Evaluate a one-row check; raise ``CheckFailed`` unless it passed."""
    row = check.first()
    result = row.asDict() if row is not None else {"passed": False}
    if not result.get("passed"):
        raise CheckFailed(name, result)
    return result


def ordered_percentiles(profile: DataFrame,
                        order: Sequence[str] = ("min", "p05", "p50", "p95", "max")) -> DataFrame:
    """Rows of a profile whose statistics break ``min <= p05 <= p50 <= p95 <= max``.

    One row: ``row_count``; ``checked_rows`` (all statistics non-null and not
    NaN); ``violating_rows`` among those; ``passed`` when there are none.
    """
    cols = [F.col(c) for c in order]
    complete = F.lit(True)
    for c in cols:
        complete = complete & c.isNotNull() & ~F.isnan(c)
    in_order = F.lit(True)
    for a, b in zip(cols, cols[1:]):
        in_order = in_order & (a <= b)
    return (profile.agg(
        F.count(F.lit(1)).alias("row_count"),
        count_if(complete).alias("checked_rows"),
        count_if(complete & ~in_order).alias("violating_rows"))
        .select((F.col("violating_rows") == 0).alias("passed"),
                "row_count", "checked_rows", "violating_rows"))
