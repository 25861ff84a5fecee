"""Pinned intermediate results, and filters on partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattgrid.session import checkpoint_root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder.

    The reliable checkpoint ends the dependency on the files ``df`` was read
    from, and survives the loss of executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def partition_filter(values: Sequence, column: str) -> Column:
    """A filter on ``column`` for ``values``, null included; as a list it prunes partitions."""
    present = [v for v in values if v is not None]
    found = F.col(column).isin(present) if present else F.lit(False)
    return found | F.col(column).isNull() if len(present) < len(values) else found
