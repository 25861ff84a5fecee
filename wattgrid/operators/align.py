"""Downsampling and alignment of time series on shared buckets.

``align`` is a full outer join of several per-bucket means, computed as one
aggregation over the union of the inputs: every input row lands in the
bucket of its key, and each output column averages only the values of its
own input. One shuffle (with partial aggregation before it) replaces one
aggregation per input plus a join exchange per extra input, and a hot bucket
is pre-aggregated where it is read.

Rows whose key has a null part never match another input, as in an
equi-join: their bucket additionally carries the input's position, so each
input contributes its own null-key row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SOURCE = "_source"
_NULL_KEY_SOURCE = "_null_key_source"


@dataclass
class Series:
    """One input of an alignment.

    ``frame`` must already hold the bucket key columns. ``means`` maps output
    column names to the value expressions averaged per bucket.
    """

    frame: DataFrame
    means: dict[str, Column] = field(default_factory=dict)


def align(series: Sequence[Series], keys: Sequence[str], presence: bool = False) -> DataFrame:
    """Full-outer alignment of per-bucket means of several inputs.

    One output row per bucket present in any input. A value column is null
    for buckets its input has no rows in. With ``presence`` set, boolean
    columns ``_in_0``, ``_in_1``, ... tell which inputs have rows in the
    bucket.
    """
    keys = list(keys)
    out_means = [name for s in series for name in s.means]
    parts = []
    for i, s in enumerate(series):
        cols = [F.col(k) for k in keys]
        cols += [(s.means[n].cast("double") if n in s.means else F.lit(None).cast("double")).alias(n)
                 for n in out_means]
        cols.append(F.lit(i).alias(_SOURCE))
        parts.append(s.frame.select(*cols))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    union = union.withColumn(_NULL_KEY_SOURCE, F.when(any_null, F.col(_SOURCE)))
    aggs = [F.avg(n).alias(n) for n in out_means]
    if presence:
        aggs += [F.max(F.col(_SOURCE) == F.lit(i)).alias(f"_in_{i}") for i in range(len(series))]
    return union.groupBy(*keys, _NULL_KEY_SOURCE).agg(*aggs).drop(_NULL_KEY_SOURCE)
