"""Grouped value profiles: minimum, mean, maximum and percentiles.

``exact_profile`` returns nearest-index percentiles: for a group of ``n``
non-null values sorted ascending (NaN last), the percentile ``q`` is the
zero-based element ``round((n - 1) * q)``, computed in double with halves
rounded up. For ``10, 20, 30, 40`` the median is ``30``. No Spark
percentile built-in follows this rule, and all of them keep a whole group
in one task, so the rank is found with a distributed selection instead:

1. Count equal values per group (``(key, value) -> c``). Partial
   aggregation runs before the shuffle, so repeated values and hot keys
   shrink where they are read.
2. The distinct values are range-partitioned on ``(key, value)``. Each
   partition is a *slice*: a contiguous value range of one or more groups.
   A group that holds a third of all values is spread over a third of the
   slices, so no task ever holds a whole large group.
3. The sliced counts are checkpointed, so that every later step sees the
   same slice of each value, and the raw input is read once.
4. One aggregation per (group, slice) gives both the group totals
   (``n``, min, max, mean) and each slice's offset within its group (a
   window over at most one row per slice). Only the slices that contain a
   target rank are kept; a running sum inside those slices finds the
   values at the target ranks.

Every shuffle after the first carries distinct values or per-slice totals
only, and every window covers at most one slice (adaptive execution sizes
slices to its advisory partition size). The mean is the count-weighted sum
of the distinct values over ``n``.

``approx_profile`` answers the same question with one mergeable
aggregation per group (``percentile_approx``), for very large groups where
a rank error of under 1% of ``n`` is acceptable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid.functions.stats import count_if, nan_aware_max
from wattgrid.session import checkpoint_root

# Percentile outputs of every profile: name and fraction.
DEFAULT_QUANTILES: tuple[tuple[str, float], ...] = (("p95", 0.95), ("p50", 0.5), ("p05", 0.05))

_KEY = "_key"
_VAL = "_value"
_CNT = "_count"
_ROWS = "_rows"
_N = "_n"
_SLICE = "_slice"
_SLICE_N = "_slice_n"
_OFFSET = "_offset"
_END = "_end"


def _is_fractional(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def target_rank(n: Column, q: float) -> Column:
    """Zero-based nearest index ``round((n - 1) * q)``, halves rounded up."""
    return F.round((n - F.lit(1)).cast("double") * F.lit(float(q)), 0).cast("long")


def _group_key(keys: Sequence[str]) -> Column:
    # A struct is never null, and two structs with null fields in the same
    # places are equal, so null keys group, join and sort like any value.
    return F.struct(*[F.col(k) for k in keys]).alias(_KEY)


def _unpack(keys: Sequence[str]) -> list[Column]:
    return [F.col(_KEY)[k].alias(k) for k in keys]


def exact_profile(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Sequence[tuple[str, float]] = DEFAULT_QUANTILES,
    rows_column: str | None = None,
    slices: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Per-group min, mean, max and nearest-index percentiles of ``value``.

    ``df`` holds the key columns and the value column. One row per distinct
    key combination present (null keys included), with columns ``keys``,
    then ``rows_column`` (all rows of the group) if given, then ``min``,
    ``mean``, ``max`` and one column per quantile. ``min`` and ``max`` keep
    the value's type and skip NaN unless every value is NaN; ``mean`` is
    NaN if any value is NaN; percentiles are doubles. A group without
    non-null values gets nulls.

    ``weight`` names a column of row multiplicities, for input that has
    already been reduced to ``(key, value, count)`` rows (for example before
    a join that attaches a grouping attribute).
    """
    keys = list(keys)
    vtype = df.schema[value].dataType
    fractional = _is_fractional(vtype)

    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    base = df.select(_group_key(keys), F.col(value).alias(_VAL), w.alias("_w"))
    counts = base.groupBy(_KEY, _VAL).agg(
        F.coalesce(F.sum(F.when(F.col(_VAL).isNotNull(), F.col("_w"))), F.lit(0)).alias(_CNT),
        F.sum("_w").alias(_ROWS))

    # Range-partition the counts into slices and pin them with a reliable
    # checkpoint (see below). Rows of null values stay in: they keep their
    # group present and carry its row count, and sort before every value.
    # Without an explicit count, adaptive execution merges neighbouring
    # ranges up to its advisory partition size (merged ranges are still
    # contiguous). It never splits a range, so the session's initial number
    # of partitions has to suit the largest input.
    ranges = (counts.repartitionByRange(slices, _KEY, _VAL) if slices
              else counts.repartitionByRange(_KEY, _VAL))
    sliced = ranges.withColumn(_SLICE, F.spark_partition_id())
    # Every later step (group totals, slice totals, the values inside target
    # slices) must see the same slice of every value. A partition id is only
    # stable for one read of one exchange: a second read may be planned
    # differently (for example as a local read once a join becomes a
    # broadcast). The checkpoint in the shared checkpoint folder pins the
    # slices, lets the raw input be scanned only once, holds distinct values
    # only, and survives the loss of executors.
    checkpoint_root(df.sparkSession)
    pinned = sliced.checkpoint(eager=True)
    # Fresh column identities keep joins between the branches unambiguous.
    sliced = pinned.select(*[F.col(c).alias(c) for c in pinned.columns])

    # One small aggregation per (group, slice) feeds both the group totals
    # and the slice offsets: at most one row per slice and group.
    v = F.col(_VAL)
    per_slice = sliced.groupBy(_KEY, _SLICE).agg(
        F.sum(_CNT).alias(_SLICE_N),
        F.sum(_ROWS).alias(_ROWS),
        F.min(v).alias("_min"),
        (F.max(F.when(~F.isnan(v), v)) if fractional else F.max(v)).alias("_max_finite"),
        F.max(v).alias("_max"),
        F.sum(v.cast("double") * F.col(_CNT)).alias("_weighted"),
    )
    stats = per_slice.groupBy(_KEY).agg(
        F.sum(_ROWS).alias(_ROWS),
        F.min("_min").alias("min"),
        F.coalesce(F.max("_max_finite"), F.max("_max")).alias("max"),
        F.try_divide(F.sum("_weighted"), F.sum(_SLICE_N).cast("double")).alias("mean"),
    )
    ranked = sliced.where(F.col(_CNT) > 0).select(_KEY, _VAL, _CNT, _SLICE)

    group = Window.partitionBy(_KEY)
    before = group.orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    targets = (per_slice.select(_KEY, _SLICE, _SLICE_N)
               .withColumn(_OFFSET, F.coalesce(F.sum(_SLICE_N).over(before), F.lit(0)))
               .withColumn(_N, F.sum(_SLICE_N).over(group)))
    holds = F.lit(False)
    for name, q in quantiles:
        t = f"_t_{name}"
        targets = targets.withColumn(t, target_rank(F.col(_N), q))
        holds = holds | ((F.col(t) >= F.col(_OFFSET))
                         & (F.col(t) < F.col(_OFFSET) + F.col(_SLICE_N)))
    targets = targets.where(holds).drop(_N, _SLICE_N)

    running = Window.partitionBy(_KEY, _SLICE).orderBy(_VAL).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # Only slices holding a target rank matter. Their ids are at most the
    # number of range partitions, a bound fixed by the plan, so they are
    # broadcast to drop every other slice before the join moves any row.
    target_slices = F.broadcast(targets.select(_SLICE).distinct())
    candidates = ranked.join(target_slices, _SLICE, "left_semi")
    picked = (candidates.join(targets, [_KEY, _SLICE])
              .withColumn(_END, F.col(_OFFSET) + F.sum(_CNT).over(running)))
    start = F.col(_END) - F.col(_CNT)
    chosen = picked.groupBy(_KEY).agg(*[
        F.max(F.when((start <= F.col(f"_t_{name}")) & (F.col(f"_t_{name}") < F.col(_END)), v))
        .cast("double").alias(name)
        for name, _ in quantiles])

    out = stats.join(chosen, _KEY, "left")
    cols = _unpack(keys)
    if rows_column:
        cols.append(F.col(_ROWS).alias(rows_column))
    cols += [F.col("min"), F.col("mean"), F.col("max")]
    cols += [F.col(name) for name, _ in quantiles]
    return out.select(*cols)


def approx_profile(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Sequence[tuple[str, float]] = DEFAULT_QUANTILES,
    accuracy: int = 1_000,
    grid: int = 500,
) -> DataFrame:
    """Like ``exact_profile`` with approximate percentiles, in one aggregation.

    Each group keeps one mergeable quantile sketch of its non-NaN values
    (relative rank error ``1 / accuracy``), queried at ``grid + 1`` evenly
    spaced fractions. The answer for target rank ``r`` of ``m`` non-NaN
    values is read at the grid point whose sketch rank is closest to
    ``r + 1``; targets beyond the non-NaN values are NaN, as NaN sorts last.
    While a group is small the sketch is exact and so is the grid lookup
    (up to about ``0.9 * grid`` values); beyond that the rank error stays
    below ``n / (2 * grid) + n / accuracy + 1``, well under 1% of ``n``.
    min, mean and max are exact.
    """
    keys = list(keys)
    vtype = df.schema[value].dataType
    fractional = _is_fractional(vtype)
    v = F.col(value)
    finite = F.when(~F.isnan(v), v.cast("double")) if fractional else v.cast("double")
    fractions = F.array(*[F.lit(i / grid) for i in range(grid + 1)])
    agg = df.groupBy(*keys).agg(
        F.count(v).alias(_N),
        (count_if(F.isnan(v)) if fractional else F.lit(0).cast("long")).alias("_nan"),
        F.min(v).alias("min"),
        F.avg(v).alias("mean"),
        nan_aware_max(v, fractional).alias("max"),
        F.percentile_approx(finite, fractions, accuracy).alias("_sketch"),
    )
    n = F.col(_N)
    m = n - F.col("_nan")
    cols = [F.col(k) for k in keys] + [F.col("min"), F.col("mean"), F.col("max")]
    for name, q in quantiles:
        r = target_rank(n, q)
        idx = F.least(F.greatest(
            F.round(F.try_divide((r.cast("double") + F.lit(0.5)) * F.lit(float(grid)),
                                 m.cast("double")), 0)
            .cast("int"), F.lit(0)), F.lit(grid))
        pick = (F.when(n == 0, F.lit(None).cast("double"))
                .when(r >= m, F.lit(float("nan")))
                .otherwise(F.element_at(F.col("_sketch"), idx + F.lit(1))))
        cols.append(pick.alias(name))
    return agg.select(*cols)
