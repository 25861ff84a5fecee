"""Repetition of documents so that sources reach target weights.

The words of each source are counted; its target over its words gives the
rate at which its documents are repeated. A document is taken floor(rate)
times, and once more with the probability of the remaining fraction, drawn
from a hash of its id, so that reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattgrid.llm.batches import free_name, stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int], most: int = 3) -> DataFrame:
    """Words that a mix takes from each source.

    ``sizes`` has a row per document with ``source`` and ``size``. Sources in
    code point order, null last, get the ``weights`` in turn and share the
    total size by them. No target exceeds ``most`` times the source's size;
    the excess is shared by weight among the others until none is above.

    Returns ``source``, ``source_size`` (long) and ``target`` (double).
    """
    by_name = F.asc_nulls_last("source")
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size")).repartitionByRange(by_name)
               .sortWithinPartitions(by_name).withColumn("at", F.monotonically_increasing_id()))
    sources = stored(sources, "sources")
    # The id is the partition in the upper bits and the row in the lower 33;
    # one count per partition turns it into a rank.
    before, starts = 0, []
    for part, rows in sorted(sources.groupBy(F.shiftright("at", 33)).count().collect()):
        starts.append((part, before))
        before += rows
    starts = sizes.sparkSession.createDataFrame(starts, "part long, before long")
    turn = (F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1)) % len(weights)
    sources = sources.join(starts, F.shiftright("at", 33) == F.col("part")).select(
        "source", "source_size",
        F.element_at(F.array(*map(F.lit, weights)), turn.cast("int") + 1).cast("long").alias("weight"))
    sources = stored(sources, "weights")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    share, per, full = total, None, -1     # a source's target is weight * share / per
    while True:
        above = F.lit(False) if per is None else (
            F.col("weight") * F.lit(Decimal(share)) > F.col("source_size") * F.lit(Decimal(most * per)))
        count, held, free = sources.agg(F.count_if(above), F.sum(F.when(above, F.col("source_size"))),
                                        F.sum(F.when(~above, F.col("weight")))).first()
        if count == full or not free:
            break
        full, share, per = count, total - most * (held or 0), free
    even = F.col("weight") * F.lit(float(share)) / F.lit(float(per or 1))
    return sources.select("source", "source_size", F.least(even, F.col("source_size") * float(most)).alias("target"))


def with_copies(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), most: int = 3, text: str = "text",
                source: str = "source", doc_id: str = "doc_id", seed: int = 0) -> DataFrame:
    """How often a mix takes each document.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` and
    ``copies``, 0 to ``most``. Documents of a source without any words are
    taken once. Rows with equal ids are drawn alike; an empty table gives an
    empty result.
    """
    sizes = stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                               word_count(F.col(text)).alias("size")), "sizes")
    targets = source_targets(sizes, weights, most).withColumnRenamed("source", "name")
    return (sizes.join(targets, F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "size", "source_size", "target", _copies(F.col("doc_id"), seed).alias("copies")))


def mixed(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), most: int = 3, text: str = "text",
          source: str = "source", doc_id: str = "doc_id", seed: int = 0) -> DataFrame:
    """The rows of ``docs``, each repeated as often as :func:`with_copies` says."""
    sizes = docs.select(F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    name, total, target = (free_name(docs, c) for c in ("name", "source_size", "target"))
    targets = source_targets(sizes, weights, most).toDF(name, total, target)
    copies = _copies(F.col(doc_id), seed, total, target)
    return (docs.join(targets, F.col(source).eqNullSafe(F.col(name)))
            .withColumn(name, F.explode(F.array_repeat(F.lit(0), copies))).select(*docs.columns))


def _copies(doc_id: Column, seed: int, size: str = "source_size", target: str = "target") -> Column:
    rate = F.when(F.col(size) > 0, F.col(target) / F.col(size)).otherwise(1.0)
    draw = F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("int")
