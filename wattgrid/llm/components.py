"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.llm.batches import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the vertices of ``edges`` (columns ``a`` and ``b``) with their component.

    Returns ``id`` and ``component``, the smallest id reachable from it.
    Vertices without edges do not appear.

    Each round lets every vertex point to one neighbour of lower rank,
    follows pointers once more and contracts the graph to the vertices pointed
    to. Ranks are the ids in the first round, which settles stars around
    their smallest id at once, and random afterwards, so that chains shrink
    by a constant factor a round. All work is joins and aggregations; the
    session sees one number a round, whether edges are left.
    """
    left = stored(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                  .distinct(), "edges")
    labels, turn = None, 0
    while not left.isEmpty():
        rank = F.struct("v") if turn == 0 else F.struct(F.xxhash64("v", F.lit(turn)).alias("h"), "v")
        near = left.select(F.col("a").alias("id"), F.col("b").alias("v")).union(
            left.select(F.col("b").alias("id"), F.col("a").alias("v")))
        near = near.union(left.select(F.col("a").alias("id"), F.col("a").alias("v"))).union(
            left.select(F.col("b").alias("id"), F.col("b").alias("v")))
        step = near.groupBy("id").agg(F.min(rank)["v"].alias("to"))
        step = stored(step, "pointers")
        step = stored(_follow(step, step), "pointers")
        labels = step if labels is None else stored(_follow(labels, step), "labels")
        ends = step.select(F.col("id").alias("b"), F.col("to").alias("to_b"))
        left = (left.join(step.select(F.col("id").alias("a"), F.col("to").alias("to_a")), "a")
                .join(ends, "b").where("to_a <> to_b")
                .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())
        left = stored(left, "edges")
        turn += 1
    if labels is None:
        return left.select(F.col("a").alias("id"), F.col("b").alias("component"))
    least = labels.groupBy("to").agg(F.min("id").alias("component"))
    return labels.join(least, "to").select("id", "component")


def _follow(pointers: DataFrame, step: DataFrame) -> DataFrame:
    """Replace the target of each pointer by the target's own pointer in ``step``."""
    onward = step.select(F.col("id").alias("to"), F.col("to").alias("next"))
    return pointers.join(onward, "to", "left").select("id", F.coalesce("next", "to").alias("to"))
