"""The trie of conversation prefixes: which conversations begin alike, and what sharing that saves.

Identical conversations collapse into one weighted sequence first. Sequences
that others continue are no leaves, so those are found by an anti-join, and
only distinct sequences, with their weights, are aggregated into nodes.

Texts are read once. From then on a turn is a digest, and a prefix is the
exclusive-or of its turns' hashes, each salted with its place, in 128 bits.
No step needs a whole conversation, or all conversations that begin alike,
in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.llm.batches import rows_of, stored

# A join key with at least one row in so many is joined by a broadcast; there are never more such keys.
HOT_SHARE = 1000
PREFIX = ["hash_a", "hash_b"]


class PrefixTrie(NamedTuple):
    """``nodes``, one row per distinct prefix, and ``ends``, the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text") -> PrefixTrie:
    """Build the trie of all prefixes of the conversations in ``turns`` (one row per turn).

    A node stands for the first ``depth`` turns, by role and text, of all
    conversations that begin with them; the root has none. It is named by
    ``conv_id``, the smallest of these conversations, and ``depth``.
    ``nodes`` also has ``parent_conv_id`` (null for the root), ``n_convs``
    (conversations that begin so), ``n_children``, ``n_leaves`` (nodes
    without children at or below it) and ``saved_bytes``: over all nodes at
    or below it, the UTF-8 bytes of the node's last text times the
    conversations, but for one, that share it. ``ends`` has ``conv_id``,
    ``depth`` and ``end_id``, one row per conversation.

    Turns are ordered by number, then role, then text, nulls first; repeated
    rows count as turns. Null roles and texts are empty strings. ``ids``
    (column ``conv_id``) may name conversations without turns; they end at
    the root. Rows without a conversation id are ignored, and so are other
    columns. Without any conversation there are no nodes.
    """
    rows = rows_of(turns, conv_id=conv_id, turn=turn, role=role, text=text).where("conv_id is not null")
    rows = rows.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                       F.coalesce("text", F.lit("")).alias("text"))
    steps = _steps(rows)
    whole = steps.groupBy("conv_id").agg(F.max(F.struct("depth", *PREFIX, "bytes_so_far")).alias("end")).select(
        "conv_id", "end.*")
    if ids is not None:
        others = rows_of(ids, conv_id=conv_id).where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        whole = whole.union(others.join(whole, "conv_id", "left_anti").select("conv_id", *_root()))
    whole = stored(whole, "conversations")
    sequences = stored(whole.groupBy("depth", *PREFIX).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), F.first("bytes_so_far").alias("bytes")), "sequences")
    nodes = _nodes(steps, sequences)
    ends = _with_hot_keys(whole.select(*PREFIX, F.col("conv_id").alias("end_id")),
                          nodes.select(*PREFIX, "conv_id", "depth"), PREFIX)
    return PrefixTrie(nodes.drop(*PREFIX), ends.select("conv_id", "depth", "end_id"))


def _root() -> list[Column]:
    zero = F.lit(0).cast("long")
    return [F.lit(0).alias("depth"), *(zero.alias(c) for c in PREFIX), zero.alias("bytes_so_far")]


def in_order(rows: DataFrame, order: list[str], *computed: Column) -> DataFrame:
    """Number the rows of each conversation from 1 as ``depth``, by ``order``, nulls first.

    Returns ``conv_id``, ``part`` (the range of the sort that the row fell
    into), ``depth`` and the columns ``computed``. Ranges are cut by
    conversation and the first column of ``order``, so a conversation may
    span several parts. Rows are counted within each part, and what earlier
    parts hold is added: one number per part at most.
    """
    ordered = stored(rows.repartitionByRange("conv_id", order[0]).sortWithinPartitions("conv_id", *order)
                     .select("conv_id", F.monotonically_increasing_id().alias("at"), *computed), "ordered")
    ordered = ordered.withColumn("part", F.shiftright("at", 33))
    before = _from_earlier(ordered, {"rows_before": (F.count("*"), F.sum)})
    number = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy("at"))
    return ordered.withColumn("depth", number).join(before, ["conv_id", "part"], "left").withColumn(
        "depth", (F.col("depth") + F.coalesce("rows_before", F.lit(0))).cast("int")).drop("at", "rows_before")


def _steps(rows: DataFrame) -> DataFrame:
    """Each turn with its ``depth``, the hashes of the prefix that it ends, ``bytes`` and ``bytes_so_far``."""
    said = F.md5(F.concat_ws(":", F.length("role"), "role", "text"))
    placed = in_order(rows, ["turn", "role", "text"], said.alias("said"), F.octet_length("text").cast("long").alias("bytes"))
    for salt, name in enumerate(PREFIX):
        placed = placed.withColumn(name, F.xxhash64(F.lit(salt), "depth", "said"))
    placed = stored(placed.drop("said"), "places")
    before = _from_earlier(placed, {"bytes_before": (F.sum("bytes"), F.sum)}
                           | {f"{c}_before": (F.bit_xor(c), F.bit_xor) for c in PREFIX})
    so_far = Window.partitionBy("conv_id", "part").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return stored(placed.select(
        "conv_id", "part", "depth", "bytes", F.sum("bytes").over(so_far).alias("own_bytes"),
        *(F.bit_xor(c).over(so_far).alias(c) for c in PREFIX)).join(before, ["conv_id", "part"], "left").select(
        "conv_id", "depth", "bytes", (F.col("own_bytes") + F.coalesce("bytes_before", F.lit(0))).alias("bytes_so_far"),
        *(F.col(c).bitwiseXOR(F.coalesce(f"{c}_before", F.lit(0))).alias(c) for c in PREFIX)), "steps")


def _from_earlier(rows: DataFrame, totals: dict[str, tuple[Column, Callable[[str], Column]]]) -> DataFrame:
    """What earlier parts of a conversation add up to, for parts that continue one: at most one row a part.

    ``totals`` gives for each column how to add up rows, then parts.
    """
    parts = rows.groupBy("conv_id", "part").agg(*(total.alias(name) for name, (total, _) in totals.items()))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    merged = parts.select("conv_id", "part", *(merge(name).over(earlier).alias(name) for name, (_, merge) in totals.items()))
    return F.broadcast(merged.where(F.col(next(iter(totals))).isNotNull()))


def _nodes(steps: DataFrame, sequences: DataFrame) -> DataFrame:
    """Aggregate the prefixes of the distinct sequences, each weighed by its conversations.

    A node belongs to the smallest conversation that passes it. From some
    depth on a sequence only passes nodes of its own, so what lies below a
    node is a sum over the sequences that pass it: bytes to its end times its
    weight, less the bytes of its own nodes, which are said once anyway.
    """
    per_sequence = sequences.select("conv_id", "weight", F.col("depth").alias("length"), F.col("bytes").alias("all_bytes"))
    paths = _with_hot_keys(steps, per_sequence, ["conv_id"]).select(
        "conv_id", "depth", *PREFIX, "weight", "length", "all_bytes", (F.col("bytes_so_far") - F.col("bytes")).alias("before"))
    roots = per_sequence.select("conv_id", *_root()[:3], "weight", "length", "all_bytes", F.lit(0).cast("long").alias("before"))
    paths = stored(paths.union(roots), "paths")
    continued = paths.where("depth < length").select(*PREFIX).distinct()
    leaves = sequences.join(continued, PREFIX, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    owners = stored(paths.groupBy(*PREFIX).agg(F.min("conv_id").alias("owner")), "owners")
    owned = _with_hot_keys(paths, owners, PREFIX)
    mine = F.col("owner") == F.col("conv_id")
    own = owned.groupBy("conv_id").agg(
        F.min(F.when(mine, F.struct("depth", "before"))).alias("own"),
        F.max(F.when(~mine, F.struct("depth", "owner")))["owner"].alias("above"))
    own = stored(own.join(leaves, "conv_id", "left").select(
        "conv_id", F.col("own.depth").alias("own_depth"), F.col("own.before").alias("own_before"), "above",
        F.coalesce("leaf", F.lit(0)).alias("leaf")), "own")
    below = F.col("all_bytes") - F.col("before")
    said_once = F.when(F.col("own_depth").isNull(), 0).otherwise(F.col("all_bytes") - F.greatest("own_before", "before"))
    child = (F.col("depth") < F.col("length")) & (F.col("depth") + 1 >= F.col("own_depth"))
    parent = F.when(F.col("depth") > F.col("own_depth"), F.col("conv_id")).otherwise(F.col("above"))
    return stored(_with_hot_keys(paths, own, ["conv_id"]).groupBy(*PREFIX, "depth").agg(
        F.min(F.struct("conv_id", F.when(F.col("depth") > 0, parent).alias("parent"))).alias("first"),
        F.sum("weight").alias("n_convs"), F.count_if(child).alias("n_children"),
        F.sum("leaf").cast("long").alias("n_leaves"), F.sum(below * F.col("weight") - said_once).alias("saved_bytes"))
        .select(*PREFIX, "first.conv_id", F.col("depth").cast("long").alias("depth"),
                F.col("first.parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_bytes"), "nodes")


def _with_hot_keys(rows: DataFrame, one_per_key: DataFrame, key: list[str]) -> DataFrame:
    """Inner join with a table of distinct keys, where a few keys may hold most of ``rows``.

    Keys with a :data:`HOT_SHARE`-th of all rows or more are joined by a
    broadcast, so their rows stay where they are; the others by a shuffle.
    """
    counts = rows.groupBy(*key).count()
    total = rows.count()
    hot = stored(counts.where(F.col("count") * HOT_SHARE >= total).select(*key), "hot_keys")
    few = one_per_key.join(F.broadcast(hot), key, "left_semi")
    others = rows.join(F.broadcast(hot), key, "left_anti")
    return rows.join(F.broadcast(few), key).unionByName(others.join(one_per_key, key))


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ``end_id`` of each node in ``ends``, in ascending order, as ``ends_sha256``.

    Ids are sorted by ranges and joined into texts of bounded length in
    parallel; the task that digests a node reads these one after another.
    """
    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "end_id")))
            joined = [(*node, [end for *_, end in same]) for node, same in groupby(rows, lambda row: row[:2])]
            nodes, depths, ids = zip(*joined) if joined else ((), (), ())
            yield pa.RecordBatch.from_pydict({
                "conv_id": pa.array(nodes, pa.int64()), "depth": pa.array(depths, pa.int64()),
                "first": pa.array([x[0] for x in ids], pa.int64()),
                "ids": pa.array([",".join(map(str, x)) for x in ids], pa.string())})

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for conv_id, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "ids"))):
                if (conv_id, depth) != node:
                    done += [(*node, digest.hexdigest())] if node else []
                    node, digest = (conv_id, depth), hashlib.sha256(ids.encode())
                else:
                    digest.update(f",{ids}".encode())
            yield _digested(done)
        yield _digested([(*node, digest.hexdigest())] if node else [])

    key = ["conv_id", "depth"]
    joined = (ends.repartitionByRange(*key, "end_id").sortWithinPartitions(*key, "end_id")
              .mapInArrow(texts, "conv_id long, depth long, first long, ids string"))
    return joined.repartition(*key).sortWithinPartitions(*key, "first").mapInArrow(
        digests, "conv_id long, depth long, ends_sha256 string")


def _digested(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                       pa.array(columns[2], pa.string())], ["conv_id", "depth", "ends_sha256"])
