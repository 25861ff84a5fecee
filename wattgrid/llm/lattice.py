"""Near-duplicate embeddings by lattice hashing.

Each table projects the unit vectors onto two sets of eight random directions
and takes the nearest points of the E8 lattice as their cell. Every vector
also goes to the neighbouring cells whose borders are closest. Cells shrink
and tables are added as the number of vectors grows, so that a cell holds
about as many unrelated vectors at any size. What goes to the cells is an id
and 64 signs of further projections; only vectors whose signs resemble
another's in their cell are fetched and compared by their cosine. Links are
then counted within the components found, so a pair that no table brought
together still counts when other links connect it. Vectors of different
lengths have no cosine; each length has cells of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.llm.batches import block_pairs, one_row_per_id, rows_of, runs, stored
from wattgrid.llm.components import connected_components
from wattgrid.llm.e8 import SHORTEST, nearest
from wattgrid.llm.words import mix, multipliers

# Vectors compared with each other in one task; fuller cells are split.
BLOCK_VECTORS = 512
# Unrelated vectors that one meets in a cell, on average.
STRANGERS = 64
# Lattice points that make up a cell.
POINTS = 2


def similar_vectors(vectors: DataFrame, least: float = 0.9, recall: float = 0.99, probes: int = 5,
                    vector: str = "embedding", vec_id: str = "vec_id", seed: int = 0) -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least ``least``.

    ``recall`` is the share of pairs at just that cosine that are to meet in
    some table; closer pairs meet more often. ``probes`` is the number of
    neighbouring cells that each vector also goes to.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest id reachable by links,
    itself included) and ``kept`` (whether that is its own). Vectors that
    are null, zero, or hold null or non-finite components link with nothing,
    all others with vectors of their own length. Ids must be integers; of
    rows that repeat one, only that with the greatest vector counts.
    """
    rows = rows_of(vectors, vec_id=vec_id, vector=vector).withColumn("vec_id", F.col("vec_id").cast("long"))
    rows = one_row_per_id(rows, "vec_id")
    kind = "float" if rows.schema["vector"].dataType.elementType.typeName() == "float" else "double"
    numbers = F.col("vector").cast(f"array<{kind}>")
    sound = F.coalesce(F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                       & F.exists(numbers, lambda x: x != 0), F.lit(False))
    rows = stored(rows.select("vec_id", F.when(sound, numbers).alias("vector"))
                  .withColumn("key_a", F.xxhash64("vector")).withColumn("key_b", F.xxhash64(F.lit(1), "vector")),
                  "vectors")
    same = ["key_a", "key_b"]
    single = stored(rows.where("vector is not null").groupBy(*same).agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "distinct")
    width = cell_width(single.count(), probes)
    tables = tables_needed(width, probes, least, recall)
    cells = stored(single.select("first", "vector").mapInArrow(
        lambda batches: _cells(batches, tables, probes, width, seed), "cell long, first long, signs long"), "cells")
    full = cells.groupBy("cell").count().where(F.col("count") > BLOCK_VECTORS).select(
        "cell", F.ceil(F.col("count") / BLOCK_VECTORS).cast("int").alias("blocks"))
    dealt = cells.join(full, "cell", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    most = _most_signs(least)
    alike = (block_pairs(dealt, "cell", "first").select("task", "first", "signs")
             .repartition("task").sortWithinPartitions("task")
             .mapInArrow(lambda batches: _alike(batches, most), "task long, first long").distinct())
    edges = (alike.join(single.select("first", "vector"), "first")
             .repartition("task").sortWithinPartitions("task")
             .mapInArrow(lambda batches: _edges(batches, least), "a long, b long"))
    components = stored(connected_components(edges).withColumnRenamed("id", "first"), "components")
    sizes = components.groupBy("component").agg(
        F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    linked = single.join(components, "first").join(sizes, "component")
    counts = (block_pairs(linked, "component", "first").select("task", "first", "copies", "vector", "block", "other")
              .repartition("task").sortWithinPartitions("task")
              .mapInArrow(lambda batches: _counts(batches, least), "first long, links long")
              .groupBy("first").agg(F.sum("links").alias("links")))
    found = (single.select(*same, "first", "copies").join(components, "first", "left").join(counts, "first", "left")
             .select(*same, F.coalesce("component", "first").alias("component_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(found, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"))


def cell_width(vectors: int, probes: int) -> float:
    """The size of cells, in standard deviations of a projected coordinate, that suits a number of vectors.

    A lattice cell has volume one, so the chance that two unrelated vectors
    share a given cell falls with the width to the power of its dimensions.
    """
    share = STRANGERS / (max(vectors, 1) * (1 + probes))
    return math.sqrt(4 * math.pi) * share ** (1 / (8 * POINTS))


def tables_needed(width: float, probes: int, least: float, recall: float) -> int:
    """How many tables let a share ``recall`` of pairs at cosine ``least`` meet, tried on random pairs."""
    random = np.random.default_rng(0)
    pairs = 1 << 14
    a, b = random.normal(size=(2, pairs, 8 * POINTS))
    b = least * a + math.sqrt(max(1 - least * least, 0)) * b
    a, b = (np.stack(_cell_hashes(x / width, probes), 1) for x in (a, b))
    met = sum((a == b[:, k:k + 1]).any(1) for k in range(b.shape[1])) > 0
    share = min(max(met.mean(), 1 / pairs), 1 - 1 / pairs)
    return max(math.ceil(math.log(1 - recall) / math.log(1 - share)), 1)


def _most_signs(least: float) -> int:
    """How many of 64 signs may differ at cosine ``least``: the mean and four standard deviations."""
    share = math.acos(min(max(least, -1.0), 1.0)) / math.pi
    return math.ceil(64 * share + 4 * math.sqrt(64 * share * (1 - share)))


def _by_length(rows: pa.RecordBatch | pa.Table) -> Iterator[pa.RecordBatch | pa.Table]:
    """The rows of each vector length."""
    lengths = np.asarray(pc.list_value_length(rows.column("vector")))
    for length in np.unique(lengths):
        yield rows.filter(pa.array(lengths == length))


def _units(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length one."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.list_(pa.float64()))
    out = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    out = out / np.abs(out).max(1, keepdims=True)     # squares of very large or small numbers stay finite
    return out / np.sqrt((out * out).sum(1, keepdims=True))


def _cell_hashes(x: np.ndarray, probes: int) -> list[np.ndarray]:
    """Hashes of the cell of each row of ``x`` and of the ``probes`` cells whose borders are closest to it."""
    by = multipliers(8 * POINTS, 0).reshape(POINTS, 8)
    sets = np.split(x, POINTS, 1)
    points = [nearest(part) for part in sets]
    own = sum((p.astype(np.int64).view(np.uint64) * by[k]).sum(1) for k, p in enumerate(points))
    border = np.concatenate([(part - p / 2) @ SHORTEST.T for part, p in zip(sets, points)], 1)
    steps = np.concatenate([(SHORTEST.astype(np.int64).view(np.uint64) * m).sum(1) for m in by])
    closest = np.argpartition(-border, probes, 1)[:, :probes].T
    return [mix(own), *(mix(own + steps[k]) for k in closest)]


def _directions(random: np.random.Generator, length: int, count: int) -> np.ndarray:
    """Random directions as columns, orthogonal as far as the vectors' length allows."""
    found = np.linalg.qr(random.normal(size=(length, count)))[0]
    return np.pad(found, ((0, 0), (0, count - found.shape[1])))     # shorter vectors keep all their coordinates


def _cells(batches: Iterator[pa.RecordBatch], tables: int, probes: int, width: float,
           seed: int) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in _by_length(whole)):
        units = _units(batch.column("vector"))
        length = units.shape[1]
        own = mix(np.array([length], np.uint64))
        random = np.random.default_rng(seed)
        signs = np.packbits(units @ random.normal(size=(length, 64)) > 0, axis=1).view(np.int64).ravel()
        for table in range(tables):
            x = units @ _directions(random, length, 8 * POINTS) * (math.sqrt(length) / width)
            for cell in _cell_hashes(x, probes):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(mix(cell + own + np.uint64(table)).view(np.int64)), batch.column("first"), pa.array(signs)],
                    ["cell", "first", "signs"])


def _alike(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Vectors whose signs differ from another's in their task at no more than ``most`` places.

    The tasks are renamed after the vectors left in them, so that equal sets
    found in several tables become one.
    """
    held = np.zeros((3, 0), np.int64)
    for batch in batches:
        rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        held = np.concatenate([held, rows], 1)
        whole = np.searchsorted(held[0], held[0, -1]) if held.shape[1] else 0     # the last task may go on
        yield from _alike_in(held[:, :whole], most)
        held = held[:, whole:]
    yield from _alike_in(held, most)


def _alike_in(rows: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    task, first, signs = rows
    near = np.zeros(len(task), bool)
    at, step = np.arange(len(task)), 1
    while True:     # each row against the one ``step`` places on, while that is in the same task
        at = at[at + step < len(task)]
        at = at[task[at] == task[at + step]]
        if not len(at):
            break
        close = at[(np.bitwise_count((signs[at] ^ signs[at + step]).view(np.uint64)) <= most) & (first[at] != first[at + step])]
        near[close] = near[close + step] = True
        step += 1
    if near.any():
        task, first = task[near], first[near]
        starts = np.flatnonzero(np.append(True, task[1:] != task[:-1]))
        name = np.add.reduceat(mix(first.view(np.uint64)), starts)
        name = np.repeat(name, np.diff(np.append(starts, len(task))))
        yield pa.RecordBatch.from_arrays([pa.array(name.view(np.int64)), pa.array(first)], ["task", "first"])


def _edges(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """One edge from each vector to the smallest id that it is linked with inside a task."""
    for table in (part for task in runs(batches, "task") for part in _by_length(task)):
        ids, at = np.unique(table.column("first").to_numpy(), return_index=True)
        if len(ids) < 2:
            continue
        units = _units(table.column("vector"))[at]
        root = np.arange(len(ids))
        for a in range(0, len(ids), 256):
            near = units[a:a + 256] @ units.T >= least
            near[np.arange(len(near)), np.arange(a, a + len(near))] = False
            for i in np.flatnonzero(near.any(1)):
                joined = np.unique(np.append(root[near[i]], root[a + i]))
                if len(joined) > 1:
                    root[np.isin(root, joined)] = joined[0]
        linked = np.flatnonzero(root != np.arange(len(ids)))
        if len(linked):
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])


def _counts(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Links of each vector to the block that it meets in a task."""
    for table in (part for task in runs(batches, "task") for part in _by_length(task)):
        units, copies = _units(table.column("vector")), table.column("copies").to_numpy()
        first = table.column("first").to_numpy()
        block, other = table.column("block").to_numpy(), table.column("other").to_numpy()
        for b in np.unique(block):
            mine, theirs = np.flatnonzero(block == b), np.flatnonzero(block == other[block == b][0])
            links = np.zeros(len(mine), np.int64)
            for a in range(0, len(mine), 256):
                near = units[mine[a:a + 256]] @ units[theirs].T >= least
                near &= first[mine[a:a + 256], None] != first[theirs]
                links[a:a + 256] = near @ copies[theirs]
            yield pa.RecordBatch.from_arrays([pa.array(first[mine]), pa.array(links)], ["first", "links"])
