"""Documents linked by the Jaccard similarity of their word n-grams.

A grouped prefix join. Each document is a set of word n-gram hashes in one
global order, rare n-grams first (a merged sketch of all documents tells how rare
they are). Two sets can only be similar enough if
their prefixes (the first elements, as many as the threshold allows to
differ, plus one) share an element. Documents with the same size and the
same prefix form one group; documents whose prefix occurs nowhere else are
done at once, and only groups are matched by prefix elements and
sizes. The texts of matched groups are then expanded to their members, and
every remaining pair is verified on its whole sets.

What moves between executors: the texts once, a few bytes per n-gram for the
sketch, the shared prefix elements, and sets of documents that have a
possible partner.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.llm.batches import block_pairs, one_row_per_id, packed, rows_of, runs, slices, stored
from wattgrid.llm.components import connected_components
from wattgrid.llm.sketch import in_blocks, levels_of, window_levels
from wattgrid.llm.words import mix, split_words, window_hashes

# N-grams and documents verified together in one task. Larger families are
# split into blocks, and each pair of blocks is verified by itself.
BLOCK_SHINGLES = 1 << 19
BLOCK_SETS = 512
# Prefix elements matched together in one task, on average.
CELL_ELEMENTS = 1 << 21


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, text: str = "text",
                      doc_id: str = "doc_id") -> DataFrame:
    """Near-duplicate classes of ``docs`` by word n-grams.

    Words are runs of anything but ASCII white space, with A-Z in lower
    case. A document's set holds its distinct ``size``-word n-grams; a
    shorter document's whole word sequence counts as one. Two documents are
    linked when ``100 * intersection >= percent * union``.

    Returns one row per document: ``doc_id``, ``n_shingles`` (set size) and
    ``component_id`` (smallest ``doc_id`` reachable by links, itself
    included). Null, empty and white-space texts have no n-grams and link
    with nothing. Ids must be integers; of rows that repeat one, only that
    with the greatest text counts. Other columns are ignored. An empty table
    gives an empty result.
    """
    docs = rows_of(docs, doc_id=doc_id, text=text).withColumn("doc_id", F.col("doc_id").cast("long"))
    docs = one_row_per_id(docs, "doc_id")
    blocks, parts = in_blocks(docs)
    levels = window_levels(blocks, parts, lambda block: _shingles(block.column("text"), size)[0])
    heads = stored(blocks.groupBy("block").cogroup(levels.groupBy("block")).applyInArrow(
        lambda block, levels: _heads(block, levels, parts, size, percent),
        "doc_id long, n long, set_a long, set_b long, prefix_a long, prefix_b long, prefix binary, "
        "shingles binary"), "prefixes")
    full = heads.where("prefix is not null")
    same = ["n", "set_a", "set_b"]
    group = ["n", "prefix_a", "prefix_b"]
    members = stored(full.groupBy(*same, "prefix_a", "prefix_b").agg(F.min("doc_id").alias("doc_id")), "sets")
    groups = stored(full.groupBy(*group).agg(F.min("doc_id").alias("group_id"), F.first("prefix").alias("prefix")),
                    "groups")
    families = connected_components(_group_pairs(groups, percent))
    # Members of one group are candidates of each other, matched or not.
    members = (members.join(groups.select(*group, "group_id"), group)
               .join(families.select(F.col("id").alias("group_id"), "component"), "group_id", "left")
               .select(*same, "doc_id", F.coalesce("component", "group_id").alias("family")))
    members = stored(members, "members")
    links = connected_components(_verified(full.select("doc_id", "shingles"), members, percent))
    classes = (members.join(links.withColumnRenamed("id", "doc_id"), "doc_id", "left")
               .select(*same, F.coalesce("component", "doc_id").alias("component_id")))
    return (heads.select("doc_id", *same).join(classes, same, "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "doc_id").alias("component_id")))


def _shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """N-gram hashes of each text, repeats included, and the offsets of the texts."""
    words = split_words(column, lower=True)
    hashes, first = words.hashes(), words.first
    count = np.diff(first)
    out = window_hashes(hashes, size, size)
    inside = np.zeros(len(hashes) + 1, dtype=np.int64)
    for begin, n in zip(first[:-1], count):
        inside[begin:begin + max(n - size + 1, 0)] = 1
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        out = np.concatenate([out, np.zeros(len(hashes) - len(out), np.uint64)])
        for i in short:
            whole = hashes[first[i]:first[i + 1]]
            out[first[i]] = mix(window_hashes(whole, len(whole), len(whole)))[0]
            inside[first[i]] = 1
    at = np.concatenate([[0], np.cumsum(inside)])[first]
    return out[inside[:len(out)].astype(bool)], at


def _heads(docs: pa.Table, levels: pa.Table, parts: int, size: int, percent: int) -> pa.Table:
    """Size, identity and prefix of each document's ordered set.

    An element is its frequency level in the top 2 bits and 62 bits of the
    hash, so plain integer order is the global order. Elements that occur
    once in the corpus count in the prefix but are left out of its bytes; the
    whole set is given where anything is left.
    """
    hashes, at = _shingles(docs.column("text"), size)
    elements = (levels_of(hashes, parts, levels).astype(np.uint64) << np.uint64(62)) | (hashes >> np.uint64(2))
    facts, prefixes, sets = np.zeros((5, docs.num_rows), np.int64), [], []
    for i in range(docs.num_rows):
        own = np.sort(elements[at[i]:at[i + 1]])
        if len(own):
            own = own[np.concatenate([[True], own[1:] != own[:-1]])]
        head = own[:len(own) - (percent * len(own) + 99) // 100 + 1] if len(own) else own
        shared = head[np.searchsorted(head, np.uint64(1 << 62)):]
        facts[0, i] = len(own)
        if len(shared):
            for k, part in ((1, own), (3, head)):
                a = mix(part)
                facts[k, i], facts[k + 1, i] = a.sum().view(np.int64), mix(a ^ np.uint64(k)).sum().view(np.int64)
        prefixes.append(shared.tobytes() if len(shared) else None)
        sets.append(own.tobytes() if len(shared) else None)
    return pa.Table.from_arrays(
        [docs.column("doc_id"), *map(pa.array, facts), pa.array(prefixes, pa.binary()), pa.array(sets, pa.binary())],
        ["doc_id", "n", "set_a", "set_b", "prefix_a", "prefix_b", "prefix", "shingles"])


def _band(n: np.ndarray, percent: int) -> np.ndarray:
    """Size bands so wide that similar sets lie in the same or in adjacent bands."""
    return np.floor(np.log(n) / np.log(100 / percent) + 1e-9).astype(np.int64)


def _chain(element: np.ndarray, band: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join groups that share an element and have near sizes.

    Returns the edges as two arrays, each from a group to the smallest id it
    is joined with, and the rows that stand for all others of their element
    and band: joining those again, with the ones of other batches, joins
    everything that has to be.
    """
    if not len(element):
        return group, group, group
    order = np.lexsort((band, element))
    element, band, group = element[order], band[order], group[order]
    same = element[1:] == element[:-1]
    near = same & (band[1:] - band[:-1] <= 1)
    lead = np.concatenate([[True], ~(same & (band[1:] == band[:-1]))])
    begin = np.flatnonzero(np.concatenate([[True], ~near]))
    least = np.repeat(np.minimum.reduceat(group, begin), np.diff([*begin, len(group)]))
    return group, least, order[lead]


def _group_pairs(groups: DataFrame, percent: int) -> DataFrame:
    """Edges that connect all groups whose prefixes and sizes allow a link."""
    total = groups.agg(F.sum(F.length("prefix"))).first()[0] or 0
    cells = total // 8 // CELL_ELEMENTS + 1
    cells = max(cells, int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def edges(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        pairs = np.unique(np.stack([a, b], 1)[a != b], axis=0)
        none = pa.nulls(len(pairs), pa.int32()), pa.nulls(len(pairs), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), *none],
                                          ["a", "b", "cell", "rows"])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "prefix", 16 << 20):
            prefixes = packed(batch.column("prefix"), "<u8")
            many = [len(p) for p in prefixes]
            element = np.concatenate(prefixes)
            group = np.repeat(batch.column("group_id").to_numpy(), many)
            band = np.repeat(_band(batch.column("n").to_numpy(), percent), many)
            a, b, lead = _chain(element, band, group)
            yield edges(a, b)
            element, band, group = element[lead], band[lead], group[lead]
            cell = (mix(element) % np.uint64(cells)).astype(np.int64)
            order = np.argsort(cell, kind="stable")
            rows = np.rec.fromarrays([element[order], group[order], band[order].astype(np.int16)],
                                     dtype=_ROW)
            found, at = np.unique(cell[order], return_index=True)
            parts = [rows[i:j].tobytes() for i, j in zip(at, [*at[1:], len(rows)])]
            none = pa.nulls(len(found), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [none, none, pa.array(found, pa.int32()), pa.array(parts, pa.binary())], ["a", "b", "cell", "rows"])

    def match(table: pa.Table) -> pa.Table:
        rows = np.concatenate(packed(table.column("rows").combine_chunks(), _ROW))
        a, b, _ = _chain(rows["element"], rows["band"].astype(np.int64), rows["group"])
        return pa.Table.from_batches([edges(a, b)]).select(["a", "b"])

    sent = stored(groups.select("group_id", "n", "prefix").mapInArrow(
        spread, "a long, b long, cell int, rows binary"), "elements")
    across = sent.where("cell is not null").select("cell", "rows").groupBy("cell").applyInArrow(
        match, "a long, b long")
    return sent.where("cell is null").select("a", "b").union(across)


_ROW = np.dtype([("element", "<u8"), ("group", "<i8"), ("band", "<i2")])


def _verified(sets: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Edges between documents of one family whose whole sets are similar enough.

    A family's links form the same components as all its similar pairs; each
    task gives one edge per linked document, not one per pair.
    """
    families = (members.groupBy("family").agg(F.count("*").alias("many"), F.sum("n").alias("total"))
                .where("many > 1")
                .select("family", F.ceil(F.greatest(F.col("total") / BLOCK_SHINGLES, F.col("many") / BLOCK_SETS))
                        .cast("int").alias("blocks")))
    placed = members.join(families, "family").select("doc_id", "family", "blocks")
    return (block_pairs(sets.join(placed, "doc_id"), "family", "doc_id").select("task", "doc_id", "shingles")
            .repartition("task").sortWithinPartitions("task")
            .mapInArrow(lambda batches: _links(batches, percent), "a long, b long"))


def _links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for table in runs(batches, "task"):
        table = table.sort_by("doc_id")    # so that each edge leads to a smallest id
        ids = table.column("doc_id").to_numpy()
        sets = packed(table.column("shingles").combine_chunks(), "<u8")
        root = _linked(sets, percent)
        linked = np.flatnonzero(root != np.arange(len(ids)))
        if len(linked):
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of one set of its component of similar sets."""
    n = len(sets)
    size = np.array([len(s) for s in sets])
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(n), size)
    by_token = np.argsort(token, kind="stable")
    holders, many = owner[by_token], np.bincount(token)
    begin = np.cumsum(many) - many
    at = np.concatenate([[0], np.cumsum(size)])
    root = np.arange(n)
    for i in range(n):
        own = token[at[i]:at[i + 1]]
        reach = many[own]
        where = np.arange(reach.sum()) + np.repeat(begin[own] - np.cumsum(reach) + reach, reach)
        common = np.bincount(holders[where], minlength=n)
        near = 100 * common >= percent * (size + size[i] - common)
        joined = np.unique(root[near])
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    return root
