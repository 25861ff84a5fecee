"""Hard negatives: vectors of other labels that come close to an anchor's positives, but not too close.

Anchors are taken in groups of bounded size, which every task gets whole and
compares with its share of all vectors, tile by tile, by exact integer
products. A task keeps only the best partners of each anchor; what tasks keep
is merged by the same order. A group takes two passes: the first finds
each anchor's positives, whose scores bound the windows of the second.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.llm.batches import rows_of, stored
from wattgrid.llm.strassen import product
from wattgrid.session import new_work_dir

# Vector components of the anchors compared at a time, 8 bytes each.
GROUP_VALUES = 1 << 20
TILE = (512, 2048)      # anchors and candidates of one product
NONE = np.iinfo(np.int64).min


class Best:
    """The ``size`` best partners of each of ``n`` rows: highest score first, then smallest id."""

    def __init__(self, n: int, size: int):
        self.score = np.full((n, size), NONE)
        self.id = np.full((n, size), np.iinfo(np.int64).max)

    def offer(self, at: slice, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge a tile of scores, one row for each row in ``at``; :data:`NONE` is no partner."""
        score, held, size = self.score[at], self.id[at], self.score.shape[1]
        least = score[:, -1:]
        if scores.shape[1] > size and (least == NONE).any():
            least = np.maximum(least, np.partition(scores, -size, 1)[:, -size:-size + 1 or None])
        row, column = np.nonzero((scores >= least) & (scores != NONE))
        new, names = scores[row, column], ids[column]
        better = (new > score[row, -1]) | (names < held[row, -1])
        if not better.any():
            return
        row, new, names = row[better], new[better], names[better]
        changed = np.unique(row)
        row = np.concatenate([row, np.repeat(changed, size)])
        new = np.concatenate([new, score[changed].ravel()])
        names = np.concatenate([names, held[changed].ravel()])
        order = np.lexsort((names, ~new, row))
        row, new, names = row[order], new[order], names[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        kept = rank < size
        score[row[kept], rank[kept]] = new[kept]
        held[row[kept], rank[kept]] = names[kept]

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, score and id of every partner held."""
        row, column = np.nonzero(self.score != NONE)
        return row, self.score[row, column], self.id[row, column]


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least: int = 30,
                   most: int = 90, scale: int = 256, vector: str = "embedding", label: str = "label",
                   vec_id: str = "vec_id") -> DataFrame:
    """Find for each anchor and each of its positives the best negatives within a window of scores.

    Components are scaled and rounded down to integers; a score is the inner
    product of two vectors, the shorter one followed by zeros. It is exact
    where it fits 64 bits, and higher scores and then smaller ids come first.
    An anchor's positives are its best ``positives`` vectors of the same
    label. Negatives have another label and a score of ``least`` to ``most``
    percent of the positive's.

    ``anchors`` is a condition on the columns of ``vectors``. Rows with a
    null id, label or vector, or with a null or non-finite component, take
    no part. Rows that repeat an id are vectors of their own, but no
    partners of each other. Returns ``anchor_id``, ``positive_id``, ``rank``
    (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    source = vectors.withColumn("is_anchor", F.coalesce(anchors, F.lit(False)))
    rows = rows_of(source, vec_id=vec_id, label=label, vector=vector, is_anchor="is_anchor").where(
        "vec_id is not null and label is not null and vector is not null")
    numbers = F.col("vector").cast("array<double>")
    rows = rows.where(F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = stored(rows.select(F.col("vec_id").cast("long"), F.xxhash64("label").alias("label"), "is_anchor",
                              F.transform(numbers, lambda x: F.floor(x * scale).cast("long")).alias("vector")), "vectors")
    chosen = rows.where("is_anchor").drop("is_anchor")
    size = chosen.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("length")).first()
    groups = -(-size.n * max(size.length or 0, 1) // GROUP_VALUES)
    chosen = stored(chosen.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(max(groups, 1)))),
                    "anchors")
    path, spark = new_work_dir(vectors.sparkSession, "negatives"), vectors.sparkSession
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(path)
    candidates = rows.drop("is_anchor")
    for group in range(groups):
        own = Anchors(chosen.where(F.col("group") == group).select("vec_id", "label", "vector").toArrow())
        best = _ranked(candidates.mapInArrow(own.positives(positives), "row long, score long, id long"), ["row"], positives)
        own.bound(best.toArrow(), positives, least, most)
        found = candidates.mapInArrow(own.negatives(negatives), "anchor_id long, positive_id long, positive_score long, "
                                      "row long, score long, id long")
        _ranked(found, ["anchor_id", "positive_id", "positive_score", "row"], negatives).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _ranked(kept: DataFrame, key: list[str], size: int) -> DataFrame:
    """Merge what tasks kept for each ``key``."""
    order = Window.partitionBy(*key).orderBy(F.desc("score"), "id")
    return kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


class Anchors:
    """A group of anchors, ordered by label, and the work that tasks do with it."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("label").combine_chunks()
        self.id, self.label = (rows.column(c).to_numpy() for c in ("vec_id", "label"))
        lengths = rows.column("vector").combine_chunks().value_lengths().to_numpy()
        self.vectors = _matrix(rows.column("vector").combine_chunks(), int(lengths.max(initial=0)))

    def bound(self, found: pa.Table, positives: int, least: int, most: int) -> None:
        """Take over the positives found, and the scores that negatives may have next to each."""
        row, rank = found.column("row").to_numpy(), found.column("rank").to_numpy() - 1
        shape = len(self.id), positives
        self.positive, self.score = np.zeros(shape, np.int64), np.zeros(shape, np.int64)
        self.lowest, self.highest = np.zeros(shape, np.int64), np.full(shape, -1)       # empty windows
        self.positive[row, rank] = found.column("id").to_numpy()
        for i, k, score in zip(row.tolist(), rank.tolist(), found.column("score").to_pylist()):
            self.score[i, k] = score
            self.lowest[i, k], self.highest[i, k] = -(-least * score // 100), most * score // 100

    def _tiles(self, batches: Iterator[pa.RecordBatch], same: bool) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Scores of anchors and candidates of the ``same`` or of other labels, with the candidates' ids."""
        for batch in batches:
            for a in range(0, batch.num_rows, TILE[1]):
                part = batch.slice(a, TILE[1])
                label, ids = part.column("label").to_numpy(), part.column("vec_id").to_numpy()
                theirs = _matrix(part.column("vector"), self.vectors.shape[1])
                for value in np.unique(self.label):
                    mine = label == value if same else label != value
                    first, last = np.searchsorted(self.label, value), np.searchsorted(self.label, value, "right")
                    for b in range(first, last if mine.any() else first, TILE[0]):
                        at = slice(b, min(b + TILE[0], last))
                        scores = product(self.vectors[at], theirs[mine].T)
                        scores[self.id[at, None] == ids[mine]] = NONE
                        yield at, scores, ids[mine]

    def positives(self, size: int):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = Best(len(self.id), size)
            for at, scores, ids in self._tiles(batches, same=True):
                best.offer(at, scores, ids)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in best.rows()], ["row", "score", "id"])

        return find

    def negatives(self, size: int):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = [Best(len(self.id), size) for _ in range(self.positive.shape[1])]
            for at, scores, ids in self._tiles(batches, same=False):
                for k, window in enumerate(best):
                    inside = (scores >= self.lowest[at, k, None]) & (scores <= self.highest[at, k, None])
                    window.offer(at, np.where(inside, scores, NONE), ids)
            for k, window in enumerate(best):
                row, score, ids = window.rows()
                columns = self.id[row], self.positive[row, k], self.score[row, k], row, score, ids
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], [
                    "anchor_id", "positive_id", "positive_score", "row", "score", "id"])

        return find


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` components: zeros follow shorter ones, longer ones are cut."""
    values, lengths = column.flatten().to_numpy(), column.value_lengths().to_numpy()
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width), np.int64)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    row = np.repeat(np.arange(len(lengths)), lengths)
    inside = place < width
    out[row[inside], place[inside]] = values[inside]
    return out
