"""Arrow batches inside Spark tasks: slices of bounded size and runs of equal keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattgrid.session import new_work_dir

SLICE_BYTES = 4 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the shared checkpoint folder, and read back.

    Later steps read the table instead of computing ``df`` again, also after
    the loss of executors.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterable[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the ``text`` column of each holds about ``limit`` bytes.

    One longer text stays whole, as a slice of its own.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0)
        part = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64)) // limit
        edges = np.flatnonzero(np.diff(part)) + 1
        for a, b in zip([0, *edges], [*edges, batch.num_rows]):
            if b > a:
                yield batch.slice(a, b - a)


def text_score(score: Callable[[pa.Array], np.ndarray], text: str) -> Column:
    """A column of what ``score`` gives for the whole texts of column ``text``."""
    def scores(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array(np.concatenate([np.zeros(0), *(score(b.column("text")) for b in slices([batch], "text"))]))

    return F.arrow_udf(scores, "double")(F.col(text))


def runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of consecutive rows with equal ``key``, across batch borders."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        edges = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for a, b in zip([0, *edges], [*edges, len(keys)]):
            if held and keys[a] != last:
                yield pa.Table.from_batches(held)
                held = []
            last = keys[a]
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def packed(column: pa.Array, kind: str) -> list[np.ndarray]:
    """Binary values as numpy arrays of ``kind``."""
    return [np.frombuffer(x.as_buffer(), kind) for x in column]


def block_pairs(rows: DataFrame, group: str, row_id: str) -> DataFrame:
    """Deal each group's rows into as many ``blocks`` as its rows say, and each pair of blocks into a ``task``.

    Any two rows of a group meet in a task, and no task holds more than two
    blocks. Adds ``task`` and ``block``; replaces ``blocks`` by ``other``,
    the number of the block that this copy of the row is to meet.
    """
    block = F.pmod(F.xxhash64(row_id), F.col("blocks")).cast("int")
    return (rows.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("task", F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other")))
            .drop("blocks"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def one_row_per_id(rows: DataFrame, row_id: str) -> DataFrame:
    """``rows`` with distinct ids: of rows that repeat an id, the one with the greatest other columns stays.

    Ids alone are counted first, so tables without repeats are not shuffled.
    """
    repeated = stored(rows.groupBy(row_id).count().where("count > 1").select(F.struct(row_id).alias("repeated")),
                      "repeated_ids")
    if repeated.isEmpty():
        return rows
    same = F.struct(row_id) == F.col("repeated")        # null ids are equal, too
    others = [c for c in rows.columns if c != row_id]
    greatest = F.max(F.struct(*others)).alias("greatest")
    once = rows.join(repeated, same, "left_semi").groupBy(row_id).agg(greatest).select(row_id, "greatest.*")
    return rows.join(repeated, same, "left_anti").unionByName(once)


def rows_of(df: DataFrame, **columns: str) -> DataFrame:
    """Only the named columns of ``df``, under the names an operator works with."""
    return df.select(*(F.col(f"`{source}`").alias(name) for name, source in columns.items()))
