"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from functools import reduce
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.llm.batches import stored


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, characters: int) -> tuple[pa.Table, float]:
    """Whole texts and labels of at most ``rows`` documents, and a correction of their odds.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``label``; labels other than 0 and 1 and null texts are left out. Labels
    are taken in the order of a hash of their id, so equal tables give equal
    samples; being few, they are sent to the documents.

    The session receives no more than about ``characters`` in all. Where that
    leaves texts out, the rarer label may fill half of it, so that long texts
    don't leave too few examples. The second value is what to add to the log
    odds of label 1 learned from the sample to undo this.
    """
    order = F.xxhash64("doc_id"), "doc_id"
    chosen = labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("int")).orderBy(*order).limit(rows)
    found = stored(docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id"), "sample")
    sizes = found.groupBy("label").agg(F.count("*").alias("n"), F.avg(F.length("text")).alias("length")).collect()
    parts, shift = [], 0.0
    for others, size in zip((len(sizes), 1), sorted(sizes, key=lambda x: (x.n, x.label))):
        length = max(size.length, 1)
        taken = min(size.n, max(rows // others, 1), max(int(characters / others / length), 1))
        rows, characters = rows - taken, characters - taken * length
        parts.append(found.where(F.col("label") == size.label).orderBy(*order, "text").limit(taken))
        shift += log(size.n / taken) * (1 if size.label else -1)
    sample = reduce(DataFrame.union, parts, found.limit(0)).orderBy(*order, "text").select("text", "label").toArrow()
    return sample, shift if len(sizes) == 2 else 0.0
