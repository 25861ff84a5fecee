"""Keyed tables that streaming jobs keep in step with their aggregation state.

A stateful streaming aggregation in update mode emits, per micro-batch, the
keys whose aggregates changed, each with its full-history value. Merging
such rows into a stored table is idempotent: a batch replayed after a
failure writes the same values again. ``merge_changed`` replaces the
changed keys inside the partitions they fall in and leaves every other
partition untouched.

Jobs without such state store each batch in partitions of its own.
``merge_old_batches`` keeps their number small however many batches come.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid.sources.versions import (
    current_partitions,
    distinct_values,
    partition_folders,
    read_current,
    read_partitions,
    read_version,
    replace_partitions,
)

BATCH = "batch"
# Batches are merged in blocks of 2**BLOCK_BITS, such blocks in larger blocks, and so on.
BLOCK_BITS = 4


def merge_changed(spark: SparkSession, path: str, schema: T.StructType, changed: DataFrame,
                  keys: Sequence[str], partition: str) -> DataFrame:
    """Replace the rows of ``changed`` keys in the table at ``path``.

    ``changed`` holds whole rows of ``schema`` (the partition column
    included). Returns the merged rows of the touched partitions, as stored.
    """
    changed = changed.select(*schema.fieldNames())
    old = read_current(spark, path, schema, partition, distinct_values(changed, partition))
    # Struct keys compare null parts as equal, so a changed null key
    # replaces its old row like any other key.
    key = F.struct(*keys).alias("_key")
    kept = old.select("*", key).join(changed.select(key), "_key", "left_anti").drop("_key")
    version = replace_partitions(kept.unionByName(changed), path, [partition])
    return read_version(spark, path, version, schema)


def merge_old_batches(spark: SparkSession, path: str, schema: T.StructType, partition: str,
                      values: Sequence, batch_id: int,
                      combine: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Merge the partitions that batches before ``batch_id`` left for these ``values``.

    The table is partitioned by ``partition`` and ``batch``. Of each value,
    every finished block of batches ends up in one partition: after n batches
    there are at most 15 for each hexadecimal digit of n, and a row has been
    written once for each digit. ``combine`` may reduce the rows of a
    partition, say by adding up counts.

    The merged partitions replace the old ones at one switch, with the same
    contents. The current batch is left alone, so it can be run again after a
    stop, and what a stop leaves unmerged is merged by a later batch.
    """
    held, blocks = current_partitions(spark, path) or {}, defaultdict(list)
    wanted = partition_folders(partition, values)
    for name in held:
        value, batch = name.split("/")
        number = int(batch.split("=")[1])
        if value in wanted and number < batch_id:
            blocks[value, _block_end(number, batch_id)].append(name)
    old = {name: held[name] for names in blocks.values() if len(names) > 1 for name in names}
    if old:
        rows = read_partitions(spark, path, old, schema)
        merged = combine(rows.withColumn(BATCH, _block_end_column(F.col(BATCH), batch_id)))
        replace_partitions(merged.select(*schema.fieldNames()), path, [partition, BATCH], gone=old)


def _block_end(number: int, batch_id: int) -> int:
    """The last batch of the largest block that holds ``number`` and was finished before ``batch_id``."""
    bits = 0
    while number >> (bits + BLOCK_BITS) != batch_id >> (bits + BLOCK_BITS):
        bits += BLOCK_BITS
    return number | ((1 << bits) - 1)


def _block_end_column(number: Column, batch_id: int) -> Column:
    """``_block_end`` of a column."""
    return F.coalesce(*(
        F.when(F.shiftright(number, bits + BLOCK_BITS) == batch_id >> (bits + BLOCK_BITS),
               number.bitwiseOR(F.lit((1 << bits) - 1).cast("long")))
        for bits in range(0, 63 - BLOCK_BITS, BLOCK_BITS)))
