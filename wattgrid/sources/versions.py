"""Parquet tables kept as versions, so that readers always see one complete table.

    <table>/version=<number>-<id>/[<column>=<value>/...]part-*.parquet
    <table>/version=<number>-<id>/_PUBLISHED

A write goes to a version folder of its own. The last step writes the
version's ``_PUBLISHED`` list, which names the version holding each
partition; readers follow the newest list. A version that replaces some
partitions therefore stores only those, and its list takes the others from
earlier versions. No file that a list names is ever changed or deleted: a
job stopped before that last step leaves the table as it was, and a job
stopped after it has finished its update.

A table has one writer at a time. Folders that the newest list no longer
names may be removed once no reader uses them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PUBLISHED = "_PUBLISHED"
VERSION = "version"
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as its object."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = file_system(spark, path)
    return bool(fs.exists(jpath))


def version_names(spark: SparkSession, path: str) -> list[str]:
    """Version folders of the table at ``path``, newest first, published or not."""
    fs, jpath = file_system(spark, path)
    if not fs.exists(jpath) or not fs.getFileStatus(jpath).isDirectory():
        return []
    names = (s.getPath().getName() for s in fs.listStatus(jpath))
    return sorted((n for n in names if n.startswith(f"{VERSION}=")), reverse=True)


def current_partitions(spark: SparkSession, path: str) -> dict[str, str] | None:
    """The version holding each partition of the current table; None before the first publication.

    Partitions are named by their folders (``day=2025-01-01``); a table
    without partitions has the single entry ``""``.
    """
    for name in version_names(spark, path):
        fs, marker = file_system(spark, f"{path}/{name}/{PUBLISHED}")
        if fs.exists(marker):
            stream = fs.open(marker)
            try:
                return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils
                                  .toString(stream, "UTF-8"))
            finally:
                stream.close()
    return None


def distinct_values(df: DataFrame, column: str) -> list:
    """The distinct values of a partition column, null included.

    Partitions are days or months, so the calendar bounds the list, however
    many rows there are.
    """
    return [row[0] for row in df.select(column).distinct().collect()]


def partition_folders(column: str, values: Sequence) -> set[str]:
    """The folder names of partitions whose ``column`` has these values."""
    return {f"{column}={_NULL_FOLDER if v is None else v}" for v in values}


def read_current(spark: SparkSession, path: str, schema: T.StructType | None = None,
                 column: str | None = None, values: Sequence = ()) -> DataFrame:
    """The current table, or only the partitions whose ``column`` is among ``values``.

    ``column`` is the first partition column, of dates or numbers. Other
    partitions are neither listed nor read. A table that has not been
    published yet has no rows.
    """
    held = current_partitions(spark, path) or {}
    if column is not None:
        wanted = partition_folders(column, values)
        held = {p: version for p, version in held.items() if p.split("/")[0] in wanted}
    return read_partitions(spark, path, held, schema)


def read_partitions(spark: SparkSession, path: str, held: dict[str, str],
                    schema: T.StructType | None = None) -> DataFrame:
    """The partitions ``held``, each in the version given for it."""
    if not held:
        return spark.createDataFrame([], schema)
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(*[f"{path}/{version}/{p}".rstrip("/") for p, version in held.items()])
    return df.select(*schema.fieldNames()) if schema is not None else df.drop(VERSION)


def read_version(spark: SparkSession, path: str, name: str, schema: T.StructType) -> DataFrame:
    """Only the rows that version ``name`` stores itself, published or not."""
    return spark.read.schema(schema).parquet(f"{path}/{name}").select(*schema.fieldNames())


def write_version(df: DataFrame, path: str, partition_by: Sequence[str] = (), gather: bool = True) -> str:
    """Write ``df`` as a new version, not visible to readers yet, and return its name.

    Rows are gathered by partition, so a small partition is one file; adaptive
    execution splits partitions beyond its advisory size over many tasks.
    ``gather=False`` saves that shuffle where each task of ``df`` holds few partitions already.
    """
    names = version_names(df.sparkSession, path)
    number = int(names[0].split("=")[1].split("-")[0]) + 1 if names else 1
    name = f"{VERSION}={number:012d}-{uuid.uuid4().hex[:8]}"
    if partition_by and gather:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/{name}")
    return name


def version_partitions(spark: SparkSession, path: str, name: str, partition_by: Sequence[str]) -> list[str]:
    """The partitions that version ``name`` stores itself, by their folders."""
    fs, pattern = file_system(spark, "/".join([path, name, *["*=*"] * len(partition_by)]))
    return ["/".join(status.getPath().toString().split("/")[-len(partition_by):])
            for status in fs.globStatus(pattern) or []]


def publish_version(spark: SparkSession, path: str, name: str, partition_by: Sequence[str] = (),
                    others: dict[str, str] | None = None) -> None:
    """Make version ``name`` current, with ``others`` for the partitions it does not store."""
    held = dict(others or {})
    if partition_by:
        held.update(dict.fromkeys(version_partitions(spark, path, name, partition_by), name))
    else:
        held[""] = name
    fs, unfinished = file_system(spark, f"{path}/{name}/{PUBLISHED}.unfinished")
    stream = fs.create(unfinished, True)
    stream.write(bytearray(json.dumps(held, indent=0, sort_keys=True).encode()))
    stream.close()
    if not fs.rename(unfinished, file_system(spark, f"{path}/{name}/{PUBLISHED}")[1]):
        raise OSError(f"could not publish {path}/{name}")


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str],
                       emptied: Sequence = (), gone: Collection[str] = ()) -> str:
    """Publish a version in which the partitions that ``df`` has rows for hold just those rows.

    ``emptied`` lists values of the first partition column whose stored
    partitions go even if ``df`` has no rows for them, and so do the
    partitions named in ``gone``. All others stay. Creates the table if needed, and returns the version's name.
    """
    spark = df.sparkSession
    name = write_version(df, path, partition_by)
    folders = partition_folders(partition_by[0], emptied)
    kept = {p: version for p, version in (current_partitions(spark, path) or {}).items()
            if p.split("/")[0] not in folders and p not in gone}
    publish_version(spark, path, name, partition_by, kept)
    return name


def merge_into_partitions(df: DataFrame, path: str, partition_by: Sequence[str], schema: T.StructType,
                          merge: Callable[[DataFrame], DataFrame]) -> None:
    """Publish a version in which the partitions that ``df`` has rows for hold those rows as well.

    Partitions new to the table hold the rows of ``df`` as they are. Of the
    others, old and new rows go through ``merge`` together. Each task of
    ``df`` should hold few partitions, as its rows are not gathered again.
    """
    spark = df.sparkSession
    name = write_version(df, path, partition_by, gather=False)
    current = current_partitions(spark, path) or {}
    added = dict.fromkeys(version_partitions(spark, path, name, partition_by), name)
    old = {p: version for p, version in current.items() if p in added}
    if old:
        both = read_partitions(spark, path, old, schema).unionByName(
            read_partitions(spark, path, dict.fromkeys(old, name), schema))
        name = write_version(merge(both).select(*schema.fieldNames()), path, partition_by)
    publish_version(spark, path, name, partition_by, {**current, **added})
