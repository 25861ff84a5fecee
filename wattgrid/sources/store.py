"""Reading and publishing tables by key across storage roots.

A ``TableStore`` maps each domain to a base URI. A key
``domain/layer/name`` lives at ``<root of domain>/<layer>/<name>`` unless
``locations`` names another path (relative to the domain root, or absolute)
for it, as for sources that are delivered elsewhere.

Publishing (the sink of derived tables) never exposes a half-written or
unchecked table. Each full build is written as a new version (see
``wattgrid.sources.versions``); the check runs on the stored files; only a
passing version is published, and readers take the newest published one. A
failed write or a failed check therefore leaves the previous table readable,
and a rerun replaces rather than appends.

Incremental jobs replace chosen rows: the partitions holding them are read,
merged with the new rows and stored in a new version, which takes all other
partitions from earlier ones.

With another ``format``, such as ``"delta"``, the table format itself has to
make overwrites atomic and no version folders are used. The check then runs
after the commit, so a failing table is already current and is rolled back
with the format's own restore.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid.operators.checks import enforce, non_empty
from wattgrid.sources import versions
from wattgrid.sources.keys import TableKey
from wattgrid.sources.partitions import cut_lineage, partition_filter


@dataclass
class TableStore:
    """Tables addressed by key under one storage root per domain."""

    roots: dict[str, str]
    locations: dict[str, str] = field(default_factory=dict)
    format: str = "parquet"

    # -- locating ---------------------------------------------------------
    def path(self, key: str) -> str:
        k = TableKey.parse(key)
        if k.domain not in self.roots:
            raise KeyError(f"no storage root for domain {k.domain!r} (key {key!r})")
        root = self.roots[k.domain].rstrip("/")
        rel = self.locations.get(str(k), f"{k.layer}/{k.name}")
        if "://" in rel or rel.startswith("/"):
            return rel
        return f"{root}/{rel}"

    # -- reading ----------------------------------------------------------
    def read(self, spark: SparkSession, key: str, schema: T.StructType | None = None,
             columns: Sequence[str] | None = None) -> DataFrame:
        """The current snapshot of a table, lazily.

        ``schema`` fixes column types (partition columns included) instead of
        inferring them; ``columns`` restores a column order, since partition
        columns come back last. A folder of versions none of which is
        published yet (a first build that failed its check) is not read.
        """
        path = self.path(key)
        if self.format == "parquet" and versions.version_names(spark, path):
            if versions.current_partitions(spark, path) is None:
                raise FileNotFoundError(f"{key}: no published version yet at {path}")
            df = versions.read_current(spark, path, schema)
        else:
            reader = spark.read.format(self.format)
            if schema is not None and self.format != "delta":
                reader = reader.schema(schema)
            df = reader.load(path)
        if columns:
            df = df.select(*columns)
        elif schema is not None:
            df = df.select(*schema.fieldNames())
        return df

    def exists(self, spark: SparkSession, key: str) -> bool:
        if self.format == "parquet":
            return versions.current_partitions(spark, self.path(key)) is not None
        return versions.path_exists(spark, self.path(key))

    # -- writing ----------------------------------------------------------
    def publish(self, df: DataFrame, key: str, partition_by: Sequence[str] = (),
                check: Callable[[DataFrame], DataFrame] | None = non_empty,
                check_name: str | None = None) -> dict:
        """Replace the whole table with ``df``, checked before it becomes visible.

        Returns the check result (``passed``, ``row_count``, ...). Raises
        ``CheckFailed`` when the check fails; the previous version stays
        current in that case.
        """
        spark = df.sparkSession
        if self.format != "parquet":
            writer = df.write.format(self.format).mode("overwrite")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.save(self.path(key))
            stored = spark.read.format(self.format).load(self.path(key))
            return enforce(check(stored), check_name or key) if check else {}
        path = self.path(key)
        version = versions.write_version(df, path, partition_by)
        result = {}
        if check is not None:
            stored = versions.read_version(spark, path, version, df.schema)
            result = enforce(check(stored), check_name or key)
        versions.publish_version(spark, path, version, partition_by)
        return result

    def replace_rows(self, rows: DataFrame, key: str, partition: str, schema: T.StructType,
                     stale: Column | DataFrame, stale_of: Column | None = None,
                     touched: DataFrame | None = None) -> None:
        """Replace stale stored rows of a partitioned table by ``rows``.

        ``rows`` holds whole rows of ``schema`` (the stored schema, with the
        partition column). Stored rows are stale when the condition ``stale``
        holds for them, or, when ``stale`` is a DataFrame of one column
        ``_stale``, when their ``stale_of`` value is among its values (null
        matching null). Only partitions that hold new or stale rows are read
        and rewritten; every other partition stays as it is. ``touched``
        (one column named like the partition column) lists the partitions
        that stale and new rows can be in, when the caller knows them (it
        saves computing ``rows`` twice); otherwise they are found by
        scanning the table and the new rows. Creates the table as its first
        published version when it does not exist yet.
        """
        spark = rows.sparkSession
        rows = rows.select(*schema.fieldNames())
        if not self.exists(spark, key):
            self.publish(rows, key, partition_by=[partition], check=None)
            return
        path = self.path(key)
        if touched is None:
            stored = self.read(spark, key, schema)
            if isinstance(stale, DataFrame):
                flagged = stored.select(partition, stale_of.alias("_stale"))
                touched = flagged.join(stale, "_stale", "left_semi").select(partition)
            else:
                touched = stored.where(stale).select(partition)
            touched = touched.unionByName(rows.select(partition))
        values = versions.distinct_values(touched, partition)
        if self.format == "parquet":
            old = versions.read_current(spark, path, schema, partition, values)
        else:
            old = self.read(spark, key, schema).where(partition_filter(values, partition))
        if isinstance(stale, DataFrame):
            kept = (old.select("*", stale_of.alias("_stale"))
                    .join(stale, "_stale", "left_anti").drop("_stale"))
        else:
            kept = old.where(~F.coalesce(stale, F.lit(False)))
        merged = kept.select(*schema.fieldNames()).unionByName(rows)
        if self.format == "parquet":
            versions.replace_partitions(merged, path, [partition], emptied=values)
        else:
            # The overwrite may replace files that the merge reads.
            (cut_lineage(merged).repartition(partition).write.format(self.format)
             .mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(partition).save(path))
