"""Tables that store each batch apart keep few partitions, and lose or repeat nothing."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.compare import assert_same_rows
from tests.test_streaming import deliver, electricity_rows, stop_at
from wattgrid.plans import assets
from wattgrid.plans.power import daily_power_profile
from wattgrid.sources.folder import warehouse
from wattgrid.sources.schemas import ELECTRICITY_SCHEMA
from wattgrid.sources.versions import current_partitions, read_current, replace_partitions
from wattgrid.streaming import (
    deduplicate_electricity,
    ingest_electricity,
    read_deduplicated,
    read_ingested,
    refresh_power_profile,
    state,
)

SCHEMA = T.StructType([T.StructField("n", T.LongType()), T.StructField("day", T.DateType()),
                       T.StructField("batch", T.LongType())])
DAYS = [dt.date(2025, 1, 1), dt.date(2025, 1, 2), None]


def test_many_small_batches_leave_few_partitions(spark, scratch, monkeypatch):
    monkeypatch.setattr(state, "BLOCK_BITS", 2)
    path = f"{scratch}/table"
    for batch in range(40):
        days = DAYS[:2 if batch % 3 else 3]
        rows = spark.createDataFrame([(batch, day, batch) for day in days], SCHEMA)
        for _ in range(2 if batch % 17 == 0 else 1):       # some batches run again after a stop
            replace_partitions(rows.coalesce(1), path, ["day", "batch"])
            state.merge_old_batches(spark, path, SCHEMA, "day", days, batch)
    held = Counter(name.split("/")[0] for name in current_partitions(spark, path))
    assert len(held) == 3 and max(held.values()) <= 3 * 4
    got = sorted((str(r.day), r.n) for r in read_current(spark, path, SCHEMA).collect())
    assert got == sorted((str(d), b) for b in range(40) for d in DAYS[:2 if b % 3 else 3])


def test_blocks_are_the_same_in_both_forms(spark):
    for batch in (1, 16, 37, 4096, 70_000, 2**40 + 5):
        numbers = sorted({n for n in (0, 1, 15, 16, 31, 36, 4095, 69_999, 2**40) if n < batch})
        df = spark.createDataFrame([(n,) for n in numbers], "n long")
        ends = [r[0] for r in df.select(state._block_end_column(F.col("n"), batch)).collect()]
        assert ends == [state._block_end(n, batch) for n in numbers]
        assert all(n <= end < batch for n, end in zip(numbers, ends))


@pytest.mark.parametrize("when", ["before", "after"])
def test_refreshed_tables_with_merged_batches_equal_batch_jobs(spark, scratch, monkeypatch, when):
    """The jobs are stopped once while they publish, and merge on the way."""
    monkeypatch.setattr(state, "BLOCK_BITS", 1)
    rows, incoming = electricity_rows(), f"{scratch}/in"
    outputs = warehouse(f"{scratch}/wh")
    jobs = [lambda: refresh_power_profile(spark, f"{incoming}/*", outputs, f"{scratch}/state"),
            lambda: ingest_electricity(spark, f"{incoming}/*", f"{scratch}/raw", f"{scratch}/raw-checkpoint"),
            lambda: deduplicate_electricity(spark, f"{incoming}/*", f"{scratch}/once", f"{scratch}/once-checkpoint")]
    sent = []
    for i in range(6):
        sent += rows[i::6] + rows[:1]
        deliver(spark, rows[i::6] + rows[:1], ELECTRICITY_SCHEMA, incoming, i)
        for job in jobs:
            if i == 4:
                with monkeypatch.context() as patch:
                    stop_at(patch, 2, when)
                    with pytest.raises(Exception, match="Stopped"):
                        job()
            job()
    table = spark.createDataFrame(sent, ELECTRICITY_SCHEMA)
    assert_same_rows([tuple(r) for r in assets.read_power_profile(spark, outputs).collect()],
                     [tuple(r) for r in daily_power_profile(table).collect()])
    assert read_ingested(spark, f"{scratch}/raw").count() == len(sent)
    once = read_deduplicated(spark, f"{scratch}/once")
    assert once.count() == once.drop("received_at").distinct().count() == table.drop("received_at").distinct().count()
    held = Counter(name.split("/")[0] for name in current_partitions(spark, f"{scratch}/raw"))
    assert max(held.values()) <= 4
