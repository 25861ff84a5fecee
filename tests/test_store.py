"""Keys, storage roots and checked publishing of derived tables."""

from __future__ import annotations

import datetime as dt

import pytest

from wattgrid.operators.checks import CheckFailed
from wattgrid.plans import assets
from wattgrid.sources import keys as K
from wattgrid.sources.schemas import SchemaError
from wattgrid.sources.store import TableStore
from wattgrid.plans.quality import electricity_readings
from tests.test_alignment import ACTIVITY_DDL, activity_rows
from tests.test_profile import ELECTRICITY_DDL, boundary_rows


def two_roots(base: str) -> TableStore:
    return TableStore(roots={K.HOME: f"{base}/home", K.WEARABLE: f"{base}/wear"})


def test_every_declared_key_round_trips(spark, scratch):
    store = two_roots(scratch)
    assert len(K.SOURCE_KEYS) == 13
    for i, key in enumerate(K.SOURCE_KEYS):
        spark.createDataFrame([(i,)], "n int").write.parquet(store.path(key))
    for i, key in enumerate(K.SOURCE_KEYS):
        assert store.read(spark, key).first().n == i
    assert store.path(K.ACTIVITY_SAMPLE).startswith(f"{scratch}/wear/")
    assert store.path(K.TEMPERATURE_HUMIDITY).endswith("/home/raw/temperature-and-humidity")


def test_bad_keys_are_rejected():
    with pytest.raises(ValueError):
        K.TableKey.parse("home-automation/electricity")
    with pytest.raises(KeyError):
        TableStore(roots={K.HOME: "/x"}).path(K.ACTIVITY_SAMPLE)


def _sources(spark, base, electricity=True, activity=True) -> TableStore:
    store = two_roots(base)
    spark.createDataFrame(boundary_rows() if electricity else [], ELECTRICITY_DDL) \
        .write.mode("overwrite").parquet(store.path(K.ELECTRICITY))
    spark.createDataFrame(activity_rows() if activity else [], ACTIVITY_DDL) \
        .write.mode("overwrite").parquet(store.path(K.ACTIVITY_SAMPLE))
    return store


def test_materialize_reads_two_roots_and_rerun_replaces(spark, scratch):
    sources = _sources(spark, f"{scratch}/src")
    outputs = two_roots(f"{scratch}/out")
    first = {r.asset: (r.row_count, r.passed) for r in assets.materialize_all(spark, sources, outputs).collect()}
    again = {r.asset: (r.row_count, r.passed) for r in assets.materialize_all(spark, sources, outputs).collect()}
    assert first == again == {K.POWER_BY_AREA_AND_DATE: (6, True),
                              K.POWER_AND_ACTIVITY_BY_MINUTE: (9, True)}
    assert assets.read_power_profile(spark, outputs).count() == 6
    assert assets.read_power_and_activity(spark, outputs).count() == 9
    assert assets.read_power_profile(spark, outputs).columns == \
        ["timestamp", "area", "min", "mean", "max", "p95", "p50", "p05"]


def test_failed_check_keeps_previous_table(spark, scratch):
    outputs = two_roots(f"{scratch}/out")
    assets.materialize_all(spark, _sources(spark, f"{scratch}/full"), outputs)
    empty = _sources(spark, f"{scratch}/empty", electricity=False)
    with pytest.raises(CheckFailed) as failed:
        assets.materialize_all(spark, empty, outputs)
    assert failed.value.result == {"passed": False, "row_count": 0}
    assert assets.read_power_profile(spark, outputs).count() == 6
    # the minute table still passes (activity alone), and was replaced
    assert assets.read_power_and_activity(spark, outputs).count() == 4


def test_backfill_replaces_only_its_dates(spark, scratch):
    sources = _sources(spark, f"{scratch}/src")
    outputs = two_roots(f"{scratch}/out")
    assets.build_power_profile(spark, sources, outputs)
    before = {(r.timestamp, r.area): tuple(r) for r in assets.read_power_profile(spark, outputs).collect()}
    # a late reading for 2024-01-02 arrives
    late = spark.createDataFrame([(dt.datetime(2024, 1, 2, 12, 0), "kitchen", 95.0)], ELECTRICITY_DDL)
    late.write.mode("append").parquet(sources.path(K.ELECTRICITY))
    got = assets.backfill_power_profile(spark, sources, outputs, "2024-01-02", "2024-01-02").collect()
    assert {(r.timestamp, r.area) for r in got} == {(dt.date(2024, 1, 2), a) for a in ("kitchen", "garage", None)}
    after = {(r.timestamp, r.area): tuple(r) for r in assets.read_power_profile(spark, outputs).collect()}
    for k, v in before.items():
        if k[0] != dt.date(2024, 1, 2):
            assert after[k] == v
    assert after[(dt.date(2024, 1, 2), "kitchen")][2:5] == (-5.0, 45.0, 95.0)


def test_readings_schema_is_validated(spark):
    ok = spark.createDataFrame([(dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), "a", 3, 1)],
                               "timestamp timestamp, area string, power int, extra int")
    out = electricity_readings(ok)
    assert out.dtypes == [("timestamp", "timestamp_ntz"), ("area", "string"), ("power", "double")]
    assert tuple(out.first()) == (dt.datetime(2025, 1, 1), "a", 3.0)
    with pytest.raises(SchemaError, match="power"):
        electricity_readings(spark.createDataFrame([(None, "a")], "timestamp timestamp_ntz, area string"))
    with pytest.raises(SchemaError, match="timestamp"):
        electricity_readings(spark.createDataFrame([("x", "a", 1.0)], "timestamp string, area string, power double"))


def test_failed_write_keeps_previous_table(spark, scratch):
    from pyspark.sql import functions as F

    outputs = two_roots(f"{scratch}/out")
    good = spark.createDataFrame([(1,)], "n int")
    outputs.publish(good, K.POWER_BY_AREA_AND_DATE)
    bad = spark.range(3).select(F.raise_error(F.lit("made-up failure while writing")).alias("n"))
    with pytest.raises(Exception, match="made-up failure"):
        outputs.publish(bad, K.POWER_BY_AREA_AND_DATE)
    assert [r.n for r in outputs.read(spark, K.POWER_BY_AREA_AND_DATE).collect()] == [1]


def test_unpublished_table_is_not_read(spark, scratch):
    outputs = two_roots(f"{scratch}/out")
    with pytest.raises(CheckFailed):
        outputs.publish(spark.createDataFrame([], "n int"), K.POWER_BY_AREA_AND_DATE)
    with pytest.raises(FileNotFoundError):
        outputs.read(spark, K.POWER_BY_AREA_AND_DATE)


def test_per_key_locations_override_the_layout(spark, scratch, small_dir):
    from wattgrid.sources.folder import folder_sources

    store = TableStore(roots={K.HOME: f"{scratch}/home", K.WEARABLE: f"{scratch}/wear"},
                       locations={K.ELECTRICITY: f"{small_dir}/electricity.parquet",
                                  K.ACTIVITY_SAMPLE: "exports/samples"})
    assert store.path(K.ELECTRICITY) == f"{small_dir}/electricity.parquet"
    assert store.path(K.ACTIVITY_SAMPLE) == f"{scratch}/wear/exports/samples"
    assert store.path(K.MOTION_SENSOR) == f"{scratch}/home/raw/motion-sensor"
    flat = folder_sources(small_dir)
    assert store.read(spark, K.ELECTRICITY).count() == flat.read(spark, K.ELECTRICITY).count()
    assert flat.path(K.TEMPERATURE_HUMIDITY).endswith("/temperature_humidity.parquet")


def test_replaced_rows_can_empty_a_partition(spark, scratch):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    schema = T.StructType.fromDDL("n int, day date")
    days = [dt.date(2025, 1, 1), dt.date(2025, 1, 2), None]
    store, key = two_roots(scratch), K.POWER_BY_AREA_AND_DATE
    store.replace_rows(spark.createDataFrame([(i, d) for i, d in enumerate(days)], schema), key, "day",
                       schema, F.lit(False))
    store.replace_rows(spark.createDataFrame([(7, days[1])], schema), key, "day", schema,
                       F.col("n").isin(0, 1))
    got = {tuple(r) for r in store.read(spark, key, schema).collect()}
    assert got == {(7, days[1]), (2, None)}


def test_other_formats_are_read_and_replaced_in_their_own_format(spark, scratch):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    schema = T.StructType.fromDDL("n int, day date")
    store = TableStore(roots={K.HOME: scratch}, format="orc")
    key, days = K.POWER_BY_AREA_AND_DATE, [dt.date(2025, 1, 1), dt.date(2025, 1, 2)]
    store.replace_rows(spark.createDataFrame([(0, days[0]), (1, days[1])], schema), key, "day", schema,
                       F.lit(False))
    store.replace_rows(spark.createDataFrame([(8, days[1])], schema), key, "day", schema, F.col("n") == 1)
    assert {tuple(r) for r in store.read(spark, key, schema).collect()} == {(0, days[0]), (8, days[1])}
