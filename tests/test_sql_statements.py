"""Every job with a SQL statement of its result equals DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from tests.compare import SQL_DIR, assert_same_rows, duckdb_rows, expected_sql
from wattgrid import runs

NAMES = sorted(f[:-4] for f in os.listdir(SQL_DIR)
               if f.endswith(".sql") and "$" not in expected_sql(f[:-4]))


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    job = getattr(runs, name)
    df = job(spark, folder)
    cols, expected = duckdb_rows(folder, expected_sql(name))
    assert df.columns == cols
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected)


def test_power_activity_rows_sorted_nulls_first(spark, medium_dir):
    rows = runs.power_activity_by_minute(spark, medium_dir).collect()
    minutes = [r.minute for r in rows]
    nulls = [m for m in minutes if m is None]
    assert minutes[:len(nulls)] == nulls
    rest = minutes[len(nulls):]
    assert rest == sorted(rest)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dates_touched_after(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    cutoff = "2025-03-10 12:00:00"
    df = runs.dates_touched_after(spark, folder, cutoff)
    cols, expected = duckdb_rows(folder, expected_sql("dates_touched_after")
                                 .replace("$cutoff", f"'{cutoff}'"))
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], expected)
