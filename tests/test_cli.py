"""The command-line entry point lists jobs and writes a job's result."""

from __future__ import annotations

from wattgrid.__main__ import available_jobs, main


def test_jobs_are_listed(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "daily_power_profile" in names and "power_activity_by_minute" in names
    assert set(names) == set(available_jobs())


def test_job_writes_its_result(spark, small_dir, scratch):
    out = f"{scratch}/coverage"
    assert main(["minute_join_coverage", small_dir, "--output", out]) == 0
    row = spark.read.parquet(out).first()
    assert row.null_minute_rows == 2


def test_failed_check_ends_with_an_error(spark, small_dir, scratch):
    for name in ("electricity", "activity_sample"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    before = spark.conf.get("wattgrid.warehouse.dir", None)
    try:
        assert main(["daily_power_profile_check", scratch, "--warehouse", f"{scratch}/w"]) == 1
        assert main(["daily_power_profile_check", small_dir, "--warehouse", f"{scratch}/v"]) == 0
    finally:
        spark.conf.unset("wattgrid.warehouse.dir") if before is None else spark.conf.set("wattgrid.warehouse.dir", before)
