"""Run one job over a folder of source tables from the command line.

    python -m wattgrid list
    python -m wattgrid daily_power_profile /data/exports --warehouse /data/warehouse
    python -m wattgrid hourly_power_profile /data/exports --output /data/out/hourly

With ``spark-submit``, pass this module's path as the application. The
result is written as Parquet to ``--output`` (replacing it) or, without it,
its first rows are printed. Jobs that store tables (``daily_power_profile``,
``materialize_all_assets``, ...) write them under ``--warehouse``. A check
job that does not pass ends with exit code 1, so that a scheduler stops there.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from wattgrid import runs
from wattgrid.session import build_session


def available_jobs() -> dict[str, object]:
    """Jobs of ``wattgrid.runs`` that take exactly a session and a folder."""
    jobs = {}
    for name, fn in inspect.getmembers(runs, inspect.isfunction):
        if fn.__module__ != runs.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params == ["spark", "folder"]:
            jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m wattgrid", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("folder", nargs="?", help="folder with one Parquet table per source")
    parser.add_argument("--warehouse", help="root folder for stored derived tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    if args.job == "list":
        for name in sorted(jobs):
            print(name)
        return 0
    if args.job not in jobs or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; try 'list'")
    spark = build_session(app_name=f"wattgrid-{args.job}")
    if args.warehouse:
        spark.conf.set(runs.WAREHOUSE_SETTING, args.warehouse)
    result = jobs[args.job](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    if args.job.endswith("_check") and not result.first().passed:
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
