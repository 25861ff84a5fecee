"""Time bucketing that keeps wall-clock values and types.

Readings carry device wall-clock times as ``TIMESTAMP_NTZ``. Spark's
``date_trunc`` returns a zoned ``TIMESTAMP`` for such input, which can move a
value across a daylight-saving gap of the session zone. The expressions here
subtract the sub-bucket part of the value instead, so the result has the
input's type and wall-clock value whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_minute(ts: Column | str) -> Column:
    """Start of the minute: ``10:00:59.999999`` gives ``10:00:00``; null stays null."""
    ts = _col(ts)
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.extract(F.lit("SECOND"), ts))


def floor_hour(ts: Column | str) -> Column:
    """Start of the hour, same type and wall-clock value."""
    ts = _col(ts)
    return ts - F.make_dt_interval(
        F.lit(0), F.lit(0), F.extract(F.lit("MINUTE"), ts), F.extract(F.lit("SECOND"), ts))


def wall_date(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp as written (no zone shift)."""
    return F.to_date(_col(ts))


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock time of a zoned instant, as ``TIMESTAMP_NTZ``.

    Built from epoch microseconds, so the session time zone plays no part.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), epoch)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a zoned instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def as_wall_clock(ts: Column | str, data_type: T.DataType) -> Column:
    """Express a reading time as wall-clock ``TIMESTAMP_NTZ``.

    Naive input is kept as is; a zoned instant is expressed in UTC.
    """
    if isinstance(data_type, T.TimestampType):
        return utc_wall_clock(ts)
    if isinstance(data_type, T.TimestampNTZType):
        return _col(ts)
    return _col(ts).cast(T.TimestampNTZType())
