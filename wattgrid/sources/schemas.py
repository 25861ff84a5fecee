"""Declared schemas of the source tables and schema validation.

Sources are written by other systems, so jobs validate the columns they rely
on before planning anything: a missing column or a type that cannot be cast
fails with a message naming the table and column, instead of a late
analysis error deep inside a plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid.functions.time import as_wall_clock

ELECTRICITY_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("area", T.StringType()),
    T.StructField("power", T.DoubleType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("energy", T.DoubleType()),
    T.StructField("voltage", T.DoubleType()),
    T.StructField("linkquality", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

ACTIVITY_SCHEMA = T.StructType([
    T.StructField("TIMESTAMP", T.TimestampNTZType()),
    T.StructField("DEVICE_ID", T.LongType()),
    T.StructField("USER_ID", T.LongType()),
    T.StructField("RAW_INTENSITY", T.IntegerType()),
    T.StructField("STEPS", T.IntegerType()),
    T.StructField("RAW_KIND", T.IntegerType()),
    T.StructField("HEART_RATE", T.IntegerType()),
])

CLIMATE_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("area", T.StringType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("battery", T.IntegerType()),
    T.StructField("linkquality", T.IntegerType()),
])

# Samples as each sync delivered them, with its time.
ACTIVITY_SYNC_SCHEMA = T.StructType(ACTIVITY_SCHEMA.fields + [T.StructField("SYNCED_AT", T.TimestampNTZType())])

MOTION_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("area", T.StringType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("occupancy", T.BooleanType()),
    T.StructField("illuminance", T.IntegerType()),
    T.StructField("battery", T.IntegerType()),
])

DEVICES_SCHEMA = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("friendly_name", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("power_source", T.StringType()),
    T.StructField("interview_completed", T.BooleanType()),
    T.StructField("first_seen", T.TimestampNTZType()),
])

# The three columns both derived tables are computed from.
READINGS_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("area", T.StringType()),
    T.StructField("power", T.DoubleType()),
])


class SchemaError(ValueError):
    """A source lacks a column or holds a type that cannot be used."""


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


def _castable(src: T.DataType, dst: T.DataType) -> bool:
    if src == dst or isinstance(src, T.NullType):
        return True
    if isinstance(dst, T.TimestampNTZType):
        return isinstance(src, (T.TimestampType, T.TimestampNTZType))
    if isinstance(dst, T.TimestampType):
        return isinstance(src, (T.TimestampType, T.TimestampNTZType))
    if isinstance(dst, (T.DoubleType, T.FloatType, T.LongType, T.IntegerType)):
        return isinstance(src, _NUMERIC)
    if isinstance(dst, T.StringType):
        return isinstance(src, (T.StringType, T.VarcharType, T.CharType))
    if isinstance(dst, T.BooleanType):
        return isinstance(src, T.BooleanType)
    return False


def _convert(name: str, src: T.DataType, dst: T.DataType) -> Column:
    if isinstance(dst, T.TimestampNTZType):
        return as_wall_clock(F.col(name), src)
    return F.col(name).cast(dst)


def conform(df: DataFrame, schema: T.StructType, table: str,
            required: Sequence[str] | None = None) -> DataFrame:
    """Project ``df`` onto ``schema``, validating names and types first.

    Columns in ``required`` (all of the schema by default) must exist and be
    castable; other schema columns are filled with nulls when absent. Extra
    input columns are dropped. Zoned times become UTC wall-clock times when
    the schema asks for ``TIMESTAMP_NTZ``; integers widen exactly.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    required = list(schema.fieldNames() if required is None else required)
    problems = []
    cols = []
    for f in schema.fields:
        if f.name not in present:
            if f.name in required:
                problems.append(f"missing column {f.name!r} ({f.dataType.simpleString()})")
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        src = present[f.name]
        if not _castable(src, f.dataType):
            problems.append(f"column {f.name!r} is {src.simpleString()}, "
                            f"cannot be cast to {f.dataType.simpleString()}")
            continue
        cols.append(_convert(f.name, src, f.dataType).alias(f.name))
    if problems:
        raise SchemaError(f"table {table!r}: " + "; ".join(problems))
    return df.select(*cols)
