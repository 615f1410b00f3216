"""Declared schemas of the input tables.

Ids are always text, dates are ``DateType``, raw observation times are
``TimestampNTZType`` (local time, no zone handling), coordinates are doubles.
A line is an array of (x, y) points; a polygon is an array of closed rings.
"""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
LINE = T.ArrayType(POINT)
POLYGON = T.ArrayType(LINE)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "sites": _schema(
        ("site", T.StringType()),
        ("x", T.DoubleType()),
        ("y", T.DoubleType()),
        ("zone_group", T.StringType()),
        ("zone", T.StringType()),
    ),
    "site_list": _schema(("site", T.StringType())),
    "reaches": _schema(
        ("reach_id", T.LongType()),
        ("downstream_id", T.LongType()),
        ("geometry", LINE),
        ("cell", POLYGON),
    ),
    "zones": _schema(("zone", T.StringType()), ("zone_group", T.StringType()), ("geometry", POLYGON)),
    "dataset_types": _schema(
        ("dataset_id", T.IntegerType()),
        ("feature_id", T.IntegerType()),
        ("mtype_id", T.IntegerType()),
        ("ctype_id", T.IntegerType()),
        ("data_code_id", T.IntegerType()),
        ("name", T.StringType()),
    ),
    "series_summary": _schema(
        ("site", T.StringType()),
        ("dataset_id", T.IntegerType()),
        ("from_date", T.DateType()),
        ("to_date", T.DateType()),
    ),
    "daily_values": _schema(
        ("site", T.StringType()),
        ("dataset_id", T.IntegerType()),
        ("date", T.DateType()),
        ("value", T.DoubleType()),
    ),
    "consents": _schema(
        ("consent_id", T.StringType()),
        ("wap", T.StringType()),
        ("status", T.StringType()),
        ("water_use", T.StringType()),
        ("from_date", T.DateType()),
        ("to_date", T.DateType()),
        ("from_month", T.IntegerType()),
        ("to_month", T.IntegerType()),
        ("daily_volume", T.DoubleType()),
    ),
    "restrictions": _schema(
        ("consent_id", T.StringType()),
        ("date", T.DateType()),
        ("allowed_fraction", T.DoubleType()),
    ),
    "meter_readings": _schema(
        ("wap", T.StringType()),
        ("meter_id", T.LongType()),
        ("reading_time", T.TimestampNTZType()),
        ("volume", T.DoubleType()),
        ("loaded_at", T.TimestampNTZType()),
    ),
    "met_stations": _schema(
        ("station", T.StringType()),
        ("lat", T.DoubleType()),
        ("lon", T.DoubleType()),
        ("valid_from", T.DateType()),
    ),
    "met_observations": _schema(
        ("station", T.StringType()),
        ("property", T.StringType()),
        ("time", T.TimestampNTZType()),
        ("value", T.DoubleType()),
    ),
}
