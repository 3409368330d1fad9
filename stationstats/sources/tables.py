"""Raw table layouts and scans of a folder of provider tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw primary day record: 25 text fields in landed order.
RAW_DAILY_FIELDS = (
    "fecha", "indicativo", "nombre", "provincia", "altitud", "tmed", "prec", "tmin", "horatmin",
    "tmax", "horatmax", "dir", "velmedia", "racha", "horaracha", "sol", "presmax", "horapresmax",
    "presmin", "horapresmin", "hrmedia", "hrmax", "horahrmax", "hrmin", "horahrmin",
)
# Raw primary station record: 7 text fields in landed order.
RAW_STATION_FIELDS = ("latitud", "provincia", "indicativo", "altitud", "nombre", "indsinop", "longitud")

RAW_DAILY_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in RAW_DAILY_FIELDS])
RAW_STATION_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in RAW_STATION_FIELDS])

LANDED_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("provider", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

FIELD_SPECS_SCHEMA = T.StructType([
    T.StructField("provider", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("field_id", T.StringType()),
    T.StructField("required", T.BooleanType()),
])


def table_path(data_dir: str, name: str) -> str:
    """Path of one table in a folder of tables (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one provider table; filters and projections applied later reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame, *by: str) -> DataFrame:
    """Deal a raw table out by ranges of the columns ``by`` before its rows are parsed.

    Parsing costs far more than reading, and how a table was stored says little about
    the work in it.  Ranges keep neighbours together, so a later write by date has few
    files per folder; several columns let the ranges split a value with many rows.
    """
    return df.repartitionByRange(*by)
