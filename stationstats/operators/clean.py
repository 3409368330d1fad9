"""Cleaning and harmonising: raw provider tables to typed station and observation tables.

The secondary provider's records are first converted to the primary provider's
raw text layout (:func:`harmonize_observations`, :func:`harmonize_stations`), the
providers are appended by column name (:func:`union_sources`), and one ``select``
types the result (:func:`clean_observations`, :func:`clean_stations`).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parsing import (
    canonical_state,
    dms_to_decimal,
    half_up_int_text,
    half_up_tenths,
    parse_clock,
    parse_date,
    parse_decimal,
    parse_int,
    parse_precipitation,
    parse_wind_dir,
    strip_dms_extra,
    tenths_text,
    wind_dir_text,
)
from ..sources.tables import RAW_DAILY_FIELDS, RAW_STATION_FIELDS

# Clean observation columns and their types.
OBSERVATION_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("altitude", T.IntegerType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("temp_min", T.DoubleType()),
    T.StructField("temp_max", T.DoubleType()),
    T.StructField("prec", T.DoubleType()),
    T.StructField("wind_dir", T.IntegerType()),
    T.StructField("wind_vel", T.DoubleType()),
    T.StructField("wind_gust", T.DoubleType()),
    T.StructField("sun_rad", T.DoubleType()),
    T.StructField("press_max", T.DoubleType()),
    T.StructField("press_min", T.DoubleType()),
    T.StructField("rel_hum", T.IntegerType()),
    T.StructField("rel_hum_max", T.IntegerType()),
    T.StructField("rel_hum_min", T.IntegerType()),
    T.StructField("temp_min_at", T.TimestampNTZType()),
    T.StructField("temp_max_at", T.TimestampNTZType()),
    T.StructField("wind_gust_at", T.TimestampNTZType()),
    T.StructField("press_max_at", T.TimestampNTZType()),
    T.StructField("press_min_at", T.TimestampNTZType()),
    T.StructField("rel_hum_max_at", T.TimestampNTZType()),
    T.StructField("rel_hum_min_at", T.TimestampNTZType()),
])

STATION_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("altitude", T.IntegerType()),
    T.StructField("lat_dms", T.StringType()),
    T.StructField("long_dms", T.StringType()),
    T.StructField("synop_id", T.StringType()),
    T.StructField("lat_dec", T.DoubleType()),
    T.StructField("long_dec", T.DoubleType()),
])

# Identity card of a station, as shown next to every study result.
CARD_COLUMNS = ("station_id", "station_name", "state", "lat_dms", "long_dms", "altitude")

# Clean one-decimal measures and the raw field each comes from.
DECIMAL_FIELDS = {
    "temp": "tmed", "temp_min": "tmin", "temp_max": "tmax", "wind_vel": "velmedia",
    "wind_gust": "racha", "sun_rad": "sol", "press_max": "presmax", "press_min": "presmin",
}
# Clean integer measures and their raw field.
INT_FIELDS = {"altitude": "altitud", "rel_hum": "hrmedia", "rel_hum_max": "hrmax", "rel_hum_min": "hrmin"}
# Clean clock-time columns and their raw field.
CLOCK_FIELDS = {
    "temp_min_at": "horatmin", "temp_max_at": "horatmax", "wind_gust_at": "horaracha",
    "press_max_at": "horapresmax", "press_min_at": "horapresmin", "rel_hum_max_at": "horahrmax",
    "rel_hum_min_at": "horahrmin",
}

# Secondary daily measures that become primary one-decimal text fields.
SECONDARY_DECIMALS = {
    "tmed": "tempmedia", "tmin": "tempmin", "tmax": "tempmax", "prec": "precipitacion",
    "velmedia": "velviento", "racha": "velvientomax",
}
# Secondary humidity measures that become primary whole-number text fields.
SECONDARY_INTEGERS = {"hrmedia": "humedadmedia", "hrmax": "humedadmax", "hrmin": "humedadmin"}
# Secondary clock fields and the primary field each fills.
SECONDARY_CLOCKS = {
    "horatmin": "hormintempmin", "horatmax": "hormintempmax", "horaracha": "horminvelmax",
    "horahrmax": "horminhummax", "horahrmin": "horminhummin",
}


def conform(df: DataFrame, mapping: Mapping[str, Column | None], schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: each field takes its mapped expression, cast to the
    field's type, or a typed null when it has none; fields of ``df`` not mapped are dropped."""
    cols = []
    for f in schema.fields:
        expr = mapping.get(f.name)
        cols.append((expr if expr is not None else F.lit(None)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


RAW_DAILY_TEXT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in RAW_DAILY_FIELDS])
RAW_STATION_TEXT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in RAW_STATION_FIELDS])


def harmonize_observations(sec_daily: DataFrame, sec_stations: DataFrame) -> DataFrame:
    """Secondary daily records in the primary raw text layout, plus ``state_code``.

    Each record joins its station on province and station code (the code alone is
    unique only within a province); records without a station are dropped.  Measures
    are rounded half upward to one decimal and written with a decimal comma, humidity
    and altitude become whole numbers, the wind direction becomes two-digit tens of
    degrees, and sunshine and pressure, which the provider does not measure, are null.
    """
    st = sec_stations.select(
        F.col("provincia_id").alias("_pid"), F.col("codigoestacion").alias("_code"),
        F.col("nombre").alias("_nombre"), F.col("provincia_nombre").alias("_prov"),
        F.col("altitud").alias("_alt"))
    joined = sec_daily.join(
        st, (sec_daily["state_code"] == st["_pid"]) & (sec_daily["station_code"] == st["_code"]), "inner")
    mapping: dict[str, Column | None] = {
        "fecha": F.col("fecha"),
        "indicativo": F.col("station_code"),
        "nombre": F.upper(F.col("_nombre")),
        "provincia": F.upper(F.col("_prov")),
        "altitud": half_up_int_text(F.col("_alt")),
        "dir": wind_dir_text(F.col("dirvientovelmax")),
    }
    for raw, src in SECONDARY_DECIMALS.items():
        mapping[raw] = tenths_text(half_up_tenths(F.col(src)))
    for raw, src in SECONDARY_INTEGERS.items():
        mapping[raw] = half_up_int_text(F.col(src))
    for raw, src in SECONDARY_CLOCKS.items():
        mapping[raw] = F.col(src)
    schema = T.StructType([T.StructField("state_code", T.IntegerType()), *RAW_DAILY_TEXT_SCHEMA.fields])
    return conform(joined, {"state_code": F.col("state_code"), **mapping}, schema)


def harmonize_station_columns(codigo: Column, nombre: Column, provincia: Column, latitud: Column,
                              longitud: Column, altitud: Column) -> dict[str, Column]:
    """Primary raw station fields from secondary station values.

    Names and provinces are upper-cased with accents kept, the three extra digits
    before the hemisphere letter are removed from coordinates, the altitude is
    rounded to one decimal and truncated to whole metres, and the synoptic id is empty.
    """
    return {
        "latitud": strip_dms_extra(latitud),
        "provincia": F.upper(provincia),
        "indicativo": codigo,
        "altitud": F.round(altitud, 1).try_cast("int").cast("string"),
        "nombre": F.upper(nombre),
        "indsinop": F.lit(""),
        "longitud": strip_dms_extra(longitud),
    }


def harmonize_stations(sec_stations: DataFrame) -> DataFrame:
    """The secondary station list in the primary raw station layout, plus ``state_code``."""
    cols = harmonize_station_columns(
        F.col("codigoestacion"), F.col("nombre"), F.col("provincia_nombre"), F.col("latitud"),
        F.col("longitud"), F.col("altitud").cast("double"))
    schema = T.StructType([T.StructField("state_code", T.IntegerType()), *RAW_STATION_TEXT_SCHEMA.fields])
    return conform(sec_stations, {"state_code": F.col("provincia_id"), **cols}, schema)


def union_sources(*tables: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Append provider tables by column name, keeping duplicates.

    With ``columns``, each table is first projected onto those columns, so extra
    provider-specific fields such as ``state_code`` are dropped.
    """
    if not tables:
        raise ValueError("union_sources needs at least one table")
    if columns is not None:
        tables = tuple(t.select(*columns) for t in tables)
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out


def clean_observations(raw: DataFrame) -> DataFrame:
    """Type a raw day table (25 text fields) into the clean observation table.

    Dates are parsed strictly, province spellings are unified, decimal-comma text
    becomes one-decimal doubles, 'Ip' precipitation is 0 and 'Acum' null, the
    wind-direction sentinels are null, and clock times become timestamps on the
    row's date.  Rows are never dropped; unparseable values become null.
    """
    # The date is parsed once and reused by the seven clock-time columns.
    staged = raw.withColumn("_date", parse_date(F.col("fecha")))
    date = F.col("_date")
    cols: dict[str, Column] = {
        "date": date,
        "station_id": F.col("indicativo"),
        "station_name": F.col("nombre"),
        "state": canonical_state(F.col("provincia")),
        "prec": parse_precipitation(F.col("prec")),
        "wind_dir": parse_wind_dir(F.col("dir")),
    }
    for clean, raw_name in DECIMAL_FIELDS.items():
        cols[clean] = parse_decimal(F.col(raw_name))
    for clean, raw_name in INT_FIELDS.items():
        cols[clean] = parse_int(F.col(raw_name))
    for clean, raw_name in CLOCK_FIELDS.items():
        cols[clean] = parse_clock(date, F.col(raw_name))
    return conform(staged, cols, OBSERVATION_SCHEMA)


def clean_stations(raw: DataFrame) -> DataFrame:
    """Type a raw station table (7 text fields) into the clean station table.

    Rows identical in all seven raw fields collapse to one.  Coordinates keep their
    ``DDMMSSH`` text and gain signed decimal degrees.
    """
    distinct = raw.select(*RAW_STATION_FIELDS).dropDuplicates()
    cols = {
        "station_id": F.col("indicativo"),
        "station_name": F.col("nombre"),
        "state": canonical_state(F.col("provincia")),
        "altitude": parse_int(F.col("altitud")),
        "lat_dms": F.col("latitud"),
        "long_dms": F.col("longitud"),
        "synop_id": F.col("indsinop"),
        "lat_dec": dms_to_decimal(F.col("latitud")),
        "long_dec": dms_to_decimal(F.col("longitud")),
    }
    return conform(distinct, cols, STATION_SCHEMA)


def observations_from_sources(obs_daily: DataFrame, sec_daily: DataFrame,
                              sec_stations: DataFrame) -> DataFrame:
    """Both providers' day records, harmonised, appended and typed by the tasks that read them."""
    raw = union_sources(obs_daily, harmonize_observations(sec_daily, sec_stations),
                        columns=RAW_DAILY_FIELDS)
    return clean_observations(raw)


def stations_from_sources(obs_stations: DataFrame, sec_stations: DataFrame) -> DataFrame:
    """Both providers' station lists, harmonised, appended and typed."""
    raw = union_sources(obs_stations, harmonize_stations(sec_stations), columns=RAW_STATION_FIELDS)
    return clean_stations(raw)


def station_cards(stations: DataFrame) -> DataFrame:
    """Distinct identity cards of a clean station table."""
    return stations.select(*CARD_COLUMNS).dropDuplicates()
