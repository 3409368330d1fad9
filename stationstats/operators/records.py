"""What the day records themselves look like: who reports, what is missing, and how long conditions last."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import parse_date
from ..model import CONDITION_PRESETS, Period, Preset
from .clean import OBSERVATION_SCHEMA
from .rankings import condition_days

# Pairs of columns of which the first may not exceed the second.
ORDERED_COLUMNS = (("temp_min", "temp_max"), ("wind_vel", "wind_gust"), ("press_min", "press_max"), ("rel_hum_min", "rel_hum_max"))


def condition_spells(obs: DataFrame, presets: Sequence[Preset] = CONDITION_PRESETS, period: Period | None = None) -> DataFrame:
    """Runs of consecutive dates that met a preset: ``preset, station_id, state, start_date, end_date, days``.

    Copies and revised rows of a date count once.  Within a run, a date less its place in
    the order of dates stays the same.
    """
    station = ["preset", "station_id", "state"]
    dates = condition_days(obs, presets, period).select(*station, "date").distinct()
    place = F.row_number().over(Window.partitionBy(*station).orderBy("date"))
    return (dates.withColumn("run", F.date_sub("date", place)).groupBy(*station, "run")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").alias("days")).drop("run"))


def record_quality(obs: DataFrame) -> DataFrame:
    """Missing, repeated, contradictory and implausible records per station and year.

    A date conflicts when its rows differ in any column, a null and a value included.
    Rows are compared by one hash that also covers which columns are null.
    """
    columns = OBSERVATION_SCHEMA.fieldNames()
    row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    wrong = F.lit(False)
    for low, high in ORDERED_COLUMNS:
        wrong = wrong | F.coalesce(F.col(low) > F.col(high), F.lit(False))
    dates = obs.groupBy("station_id", "state", "date").agg(
        F.count("*").alias("n"), F.min(row).alias("low"), F.max(row).alias("high"), F.count_if(wrong).alias("wrong"))
    year = F.year("date").alias("year")
    whole = F.dayofyear(F.make_date("year", F.lit(12), F.lit(31)))
    return dates.groupBy("station_id", "state", year).agg(
        F.sum("n").alias("records"), F.count("*").alias("days"), F.count_if(F.col("n") > 1).alias("repeated_days"),
        F.count_if(F.col("low") != F.col("high")).alias("conflicting_days"), F.sum("wrong").alias("implausible_records")).select(
        "station_id", "state", "year", "records", "days", (whole - F.col("days")).alias("missing_days"), "repeated_days",
        "conflicting_days", "implausible_records")


def station_registry(obs_daily: DataFrame, sec_daily: DataFrame, obs_stations: DataFrame, sec_stations: DataFrame) -> DataFrame:
    """Every station of both providers under provider, province code and station code.

    The primary provider's codes hold in all provinces, so its province code is 0.
    Stations come from the day records, the station lists or both; those without records
    have no dates.  ``shared_id`` tells codes that several stations use.
    """
    key = ["provider", "state_code", "station_id"]

    def named(df: DataFrame, provider: str, state, code: str, *more) -> DataFrame:
        return df.select(F.lit(provider).alias("provider"), state.cast("int").alias("state_code"), F.col(code).alias("station_id"), *more)

    date = parse_date(F.col("fecha")).alias("date")
    records = named(obs_daily, "primary", F.lit(0), "indicativo", date).unionByName(
        named(sec_daily, "secondary", F.col("state_code"), "station_code", date))
    # Counted per date first, so the second step has one row for each.
    seen = records.groupBy(*key, "date").agg(F.count("*").alias("n")).groupBy(*key).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("date").alias("days"), F.sum("n").alias("records"))
    lists = named(obs_stations, "primary", F.lit(0), "indicativo").unionByName(
        named(sec_stations, "secondary", F.col("provincia_id"), "codigoestacion")).distinct().withColumn("listed", F.lit(True))
    both = seen.unionByName(lists, allowMissingColumns=True).groupBy(*key).agg(
        F.coalesce(F.bool_or("listed"), F.lit(False)).alias("listed"), F.max("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        F.coalesce(F.max("days"), F.lit(0)).alias("days"), F.coalesce(F.max("records"), F.lit(0)).alias("records"))
    shared = F.count("*").over(Window.partitionBy("station_id")) > 1
    return both.select(*key, "listed", shared.alias("shared_id"), "first_date", "last_date", "days", "records")
