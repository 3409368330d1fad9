"""Network jobs: how many stations report, by year, province and altitude band."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import ALTITUDE_BANDS, FULL_RECORD, STUDY_YEAR, Period
from ..operators.network import band_shares, station_counts, station_counts_by_band
from ..sources.sinks import publish
from .common import observations
from .sql import with_clean

_STUDY = Period.year(STUDY_YEAR)


def count_by_year(obs: DataFrame) -> DataFrame:
    """Distinct reporting stations per calendar year of the full record."""
    return (station_counts(obs, F.year("date").alias("year"), FULL_RECORD)
            .select(F.col("year").cast("int").alias("year"), "count"))


def count_by_state(obs: DataFrame, period: Period = _STUDY) -> DataFrame:
    """Distinct reporting stations per observation state in a period."""
    return station_counts(obs, "state", period).select("state", "count")


def count_by_altitude_band(obs: DataFrame, period: Period = _STUDY) -> DataFrame:
    """Distinct reporting stations per altitude band in a period."""
    return station_counts_by_band(obs, "altitude", ALTITUDE_BANDS, period)


def station_count_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reporting stations per calendar year, 1973-2024, written as a result table."""
    return publish(count_by_year(observations(spark, data_dir)), "station_count_by_year")


def station_count_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reporting stations per province in 2024, written as a result table."""
    return publish(count_by_state(observations(spark, data_dir)), "station_count_by_state")


def station_count_by_altitude_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stations reporting in 2024 per 500 m altitude band, written as a result table."""
    return publish(count_by_altitude_band(observations(spark, data_dir)), "station_count_by_altitude_band")


def altitude_band_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each 2024 altitude band's share of the counted stations, with a printable label."""
    return band_shares(count_by_altitude_band(observations(spark, data_dir)))


def station_count_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reporting stations per province and year over the whole record."""
    counts = station_counts(observations(spark, data_dir), ["state", F.year("date").alias("year")], FULL_RECORD)
    return counts.select("state", F.col("year").cast("int").alias("year"), "count")


def network_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three network views in one table: ``view, key, min_value, max_value, count``.

    ``view`` is ``year``, ``state`` or ``altitude_band``; the observations are read and
    cleaned once for all three.
    """
    obs = observations(spark, data_dir)
    by_year = count_by_year(obs).select(
        F.lit("year").alias("view"), F.col("year").cast("string").alias("key"),
        F.lit(None).cast("double").alias("min_value"), F.lit(None).cast("double").alias("max_value"), "count")
    by_state = count_by_state(obs).select(
        F.lit("state").alias("view"), F.col("state").alias("key"),
        F.lit(None).cast("double").alias("min_value"), F.lit(None).cast("double").alias("max_value"), "count")
    by_band = count_by_altitude_band(obs).select(
        F.lit("altitude_band").alias("view"), F.lit(None).cast("string").alias("key"),
        "min_value", "max_value", "count")
    return publish(by_year.unionByName(by_state).unionByName(by_band), "network_study", partition_by=["view"])


# Distinct reporting stations per year.
STATION_COUNT_BY_YEAR_SQL = with_clean("""
SELECT CAST(year(date) AS INTEGER) AS year, count(DISTINCT station_id) AS count
FROM obs WHERE date BETWEEN DATE '1973-01-01' AND DATE '2024-12-31'
GROUP BY year(date)""")

# Distinct reporting stations per province in 2024.
STATION_COUNT_BY_STATE_SQL = with_clean("""
SELECT state, count(DISTINCT station_id) AS count
FROM obs WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY state""")

# Distinct stations per province and year.
STATION_COUNT_BY_STATE_YEAR_SQL = with_clean("""
SELECT state, CAST(year(date) AS INTEGER) AS year, count(DISTINCT station_id) AS count
FROM obs WHERE date BETWEEN DATE '1973-01-01' AND DATE '2024-12-31'
GROUP BY state, year(date)""")

_BANDS_SQL = """
pairs AS (SELECT DISTINCT station_id, CAST(altitude AS DOUBLE) AS v FROM obs
          WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND altitude IS NOT NULL),
bands AS (SELECT * FROM (VALUES (0, 0.0::DOUBLE, 500.0::DOUBLE), (1, 500.0, 1000.0), (2, 1000.0, 1500.0),
                                (3, 1500.0, 2000.0), (4, 2000.0, 2500.0), (5, 2500.0, NULL)) AS b(band, lo, hi)),
ext AS (SELECT min(v) AS vmin, max(v) AS vmax FROM pairs),
counted AS (
  SELECT b.band, coalesce(b.lo, ext.vmin) AS min_value, coalesce(b.hi, ext.vmax) AS max_value,
         (SELECT count(DISTINCT p.station_id) FROM pairs p
          WHERE (CASE WHEN b.band = 0 THEN p.v >= b.lo ELSE p.v > b.lo END)
            AND (b.hi IS NULL OR p.v <= b.hi)) AS count
  FROM bands b, ext)"""

# Distinct stations per 2024 altitude band.
STATION_COUNT_BY_ALTITUDE_BAND_SQL = with_clean(f""", {_BANDS_SQL.strip()}
SELECT min_value, max_value, count FROM counted""")

# Band shares with labels.
ALTITUDE_BAND_SHARES_SQL = with_clean(f""", {_BANDS_SQL.strip()}
SELECT min_value, max_value, count,
       CASE WHEN sum(count) OVER () <> 0 THEN count * 100.0 / sum(count) OVER () END AS share,
       CAST(CAST(trunc(min_value) AS BIGINT) AS VARCHAR) || ' - ' || CAST(CAST(trunc(max_value) AS BIGINT) AS VARCHAR) AS label
FROM counted""")
