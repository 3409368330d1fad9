"""Extreme-condition jobs: the nine named presets ranked by province and counted per station-year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..model import CONDITION_PRESETS, CONDITIONS_PERIOD, FULL_RECORD
from ..operators import rankings
from ..sources.sinks import publish
from .common import observations, stations
from .sql import preset_sql, with_clean, with_separate_stations


def conditions_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each preset, the ten provinces with the most matching station-days in 2014-2024;
    one result table per preset."""
    top = rankings.top_states_by_conditions(observations(spark, data_dir), CONDITION_PRESETS,
                                            CONDITIONS_PERIOD, n=10, highest=True)
    return publish(top, "conditions_study", partition_by=["preset"])


def condition_days_by_station_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per preset, station and year of the full record: matching rows and distinct dates."""
    return rankings.condition_days_by_station_year(observations(spark, data_dir), CONDITION_PRESETS,
                                                   FULL_RECORD).select(
        "preset", "station_id", "year", "rows", "days")


def top_stations_by_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each preset, the ten stations with the most distinct matching dates in 2014-2024, with cards."""
    return rankings.top_stations_by_conditions(observations(spark, data_dir), stations(spark, data_dir), CONDITION_PRESETS,
                                               CONDITIONS_PERIOD, n=10)


_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{p.name}' AS preset, state, count(*) AS days_with_conds FROM obs "
    f"WHERE date BETWEEN DATE '2014-01-01' AND DATE '2024-12-31' AND {preset_sql(p)} GROUP BY state"
    for p in CONDITION_PRESETS)

# Top ten provinces per preset by matching station-days.
CONDITIONS_STUDY_SQL = with_clean(f""", counts AS ({_COUNTS})
SELECT preset, state, days_with_conds, top FROM (
  SELECT preset, state, days_with_conds,
         row_number() OVER (PARTITION BY preset ORDER BY days_with_conds DESC, state ASC NULLS FIRST) AS top
  FROM counts) WHERE top <= 10""")

_PER_YEAR = "\nUNION ALL\n".join(
    f"SELECT '{p.name}' AS preset, station_id, CAST(year(date) AS INTEGER) AS year, count(*) AS rows, "
    f"count(DISTINCT date) AS days FROM obs "
    f"WHERE date BETWEEN DATE '1973-01-01' AND DATE '2024-12-31' AND {preset_sql(p)} "
    f"GROUP BY station_id, year(date)"
    for p in CONDITION_PRESETS)

# Matching rows and dates per preset, station and year.
CONDITION_DAYS_BY_STATION_YEAR_SQL = with_clean(_PER_YEAR)

_DATES = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{p.name}' AS preset, station_id, date FROM obs "
    f"WHERE date BETWEEN DATE '2014-01-01' AND DATE '2024-12-31' AND {preset_sql(p)}"
    for p in CONDITION_PRESETS)

# Top ten stations per preset by distinct matching dates, with cards.
TOP_STATIONS_BY_CONDITIONS_SQL = with_separate_stations(f""", per AS (
  SELECT preset, station_id, count(*) AS days_with_conds FROM ({_DATES}) GROUP BY preset, station_id),
cards AS (SELECT DISTINCT station_id, station_name, state, lat_dms, long_dms, altitude FROM stations)
SELECT * FROM (
  SELECT c.station_id, c.station_name, c.state, c.lat_dms, c.long_dms, c.altitude, p.preset, p.days_with_conds,
         row_number() OVER (PARTITION BY p.preset ORDER BY p.days_with_conds DESC, c.station_id ASC,
                            c.state ASC NULLS FIRST) AS top
  FROM per p JOIN cards c ON p.station_id = c.station_id)
WHERE top <= 10""")

