"""Jobs on the records themselves: the station registry, record quality and spells of weather conditions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..model import CONDITION_PRESETS
from ..operators import records
from ..operators.clean import OBSERVATION_SCHEMA
from ..sources.tables import read_table
from .common import observations
from .sql import date, preset_sql, with_clean


def station_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station of both providers with its record span and whether it is listed."""
    return records.station_registry(*[read_table(spark, data_dir, t) for t in ("obs_daily", "sec_daily", "obs_stations", "sec_stations")])


def record_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, repeated, contradictory and implausible records of every station and year."""
    return records.record_quality(observations(spark, data_dir))


def condition_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive days on which a station met each named condition."""
    return records.condition_spells(observations(spark, data_dir))


# Stations of the day records and lists of both providers.
STATION_REGISTRY_SQL = f"""
WITH days AS (
  SELECT 'primary' AS provider, 0 AS state_code, indicativo AS station_id, {date('fecha')} AS d FROM obs_daily
  UNION ALL SELECT 'secondary', state_code, station_code, {date('fecha')} FROM sec_daily),
seen AS (SELECT provider, state_code, station_id, min(d) AS first_date, max(d) AS last_date, count(DISTINCT d) AS days,
                count(*) AS records FROM days GROUP BY ALL),
lists AS (SELECT DISTINCT 'primary' AS provider, 0 AS state_code, indicativo AS station_id FROM obs_stations
          UNION SELECT 'secondary', provincia_id, codigoestacion FROM sec_stations),
joined AS (SELECT coalesce(s.provider, l.provider) AS provider, coalesce(s.state_code, l.state_code) AS state_code,
                coalesce(s.station_id, l.station_id) AS station_id, l.provider IS NOT NULL AS listed, s.first_date, s.last_date,
                coalesce(s.days, 0) AS days, coalesce(s.records, 0) AS records
         FROM seen s FULL JOIN lists l
           ON s.provider = l.provider AND s.state_code = l.state_code AND s.station_id = l.station_id)
SELECT provider, state_code, station_id, listed,
       station_id IN (SELECT station_id FROM joined GROUP BY station_id HAVING count(*) > 1) AS shared_id,
       first_date, last_date, days, records FROM joined"""

_DISTINCT_ROWS = ", ".join(OBSERVATION_SCHEMA.fieldNames())

# Gaps, copies and contradictions per station and year.
RECORD_QUALITY_SQL = with_clean(f"""
, by_date AS (SELECT station_id, state, date, count(*) AS n FROM obs GROUP BY ALL),
versions AS (SELECT station_id, state, date, count(*) AS v FROM (SELECT DISTINCT {_DISTINCT_ROWS} FROM obs) GROUP BY ALL),
wrong AS (SELECT station_id, state, year(date) AS y, count(*) AS w FROM obs
          WHERE temp_min > temp_max OR wind_vel > wind_gust OR press_min > press_max OR rel_hum_min > rel_hum_max GROUP BY ALL),
per AS (SELECT b.station_id, b.state, year(b.date) AS y, sum(n) AS records, count(*) AS days,
               count(*) FILTER (n > 1) AS repeated, count(*) FILTER (v > 1) AS conflicting
        FROM by_date b JOIN versions v ON b.station_id = v.station_id AND b.date = v.date AND b.state IS NOT DISTINCT FROM v.state
        GROUP BY ALL)
SELECT p.station_id, p.state, CAST(p.y AS INTEGER) AS year, CAST(records AS BIGINT) AS records, days,
       CAST(make_date(p.y + 1, 1, 1) - make_date(p.y, 1, 1) AS BIGINT) - days AS missing_days, repeated AS repeated_days,
       conflicting AS conflicting_days, coalesce(w, 0) AS implausible_records
FROM per p LEFT JOIN wrong w ON p.station_id = w.station_id AND p.y = w.y AND p.state IS NOT DISTINCT FROM w.state""")

_MATCHES = "\nUNION\n".join(f"SELECT '{p.name}' AS preset, station_id, state, date FROM obs WHERE {preset_sql(p)}" for p in CONDITION_PRESETS)

# Runs of matching dates: a run begins where the day before does not match.
CONDITION_SPELLS_SQL = with_clean(f"""
, met AS ({_MATCHES}),
marked AS (SELECT *, CASE WHEN date - 1 = lag(date) OVER w THEN 0 ELSE 1 END AS fresh FROM met
           WINDOW w AS (PARTITION BY preset, station_id, state ORDER BY date)),
runs AS (SELECT *, sum(fresh) OVER (PARTITION BY preset, station_id, state ORDER BY date) AS run FROM marked)
SELECT preset, station_id, state, min(date) AS start_date, max(date) AS end_date, count(*) AS days
FROM runs GROUP BY preset, station_id, state, run""")
