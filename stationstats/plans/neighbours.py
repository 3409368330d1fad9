"""Jobs that set stations against their neighbours: completed records, breaks in a station's level, agreement of the providers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import MEASURES, PREC, TEMP, Measure
from ..operators import neighbours
from ..operators.clean import clean_observations, clean_stations, harmonize_observations, harmonize_stations
from ..sources.sinks import materialize
from ..sources.tables import read_table
from .common import observations, stations
from .sql import CLEAN_OBSERVATIONS_SELECT, HARMONIZED_DAILY_SELECT, RAW_DAILY_COLUMNS, dms, strip_dms, tenths, with_separate_stations

# Clean columns that both providers measure.
SHARED_COLUMNS = ("temp", "temp_min", "temp_max", "prec", "wind_vel", "rel_hum")


def _days_and_neighbours(spark: SparkSession, data_dir: str, measures: Sequence[Measure]) -> tuple[DataFrame, DataFrame]:
    """Day values and each station's neighbours, both stored because several steps read them."""
    clean = stations(spark, data_dir)
    days = neighbours.day_values(observations(spark, data_dir), clean, measures)
    return days, materialize(neighbours.nearest_neighbours(days, clean), "neighbours")


def completed_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily temperature and precipitation of every station, missing days estimated from its neighbours."""
    found = neighbours.complete_days(*_days_and_neighbours(spark, data_dir, (TEMP, PREC)))
    return found.select("site.station_id", "site.state", "measure", "date", "value", "filled")


def station_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most likely year in which each station's level jumped against its neighbours, per measure."""
    differences = neighbours.yearly_differences(*_days_and_neighbours(spark, data_dir, MEASURES))
    return neighbours.level_breaks(differences).select(
        "site.station_id", "site.state", "measure", "statistic", "last_year", "shift", "years")


def _provider(daily: DataFrame, listed: DataFrame, code: str | None) -> tuple[DataFrame, DataFrame]:
    """Places and stored typed records of one provider's stations, from its raw tables.

    A site is a station code with the province code in column ``code``, if the provider
    has one.  A station listed at several places takes the westernmost.
    """
    # Typing passes province names on, so the province code travels in their place.
    province = F.col(code).cast("string") if code else F.lit(None).cast("string")
    site = F.struct("station_id", "state").alias("site")
    places = materialize(clean_stations(listed.withColumn("provincia", province)).dropna(subset=["long_dec", "lat_dec"])
                         .groupBy(site).agg(F.min(F.struct("long_dec", "lat_dec")).alias("p"))
                         .select("site", F.col("p.long_dec").alias("lon"), F.col("p.lat_dec").alias("lat")), "places")
    typed = clean_observations(daily.withColumn("provincia", province)).filter("date IS NOT NULL").select(site, "date", *SHARED_COLUMNS)
    return places, materialize(typed.join(places, "site", "left_semi"), "provider_records")


def _paired_days(records: DataFrame, paired: DataFrame) -> DataFrame:
    """Day values of the sites that are in a pair; no others are compared, so they need no averaging."""
    return neighbours.by_measure(neighbours.daily_means(records.join(paired, "site", "left_semi"), {c: c for c in SHARED_COLUMNS}))


def provider_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every secondary station against the nearest primary one with common days, per measure.

    Shows whether the records of both providers may be pooled.  A station that shares no
    day with any primary one has 0 days and no figures.
    """
    obs_daily, sec_daily, obs_stations, sec_stations = [
        read_table(spark, data_dir, t) for t in ("obs_daily", "sec_daily", "obs_stations", "sec_stations")]
    places, records = _provider(harmonize_observations(sec_daily, sec_stations), harmonize_stations(sec_stations), "state_code")
    primary_places, primary_records = _provider(obs_daily, obs_stations, None)
    pairs = neighbours.nearest_with_common_days(neighbours.by_measure(records), neighbours.by_measure(primary_records), places, primary_places)
    measured = neighbours.agreement(_paired_days(records, pairs.select("site")),
                                    _paired_days(primary_records, pairs.select(F.col("neighbour").alias("site"))), pairs)
    every = places.select("site", F.explode(F.array(*map(F.lit, SHARED_COLUMNS))).alias("measure"))
    return every.join(measured, ["measure", "site"], "left").select(
        F.col("site.state").cast("int").alias("state_code"), F.col("site.station_id").alias("station_code"), "measure",
        F.col("neighbour.station_id").alias("primary_id"), "distance", F.coalesce("days", F.lit(0)).alias("days"), "bias", "rmse", "correlation")


def _near(measures: Sequence[Measure]) -> str:
    """Day values and the ten nearest stations of each, by comparing all of them."""
    days = " UNION ALL ".join(
        f"SELECT '{m.label}' AS measure, station_id, date, sum({tenths(m.column)}) / (10.0::DOUBLE * count({m.column})) AS value FROM obs "
        f"WHERE {m.column} IS NOT NULL AND station_id IN (SELECT station_id FROM cards) GROUP BY station_id, date" for m in measures)
    return f""", cards AS (SELECT DISTINCT station_id, state, long_dec AS lon, lat_dec AS lat FROM stations
                     WHERE long_dec IS NOT NULL AND lat_dec IS NOT NULL),
days AS ({days}),
held AS (SELECT DISTINCT measure, c.* FROM days d JOIN cards c ON d.station_id = c.station_id),
near AS (SELECT a.measure, a.station_id, b.station_id AS other FROM held a JOIN held b ON a.measure = b.measure AND a.station_id <> b.station_id
         QUALIFY row_number() OVER (PARTITION BY a.measure, a.station_id ORDER BY round(sqrt((a.lon - b.lon) ** 2 + (a.lat - b.lat) ** 2) * 1e9),
                                    split_part(b.station_id, '@', 1), b.state NULLS FIRST) <= 10)"""


# Every date between a station's first and last value, with estimates for the missing ones.
COMPLETED_DAILY_SQL = with_separate_stations(_near((TEMP, PREC)) + """,
normals AS (SELECT measure, station_id, month(date) AS month, avg(value) AS normal FROM days GROUP BY ALL),
spans AS (SELECT measure, station_id, generate_series(min(date), max(date), INTERVAL 1 DAY) AS dates FROM days GROUP BY measure, station_id),
calendar AS (SELECT measure, station_id, CAST(unnest(dates) AS DATE) AS date FROM spans),
gaps AS (SELECT * FROM calendar ANTI JOIN days USING (measure, station_id, date)),
around AS (SELECT g.measure, g.station_id, g.date, avg(d.value - n.normal) AS difference, sum(d.value) AS total, sum(n.normal) AS usual
           FROM gaps g JOIN near r ON g.measure = r.measure AND g.station_id = r.station_id
           JOIN days d ON d.measure = g.measure AND d.station_id = r.other AND d.date = g.date
           JOIN normals n ON n.measure = g.measure AND n.station_id = r.other AND n.month = month(g.date) GROUP BY ALL),
filled AS (SELECT g.measure, g.station_id, g.date,
                  CASE WHEN n.normal IS NULL OR a.usual IS NULL THEN NULL WHEN g.measure = 'temp' THEN n.normal + a.difference
                       WHEN a.usual = 0 THEN 0 ELSE n.normal * a.total / a.usual END AS value
           FROM gaps g LEFT JOIN around a USING (measure, station_id, date)
           LEFT JOIN normals n ON n.measure = g.measure AND n.station_id = g.station_id AND n.month = month(g.date))
SELECT f.station_id, c.state, measure, date, value, filled
FROM (SELECT *, false AS filled FROM days UNION ALL SELECT *, true FROM filled) f JOIN cards c ON f.station_id = c.station_id""")

# The homogeneity test at every split of every station's yearly differences.
STATION_BREAKS_SQL = with_separate_stations(_near(MEASURES) + """,
pairs AS (SELECT r.measure, r.station_id, r.other, year(a.date) AS y, avg(a.value - b.value) AS diff
          FROM near r JOIN days a ON a.measure = r.measure AND a.station_id = r.station_id
          JOIN days b ON b.measure = r.measure AND b.station_id = r.other AND b.date = a.date GROUP BY ALL),
centred AS (SELECT measure, station_id, y, diff - avg(diff) OVER p AS c FROM pairs
             WINDOW p AS (PARTITION BY measure, station_id, other) QUALIFY count(*) OVER p >= 10),
series AS (SELECT measure, station_id, y, avg(c) AS d FROM centred GROUP BY ALL),
scaled AS (SELECT *, (d - avg(d) OVER s) / nullif(stddev_samp(d) OVER s, 0) AS z, count(*) OVER s AS years FROM series
           WINDOW s AS (PARTITION BY measure, station_id) QUALIFY stddev_samp(d) OVER s >= 1e-9),
splits AS (SELECT a.measure, a.station_id, a.y, a.years,
                  count(*) FILTER (b.y <= a.y) * avg(b.z) FILTER (b.y <= a.y) ** 2 + count(*) FILTER (b.y > a.y) * avg(b.z) FILTER (b.y > a.y) ** 2 AS t,
                  avg(b.d) FILTER (b.y > a.y) - avg(b.d) FILTER (b.y <= a.y) AS shift
           FROM scaled a JOIN scaled b ON a.measure = b.measure AND a.station_id = b.station_id
           GROUP BY a.measure, a.station_id, a.y, a.years HAVING count(*) FILTER (b.y > a.y) > 0),
best AS (SELECT *, max(t) OVER (PARTITION BY measure, station_id) AS top FROM splits)
SELECT b.station_id, c.state, measure, top AS statistic, CAST(y AS INTEGER) AS last_year, shift, years
FROM best b JOIN cards c ON b.station_id = c.station_id WHERE t > top - 1e-9
QUALIFY row_number() OVER (PARTITION BY measure, b.station_id ORDER BY y) = 1""")


def _provider_days(raw: str) -> str:
    """Day values of one provider's raw records, by the text in their province field and the station code."""
    typed = CLEAN_OBSERVATIONS_SELECT[:CLEAN_OBSERVATIONS_SELECT.rindex("FROM (SELECT")] + f"FROM ({raw})"
    return "\nUNION ALL ".join(f"SELECT '{c}' AS measure, state, station_id, date, sum({tenths(c)}) / (10.0::DOUBLE * count({c})) AS value "
                               f"FROM ({typed}) WHERE date IS NOT NULL AND {c} IS NOT NULL GROUP BY ALL" for c in SHARED_COLUMNS)


_BY_PROVINCE_CODE = RAW_DAILY_COLUMNS.replace("provincia,", "CAST(state_code AS VARCHAR) AS provincia,")

# Each secondary station against all primary ones, the nearest with common days kept.
PROVIDER_AGREEMENT_SQL = f"""
WITH second AS ({_provider_days(f"SELECT {_BY_PROVINCE_CODE} FROM ({HARMONIZED_DAILY_SELECT})")}),
first AS ({_provider_days(f"SELECT {RAW_DAILY_COLUMNS} FROM obs_daily").replace("measure, state,", "measure,")}),
second_at AS (SELECT provincia_id AS state_code, codigoestacion AS code, min((x, y)) AS p
              FROM (SELECT *, {dms(strip_dms('longitud'))} AS x, {dms(strip_dms('latitud'))} AS y FROM sec_stations)
              WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL),
first_at AS (SELECT indicativo AS id, min((x, y)) AS p FROM (SELECT *, {dms('longitud')} AS x, {dms('latitud')} AS y FROM obs_stations)
             WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL),
pairs AS (SELECT s.measure, a.state_code, a.code, b.id, sqrt((a.p[1] - b.p[1]) ** 2 + (a.p[2] - b.p[2]) ** 2) AS distance, count(*) AS days,
                 avg(s.value - f.value) AS bias, sqrt(avg((s.value - f.value) ** 2)) AS rmse,
                 CASE WHEN min(s.value) < max(s.value) AND min(f.value) < max(f.value) THEN corr(s.value, f.value) END AS correlation
          FROM second s JOIN second_at a ON s.state = CAST(a.state_code AS VARCHAR) AND s.station_id = a.code
          JOIN first f ON f.measure = s.measure AND f.date = s.date JOIN first_at b ON f.station_id = b.id GROUP BY ALL),
best AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY measure, state_code, code ORDER BY round(distance * 1e9), id) = 1)
SELECT CAST(a.state_code AS INTEGER) AS state_code, a.code AS station_code, m.measure, p.id AS primary_id, distance, coalesce(days, 0) AS days,
       CASE WHEN abs(bias) < 1e-6 THEN 0 ELSE bias END AS bias, rmse, correlation
FROM second_at a CROSS JOIN (SELECT unnest([{", ".join(f"'{c}'" for c in SHARED_COLUMNS)}]) AS measure) m
LEFT JOIN best p ON p.measure = m.measure AND p.state_code = a.state_code AND p.code = a.code"""
