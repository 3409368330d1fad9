"""Jobs that compare a station with its own past: monthly anomalies, the country's, rain extremes and climate classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import FULL_RECORD, MEASURES
from ..operators import normals
from ..operators.clean import CARD_COLUMNS
from ..operators.series import per_station, with_station
from .common import observations, stations
from .sql import tenths, with_clean, with_separate_stations


def monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month of every station against its 1991-2020 normal."""
    months = normals.month_values(normals.month_sums(observations(spark, data_dir)))
    return normals.month_anomalies(months).select(
        "station_id", "state", "measure", "year", "month", "value", F.col("n").alias("days"), "normal", "normal_years", "anomaly")


def national_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One anomaly per measure and year for the whole country, from all listed stations with coordinates."""
    clean = stations(spark, data_dir)
    sums = per_station(normals.month_sums(observations(spark, data_dir)), clean, ["year", "month", "measure"],
                       [F.sum("s").alias("s"), F.sum("n").alias("n")])
    found = normals.month_anomalies(normals.month_values(sums), ("station_id", "own_state"))
    cards = clean.select(*CARD_COLUMNS, F.col("long_dec").alias("lon"), F.col("lat_dec").alias("lat")).dropna(subset=["lon", "lat"]).distinct()
    placed = with_station(found, cards).withColumn("station", F.struct(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in CARD_COLUMNS]))
    years = normals.country_anomalies(placed).filter(F.col("year").between(FULL_RECORD.start.year, FULL_RECORD.end.year))
    return years.select("measure", "year", "anomaly", "stations", "boxes")


def rain_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rainfall that each station should expect once in 10, 50 and 100 years."""
    return normals.return_levels(observations(spark, data_dir))


def drought_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised precipitation index of every station and month, over three months."""
    return normals.drought_index(observations(spark, data_dir))


def climate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Köppen class of every station from its own record."""
    return normals.climate_classes(observations(spark, data_dir))


def _months(columns: str) -> str:
    """Monthly value of each measure, per station as the columns name it."""
    parts = []
    for m in MEASURES:
        s = f"CAST(sum({tenths(m.column)}) AS BIGINT)"
        value = f"{s} / 10.0::DOUBLE" if m.agg == "sum" else f"{s} / (10.0::DOUBLE * count({m.column}))"
        parts.append(f"SELECT {columns}, '{m.label}' AS measure, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, "
                     f"{value} AS value, count({m.column}) AS days FROM obs WHERE {m.column} IS NOT NULL GROUP BY {columns}, year(date), month(date)")
    return "\nUNION ALL\n".join(parts)


def _anomalies(columns: str) -> str:
    return f"""
SELECT m.*, n.normal, coalesce(n.normal_years, 0) AS normal_years,
       CASE WHEN abs(m.value - n.normal) < 1e-6 THEN 0.0 ELSE m.value - n.normal END AS anomaly
FROM months m LEFT JOIN (SELECT {columns}, measure, month, CAST(avg(CAST(value AS DECIMAL(30,12))) AS DOUBLE) AS normal, count(*) AS normal_years FROM months
                         WHERE year BETWEEN 1991 AND 2020 GROUP BY ALL) n
  ON m.station_id = n.station_id AND m.measure = n.measure AND m.month = n.month"""


# Months against their normals.
MONTHLY_ANOMALIES_SQL = with_clean(f", months AS ({_months('station_id, state')}) {_anomalies('station_id, state')} AND m.state IS NOT DISTINCT FROM n.state")

# Mean anomaly of the boxes, weighted by the cosine of their latitude.
NATIONAL_ANOMALIES_SQL = "SELECT * EXCLUDE (station_id) FROM (" + with_separate_stations(f""", months AS ({_months('station_id')}),
found AS ({_anomalies('station_id')}),
cards AS (SELECT DISTINCT station_id, station_name, state, lat_dms, long_dms, altitude, floor(long_dec) AS bx, floor(lat_dec) AS by_
          FROM stations WHERE long_dec IS NOT NULL AND lat_dec IS NOT NULL),
placed AS (SELECT f.measure, f.year, f.month, f.anomaly, c.* FROM found f JOIN cards c ON f.station_id = c.station_id WHERE anomaly IS NOT NULL),
boxes AS (SELECT measure, year, month, bx, by_, avg(anomaly) AS a FROM placed GROUP BY ALL),
country AS (SELECT measure, year, month, sum(a * cos(radians(by_ + 0.5))) / sum(cos(radians(by_ + 0.5))) AS a FROM boxes GROUP BY ALL),
years AS (SELECT measure, year, CASE WHEN measure = 'prec' THEN sum(a) ELSE avg(a) END AS a FROM country GROUP BY measure, year HAVING count(*) = 12),
held AS (SELECT measure, year, count(DISTINCT (station_id, station_name, coalesce(lat_dms, ''), coalesce(long_dms, ''), coalesce(altitude, -1)))
                  AS stations, count(DISTINCT (bx, by_)) AS boxes FROM placed GROUP BY ALL)
SELECT '' AS station_id, y.measure, y.year, CASE WHEN abs(a) < 1e-6 THEN 0.0 ELSE a END AS anomaly, h.stations, h.boxes
FROM years y JOIN held h ON y.measure = h.measure AND y.year = h.year WHERE y.year BETWEEN 1973 AND 2024""") + ")"

# Gumbel fit of yearly maxima by moments.
RAIN_RETURN_LEVELS_SQL = with_clean("""
, tops AS (SELECT station_id, state, year(date) AS y, max(prec) AS top FROM obs WHERE prec IS NOT NULL GROUP BY ALL),
fit AS (SELECT station_id, state, avg(top) AS mean, sqrt(6) / pi() * stddev_samp(top) AS scale, max(top) AS highest, count(*) AS years
        FROM tops GROUP BY ALL HAVING count(*) >= 10)
SELECT station_id, state, r AS return_years, mean - 0.5772156649 * scale - scale * ln(-ln(1 - 1.0 / r)) AS level, highest, years
FROM fit, (VALUES (10), (50), (100)) t(r)""")

# Köppen classes from twelve pooled months.
CLIMATE_CLASSES_SQL = with_clean(f"""
, m AS (SELECT station_id, state, month(date) AS k, CAST(sum({tenths('temp')}) AS BIGINT) / (10.0::DOUBLE * count(temp)) AS t,
               CAST(sum({tenths('prec')}) AS BIGINT) / (10.0::DOUBLE * count(prec))
                 * CASE month(date) WHEN 2 THEN 28.25 ELSE day(last_day(make_date(2023, month(date), 1))) END AS p
        FROM obs GROUP BY station_id, state, month(date)),
y AS (SELECT station_id, state, avg(t) AS temp_avg, sum(p) AS prec_total, max(t) AS hot, min(t) AS cold, min(p) AS dry,
             sum(p) FILTER (k BETWEEN 4 AND 9) AS sp, sum(p) FILTER (k NOT BETWEEN 4 AND 9) AS wp,
             min(p) FILTER (k BETWEEN 4 AND 9) AS smin, max(p) FILTER (k BETWEEN 4 AND 9) AS smax,
             min(p) FILTER (k NOT BETWEEN 4 AND 9) AS wmin, max(p) FILTER (k NOT BETWEEN 4 AND 9) AS wmax,
             count(*) FILTER (t >= 10) AS mild
      FROM m WHERE t IS NOT NULL AND p IS NOT NULL GROUP BY station_id, state HAVING count(*) = 12),
l AS (SELECT *, 2 * temp_avg + CASE WHEN sp > 0.7 * prec_total THEN 28 WHEN wp > 0.7 * prec_total THEN 0 ELSE 14 END AS lim FROM y)
SELECT station_id, state,
  CASE WHEN prec_total < 10 * lim THEN CASE WHEN prec_total < 5 * lim THEN 'BW' ELSE 'BS' END || CASE WHEN temp_avg >= 18 THEN 'h' ELSE 'k' END
       WHEN hot <= 0 THEN 'EF' WHEN hot <= 10 THEN 'ET'
       WHEN cold >= 18 THEN CASE WHEN dry >= 60 THEN 'Af' WHEN dry >= 100 - prec_total / 25 THEN 'Am' ELSE 'Aw' END
       ELSE CASE WHEN cold > 0 THEN 'C' ELSE 'D' END
            || CASE WHEN smin < 40 AND smin < wmax / 3 THEN 's' WHEN wmin < smax / 10 THEN 'w' ELSE 'f' END
            || CASE WHEN hot >= 22 THEN 'a' WHEN mild >= 4 THEN 'b' WHEN cold < -38 THEN 'd' ELSE 'c' END END AS climate,
  temp_avg, prec_total
FROM l""")
