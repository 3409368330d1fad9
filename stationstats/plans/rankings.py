"""Ranking jobs: top stations per measure and period, and the largest trend changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rounding import rounded_aggregate, to_tenths
from ..model import DECADE, FIRST_YEAR, FULL_RECORD, LAST_YEAR, MEASURES, STUDY_YEAR, TEMP, Period
from ..operators import trends
from ..operators.clean import CARD_COLUMNS
from ..operators.filters import daily_series as daily_series_op
from ..operators.filters import period_condition, station_info as station_info_op
from ..operators.rankings import rank_top, top_stations as top_stations_op
from ..operators.rankings import top_trend_changes as top_trend_changes_op
from ..operators.series import station_summary as station_summary_op
from ..operators.series import merged_sums, per_station, with_station, with_values, yearly_aggregates
from ..sources.sinks import publish
from .common import observations, stations
from .sql import rounded_mean, tenths, with_clean, with_separate_stations, yearly_long

# Periods of the ranking study: the study year, the last decade and the full record.
RANKING_PERIODS = (("year", Period.year(STUDY_YEAR)), ("decade", DECADE), ("full", FULL_RECORD))


def top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten warmest stations of 2024 by mean daily temperature, with cards."""
    return top_stations_op(observations(spark, data_dir), stations(spark, data_dir), TEMP, Period.year(STUDY_YEAR), n=10,
                           highest=True)


def ranking_table(obs: DataFrame, clean_stations: DataFrame, n: int = 10) -> DataFrame:
    """Top and bottom ``n`` stations for every measure and ranking period in one plan.

    One grouped aggregate per station and province computes every (measure, period) tenth sum and
    count with conditional aggregates, ``stack`` unpivots the small result, the cards
    are joined after aggregation, and a window per (measure, period, direction)
    numbers the rows.  Returns ``measure, period, direction, top``, the card and
    ``value`` (rounded to one place).
    """
    aggs = []
    names = []
    for m in MEASURES:
        t = to_tenths(F.col(m.column))
        for pname, period in RANKING_PERIODS:
            inside = period_condition(period)
            key = f"{m.label}__{pname}"
            aggs += [F.sum(F.when(inside, t)).alias(f"{key}__s"), F.count(F.when(inside, t)).alias(f"{key}__n")]
            names.append((m, pname, key))
    lo, hi = FULL_RECORD.start, FULL_RECORD.end
    wide = obs.filter(F.col("date").between(F.lit(lo), F.lit(hi))).groupBy("station_id", "state").agg(*aggs)
    parts = ", ".join(f"'{m.label}', '{p}', `{k}__s`, `{k}__n`" for m, p, k in names)
    long = per_station(
        wide.select("station_id", "state", F.expr(f"stack({len(names)}, {parts}) AS (measure, period, s, n)")).filter("n > 0"),
        clean_stations, ["measure", "period"], [F.sum("s").alias("s"), F.sum("n").alias("n")])
    value = None
    for m in MEASURES:
        cond = F.col("measure") == m.label
        v = rounded_aggregate(m.agg, F.col("s"), F.col("n"))
        value = F.when(cond, v) if value is None else value.when(cond, v)
    long = long.select("station_id", "own_state", "measure", "period", value.alias("value")).filter(F.col("value").isNotNull())
    carded = with_station(long, clean_stations.select(*CARD_COLUMNS).dropDuplicates())
    order_tail = [F.col("station_id").asc(), F.col("state").asc_nulls_first()]
    high = rank_top(carded, [F.col("value").desc(), *order_tail], n, within=["measure", "period"])
    low = rank_top(carded, [F.col("value").asc(), *order_tail], n, within=["measure", "period"])
    both = high.withColumn("direction", F.lit("highest")).unionByName(low.withColumn("direction", F.lit("lowest")))
    return both.select("measure", "period", "direction", "top", *CARD_COLUMNS, "value")


def ranking_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top and bottom ten stations for six measures over 2024, 2014-2024 and 1973-2024;
    one result folder per measure."""
    return publish(ranking_table(observations(spark, data_dir), stations(spark, data_dir)), "ranking_study",
                   partition_by=["measure"])


def top_trend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest and five smallest fitted 1973-2024 changes per measure, over all stations."""
    clean = stations(spark, data_dir)
    parts = yearly_aggregates(observations(spark, data_dir), MEASURES, FULL_RECORD, by=("station_id", "state"))
    yearly = with_values(per_station(parts, clean, ["measure", "year"], merged_sums()), MEASURES)
    changes = trends.yearly_trend_change(yearly, FIRST_YEAR, LAST_YEAR, keys=("station_id", "own_state", "measure"))
    high = top_trend_changes_op(changes, clean, n=5, highest=True).withColumn("direction", F.lit("highest"))
    low = top_trend_changes_op(changes, clean, n=5, highest=False).withColumn("direction", F.lit("lowest"))
    return high.unionByName(low).select("measure", "direction", "top", *CARD_COLUMNS, "inc", "inc_perc", "baseline")


def station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 2024 temperature of every listed station with its card and decimal coordinates."""
    return station_summary_op(observations(spark, data_dir), stations(spark, data_dir), TEMP, Period.year(STUDY_YEAR))


def station_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards of every listed station that has at least one observation."""
    obs = observations(spark, data_dir)
    return station_info_op(stations(spark, data_dir), obs.select("station_id"))


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily temperature and precipitation of every station in 2024, over days with both."""
    from ..model import PREC
    return daily_series_op(observations(spark, data_dir), [TEMP, PREC], Period.year(STUDY_YEAR))


_CARDS = "(SELECT DISTINCT station_id, station_name, state, lat_dms, long_dms, altitude FROM stations)"

# Ten warmest stations of 2024.
TOP_STATIONS_SQL = with_separate_stations(f"""
, v AS (SELECT station_id, {rounded_mean(f"sum({tenths('temp')})", f"count({tenths('temp')})")} AS temp_avg
        FROM obs WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND temp IS NOT NULL
        GROUP BY station_id)
SELECT station_id, station_name, state, lat_dms, long_dms, altitude, temp_avg, top FROM (
  SELECT c.*, v.temp_avg,
         row_number() OVER (ORDER BY v.temp_avg DESC, c.station_id ASC, c.state ASC) AS top
  FROM v JOIN {_CARDS} c ON v.station_id = c.station_id) WHERE top <= 10""")


def _ranking_sql() -> str:
    parts = []
    for m in MEASURES:
        for pname, period in RANKING_PERIODS:
            t = tenths(m.column)
            val = (rounded_mean(f"sum({t})", f"count({t})") if m.agg == "avg"
                   else f"CAST(sum({t}) AS BIGINT) / 10.0::DOUBLE")
            parts.append(
                f"SELECT station_id, '{m.label}' AS measure, '{pname}' AS period, {val} AS value FROM obs "
                f"WHERE date BETWEEN DATE '{period.start}' AND DATE '{period.end}' AND {m.column} IS NOT NULL "
                f"GROUP BY station_id")
    body = "\nUNION ALL\n".join(parts)
    return with_separate_stations(f""", v AS ({body}),
carded AS (SELECT v.measure, v.period, c.*, v.value FROM v JOIN {_CARDS} c ON v.station_id = c.station_id)
SELECT measure, period, direction, top, station_id, station_name, state, lat_dms, long_dms, altitude, value FROM (
  SELECT 'highest' AS direction, *, row_number() OVER (PARTITION BY measure, period
         ORDER BY value DESC, station_id ASC, state ASC NULLS FIRST) AS top FROM carded
  UNION ALL
  SELECT 'lowest' AS direction, *, row_number() OVER (PARTITION BY measure, period
         ORDER BY value ASC, station_id ASC, state ASC NULLS FIRST) AS top FROM carded)
WHERE top <= 10""")


# Top and bottom ten stations per measure and period.
RANKING_STUDY_SQL = _ranking_sql()


# Daily temperature and precipitation in 2024 over days with both.
DAILY_SERIES_SQL = with_clean("""
SELECT station_id, date, round(temp, 1) AS temp_daily_avg, round(prec, 1) AS prec_daily_sum
FROM obs WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND temp IS NOT NULL AND prec IS NOT NULL""")

# Cards of listed stations that have observations.
STATION_INFO_SQL = with_clean("""
SELECT DISTINCT station_id, station_name, state, lat_dms, long_dms, altitude FROM stations
WHERE station_id IN (SELECT station_id FROM obs)""")

# Mean 2024 temperature per listed station with its card.
STATION_SUMMARY_SQL = with_separate_stations(f"""
, v AS (SELECT station_id, {rounded_mean(f"sum({tenths('temp')})", f"count({tenths('temp')})")} AS temp_avg
        FROM obs WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND temp IS NOT NULL
        GROUP BY station_id)
SELECT c.station_id, c.station_name, c.state, c.lat_dms, c.long_dms, c.altitude, c.lat_dec, c.long_dec, v.temp_avg
FROM (SELECT DISTINCT station_id, station_name, state, lat_dms, long_dms, altitude, lat_dec, long_dec FROM stations) c
JOIN v ON c.station_id = v.station_id""")

_TREND_CHANGE_ROWS = f"""
, yearly AS ({yearly_long()}),
fit AS (SELECT station_id, measure, CASE WHEN count(*) >= 2 THEN regr_slope(value_exact, year) END AS beta_1
        FROM yearly WHERE year BETWEEN 1973 AND 2024 GROUP BY station_id, measure),
base AS (SELECT station_id, measure, CAST(avg(CAST(value_exact AS DECIMAL(30,12))) AS DOUBLE) AS baseline
         FROM yearly WHERE year BETWEEN 1973 AND 2024 GROUP BY station_id, measure),
ch AS (SELECT f.station_id, f.measure, round(f.beta_1 * 51, 1) AS inc,
              round(CASE WHEN b.baseline <> 0 THEN f.beta_1 * 51 * 100.0 / b.baseline END, 1) AS inc_perc,
              round(b.baseline, 1) AS baseline
       FROM fit f JOIN base b ON f.station_id = b.station_id AND f.measure = b.measure WHERE f.beta_1 IS NOT NULL),
carded AS (SELECT ch.measure, c.station_id, c.station_name, c.state, c.lat_dms, c.long_dms, c.altitude,
                  ch.inc, ch.inc_perc, ch.baseline
           FROM ch JOIN {_CARDS} c ON ch.station_id = c.station_id)"""

# The five largest and smallest fitted changes per measure.
TOP_TREND_CHANGES_SQL = with_separate_stations(_TREND_CHANGE_ROWS + """
SELECT measure, direction, top, station_id, station_name, state, lat_dms, long_dms, altitude, inc, inc_perc, baseline
FROM (
  SELECT 'highest' AS direction, *, row_number() OVER (PARTITION BY measure
         ORDER BY inc DESC NULLS LAST, station_id ASC, state ASC NULLS FIRST) AS top FROM carded
  UNION ALL
  SELECT 'lowest' AS direction, *, row_number() OVER (PARTITION BY measure
         ORDER BY inc ASC NULLS LAST, station_id ASC, state ASC NULLS FIRST) AS top FROM carded)
WHERE top <= 5""")

