"""Yearly-series and trend jobs over every station and measure of the full record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..model import FIRST_YEAR, FULL_RECORD, LAST_YEAR, MEASURES
from ..operators import trends
from ..operators.series import yearly_aggregates
from .common import observations
from .sql import with_clean, yearly_long


def station_year_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-year aggregates of the six measures over 1973-2024, in long form."""
    return yearly_aggregates(observations(spark, data_dir), MEASURES, FULL_RECORD)


def yearly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly aggregate of all six measures at every station, rounded, with the day count."""
    yearly = station_year_measures(spark, data_dir)
    return yearly.select("station_id", "measure", "year", "value", yearly["n"].alias("days"))


def station_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend of each station's and measure's yearly aggregate over 1973-2024."""
    return trends.station_trends(station_year_measures(spark, data_dir))


def yearly_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean of each station's yearly aggregates per measure over 1973-2024."""
    return trends.yearly_baseline(station_year_measures(spark, data_dir))


def trend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted 1973-2024 change of every station and measure, absolute and relative to its baseline.

    The fit and the baseline come from one aggregate of the station-year table, so the
    observations are scanned and shuffled once and the station-year rows once more.
    """
    yearly = station_year_measures(spark, data_dir)
    return trends.yearly_trend_change(yearly, FIRST_YEAR, LAST_YEAR)


def trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted trend values at each station's first and last observed year, per measure."""
    yearly = station_year_measures(spark, data_dir)
    return trends.trend_lines(yearly, trends.station_trends(yearly))


_YEARLY = f"yearly AS ({yearly_long()})"
_FIT = """fit AS (
  SELECT station_id, measure,
         CASE WHEN count(*) >= 2 THEN regr_slope(value_exact, year) END AS beta_1,
         CASE WHEN count(*) >= 2 THEN regr_intercept(value_exact, year) END AS beta_0,
         count(*) AS years
  FROM yearly WHERE year BETWEEN 1973 AND 2024 GROUP BY station_id, measure)"""
_BASE = """base AS (
  SELECT station_id, measure, CAST(avg(CAST(value_exact AS DECIMAL(30,12))) AS DOUBLE) AS baseline, count(*) AS years
  FROM yearly WHERE year BETWEEN 1973 AND 2024 GROUP BY station_id, measure)"""

# Rounded yearly aggregates of the six measures.
YEARLY_SERIES_SQL = with_clean(f""", {_YEARLY}
SELECT station_id, measure, year, value, days FROM yearly WHERE year BETWEEN 1973 AND 2024""")
# Trend of every station and measure.
STATION_TRENDS_SQL = with_clean(f""", {_YEARLY}, {_FIT}
SELECT station_id, measure, beta_1, beta_0, years FROM fit""")
# Baseline of every station and measure.
YEARLY_BASELINE_SQL = with_clean(f""", {_YEARLY}, {_BASE}
SELECT station_id, measure, baseline, years FROM base""")
# Fitted change relative to the baseline.
TREND_CHANGES_SQL = with_clean(f""", {_YEARLY}, {_FIT}, {_BASE}
SELECT f.station_id, f.measure, f.beta_1 * 51 AS inc,
       CASE WHEN b.baseline <> 0 THEN f.beta_1 * 51 * 100.0 / b.baseline END AS inc_perc, b.baseline
FROM fit f JOIN base b ON f.station_id = b.station_id AND f.measure = b.measure
WHERE f.beta_1 IS NOT NULL""")
# Trend values at the first and last year.
TREND_LINES_SQL = with_clean(f""", {_YEARLY}, {_FIT}
SELECT f.station_id, f.measure, CAST(min(y.year) AS INTEGER) AS first_year, CAST(max(y.year) AS INTEGER) AS last_year,
       any_value(f.beta_1) * min(y.year) + any_value(f.beta_0) AS first_value,
       any_value(f.beta_1) * max(y.year) + any_value(f.beta_0) AS last_value
FROM fit f JOIN yearly y ON f.station_id = y.station_id AND f.measure = y.measure
WHERE f.beta_1 IS NOT NULL AND y.year BETWEEN 1973 AND 2024
GROUP BY f.station_id, f.measure""")
