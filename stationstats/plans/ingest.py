"""Batch jobs over the raw primary day table and the station cards sink."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..model import FIRST_YEAR, LAST_YEAR, WINDOW_DAYS
from ..operators.clean import CARD_COLUMNS
from ..session import fresh_path, output_root
from ..sources.sinks import write_station_cards
from ..sources.tables import read_table
from ..streaming.windows import ingest_windows as window_ledger
from .common import stations
from .sql import with_clean

RECORD_START = dt.date(FIRST_YEAR, 1, 1)
RECORD_END = dt.date(LAST_YEAR, 12, 31)


def ingest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15-day download windows of 1973-2024 with the raw day rows landed in each."""
    return window_ledger(read_table(spark, data_dir, "obs_daily"), RECORD_START, RECORD_END, WINDOW_DAYS)


def station_cards_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the card of every distinct clean station row as JSON Lines and return the written cards."""
    cards = stations(spark, data_dir).dropDuplicates().select(*CARD_COLUMNS)
    path = write_station_cards(cards, fresh_path(output_root(spark), "station_cards_json"))
    return spark.read.schema(cards.schema).json(path).select(*CARD_COLUMNS)


# Download windows with their raw row counts.
INGEST_WINDOWS_SQL = """
WITH w AS (
  SELECT i AS idx, DATE '1973-01-01' + CAST(i * 15 AS INTEGER) AS window_start,
         least(DATE '1973-01-01' + CAST(i * 15 + 14 AS INTEGER), DATE '2024-12-31') AS window_end
  FROM range(0, 1267) t(i)),
d AS (
  SELECT TRY_CAST(try_strptime(fecha, '%Y-%m-%d') AS DATE) AS dt FROM obs_daily
  WHERE regexp_matches(fecha, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')),
c AS (
  SELECT CAST(floor(datediff('day', DATE '1973-01-01', dt) / 15) AS BIGINT) AS idx, count(*) AS rows
  FROM d WHERE dt BETWEEN DATE '1973-01-01' AND DATE '2024-12-31' GROUP BY 1)
SELECT CAST(w.window_start AS DATE) AS window_start, CAST(w.window_end AS DATE) AS window_end,
       coalesce(c.rows, 0) AS rows
FROM w LEFT JOIN c ON w.idx = c.idx"""

# Distinct station cards.
STATION_CARDS_JSON_SQL = with_clean("""
SELECT station_id, station_name, state, lat_dms, long_dms, altitude FROM (SELECT DISTINCT * FROM stations)""")
