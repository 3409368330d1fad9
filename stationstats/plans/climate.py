"""Climograph jobs: monthly temperature and precipitation of the climate-roster stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import STUDY_YEAR
from ..operators.clean import CARD_COLUMNS
from ..operators.series import climograph
from ..sources.sinks import publish
from ..sources.tables import read_table
from .common import observations, stations
from .sql import rounded_mean, tenths, with_clean


def roster_cards(roster: DataFrame, clean_stations: DataFrame, tags: list[str]) -> DataFrame:
    """Roster rows joined to the distinct clean station rows with the same id: ``tags`` then the card."""
    distinct = clean_stations.dropDuplicates()
    return (roster.join(distinct, "station_id", "inner")
            .select(*tags, *CARD_COLUMNS))


def climograph_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity card of each climate-roster station with its climate group, class and location;
    one card folder per station."""
    roster = read_table(spark, data_dir, "climate_roster")
    cards = roster_cards(roster, stations(spark, data_dir), ["climate_group", "climate", "location"])
    return publish(cards, "climograph_cards", partition_by=["station_id"])


def climograph_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean temperature and total precipitation in 2024 of each climate-roster station;
    one result folder per station."""
    roster = read_table(spark, data_dir, "climate_roster")
    result = climograph(observations(spark, data_dir), STUDY_YEAR, ids=roster)
    return publish(result, "climograph_monthly", partition_by=["station_id"])


def climograph_all_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2024 climograph of every reporting station at once."""
    return climograph(observations(spark, data_dir), STUDY_YEAR)


def climograph_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card and 2024 climograph of each climate-roster station in one table.

    One row per roster station and month, with the card and roster tags repeated;
    a roster station without 2024 data keeps one row with null month values.  A code that
    several cards share has the first of them, by province.
    """
    roster = read_table(spark, data_dir, "climate_roster")
    tags = ["climate_group", "climate", "location"]
    first = F.min(F.struct("state", *[c for c in CARD_COLUMNS if c != "state"])).alias("card")
    cards = roster_cards(roster, stations(spark, data_dir), tags).groupBy(*tags, "station_id").agg(first).select(
        *tags, *[F.col(f"card.{c}") for c in CARD_COLUMNS])
    months = climograph(observations(spark, data_dir), STUDY_YEAR, ids=roster)
    joined = cards.join(months, "station_id", "left")
    return publish(joined.select(*cards.columns, "month", "temp_monthly_avg", "prec_monthly_sum"),
                   "climograph_study", partition_by=["station_id"])


_CLIMOGRAPH_BODY = f"""
SELECT station_id, CAST(month(date) AS INTEGER) AS month,
       {rounded_mean(f"sum({tenths('temp')})", 'count(*)')} AS temp_monthly_avg,
       CAST(sum({tenths('prec')}) AS BIGINT) / 10.0::DOUBLE AS prec_monthly_sum
FROM obs
WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND temp IS NOT NULL AND prec IS NOT NULL
  {{extra}}
GROUP BY station_id, month(date)"""

# 2024 climograph of every station.
CLIMOGRAPH_ALL_STATIONS_SQL = with_clean(_CLIMOGRAPH_BODY.format(extra=""))
# 2024 climograph of the climate-roster stations.
CLIMOGRAPH_MONTHLY_SQL = with_clean(_CLIMOGRAPH_BODY.format(
    extra="AND station_id IN (SELECT station_id FROM climate_roster)"))
# Cards of the climate-roster stations.
CLIMOGRAPH_CARDS_SQL = with_clean("""
SELECT r.climate_group, r.climate, r.location, s.station_id, s.station_name, s.state, s.lat_dms, s.long_dms,
       s.altitude
FROM climate_roster r JOIN (SELECT DISTINCT * FROM stations) s ON r.station_id = s.station_id""")
