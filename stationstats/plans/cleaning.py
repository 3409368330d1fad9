"""Jobs that harmonise and type the providers' raw tables.

Each job takes a session and the folder holding the raw tables, and returns the
resulting DataFrame.  ``clean_observations`` publishes the typed day table as
Parquet partitioned by year, the layout every study reads with partition pruning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.clean import (
    harmonize_observations,
    harmonize_stations,
    stations_from_sources,
)
from ..session import typed_writes
from ..sources.sinks import publish
from ..sources.tables import read_table
from . import sql
from .common import clean_observations_from_raw

# Secondary day records in the primary raw layout.
HARMONIZE_SECONDARY_DAILY_SQL = sql.HARMONIZED_DAILY_SELECT
# Secondary stations in the primary raw layout.
HARMONIZE_SECONDARY_STATIONS_SQL = sql.HARMONIZED_STATIONS_SELECT
# Typed observations of both providers.
CLEAN_OBSERVATIONS_SQL = sql.CLEAN_OBSERVATIONS_SELECT
# Typed stations of both providers.
CLEAN_STATIONS_SQL = sql.CLEAN_STATIONS_SELECT


def harmonize_secondary_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secondary daily records converted to the primary raw day layout."""
    return harmonize_observations(read_table(spark, data_dir, "sec_daily"),
                                  read_table(spark, data_dir, "sec_stations"))


def harmonize_secondary_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secondary station list converted to the primary raw station layout."""
    return harmonize_stations(read_table(spark, data_dir, "sec_stations"))


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both providers' day records typed and written as Parquet partitioned by year."""
    obs = clean_observations_from_raw(spark, data_dir)
    with typed_writes(spark):
        written = publish(obs.withColumn("year", F.year("date")), "clean_observations", partition_by=["year"],
                          compact=False)
    return written.select(*obs.columns)


def clean_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both providers' station lists typed, with decimal coordinates."""
    return stations_from_sources(read_table(spark, data_dir, "obs_stations"),
                                 read_table(spark, data_dir, "sec_stations"))
