"""Loading the clean tables from a folder of raw provider tables.

Every study starts from the clean observations.  Typing the raw text is the most
expensive step of most studies, so the first job of a session that needs them
writes the clean table once, as Parquet partitioned by year under the session's
checkpoint folder, and later jobs read that table: each then scans only the
columns it uses and, through :func:`stationstats.operators.filters.in_period`,
only the year partitions of its period.  The table is keyed by a signature of
the input files (count, total size, latest change and a hash of their paths),
computed on the executors, so a change to any input file builds a new table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.clean import OBSERVATION_SCHEMA, observations_from_sources, stations_from_sources
from ..session import fresh_path, output_root, typed_writes
from ..sources.tables import read_table, table_path

OBSERVATION_INPUTS = ("obs_daily", "sec_daily", "sec_stations")

_CLEAN_TABLES: dict[tuple, str] = {}
_STORED_SCHEMA = T.StructType([*OBSERVATION_SCHEMA.fields, T.StructField("year", T.IntegerType())])
# Rows per file of the stored clean table.
CLEAN_RECORDS_PER_FILE = 2_000_000


def input_signature(spark: SparkSession, data_dir: str, names=OBSERVATION_INPUTS) -> tuple:
    """A fingerprint of the files behind some tables, from the file listing only.

    The listing is aggregated on the executors into one row, so it stays small however
    many files the tables have; file contents are not read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([table_path(data_dir, n) for n in names])
             .select("path", "modificationTime", "length"))
    row = files.agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("size"),
                    F.max("modificationTime").alias("latest"),
                    F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("h")).collect()[0]
    return (row["n"], row["size"], str(row["latest"]), row["h"])


def clean_observations_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean observations of both providers typed straight from the raw tables (copies kept)."""
    return observations_from_sources(read_table(spark, data_dir, "obs_daily"),
                                     read_table(spark, data_dir, "sec_daily"),
                                     read_table(spark, data_dir, "sec_stations"))


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean observations of both providers with a valid date; copies are kept.

    Adds the ``year`` partition column of the stored table.
    """
    key = (spark.sparkContext.applicationId, data_dir, input_signature(spark, data_dir))
    path = _CLEAN_TABLES.get(key)
    if path is None:
        obs = clean_observations_from_raw(spark, data_dir).filter(F.col("date").isNotNull())
        path = fresh_path(output_root(spark), "clean_observation_table")
        with typed_writes(spark):
            (obs.withColumn("year", F.year("date"))
                .write.mode("errorifexists").option("compression", "zstd").option("maxRecordsPerFile", CLEAN_RECORDS_PER_FILE)
                .partitionBy("year").parquet(path))
        _CLEAN_TABLES[key] = path
    return spark.read.schema(_STORED_SCHEMA).parquet(path)


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean stations of both providers, one row per distinct raw station record."""
    return stations_from_sources(read_table(spark, data_dir, "obs_stations"),
                                 read_table(spark, data_dir, "sec_stations"))
