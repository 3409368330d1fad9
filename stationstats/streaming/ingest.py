"""Incremental ingest of landed primary day files with Structured Streaming.

Landed files are read as a file stream with a fixed schema.  Each micro-batch is
parsed once, with the same functions as the batch ingest, and all its records go to
one Parquet table partitioned by outcome and year.  The file sink commits a batch's
files and the checkpoint together, so a stopped run resumes from the last committed
batch: no landed file is lost or added twice, and a run with nothing new adds nothing.
Files are taken however old they are, so late ones are simply appended.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import landed
from ..sources.tables import LANDED_FILES_SCHEMA

PRIMARY, DAILY = "primary", "daily"


@dataclass(frozen=True)
class IngestPaths:
    """Where a landed-file stream reads from and writes to."""

    landing: str
    records: str
    checkpoint: str


# Files per micro-batch: a batch's bookkeeping then weighs little, and a stop costs little work.
FILES_PER_BATCH = 1000
# The file source skips files this much older than the newest one it has seen.
ANY_AGE = "36500d"


def landed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Landed-file rows as a stream, oldest files first, with the fixed landed-file schema."""
    return (spark.readStream.schema(LANDED_FILES_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("maxFileAge", ANY_AGE)
            .option("latestFirst", "false")
            .parquet(landing))


def ingest_incremental(spark: SparkSession, paths: IngestPaths, field_specs: DataFrame,
                       max_files_per_trigger: int = FILES_PER_BATCH) -> IngestPaths:
    """Process every landed file not yet committed, then stop (``availableNow``).

    Returns the paths, whose ``records`` are read with :func:`read_ingested` and
    :func:`read_rejects`.
    """
    files = landed_stream(spark, paths.landing, max_files_per_trigger).filter(
        (F.col("provider") == PRIMARY) & (F.col("kind") == DAILY))
    checked = landed.checked_records(files, landed.ordered_fields(field_specs, PRIMARY, DAILY),
                                     landed.required_fields(field_specs, PRIMARY, DAILY))
    year = F.substring("fecha", 1, 4)
    writer = (checked.withColumn("rejected", F.col("reason").isNotNull())
              .withColumn("year", F.when(year.rlike("^[0-9]{4}$"), year))
              .writeStream.format("parquet").outputMode("append").option("checkpointLocation", paths.checkpoint)
              .partitionBy("rejected", "year").trigger(availableNow=True))
    with landed.few_bodies_at_once(spark):
        query = writer.start(paths.records)
    query.awaitTermination()
    return paths


def _read(spark: SparkSession, paths: IngestPaths, fields: list[str]) -> DataFrame:
    """All committed records of the stream."""
    return spark.read.schema("file_id bigint, path string, record_index int, reason string, "
                             + "".join(f"`{f}` string, " for f in fields) + "rejected boolean, year string").parquet(paths.records)


def read_ingested(spark: SparkSession, paths: IngestPaths, field_specs: DataFrame) -> DataFrame:
    """The accepted day records that the stream has committed."""
    fields = landed.ordered_fields(field_specs, PRIMARY, DAILY)
    return landed.accepted(_read(spark, paths, fields).filter("NOT rejected"), fields)


def read_rejects(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The records and files that the stream has rejected, with their reasons."""
    return landed.rejected(_read(spark, paths, []).filter("rejected"))
