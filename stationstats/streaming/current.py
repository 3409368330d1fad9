"""One current record per station and day, kept up to date while files land.

Landed files arrive as a stream.  Each micro-batch is merged into the table by year: the
years it touches are written anew from their last state and the batch, all others stay.
A write is one folder named for its batch, and counts once Spark has marked it complete,
so readers always see whole years, and a batch that is run again after a stop starts
from the same state and gives the same rows.
"""

from __future__ import annotations

import math
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import landed
from ..sources.tables import RAW_DAILY_FIELDS
from .ingest import DAILY, FILES_PER_BATCH, PRIMARY, landed_stream

KEY = ["indicativo", "fecha"]
ORDER = ["landed_at", "file_id", "record_index"]
COLUMNS = [*RAW_DAILY_FIELDS, "file_id", "record_index", "landed_at", "versions"]
SCHEMA = ", ".join([*[f"{f} string" for f in RAW_DAILY_FIELDS], "file_id bigint", "record_index int", "landed_at timestamp", "versions bigint"])
# The year of rows whose date does not begin with one.
NO_YEAR = "none"


@dataclass(frozen=True)
class CurrentPaths:
    """Where landed files lie, and where the current table and the stream's progress are kept."""

    landing: str
    table: str
    checkpoint: str


def newest(records: DataFrame) -> DataFrame:
    """Per station and day the record that landed last, whole, with the number of records seen.

    Of files that landed at the same time the higher file id wins, then the later record.
    """
    fields = [c for c in COLUMNS if c not in (*ORDER, *KEY, "versions")]
    # The order leads, so the greatest row is the newest one.
    last = F.max(F.struct(*ORDER, *fields)).alias("last")
    return records.groupBy(*KEY).agg(last, F.sum("versions").alias("versions")).select(*KEY, "last.*", "versions").select(*COLUMNS)


def year_folders(spark: SparkSession, table: str, before: float = math.inf) -> dict[str, str]:
    """The newest complete folder of each year among those of batches ``before`` a number."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found: dict[str, tuple[int, str]] = {}
    for write in files.listStatus(root) if files.exists(root) else ():
        batch = re.fullmatch(r"batch-(\d+)-\w+", write.getPath().getName())
        if batch and int(batch[1]) < before and files.exists(jvm.org.apache.hadoop.fs.Path(write.getPath(), "_SUCCESS")):
            for year in files.listStatus(write.getPath()):
                if year.isDirectory():
                    name, path = year.getPath().getName().removeprefix("landed_year="), year.getPath().toString()
                    found[name] = max(found.get(name, (-1, "")), (int(batch[1]), path))
    return {name: path for name, (_, path) in found.items()}


def _read(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], SCHEMA)


def read_current(spark: SparkSession, paths: CurrentPaths) -> DataFrame:
    """The current table; it can be read at any time, also while a run is writing."""
    return _read(spark, list(year_folders(spark, paths.table).values()))


def update_current(spark: SparkSession, paths: CurrentPaths, field_specs: DataFrame,
                   max_files_per_trigger: int = FILES_PER_BATCH) -> CurrentPaths:
    """Merge every landed file not yet taken into the current table, then stop.

    The result depends on the files alone, not on their order, their batches or stops in
    between: a file read late never replaces one that landed after it.
    """
    files = landed_stream(spark, paths.landing, max_files_per_trigger).filter(
        (F.col("provider") == PRIMARY) & (F.col("kind") == DAILY))
    fields = landed.ordered_fields(field_specs, PRIMARY, DAILY)
    required = landed.required_fields(field_specs, PRIMARY, DAILY)
    checked = landed.checked_records(files, fields, required, keep=("landed_at",))
    missing = [F.lit(None).cast("string").alias(f) for f in RAW_DAILY_FIELDS if f not in fields]
    records = checked.filter("reason IS NULL").select("*", *missing, F.lit(1).cast("long").alias("versions")).select(*COLUMNS)
    start = F.substring("fecha", 1, 4)
    year = F.when(start.rlike("^[0-9]{4}$"), start).otherwise(NO_YEAR)

    def merge(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        # Read twice, for its years and for its rows, so each body is parsed once.
        fresh = newest(batch).withColumn("landed_year", year).persist()
        try:
            touched = [r[0] for r in fresh.select("landed_year").distinct().collect()]
            # A batch that is run again ignores what its earlier attempt wrote.
            earlier = {y: f for y, f in year_folders(session, paths.table, number).items() if y in touched}
            merged = newest(_read(session, list(earlier.values())).unionByName(fresh.drop("landed_year"))) if earlier else fresh.drop("landed_year")
            if touched:
                (merged.withColumn("landed_year", year).write.mode("errorifexists").partitionBy("landed_year")
                 .parquet(f"{paths.table}/batch-{number:012d}-{uuid.uuid4().hex}"))
        finally:
            fresh.unpersist()

    writer = records.writeStream.foreachBatch(merge).option("checkpointLocation", paths.checkpoint).trigger(availableNow=True)
    with landed.few_bodies_at_once(spark):
        query = writer.start()
    query.awaitTermination()
    return paths
