"""Result sinks: Parquet result tables, JSON Lines station cards and compacted raw tables.

Every write goes to a new folder (see :func:`stationstats.session.fresh_path`), so a
job never deletes earlier output and a failed write raises instead of being skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root, fresh_path, output_root

# Rows per output file when compacting; about 350 MiB of landed JSON per file.
COMPACT_RECORDS_PER_FILE = 500_000


def write_result(df: DataFrame, path: str, partition_by: Sequence[str] = (), compact: bool = True) -> str:
    """Write a result table as Parquet, one folder per value of ``partition_by``.

    With ``compact`` (for small results), rows are first hash-partitioned on the
    partition columns so that each value's rows are written by one task, giving one
    file per value instead of one per task.  Large results pass ``compact=False`` and
    are written by the tasks that computed them, so no value is funnelled into one task.
    """
    writer_df = df.repartition(*partition_by) if (partition_by and compact) else df
    writer = writer_df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_result(df: DataFrame, path: str) -> DataFrame:
    """Read a written result back with the schema and column order it was written with."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def publish(df: DataFrame, name: str, partition_by: Sequence[str] = (), compact: bool = True) -> DataFrame:
    """Write ``df`` under the session's output folder and return the written table."""
    path = fresh_path(output_root(df.sparkSession), name)
    write_result(df, path, partition_by, compact)
    return read_result(df, path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it back.

    Used where one expensive result feeds several branches of a plan (for example a
    surface and its per-surface extremes), so it is computed once and the lineage is
    cut; a lost executor then recomputes nothing upstream of the written table.
    """
    path = fresh_path(checkpoint_root(df.sparkSession).rstrip("/") + "/stages", name)
    df.write.mode("errorifexists").parquet(path)
    return read_result(df, path)


def write_station_cards(cards: DataFrame, path: str) -> str:
    """Write station cards as JSON Lines, one object per row, without collecting them."""
    cards.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return path


def compact_to_parquet(raw: DataFrame, path: str, date_col: str = "fecha",
                       records_per_file: int = COMPACT_RECORDS_PER_FILE,
                       num_partitions: int | None = None, tiebreak: Sequence[str] = ()) -> str:
    """Pack raw day records into date-contiguous Parquet files partitioned by year.

    Rows are range-partitioned on the date text, then on the ``tiebreak`` columns, so
    that each task holds one contiguous span of days; the tie-break lets the range
    partitioner split a single date that holds a large share of the rows.  Rows are
    sorted within each task and files are capped at ``records_per_file`` rows.  The
    ``year`` folder comes from the first four characters of the date, so rows with an
    impossible date still land.
    """
    year = F.substring(F.col(date_col), 1, 4)
    staged = raw.withColumn("year", F.when(year.rlike("^[0-9]{4}$"), year))
    keys = [F.col(date_col), *[F.col(c) for c in tiebreak]]
    staged = (staged.repartitionByRange(num_partitions, *keys) if num_partitions
              else staged.repartitionByRange(*keys))
    (staged.sortWithinPartitions(date_col, *tiebreak)
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", records_per_file)
        .partitionBy("year")
        .parquet(path))
    return path
