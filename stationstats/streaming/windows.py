"""The download-window ledger: fixed 15-day windows and how many day rows each holds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import parse_date
from ..model import WINDOW_DAYS


def window_count(start: dt.date, end: dt.date, days: int = WINDOW_DAYS) -> int:
    """Number of windows of ``days`` days anchored at ``start`` needed to reach ``end``."""
    return (end - start).days // days + 1


def ingest_windows(raw_daily: DataFrame, start: dt.date, end: dt.date, days: int = WINDOW_DAYS,
                   date_col: str = "fecha") -> DataFrame:
    """Cut ``start..end`` into windows of ``days`` days and count the raw rows in each.

    Windows start at ``start`` and every ``days`` days after; the last one ends at
    ``end``.  Each row with a valid date in range gets its window index by date
    arithmetic (no join against the window list), rows are counted per index with a
    partial aggregate, and the window list, generated with ``spark.range``, is left
    joined to the counts so empty windows show 0: those are still to fetch.
    Returns ``window_start, window_end, rows``.
    """
    spark = raw_daily.sparkSession
    n = window_count(start, end, days)
    d = parse_date(F.col(date_col))
    counts = (raw_daily.select(d.alias("_d"))
              .filter(F.col("_d").between(F.lit(start), F.lit(end)))
              .groupBy(F.floor(F.datediff(F.col("_d"), F.lit(start)) / F.lit(days)).alias("idx"))
              .agg(F.count(F.lit(1)).alias("rows")))
    windows = spark.range(n).select(
        F.col("id").alias("idx"),
        F.date_add(F.lit(start), (F.col("id") * days).cast("int")).alias("window_start"))
    windows = windows.withColumn(
        "window_end", F.least(F.date_add("window_start", days - 1), F.lit(end)))
    return (windows.join(counts, "idx", "left")
            .select("window_start", "window_end", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))
