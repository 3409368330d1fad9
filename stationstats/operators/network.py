"""Network coverage: distinct reporting stations by any key and by value bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..model import ALTITUDE_BANDS, Period
from .filters import in_period


def station_counts(obs: DataFrame, by: Column | str | Sequence[Column | str],
                   period: Period | None = None) -> DataFrame:
    """Distinct reporting stations per value of one or more grouping expressions.

    The grouping is any Column, e.g. ``F.year("date").alias("year")`` or ``"state"``.
    Spark splits the distinct count into a partial aggregate per task and a final one,
    so a station that reports every day contributes one row per task to the shuffle.
    """
    keys = [by] if isinstance(by, (Column, str)) else list(by)
    return (in_period(obs, period)
            .groupBy(*keys)
            .agg(F.countDistinct("station_id").alias("count")))


def bands_frame(spark, bands: Sequence[tuple[float | None, float | None]]) -> DataFrame:
    """The band list as a small DataFrame: ``band, lo, hi, first``."""
    rows = [(i, None if lo is None else float(lo), None if hi is None else float(hi), i == 0)
            for i, (lo, hi) in enumerate(bands)]
    schema = T.StructType([T.StructField("band", T.IntegerType()), T.StructField("lo", T.DoubleType()),
                           T.StructField("hi", T.DoubleType()), T.StructField("first", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


def station_counts_by_band(obs: DataFrame, column: str,
                           bands: Sequence[tuple[float | None, float | None]] = ALTITUDE_BANDS,
                           period: Period | None = None) -> DataFrame:
    """Distinct stations per band of ``column`` → ``min_value, max_value, count``.

    The first band is closed ``[lo, hi]`` and the others ``(lo, hi]``; bands are
    counted independently, so overlapping bands may share stations.  An open end
    becomes the smallest or largest value observed in the period, so ``max_value``
    can fall below ``min_value``.  Empty bands give a count of 0.

    Observations are first reduced to distinct ``(station_id, value)`` pairs, so the
    band match only sees as many rows as there are distinct station values.  The band
    list is an argument of a few entries, so it is broadcast to the range join.
    """
    spark = obs.sparkSession
    pairs = (in_period(obs, period)
             .select("station_id", F.col(column).cast("double").alias("v"))
             .filter(F.col("v").isNotNull())
             .dropDuplicates())
    b = bands_frame(spark, bands)
    in_band = ((F.col("lo").isNull() | F.when(F.col("first"), F.col("v") >= F.col("lo"))
                .otherwise(F.col("v") > F.col("lo")))
               & (F.col("hi").isNull() | (F.col("v") <= F.col("hi"))))
    counts = (pairs.join(F.broadcast(b), in_band, "inner")
              .groupBy("band").agg(F.countDistinct("station_id").alias("count")))
    extent = pairs.agg(F.min("v").alias("vmin"), F.max("v").alias("vmax"))
    return (b.join(counts, "band", "left")
            .join(F.broadcast(extent), F.lit(True), "inner")
            .select(F.coalesce("lo", "vmin").alias("min_value"),
                    F.coalesce("hi", "vmax").alias("max_value"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                    "band")
            .orderBy("band")
            .drop("band"))


def band_shares(band_counts: DataFrame) -> DataFrame:
    """Each band's percentage of the summed counts, and a ``'lo - hi'`` label.

    The input holds one row per band (a handful of rows), so the total is a window
    over the whole, already reduced, table.
    """
    total = F.sum("count").over(Window.partitionBy())
    label = F.concat_ws(" - ", F.col("min_value").cast("long").cast("string"),
                        F.col("max_value").cast("long").cast("string"))
    return band_counts.select(
        "min_value", "max_value", "count",
        F.when(total != 0, F.col("count") * 100.0 / total).alias("share"),
        label.alias("label"))
