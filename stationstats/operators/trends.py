"""Long-term trends: least-squares lines, baselines and fitted changes.

All fits run on the unrounded yearly aggregates as grouped ``regr_*``
aggregates, so every station and measure is fitted in one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_mean(col):
    """Mean taken in decimal, so it does not depend on the order rows are summed in.

    A double sum can land either side of a half-way point like 8.65 depending on how
    rows reach the aggregate, which flips the one-place rounding of the result.
    Twelve decimal places are far below the data's precision and absorb last-bit
    differences in the yearly values.
    """
    return F.avg(col.cast("decimal(30,12)")).cast("double")


def station_trends(yearly: DataFrame, keys: Sequence[str] = ("station_id", "measure"),
                   value: str = "value_exact") -> DataFrame:
    """Least-squares slope and intercept of the yearly aggregate on the calendar year.

    ``yearly`` has one row per key and year (see ``yearly_aggregates``).  A single
    year gives null coefficients.  Returns ``keys..., beta_1, beta_0, years``.
    """
    y, x = F.col(value), F.col("year").cast("double")
    return (yearly.groupBy(*keys)
            .agg(F.regr_slope(y, x).alias("_b1"), F.regr_intercept(y, x).alias("_b0"),
                 F.count(y).alias("years"))
            .select(*keys,
                    F.when(F.col("years") >= 2, F.col("_b1")).alias("beta_1"),
                    F.when(F.col("years") >= 2, F.col("_b0")).alias("beta_0"),
                    "years"))


def yearly_baseline(yearly: DataFrame, keys: Sequence[str] = ("station_id", "measure"),
                    value: str = "value_exact") -> DataFrame:
    """Unweighted mean of the yearly aggregates: each year weighs the same.

    Returns ``keys..., baseline, years``.
    """
    return yearly.groupBy(*keys).agg(exact_mean(F.col(value)).alias("baseline"), F.count(value).alias("years"))


def trend_change(trends: DataFrame, baselines: DataFrame, y0: int, y1: int,
                 keys: Sequence[str] = ("station_id", "measure")) -> DataFrame:
    """Fitted change between two years, absolute and relative to the baseline.

    ``inc = beta_1 * (y1 - y0)`` and ``inc_perc = 100 * inc / baseline`` (null for a
    zero baseline), both from unrounded inputs; rows without a slope are skipped.
    """
    t = trends.filter(F.col("beta_1").isNotNull()).select(*keys, "beta_1")
    b = baselines.select(*keys, "baseline")
    inc = F.col("beta_1") * float(y1 - y0)
    return (t.join(b, list(keys), "inner")
            .select(*keys, inc.alias("inc"),
                    F.when(F.col("baseline") != 0, inc * 100.0 / F.col("baseline")).alias("inc_perc"),
                    "baseline"))


def yearly_trend_change(yearly: DataFrame, y0: int, y1: int,
                        keys: Sequence[str] = ("station_id", "measure"),
                        value: str = "value_exact") -> DataFrame:
    """``trend_change`` of ``station_trends`` and ``yearly_baseline`` over one yearly table.

    The slope and the baseline group the same rows by the same keys, so both come
    from one aggregate: one shuffle of the yearly rows and no join.
    """
    y, x = F.col(value), F.col("year").cast("double")
    inc = F.col("beta_1") * float(y1 - y0)
    return (yearly.groupBy(*keys)
            .agg(F.regr_slope(y, x).alias("beta_1"), exact_mean(y).alias("baseline"), F.count(y).alias("years"))
            .filter((F.col("years") >= 2) & F.col("beta_1").isNotNull())
            .select(*keys, inc.alias("inc"),
                    F.when(F.col("baseline") != 0, inc * 100.0 / F.col("baseline")).alias("inc_perc"),
                    "baseline"))


def trend_lines(yearly: DataFrame, trends: DataFrame,
                keys: Sequence[str] = ("station_id", "measure")) -> DataFrame:
    """Fitted values at each key's first and last observed year, to draw its line."""
    span = yearly.groupBy(*keys).agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    t = trends.filter(F.col("beta_1").isNotNull()).select(*keys, "beta_1", "beta_0")
    return (span.join(t, list(keys), "inner")
            .select(*keys, F.col("first_year").cast("int").alias("first_year"),
                    F.col("last_year").cast("int").alias("last_year"),
                    (F.col("beta_1") * F.col("first_year") + F.col("beta_0")).alias("first_value"),
                    (F.col("beta_1") * F.col("last_year") + F.col("beta_0")).alias("last_value")))
