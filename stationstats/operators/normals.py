"""Months against their normals, country-wide anomalies, rain return levels and climate classes.

Months are aggregated from exact integer tenths; everything after works on one row per
station and month, so no step repeats a pass over the day records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.distributions import gamma_cdf, normal_quantile
from ..functions.rounding import to_tenths
from ..model import MEASURES, PREC, Measure, Period
from .filters import in_period

NORMAL_YEARS = (1991, 2020)
# Differences smaller than this come from the order of additions and count as none.
NOISE = 1e-6
# Mean days of each calendar month.
MONTH_DAYS = (31, 28.25, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)
RETURN_YEARS = (10, 50, 100)
EULER = 0.5772156649
# Totals above zero that a drought index needs to be fitted to, and how far it may reach.
LEAST_TOTALS, INDEX_LIMIT = 10, 3.0


def month_sums(obs: DataFrame, measures: Sequence[Measure] = MEASURES, by: Sequence[str] = ("station_id", "state"),
               period: Period | None = None) -> DataFrame:
    """Sum of tenths and number of values per station, month and measure: ``by..., year, month, measure, s, n``.

    Months are dealt out by the first column of ``by`` while all measures share a row, so
    later steps per station need no exchange.  The number of partitions is fixed, since
    these rows pack so well that partitions merged by size would outgrow memory.
    """
    sums = [a for m in measures for a in (F.sum(to_tenths(F.col(m.column))).alias(f"{m.label}__s"),
                                          F.count(m.column).alias(f"{m.label}__n"))]
    wide = in_period(obs, period).groupBy(*by, F.year("date").alias("year"), F.month("date").alias("month")).agg(*sums)
    parts = ", ".join(f"'{m.label}', `{m.label}__s`, `{m.label}__n`" for m in measures)
    partitions = int(obs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return wide.repartition(partitions, by[0]).select(*by, "year", "month", F.expr(f"stack({len(measures)}, {parts}) AS (measure, s, n)")).filter("n > 0")


def month_values(sums: DataFrame, measures: Sequence[Measure] = MEASURES) -> DataFrame:
    """Add ``value``, each row's sum or mean, whichever its measure is aggregated by."""
    summed = F.col("measure").isin([m.label for m in measures if m.agg == "sum"])
    return sums.withColumn("value", F.when(summed, F.col("s") / 10.0).otherwise(F.col("s") / (F.col("n") * 10.0)))


def _quiet(x: Column) -> Column:
    return F.when(F.abs(x) < NOISE, F.lit(0.0)).otherwise(x)


def month_anomalies(months: DataFrame, station: Sequence[str] = ("station_id", "state"),
                    years: tuple[int, int] = NORMAL_YEARS) -> DataFrame:
    """Add ``normal``, ``normal_years`` and ``anomaly`` to one value per station, measure, year and month.

    The normal is the plain mean over the same calendar month of the normal period's
    years.  Where none of these has a value, normal and anomaly are null.
    """
    # One station's values of one calendar month: at most one row a year.  The mean is taken in
    # decimal, so it does not depend on the order of additions.
    same = Window.partitionBy(*station, "measure", "month")
    usual = F.when(F.col("year").between(*years), F.col("value"))
    return (months.withColumn("normal", F.avg(usual.cast("decimal(30,12)")).over(same).cast("double")).withColumn("normal_years", F.count(usual).over(same))
            .withColumn("anomaly", _quiet(F.col("value") - F.col("normal"))))


def country_anomalies(anomalies: DataFrame, measures: Sequence[Measure] = MEASURES) -> DataFrame:
    """One anomaly per measure and year that depends neither on where stations stand nor on when they opened.

    ``anomalies`` has ``station, lon, lat, measure, year, month, anomaly``.  Stations are
    averaged within boxes of one degree, and boxes over the country, weighted by the
    cosine of their middle's latitude.  Years that lack a month are left out.
    """
    boxed = anomalies.filter(F.col("anomaly").isNotNull()).withColumn("bx", F.floor("lon")).withColumn("by", F.floor("lat"))
    weight = F.cos(F.radians(F.col("by") + 0.5))
    months = (boxed.groupBy("measure", "year", "month", "bx", "by").agg(F.avg("anomaly").alias("a"))
              .groupBy("measure", "year", "month").agg((F.sum(F.col("a") * weight) / F.sum(weight)).alias("a")))
    summed = F.col("measure").isin([m.label for m in measures if m.agg == "sum"])
    years = (months.groupBy("measure", "year").agg(F.count("a").alias("months"), F.sum("a").alias("total"))
             .filter("months = 12").select("measure", "year", _quiet(F.when(summed, F.col("total")).otherwise(F.col("total") / 12)).alias("anomaly")))
    # Distinct first, so the counts see one row per station and year.
    held = boxed.select("measure", "year", "station", "bx", "by").distinct().groupBy("measure", "year").agg(
        F.count_distinct("station").alias("stations"), F.count_distinct("bx", "by").alias("boxes"))
    return years.join(held, ["measure", "year"])


def return_levels(obs: DataFrame, column: str = "prec", return_years: Sequence[int] = RETURN_YEARS, least_years: int = 10) -> DataFrame:
    """The daily value that each station should expect once in so many years.

    A Gumbel distribution is fitted by moments to the yearly maxima of stations with at
    least ``least_years`` of them.  Returns ``station_id, state, return_years, level,
    highest, years``.
    """
    maxima = obs.groupBy("station_id", "state", F.year("date").alias("year")).agg(F.max(column).alias("top")).filter("top IS NOT NULL")
    fit = maxima.groupBy("station_id", "state").agg(F.avg("top").alias("mean"), F.stddev_samp("top").alias("spread"),
                                                    F.max("top").alias("highest"), F.count("top").alias("years"))
    scale = F.sqrt(F.lit(6.0)) / F.pi() * F.col("spread")
    once = F.col("return_years")
    return (fit.filter(F.col("years") >= least_years).withColumn("return_years", F.explode(F.array(*map(F.lit, return_years))))
            .select("station_id", "state", "return_years",
                    (F.col("mean") - EULER * scale - scale * F.ln(-F.ln(1 - 1 / once))).alias("level"), "highest", "years"))


def drought_index(obs: DataFrame) -> DataFrame:
    """Standardised precipitation of every three months: ``station_id, state, year, month, total, spi``.

    ``total`` covers the row's month and the two before it, and rows exist where all three
    have a sum.  A gamma distribution is fitted to the station's totals above zero of the
    same calendar month, next to the share of zeros; the index is the standard normal
    quantile of the total's probability.  It is null where too few totals are above zero
    or these hardly vary.
    """
    sums = month_sums(obs, (PREC,)).withColumn("at", F.col("year") * 12 + F.col("month"))
    # One row a month and station, so neither window ever holds more than a station's months.
    recent = Window.partitionBy("station_id", "state").orderBy("at").rangeBetween(-2, 0)
    totals = (sums.withColumn("held", F.count("*").over(recent)).withColumn("total", F.sum("s").over(recent) / 10.0)
              .filter("held = 3").select("station_id", "state", "year", "month", "total"))
    same = Window.partitionBy("station_id", "state", "month")
    wet = F.when(F.col("total") > 0, F.col("total"))
    fit = (totals.withColumn("zeros", F.avg(F.when(F.col("total") > 0, 0.0).otherwise(1.0)).over(same)).withColumn("n", F.count(wet).over(same))
           .withColumn("mean", F.avg(wet).over(same)).withColumn("a", F.ln("mean") - F.avg(F.ln(wet)).over(same))
           .withColumn("shape", F.when((F.col("n") >= LEAST_TOTALS) & (F.col("a") >= 1e-9), (1 + F.sqrt(1 + 4 * F.col("a") / 3)) / (4 * F.col("a")))))
    below = F.col("zeros") + (1 - F.col("zeros")) * gamma_cdf(F.col("shape"), F.col("total") * F.col("shape") / F.col("mean"))
    # The running maximum keeps rounding from ever giving a larger total a smaller index.
    rising = same.orderBy("total").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return fit.withColumn("index", normal_quantile(below, INDEX_LIMIT)).select(
        "station_id", "state", "year", "month", "total", F.max("index").over(rising).alias("spi"))


def climate_classes(obs: DataFrame) -> DataFrame:
    """The Köppen class of every station from its own record: ``station_id, state, climate, temp_avg, prec_total``.

    All years are pooled into twelve months of mean temperature and precipitation;
    stations that lack one of them are left out.  The classes are tried in order: dry
    (B), polar (E), tropical (A), then temperate (C) and continental (D).
    """
    month = F.month("date").alias("month")
    t, p = to_tenths(F.col("temp")), to_tenths(F.col("prec"))
    months = obs.groupBy("station_id", "state", month).agg(
        (F.sum(t) / (F.count(t) * 10.0)).alias("t"), (F.sum(p) / (F.count(p) * 10.0)).alias("p")).filter("t IS NOT NULL AND p IS NOT NULL")
    year = months.groupBy("station_id", "state").agg(F.array_sort(F.collect_list(F.struct("month", "t", "p"))).alias("m")).filter(F.size("m") == 12)
    rain = F.zip_with(F.col("m.p"), F.array(*[F.lit(float(d)) for d in MONTH_DAYS]), lambda p, days: p * days)
    total = lambda a: F.aggregate(a, F.lit(0.0), lambda s, x: s + x)
    # April to September, and the other half of the year.
    parts = (year.select("station_id", "state", F.col("m.t").alias("t"), rain.alias("p"))
             .withColumn("summer", F.slice("p", 4, 6)).withColumn("winter", F.concat(F.slice("p", 1, 3), F.slice("p", 10, 3)))
             .withColumn("temp_avg", total(F.col("t")) / 12).withColumn("prec_total", total(F.col("p")))
             .withColumn("limit", 2 * F.col("temp_avg") + F.when(total(F.col("summer")) > 0.7 * F.col("prec_total"), 28)
                         .when(total(F.col("winter")) > 0.7 * F.col("prec_total"), 0).otherwise(14)))
    warmest, coldest, driest = F.array_max("t"), F.array_min("t"), F.array_min("p")
    rainfall = F.col("prec_total")
    dry = F.concat(F.when(rainfall < 5 * F.col("limit"), "BW").otherwise("BS"), F.when(F.col("temp_avg") >= 18, "h").otherwise("k"))
    tropical = F.when(driest >= 60, "Af").when(driest >= 100 - rainfall / 25, "Am").otherwise("Aw")
    season = (F.when((F.array_min("summer") < 40) & (F.array_min("summer") < F.array_max("winter") / 3), "s")
              .when(F.array_min("winter") < F.array_max("summer") / 10, "w").otherwise("f"))
    warmth = (F.when(warmest >= 22, "a").when(F.size(F.filter("t", lambda x: x >= 10)) >= 4, "b")
              .when(coldest < -38, "d").otherwise("c"))
    climate = (F.when(rainfall < 10 * F.col("limit"), dry).when(warmest <= 0, "EF").when(warmest <= 10, "ET")
               .when(coldest >= 18, tropical).otherwise(F.concat(F.when(coldest > 0, "C").otherwise("D"), season, warmth)))
    return parts.select("station_id", "state", climate.alias("climate"), "temp_avg", "prec_total")
