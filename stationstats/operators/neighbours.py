"""Stations against the stations around them: missing days filled, jumps in their level found, providers compared.

A ``site`` is a listed station with coordinates, as a struct of its code and its card's
province.  All steps work on one value per site and date, so copies and revised records
weigh nothing more.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.rounding import to_tenths
from ..model import MEASURES, Measure
from ..sources.sinks import materialize
from .series import per_station, with_station

NEIGHBOURS = 10
# Distances, and test values of breaks, that differ by less than this tie.
TIE = 1e-9
# Side in degrees of the smallest cells that sites are gathered in.  Each level doubles
# it, and one cell of the last level holds the globe.
SMALLEST_CELL, LEVELS = 1 / 64, 17
# Years of common days that a neighbour needs to be compared with.
LEAST_YEARS = 10
# Nearest stations first searched for common days; each further search takes this many times more.
FIRST_SEARCH, WIDER = 4, 8
# Biases nearer to 0 than this are sums of rounding errors.
NO_BIAS = 1e-6


def sites(stations: DataFrame) -> DataFrame:
    """The listed stations with both coordinates: ``station_id, state, lon, lat``."""
    return stations.select("station_id", "state", F.col("long_dec").alias("lon"), F.col("lat_dec").alias("lat")).dropna(
        subset=["lon", "lat"]).distinct()


def day_values(obs: DataFrame, stations: DataFrame, measures: Sequence[Measure] = MEASURES) -> DataFrame:
    """The mean of a date's values per site, in a column for each measure: ``site, date, measures...``.

    The codes and provinces that occur are matched with the cards first and stored, so every
    observation meets one table known to be small and is then aggregated once.
    """
    seen = per_station(obs.select("station_id", "state").distinct(), stations, ["state"], [F.count("*").alias("n")])
    taken = materialize(with_station(seen.withColumnRenamed("state", "seen_state"), sites(stations)).select(
        F.col("station_id").alias("code"), "seen_state", F.struct("station_id", "state").alias("site")), "observed_sites")
    tagged = obs.join(taken, (F.col("station_id") == F.col("code")) & F.col("state").eqNullSafe(F.col("seen_state")))
    return daily_means(tagged, {m.label: m.column for m in measures})


def daily_means(tagged: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """The mean per site and date of each named column's values: ``site, date, names...``.

    They are stored, because several steps read them.
    """
    means = [F.try_divide(F.sum(to_tenths(F.col(c))), F.count(c) * 10.0).alias(label) for label, c in columns.items()]
    return materialize(tagged.groupBy("site", "date").agg(*means), "day_values")


def measured(days: DataFrame) -> list[str]:
    """The measures that day values have a column for."""
    return [c for c in days.columns if c not in ("site", "date")]


def by_measure(days: DataFrame) -> DataFrame:
    """Day values with a row for each measure that has one: ``measure, site, date, value``."""
    labels = measured(days)
    parts = ", ".join(f"'{label}', double(`{label}`)" for label in labels)
    return (days.select("site", "date", F.expr(f"stack({len(labels)}, {parts}) AS (measure, value)"))
            .filter("value IS NOT NULL").select("measure", "site", "date", "value"))


def nearest_neighbours(days: DataFrame, stations: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest other sites that have values of the measure: ``measure, site, neighbour, block``."""
    placed = sites(stations).select(F.struct("station_id", "state").alias("site"), "lon", "lat")
    reporting = by_measure(days).select("measure", "site").distinct().join(placed, "site")
    return nearest(reporting, reporting, k).select("measure", "site", "neighbour", "block")


def nearest(wanted: DataFrame, others: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of ``others`` to each wanted site: ``measure, site, neighbour, distance, place, block``.

    Both tables hold ``measure, site, lon, lat``; a site is never its own neighbour.  Of
    tied ones the lowest code, then province, comes first.  Each site looks around at the
    finest level at which its own cell holds more than ``k`` of the others.  These lie
    within one and a half sides, so two rings of cells hold all that can be nearest.
    Sites of one ``block`` looked around at the same level from cells side by side, so
    they share most of their neighbours.
    """
    side = F.lit(SMALLEST_CELL) * F.pow(F.lit(2.0), "level")
    half = SMALLEST_CELL * 2 ** (LEVELS - 2)

    def in_cells(t: DataFrame) -> DataFrame:
        return (t.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))))
                .withColumn("cx", F.floor((F.col("lon") + half) / side)).withColumn("cy", F.floor((F.col("lat") + half) / side)))

    cell = ["measure", "level", "cx", "cy"]
    held = in_cells(others)
    crowded = held.groupBy(*cell).agg(F.count("*").alias("n")).filter((F.col("n") > k) | (F.col("level") == LEVELS - 1))
    ring = F.explode(F.sequence(F.lit(-2), F.lit(2)))
    around = (in_cells(wanted).join(crowded, cell).groupBy("measure", "site").agg(F.min(F.struct("level", "cx", "cy", "lon", "lat")).alias("c"))
              .select("measure", "site", "c.*", F.struct("c.level", F.floor(F.col("c.cx") / 2).alias("x"), F.floor(F.col("c.cy") / 2).alias("y")).alias("block"))
              .withColumn("dx", ring).withColumn("dy", ring)
              .select("measure", "level", (F.col("cx") + F.col("dx")).alias("cx"), (F.col("cy") + F.col("dy")).alias("cy"), "site", "block",
                      F.col("lon").alias("x"), F.col("lat").alias("y")))
    pairs = (around.join(held.withColumnRenamed("site", "neighbour"), cell).filter(F.col("site") != F.col("neighbour"))
             .withColumn("distance", F.hypot(F.col("lon") - F.col("x"), F.col("lat") - F.col("y"))))
    order = Window.partitionBy("measure", "site").orderBy(F.round(F.col("distance") / TIE), "neighbour")
    return pairs.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k).select(
        "measure", "site", "neighbour", "distance", "place", "block")


def block_sites(near: DataFrame) -> DataFrame:
    """The sites that each block needs: ``measure, block, site, neighbours``, without neighbours for those only lent to it."""
    lent = near.select("measure", "block", F.col("neighbour").alias("site"), F.lit(None).alias("neighbour"))
    return (near.select("measure", "block", "site", "neighbour").unionByName(lent)
            .groupBy("measure", "block", "site").agg(F.collect_list("neighbour").alias("neighbours")))


def complete_days(days: DataFrame, near: DataFrame, measures: Sequence[Measure] = MEASURES) -> DataFrame:
    """Every date from a site's first to its last value: ``measure, site, date, value, filled``.

    A missing day is estimated from the neighbours that have it, each set against its own
    mean of that calendar month: by their mean difference, or by the ratio of their sums
    for measures that are summed.  It stays null without such neighbours or where the
    site never had a value in that month.

    A year of a site travels as one row, once to each block of sites that needs it.
    """
    summed = [m.label for m in measures if m.agg == "sum"]

    def lend(held: pa.Table, blocks: pa.Table) -> pa.Table:
        """The years from a site's first to its last day, for each of its blocks, or for none if it has no neighbours."""
        held = held.sort_by("date")
        date, value = held["date"].to_numpy().astype("M8[D]"), held["value"].to_numpy()
        month, year = date.astype("M8[M]").astype(int) % 12, date.astype("M8[Y]")
        with np.errstate(invalid="ignore"):
            normal = np.bincount(month, value, 12) / np.bincount(month, minlength=12)
        since = year.astype(int)
        start, end = (since[0], since[-1] + 1) if len(since) else (0, 0)
        cuts = pa.array(np.searchsorted(since, np.arange(start, end + 1)), type=pa.int32())
        day = pa.ListArray.from_arrays(cuts, pa.array((date - year.astype("M8[D]")).astype(np.int16)))
        count = max(blocks.num_rows, 1)
        each, first = np.tile(np.arange(end - start), count), np.zeros((end - start) * count, dtype=np.int64)
        block = np.repeat(np.arange(count), end - start)
        if not blocks.num_rows:
            block = pa.nulls(len(block), pa.int64())
        return pa.table({
            "measure": held["measure"].take(first), "block": blocks["block"].take(block), "year": pa.array((each + start + 1970).astype(np.int32)),
            "site": held["site"].take(first), "neighbours": blocks["neighbours"].take(block), "first": held["date"].take(first),
            "last": held["date"].take(first + held.num_rows - 1), "normal": pa.array([normal]).take(pa.array(first)), "day": day.take(pa.array(each)),
            "value": pa.ListArray.from_arrays(cuts, pa.array(value)).take(pa.array(each))})

    def fill(block: pa.Table) -> pa.Table:
        """Estimates for the missing days of one year of a block's own sites."""
        def keys(sites: pa.ChunkedArray) -> pa.ChunkedArray:
            return pc.binary_join_element_wise(pc.struct_field(sites, "station_id"), pc.struct_field(sites, "state"), "\0",
                                               null_handling="replace", null_replacement="\0")

        year = block["year"][0].as_py()
        dates = np.arange(f"{year:04}-01-01", f"{year + 1:04}-01-01", dtype="M8[D]")
        values = np.full((block.num_rows, len(dates)), np.nan)
        rows = np.repeat(np.arange(block.num_rows), pc.list_value_length(block["day"]).to_numpy())
        values[rows, pc.list_flatten(block["day"]).to_numpy()] = pc.list_flatten(block["value"]).to_numpy()
        usual = pc.list_flatten(block["normal"]).to_numpy().reshape(-1, 12)[:, dates.astype("M8[M]").astype(int) % 12]
        known = ~np.isnan(values)
        missing = ~known & (dates > block["first"].to_numpy()[:, None]) & (dates < block["last"].to_numpy()[:, None])
        # Unknown days add nothing to a sum over neighbours.
        total, normal = np.where(known, values, 0), np.where(known, usual, 0)
        place = pc.index_in(keys(pc.list_flatten(block["neighbours"])), value_set=keys(block["site"])).to_numpy()
        ends = np.cumsum(pc.fill_null(pc.list_value_length(block["neighbours"]), 0).to_numpy())
        lent = pc.equal(pc.list_value_length(block["neighbours"]), 0).fill_null(False).to_numpy()
        found = [np.empty(0)]
        missing[lent] = False
        for i in np.flatnonzero(missing.any(axis=1)):
            around, gaps = place[ends[i - 1] if i else 0:ends[i]], missing[i]
            pick = np.ix_(around[~np.isnan(around)].astype(int), gaps)
            own, values_sum, normals_sum, n = usual[i, gaps], total[pick].sum(axis=0), normal[pick].sum(axis=0), known[pick].sum(axis=0)
            with np.errstate(invalid="ignore", divide="ignore"):
                estimate = (np.where(normals_sum == 0, 0 * own, own * values_sum / normals_sum) if block["measure"][0].as_py() in summed
                            else own + (total[pick] - normal[pick]).sum(axis=0) / n)
            found.append(np.where(n > 0, estimate, np.nan))
        site, date = np.nonzero(missing)
        return pa.table({"measure": block["measure"].take(site), "site": block["site"].take(site), "date": pa.array(dates[date]),
                         "value": pa.array(np.concatenate(found), from_pandas=True)})

    days = by_measure(days)
    # The neighbours may come from the same days; new names tell the two apart.
    held = days.select(*[F.col(c).alias(c) for c in ("measure", "site", "date", "value")])
    needed = block_sites(near)
    sent = T.StructType([T.StructField(c, needed.schema[c].dataType) for c in ("measure", "block", "site", "neighbours")])
    for name, kind in (("year", T.IntegerType()), ("first", T.DateType()), ("last", T.DateType()), ("normal", T.ArrayType(T.DoubleType())),
                       ("day", T.ArrayType(T.ShortType())), ("value", T.ArrayType(T.DoubleType()))):
        sent = sent.add(name, kind)
    estimates = T.StructType([T.StructField(c, held.schema[c].dataType) for c in ("measure", "site", "date", "value")])
    years = held.groupBy("measure", "site").cogroup(needed.groupBy("measure", "site")).applyInArrow(lend, sent)
    filled = years.groupBy("measure", "block", "year").applyInArrow(fill, estimates)
    return days.withColumn("filled", F.lit(False)).unionByName(filled.withColumn("filled", F.lit(True)))


def yearly_differences(days: DataFrame, near: DataFrame) -> DataFrame:
    """Mean of site minus neighbour over their common days: ``measure, site, neighbour, year, difference``.

    A year of a site travels as one row, once to each block of sites that needs it.  A
    task then holds one year of one block and compares whole years at a time.
    """
    # Dealt out by site while all measures share a row, so the years are gathered and joined
    # without another exchange.  Days in order repeat from year to year, so they pack well.
    measures = measured(days)
    held = F.sort_array(F.collect_list(F.struct(F.dayofyear("date").alias("day"), *measures))).alias("held")
    years = (days.repartition("site").groupBy("site", F.year("date").alias("year")).agg(held)
             .select("site", "year", "held.day", *[f"held.{m}" for m in measures]))
    value = F.coalesce(*[F.when(F.col("measure") == m, F.col(m)) for m in measures])
    sent = (years.join(block_sites(near), "site").select("measure", "block", "site", "neighbours", "year", "day", value.alias("value"))
            .filter(F.exists("value", F.isnotnull)))

    def compare(block: pa.Table) -> pa.Table:
        rows = np.repeat(np.arange(block.num_rows), pc.list_value_length(block["day"]).to_numpy())
        values = np.full((block.num_rows, 367), np.nan)
        values[rows, pc.list_flatten(block["day"]).to_numpy()] = pc.list_flatten(block["value"]).to_numpy()
        place = {tuple(s.values()): i for i, s in enumerate(block["site"].to_pylist())}
        pairs = [(i, place[tuple(s.values())]) for i, around in enumerate(block["neighbours"].to_pylist())
                 for s in around if tuple(s.values()) in place]
        own, other = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
        apart = values[own] - values[other]
        common = np.count_nonzero(~np.isnan(apart), axis=1)
        own, other, total, common = [x[common > 0] for x in (own, other, np.nansum(apart, axis=1), common)]
        return pa.table({"measure": block["measure"].take(pa.array(own)), "site": block["site"].take(pa.array(own)),
                         "neighbour": block["site"].take(pa.array(other)), "year": block["year"].take(pa.array(own)),
                         "difference": pa.array(total / common)})

    site = T.StructType([T.StructField("station_id", T.StringType()), T.StructField("state", T.StringType())])
    schema = T.StructType([T.StructField("measure", T.StringType()), T.StructField("site", site), T.StructField("neighbour", site),
                           T.StructField("year", T.IntegerType()), T.StructField("difference", T.DoubleType())])
    return sent.groupBy("measure", "block", "year").applyInArrow(compare, schema)


def level_breaks(differences: DataFrame, least_years: int = LEAST_YEARS) -> DataFrame:
    """Where each site's level jumps against its neighbours: ``measure, site, statistic, last_year, shift, years``.

    The yearly differences, each neighbour's own mean taken off, are averaged over the
    neighbours and standardised.  The statistic is that of the standard normal
    homogeneity test, largest at the most likely break, which comes after ``last_year``.
    Sites without enough common years, or without any variation, are left out.
    """
    pair = Window.partitionBy("measure", "site", "neighbour")
    series = (differences.withColumn("usual", F.avg("difference").over(pair)).withColumn("n", F.count("*").over(pair))
              .filter(F.col("n") >= least_years).groupBy("measure", "site", "year").agg(F.avg(F.col("difference") - F.col("usual")).alias("d")))
    site = Window.partitionBy("measure", "site")
    so_far = site.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    split = (series.withColumn("years", F.count("*").over(site)).withColumn("total", F.sum("d").over(site))
             .withColumn("spread", F.stddev_samp("d").over(site)).withColumn("i", F.count("*").over(so_far))
             .withColumn("first", F.sum("d").over(so_far)).filter((F.col("i") < F.col("years")) & (F.col("spread") >= TIE)))
    mean, later = F.col("total") / F.col("years"), F.col("years") - F.col("i")
    before, after = F.col("first") / F.col("i"), (F.col("total") - F.col("first")) / later
    statistic = F.col("i") * F.pow((before - mean) / F.col("spread"), 2) + later * F.pow((after - mean) / F.col("spread"), 2)
    tested = split.select("measure", "site", "year", "years", (after - before).alias("shift"), statistic.alias("t"))
    return (tested.withColumn("statistic", F.max("t").over(site)).filter(F.col("t") > F.col("statistic") - TIE)
            .groupBy("measure", "site", "statistic", "years").agg(F.min(F.struct("year", "shift")).alias("first"))
            .select("measure", "site", "statistic", F.col("first.year").alias("last_year"), "first.shift", "years"))


def nearest_with_common_days(days: DataFrame, other_days: DataFrame, places: DataFrame, other_places: DataFrame) -> DataFrame:
    """Each site's nearest of the others that has a value on one of its dates: ``measure, site, neighbour, distance``.

    ``days`` hold ``measure, site, date, value`` and ``places`` hold ``site, lon, lat``.
    Few nearest sites are tried first, and more for those without a match.  Only sites
    that share a date with any other at all are searched for, so every search ends.
    The dates of a site are kept as bits, 64 days to a number.
    """
    span, day = F.expr("shiftright(unix_date(date), 6)").alias("span"), F.expr("bit_or(shiftleft(1L, unix_date(date) & 63))")
    own, theirs = [materialize(d.groupBy("measure", "site", span).agg(day.alias(name)), "dates_held")
                   for d, name in ((days, "own"), (other_days, "theirs"))]
    shared = F.col("own").bitwiseAND(F.col("theirs")) != 0
    together = theirs.groupBy("measure", "span").agg(F.bit_or("theirs").alias("theirs"))
    wanted = materialize(own.join(together, ["measure", "span"]).filter(shared).select("measure", "site").distinct().join(places, "site"), "wanted_sites")
    others = materialize(theirs.select("measure", "site").distinct().join(other_places, "site"), "other_sites")
    theirs = theirs.withColumnRenamed("site", "neighbour")
    found, tried, k = [], 0, FIRST_SEARCH
    while not found or not wanted.isEmpty():
        pairs = nearest(wanted, others, k).filter(F.col("place") > tried)
        common = pairs.join(own, ["measure", "site"]).join(theirs, ["measure", "neighbour", "span"]).filter(shared)
        found.append(materialize(common.groupBy("measure", "site").agg(F.min(F.struct("place", "neighbour", "distance")).alias("first"))
                                 .select("measure", "site", "first.neighbour", "first.distance"), "nearest_with_common_days"))
        wanted = materialize(wanted.join(found[-1], ["measure", "site"], "left_anti"), "wanted_sites")
        tried, k = k, k * WIDER
    return reduce(DataFrame.unionByName, found)


def agreement(days: DataFrame, other_days: DataFrame, pairs: DataFrame) -> DataFrame:
    """How far the two sites of each pair agree over their common days.

    Returns ``measure, site, neighbour, distance, days, bias, rmse, correlation``.  The bias
    is the site minus its neighbour.  Without variation on either side, the correlation is null.
    The other days are first cut down to those of sites in a pair, which may be few of them.
    """
    a, b = F.col("value"), F.col("other")
    theirs = other_days.select("measure", F.col("site").alias("neighbour"), "date", F.col("value").alias("other")).join(pairs, ["measure", "neighbour"])
    bias = F.avg(a - b)
    correlation = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    constant = (F.min(a) == F.max(a)) | (F.min(b) == F.max(b))
    return (days.join(theirs, ["measure", "site", "date"])
            .groupBy("measure", "site", "neighbour", "distance")
            .agg(F.count("*").alias("days"), F.when(F.abs(bias) < NO_BIAS, 0.0).otherwise(bias).alias("bias"),
                 F.sqrt(F.avg((a - b) * (a - b))).alias("rmse"), F.when(~constant, correlation).alias("correlation")))
