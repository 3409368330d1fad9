"""Monthly, yearly and per-period aggregates of the clean observations.

Every aggregate of a one-decimal measure is computed from exact integer tenths
(see :mod:`stationstats.functions.rounding`), so results do not depend on the
order in which partial sums are combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.rounding import rounded_aggregate, rounded_mean, to_tenths, unrounded_aggregate
from ..model import MEASURES, PREC, TEMP, Measure, Period
from .clean import CARD_COLUMNS
from .filters import complete_cases, in_period


def climograph(obs: DataFrame, year: int, ids: DataFrame | Sequence[str] | None = None) -> DataFrame:
    """Monthly mean temperature and total precipitation of each station in one year.

    Only days where both measures are present count, for both values; months with no
    such day are absent.  ``ids`` (a list, or a DataFrame with ``station_id``) limits
    the stations.  Returns ``station_id, month, temp_monthly_avg, prec_monthly_sum``.
    """
    sel = complete_cases(in_period(obs, Period.year(year)), ["temp", "prec"])
    if isinstance(ids, DataFrame):
        sel = sel.join(ids.select("station_id").dropDuplicates(), "station_id", "left_semi")
    elif ids is not None:
        sel = sel.filter(F.col("station_id").isin(list(ids)))
    t, p = to_tenths(F.col("temp")), to_tenths(F.col("prec"))
    return (sel.groupBy("station_id", F.month("date").alias("month"))
            .agg(F.sum(t).alias("_ts"), F.count(t).alias("_n"), F.sum(p).alias("_ps"))
            .select("station_id", "month",
                    rounded_mean(F.col("_ts"), F.col("_n")).alias("temp_monthly_avg"),
                    (F.col("_ps") / 10.0).alias("prec_monthly_sum")))


def _measure_aggs(m: Measure, value: Column | None = None) -> list[Column]:
    t = to_tenths(F.col(m.column) if value is None else value)
    aggs = [F.sum(t).alias(f"{m.label}__s"), F.count(t).alias(f"{m.label}__n")]
    aggs.append((F.min(t) if m.agg == "min" else F.lit(None).cast("long")).alias(f"{m.label}__lo"))
    aggs.append((F.max(t) if m.agg == "max" else F.lit(None).cast("long")).alias(f"{m.label}__hi"))
    return aggs


def _stack(measures: Sequence[Measure]) -> Column:
    parts = ", ".join(f"'{m.label}', `{m.label}__s`, `{m.label}__n`, `{m.label}__lo`, `{m.label}__hi`"
                      for m in measures)
    return F.expr(f"stack({len(measures)}, {parts}) AS (measure, tenth_sum, n, lo, hi)")


def yearly_aggregates(obs: DataFrame, measures: Sequence[Measure] = MEASURES,
                      period: Period | None = None,
                      by: Sequence[str] = ("station_id",)) -> DataFrame:
    """Station-year aggregates of several measures in one pass, in long form.

    One grouped aggregate over ``by + year`` computes every measure's tenth sum and
    count (and min/max where needed), then ``stack`` unpivots the small result.
    Returns ``by..., year, measure, tenth_sum, n, lo, hi, value, value_exact`` where
    ``value`` is rounded to one place and ``value_exact`` is unrounded; a measure with
    no value in a year gives no row.
    """
    aggs = [a for m in measures for a in _measure_aggs(m)]
    wide = in_period(obs, period).groupBy(*by, F.year("date").alias("year")).agg(*aggs)
    long = wide.select(*by, "year", _stack(measures)).filter(F.col("n") > 0)
    return with_values(long, measures)


def with_values(long: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Add the rounded and unrounded aggregate of each row's measure."""
    rounded = None
    exact = None
    s, n, lo, hi = F.col("tenth_sum"), F.col("n"), F.col("lo"), F.col("hi")
    for m in measures:
        is_m = F.col("measure") == F.lit(m.label)
        r = rounded_aggregate(m.agg, s, n, lo, hi)
        e = unrounded_aggregate(m.agg, s, n, lo, hi)
        rounded = F.when(is_m, r) if rounded is None else rounded.when(is_m, r)
        exact = F.when(is_m, e) if exact is None else exact.when(is_m, e)
    return long.withColumn("value", rounded).withColumn("value_exact", exact)


def yearly_series(obs: DataFrame, measures: Sequence[Measure] = MEASURES,
                  period: Period | None = None) -> DataFrame:
    """Yearly aggregate of each measure at each station → ``station_id, measure, year, value, days``."""
    return (yearly_aggregates(obs, measures, period)
            .select("station_id", "measure", "year", "value", F.col("n").alias("days")))


def yearly_series_wide(obs: DataFrame, measures: Sequence[Measure], period: Period | None = None,
                       ids: Sequence[str] | None = None) -> DataFrame:
    """Yearly aggregates over days where all measures are present, one column per measure
    (``{label}_yearly_{agg}``), as drawn next to each other in the paired charts."""
    sel = complete_cases(in_period(obs, period), [m.column for m in measures])
    if ids is not None:
        sel = sel.filter(F.col("station_id").isin(list(ids)))
    aggs = [a for m in measures for a in _measure_aggs(m)]
    wide = sel.groupBy("station_id", F.year("date").alias("year")).agg(*aggs)
    return wide.select("station_id", "year", *[
        rounded_aggregate(m.agg, F.col(f"{m.label}__s"), F.col(f"{m.label}__n"), F.col(f"{m.label}__lo"),
                          F.col(f"{m.label}__hi")).alias(f"{m.label}_yearly_{m.agg}") for m in measures])


def station_summary(obs: DataFrame, stations: DataFrame, measure: Measure,
                    period: Period | None = None, states: Sequence[str] | None = None) -> DataFrame:
    """One value per station over a period, rounded to one place, with its card.

    The optional ``states`` filter applies to the observation's own state.  Only one row
    per station and province meets the station table, and unlisted stations drop out.
    Returns the card columns, ``lat_dec``, ``long_dec`` and ``{label}_{agg}``.
    """
    sel = in_period(obs, period)
    if states is not None:
        sel = sel.filter(F.col("state").isin(list(states)))
    sums = sel.groupBy("station_id", "state").agg(*_measure_aggs(measure)).toDF("station_id", "state", "tenth_sum", "n", "lo", "hi")
    name = f"{measure.label}_{measure.agg}"
    value = rounded_aggregate(measure.agg, *[F.col(c) for c in ("tenth_sum", "n", "lo", "hi")])
    merged = per_station(sums, stations, totals=merged_sums()).select("station_id", "own_state", value.alias(name))
    cards = stations.select(*CARD_COLUMNS, "lat_dec", "long_dec").dropDuplicates()
    return with_station(merged.filter(F.col(name).isNotNull()), cards)


def merged_sums() -> list[Column]:
    """Totals of partial sums of tenths, counts and extremes."""
    return [F.sum("tenth_sum").alias("tenth_sum"), F.sum("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi")]


def per_station(parts: DataFrame, stations: DataFrame, keys: Sequence[str] = (),
                totals: Sequence[Column] = ()) -> DataFrame:
    """Merge partial results of ``station_id, state`` into one row per station and ``keys``.

    A code that has cards in several provinces stands for a station in each; there
    ``own_state`` is the province (empty for none), and :func:`with_station` joins only
    that province's card.  For all other codes ``own_state`` is null, and their results
    merge however an observation spells its province.
    """
    shared = (stations.groupBy("station_id").agg(F.count_distinct(F.coalesce("state", F.lit(""))).alias("_provinces"))
              .filter("_provinces > 1"))
    own = F.when(F.col("_provinces").isNotNull(), F.coalesce("state", F.lit("")))
    return parts.join(shared, "station_id", "left").groupBy("station_id", own.alias("own_state"), *keys).agg(*totals)


def with_station(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Inner equi-join on ``station_id``: results of stations not listed drop out.

    Results of :func:`per_station` carry ``own_state`` and meet only their own card.
    """
    if "own_state" not in df.columns:
        return stations.join(df, "station_id", "inner")
    own = F.col("own_state").isNull() | (F.col("own_state") == F.coalesce("state", F.lit("")))
    return stations.join(df.withColumnRenamed("station_id", "_id"), (F.col("station_id") == F.col("_id")) & own).drop("_id", "own_state")


def measure_value(measures: Sequence[Measure] = MEASURES, key: str = "measure") -> Column:
    """The clean column of the row's measure, chosen by the label in column ``key``."""
    expr = None
    for m in measures:
        cond = F.col(key) == F.lit(m.label)
        v = F.col(m.column).cast("double")
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    return expr


def select_roster(obs: DataFrame, roster: DataFrame) -> DataFrame:
    """Each roster station's observations within that entry's own period, tagged with the
    roster keys (every roster column except the station id is carried along).

    The roster holds one entry per measure, province and role, so it is a small
    dimension; Spark broadcasts it when its size is under the broadcast threshold
    and shuffles both sides otherwise.  The period is a residual range condition on
    the equi-join.
    """
    r = roster.withColumnRenamed("station_id", "_rid")
    cond = (obs["station_id"] == r["_rid"]) & obs["date"].between(r["start_date"], r["end_date"])
    return obs.join(r, cond, "inner").drop("_rid")


def roster_yearly(obs: DataFrame, roster: DataFrame, measures: Sequence[Measure] = MEASURES) -> DataFrame:
    """Yearly aggregate of each roster entry's own measure over its period.

    Returns ``measure, roster_state, role, station_id, year, tenth_sum, n, lo, hi,
    value, value_exact``.
    """
    tagged = select_roster(obs, roster.withColumnRenamed("state", "roster_state"))
    t = to_tenths(measure_value(measures))
    long = (tagged.groupBy("measure", "roster_state", "role", "station_id", F.year("date").alias("year"))
            .agg(F.sum(t).alias("tenth_sum"), F.count(t).alias("n"), F.min(t).alias("lo"),
                 F.max(t).alias("hi"))
            .filter(F.col("n") > 0))
    return with_values(long, measures)


__all__ = [
    "climograph", "yearly_aggregates", "yearly_series", "yearly_series_wide", "station_summary",
    "merged_sums", "per_station", "with_station", "measure_value", "select_roster", "roster_yearly", "TEMP", "PREC",
]
