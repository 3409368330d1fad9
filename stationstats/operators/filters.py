"""Period filters, complete-case and condition filters, station cards and daily series."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..model import Measure, Period, Range
from .clean import CARD_COLUMNS


def period_condition(period: Period, date_col: str = "date") -> Column:
    """An inclusive date range as a plain range predicate, which reaches the Parquet scan
    (a ``year(date) = y`` predicate would not)."""
    return F.col(date_col).between(F.lit(period.start), F.lit(period.end))


def in_period(obs: DataFrame, period: Period | None, date_col: str = "date") -> DataFrame:
    """Keep the rows dated within ``period``; ``None`` keeps everything.

    When the table carries its ``year`` partition column, the years of the period are
    filtered too, so a year-partitioned table is pruned to those folders.
    """
    if period is None:
        return obs
    cond = period_condition(period, date_col)
    if "year" in obs.columns:
        cond = cond & F.col("year").between(period.start.year, period.end.year)
    return obs.filter(cond)


def complete_cases(obs: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop a row when any of ``columns`` is null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return obs.filter(cond)


def range_condition(r: Range) -> Column:
    """A closed range on one column; null never matches."""
    c = F.col(r.column)
    cond = c.isNotNull()
    if r.lo is not None:
        cond = cond & (c >= F.lit(float(r.lo)))
    if r.hi is not None:
        cond = cond & (c <= F.lit(float(r.hi)))
    return cond


def ranges_condition(ranges: Sequence[Range]) -> Column:
    """All ranges hold on the same row."""
    cond = F.lit(True)
    for r in ranges:
        cond = cond & range_condition(r)
    return cond


def matching_days(obs: DataFrame, ranges: Sequence[Range]) -> DataFrame:
    """Rows inside every closed range."""
    return obs.filter(ranges_condition(ranges))


def station_info(stations: DataFrame, ids: DataFrame | Sequence[str] | None = None) -> DataFrame:
    """Distinct identity cards of the given stations (all stations when ``ids`` is None).

    ``ids`` may be a list or a DataFrame with a ``station_id`` column; a DataFrame is
    matched with a semi join, so any number of ids works.
    """
    cards = stations.select(*CARD_COLUMNS).dropDuplicates()
    if ids is None:
        return cards
    if isinstance(ids, DataFrame):
        return cards.join(ids.select("station_id").dropDuplicates(), "station_id", "left_semi")
    return cards.filter(F.col("station_id").isin(list(ids)))


def daily_series(obs: DataFrame, measures: Sequence[Measure], period: Period | None = None,
                 ids: Sequence[str] | None = None) -> DataFrame:
    """Per-day values of several measures, rounded to one place, over days where all are present.

    Nothing is aggregated: the aggregate of each measure only names its column
    (``{label}_daily_{agg}``).  Returns ``station_id, date`` and one column per measure.
    """
    sel = in_period(obs, period)
    if ids is not None:
        sel = sel.filter(F.col("station_id").isin(list(ids)))
    sel = complete_cases(sel, [m.column for m in measures])
    return sel.select("station_id", "date",
                      *[F.round(F.col(m.column).cast("double"), 1).alias(f"{m.label}_daily_{m.agg}")
                        for m in measures])
