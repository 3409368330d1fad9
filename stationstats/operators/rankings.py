"""Top-k rankings of stations and provinces, and the named-condition counts.

Ranks are 1-based ``top`` columns numbered by ``row_number`` over a window
ordered by the ranked value and then by the key, so ties always resolve the
same way.  A limit is the feature here: Spark plans ``row_number() <= n`` per
group as a ``WindowGroupLimit`` that trims each task's rows before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..model import CONDITION_PRESETS, Measure, Period, Preset
from .clean import CARD_COLUMNS
from .filters import in_period, ranges_condition
from .series import per_station, station_summary, with_station


def rank_top(df: DataFrame, order: Sequence[Column], n: int,
             within: Sequence[str] = ()) -> DataFrame:
    """Keep the first ``n`` rows by ``order`` (per ``within`` group) and number them ``top``.

    Without groups the rows are limited first (a top-k per task, then a merge of k
    rows each), so only ``n`` rows ever meet in one partition to be numbered.
    """
    if not within:
        df = df.orderBy(*order).limit(n)
        w = Window.orderBy(*order)
        return df.withColumn("top", F.row_number().over(w).cast("long"))
    w = Window.partitionBy(*within).orderBy(*order)
    return df.withColumn("top", F.row_number().over(w).cast("long")).filter(F.col("top") <= n)


def _direction(c: Column, highest: bool) -> Column:
    return c.desc_nulls_last() if highest else c.asc_nulls_last()


def top_stations(obs: DataFrame, stations: DataFrame, measure: Measure, period: Period | None = None,
                 n: int = 10, highest: bool = True) -> DataFrame:
    """Stations ranked by their rounded aggregate of one measure over a period.

    Returns the card, ``{label}_{agg}`` and ``top``; ties go to the lower station id.
    """
    col = f"{measure.label}_{measure.agg}"
    summary = station_summary(obs, stations, measure, period).select(*CARD_COLUMNS, col)
    return rank_top(summary, [_direction(F.col(col), highest), F.col("station_id").asc(),
                              F.col("state").asc()], n)


def _unpivot_counts(wide: DataFrame, keys: Sequence[str], presets: Sequence[Preset],
                    value: str) -> DataFrame:
    parts = ", ".join(f"'{p.name}', `{p.name}`" for p in presets)
    return wide.select(*keys, F.expr(f"stack({len(presets)}, {parts}) AS (preset, {value})"))


def condition_counts_by_state(obs: DataFrame, presets: Sequence[Preset] = CONDITION_PRESETS,
                              period: Period | None = None) -> DataFrame:
    """Matching rows (station-days, copies counted) per preset and observation state.

    One scan evaluates every preset with ``count_if``; the wide per-state result is
    unpivoted and states without a match are dropped.
    """
    sel = in_period(obs, period)
    wide = sel.groupBy("state").agg(*[F.count_if(ranges_condition(p.ranges)).alias(p.name) for p in presets])
    return (_unpivot_counts(wide, ["state"], presets, "days_with_conds")
            .filter(F.col("days_with_conds") > 0))


def top_states_by_conditions(obs: DataFrame, presets: Sequence[Preset] = CONDITION_PRESETS,
                             period: Period | None = None, n: int = 10, highest: bool = True) -> DataFrame:
    """Per preset, the provinces with the most (or fewest) matching station-days.

    Returns ``preset, state, days_with_conds, top``; ties go to the state that sorts first.
    """
    counts = condition_counts_by_state(obs, presets, period)
    return rank_top(counts, [_direction(F.col("days_with_conds"), highest), F.col("state").asc_nulls_first()],
                    n, within=["preset"]).select("preset", "state", "days_with_conds", "top")


def top_stations_by_conditions(obs: DataFrame, stations: DataFrame,
                               presets: Sequence[Preset] = CONDITION_PRESETS,
                               period: Period | None = None, n: int = 10, highest: bool = True) -> DataFrame:
    """Per preset, the stations with the most (or fewest) distinct matching dates, with cards."""
    # One row per station, province and preset, with its dates, meets the station list.
    dates = condition_days(obs, presets, period).groupBy("preset", "station_id", "state").agg(F.collect_set("date").alias("dates"))
    days = F.size(F.array_distinct(F.flatten(F.collect_list("dates")))).cast("long").alias("days_with_conds")
    cards = stations.select(*CARD_COLUMNS).dropDuplicates()
    ranked = with_station(per_station(dates, stations, ["preset"], [days]), cards)
    return rank_top(ranked, [_direction(F.col("days_with_conds"), highest), F.col("station_id").asc(),
                             F.col("state").asc_nulls_first()], n, within=["preset"])


def condition_days(obs: DataFrame, presets: Sequence[Preset] = CONDITION_PRESETS,
                   period: Period | None = None) -> DataFrame:
    """One row per matching observation row and preset: ``preset, station_id, state, date``.

    The presets are evaluated in one pass; each row is repeated once per preset it
    meets, which is bounded by the number of presets.
    """
    sel = in_period(obs, period)
    matched = F.filter(
        F.array(*[F.when(ranges_condition(p.ranges), F.lit(p.name)) for p in presets]),
        lambda x: x.isNotNull())
    return sel.select(F.explode(matched).alias("preset"), "station_id", "state", "date")


def condition_days_by_station_year(obs: DataFrame, presets: Sequence[Preset] = CONDITION_PRESETS,
                                   period: Period | None = None) -> DataFrame:
    """Per preset, station and year: matching rows (copies counted) and distinct matching dates.

    Rows are first counted per date, so the second aggregate sees one row per
    distinct matching date and both steps combine partial results before shuffling.
    """
    per_date = (condition_days(obs, presets, period)
                .groupBy("preset", "station_id", "date").agg(F.count(F.lit(1)).alias("_rows")))
    return (per_date.groupBy("preset", "station_id", F.year("date").alias("year"))
            .agg(F.sum("_rows").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("days")))


def top_trend_changes(changes: DataFrame, stations: DataFrame, n: int = 5, highest: bool = True,
                      within: Sequence[str] = ("measure",), label: str | None = None,
                      carry: Sequence[str] = ()) -> DataFrame:
    """Rank fitted changes by the rounded ``inc``, with cards.

    ``changes`` has ``station_id, inc, inc_perc, baseline`` and the ``within`` keys;
    ``carry`` columns are passed through.
    ``inc``, ``inc_perc`` and the baseline are rounded to one place; the baseline is
    named ``global_{label}_yearly_avg`` when ``label`` is given.
    """
    base = f"global_{label}_yearly_avg" if label else "baseline"
    own = [c for c in ("own_state",) if c in changes.columns]
    rounded = changes.select(
        *within, *carry, "station_id", *own, F.round("inc", 1).alias("inc"), F.round("inc_perc", 1).alias("inc_perc"),
        F.round("baseline", 1).alias(base))
    cards = stations.select(*CARD_COLUMNS).dropDuplicates()
    ranked = with_station(rounded, cards)
    return rank_top(ranked, [_direction(F.col("inc"), highest), F.col("station_id").asc(),
                             F.col("state").asc_nulls_first()], n, within=list(within))
