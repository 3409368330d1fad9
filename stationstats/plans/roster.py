"""Province-roster jobs: the evolution and paired studies.

The province roster names, per measure and province, a long-record ('global')
station and a recent ('latest') station, each with its own period.  All roster
entries are processed in one plan: observations are joined to the roster on
station id with the entry's period as a range condition, and every result is
grouped by the roster keys, so the number of jobs does not grow with the roster.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rounding import rounded_mean, rounded_place, to_tenths
from ..model import FIRST_YEAR, FULL_RECORD, LAST_YEAR, MEASURES, STUDY_YEAR
from ..operators import trends
from ..operators.clean import CARD_COLUMNS, station_cards, union_sources
from ..operators.filters import complete_cases, in_period
from ..operators.rankings import rank_top
from ..operators.series import measure_value, roster_yearly, select_roster, yearly_aggregates
from ..session import fresh_path, output_root
from ..sources.sinks import materialize, publish, read_result, write_result
from ..sources.tables import read_table
from .common import observations, stations
from .sql import roster_yearly as roster_yearly_sql
from .sql import rounded_mean as rounded_mean_sql
from .sql import tenths, with_clean, yearly_long


def _roster(spark: SparkSession, data_dir: str, role: str | None = None,
            measure: str | None = None) -> DataFrame:
    r = read_table(spark, data_dir, "province_roster")
    if role is not None:
        r = r.filter(F.col("role") == role)
    if measure is not None:
        r = r.filter(F.col("measure") == measure)
    return r


def roster_station_cards(roster: DataFrame, clean_stations: DataFrame) -> DataFrame:
    """Card of each roster entry's station: ``measure, roster_state, role`` and the card."""
    return (roster.withColumnRenamed("state", "roster_state")
            .join(clean_stations.dropDuplicates(), "station_id", "inner")
            .select("measure", "roster_state", "role", *CARD_COLUMNS))


def entry_cards(roster: DataFrame, clean_stations: DataFrame) -> DataFrame:
    """One card per roster entry: ``measure, roster_state, role`` and the card.

    A code that several cards share takes the card of the entry's own province.  Entries
    without such a card are left out.
    """
    own = F.col("state").eqNullSafe(F.col("roster_state"))
    keys = ["measure", "roster_state", "role"]
    # An entry has as many cards as its code has stations.
    found = roster_station_cards(roster, clean_stations).distinct().groupBy(*keys).agg(
        F.count("*").alias("n"), F.min(F.struct((~own).alias("other"), *CARD_COLUMNS)).alias("card"))
    return found.filter("n = 1 OR NOT card.other").select(*keys, "card.*").drop("other")


def roster_daily(obs: DataFrame, roster: DataFrame) -> DataFrame:
    """Daily value of each roster entry's measure within its period, rounded to one place."""
    tagged = select_roster(obs, roster.withColumnRenamed("state", "roster_state"))
    value = F.round(measure_value(MEASURES), 1)
    return (tagged.select("measure", "roster_state", "station_id", "date", value.alias("value"))
            .filter(F.col("value").isNotNull()))


def evolution_station_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards of the roster stations of each measure and province; one card folder per entry."""
    cards = roster_station_cards(_roster(spark, data_dir), stations(spark, data_dir))
    return publish(cards, "evolution_station_cards", partition_by=["measure", "roster_state", "role"])


def evolution_recent_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily values of each measure at every province's recent roster station; one folder per entry."""
    daily = roster_daily(observations(spark, data_dir), _roster(spark, data_dir, role="latest"))
    # Daily rows grow with the observations, so they are written by the tasks that
    # computed them rather than funnelled into one task per entry.
    return publish(daily, "evolution_recent_daily", partition_by=["measure", "roster_state"], compact=False)


def global_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly aggregates of each long-record roster entry within its period (unpublished)."""
    return roster_yearly(observations(spark, data_dir), _roster(spark, data_dir, role="global"), MEASURES)


def evolution_global_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly aggregates of each measure at every province's long-record station; one folder per entry."""
    yearly = global_yearly(spark, data_dir).select("measure", "roster_state", "station_id", "year", "value")
    return publish(yearly, "evolution_global_yearly", partition_by=["measure", "roster_state"])


def evolution_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend of each measure's yearly aggregate at every province's long-record station."""
    keys = ("measure", "roster_state", "station_id")
    fit = trends.station_trends(global_yearly(spark, data_dir), keys=keys).select(*keys, "beta_1", "beta_0")
    return publish(fit, "evolution_trends", partition_by=["measure", "roster_state"])


def ranked_changes(obs: DataFrame, roster: DataFrame, clean_stations: DataFrame, n: int = 5,
                   fit: DataFrame | None = None) -> DataFrame:
    """The largest and smallest fitted changes per measure among the long-record roster stations.

    Each entry is fitted on its own roster period, but the change always spans the
    full record and the baseline is the station's mean over the full record.  Each entry
    has one card (see :func:`entry_cards`) and so takes one rank.  Returns ``measure,
    direction, top, roster_state`` and the card with ``inc, inc_perc, baseline`` rounded
    to one place.
    """
    keys = ("measure", "roster_state", "station_id")
    if fit is None:
        fit = trends.station_trends(roster_yearly(obs, roster, MEASURES), keys=keys)
    full = yearly_aggregates(obs.join(roster.select("station_id").dropDuplicates(), "station_id", "left_semi"),
                             MEASURES, FULL_RECORD)
    base = trends.yearly_baseline(full).select("station_id", "measure", "baseline")
    inc = F.col("beta_1") * float(LAST_YEAR - FIRST_YEAR)
    changes = (fit.filter(F.col("beta_1").isNotNull())
               .join(base, ["station_id", "measure"], "inner")
               .select(*keys, inc.alias("inc"),
                       F.when(F.col("baseline") != 0, inc * 100.0 / F.col("baseline")).alias("inc_perc"),
                       "baseline"))
    rounded = changes.select(*keys, *[rounded_place(F.col(c)).alias(c) for c in ("inc", "inc_perc", "baseline")])
    cards = entry_cards(roster.filter(F.col("role") == "global"), clean_stations).drop("role")
    carded = rounded.join(cards, list(keys))
    ties = [F.col("station_id").asc(), F.col("roster_state").asc()]
    high, low = (rank_top(carded, [order, *ties], n, within=["measure"]) for order in (F.col("inc").desc(), F.col("inc").asc()))
    both = high.withColumn("direction", F.lit("highest")).unionByName(low.withColumn("direction", F.lit("lowest")))
    return both.select("measure", "direction", "top", "roster_state", *CARD_COLUMNS, "inc", "inc_perc", "baseline")


@dataclass(frozen=True)
class EvolutionPaths:
    """Where the parts of the evolution study are written."""

    cards: str
    daily: str
    yearly: str
    trends: str
    changes: str

    @staticmethod
    def under(root: str) -> "EvolutionPaths":
        """One folder per part under ``root``."""
        return EvolutionPaths(*[f"{root.rstrip('/')}/{f.name}" for f in fields(EvolutionPaths)])


def write_evolution(spark: SparkSession, data_dir: str, paths: EvolutionPaths) -> None:
    """Write all parts of the evolution study under ``paths``, each partitioned by measure.

    The parts are the entries' cards, the recent stations' days, the long-record stations'
    years, their trends and the ranked changes.  None of the folders may exist yet.
    """
    obs, roster, clean = observations(spark, data_dir), _roster(spark, data_dir), stations(spark, data_dir)
    keys = ("measure", "roster_state", "station_id")
    long_record = roster.filter(F.col("role") == "global")

    def write(df: DataFrame, path: str) -> DataFrame:
        return read_result(df, write_result(df, path, ["measure"], compact=False))

    write(entry_cards(roster, clean), paths.cards)
    write(roster_daily(obs, roster.filter(F.col("role") == "latest")), paths.daily)
    # Later parts read the written ones.
    yearly = write(roster_yearly(obs, long_record, MEASURES).select(*keys, "year", "value", "value_exact"), paths.yearly)
    fit = write(trends.station_trends(yearly, keys=keys), paths.trends)
    write(ranked_changes(obs, long_record, clean, fit=fit), paths.changes)


def evolution_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked fitted changes of the long-record roster stations, after writing all parts of the study.

    The parts lie in ``cards``, ``daily``, ``yearly``, ``trends`` and ``changes`` beside the
    returned table's files; :func:`write_evolution` takes other paths.
    """
    paths = EvolutionPaths.under(fresh_path(output_root(spark), "evolution"))
    write_evolution(spark, data_dir, paths)
    return spark.read.parquet(paths.changes).select("measure", "direction", "top", "roster_state", *CARD_COLUMNS, "inc", "inc_perc", "baseline")


def evolution_parts(obs: DataFrame, roster: DataFrame, clean_stations: DataFrame) -> DataFrame:
    """All parts of the evolution study as one table, told apart by ``part``.

    Columns a part has no use for are null.  The parts are ``card`` (one row per roster
    entry), ``daily`` (the recent station's days), ``yearly`` (the long-record station's
    years), ``trend`` (their fitted line) and ``change`` (the ranked fitted changes).
    """
    keys = ("measure", "roster_state", "station_id")
    long_record = roster.filter(F.col("role") == "global")
    # The trends and the changes are both computed from the years, so those are stored.
    yearly = materialize(roster_yearly(obs, long_record, MEASURES), "evolution_yearly")
    fit = materialize(trends.station_trends(yearly, keys=keys), "evolution_trends")
    parts = {
        "card": entry_cards(roster, clean_stations),
        "daily": roster_daily(obs, roster.filter(F.col("role") == "latest")),
        "yearly": yearly.select(*keys, "year", "value"),
        "trend": fit.select(*keys, "beta_1", "beta_0"),
        "change": ranked_changes(obs, long_record, clean_stations, fit=fit),
    }
    tagged = [df.withColumn("part", F.lit(part)) for part, df in parts.items()]
    return union_sources(*tagged).select(
        "part", "measure", "roster_state", "role", *CARD_COLUMNS, "date", "year", "value", "beta_1", "beta_0",
        "direction", "top", "inc", "inc_perc", "baseline")


def evolution_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The evolution study: per measure and province, the entry cards, the recent station's
    daily series, the long-record station's yearly series and trend, and the five largest
    and smallest fitted changes per measure; see :func:`evolution_parts`."""
    parts = evolution_parts(observations(spark, data_dir), _roster(spark, data_dir), stations(spark, data_dir))
    return publish(parts, "evolution_study", partition_by=["part", "measure"], compact=False)


def _paired_rows(obs: DataFrame, roster: DataFrame) -> DataFrame:
    tagged = select_roster(complete_cases(obs, ["prec", "press_max"]),
                           roster.withColumnRenamed("state", "roster_state"))
    return tagged


def paired_daily_series(obs: DataFrame, roster: DataFrame) -> DataFrame:
    """Daily precipitation and pressure side by side at each roster entry, over days with both."""
    return _paired_rows(obs, roster).select(
        "roster_state", "station_id", "date", F.round("prec", 1).alias("prec_daily_sum"),
        F.round("press_max", 1).alias("press_daily_avg"))


def paired_yearly_series(obs: DataFrame, roster: DataFrame) -> DataFrame:
    """Yearly precipitation total and mean pressure at each roster entry, over days with both."""
    p, q = to_tenths(F.col("prec")), to_tenths(F.col("press_max"))
    return (_paired_rows(obs, roster)
            .groupBy("roster_state", "station_id", F.year("date").alias("year"))
            .agg(F.sum(p).alias("_ps"), F.sum(q).alias("_qs"), F.count(q).alias("_n"))
            .select("roster_state", "station_id", F.col("year").cast("int").alias("year"),
                    (F.col("_ps") / 10.0).alias("prec_yearly_sum"),
                    rounded_mean(F.col("_qs"), F.col("_n")).alias("press_yearly_avg")))


def paired_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily precipitation and pressure at each province's recent pressure-roster station;
    one result folder per province."""
    daily = paired_daily_series(observations(spark, data_dir),
                                _roster(spark, data_dir, role="latest", measure="press"))
    return publish(daily, "paired_daily", partition_by=["roster_state"], compact=False)


def paired_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly precipitation and mean pressure at each province's long-record pressure-roster station;
    one result folder per province."""
    yearly = paired_yearly_series(observations(spark, data_dir),
                                  _roster(spark, data_dir, role="global", measure="press"))
    return publish(yearly, "paired_yearly", partition_by=["roster_state"])


def paired_table(obs: DataFrame, roster: DataFrame, clean_stations: DataFrame) -> DataFrame:
    """Precipitation and pressure side by side per province, with the card of each entry's station.

    ``roster`` holds the pressure entries.  One table: ``series`` is 'daily' (recent station, one row per day) or 'yearly'
    (long-record station, one row per year, ``date`` null), followed by the station
    card and the two values.
    """
    cards = entry_cards(roster, clean_stations).drop("measure")
    daily = paired_daily_series(obs, roster.filter(F.col("role") == "latest")).select(
        F.lit("daily").alias("series"), F.lit("latest").alias("role"), "roster_state", "station_id", "date",
        F.year("date").alias("year"), F.col("prec_daily_sum").alias("prec"),
        F.col("press_daily_avg").alias("press"))
    yearly = paired_yearly_series(obs, roster.filter(F.col("role") == "global")).select(
        F.lit("yearly").alias("series"), F.lit("global").alias("role"), "roster_state", "station_id",
        F.lit(None).cast("date").alias("date"), "year", F.col("prec_yearly_sum").alias("prec"),
        F.col("press_yearly_avg").alias("press"))
    both = daily.unionByName(yearly).join(cards, ["roster_state", "role", "station_id"], "left")
    return both.select("series", "roster_state", "role", *CARD_COLUMNS, "date", "year", "prec", "press")


def paired_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The paired series of every province, one folder each; see :func:`paired_table`."""
    table = paired_table(observations(spark, data_dir), _roster(spark, data_dir, measure="press"), stations(spark, data_dir))
    return publish(table, "paired_study", partition_by=["roster_state"], compact=False)


def select_stations(obs: DataFrame, clean_stations: DataFrame) -> DataFrame:
    """The station with the most days per measure, province and role: ``measure, state, role, station_id, start_date, end_date, days``.

    'global' looks at the full record and 'latest' at the study year.  The roster studies
    look stations up by their code alone, so codes that several cards share are no
    candidates; neither are stations without a province.  Copies of a day count once, and
    equal counts go to the smallest code.
    """
    cards = station_cards(clean_stations).groupBy("station_id").agg(F.count("*").alias("n"), F.max("state").alias("state")).filter(
        "n = 1 AND state IS NOT NULL").drop("n")
    days = in_period(obs, FULL_RECORD).groupBy("station_id", "date").agg(
        *[F.bool_or(F.col(m.column).isNotNull()).alias(m.label) for m in MEASURES])
    roles = {"global": F.lit(True), "latest": F.year("date") == STUDY_YEAR}
    choices = [(m.label, role, F.when(inside & F.col(m.label), F.col("date"))) for m in MEASURES for role, inside in roles.items()]
    spans = days.groupBy("station_id").agg(*[F.struct(F.min(d).alias("start_date"), F.max(d).alias("end_date"), F.count(d).alias("days"))
                                             .alias(f"{label}__{role}") for label, role, d in choices])
    entries = F.array(*[F.struct(F.lit(label).alias("measure"), F.lit(role).alias("role"), F.col(f"{label}__{role}").alias("span"))
                        for label, role, _ in choices])
    found = (spans.select("station_id", F.explode(entries).alias("e")).select("station_id", "e.measure", "e.role", "e.span.*")
             .filter("days > 0").join(cards, "station_id"))
    best = rank_top(found, [F.col("days").desc(), F.col("station_id").asc()], 1, within=["measure", "state", "role"])
    return best.select("measure", "state", "role", "station_id", "start_date", "end_date", "days")


def roster_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """A roster chosen from the records; also written in the layout that the roster studies read."""
    chosen = materialize(select_stations(observations(spark, data_dir), stations(spark, data_dir)), "roster_selection")
    publish(chosen.drop("days"), "province_roster")
    return chosen


# Cards of every roster entry's station.
EVOLUTION_STATION_CARDS_SQL = with_clean("""
SELECT r.measure, r.state AS roster_state, r.role, s.station_id, s.station_name, s.state, s.lat_dms, s.long_dms,
       s.altitude
FROM province_roster r JOIN (SELECT DISTINCT * FROM stations) s ON r.station_id = s.station_id""")

# Daily values at the recent stations.
EVOLUTION_RECENT_DAILY_SQL = with_clean(f"""
SELECT * FROM (
  SELECT r.measure, r.state AS roster_state, o.station_id, o.date,
         round(CASE r.measure {' '.join(f"WHEN '{m.label}' THEN CAST(o.{m.column} AS DOUBLE)" for m in MEASURES)} END, 1)
           AS value
  FROM obs o JOIN province_roster r ON o.station_id = r.station_id AND o.date BETWEEN r.start_date AND r.end_date
  WHERE r.role = 'latest')
WHERE value IS NOT NULL""")

# Yearly aggregates at the long-record stations.
EVOLUTION_GLOBAL_YEARLY_SQL = with_clean(f""", ry AS ({roster_yearly_sql('global')})
SELECT measure, roster_state, station_id, year, value FROM ry""")

# Trends at the long-record stations.
EVOLUTION_TRENDS_SQL = with_clean(f""", ry AS ({roster_yearly_sql('global')})
SELECT measure, roster_state, station_id,
       CASE WHEN count(*) >= 2 THEN regr_slope(value_exact, year) END AS beta_1,
       CASE WHEN count(*) >= 2 THEN regr_intercept(value_exact, year) END AS beta_0
FROM ry GROUP BY measure, roster_state, station_id""")

_PAIRED = """
  SELECT r.state AS roster_state, o.station_id, o.date, o.prec, o.press_max
  FROM obs o JOIN province_roster r ON o.station_id = r.station_id AND o.date BETWEEN r.start_date AND r.end_date
  WHERE r.measure = 'press' AND r.role = '{role}' AND o.prec IS NOT NULL AND o.press_max IS NOT NULL"""

# Daily precipitation and pressure at the recent pressure stations.
PAIRED_DAILY_SQL = with_clean(f"""
SELECT roster_state, station_id, date, round(prec, 1) AS prec_daily_sum, round(press_max, 1) AS press_daily_avg
FROM ({_PAIRED.format(role='latest')})""")

# Yearly precipitation and pressure at the long-record pressure stations.
PAIRED_YEARLY_SQL = with_clean(f"""
SELECT roster_state, station_id, CAST(year(date) AS INTEGER) AS year,
       CAST(sum({tenths('prec')}) AS BIGINT) / 10.0::DOUBLE AS prec_yearly_sum,
       {rounded_mean_sql(f"sum({tenths('press_max')})", 'count(*)')} AS press_yearly_avg
FROM ({_PAIRED.format(role='global')})
GROUP BY roster_state, station_id, year(date)""")


def _place(x: str) -> str:
    return f"(sign({x}) * floor(abs({x}) * 10 + 0.5 + 1e-5) / 10.0::DOUBLE + 0.0::DOUBLE)"


# Ranked fitted changes of the long-record stations, each entry with one card.
EVOLUTION_CHANGES_SQL = with_clean(f""", ry AS ({roster_yearly_sql('global')}), yearly AS ({yearly_long()}),
fit AS (SELECT measure, roster_state, station_id, 51 * regr_slope(value_exact, year) AS inc FROM ry GROUP BY ALL HAVING count(*) >= 2),
base AS (SELECT station_id, measure, CAST(avg(CAST(value_exact AS DECIMAL(30,12))) AS DOUBLE) AS baseline
         FROM yearly WHERE year BETWEEN 1973 AND 2024 GROUP BY ALL),
cards AS (SELECT DISTINCT station_id, station_name, state, lat_dms, long_dms, altitude FROM stations),
entries AS (SELECT f.measure, f.roster_state, c.*, {_place('f.inc')} AS inc,
                   CASE WHEN b.baseline <> 0 THEN {_place('(100 * f.inc / b.baseline)')} END AS inc_perc, {_place('b.baseline')} AS baseline
            FROM fit f JOIN base b ON f.station_id = b.station_id AND f.measure = b.measure JOIN cards c ON c.station_id = f.station_id
            WHERE c.state = f.roster_state OR (SELECT count(*) FROM cards d WHERE d.station_id = c.station_id) = 1)
SELECT measure, direction, top, roster_state, station_id, station_name, state, lat_dms, long_dms, altitude, inc, inc_perc, baseline FROM (
  SELECT 'highest' AS direction, *, row_number() OVER (PARTITION BY measure ORDER BY inc DESC, station_id, roster_state) AS top FROM entries
  UNION ALL
  SELECT 'lowest' AS direction, *, row_number() OVER (PARTITION BY measure ORDER BY inc, station_id, roster_state) AS top FROM entries)
WHERE top <= 5""")

_REPORTED = "\nUNION\n".join(f"SELECT station_id, '{m.label}' AS measure, date FROM obs WHERE {m.column} IS NOT NULL" for m in MEASURES)

# The station with the most days per measure, province and role.
ROSTER_SELECTION_SQL = with_clean(f""", cards AS (SELECT DISTINCT station_id, station_name, state, lat_dms, long_dms, altitude FROM stations),
single AS (SELECT station_id, any_value(state) AS state FROM cards GROUP BY station_id HAVING count(*) = 1 AND any_value(state) IS NOT NULL),
days AS ({_REPORTED}),
roles AS (SELECT *, 'global' AS role FROM days WHERE year(date) BETWEEN 1973 AND 2024
          UNION ALL SELECT *, 'latest' FROM days WHERE year(date) = 2024),
spans AS (SELECT measure, state, role, station_id, min(date) AS start_date, max(date) AS end_date, count(*) AS days
          FROM roles JOIN single USING (station_id) GROUP BY ALL)
SELECT * EXCLUDE (r) FROM (SELECT *, row_number() OVER (PARTITION BY measure, state, role ORDER BY days DESC, station_id) AS r FROM spans)
WHERE r = 1""")
