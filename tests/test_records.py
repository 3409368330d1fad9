"""Records, spells, normals and roster cards on small made-up tables, against values worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from stationstats.model import MEASURES, Grid, Preset, Range
from stationstats.operators import normals, records
from stationstats.operators.clean import OBSERVATION_SCHEMA
from stationstats.plans import roster
from stationstats.plans.spatial import surface_table
from stationstats.sources.tables import read_table
from stationstats.streaming.current import CurrentPaths, read_current, update_current

CARD = "station_id string, station_name string, state string, lat_dms string, long_dms string, altitude int"


def day(text):
    return dt.date.fromisoformat(text)


def observed(spark, rows):
    """Clean observations with the given columns; all others are null."""
    names = OBSERVATION_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], OBSERVATION_SCHEMA)


def test_spells_cross_years_and_end_at_gaps(spark):
    dates = ["2023-12-30", "2023-12-31", "2024-01-01", "2024-01-01", "2024-01-03"]
    obs = observed(spark, [{"date": day(d), "station_id": "A", "state": s, "temp": 30.0} for d in dates for s in ("X", None)]
                   + [{"date": day("2024-01-02"), "station_id": "A", "state": "X", "temp": 10.0}])
    found = records.condition_spells(obs, [Preset("hot", (Range("temp", 25, None),))]).orderBy("state", "start_date").collect()
    assert [tuple(r)[2:] for r in found] == [(s, day(a), day(b), n) for s in (None, "X") for a, b, n in
                                             (("2023-12-30", "2024-01-01", 3), ("2024-01-03", "2024-01-03", 1))]


def test_quality_counts_each_kind_of_fault_once(spark):
    base = {"station_id": "A", "state": "X", "temp": 5.0}
    obs = observed(spark, [
        {**base, "date": day("2024-01-01")}, {**base, "date": day("2024-01-01")},  # a copy
        {**base, "date": day("2024-01-02")}, {**base, "date": day("2024-01-02"), "temp": None},  # contradictory
        {**base, "date": day("2024-01-03"), "temp_min": 9.0, "temp_max": 1.0, "wind_vel": 3.0, "wind_gust": 1.0},
        {**base, "date": day("2024-01-04"), "temp_min": 9.0}])
    assert [tuple(r) for r in records.record_quality(obs).collect()] == [("A", "X", 2024, 6, 4, 362, 2, 1, 1)]


def test_months_against_their_normal(spark):
    obs = observed(spark, [{"date": day(f"{y}-07-{d:02}"), "station_id": "A", "temp": t, "prec": 1.0}
                           for y, d, t in ((1991, 1, 20.0), (1991, 2, 22.0), (2020, 1, 25.0), (2021, 1, 30.0))])
    found = normals.month_anomalies(normals.month_values(normals.month_sums(obs))).orderBy("measure", "year").collect()
    assert [(r.measure, r.year, r.value, r.normal, r.normal_years, r.anomaly) for r in found] == [
        ("prec", 1991, 2.0, 1.5, 2, 0.5), ("prec", 2020, 1.0, 1.5, 2, -0.5), ("prec", 2021, 1.0, 1.5, 2, -0.5),
        ("temp", 1991, 21.0, 23.0, 2, -2.0), ("temp", 2020, 25.0, 23.0, 2, 2.0), ("temp", 2021, 30.0, 23.0, 2, 7.0)]


def test_months_travel_before_their_measures_are_split(spark, capsys):
    """No exchange deals rows out by measure, of which there are six times as many."""
    obs = observed(spark, [{"date": day("2000-07-01"), "station_id": "A", "temp": 1.0}])
    normals.month_anomalies(normals.month_values(normals.month_sums(obs))).explain()
    exchanges = [line for line in capsys.readouterr().out.splitlines() if "hashpartitioning" in line]
    assert exchanges and not any("measure" in line for line in exchanges)


@pytest.mark.parametrize("temps,rain,climate", [
    ([27.0] * 12, [5.0] * 12, "Af"), ([20.0] * 12, [0.0] * 12, "BWh"), ([-5.0] * 12, [1.0] * 12, "EF"),
    ([8, 9, 11, 13, 17, 21, 25, 25, 21, 17, 12, 9], [3, 3, 3, 2, 1, 0.5, 0.1, 0.2, 1, 3, 3, 3], "Csa"),
    ([-9, -7, -2, 5, 12, 16, 19, 18, 12, 6, -1, -6], [2.0] * 12, "Dfb")])
def test_climate_classes(spark, temps, rain, climate):
    obs = observed(spark, [{"date": dt.date(2020, m, 1), "station_id": "A", "temp": float(t), "prec": float(p)}
                           for m, (t, p) in enumerate(zip(temps, rain), 1)])
    assert [r.climate for r in normals.climate_classes(obs).collect()] == [climate]


def test_a_code_of_two_provinces_has_one_card_per_entry(spark):
    """Code 1 has cards in CADIZ and JAEN; JAEN's entries take the second, and no day or rank repeats."""
    days = [(y, m) for y in (2022, 2023, 2024) for m in (1, 2)]
    obs = observed(spark, [{"date": dt.date(y, m, 1), "station_id": "1", "state": "JAEN", "press_max": 1000.0 + y - 2022, "prec": 1.0}
                           for y, m in days])
    cards = spark.createDataFrame([("1", "N", s, "360000N", "050000W", 5) for s in ("CADIZ", "JAEN")], CARD)
    entries = spark.createDataFrame([("press", "JAEN", role, "1", day("2022-01-01"), day("2024-12-31")) for role in ("global", "latest")],
                                    "measure string, state string, role string, station_id string, start_date date, end_date date")
    paired = roster.paired_table(obs, entries, cards).collect()
    assert sorted((r.series, r.state, r.year) for r in paired) == sorted(
        [("daily", "JAEN", y) for y, _ in days] + [("yearly", "JAEN", y) for y in (2022, 2023, 2024)])
    parts = roster.evolution_parts(obs, entries, cards).collect()
    assert [(r.direction, r.top, r.state, r.inc) for r in parts if r.part == "change"] == [("highest", 1, "JAEN", 51.0), ("lowest", 1, "JAEN", 51.0)]
    assert sum(r.part == "card" for r in parts) == 2 and sum(r.part == "daily" for r in parts) == len(days)


def test_evolution_is_written_where_the_caller_says(spark, small_dir, tmp_path):
    paths = roster.EvolutionPaths.under(str(tmp_path / "study"))
    roster.write_evolution(spark, small_dir, paths)
    for path in (paths.cards, paths.daily, paths.yearly, paths.trends, paths.changes):
        assert spark.read.parquet(path).count() > 0


def test_selected_roster_serves_the_studies(spark, small_dir):
    given = read_table(spark, small_dir, "province_roster")
    obs = observed(spark, [{"date": day("2024-01-01"), "station_id": "A", **{m.column: 1 if m.label == "rel_hum" else 1.0 for m in MEASURES}}])
    cards = spark.createDataFrame([("A", "N", "JAEN", None, None, 5)], CARD)
    chosen = roster.select_stations(obs, cards).drop("days")
    assert chosen.select(given.columns).dtypes == given.dtypes
    assert roster.roster_daily(obs, chosen.filter("role = 'latest'")).count() == len(MEASURES)


def test_surfaces_fit_their_stations_on_land(spark):
    """A square island of 2 by 2 degrees, made up, with three stations on grid nodes."""
    sites = [("A", 0.0, 1.0, 10.0), ("B", 1.0, 1.0, 20.0), ("C", 1.0, 0.0, 30.0)]
    obs = observed(spark, [{"date": day("2024-01-01"), "station_id": i, "state": "JAEN", "temp": t} for i, _, _, t in sites])
    cards = spark.createDataFrame([(i, "N", "JAEN", None, None, 5, y, x) for i, x, y, _ in sites], f"{CARD}, lat_dec double, long_dec double")
    island = spark.createDataFrame([("i", 0, [-0.5, 1.5, 1.5, -0.5], [-0.5, -0.5, 1.5, 1.5])], "polygon_id string, ring int, lon array<double>, lat array<double>")
    grid = Grid("mainland", -1.0, 2.0, -1.0, 2.0, 4, 4)
    cells = {(r.lon, r.lat): r for r in surface_table(obs, cards, island, grids=[grid]).collect()}
    assert set(cells) == {(x, y) for x in (0.0, 1.0) for y in (0.0, 1.0)}
    assert all(cells[x, y].value == pytest.approx(t) for _, x, y, t in sites)
    assert (cells[0.0, 1.0].level, cells[1.0, 0.0].level) == (0, 255)


def test_current_days_do_not_depend_on_the_order_of_files(spark, small_dir, tmp_path):
    """Invented files: a revision read before the day it revises, a tie, a copy, and a body no encoding can hold."""
    specs = read_table(spark, small_dir, "field_specs")
    needed = [r[0] for r in specs.filter("provider = 'primary' AND kind = 'daily' AND required").select("field_id").collect()]

    def body(tmed, fecha="2024-01-01"):
        return json.dumps([{**dict.fromkeys(needed, "x"), "indicativo": "A", "fecha": fecha, "tmed": tmed}])

    files = [(1, body("old"), 1), (2, body("new"), 5), (3, body("late copy"), 2), (4, body("tie"), 5), (5, '[{"fecha": "\\ud800"}]', 9),
             (6, body("other", "2023-02-30"), 1)]
    for order in ([2, 5, 1, 4, 3, 6], [6, 3, 4, 1, 5, 2]):
        at = tmp_path / str(order[0])
        paths = CurrentPaths(f"{at}/landing", f"{at}/table", f"{at}/checkpoint")
        assert read_current(spark, paths).count() == 0
        for part in (order[:3], order[3:]):
            landed = [(i, "primary", "daily", str(i), b, dt.datetime(2024, 1, t)) for i, b, t in files if i in part]
            spark.createDataFrame(landed, "file_id long, provider string, kind string, path string, body string, landed_at timestamp") \
                .write.mode("append").parquet(paths.landing)
            update_current(spark, paths, specs, max_files_per_trigger=1)
        update_current(spark, paths, specs)
        assert sorted((r.fecha, r.tmed, r.file_id, r.versions) for r in read_current(spark, paths).collect()) == [
            ("2023-02-30", "other", 6, 1), ("2024-01-01", "tie", 4, 4)]
