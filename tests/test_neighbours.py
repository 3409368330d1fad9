"""Stations against their neighbours and the drought index, on small made-up tables and against plain restatements."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck_frame
from stationstats.functions.distributions import gamma_probability
from stationstats.model import PREC, TEMP
from stationstats.operators import neighbours, normals
from stationstats.operators.clean import OBSERVATION_SCHEMA
from stationstats.plans import neighbours as jobs
from stationstats.sources.sinks import materialize

CARD = "station_id string, state string, long_dec double, lat_dec double"


def observed(spark, rows):
    """Clean observations with the given columns; all others are null."""
    names = OBSERVATION_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], OBSERVATION_SCHEMA)


def test_neighbours_equal_a_full_comparison(spark):
    """Crowded and lonely sites, some on a lattice so that distances tie, one code in two provinces."""
    rng = random.Random(3)
    places = [(f"L{i:02}", "X", i % 6 * 0.25, i // 6 * 0.25) for i in range(36)]
    places += [(f"C{i:02}", "X", 10 + rng.random() / 50, 40 + rng.random() / 50) for i in range(40)]
    places += [("FAR", "X", -170.0, -80.0), ("TWO", "X", 3.0, 3.0), ("TWO", "Y", 3.0, 3.5), ("SEA", "X", None, 1.0)]
    stations = spark.createDataFrame(places, CARD)
    obs = observed(spark, [{"date": dt.date(2024, 1, 1), "station_id": i, "state": s, "temp": 1.0} for i, s, *_ in places])
    days = neighbours.day_values(obs, stations, [TEMP])
    got = {}
    for r in neighbours.nearest_neighbours(days, stations, 4).collect():
        got.setdefault(tuple(r.site), set()).add(tuple(r.neighbour))
    placed = [p for p in places if p[2] is not None]
    distance = lambda a, b: round(math.hypot(a[2] - b[2], a[3] - b[3]) * 1e9)
    assert got == {a[:2]: {b[:2] for b in sorted((b for b in placed if b != a), key=lambda b: (distance(a, b), b))[:4]} for a in placed}


def test_missing_days_come_from_neighbours(spark):
    stations = spark.createDataFrame([("A", "X", 0.0, 0.0), ("B", "X", 1.0, 0.0), ("C", None, 2.0, 0.0)], CARD)
    rows = [("A", 1, 10.0, 2.0), ("A", 1, 12.0, None), ("A", 4, 13.0, 4.0), ("B", 1, 20.0, 0.0), ("B", 2, 24.0, 6.0), ("C", 2, 5.0, 0.0)]
    obs = observed(spark, [{"date": dt.date(2024, 1, d), "station_id": i, "state": None if i == "C" else "X", "temp": t, "prec": p}
                           for i, d, t, p in rows])
    days = neighbours.day_values(obs, stations, [TEMP, PREC])
    found = neighbours.complete_days(days, neighbours.nearest_neighbours(days, stations))
    got = {(r.measure, r.date.day): (r.value, r.filled) for r in found.filter("site.station_id = 'A'").collect()}
    # Temperature: A's normal 12 plus the mean of 24 - 22 and 5 - 5; rain: A's normal 3 times 6 / 3.
    assert got == {("temp", 1): (11.0, False), ("temp", 2): (13.0, True), ("temp", 3): (None, True), ("temp", 4): (13.0, False),
                   ("prec", 1): (2.0, False), ("prec", 2): (6.0, True), ("prec", 3): (None, True), ("prec", 4): (4.0, False)}


def test_missing_days_are_not_dealt_out_one_by_one(spark):
    """Whole years travel to the neighbours, and a site without any neighbour keeps its gaps as nulls."""
    stations = spark.createDataFrame([("A", "X", 0.0, 0.0)], CARD)
    obs = observed(spark, [{"date": dt.date(y, 12, 31), "station_id": "A", "state": "X", "temp": 1.0} for y in (2020, 2022)])
    days = neighbours.day_values(obs, stations, [TEMP])
    found = neighbours.complete_days(days, neighbours.nearest_neighbours(days, stations))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not any("date" in keys for keys in re.findall(r"hashpartitioning\(([^)]*)\)", plan))
    rows = found.collect()
    assert len({r.date for r in rows}) == len(rows) == 731
    assert sorted(r.date.year for r in rows if r.value is not None) == [2020, 2022]


def test_a_moved_station_breaks_where_it_moved(spark):
    """Station A reads two degrees more from 2011 on; its neighbours do not."""
    rng = random.Random(1)
    stations = spark.createDataFrame([(c, "X", float(i), 0.0) for i, c in enumerate("ABCD")], CARD)
    rows = []
    for year in range(2000, 2020):
        for month in range(1, 13):
            weather = rng.randint(0, 300) / 10
            rows += [{"date": dt.date(year, month, 1), "station_id": c, "state": "X",
                      "temp": round(weather + i + rng.randint(-2, 2) / 10 + 2 * (c == "A" and year > 2010), 1)} for i, c in enumerate("ABCD")]
    days = neighbours.day_values(observed(spark, rows), stations, [TEMP])
    differences = neighbours.yearly_differences(days, neighbours.nearest_neighbours(days, stations))
    [found] = neighbours.level_breaks(differences).filter("site.station_id = 'A'").collect()
    assert (found.last_year, found.years) == (2010, 20) and abs(found["shift"] - 2) < 0.2 and found.statistic > 15
    assert neighbours.level_breaks(differences.filter("year < 2009")).count() == 0


def test_blocks_compare_whole_years_and_share_their_sites(spark):
    """Forty sites close together and their ten nearest each, with days missing at random, against a plain restatement."""
    rng = random.Random(5)
    stations = spark.createDataFrame([(f"S{i:02}", None if i % 9 == 0 else "X", i % 8 / 100, i // 8 / 100) for i in range(40)], CARD)
    rows = [{"date": dt.date(year, 12, d), "station_id": c.station_id, "state": c.state, "temp": rng.randint(0, 300) / 10}
            for c in stations.collect() for year in (2023, 2024) for d in range(20, 32) if rng.random() < 0.3]
    days = neighbours.day_values(observed(spark, rows), stations, [TEMP])
    near = neighbours.nearest_neighbours(days, stations)
    values = {}
    for r in rows:
        values.setdefault((r["station_id"], r["date"].year), {})[r["date"]] = r["temp"]
    expected = {}
    for a, b in [(r.site.station_id, r.neighbour.station_id) for r in near.collect()]:
        for year in (2023, 2024):
            own, other = values.get((a, year), {}), values.get((b, year), {})
            if common := own.keys() & other.keys():
                expected[a, b, year] = sum(own[d] - other[d] for d in common) / len(common)
    found = neighbours.yearly_differences(days, near).collect()
    assert len(found) == len(expected)
    assert {(r.site.station_id, r.neighbour.station_id, r.year): r.difference for r in found} == pytest.approx(expected, abs=1e-9)
    lent = near.select("block", "neighbour").distinct().count()
    assert lent < near.count() / 3


def test_measures_of_a_day_travel_together(spark):
    """Days are dealt out by site before their measures are told apart, also where a measure, a year or a province is missing."""
    stations = spark.createDataFrame([("A", "X", 0.0, 0.0), ("B", None, 1.0, 0.0)], CARD)
    rows = [("A", 2023, 1.0, 4.0), ("A", 2023, 3.0, None), ("A", 2024, 5.0, None), ("B", 2023, 7.0, 1.0), ("B", 2024, None, 2.0)]
    obs = observed(spark, [{"date": dt.date(y, 12, 31), "station_id": i, "state": "X" if i == "A" else None, "temp": t, "prec": p} for i, y, t, p in rows])
    days = neighbours.day_values(obs, stations, [TEMP, PREC])
    near = materialize(neighbours.nearest_neighbours(days, stations), "neighbours")
    found = neighbours.yearly_differences(days, near)
    assert {(r.measure, r.site.station_id, r.year, r.difference) for r in found.collect()} == {
        ("temp", "A", 2023, -5.0), ("temp", "B", 2023, 5.0), ("prec", "A", 2023, 3.0), ("prec", "B", 2023, -3.0)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" in plan and "stack(" not in plan


def test_completed_days_match_sql(spark, odd_dir):
    """Compared by difference: many estimates lie exactly between two rounded values."""
    key = ["station_id", "state", "measure", "date"]
    got, expected = jobs.completed_daily(spark, odd_dir).toPandas(), duck_frame(odd_dir, jobs.COMPLETED_DAILY_SQL)
    expected["date"] = expected["date"].dt.date
    got, expected = [f.sort_values(key, ignore_index=True) for f in (got, expected)]
    assert got[[*key, "filled"]].equals(expected[[*key, "filled"]])
    assert np.allclose(got["value"].astype(float), expected["value"].astype(float), atol=1e-9, equal_nan=True)


def test_breaks_match_sql(spark, odd_dir):
    assert_same_rows(jobs.station_breaks(spark, odd_dir).toPandas(), duck_frame(odd_dir, jobs.STATION_BREAKS_SQL))


def test_providers_match_sql(spark, odd_dir):
    assert_same_rows(jobs.provider_agreement(spark, odd_dir).toPandas(), duck_frame(odd_dir, jobs.PROVIDER_AGREEMENT_SQL))


def test_only_days_of_paired_stations_are_averaged(spark, odd_dir, monkeypatch):
    """Records of primary stations that are no secondary one's nearest are only looked through for their dates."""
    averaged, daily_means = [], neighbours.daily_means

    def noted(records, columns):
        averaged.append({r.site.station_id for r in records.select("site").distinct().collect()})
        return daily_means(records, columns)

    monkeypatch.setattr(neighbours, "daily_means", noted)
    found = jobs.provider_agreement(spark, odd_dir).collect()
    assert averaged[1] == {r.primary_id for r in found} - {None}


def test_the_nearest_site_with_common_days_may_be_far(spark):
    """Forty nearer sites report on other dates only; two far ones tie, and one site shares no date with any."""
    site = "struct<station_id: string, state: string>"
    near = [(f"N{i:02}", None) for i in range(40)]
    at = lambda rows: spark.createDataFrame(rows, f"site {site}, lon double, lat double")
    on = lambda rows: spark.createDataFrame([("temp", s, dt.date(2024, 1, d), v) for s, d, v in rows],
                                            f"measure string, site {site}, date date, value double")
    places = at([(("A", "4"), 0.0, 0.0), (("B", "4"), 0.0, 0.0)])
    others = at([(s, i / 100, 0.0) for i, s in enumerate(near)] + [(("Z", None), 3.0, 4.0), (("Y", None), 4.0, 3.0)])
    days = on([(("A", "4"), d, float(d)) for d in (1, 2, 3)] + [(("B", "4"), 9, 1.0)])
    other_days = on([(s, 20, 1.0) for s in near] + [(("Z", None), 2, 0.0)] + [(("Y", None), d, d - 2.0) for d in (1, 3, 4)])
    pairs = neighbours.nearest_with_common_days(days, other_days, places, others)
    [found] = neighbours.agreement(days, other_days, pairs).collect()
    assert (found.site.station_id, found.neighbour.station_id, found.distance, found.days) == ("A", "Y", 5.0, 2)
    assert (found.bias, found.rmse, round(found.correlation, 9)) == (2.0, 2.0, 1.0)
    assert neighbours.nearest_with_common_days(days, other_days.limit(0), places, others).count() == 0


def test_only_days_of_paired_sites_are_dealt_out(spark):
    """The other days meet the pairs first, so the days of all other sites stay where they are."""
    site = "struct<station_id: string, state: string>"
    days = spark.createDataFrame([], f"measure string, site {site}, date date, value double")
    pairs = spark.createDataFrame([], f"measure string, site {site}, neighbour {site}, distance double").hint("broadcast")
    plan = neighbours.agreement(days, days, pairs)._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert dealt and not any("neighbour" in keys and "date" in keys for keys in dealt)


@pytest.mark.parametrize("shape", [0.3, 1.0, 2.5, 40.0, 5000.0])
def test_gamma_probability_equals_integration(shape):
    """The density summed over fine steps of ln x, from far below to the wanted point."""
    x = shape * np.array([0.2, 0.9, 1.0, 1.1, 3.0])
    for at, p in zip(x, gamma_probability(np.full(5, shape), x)):
        u = np.linspace(math.log(at) - 80 / min(shape, 20), math.log(at), 400_001)
        density = np.exp(shape * u - np.exp(u) - math.lgamma(shape))
        assert abs(np.trapezoid(density, u) - p) < 1e-6
    assert gamma_probability(np.array([2.0]), np.array([0.0])) == 0


def test_drought_index_ranks_three_month_totals(spark):
    rng = random.Random(2)
    rain = {(y, m): rng.choice([0.0, rng.randint(1, 900) / 10]) for y in range(1990, 2020) for m in range(1, 13) if (y, m) != (2000, 5)}
    obs = observed(spark, [{"date": dt.date(y, m, 1), "station_id": "A", "prec": p} for (y, m), p in rain.items()])
    found = normals.drought_index(obs).collect()
    before = lambda y, m, n: ((y * 12 + m - 1 - n) // 12, (y * 12 + m - 1 - n) % 12 + 1)
    totals = {k: sum(rain[before(*k, n)] for n in range(3)) for k in rain if all(before(*k, n) in rain for n in range(3))}
    assert {(r.year, r.month): round(r.total, 6) for r in found} == {k: round(v, 6) for k, v in totals.items()}
    for r in found:
        same = [v for (_, m), v in totals.items() if m == r.month]
        wet = [v for v in same if v > 0.01]
        a = math.log(sum(wet) / len(wet)) - sum(map(math.log, wet)) / len(wet)
        shape = (1 + math.sqrt(1 + 4 * a / 3)) / (4 * a)
        share = 1 - len(wet) / len(same)
        p = share + (1 - share) * float(gamma_probability([shape], [r.total * shape / (sum(wet) / len(wet))])[0])
        expected = max(-3.0, min(3.0, NormalDist().inv_cdf(p))) if 0 < p < 1 else math.copysign(3.0, p - 0.5)
        assert abs(r.spi - expected) < 1e-6
    few = normals.drought_index(obs.filter(F.year("date") < 1999))
    assert few.count() > 0 and few.filter("spi IS NOT NULL").count() == 0
