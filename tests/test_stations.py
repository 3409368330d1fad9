"""Stations of two provinces that share a code stay two stations in rankings and maps."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationstats.model import MEASURES, TEMP, Period
from stationstats.operators import rankings
from stationstats.plans.rankings import ranking_table
from stationstats.plans.spatial import surface_points

DAY = dt.date(2024, 5, 1)


@pytest.fixture(scope="module")
def network(spark):
    """Made up: code 1 in CADIZ and CORDOBA, and code 2 whose observations spell its province differently."""
    obs = spark.createDataFrame([("1", "CADIZ", DAY, 10.0), ("1", "CADIZ", DAY, 12.0), ("1", "CORDOBA", DAY, 30.0),
                                 ("2", "ELSEWHERE", DAY, 20.0)], "station_id string, state string, date date, temp double")
    obs = obs.withColumns({m.column: F.lit(None).cast("double") for m in MEASURES if m.column != "temp"})
    cards = spark.createDataFrame(
        [(i, "N", s, "360000N", "050000W", 5, lat, -5.0) for i, s, lat in (("1", "CADIZ", 36.0), ("1", "CORDOBA", 38.0), ("2", "JAEN", 37.5))],
        "station_id string, station_name string, state string, lat_dms string, long_dms string, altitude int, "
        "lat_dec double, long_dec double")
    return obs, cards


def test_each_station_has_its_own_value_and_rank(network):
    top = rankings.top_stations(*network, TEMP, Period.year(2024))
    assert [(r.station_id, r.state, r.temp_avg, r.top) for r in top.orderBy("top").collect()] == [
        ("1", "CORDOBA", 30.0, 1), ("2", "JAEN", 20.0, 2), ("1", "CADIZ", 11.0, 3)]
    study = ranking_table(*network).filter("measure = 'temp' AND period = 'year' AND direction = 'lowest'")
    assert [(r.state, r.value) for r in study.orderBy("top").collect()] == [("CADIZ", 11.0), ("JAEN", 20.0), ("CORDOBA", 30.0)]


def test_each_station_is_one_map_point(network):
    points = {(r.lat, r.value) for r in surface_points(*network).collect()}
    assert points == {(36.0, 11.0), (38.0, 30.0), (37.5, 20.0)}
