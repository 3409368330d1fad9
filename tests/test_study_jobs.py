"""The network and climograph studies on a small made-up network, against values worked out by hand."""

from __future__ import annotations

import pytest
from test_rules import NETWORK

from stationstats.plans import climate, network
from stationstats.sources.tables import RAW_DAILY_FIELDS, RAW_STATION_FIELDS, read_table


@pytest.fixture(scope="module")
def folder(spark, small_dir, tmp_path_factory):
    """Raw tables of the ten-row network; station D is listed but never reports."""
    path = str(tmp_path_factory.mktemp("network"))

    def table(name, fields, rows):
        schema = ", ".join(f"{f} string" for f in fields)
        spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], schema).write.parquet(f"{path}/{name}.parquet")

    names = ("indicativo", "provincia", "altitud", "fecha", "tmed", "prec", "tmax")
    table("obs_daily", RAW_DAILY_FIELDS, [dict(zip(names, row)) for row in NETWORK])
    table("obs_stations", RAW_STATION_FIELDS, [{"indicativo": s, "provincia": "MADRID", "altitud": "500"} for s in "ABCD"])
    table("climate_roster", ("climate_group", "climate", "location", "station_id"),
          [{"climate": "BSk", "station_id": s} for s in ("A", "B", "D", "unlisted")])
    for name in ("sec_daily", "sec_stations"):
        read_table(spark, small_dir, name).limit(0).write.parquet(f"{path}/{name}.parquet")
    return path


def test_network_study_holds_three_views(spark, folder):
    views = {}
    for r in network.network_study(spark, folder).collect():
        views.setdefault(r["view"], []).append((r["key"] or r["min_value"], r["count"]))
    assert sorted(views["year"]) == [("2022", 2), ("2023", 1), ("2024", 4)]
    assert sorted(views["state"]) == [("ALMERIA", 1), ("ILLES BALEARS", 1), ("MADRID", 2)]
    assert sorted(views["altitude_band"]) == [(0.0, 2), (500.0, 1), (1000.0, 0), (1500.0, 1), (2000.0, 0), (2500.0, 0)]


def test_climograph_study_keeps_silent_stations(spark, folder):
    rows = climate.climograph_study(spark, folder).collect()
    # The day with accumulated rain has no precipitation, so its temperature does not count either.
    assert sorted((r["station_id"], r["month"], r["temp_monthly_avg"], r["prec_monthly_sum"]) for r in rows) == \
        [("A", 1, 12.0, 2.5), ("B", 7, 24.0, 100.0), ("D", None, None, None)]
