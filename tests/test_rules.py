"""Golden cases for the column rules and a ten-row network with hand-computed results.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationstats.functions import parsing as P
from stationstats.model import ALTITUDE_BANDS, CONDITION_PRESETS, TEMP, Period
from stationstats.operators import clean, network, rankings, series, trends
from stationstats.plans import roster
from stationstats.sources.tables import RAW_DAILY_FIELDS, RAW_STATION_FIELDS


def _one(spark, values, expr_fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr_fn(F.col("x")).alias("y")).collect()]


def test_rule_a_dates(spark):
    assert _one(spark, ["2024-02-29", "2024-02-30", "2024-2-29", None], P.parse_date) == \
        [dt.date(2024, 2, 29), None, None, None]


def test_rule_b_aliases(spark):
    assert _one(spark, ["BALEARES", "ALMERÍA", "STA. CRUZ DE TENERIFE", "MADRID", None], P.canonical_state) == \
        ["ILLES BALEARS", "ALMERIA", "SANTA CRUZ DE TENERIFE", "MADRID", None]


def test_rule_c_integers(spark):
    assert _one(spark, ["667", "12.7", "x", "", None], P.parse_int) == [667, 12, None, None, None]
    # Numbers with a type suffix and hexadecimal ones are no numbers here.
    assert _one(spark, ["12d", "5f", "0x1p3", "7D", "1,5F"], P.parse_int) == [None] * 5


def test_rule_d_decimals(spark):
    assert _one(spark, ["-3,4", "1,45", "", "NaN", None], P.parse_decimal) == [-3.4, 1.5, None, None, None]


def test_rule_e_precipitation(spark):
    assert _one(spark, ["Ip", "Acum", "100,0", None], P.parse_precipitation) == [0.0, None, 100.0, None]


def test_rule_f_wind_direction(spark):
    assert _one(spark, ["07", "88", "99", "2,0", None], P.parse_wind_dir) == [7, None, None, 20, None]


def test_rule_g_clock_times(spark):
    rows = ["06:30", "Varias", "24:00", "7:05", "10", "23:59", None]
    got = _one(spark, rows, lambda c: P.parse_clock(F.lit(dt.date(2024, 1, 10)), c))
    assert got == [dt.datetime(2024, 1, 10, 6, 30), None, None, None, None, dt.datetime(2024, 1, 10, 23, 59), None]


def test_rule_h_coordinates(spark):
    got = _one(spark, ["402443N", "034041W", "023731E", "40N", None], P.dms_to_decimal)
    assert got[:3] == [pytest.approx(40.411944), pytest.approx(-3.678056), pytest.approx(2.625278)]
    assert got[3:] == [None, None]


def test_rule_i_secondary_decimals(spark):
    got = _one(spark, [12.34, -2.25, 5.0, None, float("nan")], lambda c: P.tenths_text(P.half_up_tenths(c)), "double")
    assert got == ["12,3", "-2,2", "5,0", None, None]


def test_rule_j_secondary_integers(spark):
    assert _one(spark, [55.5, 502.6], P.half_up_int_text, "double") == ["56", "503"]
    assert _one(spark, [44.0, 355.0, 999.0, None], P.wind_dir_text, "double") == ["04", "36", "100", None]


def test_rules_k_l_m_harmonised_records(spark):
    sec_daily = spark.createDataFrame(
        [(4, "1", "2024-01-10", 12.34, None, None, "05:10", "14:00", 55.5, None, None, None, None, 2.0, 3.0, 44.0,
          None, 0.0)],
        "state_code int, station_code string, fecha string, tempmedia double, tempmax double, tempmin double, "
        "hormintempmin string, hormintempmax string, humedadmedia double, humedadmax double, humedadmin double, "
        "horminhummax string, horminhummin string, velviento double, velvientomax double, dirvientovelmax double, "
        "horminvelmax string, precipitacion double")
    sec_stations = spark.createDataFrame(
        [("1", "Peñabel", "365007000N", "041624000W", 502.6, 4, "Almería")],
        "codigoestacion string, nombre string, latitud string, longitud string, altitud double, provincia_id int, "
        "provincia_nombre string")
    row = clean.harmonize_observations(sec_daily, sec_stations).collect()[0]
    assert row["horatmin"] == "05:10" and row["sol"] is None and row["presmax"] is None
    assert row["tmed"] == "12,3" and row["hrmedia"] == "56" and row["dir"] == "04" and row["altitud"] == "503"
    assert row["provincia"] == "ALMERÍA" and row["nombre"] == "PEÑABEL"
    st = clean.harmonize_stations(sec_stations).collect()[0]
    assert st["latitud"] == "365007N" and st["longitud"] == "041624W" and st["altitud"] == "502"
    assert st["indsinop"] == ""
    typed = clean.clean_stations(clean.harmonize_stations(sec_stations)).collect()[0]
    assert typed["state"] == "ALMERIA"
    alt = spark.createDataFrame([("1", 502.96, 4, "x")], "codigoestacion string, altitud double, provincia_id int, "
                                                         "provincia_nombre string")
    alt = alt.withColumn("nombre", F.lit("n")).withColumn("latitud", F.lit(None).cast("string")).withColumn(
        "longitud", F.lit(None).cast("string"))
    assert clean.harmonize_stations(alt).collect()[0]["altitud"] == "503"


# The ten-row network: station, province, altitude, date, tmed, prec, tmax.
NETWORK = [
    ("A", "MADRID", "500", "2022-01-10", "10,0", "1,0", "15,0"),
    ("A", "MADRID", "500", "2023-01-10", "11,0", "Ip", "16,0"),
    ("A", "MADRID", "500", "2024-01-10", "12,0", "2,5", "17,0"),
    ("A", "MADRID", "500", "2024-01-11", "14,0", "Acum", "19,0"),
    ("B", "BALEARES", "0", "2022-07-01", "26,0", "0,0", "31,0"),
    ("B", "ILLES BALEARS", "0", "2024-07-01", "24,0", "100,0", "29,0"),
    ("C", "MADRID", "1894", "2024-01-10", "-3,0", "0,0", "0,0"),
    ("C", "MADRID", "1894", "2024-01-10", "-3,0", "0,0", "0,0"),
    ("C", "MADRID", "1894", "2024-02-29", None, "4,0", "-1,0"),
    ("Z", "ALMERÍA", "501", "2024-12-31", "30,0", "0,0", "36,0"),
]


@pytest.fixture(scope="module")
def network_tables(spark):
    rows = []
    for sid, prov, alt, fecha, tmed, prec, tmax in NETWORK:
        rec = dict.fromkeys(RAW_DAILY_FIELDS)
        rec.update(fecha=fecha, indicativo=sid, nombre=f"STATION {sid}", provincia=prov, altitud=alt, tmed=tmed,
                   prec=prec, tmax=tmax)
        rows.append(tuple(rec[f] for f in RAW_DAILY_FIELDS))
    raw = spark.createDataFrame(rows, ", ".join(f"{f} string" for f in RAW_DAILY_FIELDS))
    obs = clean.clean_observations(raw).filter(F.col("date").isNotNull()).cache()
    st_rows = []
    for sid, prov, alt in (("A", "MADRID", "500"), ("B", "ILLES BALEARS", "0"), ("C", "MADRID", "1894")):
        rec = dict(latitud="402443N", provincia=prov, indicativo=sid, altitud=alt, nombre=f"STATION {sid}",
                   indsinop="", longitud="034041W")
        st_rows.append(tuple(rec[f] for f in RAW_STATION_FIELDS))
    stations = clean.clean_stations(spark.createDataFrame(st_rows, ", ".join(f"{f} string" for f in RAW_STATION_FIELDS)))
    return obs, stations


def test_network_counts(network_tables):
    obs, _ = network_tables
    by_year = {r["year"]: r["count"] for r in network.station_counts(obs, F.year("date").alias("year")).collect()}
    assert by_year == {2022: 2, 2023: 1, 2024: 4}
    by_state = {r["state"]: r["count"] for r in network.station_counts(obs, "state", Period.year(2024)).collect()}
    assert by_state == {"ALMERIA": 1, "ILLES BALEARS": 1, "MADRID": 2}
    bands = network.station_counts_by_band(obs, "altitude", ALTITUDE_BANDS, Period.year(2024)).collect()
    assert [r["count"] for r in bands] == [2, 1, 0, 1, 0, 0]
    assert (bands[-1]["min_value"], bands[-1]["max_value"]) == (2500.0, 1894.0)


def test_network_climograph_and_series(network_tables):
    obs, _ = network_tables
    clim = series.climograph(obs, 2024, ["A"]).collect()
    assert [(r["month"], r["temp_monthly_avg"], r["prec_monthly_sum"]) for r in clim] == [(1, 12.0, 2.5)]
    yearly = {r["year"]: r["value"] for r in series.yearly_series(obs, [TEMP]).filter("station_id = 'A'").collect()}
    assert yearly == {2022: 10.0, 2023: 11.0, 2024: 13.0}


def test_network_rankings(network_tables):
    obs, stations = network_tables
    top = rankings.top_stations(obs, stations, TEMP, Period.year(2024)).collect()
    assert [(r["station_id"], r["temp_avg"], r["top"]) for r in top] == [("B", 24.0, 1), ("A", 13.0, 2), ("C", -3.0, 3)]
    frosts = [p for p in CONDITION_PRESETS if p.name == "frosts"]
    states = rankings.top_states_by_conditions(obs, frosts).collect()
    assert [(r["state"], r["days_with_conds"]) for r in states] == [("MADRID", 3)]
    days = rankings.top_stations_by_conditions(obs, stations, frosts).collect()
    assert [(r["station_id"], r["days_with_conds"]) for r in days] == [("C", 2)]
    rains = [p for p in CONDITION_PRESETS if p.name == "torrential_rains"]
    assert [r["state"] for r in rankings.top_states_by_conditions(obs, rains).collect()] == ["ILLES BALEARS"]


def test_network_trends(network_tables):
    obs, stations = network_tables
    yearly = series.yearly_aggregates(obs, [TEMP])
    fit = {r["station_id"]: (r["beta_1"], r["beta_0"]) for r in trends.station_trends(yearly).collect()}
    assert fit["A"] == (pytest.approx(1.5), pytest.approx(-3023.166667))
    assert fit["B"] == (pytest.approx(-1.0), pytest.approx(2048.0))
    assert fit["C"] == (None, None) and fit["Z"] == (None, None)
    win = series.yearly_aggregates(obs, [TEMP], Period.years(2022, 2024))
    changes = trends.trend_change(trends.station_trends(win), trends.yearly_baseline(win), 2022, 2024)
    ranked = rankings.top_trend_changes(changes, stations, n=5, highest=True, label="temp").collect()
    assert [(r["station_id"], r["inc"], r["inc_perc"], r["global_temp_yearly_avg"]) for r in ranked] == \
        [("A", 3.0, 26.5, 11.3), ("B", -2.0, -8.0, 25.0)]


def test_network_evolution_study_holds_every_part(spark, network_tables):
    obs, stations = network_tables
    entries = spark.createDataFrame(
        [("temp", "MADRID", "global", "A", dt.date(2022, 1, 1), dt.date(2024, 12, 31)),
         ("temp", "MADRID", "latest", "C", dt.date(2024, 1, 1), dt.date(2024, 12, 31)),
         ("temp", "ILLES BALEARS", "global", "B", dt.date(2022, 1, 1), dt.date(2024, 12, 31))],
        "measure string, state string, role string, station_id string, start_date date, end_date date")
    parts = {}
    for r in roster.evolution_parts(obs, entries, stations).collect():
        parts.setdefault(r["part"], []).append(r)
    assert sorted((r["role"], r["station_id"], r["altitude"]) for r in parts["card"]) == \
        [("global", "A", 500), ("global", "B", 0), ("latest", "C", 1894)]
    # The copied day stays twice, and the day without a temperature is left out.
    assert [(r["date"], r["value"]) for r in parts["daily"]] == [(dt.date(2024, 1, 10), -3.0)] * 2
    assert sorted((r["station_id"], r["year"], r["value"]) for r in parts["yearly"]) == \
        [("A", 2022, 10.0), ("A", 2023, 11.0), ("A", 2024, 13.0), ("B", 2022, 26.0), ("B", 2024, 24.0)]
    assert {r["station_id"]: r["beta_1"] for r in parts["trend"]} == {"A": pytest.approx(1.5), "B": pytest.approx(-1.0)}
    # 51 years at 1.5 and -1 degrees a year.
    assert sorted((r["direction"], r["top"], r["station_id"], r["inc"], r["baseline"]) for r in parts["change"]) == \
        [("highest", 1, "A", 76.5, 11.3), ("highest", 2, "B", -51.0, 25.0),
         ("lowest", 1, "B", -51.0, 25.0), ("lowest", 2, "A", 76.5, 11.3)]
