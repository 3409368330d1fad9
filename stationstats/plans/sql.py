"""DuckDB SQL building blocks that restate the cleaning rules independently of Spark.

The jobs' DuckDB statements (used to test them) are composed from these pieces: each
job module defines its own ``*_SQL`` constant over the raw tables, registered as
views under their table names.
"""

from __future__ import annotations

ALIASES_CASE = """CASE {c}
    WHEN 'STA. CRUZ DE TENERIFE' THEN 'SANTA CRUZ DE TENERIFE'
    WHEN 'BALEARES' THEN 'ILLES BALEARS'
    WHEN 'ALMERÍA' THEN 'ALMERIA'
    ELSE {c} END"""


def finite(x: str) -> str:
    return f"(CASE WHEN isnan(({x})::DOUBLE) OR isinf(({x})::DOUBLE) THEN NULL ELSE ({x})::DOUBLE END)"


def num(t: str) -> str:
    return finite(f"TRY_CAST(replace({t}, ',', '.') AS DOUBLE)")


def dec(t: str) -> str:
    return f"round({num(t)}, 1)"


def integer(t: str) -> str:
    return f"TRY_CAST(trunc({num(t)}) AS INTEGER)"


def date(t: str) -> str:
    return (f"(CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"THEN TRY_CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END)")


def clock(d: str, t: str) -> str:
    return (f"(CASE WHEN regexp_matches({t}, '^([01][0-9]|2[0-3]):([0-5][0-9])$') AND {d} IS NOT NULL "
            f"THEN CAST({d} AS TIMESTAMP) + to_hours(CAST(substr({t}, 1, 2) AS INTEGER)) "
            f"+ to_minutes(CAST(substr({t}, 4, 2) AS INTEGER)) END)")


def dms(t: str) -> str:
    v = (f"round(CAST(substr({t}, 1, 2) AS DOUBLE) + CAST(substr({t}, 3, 2) AS DOUBLE) / 60.0 "
         f"+ CAST(substr({t}, 5, 2) AS DOUBLE) / 3600.0, 6)")
    return (f"(CASE WHEN regexp_matches({t}, '^[0-9]{{6}}[NSEW]$') THEN "
            f"(CASE WHEN right({t}, 1) IN ('S', 'W') THEN -{v} ELSE {v} END) END)")


def tenths_text(x: str) -> str:
    t = f"CAST(floor({finite(x)} * 10.0::DOUBLE + 0.5::DOUBLE) AS BIGINT)"
    return (f"(CASE WHEN {t} IS NULL THEN NULL ELSE (CASE WHEN {t} < 0 THEN '-' ELSE '' END) "
            f"|| CAST(abs({t}) // 10 AS VARCHAR) || ',' || CAST(abs({t}) % 10 AS VARCHAR) END)")


def half_up_int_text(x: str) -> str:
    return f"CAST(CAST(floor({finite(x)} + 0.5::DOUBLE) AS BIGINT) AS VARCHAR)"


def at_least_two_digits(t: str) -> str:
    return f"(CASE WHEN length({t}) < 2 THEN lpad({t}, 2, '0') ELSE {t} END)"


def strip_dms(t: str) -> str:
    return f"regexp_replace({t}, '[0-9]{{3}}([NSEW])$', '\\1')"


HARMONIZED_DAILY_SELECT = f"""
SELECT CAST(d.state_code AS INTEGER) AS state_code, d.fecha, d.station_code AS indicativo,
       upper(s.nombre) AS nombre, upper(s.provincia_nombre) AS provincia,
       {half_up_int_text('s.altitud')} AS altitud,
       {tenths_text('d.tempmedia')} AS tmed, {tenths_text('d.precipitacion')} AS prec,
       {tenths_text('d.tempmin')} AS tmin, d.hormintempmin AS horatmin,
       {tenths_text('d.tempmax')} AS tmax, d.hormintempmax AS horatmax,
       {at_least_two_digits(half_up_int_text('d.dirvientovelmax / 10.0::DOUBLE'))} AS dir,
       {tenths_text('d.velviento')} AS velmedia, {tenths_text('d.velvientomax')} AS racha,
       d.horminvelmax AS horaracha, CAST(NULL AS VARCHAR) AS sol,
       CAST(NULL AS VARCHAR) AS presmax, CAST(NULL AS VARCHAR) AS horapresmax,
       CAST(NULL AS VARCHAR) AS presmin, CAST(NULL AS VARCHAR) AS horapresmin,
       {half_up_int_text('d.humedadmedia')} AS hrmedia, {half_up_int_text('d.humedadmax')} AS hrmax,
       d.horminhummax AS horahrmax, {half_up_int_text('d.humedadmin')} AS hrmin,
       d.horminhummin AS horahrmin
FROM sec_daily d JOIN sec_stations s
  ON d.state_code = s.provincia_id AND d.station_code = s.codigoestacion
"""

HARMONIZED_STATIONS_SELECT = f"""
SELECT CAST(provincia_id AS INTEGER) AS state_code, {strip_dms('latitud')} AS latitud,
       upper(provincia_nombre) AS provincia, codigoestacion AS indicativo,
       CAST(TRY_CAST(trunc({finite('round(altitud, 1)')}) AS INTEGER) AS VARCHAR) AS altitud,
       upper(nombre) AS nombre, '' AS indsinop, {strip_dms('longitud')} AS longitud
FROM sec_stations
"""

RAW_DAILY_COLUMNS = ("fecha, indicativo, nombre, provincia, altitud, tmed, prec, tmin, horatmin, tmax, "
                     "horatmax, dir, velmedia, racha, horaracha, sol, presmax, horapresmax, presmin, "
                     "horapresmin, hrmedia, hrmax, horahrmax, hrmin, horahrmin")

CLEAN_OBSERVATIONS_SELECT = f"""
SELECT {date('fecha')} AS date, indicativo AS station_id, nombre AS station_name,
       {ALIASES_CASE.format(c='provincia')} AS state, {integer('altitud')} AS altitude,
       {dec('tmed')} AS temp, {dec('tmin')} AS temp_min, {dec('tmax')} AS temp_max,
       (CASE WHEN prec = 'Ip' THEN 0.0::DOUBLE WHEN prec = 'Acum' THEN NULL ELSE {dec('prec')} END) AS prec,
       (CASE WHEN dir IN ('88', '99') THEN NULL ELSE {integer("replace(dir, ',', '')")} END) AS wind_dir,
       {dec('velmedia')} AS wind_vel, {dec('racha')} AS wind_gust, {dec('sol')} AS sun_rad,
       {dec('presmax')} AS press_max, {dec('presmin')} AS press_min,
       {integer('hrmedia')} AS rel_hum, {integer('hrmax')} AS rel_hum_max, {integer('hrmin')} AS rel_hum_min,
       {clock(date('fecha'), 'horatmin')} AS temp_min_at, {clock(date('fecha'), 'horatmax')} AS temp_max_at,
       {clock(date('fecha'), 'horaracha')} AS wind_gust_at,
       {clock(date('fecha'), 'horapresmax')} AS press_max_at,
       {clock(date('fecha'), 'horapresmin')} AS press_min_at,
       {clock(date('fecha'), 'horahrmax')} AS rel_hum_max_at,
       {clock(date('fecha'), 'horahrmin')} AS rel_hum_min_at
FROM (SELECT {RAW_DAILY_COLUMNS} FROM obs_daily
      UNION ALL
      SELECT {RAW_DAILY_COLUMNS} FROM ({HARMONIZED_DAILY_SELECT}))
"""

CLEAN_STATIONS_SELECT = f"""
SELECT indicativo AS station_id, nombre AS station_name, {ALIASES_CASE.format(c='provincia')} AS state,
       {integer('altitud')} AS altitude, latitud AS lat_dms, longitud AS long_dms, indsinop AS synop_id,
       {dms('latitud')} AS lat_dec, {dms('longitud')} AS long_dec
FROM (SELECT DISTINCT latitud, provincia, indicativo, altitud, nombre, indsinop, longitud FROM (
        SELECT latitud, provincia, indicativo, altitud, nombre, indsinop, longitud FROM obs_stations
        UNION ALL
        SELECT latitud, provincia, indicativo, altitud, nombre, indsinop, longitud
        FROM ({HARMONIZED_STATIONS_SELECT})))
"""


def with_clean(body: str) -> str:
    """A query over ``obs`` (clean observations with a date) and ``stations`` (clean stations)."""
    return (f"WITH obs AS (SELECT * FROM ({CLEAN_OBSERVATIONS_SELECT}) WHERE date IS NOT NULL),\n"
            f"stations AS ({CLEAN_STATIONS_SELECT})\n{body}")


def with_separate_stations(body: str) -> str:
    """Like :func:`with_clean`, but a code with cards in several provinces is a station in each."""
    tag = ("SELECT * REPLACE (CASE WHEN station_id IN (SELECT station_id FROM recurring) "
           "THEN station_id || '@' || coalesce(state, '') ELSE station_id END AS station_id) FROM")
    return (f"SELECT * REPLACE (split_part(station_id, '@', 1) AS station_id) FROM (\n"
            f"WITH all_obs AS (SELECT * FROM ({CLEAN_OBSERVATIONS_SELECT}) WHERE date IS NOT NULL),\n"
            f"all_stations AS ({CLEAN_STATIONS_SELECT}),\n"
            f"recurring AS (SELECT station_id FROM all_stations GROUP BY station_id "
            f"HAVING count(DISTINCT coalesce(state, '')) > 1),\n"
            f"obs AS ({tag} all_obs),\nstations AS ({tag} all_stations)\n{body})")


def tenths(col: str) -> str:
    return f"CAST(round(({col}) * 10.0::DOUBLE) AS BIGINT)"


def rounded_mean(s: str, n: str) -> str:
    return (f"(CASE WHEN {n} > 0 THEN sign(CAST({s} AS BIGINT)) * floor((2 * abs(CAST({s} AS BIGINT)) + {n}) "
            f"/ (2.0::DOUBLE * {n})) / 10.0::DOUBLE + 0.0::DOUBLE END)")


def exact_mean(s: str, n: str) -> str:
    return f"(CAST({s} AS BIGINT) / (10.0::DOUBLE * {n}))"


def tenth_sum(s: str) -> str:
    return f"(CAST({s} AS BIGINT) / 10.0::DOUBLE)"


def rounded_agg(agg: str, s: str, n: str) -> str:
    return rounded_mean(s, n) if agg == "avg" else tenth_sum(s)


def exact_agg(agg: str, s: str, n: str) -> str:
    return exact_mean(s, n) if agg == "avg" else tenth_sum(s)


def range_sql(r) -> str:
    parts = [f"{r.column} IS NOT NULL"]
    if r.lo is not None:
        parts.append(f"{r.column} >= {float(r.lo)!r}")
    if r.hi is not None:
        parts.append(f"{r.column} <= {float(r.hi)!r}")
    return "(" + " AND ".join(parts) + ")"


def preset_sql(preset) -> str:
    return "(" + " AND ".join(range_sql(r) for r in preset.ranges) + ")"


def measure_case(key: str = "measure") -> str:
    from ..model import MEASURES
    whens = " ".join(f"WHEN '{m.label}' THEN CAST({m.column} AS DOUBLE)" for m in MEASURES)
    return f"(CASE {key} {whens} END)"


def yearly_long() -> str:
    """Station-year aggregates of the six measures, unrounded and rounded, in long form."""
    from ..model import MEASURES
    parts = []
    for m in MEASURES:
        parts.append(
            f"SELECT station_id, '{m.label}' AS measure, CAST(year(date) AS INTEGER) AS year, "
            f"{rounded_agg(m.agg, 'sum(t)', 'count(t)')} AS value, "
            f"{exact_agg(m.agg, 'sum(t)', 'count(t)')} AS value_exact, count(t) AS days "
            f"FROM (SELECT station_id, date, {tenths(m.column)} AS t FROM obs) WHERE t IS NOT NULL "
            f"GROUP BY station_id, year(date)")
    return "\nUNION ALL\n".join(parts)


def roster_yearly(role: str) -> str:
    """Yearly aggregate of each roster entry's own measure within its period."""
    from ..model import MEASURES
    aggs_r = " ".join(f"WHEN '{m.label}' THEN {rounded_agg(m.agg, 'sum(t)', 'count(t)')}" for m in MEASURES)
    aggs_e = " ".join(f"WHEN '{m.label}' THEN {exact_agg(m.agg, 'sum(t)', 'count(t)')}" for m in MEASURES)
    return f"""
SELECT measure, roster_state, station_id, year, (CASE measure {aggs_r} END) AS value,
       (CASE measure {aggs_e} END) AS value_exact, count(t) AS days
FROM (SELECT r.measure, r.state AS roster_state, o.station_id, CAST(year(o.date) AS INTEGER) AS year,
             {tenths(measure_case('r.measure'))} AS t
      FROM obs o JOIN province_roster r
        ON o.station_id = r.station_id AND o.date BETWEEN r.start_date AND r.end_date
      WHERE r.role = '{role}')
WHERE t IS NOT NULL
GROUP BY measure, roster_state, station_id, year"""
