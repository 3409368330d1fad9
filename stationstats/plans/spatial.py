"""Map jobs: land cells, stations placed in land polygons, and kriged surfaces of 2024 values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rounding import rounded_aggregate, to_tenths
from ..model import CANARY_GRID, CANARY_STATES, DEFAULT_VARIOGRAM, GRIDS, MAINLAND_GRID, MEASURES, STUDY_YEAR, \
    THINNING_RADIUS, Grid, Period
from ..operators import spatial
from ..operators.filters import in_period
from ..operators.series import per_station, with_station
from ..sources.sinks import materialize, publish
from ..sources.tables import read_table
from .common import observations, stations
from .sql import CLEAN_STATIONS_SELECT, rounded_agg, tenths, with_separate_stations


def land_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map grid nodes of each region that fall on land, shared by all of the region's surfaces."""
    return spatial.land_cells(spark, read_table(spark, data_dir, "boundaries"), GRIDS)


def stations_in_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station with coordinates and the land polygon containing it (null when at sea)."""
    pts = (stations(spark, data_dir).dropDuplicates()
           .filter(F.col("lat_dec").isNotNull() & F.col("long_dec").isNotNull())
           .select("station_id", F.col("long_dec").alias("lon"), F.col("lat_dec").alias("lat")))
    placed = spatial.points_in_polygons(pts, read_table(spark, data_dir, "boundaries"))
    return pts.join(placed, ["lon", "lat"], "left").select("station_id", "lon", "lat", "polygon_id")


def region_of_state(state):
    """The map region an observation's province is drawn on."""
    return F.when(state.isin(*CANARY_STATES), F.lit(CANARY_GRID.region)).otherwise(F.lit(MAINLAND_GRID.region))


def surface_points(obs: DataFrame, clean_stations: DataFrame, year: int = STUDY_YEAR) -> DataFrame:
    """Station values of one year per measure and region: ``surface, measure, region, station_id, state, lon, lat, value``.

    One grouped aggregate per station and province computes all six measures; the region
    comes from the observation's province.  Values are rounded to one place as in the
    station summary, and stations are placed by the decimal coordinates of their card,
    whose province is ``state``.
    """
    sel = in_period(obs, Period.year(year))
    aggs = []
    for m in MEASURES:
        t = to_tenths(F.col(m.column))
        aggs += [F.sum(t).alias(f"{m.label}__s"), F.count(t).alias(f"{m.label}__n")]
    wide = sel.groupBy("station_id", "state").agg(*aggs)
    parts = ", ".join(f"'{m.label}', `{m.label}__s`, `{m.label}__n`" for m in MEASURES)
    long = per_station(
        wide.select("station_id", "state", region_of_state(F.col("state")).alias("region"),
                    F.expr(f"stack({len(MEASURES)}, {parts}) AS (measure, s, n)")).filter("n > 0"),
        clean_stations, ["region", "measure"], [F.sum("s").alias("s"), F.sum("n").alias("n")])
    value = None
    for m in MEASURES:
        cond = F.col("measure") == m.label
        v = rounded_aggregate(m.agg, F.col("s"), F.col("n"))
        value = F.when(cond, v) if value is None else value.when(cond, v)
    long = long.select("station_id", "own_state", "region", "measure", value.alias("value")).filter(F.col("value").isNotNull())
    coords = (clean_stations.select("station_id", "state", F.col("long_dec").alias("lon"), F.col("lat_dec").alias("lat"))
              .filter(F.col("lon").isNotNull() & F.col("lat").isNotNull()).dropDuplicates())
    return with_station(long, coords).select(F.concat_ws("/", "measure", "region").alias("surface"), "measure", "region",
                                             "station_id", "state", "lon", "lat", "value")


def kept_points(obs: DataFrame, clean_stations: DataFrame) -> DataFrame:
    """The study year's points that stay after thinning, stored because several steps of a study read them."""
    return materialize(spatial.thin_points(surface_points(obs, clean_stations), THINNING_RADIUS, order=("station_id", "state")),
                       "surface_points")


def _surfaces(points: DataFrame) -> DataFrame:
    return points.select("surface", "measure", "region").dropDuplicates()


# Most points that one solve of the surface study takes; larger networks are fitted per block of the grid.
EXACT_POINTS = 2000


def surface_table(obs: DataFrame, clean_stations: DataFrame, boundaries: DataFrame, most: int = EXACT_POINTS,
                  grids: Sequence[Grid] = GRIDS) -> DataFrame:
    """Thinned, kriged, land-masked and normalised surfaces of every measure and region.

    Surfaces of up to ``most`` points are fitted exactly, and no solve takes more.
    Returns ``surface, measure, region, ix, iy, lon, lat, value, level``.
    """
    spark = obs.sparkSession
    points = kept_points(obs, clean_stations)
    surfaces = _surfaces(points)
    # The land cells feed both the tiles and the tile list, and the estimates feed both
    # the per-surface extremes and the levels, so each is written once.
    cells = materialize(spatial.land_cells(spark, boundaries, grids), "land_cells")
    est = spatial.tiled_krige(points, surfaces, cells, DEFAULT_VARIOGRAM, grids, most=most)
    levels = spatial.normalize_surface(materialize(est, "surface_estimates"))
    columns = ["surface", "measure", "region", "ix", "iy", "lon", "lat", "value", "level"]
    return (levels.join(F.broadcast(surfaces.select("surface", "measure")), "surface", "inner")
            .select(*columns))


def surface_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """2024 surfaces of the six measures on the mainland and Canary grids, one folder per surface."""
    table = surface_table(observations(spark, data_dir), stations(spark, data_dir),
                          read_table(spark, data_dir, "boundaries"))
    return publish(table, "surface_study", partition_by=["measure", "region"], compact=False)


def surface_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point of the 2024 surfaces with the value that all other points of its surface predict there."""
    points = kept_points(observations(spark, data_dir), stations(spark, data_dir))
    return spatial.cross_validate(points).select("measure", "region", "station_id", "state", "value", "estimate")


def map_grid_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node of the full map grids with the nearest station that reported in 2024, to show where surfaces rest on little."""
    clean = stations(spark, data_dir)
    reported = in_period(observations(spark, data_dir), Period.year(STUDY_YEAR)).select("station_id", "state").distinct()
    cards = clean.select("station_id", "state", F.col("long_dec").alias("lon"), F.col("lat_dec").alias("lat"))
    return spatial.nearest_sites(with_station(per_station(reported, clean, totals=[F.count("*").alias("n")]), cards), ["station_id", "state"])


def surface_tiled_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same surfaces from smaller solves, of at most 500 points, for very large networks (approximate beyond that)."""
    table = surface_table(observations(spark, data_dir), stations(spark, data_dir),
                          read_table(spark, data_dir, "boundaries"), most=500)
    return publish(table, "surface_tiled_approx", partition_by=["measure", "region"], compact=False)


def thinned_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2024 station values of each surface that survive thinning."""
    return kept_points(observations(spark, data_dir), stations(spark, data_dir)).drop("state")


# The nearest station of every node, by comparing it with all of them.
MAP_GRID_SUPPORT_SQL = with_separate_stations(f""", sites AS (
  SELECT DISTINCT station_id, state, long_dec AS lon, lat_dec AS lat FROM stations WHERE long_dec IS NOT NULL AND lat_dec IS NOT NULL
    AND station_id IN (SELECT station_id FROM obs WHERE year(date) = {STUDY_YEAR})),
ranked AS (SELECT *, row_number() OVER (ORDER BY split_part(station_id, '@', 1), state NULLS FIRST) AS r FROM sites),
nodes AS ({" UNION ALL ".join(
    f"SELECT '{g.region}' AS region, CAST(x.i AS INTEGER) AS ix, CAST(y.i AS INTEGER) AS iy, "
    f"{g.lon0!r} + x.i * ({g.lon1!r}::DOUBLE - {g.lon0!r}) / {g.nx - 1} AS lon, {g.lat0!r} + y.i * ({g.lat1!r}::DOUBLE - {g.lat0!r}) / {g.ny - 1} AS lat "
    f"FROM range({g.nx}) x(i), range({g.ny}) y(i)" for g in GRIDS)}),
near AS (SELECT region, ix, iy, any_value(n.lon) AS lon, any_value(n.lat) AS lat,
                arg_min(r, CAST(round(sqrt((n.lon - s.lon) ** 2 + (n.lat - s.lat) ** 2) * 1e9) AS BIGINT) * 1000000 + r) AS r
         FROM nodes n, ranked s GROUP BY region, ix, iy)
SELECT region, ix, iy, near.lon, near.lat, station_id, state, sqrt((near.lon - s.lon) ** 2 + (near.lat - s.lat) ** 2) AS distance
FROM near JOIN ranked s ON near.r = s.r""")


# Each station's containing polygon, by counting edge crossings east of it.
STATIONS_IN_BOUNDARIES_SQL = f"""
WITH stations AS ({CLEAN_STATIONS_SELECT}),
pts AS (SELECT DISTINCT * FROM stations WHERE lat_dec IS NOT NULL AND long_dec IS NOT NULL),
v AS (SELECT polygon_id, ring, len(lon) AS n, unnest(lon) AS x, unnest(lat) AS y,
             unnest(generate_series(1, len(lon))) AS i FROM boundaries),
edges AS (SELECT a.polygon_id, a.ring, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
          FROM v a JOIN v b ON a.polygon_id = b.polygon_id AND a.ring = b.ring AND b.i = (a.i % a.n) + 1
          WHERE a.y <> b.y),
xy AS (SELECT DISTINCT long_dec AS lon, lat_dec AS lat FROM pts),
odd AS (SELECT p.lon, p.lat, e.polygon_id, e.ring FROM xy p JOIN edges e
          ON ((e.y1 > p.lat) <> (e.y2 > p.lat)) AND e.x1 + (p.lat - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) > p.lon
        GROUP BY p.lon, p.lat, e.polygon_id, e.ring HAVING count(*) % 2 = 1),
inside AS (SELECT lon, lat, min(polygon_id) AS polygon_id FROM (
             SELECT lon, lat, polygon_id FROM odd GROUP BY lon, lat, polygon_id
             HAVING max(CASE WHEN ring = 0 THEN 1 ELSE 0 END) = 1 AND max(CASE WHEN ring > 0 THEN 1 ELSE 0 END) = 0)
           GROUP BY lon, lat)
SELECT p.station_id, p.long_dec AS lon, p.lat_dec AS lat, i.polygon_id
FROM pts p LEFT JOIN inside i ON p.long_dec = i.lon AND p.lat_dec = i.lat"""


def _grid_values_sql() -> str:
    rows = ", ".join(f"('{g.region}', {g.lon0!r}::DOUBLE, {g.lon1!r}::DOUBLE, {g.lat0!r}::DOUBLE, {g.lat1!r}::DOUBLE, "
                     f"{g.nx}, {g.ny})" for g in GRIDS)
    return f"SELECT * FROM (VALUES {rows}) AS g(region, lon0, lon1, lat0, lat1, nx, ny)"


# Land nodes of each grid: crossings of every ring edge with every grid row, paired
# into inside intervals, expanded to nodes, holes removed.
LAND_GRID_CELLS_SQL = f"""
WITH grids AS ({_grid_values_sql()}),
v AS (SELECT polygon_id, ring, len(lon) AS n, unnest(lon) AS x, unnest(lat) AS y,
             unnest(generate_series(1, len(lon))) AS i FROM boundaries),
edges AS (SELECT a.polygon_id, a.ring, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
          FROM v a JOIN v b ON a.polygon_id = b.polygon_id AND a.ring = b.ring AND b.i = (a.i % a.n) + 1
          WHERE a.y <> b.y),
grid_rows AS (SELECT g.region, t.iy, g.lat0 + t.iy * (g.lat1 - g.lat0) / (g.ny - 1) AS y
              FROM grids g, LATERAL (SELECT unnest(generate_series(0, g.ny - 1)) AS iy) t),
crossings AS (SELECT r.region, e.polygon_id, e.ring, r.iy, e.x1 + (r.y - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) AS x
              FROM grid_rows r JOIN edges e ON (e.y1 > r.y) <> (e.y2 > r.y)),
numbered AS (SELECT *, row_number() OVER w AS k, lead(x) OVER w AS x_end FROM crossings
             WINDOW w AS (PARTITION BY region, polygon_id, ring, iy ORDER BY x)),
intervals AS (SELECT n.region, n.polygon_id, n.ring, n.iy, n.x AS xs, n.x_end AS xe, g.lon0, g.lon1, g.nx, g.lat0, g.lat1,
                     g.ny
              FROM numbered n JOIN grids g ON n.region = g.region WHERE n.k % 2 = 1 AND n.x_end IS NOT NULL),
candidates AS (SELECT region, polygon_id, ring, iy, xs, xe, lon0, lon1, nx, lat0, lat1, ny,
                      unnest(generate_series(
                        greatest(0, CAST(floor((xs - lon0) / ((lon1 - lon0) / (nx - 1))) AS BIGINT)),
                        least(nx - 1, CAST(ceil((xe - lon0) / ((lon1 - lon0) / (nx - 1))) AS BIGINT)))) AS ix
               FROM intervals),
nodes AS (SELECT region, polygon_id, ring, CAST(ix AS INTEGER) AS ix, CAST(iy AS INTEGER) AS iy,
                 lon0 + ix * (lon1 - lon0) / (nx - 1) AS lon, lat0 + iy * (lat1 - lat0) / (ny - 1) AS lat, xs, xe
          FROM candidates),
inside AS (SELECT * FROM nodes WHERE lon >= xs AND lon < xe),
land AS (SELECT DISTINCT o.region, o.ix, o.iy, o.lon, o.lat FROM inside o
         WHERE o.ring = 0 AND NOT EXISTS (SELECT 1 FROM inside h WHERE h.ring > 0 AND h.region = o.region
                                          AND h.polygon_id = o.polygon_id AND h.ix = o.ix AND h.iy = o.iy))
SELECT region, ix, iy, lon, lat FROM land"""


def _surface_points_sql() -> str:
    canary = ", ".join(f"'{st}'" for st in CANARY_STATES)
    parts = []
    for m in MEASURES:
        t = tenths(m.column)
        parts.append(
            f"SELECT station_id, CASE WHEN state IN ({canary}) THEN '{CANARY_GRID.region}' "
            f"ELSE '{MAINLAND_GRID.region}' END AS region, '{m.label}' AS measure, "
            f"{rounded_agg(m.agg, f'sum({t})', f'count({t})')} AS value FROM obs "
            f"WHERE date BETWEEN DATE '{STUDY_YEAR}-01-01' AND DATE '{STUDY_YEAR}-12-31' AND {m.column} IS NOT NULL "
            f"GROUP BY 1, 2")
    return "\nUNION ALL\n".join(parts)


# The 2024 station values of each surface that survive thinning: every point nominates
# the first point (by station id, province, longitude, latitude) within the radius.
THINNED_POINTS_SQL = with_separate_stations(f""", v AS ({_surface_points_sql()}),
coords AS (SELECT DISTINCT station_id, long_dec AS lon, lat_dec AS lat FROM stations
           WHERE long_dec IS NOT NULL AND lat_dec IS NOT NULL),
pts AS (SELECT v.measure || '/' || v.region AS surface, v.measure, v.region, v.station_id, c.lon, c.lat, v.value
        FROM v JOIN coords c ON v.station_id = c.station_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY surface ORDER BY split_part(station_id, '@', 1), split_part(station_id, '@', 2),
                                     lon, lat) AS r FROM pts),
nominees AS (SELECT a.surface, min(b.r) AS r FROM ranked a JOIN ranked b ON a.surface = b.surface
             AND sqrt((a.lon - b.lon) * (a.lon - b.lon) + (a.lat - b.lat) * (a.lat - b.lat)) <= {THINNING_RADIUS!r}
             GROUP BY a.surface, a.r)
SELECT surface, measure, region, station_id, lon, lat, value FROM ranked
WHERE (surface, r) IN (SELECT surface, r FROM nominees)""")

