"""Map surfaces: point thinning, grids, land masks, kriging and normalisation.

Distances are Euclidean in degrees.  Every table carries a ``surface`` key (for
example measure and region), so all maps of a study are computed in one job.

* The land mask is a scanline fill: each polygon edge yields the grid rows it
  crosses and its crossing longitude on each, crossings are paired into inside
  intervals per ring and row, and the intervals are exploded into node ranges.
  Only land nodes are ever generated, and no node is compared with any edge.
* Point-in-polygon tests for stations find the rings around a point by cells, then
  count the crossings to the east among the edges of those rings at its latitude.
* Thinning compares each point with its cell's first point and with those points of
  nearby cells that come before it, not with all points around.
* Kriging uses the dual form of ordinary kriging: the system ``[G 1; 1' 0][w; mu]
  = [z; 0]`` is solved once per surface with NumPy inside ``applyInPandas``, and
  the estimate ``z(x) = mu - sum_i w_i (sill - gamma(|x - x_i|))`` only involves
  points within the variogram range.  Grid cells are evaluated per tile with a
  ``cogroup`` of the tile's cells and the weights of the points near it.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..model import DEFAULT_VARIOGRAM, GRIDS, THINNING_RADIUS, Grid, Variogram

# The per-group kriging functions below run in Python workers; shipping this module's
# functions by value lets workers run them without the package being installed there.
# They only close over floats and arrays, never over package classes.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Grid nodes per tile side when evaluating surfaces and masks.
TILE_NODES = 100


# ---------------------------------------------------------------------------
# Grids
# ---------------------------------------------------------------------------

def grids_frame(spark: SparkSession, grids: Sequence[Grid] = GRIDS) -> DataFrame:
    """The grid definitions as a small DataFrame, one row per region."""
    rows = [(g.region, g.lon0, g.lon1, g.lat0, g.lat1, g.nx, g.ny) for g in grids]
    return spark.createDataFrame(rows, "region string, lon0 double, lon1 double, lat0 double, lat1 double, "
                                       "nx int, ny int")


def node_lon(grid_cols, ix):
    return grid_cols["lon0"] + ix * (grid_cols["lon1"] - grid_cols["lon0"]) / (grid_cols["nx"] - 1)


def node_lat(grid_cols, iy):
    return grid_cols["lat0"] + iy * (grid_cols["lat1"] - grid_cols["lat0"]) / (grid_cols["ny"] - 1)


def _g():
    return {k: F.col(k) for k in ("lon0", "lon1", "lat0", "lat1", "nx", "ny")}


def make_grid(spark: SparkSession, grid: Grid) -> DataFrame:
    """Every node of a grid, both ends included: ``region, ix, iy, lon, lat``.

    Built from ``spark.range`` so the nodes are generated in parallel, never listed
    on the driver.
    """
    n = grid.nx * grid.ny
    g = {"lon0": F.lit(grid.lon0), "lon1": F.lit(grid.lon1), "lat0": F.lit(grid.lat0),
         "lat1": F.lit(grid.lat1), "nx": F.lit(grid.nx), "ny": F.lit(grid.ny)}
    ix = (F.col("id") % grid.nx).cast("int")
    iy = (F.col("id") / grid.nx).cast("long").cast("int")
    return spark.range(n).select(F.lit(grid.region).alias("region"), ix.alias("ix"), iy.alias("iy"),
                                 node_lon(g, ix).alias("lon"), node_lat(g, iy).alias("lat"))


# ---------------------------------------------------------------------------
# Polygons
# ---------------------------------------------------------------------------

def polygon_edges(boundaries: DataFrame) -> DataFrame:
    """Each ring's edges, closing the ring implicitly: ``polygon_id, ring, x1, y1, x2, y2``.

    A ring that repeats its first vertex at the end gets one zero-length edge, which
    crosses no scanline and so changes nothing.
    """
    n = F.size("lon")
    idx = F.sequence(F.lit(0), n - 1)
    edges = F.transform(idx, lambda i: F.struct(
        F.get(F.col("lon"), i).alias("x1"), F.get(F.col("lat"), i).alias("y1"),
        F.get(F.col("lon"), (i + 1) % n).alias("x2"), F.get(F.col("lat"), (i + 1) % n).alias("y2")))
    return (boundaries.filter(n >= 3)
            .select("polygon_id", "ring", F.explode(edges).alias("e"))
            .select("polygon_id", "ring", "e.x1", "e.y1", "e.x2", "e.y2")
            .filter(F.col("y1") != F.col("y2")))


def _crossing_x(y):
    return F.col("x1") + (y - F.col("y1")) * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1"))


def _crosses(y):
    return (F.col("y1") > y) != (F.col("y2") > y)


def _grid_literals(grid: Grid) -> dict:
    return {"region": F.lit(grid.region), "lon0": F.lit(grid.lon0), "lon1": F.lit(grid.lon1),
            "lat0": F.lit(grid.lat0), "lat1": F.lit(grid.lat1), "nx": F.lit(grid.nx), "ny": F.lit(grid.ny)}


def ring_intervals(boundaries: DataFrame, grids: Sequence[Grid] = GRIDS) -> DataFrame:
    """Inside intervals of every ring on every grid row: ``region, polygon_id, ring, iy, x_start, x_end``.

    Each edge is expanded to the grid rows whose latitude lies within its latitude
    span (half-open, so a vertex on a row counts once), its crossing longitudes are
    numbered per ring and row, and consecutive pairs form ``[x_start, x_end)``.
    """
    edges = polygon_edges(boundaries)
    ymin, ymax = F.least("y1", "y2"), F.greatest("y1", "y2")
    parts = []
    for grid in grids:
        g = _grid_literals(grid)
        step = (g["lat1"] - g["lat0"]) / (g["ny"] - 1)
        lo = F.greatest(F.lit(0), F.floor((ymin - g["lat0"]) / step).cast("int"))
        hi = F.least(g["ny"] - 1, F.ceil((ymax - g["lat0"]) / step).cast("int"))
        parts.append(edges.filter(hi >= lo)
                     .withColumn("iy", F.explode(F.sequence(lo, hi)))
                     .withColumn("y", node_lat(g, F.col("iy")))
                     .filter(_crosses(F.col("y")))
                     .select(g["region"].alias("region"), "polygon_id", "ring", "iy",
                             _crossing_x(F.col("y")).alias("x")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    w = Window.partitionBy("region", "polygon_id", "ring", "iy").orderBy("x")
    numbered = rows.withColumn("k", F.row_number().over(w)).withColumn("x_end", F.lead("x").over(w))
    return (numbered.filter(F.col("k") % 2 == 1)
            .select("region", "polygon_id", "ring", "iy", F.col("x").alias("x_start"), "x_end")
            .filter(F.col("x_end").isNotNull()))


def interval_nodes(intervals: DataFrame, grids: DataFrame) -> DataFrame:
    """Grid nodes of each row whose longitude lies in ``[x_start, x_end)``.

    ``grids`` is :func:`grids_frame`, one row per region, broadcast to the equi-join.
    """
    g = _g()
    step = (F.col("lon1") - F.col("lon0")) / (F.col("nx") - 1)
    lo = F.greatest(F.lit(0), F.floor((F.col("x_start") - F.col("lon0")) / step).cast("int"))
    hi = F.least(F.col("nx") - 1, F.ceil((F.col("x_end") - F.col("lon0")) / step).cast("int"))
    return (intervals.join(F.broadcast(grids), "region", "inner")
            .filter(hi >= lo)
            .withColumn("ix", F.explode(F.sequence(lo, hi)))
            .withColumn("lon", node_lon(g, F.col("ix")))
            .filter((F.col("lon") >= F.col("x_start")) & (F.col("lon") < F.col("x_end")))
            .select("region", "polygon_id", "ring", "ix", "iy", "lon", node_lat(g, F.col("iy")).alias("lat")))


def mask_to_polygons(boundaries: DataFrame, grids: Sequence[Grid] = GRIDS) -> DataFrame:
    """Grid nodes inside at least one polygon: ``region, ix, iy, lon, lat``.

    A node is inside a polygon when it is inside the outline (ring 0) and inside
    none of its holes.  The hole nodes, usually few, are removed with an anti join.
    """
    nodes = interval_nodes(ring_intervals(boundaries, grids), grids_frame(boundaries.sparkSession, grids))
    outline = nodes.filter(F.col("ring") == 0)
    holes = nodes.filter(F.col("ring") > 0).select("region", "polygon_id", "ix", "iy").dropDuplicates()
    land = outline.join(holes, ["region", "polygon_id", "ix", "iy"], "left_anti")
    return land.select("region", F.col("ix").cast("int"), F.col("iy").cast("int"), "lon", "lat").dropDuplicates(
        ["region", "ix", "iy"])


def land_cells(spark: SparkSession, boundaries: DataFrame, grids: Sequence[Grid] = GRIDS) -> DataFrame:
    """Land nodes of each region's grid."""
    return mask_to_polygons(boundaries, grids)


def points_in_polygons(points: DataFrame, boundaries: DataFrame, bucket: float = 0.25) -> DataFrame:
    """The polygon containing each distinct ``(lon, lat)``: ``lon, lat, polygon_id`` (null at sea).

    Each ring covers, in every latitude bucket it spans, the longitude buckets from its
    westernmost to its easternmost edge there.  A point meets only the rings that cover
    its cell, and of these the edges of its latitude bucket; it is inside a ring when an
    odd number of them cross its latitude east of it.  Polygons are assumed not to
    overlap; if they do, the lowest id wins.
    """
    pts = points.select("lon", "lat").filter(F.col("lon").isNotNull() & F.col("lat").isNotNull()).dropDuplicates()
    at = lambda x: F.floor(x / bucket).cast("long")
    row = ["polygon_id", "ring", "row"]
    edges = polygon_edges(boundaries).withColumn("row", F.explode(F.sequence(at(F.least("y1", "y2")), at(F.greatest("y1", "y2")))))
    covered = (edges.groupBy(*row).agg(F.min(F.least("x1", "x2")).alias("west"), F.max(F.greatest("x1", "x2")).alias("east"))
               .select(*row, F.explode(F.sequence(at(F.col("west")), at(F.col("east")))).alias("column")))
    hits = (pts.withColumn("row", at(F.col("lat"))).withColumn("column", at(F.col("lon")))
            .join(covered, ["row", "column"]).join(edges, row)
            .filter(_crosses(F.col("lat")) & (_crossing_x(F.col("lat")) > F.col("lon")))
            .groupBy("lon", "lat", "polygon_id", "ring").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") % 2 == 1))
    per_polygon = (hits.groupBy("lon", "lat", "polygon_id")
                   .agg(F.max(F.when(F.col("ring") == 0, 1).otherwise(0)).alias("in_outline"),
                        F.max(F.when(F.col("ring") > 0, 1).otherwise(0)).alias("in_hole"))
                   .filter((F.col("in_outline") == 1) & (F.col("in_hole") == 0))
                   .groupBy("lon", "lat").agg(F.min("polygon_id").alias("polygon_id")))
    return pts.join(per_polygon, ["lon", "lat"], "left")


# ---------------------------------------------------------------------------
# Thinning
# ---------------------------------------------------------------------------

def thin_points(points: DataFrame, radius: float = THINNING_RADIUS, order: Sequence[str] = ("station_id",)) -> DataFrame:
    """Thin each surface's points: every point nominates the first point (by ``order``,
    then longitude and latitude) within ``radius`` of it, itself included, and the
    distinct nominees are kept.

    All points of one small cell lie within the radius of each other, so each can at
    worst nominate the cell's first point.  From the cells around, only points that come
    before that one matter; they are picked per cell before they meet its points.  As with
    a sequential pass, two kept points can still lie within the radius of each other.
    """
    keys = [*order, "lon", "lat"]
    # The diagonal of such a cell is just below the radius, which then spans at most two cells.
    side = 0.7 * radius
    cell = ["surface", "cx", "cy"]
    placed = points.select("surface", F.struct(*keys).alias("p"), F.floor(F.col("lon") / side).cast("long").alias("cx"),
                           F.floor(F.col("lat") / side).cast("long").alias("cy"))
    first = placed.groupBy(*cell).agg(F.min("p").alias("first"))
    steps = F.explode(F.sequence(F.lit(-2), F.lit(2)))
    reached = placed.withColumn("dx", steps).withColumn("dy", steps).select(
        "surface", F.col("p").alias("n"), (F.col("cx") + F.col("dx")).alias("cx"), (F.col("cy") + F.col("dy")).alias("cy"))
    earlier = reached.join(first, cell).filter(F.col("n") <= F.col("first")).select(*cell, "n").distinct()
    nominee = (placed.join(earlier, cell)
               .filter(F.hypot(F.col("p.lon") - F.col("n.lon"), F.col("p.lat") - F.col("n.lat")) <= radius)
               .groupBy("surface", "p").agg(F.min("n").alias("n")).select("surface", "n.*").distinct())
    # A key may be null, as a province can be.
    same = [F.col(f"points.{k}").eqNullSafe(F.col(f"kept.{k}")) for k in ("surface", *keys)]
    return points.alias("points").join(nominee.alias("kept"), same, "left_semi").select(*points.columns)


# ---------------------------------------------------------------------------
# Kriging
# ---------------------------------------------------------------------------

def variogram_values(h: np.ndarray, sill: float, rng: float, nugget: float) -> np.ndarray:
    """Spherical variogram: 0 at distance 0, nugget plus the spherical rise up to the range, sill beyond."""
    s = np.minimum(h / rng, 1.0)
    g = nugget + (sill - nugget) * (1.5 * s - 0.5 * s ** 3)
    g = np.where(h >= rng, sill, g)
    return np.where(h == 0, 0.0, g)


def solve_weights(xy: np.ndarray, z: np.ndarray, sill: float, rng: float,
                  nugget: float) -> tuple[np.ndarray, float]:
    """Dual ordinary-kriging weights ``w`` and mean ``mu`` for points ``xy`` with values ``z``."""
    n = len(z)
    d = np.hypot(xy[:, None, 0] - xy[None, :, 0], xy[:, None, 1] - xy[None, :, 1])
    a = np.ones((n + 1, n + 1))
    a[:n, :n] = variogram_values(d, sill, rng, nugget)
    a[n, n] = 0.0
    rhs = np.concatenate([z, [0.0]])
    try:
        sol = np.linalg.solve(a, rhs)
    except np.linalg.LinAlgError:
        sol = np.linalg.lstsq(a, rhs, rcond=None)[0]
    return sol[:n], float(sol[n])


def predict(xy_targets: np.ndarray, xy: np.ndarray, w: np.ndarray, mu: float, sill: float, rng: float,
            nugget: float) -> np.ndarray:
    """Kriged estimates at the targets from dual weights: ``mu - sum w_i (sill - gamma(h_i))``."""
    if len(w) == 0:
        return np.full(len(xy_targets), mu)
    d = np.hypot(xy_targets[:, None, 0] - xy[None, :, 0], xy_targets[:, None, 1] - xy[None, :, 1])
    c = sill - variogram_values(d, sill, rng, nugget)
    return mu - c @ w


def _params(v: Variogram) -> tuple[float, float, float]:
    return float(v.sill), float(v.range), float(v.nugget)


WEIGHT_SCHEMA = "surface string, lon double, lat double, w double, mu double"


def kriging_weights(points: DataFrame, variogram: Variogram = DEFAULT_VARIOGRAM) -> DataFrame:
    """Solve each surface's kriging system: ``surface, lon, lat, w, mu`` per point.

    One group per surface holds that surface's points (one per station after
    thinning, so its size is the size of the station network); the solve is cubic in
    that number.  For networks too large for one solve, use :func:`tiled_krige`.
    """
    sill, rng, nugget = _params(variogram)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        xy = pdf[["lon", "lat"]].to_numpy(dtype=float)
        z = pdf["value"].to_numpy(dtype=float)
        w, mu = solve_weights(xy, z, sill, rng, nugget)
        return pd.DataFrame({"surface": pdf["surface"].to_numpy(), "lon": xy[:, 0], "lat": xy[:, 1],
                             "w": w, "mu": np.full(len(w), mu)})

    clean = points.select("surface", "lon", "lat", F.col("value").cast("double")).filter(
        F.col("lon").isNotNull() & F.col("lat").isNotNull() & F.col("value").isNotNull())
    return clean.groupBy("surface").applyInPandas(solve, WEIGHT_SCHEMA)


def left_out_estimates(xy: np.ndarray, z: np.ndarray, sill: float, rng: float, nugget: float) -> np.ndarray:
    """The kriged estimate at each point from all others, from one inverse instead of a solve per point.

    Leaving point i out changes the solution so that its error is the i-th weight over
    the i-th entry of the inverse's diagonal.
    """
    n = len(z)
    a = np.ones((n + 1, n + 1))
    a[:n, :n] = variogram_values(np.hypot(xy[:, None, 0] - xy[None, :, 0], xy[:, None, 1] - xy[None, :, 1]), sill, rng, nugget)
    a[n, n] = 0.0
    inverse = np.linalg.inv(a)
    # Taking the mean off first keeps large values from costing digits; it is added back by the constraint.
    mean = z.mean()
    return z - (inverse[:n, :n] @ (z - mean)) / np.diag(inverse)[:n]


def cross_validate(points: DataFrame, variogram: Variogram = DEFAULT_VARIOGRAM) -> DataFrame:
    """Each point's estimate from all other points of its surface: the columns of ``points`` and ``estimate``.

    Surfaces of a single point give no row.  One group holds one surface's points.  After
    thinning these are bounded by the area over the square of the thinning radius, not by
    the size of the network.
    """
    sill, rng, nugget = _params(variogram)

    def estimate(pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) < 2:
            return pdf.iloc[:0].assign(estimate=np.zeros(0))
        return pdf.assign(estimate=left_out_estimates(pdf[["lon", "lat"]].to_numpy(float), pdf["value"].to_numpy(float), sill, rng, nugget))

    schema = ", ".join(f"`{name}` {kind}" for name, kind in points.dtypes)
    return points.groupBy("surface").applyInPandas(estimate, f"{schema}, estimate double")


SURFACE_SCHEMA = "surface string, region string, ix int, iy int, lon double, lat double, value double"


def _surface_frame(surface, region, ix, iy, lon, lat, value) -> pd.DataFrame:
    return pd.DataFrame({
        "surface": np.asarray(surface, dtype=object), "region": np.asarray(region, dtype=object),
        "ix": np.asarray(ix, dtype=np.int32), "iy": np.asarray(iy, dtype=np.int32),
        "lon": np.asarray(lon, dtype=np.float64), "lat": np.asarray(lat, dtype=np.float64),
        "value": np.asarray(value, dtype=np.float64)})


def _stack_surfaces(cell_pdf: pd.DataFrame, targets: np.ndarray, parts: list) -> pd.DataFrame:
    """One output row per cell and surface, as plain NumPy columns."""
    k = len(parts)
    n = len(cell_pdf)
    return _surface_frame(
        np.repeat(np.array([p[0] for p in parts], dtype=object), n),
        np.tile(np.asarray(cell_pdf["region"], dtype=object), k),
        np.tile(cell_pdf["ix"].to_numpy(dtype=np.int32), k), np.tile(cell_pdf["iy"].to_numpy(dtype=np.int32), k),
        np.tile(targets[:, 0], k), np.tile(targets[:, 1], k),
        np.concatenate([p[1] for p in parts]) if parts else np.array([], dtype=np.float64))


def _tiles(cells: DataFrame, tile: int) -> DataFrame:
    return (cells.withColumn("tx", (F.col("ix") / tile).cast("int"))
            .withColumn("ty", (F.col("iy") / tile).cast("int")))


def _evaluate_tiles(tiled: DataFrame, tile_weights: DataFrame, variogram: Variogram) -> DataFrame:
    """Estimates at every cell from the weighted points sent to its tile; a row without
    coordinates carries a surface's mean to tiles that no point reaches."""
    sill, rng, nugget = _params(variogram)

    def evaluate(cell_pdf: pd.DataFrame, w_pdf: pd.DataFrame) -> pd.DataFrame:
        if cell_pdf.empty or w_pdf.empty:
            return _surface_frame([], [], [], [], [], [], [])
        targets = cell_pdf[["lon", "lat"]].to_numpy(dtype=float)
        parts = []
        for surface, grp in w_pdf.groupby("surface", sort=False):
            pts = grp[grp["lon"].notna()]
            est = predict(targets, pts[["lon", "lat"]].to_numpy(dtype=float), pts["w"].to_numpy(dtype=float),
                          float(grp["mu"].iloc[0]), sill, rng, nugget)
            parts.append((surface, est))
        return _stack_surfaces(cell_pdf, targets, parts)

    return (tiled.select("region", "tx", "ty", "ix", "iy", "lon", "lat").groupBy("region", "tx", "ty")
            .cogroup(tile_weights.groupBy("region", "tx", "ty"))
            .applyInPandas(evaluate, SURFACE_SCHEMA))


def krige_cells(weights: DataFrame, surfaces: DataFrame, cells: DataFrame,
                variogram: Variogram = DEFAULT_VARIOGRAM, grids: Sequence[Grid] = GRIDS,
                tile: int = TILE_NODES) -> DataFrame:
    """Evaluate kriged surfaces at grid cells, tile by tile.

    ``surfaces`` maps each ``surface`` to the ``region`` whose ``cells`` it covers.
    Every weighted point is sent to the tiles its variogram range can reach (found by
    arithmetic on the tile index, not by a join), every tile also receives each
    surface's mean, and one pandas call per tile evaluates all of the region's
    surfaces for the tile's cells.
    """
    rng = float(variogram.range)
    spark = cells.sparkSession
    g = grids_frame(spark, grids)
    tiled = _tiles(cells, tile)
    tile_keys = tiled.select("region", "tx", "ty").dropDuplicates()
    w = weights.join(F.broadcast(surfaces.select("surface", "region").dropDuplicates()), "surface", "inner")
    w = w.join(F.broadcast(g), "region", "inner")
    span_x = (F.col("lon1") - F.col("lon0")) / (F.col("nx") - 1) * tile
    span_y = (F.col("lat1") - F.col("lat0")) / (F.col("ny") - 1) * tile
    tx_lo = F.floor((F.col("lon") - rng - F.col("lon0")) / span_x).cast("int")
    tx_hi = F.floor((F.col("lon") + rng - F.col("lon0")) / span_x).cast("int")
    ty_lo = F.floor((F.col("lat") - rng - F.col("lat0")) / span_y).cast("int")
    ty_hi = F.floor((F.col("lat") + rng - F.col("lat0")) / span_y).cast("int")
    max_tx = ((F.col("nx") - 1) / tile).cast("int")
    max_ty = ((F.col("ny") - 1) / tile).cast("int")
    point_rows = (w.withColumn("tx", F.explode(F.sequence(F.greatest(tx_lo, F.lit(0)), F.least(tx_hi, max_tx))))
                  .withColumn("ty", F.explode(F.sequence(F.greatest(ty_lo, F.lit(0)), F.least(ty_hi, max_ty))))
                  .select("region", "tx", "ty", "surface", "lon", "lat", "w", "mu"))
    means = w.select("surface", "region", "mu").dropDuplicates(["surface"])
    mean_rows = (means.join(tile_keys, "region", "inner")
                 .select("region", "tx", "ty", "surface", F.lit(None).cast("double").alias("lon"),
                         F.lit(None).cast("double").alias("lat"), F.lit(0.0).alias("w"), "mu"))
    tile_weights = point_rows.unionByName(mean_rows)

    return _evaluate_tiles(tiled, tile_weights, variogram)


def krige(points: DataFrame, surfaces: DataFrame, cells: DataFrame,
          variogram: Variogram = DEFAULT_VARIOGRAM, grids: Sequence[Grid] = GRIDS,
          tile: int = TILE_NODES) -> DataFrame:
    """Ordinary kriging of each surface's points onto its region's cells (estimate only)."""
    return krige_cells(kriging_weights(points, variogram), surfaces, cells, variogram, grids, tile)


def _blocks(df: DataFrame, depth: int, tile: int) -> DataFrame:
    """Each point once per level, with the block ``bx, by`` that holds it there; a block of
    level 0 covers the whole grid, and one of level ``depth`` is a tile."""
    side = F.lit(tile) * F.pow(F.lit(2), F.lit(depth) - F.col("level"))
    return (df.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(depth)))).withColumn("side", side)
            .withColumn("bx", F.floor(F.col("px") / F.col("side")).cast("int"))
            .withColumn("by", F.floor(F.col("py") / F.col("side")).cast("int")))


def _around(df: DataFrame) -> DataFrame:
    """Each row once for its block and for each of the eight blocks around it."""
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    return (df.withColumn("_dx", F.explode(steps)).withColumn("_dy", F.explode(steps))
            .withColumn("bx", F.col("bx") + F.col("_dx")).withColumn("by", F.col("by") + F.col("_dy")).drop("_dx", "_dy"))


def neighbourhood_weights(points: DataFrame, surfaces: DataFrame, tiles: DataFrame, depth: int, most: int,
                          variogram: Variogram, grids: Sequence[Grid], tile: int) -> DataFrame:
    """Kriging weights per tile, ``region, tx, ty, surface, lon, lat, w, mu``, solved per block.

    See :func:`tiled_krige` for the blocks and the points each is fitted with.
    """
    sill, rng, nugget = _params(variogram)
    block = ["surface", "level", "bx", "by"]
    step_x = (F.col("lon1") - F.col("lon0")) / (F.col("nx") - 1)
    step_y = (F.col("lat1") - F.col("lat0")) / (F.col("ny") - 1)
    g = F.broadcast(grids_frame(points.sparkSession, grids))
    known = F.broadcast(surfaces.select("surface", "region").dropDuplicates())
    placed = (points.select("surface", "lon", "lat", F.col("value").cast("double")).dropna()
              .join(known, "surface").join(g, "region")
              .withColumn("px", F.greatest(F.lit(0), F.least(F.col("nx") - 1, F.round((F.col("lon") - F.col("lon0")) / step_x))))
              .withColumn("py", F.greatest(F.lit(0), F.least(F.col("ny") - 1, F.round((F.col("lat") - F.col("lat0")) / step_y)))))
    at = _blocks(placed.select("surface", "lon", "lat", "value", "px", "py"), depth, tile)

    crowded = (_around(at.groupBy(*block).agg(F.count("*").alias("n"))).groupBy(*block).agg(F.sum("n").alias("n"))
               .filter(F.col("n") > most).select(*block, F.lit(1).alias("crowded")))
    # The blocks around a block lie within those around its parent, so crowded levels come first.
    up = F.pow(F.lit(2), F.lit(depth) - F.col("level"))
    chain = (tiles.join(known, "region").withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(depth))))
             .withColumn("bx", F.floor(F.col("tx") / up).cast("int")).withColumn("by", F.floor(F.col("ty") / up).cast("int")))
    leaf_of = (chain.join(crowded, block, "left").groupBy("region", "tx", "ty", "surface")
               .agg(F.count(F.when(F.col("level") < depth, F.col("crowded"))).cast("int").alias("level"),
                    F.count(F.when(F.col("level") == depth, F.col("crowded"))).cast("int").alias("dense"))
               .withColumn("bx", F.floor(F.col("tx") / up).cast("int")).withColumn("by", F.floor(F.col("ty") / up).cast("int")))

    # All points of a block, and one for each part of it: a half of its side, or an eighth of a tile's
    # where more than ``most`` lie around even a tile.
    def one_per(part: float, rows: DataFrame) -> DataFrame:
        cut = F.col("side") / part
        return (rows.groupBy(*block, F.floor(F.col("px") / cut), F.floor(F.col("py") / cut))
                .agg(F.min(F.struct("lon", "lat", "value")).alias("p")).select(*block, "p.*"))

    stock = (at.select(*block, "lon", "lat", "value").withColumn("part", F.lit("all"))
             .unionByName(one_per(8, at.filter(F.col("level") == depth)).withColumn("part", F.lit("eighths")))
             .unionByName(one_per(2, at).withColumn("part", F.lit("halves"))))
    leaf = F.struct("level", "bx", "by", "dense")
    rise = F.pow(F.lit(2), F.col("leaf.level") - F.col("level"))
    wanted = _around(leaf_of.select("surface", leaf.alias("leaf")).distinct()
                     .withColumn("level", F.explode(F.sequence(F.lit(0), F.col("leaf.level"))))
                     .withColumn("bx", F.floor(F.col("leaf.bx") / rise).cast("int"))
                     .withColumn("by", F.floor(F.col("leaf.by") / rise).cast("int"))
                     .withColumn("part", F.when(F.col("level") < F.col("leaf.level"), "halves")
                                 .when(F.col("leaf.dense") > 0, "eighths").otherwise("all")))
    chosen = wanted.join(stock, [*block, "part"]).select("surface", "leaf.*", "lon", "lat", "value").drop("dense").distinct()

    def solve(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        xy = pdf[["lon", "lat"]].to_numpy(dtype=float)
        w, mu = solve_weights(xy, pdf["value"].to_numpy(dtype=float), sill, rng, nugget)
        return pdf[["surface", "level", "bx", "by", "lon", "lat"]].assign(w=w, mu=mu)

    solved = leaf_of.join(chosen.groupBy(*block).applyInPandas(
        solve, "surface string, level int, bx int, by int, lon double, lat double, w double, mu double"), block).join(g, "region")
    # Points beyond the variogram's range of a tile add nothing there but the mean.
    west, south = F.col("lon0") + F.col("tx") * tile * step_x, F.col("lat0") + F.col("ty") * tile * step_y
    near = (F.col("lon").between(west - rng, west + tile * step_x + rng)
            & F.col("lat").between(south - rng, south + tile * step_y + rng))
    columns = ["region", "tx", "ty", "surface", "lon", "lat", "w", "mu"]
    means = solved.groupBy("region", "tx", "ty", "surface").agg(F.first("mu").alias("mu")).select(
        "region", "tx", "ty", "surface", F.lit(None).cast("double").alias("lon"), F.lit(None).cast("double").alias("lat"),
        F.lit(0.0).alias("w"), "mu")
    # New column identities, so the result can meet the tiles that it was made from.
    return solved.filter(near).select(*columns).unionByName(means).toDF(*columns)


def tiled_krige(points: DataFrame, surfaces: DataFrame, cells: DataFrame,
                variogram: Variogram = DEFAULT_VARIOGRAM, grids: Sequence[Grid] = GRIDS,
                tile: int = TILE_NODES, most: int = 500) -> DataFrame:
    """Approximate kriging for networks too large for one solve.

    The grid is halved into blocks until a block and the eight around it hold at most
    ``most`` points, or it is one tile.  Each block is fitted once, with those points and,
    from farther away, one point for each part of the larger blocks around it, so far
    regions count with fewer points.  Only where more than ``most`` points lie around a
    single tile are they thinned too.  A solve therefore has a fixed largest size however
    large the network is, and a network of up to ``most`` points is fitted exactly.
    """
    depth = max(0, int(np.ceil(np.log2(max(max(g.nx, g.ny) for g in grids) / tile))))
    tiled = _tiles(cells, tile)
    weights = neighbourhood_weights(points, surfaces, tiled.select("region", "tx", "ty").distinct(), depth, most,
                                    variogram, grids, tile)
    return _evaluate_tiles(tiled, weights, variogram)


# ---------------------------------------------------------------------------
# Nearest sites
# ---------------------------------------------------------------------------

# Distances that differ by less than this tie.
TIE = 1e-9
# Side of the cells that sites are gathered in, in degrees.
SITE_CELL = 0.25


def cells_in_reach(tiles: np.ndarray, cells: np.ndarray, side: float) -> list[np.ndarray]:
    """For each tile (west, south, east, north), the numbers of the cells that can hold the nearest site of one of its nodes.

    Every cell holds a site, so a node is never farther from its nearest site than from the
    far corner of any cell.
    """
    low, high = cells * side, (cells + 1) * side
    out = []
    for west, south, east, north in tiles:
        near = np.hypot(np.maximum(0, np.maximum(low[:, 0] - east, west - high[:, 0])), np.maximum(0, np.maximum(low[:, 1] - north, south - high[:, 1])))
        far = np.hypot(np.maximum(high[:, 0] - west, east - low[:, 0]), np.maximum(high[:, 1] - south, north - low[:, 1]))
        out.append(np.flatnonzero(near <= far.min() + 2 * TIE))
    return out


def nearest_of(nodes: np.ndarray, sites: np.ndarray, block: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """The number of each node's nearest site and its distance; of tied sites the first.

    Nodes come in blocks of neighbours, and a block is compared only with sites that can
    be nearest to one of it.
    """
    found, distance = np.zeros(len(nodes), int), np.zeros(len(nodes))
    for at in range(0, len(nodes), block):
        own = nodes[at:at + block]
        middle = (own.min(0) + own.max(0)) / 2
        reach = np.hypot(*(own - middle).T).max()
        there = np.hypot(*(sites - middle).T)
        near = np.flatnonzero(there <= there.min() + 2 * reach + 2 * TIE)
        d = np.hypot(own[:, None, 0] - sites[None, near, 0], own[:, None, 1] - sites[None, near, 1])
        first = (d < d.min(1, keepdims=True) + TIE).argmax(1)
        found[at:at + block], distance[at:at + block] = near[first], d[np.arange(len(own)), first]
    return found, distance


def nearest_sites(sites: DataFrame, keys: Sequence[str], grids: Sequence[Grid] = GRIDS, tile: int = TILE_NODES) -> DataFrame:
    """Every node of the full grids with its nearest site: ``region, ix, iy, lon, lat, keys..., distance``.

    ``sites`` has ``lon, lat`` and string ``keys``, which decide ties, lowest first.  Without
    any site the keys and the distance are null.  Sites are gathered in cells of
    ``SITE_CELL`` degrees; each tile meets the sites of those cells only that can matter to
    it.  The list of occupied cells passes through the driver and has at most about a
    million rows, however many sites there are.
    """
    spark = sites.sparkSession
    cell = sites.select(*keys, "lon", "lat").dropna(subset=["lon", "lat"]).withColumn(
        "cx", F.floor(F.col("lon") / SITE_CELL)).withColumn("cy", F.floor(F.col("lat") / SITE_CELL))
    occupied = np.array([tuple(r) for r in cell.select("cx", "cy").distinct().collect()], dtype=np.int64).reshape(-1, 2)
    if not len(occupied):
        nodes = make_grid(spark, grids[0])
        for grid in grids[1:]:
            nodes = nodes.unionByName(make_grid(spark, grid))
        return nodes.select("*", *[F.lit(None).cast("string").alias(k) for k in keys], F.lit(None).cast("double").alias("distance"))

    tiles = [(g.region, tx, ty) for g in grids for tx in range(-(-g.nx // tile)) for ty in range(-(-g.ny // tile))]
    known = {g.region: (g.lon0, g.lon1, g.lat0, g.lat1, g.nx, g.ny) for g in grids}

    def axis(start: float, end: float, n: int, t: int) -> tuple[np.ndarray, np.ndarray]:
        i = np.arange(t * tile, min(n, (t + 1) * tile))
        return i, start + i * (end - start) / (n - 1)

    spans = []
    for region, tx, ty in tiles:
        lon0, lon1, lat0, lat1, nx, ny = known[region]
        x, y = axis(lon0, lon1, nx, tx)[1], axis(lat0, lat1, ny, ty)[1]
        spans.append((x[0], y[0], x[-1], y[-1]))
    reach = pd.DataFrame([(*t, *occupied[c]) for t, near in zip(tiles, cells_in_reach(np.array(spans), occupied, SITE_CELL)) for c in near.tolist()],
                         columns=["region", "tx", "ty", "cx", "cy"])

    def place(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        region, tx, ty = key
        lon0, lon1, lat0, lat1, nx, ny = known[region]
        (ix, lon), (iy, lat) = axis(lon0, lon1, nx, tx), axis(lat0, lat1, ny, ty)
        pdf = pdf.sort_values(list(keys), na_position="first", ignore_index=True)
        nodes = np.column_stack([np.tile(lon, len(lat)), np.repeat(lat, len(lon))])
        site, distance = nearest_of(nodes, pdf[["lon", "lat"]].to_numpy(float))
        out = pd.DataFrame({"region": region, "ix": np.tile(ix, len(iy)), "iy": np.repeat(iy, len(ix)), "lon": nodes[:, 0], "lat": nodes[:, 1]})
        for k in keys:
            out[k] = pdf[k].to_numpy(object)[site]
        return out.assign(distance=distance)

    kinds = ", ".join(f"{k} string" for k in keys)
    pairs = spark.createDataFrame(reach, "region string, tx int, ty int, cx long, cy long")
    return cell.join(pairs, ["cx", "cy"]).groupBy("region", "tx", "ty").applyInPandas(
        place, f"region string, ix int, iy int, lon double, lat double, {kinds}, distance double")


# ---------------------------------------------------------------------------
# Normalisation
# ---------------------------------------------------------------------------

def normalize_surface(surface: DataFrame, levels: int = 256) -> DataFrame:
    """Min-max scale each surface's values and truncate to a level in ``0..levels-1``.

    A flat surface gets level 0.  The per-surface extremes are one row per surface,
    so they are broadcast back to the cells.
    """
    ext = surface.groupBy("surface").agg(F.min("value").alias("_vmin"), F.max("value").alias("_vmax"))
    span = F.col("_vmax") - F.col("_vmin")
    scaled = F.floor((F.col("value") - F.col("_vmin")) / span * (levels - 1))
    level = F.when(span > 0, F.least(F.greatest(scaled, F.lit(0)), F.lit(levels - 1))).otherwise(F.lit(0))
    return (surface.join(F.broadcast(ext), "surface", "inner")
            .withColumn("level", level.cast("int"))
            .drop("_vmin", "_vmax"))


__all__ = [
    "grids_frame", "make_grid", "polygon_edges", "ring_intervals", "interval_nodes", "mask_to_polygons",
    "land_cells", "points_in_polygons", "thin_points", "variogram_values", "solve_weights", "predict",
    "kriging_weights", "krige_cells", "krige", "neighbourhood_weights",
    "tiled_krige", "cross_validate", "nearest_sites", "normalize_surface",
]
