"""Spatial operators on small made-up inputs, and the land mask against a brute-force test."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from stationstats.model import Grid
from stationstats.operators import spatial
from stationstats.sources.tables import read_table


def test_make_grid_includes_both_ends(spark):
    cells = spatial.make_grid(spark, Grid("unit", 0.0, 1.0, 0.0, 1.0, 3, 3)).collect()
    assert sorted({c.lon for c in cells}) == [0.0, 0.5, 1.0]
    assert sorted({c.lat for c in cells}) == [0.0, 0.5, 1.0]
    assert len(cells) == 9


def test_thinning_keeps_first_of_each_neighbourhood(spark):
    pts = spark.createDataFrame([("s", "a", 0.0, 0.0, 1.0), ("s", "b", 0.04, 0.0, 2.0), ("s", "c", 0.08, 0.0, 3.0)],
                                "surface string, station_id string, lon double, lat double, value double")
    kept = sorted(r.station_id for r in spatial.thin_points(pts, 0.05).collect())
    assert kept == ["a", "b"]


def test_thinning_equals_a_full_comparison(spark):
    """Crowded and lonely points in two surfaces, some repeated, some without a province."""
    rng = random.Random(5)
    pts = [(rng.choice("ab"), f"{rng.randrange(60):02}", rng.choice([None, "X", "Y"]), rng.gauss(0, 0.06), rng.gauss(0, 0.06)) for _ in range(400)]
    pts += pts[:20]
    before = lambda p: (p[1], p[2] or "", p[3], p[4])
    expected = {(p[0], *min((q for q in pts if q[0] == p[0] and math.hypot(q[3] - p[3], q[4] - p[4]) <= 0.05), key=before)[1:]) for p in pts}
    frame = spark.createDataFrame(pts, "surface string, station_id string, state string, lon double, lat double")
    kept = [tuple(r) for r in spatial.thin_points(frame, 0.05, ["station_id", "state"]).collect()]
    assert set(kept) == expected and len(kept) == sum(p in expected for p in pts)



def test_kriging_reproduces_known_values(spark):
    grid = Grid("unit", 0.0, 5.0, 0.0, 5.0, 11, 11)
    pts = spark.createDataFrame([("s", "a", 0.0, 0.0, 10.0), ("s", "b", 1.0, 0.0, 20.0), ("s", "c", 0.0, 1.0, 30.0)],
                                "surface string, station_id string, lon double, lat double, value double")
    surfaces = spark.createDataFrame([("s", "unit")], "surface string, region string")
    est = {(r.ix, r.iy): r.value for r in spatial.krige(pts, surfaces, spatial.make_grid(spark, grid), grids=[grid],
                                                        tile=4).collect()}
    assert len(est) == 121
    assert est[(0, 0)] == pytest.approx(10.0, abs=1e-6)
    assert est[(1, 0)] == pytest.approx(15.850671, abs=1e-6)
    assert est[(5, 0)] == pytest.approx(21.234640, abs=1e-6)
    assert est[(1, 1)] == pytest.approx(21.035549, abs=1e-6)
    assert est[(10, 10)] == pytest.approx(21.035549, abs=1e-6)


def test_tiled_kriging_equals_exact_on_small_networks(spark):
    grid = Grid("wide", 0.0, 20.0, 0.0, 20.0, 41, 41)
    pts = spark.createDataFrame([("s", "a", 0.0, 0.0, 10.0), ("s", "b", 1.0, 0.0, 20.0), ("s", "c", 0.0, 1.0, 30.0),
                                 ("t", "d", 20.0, 20.0, 5.0)],
                                "surface string, station_id string, lon double, lat double, value double")
    surfaces = spark.createDataFrame([("s", "wide"), ("t", "wide")], "surface string, region string")
    cells = spatial.make_grid(spark, grid)
    exact, tiled = ({(r.surface, r.ix, r.iy): r.value for r in f(pts, surfaces, cells, grids=[grid], tile=4).collect()}
                    for f in (spatial.krige, spatial.tiled_krige))
    # One value per surface and cell, including tiles that no point of the surface reaches.
    assert len(tiled) == 2 * 41 * 41
    assert tiled == pytest.approx(exact, abs=1e-6)
    assert tiled[("s", 1, 0)] == pytest.approx(15.850671, abs=1e-6)


def test_tiled_kriging_is_bounded_and_close_on_a_dense_network(spark):
    rng = np.random.default_rng(3)
    # A smooth made-up field at 1,500 points, half of them crowded into one corner.
    xy = np.vstack([rng.uniform(0, 16, (750, 2)), rng.uniform(0, 3, (750, 2))])
    z = 10 + 4 * np.sin(xy[:, 0] / 3) + 3 * np.cos(xy[:, 1] / 4)
    grid = Grid("g", 0.0, 16.0, 0.0, 16.0, 65, 65)
    pts = spark.createDataFrame([("s", float(x), float(y), float(v)) for (x, y), v in zip(xy, z)],
                                "surface string, lon double, lat double, value double")
    surfaces = spark.createDataFrame([("s", "g")], "surface string, region string")
    cells = spatial.make_grid(spark, grid)
    exact, tiled = ({(r.ix, r.iy): r.value for r in df.collect()} for df in (
        spatial.krige(pts, surfaces, cells, grids=[grid], tile=8),
        spatial.tiled_krige(pts, surfaces, cells, grids=[grid], tile=8, most=100)))
    assert exact.keys() == tiled.keys()
    # Local fits lean on the local mean where points are sparse, which must not cost accuracy.
    keys = np.array(sorted(exact)) / 4
    field = 10 + 4 * np.sin(keys[:, 0] / 3) + 3 * np.cos(keys[:, 1] / 4)
    of_exact, of_tiled = (np.array([est[k] for k in sorted(est)]) - field for est in (exact, tiled))
    assert np.abs(of_exact - of_tiled).mean() < 0.1
    assert np.sqrt((of_tiled ** 2).mean()) <= np.sqrt((of_exact ** 2).mean())
    tiles = spatial._tiles(cells, 8).select("region", "tx", "ty").distinct()
    weights = spatial.neighbourhood_weights(pts, surfaces, tiles, 4, 100, spatial.DEFAULT_VARIOGRAM, [grid], 8)
    # At most 64 points from each of nine tiles and four from each of nine blocks a level.
    assert max(r["count"] for r in weights.groupBy("tx", "ty").count().collect()) <= 9 * 64 + 5 * 36 + 1


def test_kriging_matches_dense_solve(spark):
    """Dual-form estimates equal a per-target ordinary-kriging solve."""
    rng = np.random.default_rng(7)
    xy = rng.uniform(0, 3, size=(12, 2))
    z = rng.normal(10, 3, size=12)
    grid = Grid("g", 0.0, 3.0, 0.0, 3.0, 7, 7)
    pts = spark.createDataFrame([("s", str(i), float(x), float(y), float(v)) for i, ((x, y), v) in enumerate(zip(xy, z))],
                                "surface string, station_id string, lon double, lat double, value double")
    surfaces = spark.createDataFrame([("s", "g")], "surface string, region string")
    got = {(r.ix, r.iy): r.value for r in spatial.krige(pts, surfaces, spatial.make_grid(spark, grid), grids=[grid],
                                                        tile=3).collect()}
    sill, rng_, nug = 10.0, 2.0, 0.1
    d = np.hypot(xy[:, None, 0] - xy[None, :, 0], xy[:, None, 1] - xy[None, :, 1])
    a = np.ones((13, 13))
    a[:12, :12] = spatial.variogram_values(d, sill, rng_, nug)
    a[12, 12] = 0
    for (ix, iy), v in got.items():
        t = np.array([ix * 0.5, iy * 0.5])
        g = spatial.variogram_values(np.hypot(xy[:, 0] - t[0], xy[:, 1] - t[1]), sill, rng_, nug)
        lam = np.linalg.solve(a, np.concatenate([g, [1.0]]))[:12]
        assert v == pytest.approx(float(lam @ z), abs=1e-6)


def test_mask_keeps_inside_and_drops_hole(spark):
    b = spark.createDataFrame([("sq", 0, [0.0, 4.0, 4.0, 0.0], [0.0, 0.0, 4.0, 4.0]),
                               ("sq", 1, [1.0, 2.0, 2.0, 1.0, 1.0], [1.0, 1.0, 2.0, 2.0, 1.0])],
                              "polygon_id string, ring int, lon array<double>, lat array<double>")
    grid = Grid("g", 0.0, 6.0, 0.0, 6.0, 13, 13)
    cells = {(r.lon, r.lat) for r in spatial.mask_to_polygons(b, [grid]).collect()}
    assert (3.0, 3.0) in cells
    assert (1.5, 1.5) not in cells
    assert (5.0, 5.0) not in cells


def _inside(x, y, xs, ys):
    n, ins = len(xs), False
    for i in range(n):
        x1, y1, x2, y2 = xs[i], ys[i], xs[(i + 1) % n], ys[(i + 1) % n]
        if (y1 > y) != (y2 > y) and x1 + (y - y1) * (x2 - x1) / (y2 - y1) > x:
            ins = not ins
    return ins


def test_land_mask_matches_brute_force(spark, small_dir):
    b = read_table(spark, small_dir, "boundaries")
    grid = Grid("mainland", -9.5, 4.5, 35.0, 44.0, 71, 46)
    got = {(r.ix, r.iy) for r in spatial.mask_to_polygons(b, [grid]).collect()}
    polys = {}
    for r in b.collect():
        polys.setdefault(r.polygon_id, {})[r.ring] = (r.lon, r.lat)
    want = set()
    for ix in range(grid.nx):
        for iy in range(grid.ny):
            x = grid.lon0 + ix * (grid.lon1 - grid.lon0) / (grid.nx - 1)
            y = grid.lat0 + iy * (grid.lat1 - grid.lat0) / (grid.ny - 1)
            for rings in polys.values():
                if _inside(x, y, *rings[0]) and not any(_inside(x, y, *rings[k]) for k in rings if k > 0):
                    want.add((ix, iy))
                    break
    assert got == want


def test_normalize_levels(spark):
    s = spark.createDataFrame([("s", 10.0), ("s", 15.0), ("s", 20.0), ("flat", 3.0), ("flat", 3.0)],
                              "surface string, value double")
    out = sorted((r.surface, r.value, r.level) for r in spatial.normalize_surface(s).collect())
    assert out == [("flat", 3.0, 0), ("flat", 3.0, 0), ("s", 10.0, 0), ("s", 15.0, 127), ("s", 20.0, 255)]


def test_points_in_polygons(spark):
    b = spark.createDataFrame([("sq", 0, [0.0, 4.0, 4.0, 0.0], [0.0, 0.0, 4.0, 4.0]),
                               ("sq", 1, [1.0, 2.0, 2.0, 1.0], [1.0, 1.0, 2.0, 2.0])],
                              "polygon_id string, ring int, lon array<double>, lat array<double>")
    pts = spark.createDataFrame([(3.0, 3.0), (1.5, 1.5), (5.0, 5.0)], "lon double, lat double")
    got = {(r.lon, r.lat): r.polygon_id for r in spatial.points_in_polygons(pts, b).collect()}
    assert got == {(3.0, 3.0): "sq", (1.5, 1.5): None, (5.0, 5.0): None}


def test_left_out_estimates_equal_refitted_ones(spark):
    rng = np.random.default_rng(4)
    xy, z = rng.uniform(0, 5, (30, 2)), 1000 + rng.normal(size=30)
    rows = [("s", str(i), float(x), float(y), float(v)) for i, ((x, y), v) in enumerate(zip(xy, z))] + [("lone", "a", 0.0, 0.0, 1.0)]
    points = spark.createDataFrame([*rows, ("two", "a", 0.0, 0.0, 1.0), ("two", "b", 1.0, 0.0, 5.0)],
                                   "surface string, station_id string, lon double, lat double, value double")
    found = {(r.surface, r.station_id): r.estimate for r in spatial.cross_validate(points).collect()}
    assert found[("two", "a")] == pytest.approx(5.0) and found[("two", "b")] == pytest.approx(1.0) and ("lone", "a") not in found
    for i in range(30):
        rest = np.arange(30) != i
        weights, mean = spatial.solve_weights(xy[rest], z[rest], 10.0, 2.0, 0.1)
        assert found[("s", str(i))] == pytest.approx(spatial.predict(xy[[i]], xy[rest], weights, mean, 10.0, 2.0, 0.1)[0], abs=1e-6)


def test_nearest_sites_equal_a_full_comparison(spark):
    grids = [Grid("unit", 0.0, 5.0, 0.0, 5.0, 23, 17), Grid("far", 20.0, 21.0, 3.0, 4.0, 5, 5)]
    rng = np.random.default_rng(8)
    # Sites crowded in one corner, and two that tie everywhere.
    xy = [*rng.uniform(0, 1, (40, 2)).tolist(), *rng.uniform(-3, 9, (5, 2)).tolist(), [4.0, 4.0], [4.0, 4.0]]
    sites = spark.createDataFrame([(f"s{i:02}", x, y) for i, (x, y) in enumerate(xy)] + [("none", None, 1.0)], "id string, lon double, lat double")
    found = spatial.nearest_sites(sites, ["id"], grids, tile=6).collect()
    assert len(found) == len({(r.region, r.ix, r.iy) for r in found}) == 23 * 17 + 25
    for r in found:
        distance = [np.hypot(r.lon - x, r.lat - y) for x, y in xy]
        first = next(i for i, d in enumerate(distance) if d < min(distance) + 1e-9)
        assert (r.id, r.distance) == (f"s{first:02}", pytest.approx(distance[first]))
    none = spatial.nearest_sites(sites.limit(0), ["id"], grids)
    assert none.count() == 23 * 17 + 25 and none.filter("id IS NOT NULL OR distance IS NOT NULL").count() == 0


def test_tiles_with_few_points_around_keep_them_all(spark):
    """Two points share an eighth of a tile; while few lie around, both are fitted, at any depth of blocks."""
    grid = Grid("unit", 0.0, 7.0, 0.0, 7.0, 8, 8)
    pts = spark.createDataFrame([("s", str(i), x, y, v) for i, (x, y, v) in enumerate(
        [(0.0, 0.0, 1.0), (0.1, 0.0, 9.0), (0.0, 0.1, 4.0), (7.0, 7.0, 2.0), (6.0, 7.0, 3.0), (7.0, 6.0, 5.0)])],
        "surface string, station_id string, lon double, lat double, value double")
    surfaces = spark.createDataFrame([("s", "unit")], "surface string, region string")
    est = {(r.ix, r.iy): r.value for r in spatial.tiled_krige(pts, surfaces, spatial.make_grid(spark, grid), grids=[grid], tile=2, most=5).collect()}
    assert est[(0, 0)] == pytest.approx(1.0, abs=1e-6) and est[(7, 7)] == pytest.approx(2.0, abs=1e-6)
