"""Projections, clipping and the jobs that put layers and grids on one map."""

import math
import random

import pytest
from pyspark.sql import functions as F

from loamspark.functions.projection import lonlat_to_utm, utm_to_lonlat
from loamspark.plans import maps
from tests.conftest import write_tables

RINGS = "array<array<struct<x:double,y:double>>>"
FRAMES = "grid_id long, x0 double, y0 double, cell_size double, projection string, zone int"


def closed(*points):
    return [(float(x), float(y)) for x, y in (*points, points[0])]


def box(x0, y0, x1, y1):
    return closed((x0, y0), (x1, y0), (x1, y1), (x0, y1))


def test_projection_and_back(spark):
    rng = random.Random(7)
    points = [(rng.uniform(-82, -68), rng.uniform(1, 70), rng.randrange(16, 20)) for _ in range(200)]
    df = spark.createDataFrame(points, "lon double, lat double, zone int").withColumn("p", lonlat_to_utm(F.col("lon"), F.col("lat"), F.col("zone")))
    for row in df.withColumn("q", utm_to_lonlat(F.col("p.x"), F.col("p.y"), F.col("zone"))).collect():
        assert (row.q.x, row.q.y) == pytest.approx((row.lon, row.lat), abs=1e-11)
    p = spark.range(1).select(lonlat_to_utm(F.lit(-76.5), F.lit(40.0), 18).alias("p")).first().p
    assert (p.x, p.y) == pytest.approx((371957.878, 4428834.709), abs=6e-4)


def inside(rings, x, y):
    crossed = 0
    for ring in rings:
        for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
            crossed += ((ay > y) != (by > y)) and x < ax + (y - ay) * (bx - ax) / (by - ay)
    return crossed % 2 == 1


#: Name: rings, then area and bounds (x then y) of what lies in the box from (0, 0) to (10, 10).
CUTS = {
    "two arms of a comb": ([closed((-5, 1), (8, 1), (8, 3), (-2, 3), (-2, 6), (5, 6), (5, 8), (-5, 8))], 8 * 2 + 5 * 2, (0, 8, 1, 8)),
    "hole across the edge": ([box(-5, 2, 5, 8), box(-2, 4, 2, 6)], 5 * 6 - 2 * 2, (0, 5, 2, 8)),
    "hole over the whole box": ([box(-5, -5, 15, 15), box(-1, -1, 11, 11)], None, None),
    "separate parts and an island": ([box(1, 1, 9, 9), box(2, 2, 8, 8), box(4, 4, 6, 7), box(9.5, -3, 12, 4)], 64 - 36 + 6 + 0.5 * 4, (1, 10, 0, 9)),
    "around a corner": ([closed((8, 2), (13, 2), (13, 13), (2, 13), (2, 8), (4, 8), (4, 11), (11, 11), (11, 4), (8, 4))], 2 * 2 + 2 * 2, (2, 10, 2, 10)),
    "around a corner, one side": ([closed((8, 2), (13, 2), (13, 13), (2, 13), (2, 11), (11, 11), (11, 4), (8, 4))], 2 * 2, (8, 10, 2, 4)),
    "touches the edge": ([closed((10, 0), (12, 0), (12, 5), (10, 5))], None, None),
    "slanted": ([closed((-4, 0), (4, 8), (-4, 8))], 4 * 4 / 2, (0, 4, 4, 8)),
}


@pytest.fixture()
def folder(spark, scratch):
    frames = [(1, -76.5, 40.0, 1e-5, "longlat", None), (2, 500000.0, 4400000.0, 2.0, "utm", 18), (3, 742310.0, 4561800.0, 1.0, "utm", 17), (4, 0.0, 0.0, 1.0, "utm", None), (6, 5.0, 5.0, 1.0, "lambert", 18)]
    grids = [1, 2, 3, 4, 5, 6]
    return write_tables(spark, scratch, {
        "grid_frames": (frames, FRAMES),
        "outlets": ([(10 + g, g, 0.0, 0.0) for g in grids], "outlet_id long, grid_id long, x double, y double"),
        "plot_zones": ([(20 + g, g, "p", [box(0, 0, 10, 10)]) for g in grids if g != 3], f"plot long, grid_id long, label string, rings {RINGS}"),
        "soil_polygons": ([(30 + g, " 7 ", g, [box(5, 5, 20, 20)]) for g in grids], f"poly_id long, mukey string, grid_id long, rings {RINGS}"),
        "soil_attributes": ([(7, "Ab", "B/D")], "mapunit_key long, mapunit_symbol string, hydrologic_group string"),
        "dem_cells": ([(g, r, c, 100.0 + 0.5 * r - 0.25 * c if (r, c) != (9, 9) else -9999.0) for g in grids for r in range(30) for c in range(30)], "grid_id long, r int, c int, v double"),
    })


def test_layers_on_one_map(spark, folder, scratch):
    got = {(r.layer, r.feature_id): r for r in maps.prepare_map_layers(spark, folder, f"{scratch}/out").collect()}
    assert set(got) == {("outlet", 11), ("outlet", 12), ("outlet", 13), ("plot", 21), ("plot", 22), ("soil", 31), ("soil", 32)}
    point = got["outlet", 11]
    assert (point.x_min, point.y_max, point.area, point.rings) == (pytest.approx(371957.878, abs=1e-3), pytest.approx(4428834.709, abs=1e-3), 0.0, None)
    soil = got["soil", 32]
    assert (soil.x_min, soil.x_max, soil.y_min, soil.y_max) == (500010.0, 500020.0, 4399980.0, 4399990.0)
    assert (soil.area, soil.mapunit_symbol, soil.hydrologic_group) == (100.0, "Ab", "B/D") and got["plot", 22].mapunit_symbol is None
    rejects = spark.read.parquet(f"{scratch}/out/map_layer_rejects/*").collect()
    assert {(r.layer, r.grid_id) for r in rejects} == {(layer, g) for layer in ("outlet", "plot", "soil") for g in (4, 5, 6)}


def test_tilted_plane_survives_the_projection(spark, folder, scratch):
    got = maps.project_dem(spark, folder, f"{scratch}/out").collect()
    cells = {(r.grid_id, r.r, r.c): r.v for r in got}
    assert len(cells) == len(got) and {g for g, _, _ in cells} == {1, 2, 3}
    # The new cell of this number lies at x 12.837413, y 18.040450 of the first grid.
    assert cells[1, -4428815, 371968] == pytest.approx(100 + 0.5 * 17.540450 - 0.25 * 12.337413, abs=1e-6)
    # Same projection: new cells of 2 m fall on the old ones, without the missing one.
    assert {k: v for k, v in cells.items() if k[0] == 2} == {(2, r - 2200000, c + 250000): 100 + 0.5 * r - 0.25 * c for r in range(30) for c in range(30) if (r, c) != (9, 9)}
    third = [(r, c, v) for (g, r, c), v in cells.items() if g == 3]
    assert 750 < len(third) < 29 * 29
    near = {(r, c): v for r, c, v in third}
    right = [near[r, c + 1] - v for r, c, v in third if (r, c + 1) in near]
    down = [near[r + 1, c] - v for r, c, v in third if (r + 1, c) in near]
    assert max(right) - min(right) < 1e-5 and math.hypot(right[0], down[0]) == pytest.approx(math.hypot(0.5, 0.25), rel=2e-3)
    assert {r.grid_id for r in spark.read.parquet(f"{scratch}/out/projected_dem_rejects/*").collect()} == {4, 5, 6}
    assert {(r.grid_id, r.cell_size, r.zone) for r in spark.read.parquet(f"{scratch}/out/projected_dem_frames/*").collect()} == {(1, 1.0, 18), (2, 2.0, 18), (3, 1.0, 18)}
