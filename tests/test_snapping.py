import math
import random

import pytest
from pyspark.sql import functions as F

from loamspark.functions.projection import lonlat_to_utm
from loamspark.operators.dissolve import dissolve
from loamspark.plans.terrain import snap


def test_snapping_equals_brute_force(spark):
    rng = random.Random(4)
    cells = [(1, rng.randrange(-300, 900), rng.randrange(-300, 900)) for _ in range(60)]
    points = [(i, 1, rng.uniform(-900, 1500), rng.uniform(-900, 1500)) for i in range(80)] + [(99, 2, 5.5, 6.5)]
    points += [(100, 1, cells[0][2] + 0.5, cells[0][1] + 0.5)]
    got = snap(
        spark.createDataFrame(points, "outlet_id long, grid_id long, x double, y double"),
        spark.createDataFrame(cells, "grid_id long, r int, c int"), max_dist=400.0,
    ).collect()
    assert len(got) == len(points)
    by_id = {g.outlet_id: g for g in got}
    for i, grid, x, y in points:
        near = min((math.hypot(x - c - 0.5, y - r - 0.5), r, c) for g, r, c in cells)
        if grid == 1 and near[0] <= 400:
            assert by_id[i].snapped and (by_id[i].r, by_id[i].c) == near[1:] and by_id[i].dist == pytest.approx(near[0])
        else:
            assert not by_id[i].snapped and (by_id[i].r, by_id[i].c, by_id[i].dist) == (math.floor(y), math.floor(x), None)
    assert {g.snapped for g in got} == {True, False}


def test_regions_at_negative_cells_dissolve(spark):
    cells = [(1, r, c, 7) for r in (-2, -1, 0) for c in (-1, 0, 1) if (r, c) != (-1, 0)]
    row = dissolve(spark.createDataFrame(cells, "grid_id long, r int, c int, label long"), "label").first()
    assert row.n_cells == 8 and row.area == pytest.approx(8)
    assert {frozenset((p.x, p.y) for p in ring) for ring in row.rings} == {
        frozenset({(-1, -2), (2, -2), (2, 1), (-1, 1)}), frozenset({(0, -1), (1, -1), (1, 0), (0, 0)})}


def test_known_utm_point(spark):
    at = spark.range(1).select(lonlat_to_utm(F.lit(-76.5), F.lit(40.0), 18).alias("p")).first().p
    assert at.x == pytest.approx(371957.878, abs=2e-3) and at.y == pytest.approx(4428834.709, abs=2e-3)
