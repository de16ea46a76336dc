import math
import random

import pytest
from pyspark.sql import functions as F

from loamspark.operators import drainage, grid
from loamspark.operators.breach import breach
from loamspark.operators.dissolve import dissolve
from loamspark.plans import terrain


def cells_df(spark, values, grid_id=1):
    rows = [(grid_id, r, c, float(v)) for r, row in enumerate(values) for c, v in enumerate(row) if v is not None]
    return spark.createDataFrame(rows, "grid_id bigint, r int, c int, v double")


def test_slope_and_twi_examples(spark):
    plane = [[0.1 * c for c in range(3)] for _ in range(3)]
    r = grid.horn_slope(cells_df(spark, plane)).collect()
    assert len(r) == 1 and r[0].slope_deg == pytest.approx(5.710593, abs=1e-6)
    acc = spark.createDataFrame([(1, 1, 1, 100)], "grid_id bigint, r int, c int, acc bigint")
    twi = terrain.twi(acc, spark.createDataFrame([(1, 1, 1, r[0].slope_deg)], "grid_id bigint, r int, c int, slope_deg double"))
    assert twi.first().twi == pytest.approx(6.907755, abs=1e-6)
    flat = terrain.twi(acc, spark.createDataFrame([(1, 1, 1, 0.0)], "grid_id bigint, r int, c int, slope_deg double"))
    assert flat.first().twi is None


def test_d8_tie_order_prefers_east(spark):
    # Equal drops east and south: east wins.
    values = [[5, 5, 5], [5, 5, 4], [5, 4, 5]]
    d = {(r.r, r.c): (r.to_r, r.to_c) for r in terrain.directions(cells_df(spark, values)).collect()}
    assert d[(1, 1)] == (1, 2)


def brute_force_acc(values):
    h, w = len(values), len(values[0])
    target = {}
    for r in range(h):
        for c in range(w):
            best = None
            for k, (_, dr, dc) in enumerate(grid.D8):
                rr, cc = r + dr, c + dc
                if 0 <= rr < h and 0 <= cc < w:
                    drop = (values[r][c] - values[rr][cc]) / (math.sqrt(2) if dr and dc else 1.0)
                    if drop > 0 and (best is None or drop > best[0]):
                        best = (drop, (rr, cc))
            target[(r, c)] = best[1] if best else None
    acc = {k: 0 for k in target}
    for start in target:
        cur = start
        while cur is not None:
            acc[cur] += 1
            cur = target[cur]
    return acc


@pytest.mark.parametrize("tile", [3, 4, 256])
def test_accumulation_matches_brute_force(spark, tile):
    rng = random.Random(7)
    values = [[rng.randint(0, 30) + 0.5 * r for c in range(12)] for r in range(10)]
    got = {(r.r, r.c): r.a for r in drainage.accumulate(terrain.directions(cells_df(spark, values)), tile).collect()}
    assert got == brute_force_acc(values)


@pytest.mark.parametrize("tile", [2, 5, 256])
def test_long_paths_through_many_tiles(spark, tile):
    # One path winds through every row of the grid, which also has negative cells.
    path = [(r, c if r % 2 else 8 - c) for r in range(-6, 7) for c in range(9)]
    edges = spark.createDataFrame([(1, *a, *b) for a, b in zip(path, path[1:])] + [(1, *path[-1], None, None), (2, 0, 0, None, None)], "grid_id bigint, r int, c int, to_r int, to_c int")
    got = {(r.grid_id, r.r, r.c): r.a for r in drainage.accumulate(edges, tile).collect()}
    assert got == {(1, *cell): i + 1 for i, cell in enumerate(path)} | {(2, 0, 0): 1}
    seeds = {path[20]: 5, path[21]: 6, path[70]: 7}
    marked = spark.createDataFrame([(1, *cell, label) for cell, label in seeds.items()], "grid_id bigint, r int, c int, label bigint")
    got = {(r.r, r.c): r.label for r in drainage.first_label_downstream(edges, marked, tile=tile).collect()}
    assert got == {cell: 5 if i <= 20 else 6 if i == 21 else 7 for i, cell in enumerate(path[:71])}


@pytest.mark.parametrize("tile", [2, 256])
def test_labels_first_outlet_downstream(spark, tile):
    edges = spark.createDataFrame(
        [(1, 0, 0, 0, 1), (1, 0, 1, 0, 2), (1, 0, 2, 0, 3), (1, 0, 3, None, None), (1, 1, 0, 0, 0)],
        "grid_id bigint, r int, c int, to_r int, to_c int",
    )
    seeds = spark.createDataFrame([(1, 0, 1, 7), (1, 0, 3, 9)], "grid_id bigint, r int, c int, label bigint")
    got = {(r.r, r.c): r.label for r in drainage.first_label_downstream(edges, seeds, tile=tile).collect()}
    assert got == {(0, 0): 7, (0, 1): 7, (0, 2): 9, (0, 3): 9, (1, 0): 7}


def test_fill_pits_and_smoothing(spark):
    values = [[5, 5, 5], [5, 1, 5], [5, 5, 6]]
    filled = {(r.r, r.c): (r.v, r.filled) for r in grid.fill_pits(cells_df(spark, values)).collect()}
    assert filled[(1, 1)] == (5.0, True) and filled[(2, 2)] == (6.0, False)
    const = [[3.0] * 6 for _ in range(5)]
    sm = grid.gaussian_smooth(cells_df(spark, const)).collect()
    assert len(sm) == 30 and all(r.v == pytest.approx(3.0) for r in sm)


@pytest.mark.parametrize("tile", [4, 256])
def test_smoothing_equals_the_window_sum(spark, tile):
    rng = random.Random(6)
    values = {(r, c): rng.random() * 50 for r in range(-5, 9) for c in range(13) if rng.random() < 0.8}
    surface = spark.createDataFrame([(1, r, c, v) for (r, c), v in values.items()], "grid_id bigint, r int, c int, v double")
    found = {(x.r, x.c): x.v for x in grid.gaussian_smooth(surface, 1.2, tile=tile).collect()}
    assert found.keys() == values.keys()
    for (r, c), v in found.items():
        near = [(math.exp(-((i - r) ** 2 + (j - c) ** 2) / 2.88), x) for (i, j), x in values.items() if max(abs(i - r), abs(j - c)) <= 4]
        assert v == pytest.approx(sum(w * x for w, x in near) / sum(w for w, _ in near))


def pnpoly(rings, x, y):
    inside = False
    for ring in rings:
        n = len(ring)
        for i in range(n):
            (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % n]
            if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
                inside = not inside
    return inside


def test_dissolve_rings_cover_exactly_the_cells(spark):
    cells = {(0, 0), (0, 1), (1, 1), (2, 1), (2, 2), (3, 3), (1, 3), (0, 3), (2, 3)}
    labelled = spark.createDataFrame([(1, r, c, 5) for r, c in cells], "grid_id bigint, r int, c int, label bigint")
    row = dissolve(labelled, "label").first()
    assert row.n_cells == len(cells) and row.area == float(len(cells))
    rings = [[(p.x, p.y) for p in ring] for ring in row.rings]
    covered = {(r, c) for r in range(-1, 6) for c in range(-1, 6) if pnpoly(rings, c + 0.5, r + 0.5)}
    assert covered == cells


def test_dissolve_hole_and_corner_touch(spark):
    # A 3 x 3 block with its centre missing, plus one cell touching it only at a corner.
    cells = {(r, c) for r in range(3) for c in range(3)} - {(1, 1)} | {(3, 3)}
    other = {(5, 5)}
    rows = [(1, r, c, 7) for r, c in cells] + [(1, r, c, 8) for r, c in other]
    labelled = spark.createDataFrame(rows, "grid_id bigint, r int, c int, label bigint")
    got = {row.label: row for row in dissolve(labelled, "label").collect()}
    for lab, want in ((7, cells), (8, other)):
        rings = [[(p.x, p.y) for p in ring] for ring in got[lab].rings]
        assert all(ring[0] == ring[-1] and len(ring) >= 5 for ring in rings)
        covered = {(r, c) for r in range(-1, 8) for c in range(-1, 8) if pnpoly(rings, c + 0.5, r + 0.5)}
        assert covered == want
    # Outer boundary, hole and the corner-touching cell are separate rings.
    assert len(got[7].rings) == 3 and len(got[8].rings) == 1
    assert sorted(got[8].rings[0][:4], key=lambda p: (p.y, p.x)) == [(5.0, 5.0), (6.0, 5.0), (5.0, 6.0), (6.0, 6.0)]


def undrained(surface):
    nb = grid.d8_neighbours(surface)
    present = sum(F.when(grid.z(dr, dc).isNotNull(), 1).otherwise(0) for _, dr, dc in grid.D8)
    info = nb.select("grid_id", "r", "c", (present < 8).alias("edge")).join(grid.d8_target(nb), ["grid_id", "r", "c"])
    return info.where("to_r IS NULL AND NOT edge").count()


@pytest.mark.parametrize("tile", [512, 9])
def test_breach_drains_every_cell(spark, tile):
    rng = random.Random(4)
    rough = [[rng.randrange(40) if (i * j) % 17 else None for j in range(24)] for i in range(20)]
    lake = [[5.0 if 2 < i < 12 and 2 < j < 15 else 9.0 + i for j in range(18)] for i in range(15)]
    for values in (rough, lake):
        out = breach(cells_df(spark, values), tile=tile)
        lowered = {(x.r, x.c): x.v for x in out.collect()}
        present = {(i, j): v for i, row in enumerate(values) for j, v in enumerate(row) if v is not None}
        assert lowered.keys() == present.keys()
        assert all(lowered[at] <= v for at, v in present.items())
        assert undrained(out) == 0


@pytest.mark.parametrize("corner", [0, 10])
def test_breach_cuts_the_cheapest_way(spark, corner):
    """As much is cut away as on the cheapest of all ways to the edge, also where tiles meet."""
    rng = random.Random(8)
    # Falls towards the middle, so that there is no other pit.
    values = [[10.0 * max(abs(i - 5), abs(j - 5)) + rng.random() * 9 for j in range(11)] for i in range(11)]
    cost = {(5, 5): 0.0}
    for _ in range(121):  # relaxing every step as often as there are cells
        for (i, j), so_far in list(cost.items()):
            for _, dr, dc in grid.D8:
                to = (i + dr, j + dc)
                if 0 <= to[0] < 11 and 0 <= to[1] < 11:
                    cost[to] = min(cost.get(to, math.inf), so_far + values[to[0]][to[1]] - values[5][5])
    least = min(v for (i, j), v in cost.items() if i in (0, 10) or j in (0, 10))
    surface = cells_df(spark, values).withColumns({"r": F.col("r") + corner, "c": F.col("c") + corner})
    cut = sum(values[x.r - corner][x.c - corner] - x.v for x in breach(surface, tile=16).collect())
    assert cut == pytest.approx(least, abs=0.01)


def test_neighbours_across_tiles_and_repeated_cells(spark, capsys):
    # Made-up grid with negative rows, a hole and one cell that comes twice.
    value = {(r, c): float(10 * r + c) for r in range(-4, 5) for c in range(7) if (r, c) != (1, 2)}
    rows = [(1, r, c, v) for (r, c), v in value.items()] + [(1, 0, 3, -99.0), (2, 0, 0, 5.0)]
    cells = spark.createDataFrame(rows, "grid_id long, r int, c int, v double")
    offsets = [(0, 1), (-1, -1), (2, 0)]
    found = grid.gather(cells, "v", offsets, tile=3)
    got = {(x.r, x.c): x for x in found.where("grid_id = 1").collect()}
    assert set(got) == set(value) and found.count() == len(value) + 1
    for (r, c), row in got.items():
        assert row.z_p0_p0 == value[r, c]
        assert [row[grid.offset_name("z", dr, dc)] for dr, dc in offsets] == [value.get((r + dr, c + dc)) for dr, dc in offsets]
    found.explain()
    assert capsys.readouterr().out.count("Exchange") == 1  # cells are shuffled once


def test_boundary_sides_come_from_neighbours(spark, capsys):
    from loamspark.operators.dissolve import boundary_sides

    # Made-up labels too large for a double to tell apart.
    one, other = (1 << 60) + 1, (1 << 60) + 2
    cells = spark.createDataFrame([(1, 0, 0, one), (1, 0, 1, one), (1, 0, 2, other)], "grid_id long, r int, c int, label long")
    sides = boundary_sides(cells, "label")
    got = sorted((x.label, x.x1, x.y1, x.x2, x.y2) for x in sides.collect())
    assert got == [
        (one, 0, 0, 1, 0), (one, 0, 1, 0, 0), (one, 1, 0, 2, 0), (one, 1, 1, 0, 1), (one, 2, 0, 2, 1), (one, 2, 1, 1, 1),
        (other, 2, 0, 3, 0), (other, 2, 1, 2, 0), (other, 3, 0, 3, 1), (other, 3, 1, 2, 1),
    ]
    sides.explain()
    assert "Aggregate" not in capsys.readouterr().out  # inner sides are never sorted or counted
