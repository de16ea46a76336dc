"""Dissolving labelled cells into polygons.

The boundary of a region of unit cells is the set of cell sides not shared
with a cell of the same label.  Each cell looks at its four neighbours and
emits only the sides where the label changes, directed around the cell.  These
sides are chained into rings by pointer jumping on their successor links, so
the work is spread by side, not by region.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loamspark.operators import grid
from loamspark.session import RoundFiles, materialize

#: Rounds allowed for pointer doubling along a ring (2^64 exceeds any ring).
MAX_ROUNDS = 64

RING_TYPE = T.ArrayType(T.ArrayType(T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])))


def boundary_sides(labelled: DataFrame, label: str) -> DataFrame:
    """Directed boundary sides ``(grid_id, label, x1, y1, x2, y2)`` of each region."""
    x, y = F.col("c"), F.col("r")
    corners = [(x, y), (x + 1, y), (x + 1, y + 1), (x, y + 1)]
    across = [(-1, 0), (0, 1), (1, 0), (0, -1)]  # the neighbour beyond each side
    own = F.col(grid.offset_name("n", 0, 0))
    sides = F.array(
        *[
            F.struct(a[0].alias("x1"), a[1].alias("y1"), b[0].alias("x2"), b[1].alias("y2"), (~own.eqNullSafe(F.col(grid.offset_name("n", *to)))).alias("_edge"))
            for a, b, to in zip(corners, corners[1:] + corners[:1], across)
        ]
    )
    near = grid.gather(labelled, label, across, prefix="n")
    return near.select("grid_id", own.alias(label), F.inline(F.filter(sides, lambda s: s["_edge"]))).drop("_edge")


def _side_id(x: Column, y: Column, direction: Column) -> Column:
    """Long id of the directed side leaving corner ``(x, y)`` in ``direction`` (0 E, 1 S, 2 W, 3 N).

    Corner coordinates take 31 bits each, so they may lie in ``[-2^30, 2^30)``;
    one outside fails the job.
    """
    half = 1 << 30
    x, y = x.cast("long") + half, y.cast("long") + half
    fits = x.between(0, 2 * half - 1) & y.between(0, 2 * half - 1)
    side = F.shiftleft(y, 33).bitwiseOR(F.shiftleft(x, 2)).bitwiseOR(direction.cast("long"))
    return F.when(fits, side).otherwise(F.raise_error(F.lit("cell coordinates beyond 2^30")).cast("long"))


def _direction(dx: Column, dy: Column) -> Column:
    return F.when(dx > 0, 0).when(dy > 0, 1).when(dx < 0, 2).otherwise(3)


def ring_successors(sides: DataFrame, label: str) -> DataFrame:
    """Next side of every boundary side: ``(grid_id, label, sid, succ, x2, y2, turn)``.

    At the end corner of a side the region has one outgoing side, or two
    where two of its cells touch only at that corner.  There the walk takes
    the outgoing side with the largest cross product (the left turn in a
    y-down frame), which keeps each cell's corner to itself and pairs
    incoming and outgoing sides one to one, so the successors form disjoint
    cycles.  ``turn`` is true where the direction changes at the end corner,
    i.e. where the end corner is a polygon vertex.  The join is keyed by
    corner, so no region is gathered into one task.
    """
    dx_in, dy_in = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    incoming = sides.select(
        "grid_id", label, "x1", "y1", "x2", "y2",
        _side_id(F.col("x1"), F.col("y1"), _direction(dx_in, dy_in)).alias("sid"),
        dx_in.alias("dx"), dy_in.alias("dy"),
    )
    outgoing = sides.select(
        "grid_id", label, F.col("x1").alias("x2"), F.col("y1").alias("y2"),
        (F.col("x2") - F.col("x1")).alias("odx"), (F.col("y2") - F.col("y1")).alias("ody"),
    )
    cand = incoming.join(outgoing, ["grid_id", label, "x2", "y2"])
    cross = F.col("dx") * F.col("ody") - F.col("dy") * F.col("odx")
    best = cand.groupBy("grid_id", label, "sid", "x2", "y2", "dx", "dy").agg(
        F.max(F.struct(cross.alias("cross"), F.col("odx"), F.col("ody"))).alias("o")
    )
    return best.select(
        "grid_id", label, "sid",
        _side_id(F.col("x2"), F.col("y2"), _direction(F.col("o.odx"), F.col("o.ody"))).alias("succ"),
        "x2", "y2",
        ((F.col("dx") != F.col("o.odx")) | (F.col("dy") != F.col("o.ody"))).alias("turn"),
    )


def ring_labels(succ: DataFrame, label: str) -> DataFrame:
    """Ring of every side: the least side id on its cycle, by pointer doubling.

    Round k folds the minimum over the next 2^k sides into each side.  Once a
    round changes no minimum, each minimum is constant along the whole cycle
    (it cannot decrease around a cycle), so it is the cycle's least id.
    """
    keys = ["grid_id", label]
    rounds = RoundFiles(succ.sparkSession)
    state = rounds.write(succ.select(*keys, "sid", F.col("succ").alias("p"), F.col("sid").alias("ring")))
    for _ in range(MAX_ROUNDS):
        ahead = state.select(*keys, F.col("sid").alias("p"), F.col("p").alias("_pp"), F.col("ring").alias("_pr"))
        state, n_changed = rounds.write_counting(
            state.join(ahead, [*keys, "p"]).select(
                *keys, "sid", F.col("_pp").alias("p"), F.least("ring", "_pr").alias("ring"),
                (F.col("_pr") < F.col("ring")).alias("_changed"),
            ),
            F.col("_changed"),
        )
        rounds.release(keep=1)
        if n_changed == 0:
            return state.select(*keys, "sid", "ring")
    raise RuntimeError("ring labelling did not converge")


def ring_positions(succ: DataFrame, rings: DataFrame, label: str) -> DataFrame:
    """Steps from each side to the last side of its ring, counted from the ring's least id.

    The cycle is cut in front of its least side, which leaves a list; list
    ranking by pointer jumping adds up the steps to its end.
    """
    keys = ["grid_id", label]
    lst = succ.join(rings, [*keys, "sid"]).select(
        *keys, "sid", F.when(F.col("succ") != F.col("ring"), F.col("succ")).alias("p")
    )
    rounds = RoundFiles(succ.sparkSession)
    linked = F.col("p").isNotNull()
    state, n_linked = rounds.write_counting(
        lst.select(*keys, "sid", "p", F.when(F.col("p").isNotNull(), 1).otherwise(0).cast("long").alias("d")), linked
    )
    for _ in range(MAX_ROUNDS):
        if n_linked == 0:
            return state.select(*keys, "sid", "d")
        ahead = state.select(*keys, F.col("sid").alias("p"), F.col("p").alias("_pp"), F.col("d").alias("_pd"))
        state, n_linked = rounds.write_counting(
            state.join(ahead, [*keys, "p"], "left").select(
                *keys, "sid", F.col("_pp").alias("p"), (F.col("d") + F.coalesce(F.col("_pd"), F.lit(0))).alias("d")
            ),
            linked,
        )
        rounds.release(keep=1)
    raise RuntimeError("list ranking did not converge")


def rings_of(sides: DataFrame, label: str) -> DataFrame:
    """Closed rings per region: ``(grid_id, label, rings)``.

    Only corners where the boundary turns are kept; each ring repeats its
    first vertex at the end.  A ring is one array value of the result, so its
    vertices meet in one row; everything before that is keyed by side.
    """
    keys = ["grid_id", label]
    succ = materialize(ring_successors(sides, label))
    labels = ring_labels(succ, label)
    pos = ring_positions(succ, labels, label)
    vertices = succ.where("turn").join(labels, [*keys, "sid"]).join(pos, [*keys, "sid"])
    point = F.struct(F.col("x2").cast("double").alias("x"), F.col("y2").cast("double").alias("y"))
    ordered = vertices.groupBy(*keys, "ring").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("d")).alias("k"), point.alias("pt")))).alias("_v")
    )
    ring = F.transform("_v", lambda e: e["pt"])
    closed = ordered.select(*keys, "ring", F.concat(ring, F.array(F.col("_v")[0]["pt"])).alias("ring_pts"))
    return closed.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("ring", "ring_pts"))).alias("_r")).select(
        *keys, F.transform("_r", lambda e: e["ring_pts"]).alias("rings")
    )


def dissolve(labelled: DataFrame, label: str) -> DataFrame:
    """One row per region: ``grid_id, <label>, n_cells, area, rings``."""
    polys = rings_of(boundary_sides(labelled, label), label)
    counts = labelled.groupBy("grid_id", label).agg(F.count(F.lit(1)).alias("n_cells"))
    return counts.join(polys, ["grid_id", label]).select(
        "grid_id", label, "n_cells", F.col("n_cells").cast("double").alias("area"), "rings"
    )
