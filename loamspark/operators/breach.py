"""Breaching depressions so that every cell drains to the edge of its grid.

Most depressions are small, so they are drained inside square tiles, one task
each.  From every pit a search spreads to the neighbour that costs least to
lower, until it meets a cell below the pit or an edge cell of the grid; the way
there is cut so that each step falls by ``epsilon``.  A tile also sees the cells
around it.  A search that would have to cut one of them gives up, so what a tile
cuts is the cheapest way over the whole grid.  Three passes shift the tiles by a
third of their side: every cell is well inside a tile in one of them.

Depressions too wide for that are routed in rounds on the basin graph of the
surface:

1. D8 directions; cells without a lower neighbour are roots.  Roots on the
   grid edge (fewer than eight neighbours present) drain out; the others
   are pits (a flat cell is a one-cell basin).
2. Every cell is labelled with its root by pointer jumping; basins of edge
   roots form one outside basin.
3. Each pit basin picks its exit: the lowest saddle ``max(v(a), v(b))`` over
   pairs of adjacent cells a in the basin and b in another basin, or an
   edge cell of its own (exit to outside), ties broken by a total order.
   Two basins choosing each other are a pair: only the larger id routes, so
   the hooks form a forest.
4. The route of a routed basin runs from every cell down to its pit by D8,
   then back up the D8 path from the exit cell a to the pit in reverse, then
   to b.  Path cells are found as the cells downstream of a (a weighted flow
   accumulation).
5. The surface is lowered along the new drainage so that every step falls
   by at least ``epsilon``: ``v'(y) = min over x upstream of y of
   v(x) - epsilon * d(x, y)`` (a min-plus pointer-jumping reduction).

After a round every cell except edge roots and the pits left by pairs has a
strictly lower neighbour, so the number of pits at least halves per round.
Cells are only ever lowered, in tiles and in rounds.
"""

from __future__ import annotations

import heapq
import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamspark.operators import drainage, grid
from loamspark.operators.grid import D8, KEY, z
from loamspark.session import RoundFiles

_log = logging.getLogger(__name__)

#: Minimum drop per cell imposed along breached paths (elevation units).
EPSILON = 1e-5
MAX_ROUNDS = 64
OUTSIDE = -(1 << 63)
#: Cells on a side of the tiles in which small depressions are drained.
TILE = 512


class TileSurface:
    """Elevations of one tile and the ring of cells around it; ``own`` marks the cells that may be lowered."""

    def __init__(self, v: np.ndarray, own: np.ndarray, epsilon: float):
        v, own = np.pad(v, 1, constant_values=np.nan), np.pad(own, 1)
        around = np.stack([np.roll(v, (-dr, -dc), (0, 1)) for _, dr, dc in D8])
        full = ~np.isnan(around).any(axis=0)
        pits = np.flatnonzero(own & full & ~(np.fmin.reduce(around) < v))
        self.epsilon, self.width = epsilon, v.shape[1]
        self.steps = [dr * self.width + dc for _, dr, dc in D8]
        self.v, self.own, self.edge = v.ravel().tolist(), own.ravel().tolist(), (own & ~full).ravel().tolist()
        #: Cells without a lower neighbour, and those among them whose way out leaves the tile.
        self.pits, self.left = pits[np.argsort(v.ravel()[pits], kind="stable")].tolist(), set()

    def way_out(self, pit: int) -> tuple[list[int], dict[int, int]]:
        """Cheapest way from a pit to a lower cell or the grid's edge (empty if it leaves the tile), and all cells seen."""
        level, before = self.v[pit], {}
        queue = [(0.0, 0, pit, pit)]
        while queue:
            cost, length, at, last = heapq.heappop(queue)
            if at in before:
                continue
            before[at] = last
            floor = level - self.epsilon * length
            if self.v[at] < floor or self.edge[at]:
                way = [at]
                while way[-1] != pit:
                    way.append(before[way[-1]])
                return way[::-1], before
            if not self.own[at]:
                break
            for step in self.steps:
                if at + step not in before:
                    heapq.heappush(queue, (cost + max(0.0, self.v[at + step] - floor + self.epsilon), length + 1, at + step, at))
        return [], before

    def drain(self) -> None:
        """Cuts a way out of every pit that has one inside the tile."""
        todo, waiting = list(self.pits), set(self.pits)
        near = [i * self.width + j for i in range(-2, 3) for j in range(-2, 3)]
        while todo:
            pit = todo.pop()
            if pit not in waiting:
                continue
            waiting.discard(pit)
            if any(self.v[pit + step] < self.v[pit] for step in self.steps):
                continue
            way, seen = self.way_out(pit)
            if not way:
                # The rest of a flat would search the same cells again, in vain.
                flat = {at for at in seen if at in waiting and self.v[at] == self.v[pit]}
                waiting -= flat
                self.left |= flat | {pit}
            for length, at in enumerate(way):
                self.v[at] = min(self.v[at], self.v[pit] - self.epsilon * length)
                # Flats are drained outwards from the cut, where the next way is short.
                todo += [at + d for d in near if at + d in waiting]


def drain_tiles(surface: DataFrame, tile: int, shift: int, epsilon: float) -> DataFrame:
    """The surface with small depressions drained; ``open`` marks pits whose way out leaves their tile."""

    def drain(key: tuple, table: pa.Table) -> pa.Table:
        r, c = (table.column(name).to_numpy().astype(np.int64) for name in ("r", "c"))
        own = ((r + shift) // tile == key[1].as_py()) & ((c + shift) // tile == key[2].as_py())
        shape = np.ptp(r) + 1, np.ptp(c) + 1
        at = (r - r.min()) * shape[1] + c - c.min()
        v, mine = np.full(shape, np.nan), np.zeros(shape, bool)
        v.flat[at], mine.flat[at] = table.column("v").to_numpy(), own
        cut = TileSurface(v, mine, epsilon)
        cut.drain()
        padded = ((r - r.min() + 1) * cut.width + c - c.min() + 1)[own]
        out = table.select(KEY).filter(pa.array(own)).append_column("v", pa.array(np.array(cut.v)[padded]))
        return out.append_column("open", pa.array(np.isin(padded, list(cut.left))))

    kind = ", ".join(f"{name} {surface.schema[name].dataType.simpleString()}" for name in KEY)
    dealt = grid.bordered_tiles(surface, tile, 1, shift)
    return dealt.groupBy("grid_id", "tr", "tc").applyInArrow(drain, f"{kind}, v double, open boolean")


def cell_id(r: Column, c: Column) -> Column:
    """Grid-local cell identifier."""
    return F.shiftleft(r.cast("long"), 32) + c.cast("long")


def _surface_state(cur: DataFrame) -> DataFrame:
    nb = grid.d8_neighbours(cur)
    n_present = sum(F.when(z(dr, dc).isNotNull(), 1).otherwise(0) for _, dr, dc in D8)
    tgt = grid.d8_target(nb)
    info = nb.select(*KEY, z(0, 0).alias("v"), (n_present < len(D8)).alias("edge"))
    return info.join(tgt, KEY)


def _exits(lab: DataFrame) -> DataFrame:
    """Lowest exit of every pit basin: ``(grid_id, label, target, ar, ac, br, bc)``."""
    nb = grid.gather(lab.withColumn("lv", F.struct("label", "v")), "lv", [(dr, dc) for _, dr, dc in D8], prefix="n")
    own = F.col(grid.offset_name("n", 0, 0))
    cands = []
    for _, dr, dc in D8:
        other = F.col(grid.offset_name("n", dr, dc))
        a_id = cell_id(F.col("r"), F.col("c"))
        b_id = cell_id(F.col("r") + dr, F.col("c") + dc)
        # Direction-free ordering of the undirected saddle edge, so that two
        # basins choosing each other always choose the same edge and no longer
        # cycles of choices can form.
        cands.append(
            F.when(
                other.isNotNull() & (other["label"] != own["label"]),
                F.struct(
                    F.greatest(own["v"], other["v"]).alias("w"),
                    F.least(own["label"], other["label"]).alias("l1"),
                    F.greatest(own["label"], other["label"]).alias("l2"),
                    F.least(a_id, b_id).alias("k1"),
                    F.greatest(a_id, b_id).alias("k2"),
                    other["label"].alias("target"),
                    F.col("r").alias("ar"), F.col("c").alias("ac"),
                    (F.col("r") + dr).alias("br"), (F.col("c") + dc).alias("bc"),
                ),
            )
        )
    per_cell = nb.select("grid_id", "r", "c", own["label"].alias("label"), F.least(*cands).alias("cand"))
    edge_exit = lab.where("edge").select(
        "grid_id", "label",
        F.struct(
            F.col("v").alias("w"), F.lit(OUTSIDE).cast("long").alias("l1"), F.col("label").alias("l2"),
            cell_id(F.col("r"), F.col("c")).alias("k1"), cell_id(F.col("r"), F.col("c")).alias("k2"),
            F.lit(OUTSIDE).cast("long").alias("target"),
            F.col("r").alias("ar"), F.col("c").alias("ac"),
            F.lit(None).cast("int").alias("br"), F.lit(None).cast("int").alias("bc"),
        ).alias("cand"),
    )
    allc = per_cell.select("grid_id", "label", "cand").unionByName(edge_exit).where(
        F.col("cand").isNotNull() & (F.col("label") != OUTSIDE)
    )
    best = allc.groupBy("grid_id", "label").agg(F.min("cand").alias("e"))
    return best.select("grid_id", "label", "e.target", "e.ar", "e.ac", "e.br", "e.bc")


def breach(cells: DataFrame, epsilon: float = EPSILON, max_rounds: int = MAX_ROUNDS, tile: int = TILE) -> DataFrame:
    """Breached surface ``(grid_id, r, c, v)`` on which every cell drains to its grid edge."""
    keep = RoundFiles(cells.sparkSession)
    cur = cells
    for third in range(3):
        cur, n_open = keep.write_counting(drain_tiles(cur, tile, third * tile // 3, epsilon), F.col("open"))
        cur = cur.drop("open")
        keep.release(keep=1)
        if n_open == 0:
            return cur
    for _ in range(max_rounds):
        # Everything a round writes is deleted once the next surface exists.
        work = RoundFiles(cells.sparkSession)
        info, n_pits = work.write_counting(_surface_state(cur), F.col("to_r").isNull() & ~F.col("edge"))
        _log.debug("breach round: %d pits", n_pits)
        if n_pits == 0:
            work.release(keep=0)
            return cur
        seeds = info.where(F.col("to_r").isNull()).select(
            *KEY, F.when(F.col("edge"), F.lit(OUTSIDE).cast("long")).otherwise(cell_id(F.col("r"), F.col("c"))).alias("label")
        )
        labels = drainage.first_label_downstream(info.select(*KEY, "to_r", "to_c"), seeds, files=work)
        lab = work.write(info.join(labels, KEY))
        hooks = _exits(lab)
        back = hooks.select("grid_id", F.col("label").alias("target"), F.col("target").alias("label"))
        mutual = hooks.join(back, ["grid_id", "label", "target"], "left_semi")
        routed = work.write(
            hooks.join(mutual.select("grid_id", "label"), ["grid_id", "label"], "left_anti").unionByName(
                mutual.where(F.col("label") > F.col("target"))
            )
        )
        starts = routed.select("grid_id", F.col("ar").alias("r"), F.col("ac").alias("c"), "br", "bc")
        weights = lab.join(starts.select(*KEY, F.lit(1).cast("long").alias("w")), KEY, "left").select(
            *KEY, "to_r", "to_c", F.coalesce("w", F.lit(0).cast("long")).alias("w")
        )
        on_path = drainage.reduce_upstream(weights, "w", "sum", files=work).where(F.col("w") > 0).select(*KEY)
        path = lab.join(on_path, KEY, "left_semi").select(*KEY, "to_r", "to_c")
        reverse = path.where(F.col("to_r").isNotNull()).select(
            "grid_id", F.col("to_r").alias("r"), F.col("to_c").alias("c"), F.col("r").alias("rev_r"), F.col("c").alias("rev_c")
        )
        routed_ptr = lab.join(reverse, KEY, "left").join(starts.withColumn("is_start", F.lit(True)), KEY, "left")
        on = F.col("rev_r").isNotNull()
        start = F.coalesce(F.col("is_start"), F.lit(False))
        new_r = F.when(start, F.col("br")).when(on, F.col("rev_r")).otherwise(F.col("to_r"))
        new_c = F.when(start, F.col("bc")).when(on, F.col("rev_c")).otherwise(F.col("to_c"))
        rerouted = routed_ptr.select(*KEY, "v", new_r.alias("to_r"), new_c.alias("to_c"))
        cur = keep.write(drainage.reduce_upstream(rerouted, "v", "min", epsilon, files=work))
        keep.release(keep=1)
        work.release(keep=0)
    raise RuntimeError("breaching did not converge")
