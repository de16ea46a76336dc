"""Drainage graphs in two levels: square tiles, and the paths between them.

Every cell has at most one downstream cell, a neighbour (D8), so the graph is a
forest whose paths can be thousands of cells long.  Each tile is solved on its
own, in one task: every cell learns where its path leaves the tile or ends.
Only the cells along tile edges then take part in joins, where pointer jumping
doubles the reach each round (``p <- p(p)``), so a path through L tiles takes
``log2 L`` rounds.  A second pass over the tiles hands the results down to all
cells.  Rounds are written to the shared checkpoint folder and read back, so the
lineage stays short and a lost executor only recomputes the current round.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamspark.session import RoundFiles

_log = logging.getLogger(__name__)

#: Rounds allowed before the graph is declared cyclic (2^64 exceeds any path).
MAX_ROUNDS = 64
#: Cells on a side of the tiles that one task solves at once.
TILE = 256

KEY = ["grid_id", "r", "c"]


class Tile:
    """Paths inside one tile of a drainage graph."""

    def __init__(self, table: pa.Table, tile: int):
        self.r, self.c = (table.column(c).to_numpy().astype(np.int64) for c in ("r", "c"))
        to_r, to_c = (table.column(c).fill_null(-(1 << 31)).to_numpy().astype(np.int64) for c in ("to_r", "to_c"))
        has = table.column("to_r").is_valid().to_numpy()
        at = np.full(tile * tile, -1)
        at[self.r % tile * tile + self.c % tile] = np.arange(len(self.r))
        here = has & (to_r // tile == self.r // tile) & (to_c // tile == self.c // tile)
        #: Index of the downstream cell, or -1 where the path leaves the tile or ends.
        self.down = np.where(here, at[to_r % tile * tile + to_c % tile], -1)
        #: Whether a cell lies on the edge, where paths can come in.
        self.edge = (self.r % tile % (tile - 1) == 0) | (self.c % tile % (tile - 1) == 0)

    def last(self, stop: np.ndarray | None = None) -> np.ndarray:
        """Last cell of each cell's path inside the tile, or the first one on it that ``stop`` marks."""
        own = np.arange(len(self.down))
        ends = self.down < 0 if stop is None else stop | (self.down < 0)
        to = np.where(ends, own, self.down)
        for _ in range(MAX_ROUNDS):
            further = to[to]
            if (further == to).all():
                return to
            to = further
        raise RuntimeError("drainage graph has a cycle")

    def collect(self, value: np.ndarray) -> np.ndarray:
        """Sum of ``value`` over all cells upstream of each cell in the tile, itself included."""
        total, to = value.astype(np.int64), self.down.copy()
        for _ in range(MAX_ROUNDS):
            moving = np.flatnonzero(to >= 0)
            if not len(moving):
                return total
            add = np.zeros_like(total)
            np.add.at(add, to[moving], total[moving])
            total += add
            to[moving] = to[to[moving]]
        raise RuntimeError("drainage graph has a cycle")


def tiled(cells: DataFrame, tile: int):
    return cells.groupBy("grid_id", F.floor(F.col("r") / tile).alias("tr"), F.floor(F.col("c") / tile).alias("tc"))


def with_next(ends: DataFrame) -> DataFrame:
    """Path ends of tiles (to_r, to_c outside the tile) with what the next tile says of the cell they enter."""
    entry = ends.where("edge").select("grid_id", F.col("r").alias("to_r"), F.col("c").alias("to_c"), F.col("end_r").alias("next_r"), F.col("end_c").alias("next_c"), F.col("value").alias("next_value"))
    return ends.where("r = end_r and c = end_c").join(entry, ["grid_id", "to_r", "to_c"], "left")


def reduce_upstream(
    edges: DataFrame, value: str, how: str = "sum", step: float = 0.0, files: RoundFiles | None = None
) -> DataFrame:
    """Combines ``value`` over every cell upstream of each cell, itself included.

    ``edges(grid_id, r, c, to_r, to_c, <value>)`` has one row per cell
    (``to_*`` null at a root).  ``how='sum'`` adds the values; ``how='min'``
    takes the least ``value(x) - step * d(x, y)`` over upstream cells x at
    d steps.  In round k, ``p`` points 2^k steps downstream and ``a``
    combines the cells fewer than 2^k steps upstream; a round folds ``a(u)``
    into ``a(p(u))`` and sets ``p <- p(p)``.  Hot targets (outlets collecting
    many pointers) are combined with map-side partial aggregation.  Earlier
    rounds are deleted as the loop goes; the folder of the result is left to
    ``files`` to release, or kept when it is not given.
    """
    rounds = RoundFiles(edges.sparkSession)
    pending = F.col("pr").isNotNull()
    state, n_active = rounds.write_counting(
        edges.select("grid_id", "r", "c", F.col("to_r").alias("pr"), F.col("to_c").alias("pc"), F.col(value).alias("a")),
        pending,
    )
    for k in range(MAX_ROUNDS):
        _log.debug("reduce_upstream round %d: %d active", k, n_active)
        if n_active == 0:
            rounds.hand_over(files)
            return state.select("grid_id", "r", "c", F.col("a").alias(value))
        active = state.where(pending)
        target = active.groupBy("grid_id", F.col("pr").alias("r"), F.col("pc").alias("c"))
        if how == "sum":
            add = target.agg(F.sum("a").alias("_add"))
            folded = F.col("a") + F.coalesce(F.col("_add"), F.lit(0))
        else:
            add = target.agg((F.min("a") - F.lit(step * float(2**k))).alias("_add"))
            folded = F.least(F.col("a"), F.col("_add"))
        nxt = state.select("grid_id", F.col("r").alias("pr"), F.col("c").alias("pc"), F.col("pr").alias("_ppr"), F.col("pc").alias("_ppc"))
        state, n_active = rounds.write_counting(
            state.join(add, ["grid_id", "r", "c"], "left")
            .join(nxt, ["grid_id", "pr", "pc"], "left")
            .select("grid_id", "r", "c", F.col("_ppr").alias("pr"), F.col("_ppc").alias("pc"), folded.alias("a")),
            pending,
        )
        rounds.release(keep=1)
    raise RuntimeError("drainage graph has a cycle or a path longer than 2^64 cells")


def accumulate(edges: DataFrame, tile: int = TILE) -> DataFrame:
    """Number of cells whose path passes through each cell, itself included (column ``a``).

    ``edges(grid_id, r, c, to_r, to_c)`` leads from each cell to a neighbour, or
    to null at the end of a path.
    """
    files = RoundFiles(edges.sparkSession)
    edges = files.write(edges.select(*KEY, "to_r", "to_c"))

    def ends(table: pa.Table) -> pa.Table:
        own = Tile(table, tile)
        last, total = own.last(), own.collect(np.ones(len(own.r)))
        some = np.flatnonzero(own.edge | (own.down < 0))
        return table.take(pa.array(some)).append_column("end_r", pa.array(own.r[last[some]])).append_column("end_c", pa.array(own.c[last[some]])).append_column(
            "value", pa.array(total[some])).append_column("edge", pa.array(own.edge[some]))

    kind = edges.schema["grid_id"].dataType.simpleString()
    shape = f"grid_id {kind}, r int, c int, to_r int, to_c int"
    solved = files.write(tiled(edges, tile).applyInArrow(ends, f"{shape}, end_r long, end_c long, value long, edge boolean"))
    between = with_next(solved).select(*KEY, "to_r", "to_c", "next_r", "next_c", "value")
    totals = reduce_upstream(between.select(*KEY, F.col("next_r").cast("int").alias("to_r"), F.col("next_c").cast("int").alias("to_c"), "value"), "value", files=files)
    leaving = between.where("to_r is not null").drop("value").join(totals, KEY)
    inflow = leaving.groupBy("grid_id", F.col("to_r").alias("r"), F.col("to_c").alias("c")).agg(F.sum("value").alias("value"))

    def fill(table: pa.Table, entering: pa.Table) -> pa.Table:
        if not len(table):
            return pa.table({"grid_id": table.column("grid_id"), "r": table.column("r"), "c": table.column("c"), "a": pa.array([], pa.int64())})
        own, value = Tile(table, tile), np.zeros(tile * tile, np.int64)
        value[entering.column("r").to_numpy().astype(np.int64) % tile * tile + entering.column("c").to_numpy().astype(np.int64) % tile] = entering.column("value").to_numpy()
        return table.select(KEY).append_column("a", pa.array(own.collect(1 + value[own.r % tile * tile + own.c % tile])))

    out = RoundFiles(edges.sparkSession).write(tiled(edges, tile).cogroup(tiled(inflow, tile)).applyInArrow(fill, f"grid_id {kind}, r int, c int, a long"))
    files.release(0)
    return out


def first_label_downstream(edges: DataFrame, seeds: DataFrame, files: RoundFiles | None = None, tile: int = TILE) -> DataFrame:
    """Label of the first seed cell met on each cell's downstream path (itself included).

    ``seeds(grid_id, r, c, label)`` marks labelled cells.  Cells whose path ends
    without meeting a seed get no row.  The folder of the result is left to
    ``files`` to release, or kept when it is not given.
    """
    work = RoundFiles(edges.sparkSession)
    kind = seeds.schema["label"].dataType
    seeds = seeds.select(*KEY, F.col("label").cast("long").alias("label"))
    marked = work.write(edges.select(*KEY, "to_r", "to_c").join(seeds, KEY, "left"))

    def labels_inside(own: Tile, table: pa.Table) -> tuple[np.ndarray, pa.Array]:
        """Where each path stops in the tile, and the label it finds there (null if none)."""
        last = own.last(table.column("label").is_valid().to_numpy())
        return last, table.column("label").take(pa.array(last))

    def ends(table: pa.Table) -> pa.Table:
        own = Tile(table, tile)
        last, label = labels_inside(own, table)
        some = pa.array(np.flatnonzero(own.edge | (own.down < 0)))
        out = table.select([*KEY, "to_r", "to_c"]).take(some).append_column("end_r", pa.array(own.r[last]).take(some)).append_column("end_c", pa.array(own.c[last]).take(some))
        return out.append_column("value", label.take(some)).append_column("edge", pa.array(own.edge).take(some))

    grid_id = edges.schema["grid_id"].dataType.simpleString()
    shape = f"grid_id {grid_id}, r int, c int, to_r int, to_c int, end_r long, end_c long, value long, edge boolean"
    # An unlabelled path end takes the label that the cell it enters finds, or waits for that path's own end.
    between = work.write(with_next(work.write(tiled(marked, tile).applyInArrow(ends, shape))).where("value is null"))
    steps = between.select(*KEY, F.col("next_r").cast("int").alias("to_r"), F.col("next_c").cast("int").alias("to_c"))
    found = label_by_jumping(steps, between.where("next_value is not null").select(*KEY, F.col("next_value").alias("label")), work)

    def fill(table: pa.Table, known: pa.Table) -> pa.Table:
        own = Tile(table, tile)
        last, label = labels_inside(own, table)
        at = np.full(tile * tile, -1)
        at[known.column("r").to_numpy().astype(np.int64) % tile * tile + known.column("c").to_numpy().astype(np.int64) % tile] = np.arange(len(known))
        place = at[own.r[last] % tile * tile + own.c[last] % tile]
        beyond = known.column("label").take(pa.array(place, mask=place < 0))
        label = pc.coalesce(label, beyond)
        return table.select(KEY).append_column("label", label).filter(pc.is_valid(label))

    labelled = tiled(marked, tile).cogroup(tiled(found, tile)).applyInArrow(fill, f"grid_id {grid_id}, r int, c int, label long")
    keep = RoundFiles(edges.sparkSession)
    out = keep.write(labelled.select(*KEY, F.col("label").cast(kind).alias("label")))
    keep.hand_over(files)
    work.release(0)
    return out


def label_by_jumping(edges: DataFrame, seeds: DataFrame, files: RoundFiles) -> DataFrame:
    """Like ``first_label_downstream`` for any forest, by pointer jumping alone.

    Invariant: the path from a cell up to (not including) its pointer holds no
    seed, so when the pointer's cell is resolved its label is the first seed of
    the cell.
    """
    state = edges.join(seeds, ["grid_id", "r", "c"], "left").select(
        "grid_id", "r", "c",
        F.when(F.col("label").isNull(), F.col("to_r")).alias("pr"),
        F.when(F.col("label").isNull(), F.col("to_c")).alias("pc"),
        "label",
    )
    rounds = RoundFiles(edges.sparkSession)
    unresolved = F.col("label").isNull() & F.col("pr").isNotNull()
    state, n_open = rounds.write_counting(state, unresolved)
    for _ in range(MAX_ROUNDS):
        _log.debug("labels round: %d open", n_open)
        if n_open == 0:
            rounds.hand_over(files)
            return state.where(F.col("label").isNotNull()).select("grid_id", "r", "c", "label")
        nxt = state.select(
            "grid_id", F.col("r").alias("pr"), F.col("c").alias("pc"),
            F.col("label").alias("_plabel"), F.col("pr").alias("_ppr"), F.col("pc").alias("_ppc"),
        )
        joined = state.join(nxt, ["grid_id", "pr", "pc"], "left")
        label = F.coalesce(F.col("label"), F.col("_plabel"))
        state, n_open = rounds.write_counting(
            joined.select(
                "grid_id", "r", "c",
                F.when(label.isNull(), F.col("_ppr")).alias("pr"),
                F.when(label.isNull(), F.col("_ppc")).alias("pc"),
                label.alias("label"),
            ),
            unresolved,
        )
        rounds.release(keep=1)
    raise RuntimeError("drainage graph has a cycle or a path longer than 2^64 cells")
