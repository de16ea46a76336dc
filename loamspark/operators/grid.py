"""Neighbourhood operations on elevation grids stored as cell tables.

A grid is the table ``(grid_id, r, c, v)``: row ``r`` grows southwards,
column ``c`` eastwards, and no-data cells are absent.  A neighbourhood
(stencil) is evaluated without self-joins: the cells are dealt into square
tiles, each with a border of the cells around it, and a tile finds all its
neighbours at once.  The cells are shuffled once, and a very large grid is
split into many bounded tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

NODATA = -9999.0
#: Tile side (cells) of the partitioning used by neighbourhood operations.
TILE = 256

#: The eight D8 neighbours as (name, dr, dc), in tie-break order: E, SE, S, SW, W, NW, N, NE.
D8 = [
    ("E", 0, 1),
    ("SE", 1, 1),
    ("S", 1, 0),
    ("SW", 1, -1),
    ("W", 0, -1),
    ("NW", -1, -1),
    ("N", -1, 0),
    ("NE", -1, 1),
]

KEY = ["grid_id", "r", "c"]


def valid_cells(dem: DataFrame) -> DataFrame:
    """Cells with data: rows whose value is not the no-data marker."""
    return dem.where(F.col("v") != NODATA).select("grid_id", "r", "c", "v")


def tile_partition(cells: DataFrame, tile: int = TILE) -> DataFrame:
    """Hash-partitions cells by ``(grid_id, tile row, tile column)``."""
    return cells.repartition("grid_id", F.floor(F.col("r") / tile), F.floor(F.col("c") / tile))


def offset_name(prefix: str, dr: int, dc: int) -> str:
    def part(k: int) -> str:
        return f"m{-k}" if k < 0 else f"p{k}"

    return f"{prefix}_{part(dr)}_{part(dc)}"


def gather(cells: DataFrame, value: str, offsets: Sequence[tuple[int, int]], prefix: str = "z", tile: int = TILE) -> DataFrame:
    """Per cell of ``cells``, the ``value`` of the cells at each offset ``(dr, dc)``.

    Returns ``grid_id, r, c`` plus one column ``<prefix>_<dr>_<dc>`` per offset
    (null where that neighbour is absent) and the cell's own value as
    ``<prefix>_p0_p0``.  Only cells of ``cells`` are returned, repeated ones
    once, with their largest value.  Doubles and longs are looked up in bordered
    tiles, one task each; values of other types are sent from cell to cell.
    """
    offsets = list(dict.fromkeys([(0, 0), *offsets]))
    if cells.schema[value].dataType not in (DoubleType(), LongType()):
        return _gather_messages(cells, value, offsets, prefix)
    border = max(max(abs(dr), abs(dc)) for dr, dc in offsets)
    names = [offset_name(prefix, dr, dc) for dr, dc in offsets]

    def look_up(key: tuple, table: pa.Table) -> pa.Table:
        r, c = (table.column(name).to_numpy().astype(np.int64) - k.as_py() * tile + border for name, k in zip(("r", "c"), key[1:]))
        width = tile + 2 * border
        at, has = r * width + c, table.column("v").is_valid().to_numpy()
        v = table.column("v").drop_null().to_numpy()
        values, present = np.zeros(width * width, v.dtype), np.zeros(width * width, bool)
        order = np.argsort(v, kind="stable")  # of repeated cells the largest value is written last
        values[at[has][order]], present[at[has]] = v[order], True
        inside = np.flatnonzero((r >= border) & (r < tile + border) & (c >= border) & (c < tile + border))
        own, first = np.unique(at[inside], return_index=True)
        out = table.select(KEY).take(pa.array(inside[first]))
        for name, (dr, dc) in zip(names, offsets):
            there = own + dr * width + dc
            out = out.append_column(name, pa.array(values[there], mask=~present[there]))
        return out

    number = cells.schema[value].dataType.simpleString()
    kind = ", ".join([*(f"{name} {cells.schema[name].dataType.simpleString()}" for name in KEY), *(f"{name} {number}" for name in names)])
    tiles = bordered_tiles(cells.select(*KEY, F.col(value).alias("v")), tile, border, number=number)
    return tiles.groupBy("grid_id", "tr", "tc").applyInArrow(look_up, kind)


def _gather_messages(cells: DataFrame, value: str, offsets: list[tuple[int, int]], prefix: str) -> DataFrame:
    """``gather`` for values of any type: every cell sends its value to the cells that need it."""
    tags = F.array(*[F.struct(F.lit(dr).alias("dr"), F.lit(dc).alias("dc")) for dr, dc in offsets])
    src = tile_partition(cells.select("grid_id", "r", "c", F.col(value).alias("_v")))
    sent = src.select("grid_id", "r", "c", "_v", F.explode(tags).alias("_o")).select(
        "grid_id",
        (F.col("r") - F.col("_o.dr")).alias("r"),
        (F.col("c") - F.col("_o.dc")).alias("c"),
        F.col("_o.dr").alias("_dr"),
        F.col("_o.dc").alias("_dc"),
        "_v",
    )
    aggs = [
        F.max(F.when((F.col("_dr") == dr) & (F.col("_dc") == dc), F.col("_v"))).alias(offset_name(prefix, dr, dc))
        for dr, dc in offsets
    ]
    own = F.count_if((F.col("_dr") == 0) & (F.col("_dc") == 0)).alias("_own")
    got = sent.groupBy(*KEY).agg(own, *aggs)
    return got.where(F.col("_own") > 0).drop("_own")


def d8_neighbours(cells: DataFrame) -> DataFrame:
    """Own value and the eight neighbour values of every valid cell (prefix ``z``)."""
    return gather(cells, "v", [(dr, dc) for _, dr, dc in D8])


def z(dr: int, dc: int) -> Column:
    return F.col(offset_name("z", dr, dc))


def all_neighbours_present() -> Column:
    cond = F.lit(True)
    for _, dr, dc in D8:
        cond = cond & z(dr, dc).isNotNull()
    return cond


def d8_target(nb: DataFrame) -> DataFrame:
    """Steepest-descent neighbour: the largest positive drop per distance, ties in D8 order."""
    cands = []
    for k, (_, dr, dc) in enumerate(D8):
        dist = math.sqrt(2.0) if dr != 0 and dc != 0 else 1.0
        drop = (z(0, 0) - z(dr, dc)) / F.lit(dist)
        cands.append(
            F.when(drop > 0, F.struct(drop.alias("drop"), F.lit(len(D8) - k).alias("rank"), F.lit(dr).alias("dr"), F.lit(dc).alias("dc")))
        )
    best = F.greatest(*cands)
    return nb.select(
        *KEY,
        (F.col("r") + best["dr"]).alias("to_r"),
        (F.col("c") + best["dc"]).alias("to_c"),
    )


def bordered_tiles(cells: DataFrame, tile: int, border: int, shift: int = 0, number: str = "double") -> DataFrame:
    """Cells with the tile ``(tr, tc)`` they lie in, and once more for every tile they lie within ``border`` cells of."""

    def place(name: str, d: int) -> Column:
        return F.floor((F.col(name) + (shift + d)) / tile)

    around = (-border, 0, border)
    tiles = F.array_distinct(F.array(*[F.struct(place("r", i).alias("tr"), place("c", j).alias("tc")) for i in around for j in around]))
    return cells.select(*KEY, F.col("v").cast(number).alias("v"), F.inline(tiles))


def gaussian_smooth(cells: DataFrame, sigma: float = 3.0, radius: int | None = None, tile: int = TILE) -> DataFrame:
    """Gaussian blur renormalised over the cells present.

    Weight ``exp(-(dr^2 + dc^2) / (2 sigma^2))`` over ``|dr|, |dc| <= radius``
    (default ``3 sigma``), so the result is ``sum(w v) / sum(w)`` over valid
    window cells.  Each tile is blurred in one task, rows first and then
    columns, with a border of ``radius`` cells around it; ``tile`` must not be
    smaller than that.
    """
    radius = int(round(3 * sigma)) if radius is None else radius
    if radius > tile:
        raise ValueError("the window reaches beyond the neighbouring tiles")
    weights = np.exp(-(np.arange(-radius, radius + 1) ** 2) / (2.0 * sigma * sigma))

    def window_sums(x: np.ndarray) -> np.ndarray:
        rows = sum(w * x[k : k + tile] for k, w in enumerate(weights))
        return sum(w * rows[:, k : k + tile] for k, w in enumerate(weights))

    def blur(key: tuple, table: pa.Table) -> pa.Table:
        r, c = (table.column(name).to_numpy().astype(np.int64) - k.as_py() * tile for name, k in zip(("r", "c"), key[1:]))
        value, present = np.zeros((2, tile + 2 * radius, tile + 2 * radius))
        value[r + radius, c + radius], present[r + radius, c + radius] = table.column("v").to_numpy(), 1.0
        own = (r >= 0) & (r < tile) & (c >= 0) & (c < tile)
        at = r[own], c[own]
        return table.select(KEY).filter(pa.array(own)).append_column("v", pa.array(window_sums(value)[at] / window_sums(present)[at]))

    kind = ", ".join(f"{name} {cells.schema[name].dataType.simpleString()}" for name in KEY)
    return bordered_tiles(cells, tile, radius).groupBy("grid_id", "tr", "tc").applyInArrow(blur, f"{kind}, v double")


def fill_pits(cells: DataFrame) -> DataFrame:
    """Raises single-cell pits (all eight neighbours present and higher) to their lowest neighbour."""
    nb = d8_neighbours(cells)
    lowest = F.least(*[z(dr, dc) for _, dr, dc in D8])
    pit = all_neighbours_present() & (lowest > z(0, 0))
    return nb.select(*KEY, F.when(pit, lowest).otherwise(z(0, 0)).alias("v"), pit.alias("filled"))


def horn_slope(cells: DataFrame) -> DataFrame:
    """Slope in degrees by Horn's 3 x 3 finite differences, for cells with all neighbours."""
    nb = d8_neighbours(cells)
    dzdx = ((z(-1, 1) + 2 * z(0, 1) + z(1, 1)) - (z(-1, -1) + 2 * z(0, -1) + z(1, -1))) / 8.0
    dzdy = ((z(1, -1) + 2 * z(1, 0) + z(1, 1)) - (z(-1, -1) + 2 * z(-1, 0) + z(-1, 1))) / 8.0
    slope = F.degrees(F.atan(F.sqrt(dzdx * dzdx + dzdy * dzdy)))
    return nb.where(all_neighbours_present()).select(*KEY, slope.alias("slope_deg"))
