"""Terrain jobs on elevation grids: conditioning, D8 drainage, streams,
outlet snapping, watershed labels, slope and wetness index.

``dem_cells(grid_id, r, c, v)`` holds every grid as cells (``v = -9999`` is
no data; holes have no row).  Each job is a plan over the cell table, so
any number of grids runs at once and a large grid is split into tiles; no
grid is ever collected to the driver or to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamspark.operators import drainage, grid
from loamspark.operators.breach import breach
from loamspark.operators.grid import KEY, NODATA
from loamspark.session import materialize
from loamspark.sources.sinks import publish
from loamspark.sources.tables import read_table

#: Offset added to elevations before terrain work (keeps every value positive).
ELEVATION_OFFSET = 1000.0
#: Flow accumulation (cells) from which a cell is a stream.
STREAM_THRESHOLD = 1000
#: Largest distance (cells) an outlet may be moved to reach a stream.
SNAP_DISTANCE = 1000.0
#: First search distance of snapping, and the factor by which it widens.
FIRST_REACH, REACH_GROWTH = 16.0, 8.0


def dem(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dem_cells").select("grid_id", "r", "c", "v")


def cells(spark: SparkSession, folder: str) -> DataFrame:
    return grid.valid_cells(dem(spark, folder))


def dem_grid_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Extent, valid and no-data cells, and elevation range of each grid."""
    d = dem(spark, folder)
    ok = F.col("v") != NODATA
    s = d.groupBy("grid_id").agg(
        F.min("r").alias("r_min"), F.max("r").alias("r_max"),
        F.min("c").alias("c_min"), F.max("c").alias("c_max"),
        F.count_if(ok).alias("n_valid"),
        F.min(F.when(ok, F.col("v"))).alias("v_min"),
        F.max(F.when(ok, F.col("v"))).alias("v_max"),
        F.avg(F.when(ok, F.col("v"))).alias("v_mean"),
    )
    box = (F.col("r_max") - F.col("r_min") + 1).cast("long") * (F.col("c_max") - F.col("c_min") + 1).cast("long")
    return s.select(
        "grid_id", "r_min", "r_max", "c_min", "c_max", "n_valid",
        (box - F.col("n_valid")).alias("n_nodata"), "v_min", "v_max", "v_mean",
    )


def clean_frame(spark: SparkSession, folder: str, offset: float = ELEVATION_OFFSET) -> DataFrame:
    return cells(spark, folder).select(*KEY, (F.col("v") + F.lit(offset)).alias("v"))


def clean_dem(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Valid cells lifted by a fixed offset, written as a grid table partitioned by grid."""
    return publish(clean_frame(spark, folder), "clean_dem", out_dir, partition_by=["grid_id"])


def smooth_dem(spark: SparkSession, folder: str, sigma: float = 3.0) -> DataFrame:
    """Gaussian-smoothed grids (sigma in cells, window 3 sigma), renormalised over present cells."""
    return grid.gaussian_smooth(cells(spark, folder), sigma)


def fill_single_pits(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid cell; single-cell pits raised to their lowest neighbour."""
    return grid.fill_pits(cells(spark, folder))


def directions(valid: DataFrame) -> DataFrame:
    return grid.d8_target(grid.d8_neighbours(valid))


def flow_direction(spark: SparkSession, folder: str) -> DataFrame:
    """D8 downstream neighbour of every valid cell (null when none is lower)."""
    return directions(cells(spark, folder))


def accumulation(valid: DataFrame) -> DataFrame:
    return drainage.accumulate(directions(valid)).withColumnRenamed("a", "acc")


def breach_depressions(spark: SparkSession, folder: str) -> DataFrame:
    """Surface lowered along paths out of every closed depression, so every cell drains to an edge."""
    return breach(cells(spark, folder))


def flow_accumulation(spark: SparkSession, folder: str) -> DataFrame:
    """Cells draining through each cell along the D8 graph, itself included."""
    return accumulation(cells(spark, folder))


def streams(acc: DataFrame, threshold: int = STREAM_THRESHOLD) -> DataFrame:
    return acc.where(F.col("acc") >= threshold).select(*KEY, F.lit(1).alias("value"))


def extract_streams(spark: SparkSession, folder: str, threshold: int = STREAM_THRESHOLD) -> DataFrame:
    """Stream cells: accumulation at least ``threshold``."""
    return streams(flow_accumulation(spark, folder), threshold)


def stream_points(spark: SparkSession, folder: str, threshold: int = STREAM_THRESHOLD) -> DataFrame:
    """Stream cells as points at their cell centres."""
    s = extract_streams(spark, folder, threshold)
    return s.select(*KEY, (F.col("c") + 0.5).alias("x"), (F.col("r") + 0.5).alias("y"))


def outlets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "outlets").select("outlet_id", "grid_id", "x", "y")


def rasterize_outlets(spark: SparkSession, folder: str) -> DataFrame:
    """Outlet ids in the valid cells containing them; the smallest id wins."""
    o = outlets(spark, folder).select(
        "grid_id", F.floor("y").cast("int").alias("r"), F.floor("x").cast("int").alias("c"), "outlet_id"
    )
    inside = o.join(cells(spark, folder).select(*KEY), KEY, "left_semi")
    return inside.groupBy(*KEY).agg(F.min("outlet_id").alias("outlet_id"), F.count(F.lit(1)).alias("n_outlets"))


def nearest_within(points: DataFrame, stream_cells: DataFrame, reach: float) -> DataFrame:
    """Nearest stream cell centre within ``reach`` of each outlet that has one: ``(outlet_id, dist, r, c)``.

    Stream cells are keyed by square buckets of side ``reach``; an outlet meets
    the 3 x 3 buckets around it.  Ties go to the smallest row, then column.
    """
    b = float(reach)
    sc = stream_cells.select(
        "grid_id", "r", "c",
        F.floor((F.col("c") + 0.5) / b).alias("bx"), F.floor((F.col("r") + 0.5) / b).alias("by"),
    )
    probes = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    o = points.select("outlet_id", "grid_id", "x", "y", F.explode(probes).alias("_p")).select(
        "outlet_id", "grid_id", "x", "y",
        (F.floor(F.col("x") / b) + F.col("_p.i")).alias("bx"),
        (F.floor(F.col("y") / b) + F.col("_p.j")).alias("by"),
    )
    dist = F.sqrt((F.col("x") - (F.col("c") + 0.5)) ** 2 + (F.col("y") - (F.col("r") + 0.5)) ** 2)
    near = o.join(sc, ["grid_id", "bx", "by"]).withColumn("dist", dist).where(F.col("dist") <= reach)
    return near.groupBy("outlet_id").agg(F.min(F.struct("dist", "r", "c")).alias("_b")).select("outlet_id", "_b.*")


def snap(points: DataFrame, stream_cells: DataFrame, max_dist: float = SNAP_DISTANCE) -> DataFrame:
    """Nearest stream cell centre within ``max_dist`` of each outlet, else its own cell.

    The search widens: outlets with a stream cell close by are settled in small
    buckets, and only the others look further.  An outlet therefore meets few
    stream cells unless streams are dense just beyond an empty surrounding.
    """
    spark = points.sparkSession
    left, found = points, spark.createDataFrame([], "outlet_id long, dist double, r int, c int")
    reach = min(FIRST_REACH, max_dist)
    while True:
        step = materialize(nearest_within(left, stream_cells, reach))
        found = found.unionByName(step)
        left = left.join(step, "outlet_id", "left_anti")
        if reach >= max_dist or left.isEmpty():
            break
        reach = min(reach * REACH_GROWTH, max_dist)
    out = points.join(found, "outlet_id", "left")
    snapped = F.col("dist").isNotNull()
    return out.select(
        "outlet_id",
        "grid_id",
        F.coalesce("r", F.floor("y").cast("int")).alias("r"),
        F.coalesce("c", F.floor("x").cast("int")).alias("c"),
        snapped.alias("snapped"),
        "dist",
    )


class Drainage:
    """Directions, accumulation and snapped outlets of one set of grids, computed once."""

    def __init__(self, valid: DataFrame, points: DataFrame, threshold: int = STREAM_THRESHOLD, max_dist: float = SNAP_DISTANCE):
        self.valid = valid
        self.edges = materialize(directions(valid))
        self.acc = drainage.accumulate(self.edges).withColumnRenamed("a", "acc")
        self.snapped = snap(points, materialize(streams(self.acc, threshold)), max_dist)

    def outlet_cells(self) -> DataFrame:
        """Valid snapped outlet cells; the smallest outlet id labels a shared cell."""
        s = self.snapped.join(self.valid.select(*KEY), KEY, "left_semi")
        return s.groupBy(*KEY).agg(F.min("outlet_id").alias("label"))

    def labels(self) -> DataFrame:
        return drainage.first_label_downstream(self.edges, self.outlet_cells()).withColumnRenamed("label", "outlet_id")


def drainage_of(spark: SparkSession, folder: str) -> Drainage:
    return Drainage(cells(spark, folder), outlets(spark, folder))


def snap_outlets(spark: SparkSession, folder: str) -> DataFrame:
    """Outlets moved to the nearest stream cell within range."""
    return drainage_of(spark, folder).snapped


def delineate_watersheds(spark: SparkSession, folder: str) -> DataFrame:
    """Each cell labelled with the first snapped outlet on its downstream path."""
    return drainage_of(spark, folder).labels()


def watershed_stats(labels: DataFrame, valid: DataFrame) -> DataFrame:
    return labels.join(valid, KEY).groupBy("grid_id", "outlet_id").agg(
        F.count(F.lit(1)).alias("n_cells"), F.min("v").alias("v_min"), F.max("v").alias("v_max"), F.avg("v").alias("v_mean")
    )


def watershed_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Cell count and elevation range of each outlet's watershed."""
    d = drainage_of(spark, folder)
    return watershed_stats(d.labels(), d.valid)


def nested_outlets(spark: SparkSession, folder: str) -> DataFrame:
    """For each outlet on a valid cell, the next outlet downstream of it (null if none)."""
    d = drainage_of(spark, folder)
    labels = d.labels().select("grid_id", F.col("r").alias("to_r"), F.col("c").alias("to_c"), F.col("outlet_id").alias("downstream_id"))
    on_grid = d.snapped.join(d.edges, KEY)
    return on_grid.join(labels, ["grid_id", "to_r", "to_c"], "left").select("outlet_id", "grid_id", "downstream_id")


def terrain_slope(spark: SparkSession, folder: str) -> DataFrame:
    """Slope (degrees) of cells whose eight neighbours are present (Horn)."""
    return grid.horn_slope(cells(spark, folder))


def twi(acc: DataFrame, slope: DataFrame) -> DataFrame:
    """``ln(acc / tan(slope))`` per cell with a slope; null on flat cells."""
    ratio = F.try_divide(F.col("acc").cast("double"), F.tan(F.radians("slope_deg")))
    return slope.join(acc, KEY).select(*KEY, F.when(ratio > 0, F.log(ratio)).alias("twi"))


def wetness_index(spark: SparkSession, folder: str) -> DataFrame:
    """Topographic wetness index from accumulation and slope of the unsmoothed grid."""
    valid = cells(spark, folder)
    return twi(accumulation(valid), grid.horn_slope(valid))


def regrid_dem_bilinear(spark: SparkSession, folder: str) -> DataFrame:
    """Each grid resampled to half the cell size by bilinear interpolation of cell centres.

    The 2 x 2 source block anchored at ``(r0, c0)`` yields the four target
    cells ``R in {2 r0 + 1, 2 r0 + 2}``, ``C in {2 c0 + 1, 2 c0 + 2}`` with
    fractions 1/4 and 3/4; a target exists only when all four sources are valid.
    """
    quads = grid.gather(cells(spark, folder), "v", [(0, 1), (1, 0), (1, 1)], prefix="q")
    quads = quads.where(F.col("q_p0_p1").isNotNull() & F.col("q_p1_p0").isNotNull() & F.col("q_p1_p1").isNotNull())
    parts = F.array(
        *[
            F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(fy).alias("fy"), F.lit(fx).alias("fx"))
            for i, fy in ((1, 0.25), (2, 0.75))
            for j, fx in ((1, 0.25), (2, 0.75))
        ]
    )
    t = quads.select("*", F.explode(parts).alias("_t"))
    fx, fy = F.col("_t.fx"), F.col("_t.fy")
    v = (
        F.col("q_p0_p0") * (1 - fx) * (1 - fy)
        + F.col("q_p0_p1") * fx * (1 - fy)
        + F.col("q_p1_p0") * (1 - fx) * fy
        + F.col("q_p1_p1") * fx * fy
    )
    return t.select(
        "grid_id",
        (2 * F.col("r") + F.col("_t.i")).cast("int").alias("r"),
        (2 * F.col("c") + F.col("_t.j")).cast("int").alias("c"),
        v.alias("v"),
    )


def conditioned_surface(valid: DataFrame, sigma: float = 3.0) -> DataFrame:
    """The surface the drainage jobs use: smoothed, single pits filled, depressions breached."""
    smoothed = grid.gaussian_smooth(valid, sigma)
    filled = grid.fill_pits(smoothed).select(*KEY, "v")
    return breach(filled)


def watershed_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The delineation job: condition the grid, derive streams, snap outlets, label and dissolve.

    Writes the cell labels and the watershed polygons; returns the polygons.
    """
    from loamspark.operators.dissolve import dissolve

    surface = conditioned_surface(cells(spark, folder))
    d = Drainage(surface, outlets(spark, folder))
    labels = publish(d.labels(), "watershed_labels", out_dir, partition_by=["grid_id"])
    polygons = dissolve(labels, "outlet_id").select("grid_id", "outlet_id", "n_cells", "area", "rings")
    return publish(polygons, "watershed_polygons", out_dir)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB); the test suite compares the jobs above with it.

_D8_OFFSETS_SQL = "(VALUES " + ", ".join(
    f"({dr}, {dc}, {k}, {'sqrt(2.0)' if dr and dc else '1.0'})" for k, (_, dr, dc) in enumerate(grid.D8)
) + ") AS o(dr, dc, k, dist)"

_NEIGHBOURS_CTE = rf"""
cells AS (SELECT grid_id, r, c, v FROM dem_cells WHERE v <> -9999),
nb AS (
  SELECT a.grid_id, a.r, a.c, a.v, o.dr, o.dc, o.k, o.dist, b.v AS nv
  FROM cells a CROSS JOIN {_D8_OFFSETS_SQL}
  LEFT JOIN cells b ON b.grid_id = a.grid_id AND b.r = a.r + o.dr AND b.c = a.c + o.dc)
"""

DEM_GRID_SUMMARY_SQL = r"""
SELECT grid_id, min(r) AS r_min, max(r) AS r_max, min(c) AS c_min, max(c) AS c_max,
       count(*) FILTER (WHERE v <> -9999) AS n_valid,
       (max(r) - min(r) + 1) * (max(c) - min(c) + 1) - count(*) FILTER (WHERE v <> -9999) AS n_nodata,
       min(v) FILTER (WHERE v <> -9999) AS v_min, max(v) FILTER (WHERE v <> -9999) AS v_max,
       avg(v) FILTER (WHERE v <> -9999) AS v_mean
FROM dem_cells GROUP BY grid_id
"""

CLEAN_DEM_SQL = "SELECT grid_id, r, c, v + 1000.0 AS v FROM dem_cells WHERE v <> -9999"

FILL_SINGLE_PITS_SQL = "WITH " + _NEIGHBOURS_CTE + r"""
SELECT grid_id, r, c,
       CASE WHEN count(nv) = 8 AND min(nv) > any_value(v) THEN min(nv) ELSE any_value(v) END AS v,
       count(nv) = 8 AND min(nv) > any_value(v) AS filled
FROM nb GROUP BY grid_id, r, c
"""

FLOW_DIRECTION_SQL = "WITH " + _NEIGHBOURS_CTE + r""",
drops AS (SELECT grid_id, r, c, dr, dc, k, (v - nv) / dist AS drop FROM nb WHERE nv IS NOT NULL AND (v - nv) / dist > 0),
best AS (
  SELECT grid_id, r, c, dr, dc,
         row_number() OVER (PARTITION BY grid_id, r, c ORDER BY drop DESC, k) AS rn
  FROM drops)
SELECT x.grid_id, x.r, x.c, x.r + b.dr AS to_r, x.c + b.dc AS to_c
FROM cells x LEFT JOIN best b ON b.grid_id = x.grid_id AND b.r = x.r AND b.c = x.c AND b.rn = 1
"""

TERRAIN_SLOPE_SQL = "WITH " + _NEIGHBOURS_CTE + r""",
w AS (
  SELECT grid_id, r, c, count(nv) AS n,
         max(nv) FILTER (WHERE dr = -1 AND dc = -1) AS z_nw, max(nv) FILTER (WHERE dr = -1 AND dc = 0) AS z_n,
         max(nv) FILTER (WHERE dr = -1 AND dc = 1) AS z_ne, max(nv) FILTER (WHERE dr = 0 AND dc = -1) AS z_w,
         max(nv) FILTER (WHERE dr = 0 AND dc = 1) AS z_e, max(nv) FILTER (WHERE dr = 1 AND dc = -1) AS z_sw,
         max(nv) FILTER (WHERE dr = 1 AND dc = 0) AS z_s, max(nv) FILTER (WHERE dr = 1 AND dc = 1) AS z_se
  FROM nb GROUP BY grid_id, r, c)
SELECT grid_id, r, c,
       degrees(atan(sqrt(pow(((z_ne + 2 * z_e + z_se) - (z_nw + 2 * z_w + z_sw)) / 8.0, 2)
                       + pow(((z_sw + 2 * z_s + z_se) - (z_nw + 2 * z_n + z_ne)) / 8.0, 2)))) AS slope_deg
FROM w WHERE n = 8
"""

RASTERIZE_OUTLETS_SQL = r"""
WITH o AS (SELECT outlet_id, grid_id, CAST(floor(y) AS INT) AS r, CAST(floor(x) AS INT) AS c FROM outlets)
SELECT o.grid_id, o.r, o.c, min(o.outlet_id) AS outlet_id, count(*) AS n_outlets
FROM o JOIN dem_cells d ON d.grid_id = o.grid_id AND d.r = o.r AND d.c = o.c AND d.v <> -9999
GROUP BY o.grid_id, o.r, o.c
"""

REGRID_DEM_BILINEAR_SQL = r"""
WITH cells AS (SELECT grid_id, r, c, v FROM dem_cells WHERE v <> -9999),
q AS (
  SELECT a.grid_id, a.r, a.c, a.v AS v00, b.v AS v01, d.v AS v10, e.v AS v11
  FROM cells a
  JOIN cells b ON b.grid_id = a.grid_id AND b.r = a.r AND b.c = a.c + 1
  JOIN cells d ON d.grid_id = a.grid_id AND d.r = a.r + 1 AND d.c = a.c
  JOIN cells e ON e.grid_id = a.grid_id AND e.r = a.r + 1 AND e.c = a.c + 1),
t AS (SELECT * FROM q CROSS JOIN (VALUES (1, 0.25), (2, 0.75)) AS y(i, fy) CROSS JOIN (VALUES (1, 0.25), (2, 0.75)) AS x(j, fx))
SELECT grid_id, CAST(2 * r + i AS INT) AS r, CAST(2 * c + j AS INT) AS c,
       v00 * (1 - fx) * (1 - fy) + v01 * fx * (1 - fy) + v10 * (1 - fx) * fy + v11 * fx * fy AS v
FROM t
"""
