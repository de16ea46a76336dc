"""Map jobs: feature layers and elevation grids in one map projection.

Each grid has a frame that says where its cells lie, in degrees or in metres of
a UTM zone.  Everything is brought to UTM zone 18 north, so that outlets, plots,
soils and elevations of different sources lie on each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamspark.functions.projection import grid_to_map, let, lonlat_to_utm, utm_to_lonlat
from loamspark.operators import geometry as geo
from loamspark.operators import grid
from loamspark.operators.grid import KEY
from loamspark.plans import spatial, terrain
from loamspark.sources.sinks import publish
from loamspark.sources.tables import read_table

#: Zone that all layers are brought to.
MAP_ZONE = 18
#: Metres of a new cell for each degree of an old one, for grids in degrees.
METRES_PER_DEGREE = 100_000.0
#: Areas (square metres) at or below this are rounding.
MIN_AREA = 1e-6

FRAME = ["x0", "y0", "cell_size", "projection", "zone"]


def frames(spark: SparkSession, folder: str) -> DataFrame:
    """Complete frames of grids: in degrees, or in metres of a known UTM zone."""
    known = (F.col("projection") == "longlat") | ((F.col("projection") == "utm") & F.col("zone").isNotNull())
    whole = known & F.col("x0").isNotNull() & F.col("y0").isNotNull() & (F.col("cell_size") > 0)
    return read_table(spark, folder, "grid_frames").where(whole).select("grid_id", *FRAME)


def to_map(x: Column, y: Column) -> Column:
    """Grid units to the common map, by the frame columns of the row."""

    def placed(own: Column) -> Column:
        return (
            F.when(F.col("projection") == "longlat", lonlat_to_utm(own["x"], own["y"], MAP_ZONE))
            .when(F.col("zone") == MAP_ZONE, own)
            .otherwise(let(utm_to_lonlat(own["x"], own["y"], F.col("zone")), lambda p: lonlat_to_utm(p["x"], p["y"], MAP_ZONE)))
        )

    return let(grid_to_map(x, y, F.col("x0"), F.col("y0"), F.col("cell_size")), placed)


def from_map(x: Column, y: Column) -> Column:
    """The common map to grid units, by the frame columns of the row."""
    degrees = utm_to_lonlat(x, y, MAP_ZONE)
    own = (
        F.when(F.col("projection") == "longlat", degrees)
        .when(F.col("zone") == MAP_ZONE, F.struct(x.alias("x"), y.alias("y")))
        .otherwise(let(degrees, lambda p: lonlat_to_utm(p["x"], p["y"], F.col("zone"))))
    )
    return let(own, lambda p: F.struct(((p["x"] - F.col("x0")) / F.col("cell_size")).alias("x"), ((F.col("y0") - p["y"]) / F.col("cell_size")).alias("y")))


def cut_soils(soils: DataFrame, zones: DataFrame) -> DataFrame:
    """Soil polygons cut to the box around their grid's plots, with area and bounds of what is left."""
    boxes = zones.groupBy("grid_id").agg(*(f(f"b.{c}").alias(f"box_{c}") for c, f in (("xmin", F.min), ("xmax", F.max), ("ymin", F.min), ("ymax", F.max))))
    # A ring adds or takes area by its place among the whole rings, which a cut can hide.
    cut = soils.withColumn("signs", geo.ring_signs(F.col("rings"))).join(boxes, "grid_id")
    cut = geo.clip_to_box(cut, "rings", {c: f"box_{c}" for c in ("xmin", "xmax", "ymin", "ymax")})
    cut = cut.withColumn("area", geo.signed_area(F.col("rings"), F.col("signs"))).where(F.col("area") > MIN_AREA)
    cut = cut.withColumn("rings", F.filter("rings", lambda ring: F.size(ring) > 2)).withColumn("edges", geo.edges(F.col("rings")))
    cut = cut.withColumns({"in_x": geo.region_range(F.col("edges"), "x"), "in_y": geo.region_range(F.col("edges"), "y")})
    bounds = F.struct(F.col("in_x.low").alias("xmin"), F.col("in_x.high").alias("xmax"), F.col("in_y.low").alias("ymin"), F.col("in_y.high").alias("ymax"))
    return cut.withColumn("b", bounds)


def prepare_map_layers(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The map set-up job: outlets, plots and soils on one map, the soils cut to the plots.

    Features of grids without a complete frame are written to the side table
    ``map_layer_rejects``.
    """
    points = terrain.outlets(spark, folder).select(
        F.lit("outlet").alias("layer"), F.col("outlet_id").alias("feature_id"), "grid_id",
        F.array(F.array(F.struct(F.col("x").cast("double").alias("x"), F.col("y").cast("double").alias("y")))).alias("rings"),
    )
    zones = spatial.plots(spark, folder).select(F.lit("plot").alias("layer"), F.col("plot").alias("feature_id"), "grid_id", "rings")
    units = spatial.soil_units(spark, folder).select(F.lit("soil").alias("layer"), F.col("poly_id").alias("feature_id"), "grid_id", "rings", "mapunit_symbol", "hydrologic_group")
    placed = points.unionByName(zones).unionByName(units, allowMissingColumns=True).join(frames(spark, folder), "grid_id", "left")
    publish(placed.where(F.col("projection").isNull()).select("layer", "feature_id", "grid_id"), "map_layer_rejects", out_dir)

    moved = F.transform("rings", lambda ring: F.transform(ring, lambda p: to_map(p["x"], p["y"])))
    placed = placed.where(F.col("projection").isNotNull()).withColumn("rings", moved).drop(*FRAME).withColumn("b", geo.bbox(F.col("rings")))
    plots_ = placed.where("layer = 'plot'")
    layers = (
        placed.where("layer = 'outlet'").withColumns({"rings": F.lit(None).cast(placed.schema["rings"].dataType), "area": F.lit(0.0)})
        .unionByName(plots_.withColumn("area", geo.polygon_area(F.col("rings"))))
        .unionByName(cut_soils(placed.where("layer = 'soil'"), plots_).select(*placed.columns, "area"))
    )
    out = layers.select(
        "layer", "feature_id", "grid_id", F.col("b.xmin").alias("x_min"), F.col("b.ymin").alias("y_min"),
        F.col("b.xmax").alias("x_max"), F.col("b.ymax").alias("y_max"), "area", "mapunit_symbol", "hydrologic_group", "rings",
    )
    return publish(out, "prepare_map_layers", out_dir)


def resample(cells: DataFrame, framed: DataFrame) -> DataFrame:
    """``cells`` (grid_id, r, c, v) on the common map; ``framed`` holds complete frames.

    Every source cell serves the new cells whose centres lie between its own
    centre and the next ones to the right and below.  It finds them by projecting
    the corners of that square, so grids need neither be gathered nor searched.
    """
    side = F.col("cell_size") * F.when(F.col("projection") == "longlat", METRES_PER_DEGREE).otherwise(1.0)
    near = grid.gather(cells, "v", [(0, 1), (1, 0), (1, 1)], prefix="q").join(framed.withColumn("side", side), "grid_id")
    corners = F.array(*(to_map(F.col("c") + i, F.col("r") + j) for i in (0.5, 1.5) for j in (0.5, 1.5)))
    near = near.withColumn("corners", corners)

    def reached(axis: str, sign: float) -> Column:
        at = F.transform("corners", lambda p: sign * p[axis] / F.col("side") - 0.5)
        return F.sequence(F.ceil(F.array_min(at) - 0.001).cast("int"), F.greatest(F.floor(F.array_max(at) + 0.001), F.ceil(F.array_min(at) - 0.001)).cast("int"))

    new = near.withColumn("new_c", F.explode(reached("x", 1.0))).withColumn("new_r", F.explode(reached("y", -1.0)))
    new = new.withColumn("at", from_map((F.col("new_c") + 0.5) * F.col("side"), -(F.col("new_r") + 0.5) * F.col("side")))
    new = new.withColumns({"fx": F.round(F.col("at.x"), 6) - 0.5 - F.col("c"), "fy": F.round(F.col("at.y"), 6) - 0.5 - F.col("r")})
    # The offsets are multiples of a millionth; rounding again takes off what the subtraction added.
    new = new.withColumns({"fx": F.round("fx", 6), "fy": F.round("fy", 6)}).where("fx >= 0 and fx < 1 and fy >= 0 and fy < 1")
    fx, fy = F.col("fx"), F.col("fy")
    parts = [(F.col("q_p0_p0"), (1 - fx) * (1 - fy)), (F.col("q_p0_p1"), fx * (1 - fy)), (F.col("q_p1_p0"), (1 - fx) * fy), (F.col("q_p1_p1"), fx * fy)]
    value = sum((F.when(weight > 0, v * weight).otherwise(0.0) for v, weight in parts), F.lit(0.0))
    return new.select("grid_id", F.col("new_r").alias("r"), F.col("new_c").alias("c"), value.alias("v")).where("v is not null")


def project_dem(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every elevation grid resampled onto the common map by bilinear interpolation.

    Writes the frames of the new grids to ``projected_dem_frames`` and the grids
    without a complete frame to ``projected_dem_rejects``.
    """
    valid, framed = terrain.cells(spark, folder), frames(spark, folder)
    ids = terrain.dem(spark, folder).select("grid_id").distinct()
    publish(ids.join(framed, "grid_id", "left_anti"), "projected_dem_rejects", out_dir)
    side = F.col("cell_size") * F.when(F.col("projection") == "longlat", METRES_PER_DEGREE).otherwise(1.0)
    new = [F.lit(0.0).alias("x0"), F.lit(0.0).alias("y0"), side.alias("cell_size"), F.lit("utm").alias("projection"), F.lit(MAP_ZONE).alias("zone")]
    publish(framed.join(ids, "grid_id", "left_semi").select("grid_id", *new), "projected_dem_frames", out_dir)
    return publish(resample(valid, framed).select(*KEY, "v"), "project_dem", out_dir)
