"""Observation catalogue: equipment, site and variable dimensions and the
long observation fact table built from the ingested profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamspark.plans.ingest import _PROFILE_CTE, SOIL_SENSOR, ingest_frame
from loamspark.plans.soil import DEPTHS
from loamspark.session import materialize, output_dir, path_exists
from loamspark.sources.sinks import publish
from loamspark.sources.tables import read_table

#: Variable codes of one soil profile, top to bottom.
VWC_CODES = [f"VWC_{d}" for d in DEPTHS]
#: Unit, method and medium recorded with every soil-moisture observation.
VWC_UNIT, VWC_METHOD, VWC_MEDIUM = "%", "Sentek", "soil"


def equipment_frame(spark: SparkSession, folder: str) -> DataFrame:
    design = read_table(spark, folder, "plot_design")
    equip = design.groupBy("plot", "subplot", "sensor").agg(F.min("logger").alias("logger"))
    site = F.concat(F.col("plot").cast("string"), F.col("subplot"))
    variables = F.when(
        F.col("sensor") == SOIL_SENSOR, F.array(*[F.lit(v) for v in VWC_CODES])
    ).otherwise(F.array().cast("array<string>"))
    return equip.select(
        F.concat(site, F.lit("_"), F.col("sensor")).alias("equipment_id"),
        site.alias("site"),
        F.col("plot").cast("int").alias("plot"),
        "subplot",
        "sensor",
        "logger",
        variables.alias("variables"),
    )


def equipment_catalogue(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Equipment, site and variable dimension tables from the plot design; returns equipment."""
    equipment = equipment_frame(spark, folder)
    publish(equipment.select("site", "plot", "subplot").distinct(), "site_dimension", out_dir)
    variables = spark.createDataFrame(
        [(code, depth, VWC_UNIT, VWC_MEDIUM) for code, depth in zip(VWC_CODES, DEPTHS)],
        "variable string, depth int, unit string, medium string",
    )
    publish(variables, "variable_dimension", out_dir)
    return publish(equipment, "equipment_dimension", out_dir)


def observation_rows(profile: DataFrame) -> DataFrame:
    """Long observation records of a wide profile: one row per non-null depth value."""
    cells = F.array(*[F.struct(F.lit(f"VWC_{d}").alias("variable"), F.col(f"vwc_{d}").alias("value")) for d in DEPTHS])
    long = profile.select("download", "site", "ts", F.inline(cells)).where(F.col("value").isNotNull())
    return long.select(
        "download",
        "site",
        "ts",
        "variable",
        "value",
        F.lit(VWC_UNIT).alias("unit"),
        F.lit(VWC_METHOD).alias("method"),
        F.lit(VWC_MEDIUM).alias("medium"),
        F.concat(F.col("site"), F.lit("_" + VWC_METHOD)).alias("equipment_id"),
    )


def observation_table_path(spark: SparkSession, out_dir: str | None = None) -> str:
    """Location of the persistent observation table (one folder, appended to)."""
    run_folder = output_dir(spark, "observation_facts", out_dir)
    return run_folder.rsplit("/", 1)[0] + "/table"


KEY = ["download", "site", "ts", "variable"]


def append_observations(spark: SparkSession, facts: DataFrame, path: str) -> DataFrame:
    """Appends any long records not stored yet; rerunning with the same rows adds nothing."""
    new = facts.join(spark.read.parquet(path).select(*KEY), KEY, "left_anti") if path_exists(spark, path) else facts
    new.dropDuplicates(KEY).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def without_stored(profile: DataFrame, stored: DataFrame) -> DataFrame:
    """``profile`` without the values whose records are in ``stored`` already.

    Records are compared by site and time, with one flag per depth, so the join
    handles a ninth of them.
    """
    place = ["download", "site", "ts"]
    has = stored.groupBy(*place).agg(*[F.max(F.col("variable") == f"VWC_{d}").alias(f"has_{d}") for d in DEPTHS])
    values = [F.when(~F.coalesce(f"has_{d}", F.lit(False)), F.col(f"vwc_{d}")).alias(f"vwc_{d}") for d in DEPTHS]
    return profile.join(has, place, "left").select(*place, *values)


def observation_facts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Appends the ingested profile as long observation records (idempotent); returns them.

    The returned records are those of this data, not the stored copies: the
    table may already hold the same keys from another data set, which are
    kept as they are and not appended again.  The profile has one row per
    download, site and time, so its records need no search for repeated keys.
    """
    profile = materialize(ingest_frame(spark, folder))
    path = observation_table_path(spark, out_dir)
    new = without_stored(profile, spark.read.parquet(path)) if path_exists(spark, path) else profile
    observation_rows(new).write.mode("append").parquet(path)
    return observation_rows(profile)


# Reference SQL (DuckDB); the test suite compares the jobs above with it.

EQUIPMENT_CATALOGUE_SQL = r"""
SELECT CAST(plot AS VARCHAR) || subplot || '_' || sensor AS equipment_id, CAST(plot AS VARCHAR) || subplot AS site,
       CAST(plot AS INT) AS plot, subplot, sensor, min(logger) AS logger,
       CASE WHEN sensor = 'Sentek' THEN ['VWC_2','VWC_12','VWC_22','VWC_32','VWC_42','VWC_52','VWC_62','VWC_72','VWC_82']
            ELSE []::VARCHAR[] END AS variables
FROM plot_design GROUP BY plot, subplot, sensor
"""

#: The profile table as long observation records, one per non-null depth value.
OBSERVATION_FACTS_SQL = "WITH " + _PROFILE_CTE + r""",
wide AS (SELECT download, site, ts, vwc_2, vwc_12, vwc_22, vwc_32, vwc_42, vwc_52, vwc_62, vwc_72, vwc_82 FROM profile),
l AS (UNPIVOT wide ON vwc_2, vwc_12, vwc_22, vwc_32, vwc_42, vwc_52, vwc_62, vwc_72, vwc_82 INTO NAME name VALUE value)
SELECT download, site, ts, 'VWC_' || substr(name, 5) AS variable, value, '%' AS unit, 'Sentek' AS method,
       'soil' AS medium, site || '_Sentek' AS equipment_id
FROM l WHERE value IS NOT NULL
"""
