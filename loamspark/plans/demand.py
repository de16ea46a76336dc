"""Water use of plots against the evaporative demand of the air.

Potential evapotranspiration (PET) follows Hargreaves and Samani: it needs only
the day's least and greatest temperature, which every logger records beside its
soil sensors, and the radiation above the atmosphere at that time of year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamspark.functions.codes import site_plot
from loamspark.functions.timeparse import shift_hours
from loamspark.plans import ingest, soil
from loamspark.session import materialize
from loamspark.sources import logger as lg

#: Radiation above the atmosphere from January to December, MJ per square metre and day.
RADIATION = (15.0, 20.4, 27.2, 34.7, 39.7, 41.9, 40.8, 36.7, 30.0, 22.5, 16.3, 13.6)
#: Millimetres of water that one MJ per square metre evaporates.
MM_PER_MJ = 0.408
#: 0-based position of the panel temperature in a data line.
TEMPERATURE_FIELD = 4


def potential_et(day: Column, t_min: Column, t_max: Column) -> Column:
    """Potential evapotranspiration of a day in mm from its temperatures in degrees Celsius."""
    radiation = F.element_at(F.array(*[F.lit(x) for x in RADIATION]), F.month(day))
    return 0.0023 * MM_PER_MJ * radiation * ((t_min + t_max) / 2 + 17.8) * F.sqrt(t_max - t_min)


def daily_temperatures(profile: DataFrame, lines: DataFrame) -> DataFrame:
    """Temperature range of each plot and day over the data lines behind its profile rows."""
    sites = profile.select("download", "ts", site_plot(F.col("site")).alias("plot")).distinct()
    read = lines.select("download", "ts", lg.field_value(F.get("fields", F.lit(TEMPERATURE_FIELD))).alias("t"))
    day = F.to_date(shift_hours(F.col("ts"), soil.CLOCK_OFFSET_HOURS)).alias("day")
    return sites.join(read, ["download", "ts"]).groupBy("plot", day).agg(F.min("t").alias("t_min"), F.max("t").alias("t_max"))


def demand_ratio(et: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Plot ET (cm) in mm beside the potential of its day; the ratio is null without a positive potential."""
    joined = et.join(temperatures, ["plot", "day"], "left").select(
        F.col("plot").cast("int").alias("plot"), "day", (10 * F.col("et")).alias("et_mm"), "t_min", "t_max",
        potential_et(F.col("day"), F.col("t_min"), F.col("t_max")).alias("pet_mm"),
    )
    return joined.withColumn("ratio", F.when(F.col("pet_mm") > 0, F.col("et_mm") / F.col("pet_mm")))


def et_pet_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """From raw logger downloads to each plot's daily water use and its share of the potential."""
    run = ingest.LoggerIngest.of_folder(spark, folder)
    profile = materialize(ingest.latest_readings(run))
    storage = soil.storage_series(soil.complete_rows(profile, F.col("ts")))
    return demand_ratio(soil.daily_et(soil.hourly_means(storage)), daily_temperatures(profile, run.kept))
