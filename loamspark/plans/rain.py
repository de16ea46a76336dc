"""Rain jobs: monthly totals and dry days per rain station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loamspark.functions.units import inches_to_mm, rain_flag
from loamspark.operators.aggregates import strict_sum
from loamspark.sources.tables import read_table


def rain_rows(spark: SparkSession, folder: str) -> DataFrame:
    """``daily_rain`` with identical repeated rows once."""
    return read_table(spark, folder, "daily_rain").select("station", "day", "prcp").distinct()


def rain_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly rain per station in mm (null when any row is null), days present and missing."""
    rows = rain_rows(spark, folder)
    monthly = rows.groupBy("station", F.year("day").alias("year"), F.month("day").alias("month")).agg(
        inches_to_mm(strict_sum(F.col("prcp"))).alias("prcp_mm"),
        F.count_distinct("day").alias("n_days"),
        F.min("day").alias("_any_day"),
    )
    days_in_month = F.dayofmonth(F.last_day("_any_day"))
    return monthly.select(
        "station",
        "year",
        "month",
        "prcp_mm",
        "n_days",
        (days_in_month - F.col("n_days")).cast("long").alias("n_missing"),
    )


def find_dry_days(rows: DataFrame, by: str = "station", order: str = "day", value: str = "prcp") -> DataFrame:
    """Rows with no rain on that row, the row before and the row after.

    Neighbours are rows, not calendar days: a missing day is bridged.  A null
    anywhere in the three, and the first and last rows, never qualify.
    """
    w = Window.partitionBy(by).orderBy(order, value)
    flag = rain_flag(F.col(value))
    total = F.lag(flag).over(w) + flag + F.lead(flag).over(w)
    return rows.withColumn("_total", total).where(F.col("_total") == 0).select(by, order).distinct()


def dry_spells(rows: DataFrame) -> DataFrame:
    """Longest runs of calendar days without rain per station.

    A day is dry when all its rows report zero; rain, a null and a missing day
    each end a run.
    """
    dry = rows.groupBy("station", "day").agg(F.bool_and(F.coalesce(F.col("prcp") == 0, F.lit(False))).alias("dry")).where("dry")
    run = F.date_sub("day", F.row_number().over(Window.partitionBy("station").orderBy("day")))
    return dry.withColumn("run", run).groupBy("station", "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("n_days")
    ).drop("run")


def dry_days(spark: SparkSession, folder: str) -> DataFrame:
    """Dry days per rain station."""
    return find_dry_days(rain_rows(spark, folder))


# Reference SQL (DuckDB); the test suite compares the jobs above with it.

RAIN_MONTHLY_TOTALS_SQL = r"""
WITH r AS (SELECT DISTINCT station, day, prcp FROM daily_rain)
SELECT station, year(day) AS year, month(day) AS month,
       CASE WHEN count(prcp) = count(*) THEN sum(prcp) * 25.4 END AS prcp_mm,
       count(DISTINCT day) AS n_days,
       day(last_day(min(day))) - count(DISTINCT day) AS n_missing
FROM r GROUP BY station, year(day), month(day)
"""

DRY_DAYS_SQL = r"""
WITH r AS (SELECT DISTINCT station, day, prcp FROM daily_rain),
f AS (SELECT station, day, prcp, CASE WHEN prcp IS NULL THEN NULL WHEN prcp > 0 THEN 1 ELSE 0 END AS flag FROM r),
w AS (
  SELECT station, day,
         lag(flag) OVER (PARTITION BY station ORDER BY day, prcp NULLS FIRST) + flag
         + lead(flag) OVER (PARTITION BY station ORDER BY day, prcp NULLS FIRST) AS total
  FROM f)
SELECT DISTINCT station, day FROM w WHERE total = 0
"""
