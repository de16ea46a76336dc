"""Stream-flow jobs: typed gauge records, paired catchments, baseflow
separation, monthly water balance and the before-after control-impact
(BACI) and paired-watershed comparisons.

Inputs (tables of one folder):

* ``daily_flow(gauge, day 'dd-Mon-yy', flow_cf)`` -- one file per gauge as read;
* ``catchments(gauge, pair_id, role, area_m2, station)`` -- the pairs;
* ``daily_rain(station, day, prcp)`` -- rain in inches.

Every job handles any number of catchment pairs: the pair id is a grouping
key throughout, lookups are broadcast behind a size check, and the only
Python step is the per-series recursive filter.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loamspark.functions.timeparse import parse_day_dmy, water_month
from loamspark.functions.units import cfd_to_cfs, inches_to_mm, runoff_depth_mm
from loamspark.operators.baseflow import DEFAULT_ALPHA, DEFAULT_PASSES, baseflow
from loamspark.operators.aggregates import ols_line, strict_avg, strict_stddev, strict_sum
from loamspark.operators.joins import lookup
from loamspark.sources.sinks import publish
from loamspark.sources.tables import read_table

#: First year of the paired record used by the BACI analysis.
FIRST_YEAR = 2007
#: First year after the land-use change.
CUT_YEAR = 2013
#: Years counted by the BACI standard error (a fixed count, as in the study design).
BACI_ERROR_YEARS = 5
#: Daily flow difference (ft3/s) above which a day is treated as an outlier.
DAILY_OUTLIER_CFS = 10.0
#: Monthly difference (ft3/s summed over days) above which a month is dropped.
MONTHLY_OUTLIER = 100000.0
#: Random deals behind a p-value: its standard error stays below 0.004.
RANDOM_DEALS = 20_000


# ---------------------------------------------------------------------------
# Typed inputs


def resolve_repeats(value: Column) -> Column:
    """Aggregate for a key given several times: the value when all copies agree, else null."""
    return F.when((F.count(value) == F.count(F.lit(1))) & (F.min(value) == F.max(value)), F.min(value))


def parse_flow_rows(raw: DataFrame) -> DataFrame:
    """``daily_flow`` rows with a trimmed gauge and parsed day (null when invalid)."""
    return raw.select(
        F.trim("gauge").alias("gauge"),
        F.col("day").alias("day_text"),
        parse_day_dmy(F.col("day")).alias("day"),
        F.col("flow_cf").cast("double").alias("flow_cf"),
    )


def resolve_flow_days(parsed: DataFrame) -> DataFrame:
    """One row per gauge and valid day; disagreeing repeats give a null flow."""
    return (
        parsed.where(F.col("day").isNotNull())
        .groupBy("gauge", "day")
        .agg(resolve_repeats(F.col("flow_cf")).alias("flow_cf"))
    )


def flow_days(spark: SparkSession, folder: str) -> DataFrame:
    return resolve_flow_days(parse_flow_rows(read_table(spark, folder, "daily_flow")))


def flow_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """``daily_flow`` rows whose day does not parse."""
    parsed = parse_flow_rows(read_table(spark, folder, "daily_flow"))
    return parsed.where(F.col("day").isNull()).select(
        "gauge", F.col("day_text").alias("day"), "flow_cf", F.lit("bad_day").alias("reason")
    )


def parse_daily_flow(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Typed daily flow per gauge; rows with an unreadable day go to a quarantine table."""
    publish(flow_rejects(spark, folder), "daily_flow_rejects", out_dir)
    return flow_days(spark, folder).select("gauge", "day", "flow_cf")


def rain_days(spark: SparkSession, folder: str) -> DataFrame:
    """One row per station-day; identical repeats count once, disagreeing ones give null."""
    rain = read_table(spark, folder, "daily_rain").select("station", "day", "prcp").distinct()
    return rain.groupBy("station", "day").agg(resolve_repeats(F.col("prcp")).alias("prcp"))


def catchment_lookup(spark: SparkSession, folder: str) -> DataFrame:
    cat = read_table(spark, folder, "catchments").select(
        F.trim("gauge").alias("gauge"), "pair_id", "role", "area_m2", "station"
    )
    return lookup(cat)


def pair_flows(flows: DataFrame, catchments: DataFrame, value: Column) -> DataFrame:
    """``(pair_id, day, t, c)`` for days on which both gauges of a pair have a value."""
    joined = flows.join(catchments, "gauge").withColumn("_v", value)
    paired = joined.groupBy("pair_id", "day").agg(
        F.max(F.when(F.col("role") == "treatment", F.col("_v"))).alias("t"),
        F.max(F.when(F.col("role") == "control", F.col("_v"))).alias("c"),
    )
    return paired.where(F.col("t").isNotNull() & F.col("c").isNotNull())


# ---------------------------------------------------------------------------
# Paired daily runoff and baseflow


def paired_daily_flow(spark: SparkSession, folder: str, first_year: int = FIRST_YEAR) -> DataFrame:
    """Treatment and control runoff depth (mm/day) per pair and day, with the day's rain in mm."""
    cat = catchment_lookup(spark, folder)
    flows = flow_days(spark, folder)
    paired = pair_flows(flows, cat, runoff_depth_mm(F.col("flow_cf"), F.col("area_m2")))
    paired = paired.where(F.year("day") >= first_year)
    stations = lookup(cat.select("pair_id", "station").distinct())
    rain = rain_days(spark, folder)
    out = (
        paired.join(stations, "pair_id")
        .join(rain, ["station", "day"], "left")
        .select(
            "pair_id",
            "day",
            F.col("t").alias("treatment_mm"),
            F.col("c").alias("control_mm"),
            inches_to_mm(F.col("prcp")).alias("prcp_mm"),
        )
    )
    return out


_WIDE_SCHEMA = T.StructType(
    [
        T.StructField("pair_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("prcp_mm", T.DoubleType()),
        T.StructField("t_flow", T.DoubleType()),
        T.StructField("t_base", T.DoubleType()),
        T.StructField("t_quick", T.DoubleType()),
        T.StructField("c_flow", T.DoubleType()),
        T.StructField("c_base", T.DoubleType()),
        T.StructField("c_quick", T.DoubleType()),
    ]
)


def separate_pair_series(paired: DataFrame, alpha: float = DEFAULT_ALPHA, passes: int = DEFAULT_PASSES) -> DataFrame:
    """Baseflow and quickflow of both gauges of every pair, one row per pair and day.

    Each pair's rows go to one task (``applyInPandas`` grouped by pair); the
    rows are sorted by day there and missing days are bridged.
    """

    def run(pdf):
        pdf = pdf.sort_values("day", kind="mergesort")
        t = pdf["treatment_mm"].to_numpy(dtype="float64")
        c = pdf["control_mm"].to_numpy(dtype="float64")
        tb = baseflow(t, alpha, passes)
        cb = baseflow(c, alpha, passes)
        return pdf.assign(
            t_flow=t, t_base=tb, t_quick=t - tb, c_flow=c, c_base=cb, c_quick=c - cb
        )[[f.name for f in _WIDE_SCHEMA.fields]]

    cols = ["pair_id", "day", "prcp_mm", "treatment_mm", "control_mm"]
    return paired.select(*cols).groupBy("pair_id").applyInPandas(run, _WIDE_SCHEMA)


def baseflow_separation(spark: SparkSession, folder: str) -> DataFrame:
    """Long table of flow, baseflow and quickflow per pair, role and day."""
    wide = separate_pair_series(paired_daily_flow(spark, folder))
    return wide.select(
        "pair_id",
        F.inline(
            F.array(
                F.struct(F.lit("treatment").alias("role"), F.col("t_flow").alias("flow_mm"),
                         F.col("t_base").alias("baseflow_mm"), F.col("t_quick").alias("quickflow_mm")),
                F.struct(F.lit("control").alias("role"), F.col("c_flow").alias("flow_mm"),
                         F.col("c_base").alias("baseflow_mm"), F.col("c_quick").alias("quickflow_mm")),
            )
        ),
        "day",
    ).select("pair_id", "role", "day", "flow_mm", "baseflow_mm", "quickflow_mm")


# ---------------------------------------------------------------------------
# Monthly water balance and the comparisons built on it

_MEASURES = ("flow", "quick", "base")


def monthly_balance(wide: DataFrame) -> DataFrame:
    """Monthly sums (null when any day is null) and treatment-minus-control differences."""
    sums = [strict_sum(F.col("prcp_mm")).alias("prcp")]
    for side in ("t", "c"):
        sums += [strict_sum(F.col(f"{side}_{m}")).alias(f"{side}_{m}") for m in _MEASURES]
    monthly = wide.groupBy(
        "pair_id", F.year("day").alias("year"), F.month("day").alias("month")
    ).agg(*sums)
    return monthly.withColumns({f"d_{m}": F.col(f"t_{m}") - F.col(f"c_{m}") for m in _MEASURES})


def monthly_water_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly rain, flow, quickflow and baseflow of both catchments of each pair."""
    return monthly_balance(separate_pair_series(paired_daily_flow(spark, folder)))


def baci_effect(
    monthly: DataFrame,
    cut_year: int = CUT_YEAR,
    error_years: int | None = BACI_ERROR_YEARS,
    rain: str = "sum",
) -> DataFrame:
    """Per pair, calendar month and period: mean difference relative to rain, and its error.

    ``error_years`` fixes the count in the standard error (``None`` uses the
    real number of years); ``rain`` is ``'sum'`` or ``'mean'`` over the
    group's years.  Any null in a group, or zero rain, gives null.
    """
    period = F.when(F.col("year") < cut_year, F.lit("before")).otherwise(F.lit("after"))
    rain_agg = strict_sum(F.col("prcp")) if rain == "sum" else strict_avg(F.col("prcp"))
    aggs = [F.count(F.lit(1)).alias("n_years"), rain_agg.alias("_rain")]
    for m in _MEASURES:
        aggs += [strict_avg(F.col(f"d_{m}")).alias(f"_mean_{m}"), strict_stddev(F.col(f"d_{m}")).alias(f"_sd_{m}")]
    grouped = monthly.groupBy("pair_id", "month", period.alias("period")).agg(*aggs)
    n_err = F.sqrt(F.lit(float(error_years)) if error_years else F.col("n_years").cast("double"))
    cols = [
        "pair_id",
        water_month(F.col("month")).alias("water_month"),
        F.col("month").cast("int").alias("month"),
        "period",
        "n_years",
    ]
    for m in _MEASURES:
        cols += [
            (F.lit(100.0) * F.try_divide(F.col(f"_mean_{m}"), F.col("_rain"))).alias(f"effect_{m}"),
            (F.lit(100.0) * F.try_divide(F.col(f"_sd_{m}") / n_err, F.col("_rain"))).alias(f"err_{m}"),
        ]
    return grouped.select(*cols)


def baci_monthly_effect(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The BACI job: writes the effect table ordered by pair, period and water month."""
    effect = baci_effect(monthly_water_balance(spark, folder))
    return publish(effect, "baci_monthly_effect", out_dir, order_by=["pair_id", "period", "water_month"])


def baci_monthly_effect_true_count(spark: SparkSession, folder: str) -> DataFrame:
    """BACI effect with the real year count in the error and mean (not summed) rain."""
    return baci_effect(monthly_water_balance(spark, folder), error_years=None, rain="mean")


def intervention_test(monthly: DataFrame, cut_year: int = CUT_YEAR, deals: int = RANDOM_DEALS) -> DataFrame:
    """Randomized intervention analysis of the monthly differences of each pair.

    One row per pair and measure with months on both sides of ``cut_year``.
    ``p_value`` is the share of ``deals`` random deals of all differences into
    "before" and "after" (sizes kept) whose change is at least as large as the
    observed one; changes equal up to rounding count.  A series holds one value
    a month, so a group is bounded by the calendar.
    """
    measures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"d_{m}").alias("d")) for m in _MEASURES])
    after = (F.col("year") >= cut_year).alias("after")
    long = monthly.select("pair_id", "year", "month", after, F.inline(measures)).where(F.col("d").isNotNull())

    def test(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values(["year", "month"])
        d, late = series["d"].to_numpy(), series["after"].to_numpy(bool)
        n, n_after = len(d), int(late.sum())
        columns = ["pair_id", "measure", "n_before", "n_after", "mean_before", "mean_after", "change", "p_value"]
        if n_after in (0, n):
            return pd.DataFrame(columns=columns)
        before, since = d[~late].mean(), d[late].mean()
        # With centred values the change grows with the sum dealt to "after".
        centred = d - d.mean()
        least = abs(centred[late].sum()) - 1e-9 * np.abs(d).sum()
        rng, reached = np.random.default_rng(7), 0
        for size in np.diff(np.append(np.arange(0, deals, 1000), deals)):
            dealt = rng.random((size, n)).argpartition(n_after - 1, axis=1)[:, :n_after]
            reached += int((np.abs(centred[dealt].sum(axis=1)) >= least).sum())
        row = (series["pair_id"].iloc[0], series["measure"].iloc[0], n - n_after, n_after, before, since, since - before, reached / deals)
        return pd.DataFrame([row], columns=columns)

    kind = ("pair_id long, measure string, n_before long, n_after long, "
            "mean_before double, mean_after double, change double, p_value double")
    return long.groupBy("pair_id", "measure").applyInPandas(test, kind)


def restoration_effect_test(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the treatment-minus-control difference changed by more than chance explains."""
    return intervention_test(monthly_water_balance(spark, folder))


def normalized_difference(spark: SparkSession, folder: str, scale: float = 10.0) -> DataFrame:
    """Per pair, year and month: ``scale x difference / rain`` for each measure (not a percentage)."""
    monthly = monthly_water_balance(spark, folder)
    return monthly.select(
        "pair_id",
        "year",
        "month",
        *[(F.lit(scale) * F.try_divide(F.col(f"d_{m}"), F.col("prcp"))).alias(f"nd_{m}") for m in _MEASURES],
    )


# ---------------------------------------------------------------------------
# Paired-watershed regression on flows in ft3/s


def paired_cfs(spark: SparkSession, folder: str) -> DataFrame:
    """Daily treatment and control flow in ft3/s for days both gauges report."""
    return pair_flows(flow_days(spark, folder), catchment_lookup(spark, folder), cfd_to_cfs(F.col("flow_cf")))


def annual_sums(spark: SparkSession, folder: str, limit: float = DAILY_OUTLIER_CFS) -> DataFrame:
    daily = paired_cfs(spark, folder).where(F.abs(F.col("t") - F.col("c")) < limit)
    return daily.groupBy("pair_id", F.year("day").alias("year")).agg(
        F.sum("t").alias("t_sum"), F.sum("c").alias("c_sum")
    )


def _fit_per_pair(annual: DataFrame, calibration: Column | None) -> DataFrame:
    y, x = F.col("t_sum"), F.col("c_sum")
    if calibration is not None:
        y, x = F.when(calibration, y), F.when(calibration, x)
    slope, intercept = ols_line(y, x)
    fit = annual.groupBy("pair_id").agg(slope.alias("slope"), intercept.alias("intercept"))
    return annual.join(fit, "pair_id")


def paired_annual_regression(spark: SparkSession, folder: str, last_before: int = CUT_YEAR - 1) -> DataFrame:
    """Annual sums, a least-squares line of treatment on control over all years, residuals."""
    fitted = _fit_per_pair(annual_sums(spark, folder), None)
    return fitted.select(
        "pair_id",
        "year",
        "t_sum",
        "c_sum",
        (F.col("t_sum") - F.col("c_sum")).alias("diff"),
        "slope",
        "intercept",
        (F.col("t_sum") - (F.col("intercept") + F.col("slope") * F.col("c_sum"))).alias("residual"),
        (F.col("year") > last_before).alias("after"),
    )


def paired_calibration_prediction(spark: SparkSession, folder: str, last_before: int = CUT_YEAR - 1) -> DataFrame:
    """Line fitted on calibration years only; predicted treatment flow and change for every year."""
    fitted = _fit_per_pair(annual_sums(spark, folder), F.col("year") <= last_before)
    predicted = F.col("intercept") + F.col("slope") * F.col("c_sum")
    return fitted.select(
        "pair_id",
        "year",
        "t_sum",
        "c_sum",
        predicted.alias("predicted"),
        (F.col("t_sum") - predicted).alias("residual"),
        (F.col("year") > last_before).alias("after"),
    )


def paired_monthly_difference(spark: SparkSession, folder: str, limit: float = MONTHLY_OUTLIER) -> DataFrame:
    """Monthly treatment and control totals (ft3/s summed over days) against fractional time."""
    daily = paired_cfs(spark, folder)
    monthly = daily.groupBy("pair_id", F.year("day").alias("year"), F.month("day").alias("month")).agg(
        F.sum("t").alias("t_sum"), F.sum("c").alias("c_sum")
    )
    diff = F.col("t_sum") - F.col("c_sum")
    return monthly.where(F.abs(diff) < limit).select(
        "pair_id",
        "year",
        "month",
        (F.col("year") + F.col("month") / F.lit(12.0)).alias("t"),
        "t_sum",
        "c_sum",
        diff.alias("diff"),
    )


# ---------------------------------------------------------------------------
# Record quality


def gauge_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per gauge and year: days with flow, null flow, zero flow, missing days, bad rows."""
    parsed = parse_flow_rows(read_table(spark, folder, "daily_flow"))
    bad = parsed.where(F.col("day").isNull()).groupBy("gauge").agg(F.count(F.lit(1)).alias("n_bad"))
    days = resolve_flow_days(parsed)
    yearly = days.groupBy("gauge", F.year("day").alias("year")).agg(
        F.count("flow_cf").alias("n_value"),
        F.count_if(F.col("flow_cf").isNull()).alias("n_null"),
        F.count_if(F.col("flow_cf") == 0).alias("n_zero"),
        (F.datediff(F.max("day"), F.min("day")) + 1 - F.count(F.lit(1))).cast("long").alias("n_missing"),
    )
    return yearly.join(bad, "gauge", "left").select(
        "gauge", "year", "n_value", "n_null", "n_zero", "n_missing",
        F.coalesce(F.col("n_bad"), F.lit(0)).cast("long").alias("n_bad"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, input tables as views under their names); the test
# suite compares the jobs above with it.

FLOW_DAYS_CTE = r"""
flow_parsed AS (
  SELECT trim(gauge) AS gauge, flow_cf,
         regexp_extract(trim(day), '^(\d{1,2})-([A-Za-z]{3})-(\d{2})$', 1) AS dd,
         lower(regexp_extract(trim(day), '^(\d{1,2})-([A-Za-z]{3})-(\d{2})$', 2)) AS mon,
         regexp_extract(trim(day), '^(\d{1,2})-([A-Za-z]{3})-(\d{2})$', 3) AS yy
  FROM daily_flow),
flow_typed AS (
  SELECT gauge, flow_cf,
         CASE WHEN coalesce(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], mon), 0) > 0
              THEN TRY_CAST(printf('%04d-%02d-%02d',
                     CASE WHEN CAST(yy AS INT) >= 69 THEN 1900 ELSE 2000 END + CAST(yy AS INT),
                     list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], mon),
                     CAST(dd AS INT)) AS DATE) END AS day
  FROM flow_parsed),
flow_days AS (
  SELECT gauge, day,
         CASE WHEN count(flow_cf) = count(*) AND min(flow_cf) = max(flow_cf) THEN min(flow_cf) END AS flow_cf
  FROM flow_typed WHERE day IS NOT NULL GROUP BY gauge, day)
"""

PARSE_DAILY_FLOW_SQL = "WITH " + FLOW_DAYS_CTE + "SELECT gauge, day, flow_cf FROM flow_days"

PAIRED_CFS_CTE = FLOW_DAYS_CTE + r""",
pair_cfs AS (
  SELECT k.pair_id, f.day,
         max(CASE WHEN k.role = 'treatment' THEN f.flow_cf / 86400.0 END) AS t,
         max(CASE WHEN k.role = 'control' THEN f.flow_cf / 86400.0 END) AS c
  FROM flow_days f JOIN catchments k ON trim(k.gauge) = f.gauge
  GROUP BY k.pair_id, f.day
  HAVING t IS NOT NULL AND c IS NOT NULL)
"""

PAIRED_DAILY_FLOW_SQL = "WITH " + FLOW_DAYS_CTE + r""",
pair_mm AS (
  SELECT k.pair_id, f.day,
         max(CASE WHEN k.role = 'treatment' THEN f.flow_cf / k.area_m2 * 0.3048 * 0.3048 * 0.3048 * 1000 END) AS t,
         max(CASE WHEN k.role = 'control' THEN f.flow_cf / k.area_m2 * 0.3048 * 0.3048 * 0.3048 * 1000 END) AS c
  FROM flow_days f JOIN catchments k ON trim(k.gauge) = f.gauge
  GROUP BY k.pair_id, f.day
  HAVING t IS NOT NULL AND c IS NOT NULL AND year(f.day) >= 2007),
rain AS (
  SELECT station, day, CASE WHEN count(prcp) = count(*) AND min(prcp) = max(prcp) THEN min(prcp) END AS prcp
  FROM (SELECT DISTINCT station, day, prcp FROM daily_rain) GROUP BY station, day),
stations AS (SELECT DISTINCT pair_id, station FROM catchments)
SELECT p.pair_id, p.day, p.t AS treatment_mm, p.c AS control_mm, r.prcp * 25.4 AS prcp_mm
FROM pair_mm p JOIN stations s ON s.pair_id = p.pair_id LEFT JOIN rain r ON r.station = s.station AND r.day = p.day
"""

ANNUAL_SUMS_CTE = PAIRED_CFS_CTE + r""",
annual AS (
  SELECT pair_id, year(day) AS year, sum(t) AS t_sum, sum(c) AS c_sum
  FROM pair_cfs WHERE abs(t - c) < 10 GROUP BY pair_id, year(day))
"""

PAIRED_ANNUAL_REGRESSION_SQL = "WITH " + ANNUAL_SUMS_CTE + r""",
fit AS (
  SELECT pair_id,
         CASE WHEN max(c_sum) > min(c_sum) THEN regr_slope(t_sum, c_sum) END AS slope,
         CASE WHEN max(c_sum) > min(c_sum) THEN regr_intercept(t_sum, c_sum) END AS intercept
  FROM annual GROUP BY pair_id)
SELECT a.pair_id, a.year, a.t_sum, a.c_sum, a.t_sum - a.c_sum AS diff, f.slope, f.intercept,
       a.t_sum - (f.intercept + f.slope * a.c_sum) AS residual, a.year > 2012 AS after
FROM annual a JOIN fit f USING (pair_id)
"""

PAIRED_CALIBRATION_PREDICTION_SQL = "WITH " + ANNUAL_SUMS_CTE + r""",
cal AS (SELECT * FROM annual WHERE year <= 2012),
fit AS (
  SELECT pair_id,
         CASE WHEN max(c_sum) > min(c_sum) THEN regr_slope(t_sum, c_sum) END AS slope,
         CASE WHEN max(c_sum) > min(c_sum) THEN regr_intercept(t_sum, c_sum) END AS intercept
  FROM cal GROUP BY pair_id)
SELECT a.pair_id, a.year, a.t_sum, a.c_sum, f.intercept + f.slope * a.c_sum AS predicted,
       a.t_sum - (f.intercept + f.slope * a.c_sum) AS residual, a.year > 2012 AS after
FROM annual a LEFT JOIN fit f USING (pair_id)
"""

PAIRED_MONTHLY_DIFFERENCE_SQL = "WITH " + PAIRED_CFS_CTE + r"""
SELECT pair_id, year(day) AS year, month(day) AS month, year(day) + month(day) / 12.0 AS t,
       sum(t) AS t_sum, sum(c) AS c_sum, sum(t) - sum(c) AS diff
FROM pair_cfs GROUP BY pair_id, year(day), month(day)
HAVING abs(sum(t) - sum(c)) < 100000
"""

GAUGE_GAP_REPORT_SQL = "WITH " + FLOW_DAYS_CTE + r""",
bad AS (SELECT gauge, count(*) AS n_bad FROM flow_typed WHERE day IS NULL GROUP BY gauge)
SELECT f.gauge, year(f.day) AS year, count(f.flow_cf) AS n_value,
       count(*) FILTER (WHERE f.flow_cf IS NULL) AS n_null,
       count(*) FILTER (WHERE f.flow_cf = 0) AS n_zero,
       date_diff('day', min(f.day), max(f.day)) + 1 - count(*) AS n_missing,
       coalesce(any_value(b.n_bad), 0) AS n_bad
FROM flow_days f LEFT JOIN bad b USING (gauge)
GROUP BY f.gauge, year(f.day)
"""
