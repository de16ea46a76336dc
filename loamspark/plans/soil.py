"""Soil-water jobs on the wide profile table ``soil_profile``.

``soil_profile(logged_at, site, vwc_2 ... vwc_82, download, station)`` holds
one half-hour reading of a site in one download.  The jobs reshape it to a
long table, integrate water content over the soil layers into storage,
resample storage to hours, estimate daily evapotranspiration (ET) from its
diurnal cycle (White's method), and summarise it with exact daily quantile
bands.

Storage is in the unit of the layer thickness (cm of water for thickness in
cm); ET inherits that unit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loamspark.functions.codes import site_plot, site_subplot
from loamspark.functions.timeparse import parse_timestamp, shift_hours
from loamspark.operators.aggregates import strict_avg
from loamspark.operators.joins import lookup
from loamspark.operators.quantiles import group_quantiles
from loamspark.plans.rain import DRY_DAYS_SQL, dry_spells, find_dry_days, rain_rows
from loamspark.sources.sinks import publish
from loamspark.sources.tables import read_table

#: Sensor depths (cm) of a profile, top to bottom.
DEPTHS = (2, 12, 22, 32, 42, 52, 62, 72, 82)
#: Thickness (cm) of the soil layer each sensor represents: 7 for the top one, 10 below.
LAYER_THICKNESS = {2: 7.0, 12: 10.0, 22: 10.0, 32: 10.0, 42: 10.0, 52: 10.0, 62: 10.0, 72: 10.0, 82: 10.0}
#: Hours the logger clock runs behind the analysis clock.
CLOCK_OFFSET_HOURS = 5
#: Quantiles of the daily bands.
BAND_PROBS = (0.025, 0.5, 0.975)
#: Readings per day at a half-hour interval.
READINGS_PER_DAY = 48

VWC_COLUMNS = tuple(f"vwc_{d}" for d in DEPTHS)


def _any_depth_null() -> Column:
    cond = F.lit(False)
    for c in VWC_COLUMNS:
        cond = cond | F.col(c).isNull()
    return cond


def thickness(depth: Column, layers: dict[int, float] = LAYER_THICKNESS) -> Column:
    """Layer thickness of a depth as a CASE expression (null for an unknown depth)."""
    expr = None
    for d, dz in layers.items():
        expr = F.when(depth == d, F.lit(dz)) if expr is None else expr.when(depth == d, F.lit(dz))
    return expr


def usable_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile rows the water-use jobs can use, on the analysis clock, with plot and subplot.

    Rows with any null depth or an unreadable time are dropped; repeated rows
    are kept (overlapping downloads count as often as given).
    """
    raw = read_table(spark, folder, "soil_profile")
    return complete_rows(raw, parse_timestamp(F.col("logged_at")), "download", "station")


def complete_rows(profile: DataFrame, logged: Column, *keep: str) -> DataFrame:
    """Rows of a wide profile with a time and all depths, on the analysis clock, with plot and subplot."""
    kept = profile.withColumn("_logged", logged).where(F.col("_logged").isNotNull() & ~_any_depth_null())
    return kept.select(
        shift_hours(F.col("_logged"), CLOCK_OFFSET_HOURS).alias("ts"),
        site_plot(F.col("site")).alias("plot"),
        site_subplot(F.col("site")).alias("subplot"),
        *VWC_COLUMNS,
        *keep,
    )


def to_long(profile: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Wide depth columns to rows ``(depth, vwc)``, keeping nulls (a generator, no shuffle)."""
    rows = F.array(*[F.struct(F.lit(d).alias("depth"), F.col(f"vwc_{d}").alias("vwc")) for d in DEPTHS])
    return profile.select(*keep, F.inline(rows))


def soil_profile_long(spark: SparkSession, folder: str) -> DataFrame:
    """Long profile table: time, plot, subplot, depth and water content."""
    long = to_long(usable_profile(spark, folder), ("ts", "plot", "subplot", "download", "station"))
    return long.select("ts", "plot", "subplot", "depth", "vwc", "download", "station")


def soil_profile_rejects(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Profile rows the water-use jobs cannot use, with the reason; written as a quarantine table."""
    raw = read_table(spark, folder, "soil_profile")
    reason = (
        F.when(parse_timestamp(F.col("logged_at")).isNull(), F.lit("bad_time"))
        .when(_any_depth_null(), F.lit("missing_depth"))
    )
    rejects = raw.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return publish(rejects, "soil_profile_rejects", out_dir)


def row_storage(layers: dict[int, float] = LAYER_THICKNESS) -> Column:
    """Storage of one complete profile row: the sum of vwc / 100 x thickness over the layers."""
    total = None
    for d in DEPTHS:
        term = F.col(f"vwc_{d}") / F.lit(100.0) * F.lit(layers[d])
        total = term if total is None else total + term
    return total


def storage_series(profile: DataFrame) -> DataFrame:
    """Storage per timestamp, plot and subplot; rows given twice count twice."""
    return profile.groupBy("ts", "plot", "subplot").agg(F.sum(row_storage()).alias("storage"))


def soil_storage_series(spark: SparkSession, folder: str) -> DataFrame:
    """Soil-water storage per plot and subplot at each timestamp."""
    return storage_series(usable_profile(spark, folder)).select("ts", "plot", "subplot", "storage")


def hourly_means(storage: DataFrame) -> DataFrame:
    return storage.groupBy(
        "plot", "subplot", F.to_date("ts").alias("day"), F.hour("ts").alias("hour")
    ).agg(F.avg("storage").alias("storage_mean"), F.count(F.lit(1)).alias("n"))


def hourly_storage_means(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mean storage per plot and subplot."""
    return hourly_means(storage_series(usable_profile(spark, folder)))


def daily_et(hourly: DataFrame, night_hour: int = 4) -> DataFrame:
    """Plot ET per day from hourly storage (White's method).

    For each subplot-day with storage at midnight (S0) and at ``night_hour``
    (Sn): ``slope = (Sn - S0) / night_hour`` and
    ``et = S0 - next S0 + 24 x slope``, where next S0 is that of the next such
    day of the same subplot and calendar year (by row).  Plot ET is the mean
    over subplots, null when any subplot's is null.
    """
    at = hourly.where(F.col("hour").isin(0, night_hour))
    days = at.groupBy("plot", "subplot", "day").agg(
        F.max(F.when(F.col("hour") == 0, F.col("storage_mean"))).alias("s0"),
        F.max(F.when(F.col("hour") == night_hour, F.col("storage_mean"))).alias("sn"),
        F.count_if(F.col("hour") == 0).alias("_h0"),
        F.count_if(F.col("hour") == night_hour).alias("_hn"),
    ).where((F.col("_h0") > 0) & (F.col("_hn") > 0))
    w = Window.partitionBy("plot", "subplot", F.year("day")).orderBy("day")
    slope = (F.col("sn") - F.col("s0")) / F.lit(float(night_hour))
    et_sub = F.col("s0") - F.lead("s0").over(w) + F.lit(24.0) * slope
    per_sub = days.withColumn("et_sub", et_sub)
    return per_sub.groupBy("plot", "day").agg(
        strict_avg(F.col("et_sub")).alias("et"),
        F.count(F.lit(1)).cast("int").alias("n_subplots"),
    )


def plot_daily_et(spark: SparkSession, folder: str) -> DataFrame:
    """Daily evapotranspiration per plot."""
    return daily_et(hourly_means(storage_series(usable_profile(spark, folder))))


def dry_day_et(et: DataFrame, plot_station: DataFrame, dry: DataFrame, limit: float = 0.5) -> DataFrame:
    """Plot ET below ``limit`` in size on days that are dry at any of the plot's rain stations."""
    return (
        et.where(F.abs(F.col("et")) < limit)
        .join(lookup(plot_station), "plot")
        .join(dry, ["station", "day"], "left_semi")
        .dropDuplicates(["plot", "day"])
        .select(*et.columns)
    )


def dry_day_band(et: DataFrame, plot_station: DataFrame, dry: DataFrame, limit: float = 0.5) -> DataFrame:
    """Daily quantile band of plot ET over dry days, keeping days with 0 < median < 1.9."""
    band = _band(dry_day_et(et, plot_station, dry, limit), ["day"], "et", "et")
    band = band.select("day", "et_p025", "et_p50", "et_p975", F.col("n").alias("n_plots"))
    return band.where((F.col("et_p50") > 0) & (F.col("et_p50") < 1.9))


def plot_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Rain station(s) of each plot, as named by its profile rows."""
    raw = read_table(spark, folder, "soil_profile")
    return raw.select(site_plot(F.col("site")).alias("plot"), "station").where(F.col("plot").isNotNull()).distinct()


def dry_day_et_frame(spark: SparkSession, folder: str) -> DataFrame:
    et = plot_daily_et(spark, folder)
    return dry_day_band(et, plot_stations(spark, folder), find_dry_days(rain_rows(spark, folder)))


def dry_day_et_band(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The soil-water-use job: writes the daily band of dry-day plot ET."""
    return publish(dry_day_et_frame(spark, folder), "dry_day_et_band", out_dir, order_by=["day"])


def spell_water_use(hourly: DataFrame, stations: DataFrame, spells: DataFrame, night_hour: int = 4) -> DataFrame:
    """Soil water used per dry spell by each plot and subplot of ``stations``.

    ET of a day is ``S0 - S0 of the next calendar day + 24 x (Sn - S0) / n``;
    it is null where one of the three is missing, so gaps are never bridged.
    Each spell is joined by day, together with the day after it, whose
    midnight storage closes the drawdown.
    """
    at = hourly.where(F.col("hour").isin(0, night_hour)).groupBy("plot", "subplot", "day").agg(
        F.max(F.when(F.col("hour") == 0, F.col("storage_mean"))).alias("s0"),
        F.max(F.when(F.col("hour") == night_hour, F.col("storage_mean"))).alias("sn"),
    )
    w = Window.partitionBy("plot", "subplot").orderBy("day")
    next_s0 = F.when(F.lead("day").over(w) == F.date_add("day", 1), F.lead("s0").over(w))
    slope = (F.col("sn") - F.col("s0")) / F.lit(float(night_hour))
    days = at.withColumn("et", F.col("s0") - next_s0 + F.lit(24.0) * slope)
    after = F.date_add("last_day", 1)
    spell_days = spells.withColumn("day", F.explode(F.sequence("first_day", after)))
    same_site = days["plot"].eqNullSafe(stations["plot"]) & days["subplot"].eqNullSafe(stations["subplot"])
    sites = days.join(stations, same_site).select(days["plot"], days["subplot"], "station", "day", "s0", "et")
    joined = sites.join(spell_days, ["station", "day"])
    et = F.when(F.col("day") <= F.col("last_day"), F.col("et"))
    used = joined.groupBy("plot", "subplot", "station", "first_day", "last_day", "n_days").agg(
        F.count(et).alias("n_et"),
        F.avg(et).alias("et_mean"),
        (F.max(F.when(F.col("day") == F.col("first_day"), F.col("s0"))) - F.max(F.when(F.col("day") == after, F.col("s0")))).alias("drawdown"),
    )
    return used.where(F.col("n_et") > 0)


def dry_spell_water_use(spark: SparkSession, folder: str) -> DataFrame:
    """Water use of each plot and subplot in every run of days without rain at its station."""
    site = F.col("site")
    stations = read_table(spark, folder, "soil_profile").select(
        site_plot(site).alias("plot"), site_subplot(site).alias("subplot"), "station"
    ).distinct()
    return spell_water_use(hourly_storage_means(spark, folder), stations, dry_spells(rain_rows(spark, folder)))


def single_day_et(spark: SparkSession, folder: str, day: str = "2019-01-01", night_hour: int = 6) -> DataFrame:
    """ET of each plot on one day, averaging each depth over subplots before integrating.

    Storage uses the plot-mean water content of each depth and hour; a
    missing depth makes it null.  ``slope = (S6 - S0) / 6`` on ``day``;
    ``ET = S0 - S0 of the next later day with a midnight value + 24 x slope``.
    Plots with ``-0.5 < ET < 0`` are kept, with ``et = -ET``.
    """
    the_day = F.lit(day).cast("date")
    long = to_long(usable_profile(spark, folder), ("ts", "plot")).where(F.to_date("ts") >= the_day)
    means = long.groupBy("plot", F.to_date("ts").alias("date"), F.hour("ts").alias("hour"), "depth").agg(
        F.avg("vwc").alias("vwc")
    )
    storage = means.groupBy("plot", "date", "hour").agg(
        F.when(F.count(F.lit(1)) == len(DEPTHS), F.sum(F.col("vwc") / 100.0 * thickness(F.col("depth")))).alias("s")
    )
    on_day = F.col("date") == the_day
    later_midnight = (F.col("date") > the_day) & (F.col("hour") == 0) & F.col("s").isNotNull()
    per_plot = storage.groupBy("plot").agg(
        F.max(F.when(on_day & (F.col("hour") == 0), F.col("s"))).alias("s0"),
        F.max(F.when(on_day & (F.col("hour") == night_hour), F.col("s"))).alias("sn"),
        F.min(F.when(later_midnight, F.struct("date", "s"))).alias("_next"),
    )
    et = F.col("s0") - F.col("_next.s") + F.lit(24.0) * (F.col("sn") - F.col("s0")) / F.lit(float(night_hour))
    out = per_plot.withColumn("_et", et).where((F.col("_et") > -0.5) & (F.col("_et") < 0))
    return out.select("plot", (-F.col("_et")).alias("et"))


def _band(df: DataFrame, keys: list[str], value: str, prefix: str, latest: str | None = None) -> DataFrame:
    found = group_quantiles(df, keys, value, BAND_PROBS, latest)
    names = [f"{prefix}_p025", f"{prefix}_p50", f"{prefix}_p975"]
    return found.select("*", *[F.col("q")[i].alias(n) for i, n in enumerate(names)]).drop("q")


def vwc_daily_depth_band(spark: SparkSession, folder: str) -> DataFrame:
    """Daily exact 2.5/50/97.5 % water content per depth across sites, with the latest time."""
    long = to_long(usable_profile(spark, folder), ("ts",)).select(F.to_date("ts").alias("day"), "depth", "vwc", F.col("ts").alias("last_ts"))
    band = _band(long, ["day", "depth"], "vwc", "vwc", "last_ts")
    return band.select("day", "depth", "vwc_p025", "vwc_p50", "vwc_p975", "last_ts")


def vwc_band_approx(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate daily water-content band per depth (rank error about 1/accuracy of n).

    Uses mergeable quantile sketches, so partial aggregation bounds memory
    per group whatever the number of readings.
    """
    long = to_long(usable_profile(spark, folder), ("ts",))
    grouped = long.groupBy(F.to_date("ts").alias("day"), "depth").agg(
        F.percentile_approx("vwc", list(BAND_PROBS), accuracy).alias("_q"), F.max("ts").alias("last_ts")
    )
    return grouped.select(
        "day", "depth",
        F.col("_q")[0].alias("vwc_p025"), F.col("_q")[1].alias("vwc_p50"), F.col("_q")[2].alias("vwc_p975"),
        "last_ts",
    )


def storage_daily_band(spark: SparkSession, folder: str) -> DataFrame:
    """Daily exact band of storage across plots, subplots and times."""
    storage = storage_series(usable_profile(spark, folder)).select(F.to_date("ts").alias("day"), "storage")
    return _band(storage, ["day"], "storage", "storage").drop("n")


def histogram(values: DataFrame, col: str, width: float) -> DataFrame:
    """Fixed-width histogram: bins ``(lo, hi]`` on multiples of ``width``, lowest edge included.

    Edges run from ``floor(min / width)`` to ``ceil(max / width)`` widths; empty
    bins are listed with ``n = 0``.  Only the two range numbers reach the
    driver: the bins come from a distributed ``spark.range``, because their
    number follows the value range (one outlier can make millions), not the
    row count, and the counts are a map-side combined aggregate.
    """
    x = F.col(col)
    lo, hi = values.agg(F.floor(F.min(x) / width), F.ceil(F.max(x) / width)).first()
    if lo is None:
        spark = values.sparkSession
        return spark.createDataFrame([], "bin_lo double, bin_hi double, n bigint")
    nb = max(hi - lo, 1)
    idx = F.least(F.greatest(F.ceil(x / width) - F.lit(lo) - 1, F.lit(0)), F.lit(nb - 1))
    counts = values.groupBy(idx.cast("long").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    bins = values.sparkSession.range(nb).join(counts, "id", "left")
    return bins.select(
        ((F.lit(lo) + F.col("id")) * width).alias("bin_lo"),
        ((F.lit(lo) + F.col("id") + 1) * width).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def et_histogram(spark: SparkSession, folder: str, width: float = 0.1) -> DataFrame:
    """Histogram of plot daily ET."""
    et = plot_daily_et(spark, folder).where(F.col("et").isNotNull())
    return histogram(et, "et", width)


def sensor_uptime_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that arrived and readings that hold a value, per site, day and depth.

    One hash partitioning on ``(site, day)`` serves both aggregations, so the
    table is shuffled once; a site-day holds at most a day of readings.
    """
    raw = read_table(spark, folder, "soil_profile")
    parsed = raw.select("site", parse_timestamp(F.col("logged_at")).alias("ts"), *VWC_COLUMNS).where(
        F.col("ts").isNotNull()
    )
    parsed = parsed.withColumn("day", F.to_date("ts")).repartition("site", "day")
    per_ts = parsed.groupBy("site", "day", "ts").agg(
        *[F.bool_or(F.col(c).isNotNull()).alias(c) for c in VWC_COLUMNS]
    )
    rows = F.array(*[F.struct(F.lit(d).alias("depth"), F.col(f"vwc_{d}").alias("has")) for d in DEPTHS])
    long = per_ts.select("site", "day", F.inline(rows))
    out = long.groupBy("site", "day", "depth").agg(
        F.count(F.lit(1)).alias("n_times"), F.count_if("has").alias("n_values")
    )
    return out.withColumn("share", F.col("n_values") / F.lit(float(READINGS_PER_DAY)))


def overlapping_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Site timestamps reported by at least two downloads."""
    raw = read_table(spark, folder, "soil_profile")
    parsed = raw.select("site", parse_timestamp(F.col("logged_at")).alias("logged_at"), "download").where(
        F.col("logged_at").isNotNull()
    )
    out = parsed.groupBy("site", "logged_at").agg(
        F.count_distinct("download").alias("n_downloads"), F.count(F.lit(1)).alias("n_rows")
    )
    return out.where(F.col("n_downloads") >= 2)


# ---------------------------------------------------------------------------
# Smooth trend of the daily median ET (local quadratic regression)

#: Number of tasks the trend evaluation is spread over.
TREND_CHUNKS = 8


def loess_at(x, y, x0s, span: float = 0.75):
    """Local quadratic fit with tricube weights, evaluated at each of ``x0s``.

    For each x0, ``q = floor(span n)`` (at least 3, at most n) and ``d`` is the
    q-th smallest ``|x - x0|``; weights ``(1 - (|x - x0| / d)^3)^3`` inside d.
    """
    import numpy as np

    x = np.asarray(x, dtype="float64")
    y = np.asarray(y, dtype="float64")
    n = len(x)
    q = int(min(max(int(np.floor(span * n)), 3), n))
    out = np.full(len(x0s), np.nan)
    if n == 0:
        return out
    for i, x0 in enumerate(x0s):
        u = x - x0
        dist = np.abs(u)
        d = np.partition(dist, q - 1)[q - 1]
        if d <= 0:
            continue
        w = np.where(dist < d, (1.0 - (dist / d) ** 3) ** 3, 0.0)
        design = np.column_stack([np.ones(n), u, u * u]) * np.sqrt(w)[:, None]
        beta = np.linalg.lstsq(design, y * np.sqrt(w), rcond=None)[0]
        out[i] = beta[0]
    return out


def smooth_trend(points: DataFrame, x: str, y: str, span: float = 0.75, chunks: int = TREND_CHUNKS) -> DataFrame:
    """Fitted local-quadratic trend at every point of a daily series.

    With span 0.75 every fit uses three quarters of the series, so each task
    receives the series as context and evaluates its own share of points
    (``x mod chunks``).  The series has one point per calendar day, so its
    length is bounded by the calendar span, not by the data volume.
    """
    import pandas as pd

    pts = points.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).where(
        F.col("y").isNotNull()
    )
    context = pts.select("x", "y", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"), F.lit(False).alias("own"))
    own = pts.select("x", "y", F.pmod(F.col("x").cast("long"), F.lit(chunks)).cast("int").alias("chunk"), F.lit(True).alias("own"))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        ctx = pdf[~pdf["own"]]
        mine = pdf[pdf["own"]]
        fitted = loess_at(ctx["x"].to_numpy(), ctx["y"].to_numpy(), mine["x"].to_numpy(), span)
        return pd.DataFrame({"x": mine["x"].to_numpy(), "y": mine["y"].to_numpy(), "fitted": fitted})

    return context.unionByName(own).groupBy("chunk").applyInPandas(run, "x double, y double, fitted double")


def et_smooth_trend(spark: SparkSession, folder: str, span: float = 0.75) -> DataFrame:
    """Smooth trend of the daily median dry-day ET."""
    band = dry_day_et_frame(spark, folder).select(
        F.datediff("day", F.lit("1970-01-01").cast("date")).alias("x"), F.col("et_p50").alias("y")
    )
    trend = smooth_trend(band, "x", "y", span)
    return trend.select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("x").cast("int")).alias("day"),
        F.col("y").alias("et_p50"),
        F.when(~F.isnan("fitted"), F.col("fitted")).alias("fitted"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB); the test suite compares the jobs above with it.

_COMPLETE_ROWS = " AND ".join(f"vwc_{d} IS NOT NULL" for d in DEPTHS)
_STORAGE_SUM = " + ".join(f"vwc_{d} / 100.0 * {LAYER_THICKNESS[d]}" for d in DEPTHS)
_VWC_LIST = ", ".join(f"vwc_{d}" for d in DEPTHS)

USABLE_PROFILE_CTE = rf"""
usable AS (
  SELECT TRY_CAST(logged_at AS TIMESTAMP) + INTERVAL 5 HOUR AS ts,
         TRY_CAST(regexp_extract(site, '^[0-9]+') AS INT) AS plot,
         NULLIF(regexp_extract(site, '^[0-9]+([A-Za-z]+)$', 1), '') AS subplot,
         {_VWC_LIST}, download, station
  FROM soil_profile
  WHERE regexp_matches(logged_at, '^\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}$')
    AND TRY_CAST(logged_at AS TIMESTAMP) IS NOT NULL AND {_COMPLETE_ROWS}),
long AS (
  SELECT ts, plot, subplot, CAST(substr(name, 5) AS INT) AS depth, vwc, download, station
  FROM (UNPIVOT usable ON {_VWC_LIST} INTO NAME name VALUE vwc)),
storage AS (
  SELECT ts, plot, subplot, sum({_STORAGE_SUM}) AS storage FROM usable GROUP BY ts, plot, subplot)
"""

SOIL_PROFILE_LONG_SQL = "WITH " + USABLE_PROFILE_CTE + "SELECT ts, plot, subplot, depth, vwc, download, station FROM long"

SOIL_STORAGE_SERIES_SQL = "WITH " + USABLE_PROFILE_CTE + "SELECT ts, plot, subplot, storage FROM storage"

HOURLY_STORAGE_MEANS_SQL = "WITH " + USABLE_PROFILE_CTE + r"""
SELECT plot, subplot, CAST(ts AS DATE) AS day, hour(ts) AS hour, avg(storage) AS storage_mean, count(*) AS n
FROM storage GROUP BY plot, subplot, CAST(ts AS DATE), hour(ts)
"""

PLOT_DAILY_ET_SQL = "WITH " + USABLE_PROFILE_CTE + r""",
hourly AS (
  SELECT plot, subplot, CAST(ts AS DATE) AS day, hour(ts) AS hour, avg(storage) AS s
  FROM storage GROUP BY plot, subplot, CAST(ts AS DATE), hour(ts)),
days AS (
  SELECT plot, subplot, day,
         max(CASE WHEN hour = 0 THEN s END) AS s0, max(CASE WHEN hour = 4 THEN s END) AS s4
  FROM hourly WHERE hour IN (0, 4) GROUP BY plot, subplot, day
  HAVING count(*) FILTER (WHERE hour = 0) > 0 AND count(*) FILTER (WHERE hour = 4) > 0),
sub AS (
  SELECT plot, subplot, day,
         s0 - lead(s0) OVER (PARTITION BY plot, subplot, year(day) ORDER BY day) + 24.0 * ((s4 - s0) / 4.0) AS et_sub
  FROM days)
SELECT plot, day, CASE WHEN count(et_sub) = count(*) THEN avg(et_sub) END AS et, CAST(count(*) AS INT) AS n_subplots
FROM sub GROUP BY plot, day
"""

#: Fixed-width histogram of plot daily ET, bins (lo, hi] of width 0.1 with
#: the lowest edge included and empty bins listed.
#: Daily band of plot ET over the dry days of each plot's rain station(s).
DRY_DAY_ET_BAND_SQL = (
    "WITH et AS (" + PLOT_DAILY_ET_SQL + "), dry AS (" + DRY_DAYS_SQL + r"""),
ps AS (SELECT DISTINCT TRY_CAST(regexp_extract(site, '^[0-9]+') AS INT) AS plot, station FROM soil_profile),
kept AS (
  SELECT plot, day, et FROM et
  WHERE abs(et) < 0.5
    AND EXISTS (SELECT 1 FROM ps JOIN dry ON ps.station = dry.station WHERE ps.plot = et.plot AND dry.day = et.day)),
band AS (
  SELECT day, quantile_cont(et, 0.025) AS et_p025, quantile_cont(et, 0.5) AS et_p50,
         quantile_cont(et, 0.975) AS et_p975, count(*) AS n_plots
  FROM kept GROUP BY day)
SELECT day, et_p025, et_p50, et_p975, n_plots FROM band WHERE et_p50 > 0 AND et_p50 < 1.9
""")

ET_HISTOGRAM_SQL = (
    "WITH et AS (" + PLOT_DAILY_ET_SQL + r"""),
v AS (SELECT et FROM et WHERE et IS NOT NULL),
r AS (SELECT CAST(floor(min(et) / 0.1) AS BIGINT) AS k0, CAST(ceil(max(et) / 0.1) AS BIGINT) AS k1 FROM v),
b AS (SELECT k0, greatest(k1 - k0, 1) AS nb FROM r WHERE k0 IS NOT NULL),
bins AS (SELECT k0, nb, unnest(range(nb)) AS i FROM b),
counts AS (
  SELECT least(greatest(CAST(ceil(v.et / 0.1) AS BIGINT) - b.k0 - 1, 0), b.nb - 1) AS i, count(*) AS n
  FROM v, b GROUP BY 1)
SELECT (bins.k0 + bins.i) * 0.1 AS bin_lo, (bins.k0 + bins.i + 1) * 0.1 AS bin_hi, coalesce(counts.n, 0) AS n
FROM bins LEFT JOIN counts ON bins.i = counts.i
""")

VWC_DAILY_DEPTH_BAND_SQL = "WITH " + USABLE_PROFILE_CTE + r"""
SELECT CAST(ts AS DATE) AS day, depth,
       quantile_cont(vwc, 0.025) AS vwc_p025, quantile_cont(vwc, 0.5) AS vwc_p50,
       quantile_cont(vwc, 0.975) AS vwc_p975, max(ts) AS last_ts
FROM long GROUP BY CAST(ts AS DATE), depth
"""

STORAGE_DAILY_BAND_SQL = "WITH " + USABLE_PROFILE_CTE + r"""
SELECT CAST(ts AS DATE) AS day,
       quantile_cont(storage, 0.025) AS storage_p025, quantile_cont(storage, 0.5) AS storage_p50,
       quantile_cont(storage, 0.975) AS storage_p975
FROM storage GROUP BY CAST(ts AS DATE)
"""

SENSOR_UPTIME_DAILY_SQL = rf"""
WITH p AS (
  SELECT site, TRY_CAST(logged_at AS TIMESTAMP) AS ts, {_VWC_LIST} FROM soil_profile
  WHERE regexp_matches(logged_at, '^\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}$') AND TRY_CAST(logged_at AS TIMESTAMP) IS NOT NULL),
l AS (SELECT site, ts, CAST(substr(name, 5) AS INT) AS depth, vwc FROM p UNPIVOT INCLUDE NULLS (vwc FOR name IN ({_VWC_LIST})))
SELECT site, CAST(ts AS DATE) AS day, depth, count(DISTINCT ts) AS n_times,
       count(DISTINCT ts) FILTER (WHERE vwc IS NOT NULL) AS n_values,
       count(DISTINCT ts) FILTER (WHERE vwc IS NOT NULL) / 48.0 AS share
FROM l GROUP BY site, CAST(ts AS DATE), depth
"""

OVERLAPPING_DOWNLOADS_SQL = r"""
WITH p AS (
  SELECT site, TRY_CAST(logged_at AS TIMESTAMP) AS logged_at, download FROM soil_profile
  WHERE regexp_matches(logged_at, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') AND TRY_CAST(logged_at AS TIMESTAMP) IS NOT NULL)
SELECT site, logged_at, count(DISTINCT download) AS n_downloads, count(*) AS n_rows
FROM p GROUP BY site, logged_at HAVING count(DISTINCT download) >= 2
"""

SOIL_PROFILE_REJECTS_SQL = rf"""
SELECT *, CASE WHEN NOT coalesce(regexp_matches(logged_at, '^\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}$'), false)
                     OR TRY_CAST(logged_at AS TIMESTAMP) IS NULL THEN 'bad_time'
               ELSE 'missing_depth' END AS reason
FROM soil_profile
WHERE NOT coalesce(regexp_matches(logged_at, '^\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}$'), false)
   OR TRY_CAST(logged_at AS TIMESTAMP) IS NULL OR NOT ({_COMPLETE_ROWS})
"""

DRY_SPELL_WATER_USE_SQL = "WITH hourly AS (" + HOURLY_STORAGE_MEANS_SQL + r"""),
dry AS (
  SELECT station, day, day - CAST(row_number() OVER (PARTITION BY station ORDER BY day) AS INT) AS run
  FROM (SELECT station, day FROM daily_rain GROUP BY station, day HAVING count(*) = count(*) FILTER (WHERE prcp = 0))),
spells AS (
  SELECT station, CAST(min(day) AS DATE) AS first_day, CAST(max(day) AS DATE) AS last_day, count(*) AS n_days
  FROM dry GROUP BY station, run),
sites AS (
  SELECT DISTINCT TRY_CAST(regexp_extract(site, '^[0-9]+') AS INT) AS plot,
         NULLIF(regexp_extract(site, '^[0-9]+([A-Za-z]+)$', 1), '') AS subplot, station FROM soil_profile),
s0 AS (SELECT plot, subplot, day, storage_mean AS s FROM hourly WHERE hour = 0),
s4 AS (SELECT plot, subplot, day, storage_mean AS s FROM hourly WHERE hour = 4),
et AS (
  SELECT a.plot, a.subplot, a.day, a.s - b.s + 24.0 * ((n.s - a.s) / 4.0) AS et
  FROM s0 a JOIN s0 b ON b.plot = a.plot AND b.subplot IS NOT DISTINCT FROM a.subplot AND b.day = a.day + 1
  JOIN s4 n ON n.plot = a.plot AND n.subplot IS NOT DISTINCT FROM a.subplot AND n.day = a.day),
used AS (
  SELECT t.plot, t.subplot, p.station, p.first_day, p.last_day, p.n_days, count(*) AS n_et, avg(et.et) AS et_mean
  FROM spells p JOIN sites t ON t.station = p.station
  JOIN et ON et.plot = t.plot AND et.subplot IS NOT DISTINCT FROM t.subplot AND et.day BETWEEN p.first_day AND p.last_day
  GROUP BY ALL)
SELECT u.*, a.s - b.s AS drawdown FROM used u
LEFT JOIN s0 a ON a.plot = u.plot AND a.subplot IS NOT DISTINCT FROM u.subplot AND a.day = u.first_day
LEFT JOIN s0 b ON b.plot = u.plot AND b.subplot IS NOT DISTINCT FROM u.subplot AND b.day = u.last_day + 1
"""
