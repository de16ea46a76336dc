"""Streaming jobs: logger ingest, hourly profile means and monthly flow totals.

Each job reads its input table as a file stream (new files are new input,
in any order and lateness), keeps its result in a bucketed table under a
state folder, and returns the current result.  Calling a job again with the
same ``state_dir`` resumes from its checkpoint: files already processed are
not read again, and a batch that was cut off is replaced.  Without
``state_dir`` a fresh run folder is used and the whole input is processed.

Buckets follow the order in which data arrives where they can (the month of a
download or reading), so a batch of new data recomputes the newest bucket only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamspark.functions.timeparse import parse_timestamp, shift_hours
from loamspark.operators.aggregates import strict_sum
from loamspark.operators.joins import lookup
from loamspark.plans.ingest import PROFILE_COLUMNS, LoggerIngest
from loamspark.plans.soil import CLOCK_OFFSET_HOURS, DEPTHS, VWC_COLUMNS
from loamspark.plans.streamflow import parse_flow_rows, resolve_flow_days
from loamspark.session import checkpoint_dir, materialize, output_dir, table_path
from loamspark.sources.logger import FIRST_DATA_LINE, download_date
from loamspark.sources.tables import read_table
from loamspark.streaming.buckets import read_buckets, replace_buckets, stage_batch

#: Hash buckets of the gauges in the monthly flow totals.
GAUGE_BUCKETS = 32


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``folder`` as a file stream.

    ``<folder>/<name>.parquet`` may be a folder of part files (each new file
    is new input) or a single file.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _state(spark: SparkSession, name: str, state_dir: str | None) -> str:
    checkpoint_dir(spark)
    return state_dir.rstrip("/") if state_dir else output_dir(spark, name)


def _month(day: Column) -> Column:
    """Bucket of a date or time: its year and month as one number, 0 when null."""
    return F.coalesce(F.year(day) * 100 + F.month(day), F.lit(0))


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# ---------------------------------------------------------------------------
# Logger ingest


def complete_downloads(staged: DataFrame) -> DataFrame:
    """Lines of the downloads whose lines 1 to the highest are all present.

    Only the few lines before the data are freed of repeats here.  A repeated
    data line repeats its time, of which the ingest keeps one line anyway, so
    the data lines need no shuffle of their own.
    """
    seen = staged.select("download", "line_no").distinct()
    complete = seen.groupBy("download").agg(
        F.min("line_no").alias("lo"), F.max("line_no").alias("hi"), F.count(F.lit(1)).alias("n")
    ).where((F.col("lo") == 1) & (F.col("n") == F.col("hi"))).select("download")
    is_data = F.col("line_no") >= FIRST_DATA_LINE
    lines = staged.where(is_data).unionByName(staged.where(~is_data).dropDuplicates(["download", "line_no"]))
    return lines.join(lookup(materialize(complete)), "download", "left_semi")


def logger_stream_ingest(
    spark: SparkSession, folder: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streams ``logger_lines`` into the profile table.

    A micro-batch stages its lines by the month of their download, then re-runs
    the batch ingest on the complete downloads (lines 1 to the highest all
    present) of the months it touched and replaces their profile rows and
    rejects.  Lines may arrive in any order and batches; the result equals a
    batch ingest of everything seen.
    """
    base = _state(spark, "logger_stream_ingest", state_dir)
    wiring = read_table(spark, folder, "sensor_wiring")
    design = read_table(spark, folder, "plot_design")
    month = _month(download_date(F.col("download")))

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("download", "line_no", "text").withColumn("bucket", month)
        staged = stage_batch(lines, base + "/staged_lines", batch_id)
        run = LoggerIngest(complete_downloads(staged.drop("bucket")), wiring, design)
        replace_buckets(run.profile().select(*PROFILE_COLUMNS).withColumn("bucket", month), base + "/profile")
        replace_buckets(run.rejects().withColumn("bucket", month), base + "/rejects")

    source = stream_table(spark, folder, "logger_lines", max_files_per_trigger)
    _run(source.writeStream.foreachBatch(process), base + "/checkpoint")
    schema = ", ".join(["ts timestamp_ntz", "site string", *(f"{c} double" for c in VWC_COLUMNS), "download string", "bucket int"])
    return read_buckets(spark, base + "/profile", schema).select(*PROFILE_COLUMNS)


# ---------------------------------------------------------------------------
# Hourly means of the wide profile


def soil_profile_stream_hourly(
    spark: SparkSession, folder: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Hourly mean water content per site and depth, kept current as profile rows stream in.

    Identical repeated rows count once, however late they come, and rows with an
    unreadable time are skipped.  Rows are staged by month; a micro-batch
    recomputes the months it touched, so no streaming state grows with the
    rows seen.
    """
    base = _state(spark, "soil_profile_stream_hourly", state_dir)
    ts = shift_hours(parse_timestamp(F.col("logged_at")), CLOCK_OFFSET_HOURS)
    depths = F.inline(F.array(*[F.struct(F.lit(d).alias("depth"), F.col(f"vwc_{d}").alias("vwc")) for d in DEPTHS]))

    def process(batch: DataFrame, batch_id: int) -> None:
        readable = batch.withColumn("ts", ts).where(F.col("ts").isNotNull()).withColumn("bucket", _month(F.col("ts")))
        rows = stage_batch(readable, base + "/staged_rows", batch_id).dropDuplicates()
        hour = F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour_start")
        hourly = rows.select("bucket", "site", hour, depths).groupBy("bucket", "site", "hour_start", "depth")
        replace_buckets(hourly.agg(F.avg("vwc").alias("vwc_mean"), F.count(F.lit(1)).alias("n")), base + "/hourly")

    source = stream_table(spark, folder, "soil_profile", max_files_per_trigger)
    _run(source.writeStream.foreachBatch(process), base + "/checkpoint")
    schema = "site string, hour_start timestamp_ntz, depth int, vwc_mean double, n bigint, bucket int"
    return read_buckets(spark, base + "/hourly", schema).drop("bucket")


# ---------------------------------------------------------------------------
# Monthly flow totals


def flow_stream_monthly_totals(
    spark: SparkSession, folder: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Monthly flow totals per gauge, kept current as daily rows stream in.

    A micro-batch sets rows with an unreadable day aside, stages the others by
    a hash of their gauge, and recomputes the buckets it touched from all
    their rows (repeated gauge-days resolved as in the batch parser).
    """
    base = _state(spark, "flow_stream_monthly_totals", state_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.xxhash64("gauge"), F.lit(GAUGE_BUCKETS)).cast("int")
        parsed = parse_flow_rows(batch).withColumn("bucket", bucket)
        rejects = parsed.where(F.col("day").isNull()).withColumn("batch", F.lit(batch_id).cast("long"))
        replace_buckets(rejects, base + "/rejects", "batch")
        valid = parsed.where(F.col("day").isNotNull()).select("gauge", "day", "flow_cf", "bucket")
        days = resolve_flow_days(stage_batch(valid, base + "/staged_days", batch_id))
        monthly = days.groupBy("gauge", F.year("day").alias("year"), F.month("day").alias("month")).agg(
            strict_sum(F.col("flow_cf")).alias("total"), F.count(F.lit(1)).alias("n_days")
        )
        replace_buckets(monthly.withColumn("bucket", bucket), base + "/monthly")

    source = stream_table(spark, folder, "daily_flow", max_files_per_trigger)
    _run(source.writeStream.foreachBatch(process), base + "/checkpoint")
    schema = "gauge string, year int, month int, total double, n_days bigint, bucket int"
    return read_buckets(spark, base + "/monthly", schema).drop("bucket")
