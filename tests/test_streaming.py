"""Streaming jobs: small files in several batches, a stop in the middle of a batch, and a restart."""

import os

import pytest
from pyspark.sql import functions as F

from loamspark.plans import soil, streamflow
from loamspark.streaming import jobs
from tests.reference import assert_same


def split_table(spark, source, folder, name, parts=3):
    """Copies a table into ``parts`` files with its rows spread at random."""
    rows = spark.read.parquet(f"{source}/{name}.parquet")
    rows.repartition(parts, F.rand(3)).write.parquet(f"{folder}/{name}.parquet")
    return rows


def run_with_a_stop(monkeypatch, spark, job, folder, state):
    """Stops ``job`` when it replaces results for the second time, after the batch was staged; then restarts it."""
    real, seen = jobs.replace_buckets, []

    def failing(rows, path, *more):
        seen.append(path)
        if seen.count(path) == 2 and not more:
            real(rows.limit(1), path, *more)  # half-written
            raise OSError("stopped for the test")
        real(rows, path, *more)

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "replace_buckets", failing)
        with pytest.raises(Exception, match="stopped for the test"):
            job(spark, folder, state_dir=state, max_files_per_trigger=1)
    return job(spark, folder, state_dir=state, max_files_per_trigger=1)


def test_flow_totals_after_a_stop(spark, data_root, scratch, monkeypatch):
    source = os.path.join(data_root, "odd")
    split_table(spark, source, scratch, "daily_flow")
    got = run_with_a_stop(monkeypatch, spark, jobs.flow_stream_monthly_totals, scratch, scratch + "/state")
    days = streamflow.flow_days(spark, source)
    month = days.groupBy("gauge", F.year("day").alias("year"), F.month("day").alias("month"))
    total = F.when(F.count("flow_cf") == F.count("*"), F.sum("flow_cf")).alias("total")
    assert_same(got, month.agg(total, F.count("*").alias("n_days")).toPandas())


def test_hourly_means_after_a_stop(spark, data_root, scratch, monkeypatch):
    source = os.path.join(data_root, "odd")
    raw = split_table(spark, source, scratch, "soil_profile").distinct()
    got = run_with_a_stop(monkeypatch, spark, jobs.soil_profile_stream_hourly, scratch, scratch + "/state")
    assert dict(got.dtypes)["hour_start"] == "timestamp_ntz"
    raw.createOrReplaceTempView("profile_rows")
    depths = ", ".join(f"{d}, vwc_{d}" for d in soil.DEPTHS)
    want = spark.sql(f"""
        SELECT site, CAST(date_trunc('hour', CAST(logged_at AS TIMESTAMP) + INTERVAL 5 HOURS) AS TIMESTAMP_NTZ) AS hour_start,
               depth, avg(vwc) AS vwc_mean, count(*) AS n
        FROM (SELECT logged_at, site, stack({len(soil.DEPTHS)}, {depths}) AS (depth, vwc) FROM profile_rows
              WHERE try_cast(logged_at AS TIMESTAMP) IS NOT NULL)
        GROUP BY ALL""")
    assert_same(got, want.toPandas())


def test_repeated_and_incomplete_downloads(spark):
    # Made-up downloads: "a" came twice, "b" lacks its line 3.
    rows = [("a", i, f"line {i}") for i in range(1, 7)] * 2 + [("b", i, f"line {i}") for i in (1, 2, 4, 5, 6)]
    got = jobs.complete_downloads(spark.createDataFrame(rows, "download string, line_no int, text string")).collect()
    # Repeated data lines are left to the ingest, which keeps one line per time.
    assert sorted((r.download, r.line_no) for r in got) == [("a", i) for i in (1, 2, 3, 4, 5, 5, 6, 6)]
