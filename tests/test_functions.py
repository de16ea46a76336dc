import datetime as dt

import pytest
from pyspark.sql import functions as F

from loamspark.functions import codes
from loamspark.functions import (
    channel_address,
    normalize_channel,
    normalize_logger,
    parse_compact_date,
    parse_day_dmy,
    parse_timestamp,
    runoff_depth_mm,
    site_plot,
    site_subplot,
    water_month,
)


def col_values(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_parse_day_dmy(spark):
    got = col_values(
        spark, ["05-Jan-07", "32-Jan-07", "15-jan-99", "01-FEB-68", "29-Feb-01", "bad", None], "d string", parse_day_dmy
    )
    assert got == [dt.date(2007, 1, 5), None, dt.date(1999, 1, 15), dt.date(2068, 2, 1), None, None, None]


def test_parse_timestamp_strict(spark):
    got = col_values(spark, ["2018-04-28 00:00:00", "2018-02-30 00:00:00", "", "2018-04-28"], "s string", parse_timestamp)
    assert got == [dt.datetime(2018, 4, 28), None, None, None]


def test_parse_compact_date(spark):
    assert col_values(spark, ["20180501", "20181301", "2018050"], "s string", parse_compact_date) == [
        dt.date(2018, 5, 1), None, None,
    ]


def test_water_month(spark):
    assert col_values(spark, [10, 1, 9], "m int", water_month) == [1, 4, 12]


def test_channel_names(spark):
    names = ["VWC_d1(1)", "VWC_d1_Avg(2)", "Temp_a1_Avg(1)", "VWC_x"]
    assert col_values(spark, names, "s string", normalize_channel) == [
        "VWC_d1_Avg(1)", "VWC_d1_Avg(2)", "Temp_a1_Avg(1)", "VWC_x",
    ]
    assert col_values(spark, ["VWC_d1_Avg(1)"], "s string", channel_address) == ["d1"]
    assert col_values(spark, ["BDT_A", "QHWA", "AB_C"], "s string", normalize_logger) == ["BDTA", "QHWA", "AB_C"]


def test_site_codes(spark):
    assert col_values(spark, ["16a", "1b", "x1", "07B"], "s string", site_plot) == [16, 1, None, 7]
    assert col_values(spark, ["16a", "1b", "16"], "s string", site_subplot) == ["a", "b", None]


def test_runoff_depth(spark):
    df = spark.createDataFrame([(86400.0, 167498.6), (86400.0, 58382.48)], "q double, a double")
    got = [r[0] for r in df.select(runoff_depth_mm(F.col("q"), F.col("a"))).collect()]
    assert got == pytest.approx([14.606543, 41.905989], abs=1e-6)


def test_split_fields_matches_the_quote_pattern(spark):
    # Made-up logger fields: quoted, half-quoted, empty, lone quotes and inner quotes.
    lines = ['"2020-01-01 00:00:00",1,"QAR_A",""', '"",",","a""b",x"', '""","', 'plain', '"a"b"']
    df = spark.createDataFrame([(t,) for t in lines], "text string")
    regex = F.transform(F.split("text", ","), lambda f: F.regexp_replace(f, r'^"(.*)"$', "$1"))
    rows = df.select(codes.split_fields(F.col("text")).alias("got"), regex.alias("want")).collect()
    assert all(r.got == r.want for r in rows)
