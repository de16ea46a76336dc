import datetime as dt

import pytest
from pyspark.sql import functions as F

from loamspark.plans import rain, streamflow
from tests.conftest import write_tables


def flow_folder(spark, folder):
    # Made-up gauge records: a repeated day with equal flow, one with differing
    # flow, an invalid date and a day reported by one gauge only.
    flows = [
        ("T1", "01-Jan-07", 86400.0), ("C1", "01-Jan-07", 86400.0),
        ("T1", "02-jan-07", 100.0), ("C1", "02-Jan-07", 50.0),
        ("T1", "02-Jan-07", 100.0),
        ("T1", "03-Jan-07", 10.0), ("C1", "03-Jan-07", 20.0), ("C1", "03-Jan-07", 21.0),
        ("T1", "32-Jan-07", 5.0),
        ("T1", "04-Jan-07", 7.0),
        ("T1", "31-Dec-06", 1.0), ("C1", "31-Dec-06", 1.0),
    ]
    catchments = [(" T1", 1, "treatment", 167498.6, "S1"), ("C1", 1, "control", 58382.48, "S1")]
    rain_rows = [("S1", dt.date(2007, 1, 1), 1.0), ("S1", dt.date(2007, 1, 1), 1.0), ("S1", dt.date(2007, 1, 2), None)]
    return write_tables(spark, folder, {
        "daily_flow": (flows, "gauge string, day string, flow_cf double"),
        "catchments": (catchments, "gauge string, pair_id bigint, role string, area_m2 double, station string"),
        "daily_rain": (rain_rows, "station string, day date, prcp double"),
    })


def test_parse_daily_flow(spark, scratch):
    folder = flow_folder(spark, scratch)
    rows = {(r.gauge, r.day): r.flow_cf for r in streamflow.parse_daily_flow(spark, folder, scratch + "/out").collect()}
    assert rows[("T1", dt.date(2007, 1, 2))] == 100.0
    assert rows[("C1", dt.date(2007, 1, 3))] is None
    assert len(rows) == 9
    assert streamflow.flow_rejects(spark, folder).count() == 1


def test_paired_daily_flow(spark, scratch):
    folder = flow_folder(spark, scratch)
    rows = {r.day: r for r in streamflow.paired_daily_flow(spark, folder).collect()}
    assert sorted(rows) == [dt.date(2007, 1, 1), dt.date(2007, 1, 2)]
    first = rows[dt.date(2007, 1, 1)]
    assert first.treatment_mm == pytest.approx(14.606543, abs=1e-6)
    assert first.control_mm == pytest.approx(41.905989, abs=1e-6)
    assert first.prcp_mm == pytest.approx(25.4)
    assert rows[dt.date(2007, 1, 2)].prcp_mm is None


def test_baci_effect_example(spark):
    monthly = spark.createDataFrame(
        [(1, 2000 + i, 4, 100.0, float(d), float(d), float(d)) for i, d in enumerate([2, 4, 6])],
        "pair_id bigint, year int, month int, prcp double, d_flow double, d_quick double, d_base double",
    )
    r = streamflow.baci_effect(monthly).first()
    assert r.period == "before" and r.water_month == 7 and r.n_years == 3
    assert r.effect_flow == pytest.approx(100 * 4 / 300)
    assert r.err_flow == pytest.approx(0.298142, abs=1e-6)
    t = streamflow.baci_effect(monthly, error_years=None, rain="mean").first()
    assert t.effect_flow == pytest.approx(4.0)


def test_baci_null_and_zero_rain(spark):
    monthly = spark.createDataFrame(
        [(1, 2014, 4, 0.0, 1.0, 1.0, None), (1, 2015, 4, 0.0, 2.0, 1.0, 1.0)],
        "pair_id bigint, year int, month int, prcp double, d_flow double, d_quick double, d_base double",
    )
    r = streamflow.baci_effect(monthly).first()
    assert r.period == "after" and r.effect_flow is None and r.effect_base is None


def test_dry_days_example(spark):
    rows = spark.createDataFrame(
        [("S", dt.date(2020, 1, d), p) for d, p in zip(range(1, 8), [0.0, 0.0, 0.0, 5.0, 0.0, 0.0, 0.0])],
        "station string, day date, prcp double",
    )
    got = sorted(r.day.day for r in rain.find_dry_days(rows).collect())
    assert got == [2, 6]


def test_dry_days_null_breaks(spark):
    rows = spark.createDataFrame(
        [("S", dt.date(2020, 1, d), p) for d, p in zip(range(1, 6), [0.0, 0.0, None, 0.0, 0.0])],
        "station string, day date, prcp double",
    )
    assert rain.find_dry_days(rows).count() == 0


def test_monthly_balance_null_propagates(spark):
    wide = spark.createDataFrame(
        [(1, dt.date(2007, 1, 1), 1.0, 2.0, 1.0, 1.0, 1.0, 0.5, 0.5), (1, dt.date(2007, 1, 2), None, 2.0, 1.0, 1.0, 1.0, 0.5, 0.5)],
        "pair_id bigint, day date, prcp_mm double, t_flow double, t_base double, t_quick double, c_flow double, c_base double, c_quick double",
    )
    r = streamflow.monthly_balance(wide).first()
    assert r.prcp is None and r.t_flow == 4.0 and r.d_flow == 2.0
