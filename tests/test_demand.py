"""Potential evapotranspiration and its comparison with the water use of plots."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loamspark.plans import demand


def test_ratio_by_day(spark):
    day = dt.date(2018, 7, 3)
    et = spark.createDataFrame([(1, day, 0.3, 2), (2, day, 0.3, 2), (3, day, None, 1), (4, day, 0.1, 1)], "plot int, day date, et double, n_subplots int")
    temperatures = spark.createDataFrame([(1, day, 10.0, 26.0), (2, day, 12.0, 12.0), (3, day, 10.0, 26.0)], "plot int, day date, t_min double, t_max double")
    found = {r.plot: r for r in demand.demand_ratio(et, temperatures).collect()}
    assert found[1].pet_mm == pytest.approx(5.482658, abs=1e-6)
    assert found[1].ratio == pytest.approx(3 / 5.482658, rel=1e-6)
    assert found[2].pet_mm == 0 and found[2].ratio is None  # no range of temperature, no potential
    assert found[3].et_mm is None and found[3].ratio is None
    assert found[4].pet_mm is None and found[4].et_mm == pytest.approx(1.0)


def test_temperatures_by_shifted_day(spark):
    at = [dt.datetime(2018, 7, 3, 18, 30), dt.datetime(2018, 7, 3, 19, 0), dt.datetime(2018, 7, 4, 5, 0)]
    profile = spark.createDataFrame([("d", t, site) for t in at for site in ("16a", "16b")], "download string, ts timestamp_ntz, site string")
    lines = spark.createDataFrame([("d", t, f"t,1,s,12,{v}") for t, v in zip(at, ["30", "21.5", "NAN"])], "download string, ts timestamp_ntz, text string")
    found = demand.daily_temperatures(profile, lines.withColumn("fields", F.split("text", ",")))
    assert sorted(map(tuple, found.collect())) == [(16, dt.date(2018, 7, 3), 30.0, 30.0), (16, dt.date(2018, 7, 4), 21.5, 21.5)]
