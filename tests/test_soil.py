import datetime as dt

import pytest
from pyspark.sql import functions as F

from loamspark.plans import soil
from tests.conftest import write_tables


def test_storage_example(spark):
    row = {f"vwc_{d}": 30.0 for d in soil.DEPTHS}
    df = spark.createDataFrame([row])
    assert df.select(soil.row_storage().alias("s")).first().s == pytest.approx(26.1)


def test_daily_et_example(spark):
    rows = [
        (1, "a", dt.date(2020, 5, 1), 0, 26.10), (1, "a", dt.date(2020, 5, 1), 4, 26.12),
        (1, "a", dt.date(2020, 5, 3), 0, 26.00), (1, "a", dt.date(2020, 5, 3), 4, 26.00),
    ]
    hourly = spark.createDataFrame(rows, "plot int, subplot string, day date, hour int, storage_mean double")
    got = {r.day: r.et for r in soil.daily_et(hourly).collect()}
    assert got[dt.date(2020, 5, 1)] == pytest.approx(0.22)
    assert got[dt.date(2020, 5, 3)] is None


def test_histogram_bins(spark):
    vals = spark.createDataFrame([(v,) for v in [-0.15, -0.1, 0.05, 0.31]], "et double")
    rows = sorted((round(r.bin_lo, 6), r.n) for r in soil.histogram(vals, "et", 0.1).collect())
    # Bins are (lo, hi]: -0.1 sits on the upper edge of the lowest bin.
    assert rows == [(-0.2, 2), (-0.1, 0), (0.0, 1), (0.1, 0), (0.2, 0), (0.3, 1)]
    empty = spark.createDataFrame([], "et double")
    assert soil.histogram(empty, "et", 0.1).count() == 0


def test_loess_reproduces_a_quadratic():
    import numpy as np

    x = np.arange(20, dtype=float)
    y = 0.5 * x * x - 3 * x + 2
    fitted = soil.loess_at(x, y, x)
    assert fitted == pytest.approx(y, abs=1e-6)


def test_single_day_et_uses_plot_means_and_the_next_midnight(spark, scratch):
    def reading(day, hour, site, vwc):
        # The logger clock runs five hours behind.
        at = dt.datetime(2019, 1, day, hour) - dt.timedelta(hours=5)
        return (str(at), site, *[vwc] * len(soil.DEPTHS), "d", "s")

    rows = [reading(1, 0, "1a", 30.0), reading(1, 0, "1b", 32.0), reading(1, 6, "1a", 31.0), reading(3, 0, "1a", 31.4)]
    depths = ", ".join(f"vwc_{d} double" for d in soil.DEPTHS)
    write_tables(spark, scratch, {"soil_profile": (rows, f"logged_at string, site string, {depths}, download string, station string")})
    # Storage is 0.87 cm per percent: 31 % at both hours, then 31.4 %.
    got = soil.single_day_et(spark, scratch).collect()
    assert [(r.plot, round(r.et, 9)) for r in got] == [(1, round(0.87 * 0.4, 9))]


def test_approximate_band_is_close_to_the_exact_one(spark, data_root):
    folder = f"{data_root}/sf0.001"
    exact = {(r.day, r.depth): r for r in soil.vwc_daily_depth_band(spark, folder).collect()}
    approx = soil.vwc_band_approx(spark, folder).collect()
    assert len(approx) == len(exact) > 0
    for r in approx:
        e = exact[r.day, r.depth]
        assert r.last_ts == e.last_ts and e.vwc_p025 - 1 <= r.vwc_p025 <= r.vwc_p50 <= r.vwc_p975 <= e.vwc_p975 + 1
        assert r.vwc_p50 == pytest.approx(e.vwc_p50, abs=1)
