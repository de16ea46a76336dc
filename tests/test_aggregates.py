import pytest
from pyspark.sql import functions as F

from loamspark.operators.aggregates import ols_line, strict_sum, sum_skip_nulls


def test_null_rules(spark):
    df = spark.createDataFrame([(1, 1.0), (1, None), (1, 2.0), (2, None)], "g int, x double")
    rows = {r.g: r for r in df.groupBy("g").agg(strict_sum(F.col("x")).alias("s"), sum_skip_nulls(F.col("x")).alias("k")).collect()}
    assert rows[1].s is None and rows[1].k == 3.0
    assert rows[2].s is None and rows[2].k == 0.0


def test_ols_line(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 3.0), (3.0, 5.0), (4.0, 6.0)], "x double, y double")
    slope, intercept = ols_line(F.col("y"), F.col("x"))
    r = df.agg(slope.alias("b"), intercept.alias("a")).first()
    assert r.b == pytest.approx(1.4) and r.a == pytest.approx(0.5)
    res = [y - (r.a + r.b * x) for x, y in [(1, 2), (2, 3), (3, 5), (4, 6)]]
    assert res == pytest.approx([0.1, -0.3, 0.3, -0.1])
    flat = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert flat.agg(ols_line(F.col("y"), F.col("x"))[0]).first()[0] is None
