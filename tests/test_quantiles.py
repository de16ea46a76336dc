"""Quantiles picked by rank agree with NumPy's, however the values are spread."""

import random

import numpy as np
import pytest

from loamspark.operators.quantiles import group_quantiles

PROBS = [0.0, 0.025, 0.5, 0.975, 1.0]


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_groups_over_many_partitions(spark, coalesce):
    rng = random.Random(3)
    values = {"a": [rng.randrange(-40, 40) / 4 for _ in range(700)], "b": [2.5], None: [1.0, 4.0, 4.0], "c": [None, None]}
    rows = [(k, v, i) for k, vs in values.items() for i, v in enumerate([*vs, None])]
    df = spark.createDataFrame(rows, "k string, v double, seen int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        found = {r.k: r for r in group_quantiles(df, ["k"], "v", PROBS, "seen").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert found.keys() == values.keys()
    for k, vs in values.items():
        present = [v for v in vs if v is not None]
        assert (found[k].n, found[k].seen) == (len(present), len(vs))
        assert found[k].q == (pytest.approx(np.quantile(present, PROBS).tolist()) if present else [None] * 5)


def test_no_rows(spark):
    assert group_quantiles(spark.createDataFrame([], "k int, v double"), ["k"], "v", PROBS).count() == 0
