"""Aggregate expressions with the null rules the analyses need.

Spark's ``sum`` and ``avg`` skip nulls; the water-balance tables need a
total to become unknown when any day in it is unknown.  These helpers wrap
the native aggregates so the rule is explicit and stays JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _complete(col: Column) -> Column:
    return F.count(col) == F.count(F.lit(1))


def strict_sum(col: Column) -> Column:
    """Sum that is null when any input value is null."""
    return F.when(_complete(col), F.sum(col))


def strict_avg(col: Column) -> Column:
    """Mean that is null when any input value is null."""
    return F.when(_complete(col), F.avg(col))


def strict_stddev(col: Column) -> Column:
    """Sample standard deviation; null when any value is null or for one value."""
    return F.when(_complete(col), F.stddev_samp(col))


def sum_skip_nulls(col: Column) -> Column:
    """Sum ignoring nulls; a group of only nulls gives 0."""
    return F.coalesce(F.sum(col), F.lit(0.0))


def ols_line(y: Column, x: Column) -> tuple[Column, Column]:
    """Least-squares slope and intercept of ``y = a + b x``; null without two distinct x."""
    pair_ok = y.isNotNull() & x.isNotNull()
    xs = F.when(pair_ok, x)
    distinct = F.max(xs) > F.min(xs)
    return F.when(distinct, F.regr_slope(y, x)), F.when(distinct, F.regr_intercept(y, x))
