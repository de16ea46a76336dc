"""Join helpers that choose a broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest number of rows a lookup may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Runs ``limit(max_rows + 1).count()``, which stops early on large inputs,
    so the check costs at most one bounded scan of the lookup.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def lookup(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when small enough, else left to a shuffle join.

    Lookup tables grow with the number of loggers, gauges or grids, not with
    the readings, so they are normally broadcast; past the limit the join
    falls back to a sort-merge join planned by Catalyst and adaptive
    execution.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def with_constant_key(df: DataFrame, name: str = "_one") -> DataFrame:
    """Adds a constant join key, used to attach a one-row summary to every row."""
    return df.withColumn(name, F.lit(1))
