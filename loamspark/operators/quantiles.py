"""Exact quantiles of groups of any size.

A sort-based percentile gathers all distinct values of a group in one buffer.
Here equal values are counted first, the counts are put in order over range
partitions, and each partition learns how many values lie before it.  The two
order statistics around every quantile are then picked by rank, so a group may
span any number of tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loamspark.session import materialize


def group_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], latest: str | None = None) -> DataFrame:
    """Quantiles of ``value`` per group: ``keys``, ``n``, array ``q``, and the greatest ``latest`` if named.

    Linear interpolation at position ``1 + p (n - 1)``.  Nulls are ignored; a
    group of only nulls has ``n = 0`` and null quantiles.
    """
    keys, extra = list(keys), [F.max(latest).alias(latest)] if latest else []
    counted = df.groupBy(*keys, F.col(value).alias("_v")).agg(F.count(value).alias("_n"), *extra)
    # Written, because the partitions' numbers must mean the same rows in both uses below.
    ordered = materialize(counted.repartitionByRange(*keys, "_v").withColumn("_part", F.spark_partition_id()))
    group = Window.partitionBy(*keys)
    parts = ordered.groupBy(*keys, "_part").agg(F.sum("_n").alias("_rows")).select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_part").alias("_p"),
        F.sum("_rows").over(group).alias("_all"),
        (F.sum("_rows").over(group.orderBy("_part")) - F.col("_rows")).alias("_before"),
    )
    within = F.sum("_n").over(Window.partitionBy(*keys, "_part").orderBy("_v"))
    same = F.col("_part") == F.col("_p")
    for i, k in enumerate(keys):
        same &= F.col(k).eqNullSafe(F.col(f"_k{i}"))
    ranked = ordered.withColumn("_last", within).join(parts, same).withColumn("_last", F.col("_last") + F.col("_before"))

    def at(rank: Column) -> Column:
        return F.max(F.when((rank <= F.col("_last")) & (rank > F.col("_last") - F.col("_n")), F.col("_v")))

    picks = []
    for i, p in enumerate(probs):
        position = 1 + F.lit(float(p)) * (F.col("_all") - 1)
        picks += [at(F.floor(position)).alias(f"_lo{i}"), at(F.ceil(position)).alias(f"_hi{i}")]
    found = ranked.groupBy(*keys).agg(F.max("_all").alias("n"), *extra, *picks)

    def between(i: int, p: float) -> Column:
        position = 1 + F.lit(float(p)) * (F.col("n") - 1)
        part = position - F.floor(position)
        return F.when(part == 0, F.col(f"_lo{i}")).otherwise((1 - part) * F.col(f"_lo{i}") + part * F.col(f"_hi{i}"))

    return found.select(*keys, "n", *([latest] if latest else []), F.array(*[between(i, p) for i, p in enumerate(probs)]).alias("q"))
