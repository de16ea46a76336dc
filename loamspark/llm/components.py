"""Connected components of a large sparse graph, without gathering it anywhere.

Alternating star contraction: every round re-hangs each node's larger
neighbours on its smallest neighbour (large star), then each node and its
smaller neighbours on the smallest of them (small star).  Connectivity never
changes, the number of links never grows, and after about log(nodes) rounds
every component is one star around its smallest id.  Rounds are written to the
shared folder and read back, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from loamspark.session import RoundFiles


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); the component is its smallest node.

    Loops, repeated links and either order of a and b are fine; links with a
    null end are ignored.
    """
    files = RoundFiles(links.sparkSession)
    state = None

    def write(df: DataFrame) -> tuple[DataFrame, tuple]:
        seen = Observation()
        mark = F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
        out = files.write(df.observe(seen, F.count("*").alias("n"), mark.alias("mark")))
        return out, (seen.get["n"], seen.get["mark"])

    edges, now = write(links.filter("a is not null and b is not null and a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while now != state and now[0]:
        state = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large, _ = write(large)
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges, now = write(low.select("a", F.col("low").alias("b")).union(small).distinct())
        files.release()
    # Every remaining link now points from a node to the smallest one of its component.
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
