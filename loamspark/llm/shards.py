"""Balanced shards of documents by Karmarkar-Karp differencing.

Equal texts form indivisible groups.  A partial partition is a vector of shard
sizes; differencing repeatedly takes the two with the largest spread and adds
them in opposite order, so their differences cancel.  Groups are dealt to
buckets of bounded size and each bucket is differenced in its own task; the
outcome of a bucket is again one partial partition, so buckets are differenced
in the next level, until one is left.  No task or driver ever holds more than
``BUCKET`` groups, and a text with any number of copies is one group.

Defined cases: a null text has no bytes and shares a group with empty texts;
repeated rows are copies; an empty table gives no rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loamspark.session import materialize

#: Groups, or partial partitions, differenced together in one task.
BUCKET = 20_000


def difference(sizes: Sequence[Sequence[int]]) -> list[list[int]]:
    """Combines partial partitions into one: for each, the shard that each of its parts goes to."""
    k = len(sizes[0])
    order = [sorted(range(k), key=one.__getitem__) for one in sizes]
    sums = [[one[j] for j in by] for one, by in zip(sizes, order)]
    heap = [(one[0] - one[-1], i) for i, one in enumerate(sums)]
    heapq.heapify(heap)
    joined = []  # (left, right, new part of each left part, of each right part)
    while len(heap) > 1:
        left, right = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        both = [a + b for a, b in zip(sums[left], reversed(sums[right]))]
        by = sorted(range(k), key=both.__getitem__)
        place = [0] * k
        for new, old in enumerate(by):
            place[old] = new
        joined.append((left, right, place, place[::-1]))
        sums[left] = sums[right] = None
        sums.append([both[j] for j in by])
        heapq.heappush(heap, (sums[-1][0] - sums[-1][-1], len(sums) - 1))
    final: list = [None] * len(sums)
    final[-1] = list(range(k))
    for node in range(len(sums) - 1, len(sizes) - 1, -1):
        left, right, to_left, to_right = joined[node - len(sizes)]
        final[left] = [final[node][j] for j in to_left]
        final[right] = [final[node][j] for j in to_right]
    out = []
    for by, parts in zip(order, final):
        place = [0] * k
        for rank, part in enumerate(by):
            place[part] = parts[rank]
        out.append(place)
    return out


def assign_groups(groups: DataFrame, shards: int, bucket: int | None = None) -> DataFrame:
    """Shard of every row of ``groups`` (group_id, bytes), balancing bytes."""
    bucket = bucket or BUCKET
    buckets = -(-groups.count() // bucket) or 1

    def leaves(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["bytes", "group_id"], ignore_index=True)
        placed = difference([[0] * (shards - 1) + [int(b)] for b in pdf["bytes"]])
        return pdf.assign(part=[p[-1] for p in placed])

    out = groups.withColumn("node", F.pmod(F.xxhash64("group_id"), F.lit(buckets)))
    out = materialize(out.groupBy("node").applyInPandas(leaves, "group_id long, bytes long, node long, part int"))
    while buckets > 1:
        parts = out.groupBy("node", "part").agg(F.sum("bytes").alias("bytes"))
        buckets = -(-buckets // bucket)

        def merge(pdf: pd.DataFrame) -> pd.DataFrame:
            table = pdf.pivot(index="node", columns="part", values="bytes").reindex(columns=range(shards)).fillna(0).astype("int64").sort_index()
            placed = difference(table.values.tolist())
            return pd.DataFrame([(n, j, pdf["above"].iloc[0], p[j]) for n, p in zip(table.index, placed) for j in range(shards)], columns=["node", "part", "above", "new"])

        moves = parts.withColumn("above", F.pmod(F.xxhash64("node"), F.lit(buckets))).groupBy("above").applyInPandas(merge, "node long, part int, above long, new int")
        out = materialize(out.join(moves, ["node", "part"]).select("group_id", "bytes", F.col("above").alias("node"), F.col("new").alias("part")))
    return out.select("group_id", F.col("part").alias("shard"))


def shard_rows(rows: DataFrame, shards: int) -> DataFrame:
    """Adds ``shard`` and a gapless ``slot`` in it to ``rows`` (doc_id, size, text_crc32, group_id)."""
    spark = rows.sparkSession
    groups = rows.groupBy("group_id").agg(F.sum("size").alias("bytes"))
    placed = rows.join(assign_groups(groups, shards), "group_id")
    # Slots are numbered inside many small blocks; a block starts where the earlier ones of its shard end.
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows.count() // 100_000)
    placed = materialize(placed.withColumn("block", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(blocks)).cast("int")))
    starts = placed.groupBy("shard", "block").count()
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32")
    numbered = placed.withColumn("number", F.row_number().over(within))
    return numbered.join(starts, ["shard", "block"]).withColumn("slot", F.col("first") + F.col("number") - 1).drop("block", "first", "number")


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Shard and slot of every document; equal texts stay together, bytes are balanced."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group_id"),
    )
    return shard_rows(materialize(rows), shards)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near equal bytes, with their place in the shard."""
    placed = shard_documents(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
