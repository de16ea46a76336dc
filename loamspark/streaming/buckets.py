"""Restartable upserts on partitioned Parquet.

A streaming job stages its input rows by bucket and micro-batch and derives
each bucket's results from all rows staged for it.  Both writes use Spark's
dynamic partition overwrite, which replaces exactly the partitions it has rows
for.  A batch replayed after a stop therefore replaces whatever its first
attempt left behind, however much that was, and nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from loamspark.session import path_exists


def replace_buckets(rows: DataFrame, path: str, *more: str) -> None:
    """Replaces the partitions (``bucket`` and ``more``) that ``rows`` holds rows of.

    The rebalance hint writes few files for each bucket and splits a hot one.
    """
    keys = ["bucket", *more]
    writer = rows.hint("rebalance", *keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*keys).parquet(path)


def read_buckets(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or no rows before its first write."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def stage_batch(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Adds a micro-batch to the rows staged at ``path``; returns all rows of the buckets it touched."""
    spark = rows.sparkSession
    replace_buckets(rows.withColumn("batch", F.lit(batch_id).cast("long")), path, "batch")
    schema = StructType([*rows.schema, StructField("batch", LongType())])
    staged = spark.read.schema(schema).parquet(path)
    touched = [row.bucket for row in staged.where(F.col("batch") == batch_id).select("bucket").distinct().collect()]
    return staged.where(F.col("bucket").isin(touched)).drop("batch")
