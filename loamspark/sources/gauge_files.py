"""Loading folders of plain gauge and rain CSV files.

A folder holds one sub-folder per gauge or station, ``source=<name>/*.csv``.
Every file has a header line; columns count by name, so files may order them
differently and carry further ones.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamspark.functions.timeparse import parse_day_dmy
from loamspark.session import materialize
from loamspark.sources.sinks import publish

#: A plain decimal number, with or without exponent.
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def iso_day(text: Column) -> Column:
    """``yyyy-MM-dd`` as DATE; null when invalid."""
    return F.when(F.trim(text).rlike(r"^\d{4}-\d{2}-\d{2}$"), F.trim(text).try_cast("date"))


def read_by_header(spark: SparkSession, path: str, day: str, value: str) -> DataFrame:
    """Data lines of all files under ``path``: file, source, line and the text of columns ``day`` and ``value``.

    A header is the line that names both columns.  The driver sees the
    distinct header lines, of which there are as many as layouts, not files.
    """
    lines = spark.read.schema("line string, source string").text(path)
    lines = lines.select(F.col("_metadata.file_path").alias("file"), "source", F.regexp_replace("line", "\r$", "").alias("line"))
    names_both = F.col("line").contains(day) & F.col("line").contains(value)
    headers = lines.where(names_both).groupBy("file").agg(F.min("line").alias("header"))
    layouts = [row.header for row in headers.select("header").distinct().collect()]
    fields = None
    for header in layouts:
        names = [name.strip() for name in next(csv.reader([header]))]
        parsed = F.from_csv("line", ", ".join(f"c{i} string" for i in range(len(names))), {"mode": "PERMISSIVE"})
        pair = F.struct(parsed[f"c{names.index(day)}"].alias("day"), parsed[f"c{names.index(value)}"].alias("value"))
        here = F.col("header") == header
        fields = F.when(here, pair) if fields is None else fields.when(here, pair)
    if fields is None:
        return spark.createDataFrame([], "file string, source string, line string, day string, value string")
    data = lines.join(headers, "file").where((F.col("line") != F.col("header")) & (F.trim("line") != ""))
    return data.select("file", "source", "line", fields.alias("f")).select("file", "source", "line", "f.day", "f.value")


def load_gauge_files(spark: SparkSession, flow_path: str, rain_path: str, out_dir: str | None = None) -> DataFrame:
    """One typed daily table from gauge files (``DAY,FLOW__CF``) and rain files (``DATE,PRCP``).

    ``NA`` and empty values are null.  Lines whose day is no date, or whose
    value is no number, go to the table ``gauge_file_rejects`` with their file.
    """
    flow = read_by_header(spark, flow_path, "DAY", "FLOW__CF").withColumn("kind", F.lit("flow")).withColumn("date", parse_day_dmy(F.col("day")))
    rain = read_by_header(spark, rain_path, "DATE", "PRCP").withColumn("kind", F.lit("rain")).withColumn("date", iso_day(F.col("day")))
    text = F.trim(F.coalesce("value", F.lit("")))
    missing = text.isin("", "NA")
    good = F.col("date").isNotNull() & (missing | text.rlike(NUMBER))
    number = F.when(~missing, text.try_cast("double"))
    rows = materialize(flow.unionByName(rain).withColumn("good", good).withColumn("number", number))
    publish(rows.where(~F.col("good")).select("kind", "source", "file", "line"), "gauge_file_rejects", out_dir)
    return rows.where("good").select("kind", "source", F.col("date").alias("day"), F.col("number").alias("value"))
