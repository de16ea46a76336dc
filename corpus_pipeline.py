"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns
documents again; the last returns the pieces of packed sequences.  ``run``
writes every stage's result as Parquet in the shared folder and reads it back,
so a lost executor never costs more than the current stage.

Stages work on any documents table with ``doc_id`` and ``text``; other columns
pass through.  Null texts count as empty.  ``sf_dir`` holds the tables that the
stages learn from: ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamspark.llm import decontaminate, packing, quality, repeats, similar, tokens
from loamspark.session import RoundFiles


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    model = quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = quality.with_score(docs, model, "__quality")
    return scored.filter(F.col("__quality") >= quality.ACCEPTED).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    found = similar.group_similar(docs)
    others = found.filter(~F.col("first")).select(F.col("doc_id").alias("__other_id"), F.col("text_key").alias("__other_key")).distinct()
    same = docs["doc_id"].eqNullSafe(F.col("__other_id")) & (F.xxhash64(docs["text"]) == F.col("__other_key"))
    kept = docs.join(others, same, "left_anti")
    twice = found.filter("first and n_shingles > 0").groupBy("doc_id", "text_key").count().filter("count > 1")
    return kept if twice.isEmpty() else kept.dropDuplicates(["doc_id", "text"])  # rows that occur several times


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that occur elsewhere in the corpus out of the texts."""
    cut = repeats.remove_repeats(docs, as_text=True, column="__cut")
    new = {"text": F.col("__cut.kept")} | ({"n_chars": F.char_length("__cut.kept").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return cut.select(*(new[c].alias(c) if c in new else c for c in docs.columns))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    found = decontaminate.find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), column="__found")
    return found.filter(F.size("__found.hit_spans") == 0).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the remaining documents into training sequences."""
    return packing.pack_documents(docs, tokens.definition())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("suffix-array dedup", cut_repeats),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    files = RoundFiles(spark)
    for _, stage in STAGES:
        docs = files.write(stage(spark, docs, sf_dir))
        files.release()
    return docs
