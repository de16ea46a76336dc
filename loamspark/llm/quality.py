"""Text quality scores from a kernel ridge classifier on document statistics.

Each document is described by a few statistics (shares of letters, capitals,
signs and repeated words, and the like).  Random Fourier features approximate a
Gaussian kernel over them; every partition adds its share of the normal
equations, so fitting moves one small matrix per task whatever the number of
rows.  Isotonic regression on rows kept out of the fit turns ridge scores into
probabilities.

The model is fitted on at most ``MAX_LABELLED`` labelled rows, chosen by a hash
of their id.  Every text is scored whole, in one pass without a shuffle.

Defined cases: a null text is an empty text and is scored as such; labels that
are null are ignored, repeated labels of a document count once (the lowest);
with no labels, or one class only, every score is that class's share (0.5
without labels); an input column named like the score column is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loamspark.llm import rawtext
from loamspark.llm.batches import short
from loamspark.session import RoundFiles

#: Labelled rows used for fitting and calibration, at most.
MAX_LABELLED = 60_000
#: Random Fourier features, width of the kernel in standard deviations, ridge penalty per row.
FEATURES, WIDTH, RIDGE = 384, 4.0, 1e-4
#: Scores from here on count as good quality.
ACCEPTED = 0.7

_KINDS = np.zeros(256, np.int64)  # 0: other bytes of non-ASCII letters
_KINDS[97:123] = 1
_KINDS[65:91] = 2
_KINDS[48:58] = 3
_KINDS[[9, 11, 12, 13, 32]] = 4
_KINDS[10] = 5
_KINDS[[ord(c) for c in ".,;:'"]] = 6
_KINDS[[*range(33, 39), *range(40, 44), 45, 47, *range(60, 65), *range(91, 97), *range(123, 127)]] = 7
_KINDS[[*range(9), *range(14, 32), 127]] = 7


def statistics(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics per text."""
    docs = len(offsets) - 1
    size = np.diff(offsets)
    kinds = np.bincount(np.repeat(np.arange(docs) * 8, size) + _KINDS[raw], minlength=8 * docs).reshape(docs, 8)
    share = kinds / np.maximum(size, 1)[:, None]
    found = rawtext.words(raw, offsets)
    n = np.maximum(found.count, 1)
    own = rawtext.mix(found.hash + found.doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, one, times = np.unique(own, return_index=True, return_counts=True)
    distinct = np.bincount(found.doc[one], minlength=docs)
    most = np.zeros(docs)
    np.maximum.at(most, found.doc[one], times)
    twice = np.bincount(found.doc[1:][own[1:] == own[:-1]], minlength=docs)
    return np.column_stack(
        [
            np.log1p(size),
            share,
            found.count / np.maximum(size, 1),
            distinct / n,
            np.log1p(found.count - distinct),
            most / n,
            twice / n,
            kinds[:, 6] / n,
            kinds[:, 7] / n,
            kinds[:, 2] / np.maximum(kinds[:, 1] + kinds[:, 2], 1),
        ]
    )


@dataclass
class Model:
    """Scaling, random features, ridge weights and the steps of the calibration."""

    mean: np.ndarray
    scale: np.ndarray
    turn: np.ndarray
    shift: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    chance: np.ndarray

    def lift(self, x: np.ndarray) -> np.ndarray:
        """Random Fourier features of statistics, with a constant."""
        z = np.cos(((x - self.mean) / self.scale) @ self.turn + self.shift)
        return np.column_stack([z * np.sqrt(2 / z.shape[1]), np.ones(len(z))])

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.lift(x) @ self.weights, self.steps, self.chance)


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing steps closest to ``y`` over sorted ``x`` (pool adjacent violators)."""
    order = np.argsort(x, kind="stable")
    pools: list[list[float]] = []  # sum, weight, first x, last x
    for a, b in zip(x[order].tolist(), y[order].tolist()):
        pools.append([b, 1, a, a])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            top = pools.pop()
            pools[-1] = [pools[-1][0] + top[0], pools[-1][1] + top[1], pools[-1][2], top[3]]
    steps = [x for p in pools for x in ((p[2], p[0] / p[1]), (p[3], p[0] / p[1]))]
    return np.array([s[0] for s in steps]), np.array([s[1] for s in steps])


def labelled_rows(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(doc_id, text, label, fold) of at most ``most`` labelled documents, chosen by a hash of the id."""
    marked = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).groupBy("doc_id").agg(F.min(label).cast("double").alias("label"))
    chosen = marked.withColumn("fold", F.xxhash64("doc_id", F.lit(7))).orderBy("fold", "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # no more than ``most`` rows


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", features: int = FEATURES, most: int = MAX_LABELLED) -> Model:
    """Fits the classifier on the documents that ``labels`` marks."""
    width = len(statistics(np.zeros(0, np.uint8), np.zeros(2, np.int64))[0])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short(batches):
            found = [statistics(raw, offsets) for _, raw, offsets in rawtext.chunks(batch.column("text"), rawtext.SHORT_CHUNK_BYTES)]
            if found:
                rows = pa.FixedSizeListArray.from_arrays(pa.array(np.concatenate(found).ravel()), width).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([rows, batch.column("label"), batch.column("fold")], names=["x", "label", "fold"])

    # At most MAX_LABELLED short rows.  They are written by as many tasks as the texts have, and then read by a few.
    files = RoundFiles(docs.sparkSession)
    rows = files.write(labelled_rows(docs, labels, label, most).mapInArrow(describe, "x array<double>, label double, fold long")).coalesce(12)
    try:
        spread = rows.select(*(f(F.col("x")[i]) for i in range(width) for f in (F.avg, F.stddev_pop)), F.avg("label"), F.count("*")).first()
        rng = np.random.default_rng(11)
        model = Model(
            np.array([v or 0.0 for v in spread[0 : 2 * width : 2]]),
            np.array([v or 1.0 for v in spread[1 : 2 * width : 2]]),
            rng.normal(size=(width, features)) / WIDTH,
            rng.uniform(0, 2 * np.pi, features),
            np.zeros(features + 1),
            np.zeros(1),
            np.array([0.5 if spread[-2] is None else spread[-2]]),
        )
        if spread[-2] in (None, 0.0, 1.0):
            return model

        def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((features + 1, features + 2))
            for batch in batches:
                if len(batch):
                    z = model.lift(np.array(batch.column("x").to_pylist()))
                    total += z.T @ np.column_stack([z, batch.column("label").to_numpy()])
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["part"])

        to_fit = F.pmod("fold", F.lit(4)) > 0
        parts = rows.filter(to_fit).mapInArrow(equations, "part binary").collect()  # one small matrix from each of 12 tasks
        total = sum(np.frombuffer(r.part).reshape(features + 1, features + 2) for r in parts)
        model.weights = np.linalg.solve(total[:, :-1] + RIDGE * spread[-1] * np.eye(features + 1), total[:, -1])
        rest = rows.filter(~to_fit).select("x", "label").toPandas()
        if len(rest):
            model.steps, model.chance = isotonic(model.lift(np.stack(rest["x"])) @ model.weights, rest["label"].to_numpy())
        return model
    finally:
        files.release(0)


def with_score(docs: DataFrame, model: Model, column: str = "score") -> DataFrame:
    """``docs`` with the chance that each text is of good quality."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short(batches):
            found = [model.score(statistics(raw, offsets)) for _, raw, offsets in rawtext.chunks(batch.column("text"), rawtext.SHORT_CHUNK_BYTES)]
            if found:
                yield rawtext.with_columns(batch, **{column: pa.array(np.concatenate(found))})

    return docs.mapInArrow(score, T.StructType([*(f for f in docs.schema if f.name != column), T.StructField(column, T.DoubleType())]))


def remainder(doc_id: str, divisor: int) -> F.Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``divisor``."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")), F.lit(divisor))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = remainder("doc_id", 4) == 2
    model = fit(docs, spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out))
    scored = with_score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
