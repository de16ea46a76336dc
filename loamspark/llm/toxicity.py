"""Toxicity scores learned from confirmed toxic texts and unlabelled text.

Only toxic examples are confirmed; everything else is unlabelled and holds
toxic texts too.  The non-negative positive-unlabelled risk corrects for that:
with the class prior p, the loss of unlabelled rows as negatives is lowered by p
times the loss of the positives as negatives, and a step that would push this
estimate below zero is reversed.

A text is the set of its words and of their first letters, hashed.  Words that
are no more frequent in confirmed texts than in the rest carry no weight, so a
long text is not judged by its length.  Fitting uses at most ``MAX_CONFIRMED``
and about ``MAX_UNLABELLED`` rows, chosen by a hash of the id.  Every text is
scored whole in one pass without a shuffle.

Defined cases: a null text is an empty text; without confirmed examples every
score is next to 0 (below 1e-17); repeated labels count once; an input column named like the score
column is replaced.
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
from loamspark.llm.quality import remainder
from loamspark.session import RoundFiles

MAX_CONFIRMED, MAX_UNLABELLED = 8_000, 20_000
#: Bits of a hashed word, bytes of a word's stem, words kept for the classifier.
WORD_BITS, STEM, WORDS = 18, 4, 1024
TOXIC = 0.7


def features(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed words and stems of each text: text index and slot, in text order."""
    found = rawtext.words(raw, offsets, rawtext.LETTER_WORDS, stem=STEM)
    slots = np.concatenate([found.hash, found.stem]) >> np.uint64(64 - WORD_BITS)
    pairs = np.unique((np.concatenate([found.doc, found.doc]).astype(np.uint64) << np.uint64(WORD_BITS)) | slots)
    return (pairs >> np.uint64(WORD_BITS)).astype(np.int64), (pairs & np.uint64((1 << WORD_BITS) - 1)).astype(np.int64)


@dataclass
class Model:
    """A weight per hashed word, most of them zero."""

    weights: np.ndarray
    bias: float

    def score(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        doc, slot = features(raw, offsets)
        sums = np.bincount(doc, self.weights[slot], minlength=len(offsets) - 1) + self.bias
        return 1 / (1 + np.exp(-np.clip(sums, -40, 40)))


def non_negative_fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, rounds: int = 200, rate: float = 0.1, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic classifier with the non-negative corrected risk.

    Both inputs are dense presence matrices (rows by words).  Full-batch Adam
    steps; where the corrected loss of the negatives turns negative, the step
    undoes that part instead.
    """
    x = np.concatenate([positive, unlabelled]).astype(np.float32)
    n, m = len(positive), len(unlabelled)
    theta = np.zeros(x.shape[1] + 1, np.float32)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        margin = x @ theta[:-1] + theta[-1]
        chance = 1 / (1 + np.exp(-np.clip(margin, -40, 40)))
        as_negative = np.logaddexp(0, margin)
        corrected = as_negative[n:].mean() - prior * as_negative[:n].mean()
        pull = np.concatenate([-prior * chance[:n] / n, chance[n:] / m])  # slope of the corrected part
        if corrected >= 0:
            pull[:n] += prior * (chance[:n] - 1) / n
        else:
            pull = -pull
        slope = np.append(pull @ x, pull.sum()).astype(np.float32)
        slope[:-1] += decay * theta[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        theta -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def fit(docs: DataFrame, confirmed: DataFrame, prior: float) -> Model:
    """Learns from the texts of ``docs`` whose id is in ``confirmed`` and from a hashed sample of all of them."""
    spark = docs.sparkSession
    nothing = Model(np.zeros(1 << WORD_BITS), -40.0)
    # Never more than MAX_CONFIRMED short rows, so every task can hold them.
    known = confirmed.select("doc_id").filter("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_CONFIRMED)
    docs = docs.select("doc_id", "text")
    share = min(1.0, MAX_UNLABELLED / max(1, docs.count()))
    sampled = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 30)) < int(share * (1 << 30))
    rows = docs.join(F.broadcast(known.withColumn("confirmed", F.lit(True))), "doc_id", "left")
    rows = rows.select("text", F.coalesce("confirmed", F.lit(False)).alias("confirmed"), sampled.alias("sampled")).filter("confirmed or sampled")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = []
            for _, raw, offsets in rawtext.chunks(batch.column("text")):
                doc, slot = features(raw, offsets)
                cut = np.searchsorted(doc, np.arange(len(offsets)))
                slot = slot.astype(np.int32)
                slots += [slot[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(slots, pa.binary()), batch.column("confirmed"), batch.column("sampled")], names=["slots", "confirmed", "sampled"])

    files = RoundFiles(spark)
    rows = files.write(rows.mapInArrow(hashed, "slots binary, confirmed boolean, sampled boolean")).coalesce(12)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, (1 << WORD_BITS) + 1), np.int32)  # the last slot counts rows
        for batch in batches:
            for own, *kinds in zip(*(batch.column(i).to_pylist() for i in range(3))):
                for kind in np.flatnonzero(kinds):
                    total[kind, np.frombuffer(own, np.int32)] += 1
                    total[kind, -1] += 1
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["part"])

    parts = rows.mapInArrow(count, "part binary").collect()  # two counts per slot from each of at most 12 tasks
    total = sum((np.frombuffer(r.part, np.int32).reshape(2, -1).astype(np.int64) for r in parts), np.zeros((2, (1 << WORD_BITS) + 1), np.int64))
    n, m = total[:, -1]
    if not n or not m or prior <= 0:
        files.release(0)
        return nothing
    seen, base = total[0, :-1], total[1, :-1]
    both = (seen + base) / (n + m)
    lead = (seen / n - base / m) / np.sqrt(np.maximum(both * (1 - both), 1e-12) * (1 / n + 1 / m))
    lead[seen < 3] = 0
    chosen = np.argsort(-lead, kind="stable")[:WORDS]
    chosen = chosen[lead[chosen] > 3]
    place = np.full(1 << WORD_BITS, -1)
    place[chosen] = np.arange(len(chosen))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [place[np.frombuffer(x, np.int32)] for x in batch.column("slots").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([x[x >= 0].tolist() for x in own], pa.list_(pa.int32())), batch.column("confirmed"), batch.column("sampled")], names=["words", "confirmed", "sampled"])

    # No more than MAX_CONFIRMED + about MAX_UNLABELLED rows of a few numbers each.
    sample = rows.mapInArrow(keep, "words array<int>, confirmed boolean, sampled boolean").toPandas()
    files.release(0)

    def matrix(some) -> np.ndarray:
        out = np.zeros((len(some), len(chosen)), np.float32)
        for row, own in zip(out, some):
            row[own] = 1
        return out

    weights, bias = non_negative_fit(matrix(sample["words"][sample["confirmed"]]), matrix(sample["words"][sample["sampled"]]), prior)
    full = np.zeros(1 << WORD_BITS)
    full[chosen] = weights
    return Model(full, bias)


def with_score(docs: DataFrame, model: Model, column: str = "score") -> DataFrame:
    """``docs`` with the chance that each text is toxic."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.score(raw, offsets) for _, raw, offsets in rawtext.chunks(batch.column("text"))]
            if found:
                yield rawtext.with_columns(batch, **{column: pa.array(np.concatenate(found))})

    return docs.mapInArrow(score, T.StructType([*(f for f in docs.schema if f.name != column), T.StructField(column, T.DoubleType())]))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the confirmed toxic ones among two thirds of the rows."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = remainder("doc_id", 3) == 1
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out & F.col("toxic").isNotNull())
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    model = fit(docs.filter(~held_out), labels.filter("toxic = 1"), prior)
    return with_score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
