"""Removing passages that repeat anywhere in the corpus, by prefix-free parsing.

Every stretch of ``LENGTH`` bytes that also starts elsewhere, in the same or
another document, is removed.  Checking each start against all others would
move the whole corpus several times over, so texts are parsed first:

* A rolling hash triggers a cut wherever it is the smallest within ``REACH``
  bytes.  Equal stretches are cut at equal places, so the starts between two cuts
  form a phrase that recurs as a whole wherever the text does.
* The phrases, each with the text that follows it, are the dictionary.  They are
  put in order by fingerprints of what follows the cut, first of the bytes that
  every start of the phrase needs, then of all that any of them needs.  In that
  order repeats are neighbours.  A phrase whose first fingerprint is alone holds
  no repeat; one whose whole text recurs holds nothing else.
* Only phrases that share a part with a different one, at the edges of repeated
  passages, are looked at start by start, in the same way.

Documents are read once into compressed blocks.  A block asks once for each of
its distinct fingerprints, so a passage in every document is one entry per block.

Defined cases: a null text has no bytes and stays null; repeated rows repeat
each other; an empty table gives no rows; an input column with the
name of the new one is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loamspark.llm import packed, rawtext
from loamspark.llm.batches import return_memory, short, small_batches
from loamspark.session import RoundFiles

#: Bytes of a passage, of the rolling hash, and within which one start has its cut.
LENGTH, GRAM, REACH = 400, 16, 200
#: Bytes of text in a block.
BLOCK = 12 << 20


def read_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of whole rows, compressed: block, data."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 24, [], 0

        def flush() -> pa.RecordBatch:
            nonlocal number, held, size
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                for part in held:
                    out.write_batch(part)
            row = pa.RecordBatch.from_arrays([pa.array([number]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["block", "data"])
            number, held, size = number + 1, [], 0
            return row

        for batch in short(batches):
            for first, raw, offsets in rawtext.chunks(batch.column("text"), rawtext.SHORT_CHUNK_BYTES):
                held.append(batch.slice(first, len(offsets) - 1))
                size += len(raw)
                if size >= BLOCK:
                    yield flush()
        if held:
            yield flush()

    return docs.mapInArrow(read, "block long, data binary")


def phrases(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First start, last start and cut of every phrase of a run of texts."""
    sizes = np.diff(offsets)
    long = sizes >= LENGTH
    if not long.any():
        return (np.zeros(0, np.int64),) * 3
    n = len(raw)
    bits = np.uint64(max(1, n.bit_length()))
    # The hash of each place, with the place in its low bits: of equal hashes the first one wins.
    value = np.full(-(-(n + REACH) // REACH) * REACH, np.iinfo(np.uint64).max)
    place = np.arange(n - GRAM + 1)
    value[: len(place)] = (rawtext.RollingHash(raw).of(place, place + GRAM) >> bits << bits) | place.astype(np.uint64)
    grid = value.reshape(-1, REACH)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    smallest = np.minimum(behind[:n], ahead[REACH - 1 : REACH - 1 + n])
    cut = (smallest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    count = (sizes - LENGTH + 1)[long]
    start = np.repeat(offsets[:-1][long] - np.cumsum(count) + count, count) + np.arange(count.sum())
    cut = cut[start]
    edge = np.flatnonzero((cut[1:] != cut[:-1]) | (start[1:] != start[:-1] + 1)) + 1
    first = np.concatenate([[0], edge])
    return start[first], start[np.append(edge, len(start)) - 1], cut[first]


def _texts(data: pa.Buffer) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows of a block with their bytes and offsets, as they were written."""
    for batch in pa.ipc.open_stream(data):
        yield batch, *rawtext.bytes_and_offsets(batch.column("text"))


def _phrase_keys(raw: np.ndarray, first: np.ndarray, last: np.ndarray, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of what all starts of a phrase need, and of what any of them needs."""
    rolling = rawtext.RollingHash(raw)
    return rolling.of(cut, cut + LENGTH - REACH), rawtext.mix(rolling.of(first, last + LENGTH) + np.uint64(1))


def _edges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All starts of some phrases."""
    count = last - first + 1
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


class _Block:
    """Answers for one block, looked up by fingerprint."""

    def __init__(self, keys: np.ndarray, answers: list[bytes]):
        self.keys = np.unique(keys)
        self.totals = np.concatenate([packed.unplain(a) for a in answers]) if answers else np.zeros(0, np.int64)

    def total(self, keys: np.ndarray) -> np.ndarray:
        return self.totals[np.searchsorted(self.keys, keys)] if len(keys) else np.zeros(0, np.int64)


def _first_keys(data: pa.Buffer) -> tuple[np.ndarray, list]:
    parsed = []
    for batch, raw, offsets in _texts(data):
        found = phrases(raw, offsets)
        parsed.append((batch, raw, offsets, *found, *_phrase_keys(raw, *found)))
    keys = [k for p in parsed for k in p[6:]]
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64), parsed


def _open_starts(parsed: list, known: _Block) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part of a block: starts known to repeat, starts still open, and the latters' fingerprints."""
    out = []
    for _, raw, _, first, last, _, need, whole in parsed:
        all_ = known.total(whole) > 1
        some = known.total(need) > known.total(whole)  # another phrase shares a part of this one
        starts = _edges(first[some], last[some])
        keys = rawtext.RollingHash(raw).of(starts, starts + LENGTH) if len(starts) else np.zeros(0, np.uint64)
        out.append((_edges(first[all_], last[all_]), starts, keys))
    return out


def remove_repeats(docs: DataFrame, as_text: bool = False, column: str = "repeats") -> DataFrame:
    """``docs`` with a column (``repeats``) of the removed spans (begin, end, begin, ...) in bytes, and what is kept.

    What is kept are the exact bytes; ``as_text`` makes it a string instead, in
    which a character that was cut in half is left out.
    """
    spark = docs.sparkSession
    files = RoundFiles(spark)
    buckets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    docs = docs.drop(column)
    with small_batches(spark):
        blocks = files.write(read_blocks(docs))

    def rows(block: int, keys: np.ndarray) -> pa.RecordBatch:
        own, seen = np.unique(keys, return_counts=True)
        return packed.ask(block, own, seen, ((own >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64), buckets)

    def count(table: pa.Table) -> pa.Table:
        return_memory()
        return pa.table({"bucket": table.column("bucket"), "block": table.column("block"), "counts": packed.answer(table)[2]})

    def answers(asked: DataFrame) -> DataFrame:
        return files.write(asked.groupBy("bucket").applyInArrow(count, "bucket long, block long, counts binary"))

    def first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(batch.column("block").to_pylist(), batch.column("data")):
                return_memory()
                yield rows(block, _first_keys(data.as_buffer())[0])

    by_phrase = answers(blocks.mapInArrow(first_pass, packed.ASKED))

    def told(table: pa.Table, step: int) -> list[bytes]:
        table = table.sort_by("bucket")
        return [c for s, c in zip(table.column("step").to_pylist(), table.column("counts").to_pylist()) if s == step]

    def second_pass(key: tuple, own: pa.Table, known: pa.Table) -> pa.Table:
        return_memory()
        keys, parsed = _first_keys(own.column("data")[0].as_buffer())
        starts = _open_starts(parsed, _Block(keys, told(known, 1)))
        asked = np.concatenate([s[2] for s in starts]) if starts else np.zeros(0, np.uint64)
        return pa.Table.from_batches([rows(own.column("block")[0].as_py(), asked)])

    by_phrase = by_phrase.withColumn("step", F.lit(1))
    by_start = answers(blocks.groupBy("block").cogroup(by_phrase.groupBy("block")).applyInArrow(second_pass, packed.ASKED)).withColumn("step", F.lit(2))
    kept_type = T.StringType() if as_text else T.BinaryType()
    schema = T.StructType([*docs.schema, T.StructField(column, T.StructType([T.StructField("spans", T.ArrayType(T.LongType())), T.StructField("kept", kept_type)]))])

    def last_pass(key: tuple, own: pa.Table, known: pa.Table) -> pa.Table:
        return_memory()
        keys, parsed = _first_keys(own.column("data")[0].as_buffer())
        starts = _open_starts(parsed, _Block(keys, told(known, 1)))
        open_ = _Block(np.concatenate([s[2] for s in starts]) if starts else keys, told(known, 2))
        out = []
        for (batch, raw, offsets, *_), (sure, maybe, prints) in zip(parsed, starts):
            repeated = np.concatenate([sure, maybe[open_.total(prints) > 1]])
            repeated = np.unique(repeated)
            edge = np.zeros(len(raw) + 1, np.int32)
            np.add.at(edge, repeated, 1)
            np.add.at(edge, repeated + LENGTH, -1)
            gone = np.cumsum(edge[:-1]) > 0
            touched = np.flatnonzero(np.add.reduceat(np.append(gone, False).astype(np.int64), offsets[:-1]) * (np.diff(offsets) > 0)) if len(repeated) else []
            spans: list[list[int]] = [[] for _ in offsets[1:]]
            kept = batch.column("text").cast(pa.binary()).to_pylist()
            for d in touched:
                a, b = offsets[d], offsets[d + 1]
                mask = np.concatenate([[False], gone[a:b], [False]])
                spans[d] = np.flatnonzero(mask[1:] != mask[:-1]).tolist()
                kept[d] = raw[a:b][~gone[a:b]].tobytes()
            if as_text:
                kept = [None if k is None else k.decode("utf-8", "ignore") for k in kept]
            report = pa.StructArray.from_arrays([pa.array(spans, pa.list_(pa.int64())), pa.array(kept, pa.string() if as_text else pa.binary())], names=["spans", "kept"])
            out.append(rawtext.with_columns(batch, **{column: report}))
        return pa.Table.from_batches(out)

    return blocks.groupBy("block").cogroup(by_phrase.union(by_start).groupBy("block")).applyInArrow(last_pass, schema)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without repeated passages: sizes, spans and a digest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    spans = F.col("repeats.spans")
    removed = F.aggregate(F.transform(spans, lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)), F.lit(0).cast("long"), lambda a, x: a + x)
    kept = F.coalesce(F.col("repeats.kept"), F.lit(b""))
    return remove_repeats(docs).select(
        "doc_id",
        (F.length(kept) + removed).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.expr("cast(size(repeats.spans) / 2 as long)").alias("n_spans"),
        F.sha2(kept, 256).alias("kept_sha256"),
    )
