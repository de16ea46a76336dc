"""Finding benchmark passages in documents with Wu-Manber multi-pattern search.

Every benchmark item is cut into windows of ``WINDOW`` consecutive words (an
item with fewer words is one window).  Documents are searched for all windows
at once: a shift table, keyed by a hash of the last two words of the window
position, tells how far the search may jump without missing anything; where it
may not jump, the suffix selects the few windows that could end there and their
words are compared one by one.  The search walks thousands of short stretches
of text side by side in NumPy, so jumps pay off without a Python step per word.

The job is a single pass over the documents with no shuffle.  Benchmarks are
broadcast in blocks of bounded size; a benchmark larger than one block only
adds further passes over the same rows.

Defined cases: a null text has no words and no hit; items without words match
nothing; a null item id marks words as hit but names no item; repeated items
and repeated documents are each judged on their own; an input column named
``contamination`` is replaced.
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

#: Words in a row that count as a benchmark passage.
WINDOW = 10
#: Benchmark bytes broadcast at once.
BLOCK_BYTES = 32 << 20
#: Slots of the shift table (a power of two) and words walked by one cursor.
SHIFT_BITS, STRETCH = 20, 256

REPORT = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("hit_spans", T.ArrayType(T.LongType())),
        T.StructField("item_ids", T.ArrayType(T.StringType())),
    ]
)


@dataclass
class Patterns:
    """Distinct windows of one length: their words, the shift table and suffix buckets."""

    words: np.ndarray
    items: list[list[str]]
    shift: np.ndarray
    suffix: np.ndarray
    order: np.ndarray


def _block(hashes: np.ndarray, at: np.ndarray, span: int) -> np.ndarray:
    """Hash of the ``span`` words ending at each position."""
    out = hashes[at]
    return rawtext.mix(out + np.uint64(3) * hashes[at - 1]) if span == 2 else out


def compile_patterns(ids: list, texts: pa.Array, window: int = WINDOW) -> list[Patterns]:
    """Search tables for all windows of the items, one set per window length."""
    by_length: dict[int, dict[tuple, set]] = {}
    for first, raw, offsets in rawtext.chunks(texts):
        found = rawtext.words(raw, offsets, rawtext.LETTER_WORDS)
        for i, (end, count) in enumerate(zip(np.cumsum(found.count), found.count)):
            own, item = found.hash[end - count : end].tolist(), ids[first + i]
            for k in range(max(1, count - window + 1) if count else 0):
                piece = tuple(own[k : k + window])
                by_length.setdefault(len(piece), {}).setdefault(piece, set()).update([] if item is None else [str(item)])
    out = []
    for length, pieces in sorted(by_length.items()):
        table = np.array(list(pieces), np.uint64)
        span = min(2, length)
        shift = np.full(1 << SHIFT_BITS, length - span + 1, np.uint8 if length < 255 else np.int64)
        for end in range(span - 1, length):
            slots = _block(table.ravel(), np.arange(len(table)) * length + end, span) >> np.uint64(64 - SHIFT_BITS)
            np.minimum.at(shift, slots.astype(np.int64), length - 1 - end)
        suffix = _block(table.ravel(), np.arange(len(table)) * length + length - 1, span)
        order = np.argsort(suffix)
        out.append(Patterns(table, [sorted(x) for x in pieces.values()], shift, suffix[order], order))
    return out


def occurrences(hashes: np.ndarray, doc: np.ndarray, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """Last word and pattern number of every occurrence inside one document."""
    length = patterns.words.shape[1]
    span = min(2, length)
    cursor = np.arange(length - 1, len(hashes), STRETCH)
    limit = np.minimum(cursor + STRETCH, len(hashes))
    stops = []
    while len(cursor):
        jump = patterns.shift[(_block(hashes, cursor, span) >> np.uint64(64 - SHIFT_BITS)).astype(np.int64)]
        stops.append(cursor[jump == 0])
        cursor = cursor + np.maximum(jump, 1)
        going = cursor < limit
        cursor, limit = cursor[going], limit[going]
    stop = np.concatenate(stops) if stops else np.zeros(0, np.int64)
    stop = stop[doc[stop - length + 1] == doc[stop]]
    ends = _block(hashes, stop, span)
    low, high = np.searchsorted(patterns.suffix, ends, "left"), np.searchsorted(patterns.suffix, ends, "right")
    at, which = [], []
    while len(stop):  # one window of each suffix bucket per turn
        alive = low < high
        stop, low, high = stop[alive], low[alive], high[alive]
        number = patterns.order[low]
        same = (hashes[stop[:, None] + np.arange(1 - length, 1)] == patterns.words[number]).all(axis=1)
        at.append(stop[same])
        which.append(number[same])
        low = low + 1
    return (np.concatenate(at), np.concatenate(which)) if at else (stop, stop)


def _search(batch: pa.RecordBatch, text: str, tables: list[Patterns], column: str, earlier: bool) -> pa.RecordBatch:
    counts, spans, items = [], [], []
    for _, raw, offsets in rawtext.chunks(batch.column(text)):
        found = rawtext.words(raw, offsets, rawtext.LETTER_WORDS)
        begin = np.cumsum(found.count) - found.count
        edge = np.zeros(len(found.hash) + 1, np.int32)
        named: dict[int, set] = {}
        for patterns in tables:
            if len(found.hash) < patterns.words.shape[1]:
                continue
            at, which = occurrences(found.hash, found.doc, patterns)
            np.add.at(edge, at - patterns.words.shape[1] + 1, 1)
            np.add.at(edge, at + 1, -1)
            for d, number in {*zip(found.doc[at].tolist(), which.tolist())}:
                named.setdefault(d, set()).update(patterns.items[number])
        hit = np.cumsum(edge[:-1]) > 0
        counts.extend(found.count.tolist())
        spans_here: list[list[int]] = [[] for _ in found.count]
        items_here: list[list[str]] = [[] for _ in found.count]
        for d in np.unique(found.doc[hit]).tolist():
            own = np.concatenate([[False], hit[begin[d] : begin[d] + found.count[d]], [False]])
            spans_here[d] = np.flatnonzero(own[1:] != own[:-1]).tolist()
            items_here[d] = sorted(named.get(d, ()))
        spans += spans_here
        items += items_here
    if earlier:  # add what previous blocks of the benchmark found
        for i, old in enumerate(batch.column(column).to_pylist()):
            if old["hit_spans"]:
                spans[i] = _merge(old["hit_spans"], spans[i])
                items[i] = sorted({*old["item_ids"], *items[i]})
    report = pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.array(spans, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))],
        names=REPORT.names,
    )
    return rawtext.with_columns(batch, **{column: report})


def _merge(one: list[int], other: list[int]) -> list[int]:
    """Union of two lists of spans, each flat: begin, end, begin, end, ..."""
    out: list[int] = []
    for begin, end in sorted([*zip(one[::2], one[1::2]), *zip(other[::2], other[1::2])]):
        if out and begin <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [begin, end]
    return out


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", column: str = "contamination", window: int = WINDOW) -> DataFrame:
    """``docs`` with a report column: number of words, hit word spans and the ids of the items found."""
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    schema = T.StructType([*(f for f in docs.schema if f.name != column), T.StructField(column, REPORT)])
    for block in range(blocks):
        part = items if blocks == 1 else items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        part = part.toArrow()
        tables = compile_patterns(part.column("item_id").to_pylist(), part.column("text"), window)

        def search(batches: Iterator[pa.RecordBatch], tables=tables, earlier=block > 0) -> Iterator[pa.RecordBatch]:
            for batch in short(batches):
                if len(batch):
                    yield _search(batch, text, tables, column, earlier)

        docs = docs.mapInArrow(search, schema)
    return docs


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document: words, hit words and a digest of the items found."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    spans = F.col("contamination.hit_spans")
    n_hit = F.aggregate(F.transform(spans, lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)), F.lit(0).cast("long"), lambda a, x: a + x)
    ids = F.col("contamination.item_ids")
    return found.select(
        "doc_id",
        F.col("contamination.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
