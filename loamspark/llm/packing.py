"""Packing tokenised documents into fixed-length sequences with first-fit decreasing.

Documents are tokenised whole; each is followed by one end id.  A document
longer than a sequence is cut into full sequences and a remainder.  All pieces
are dealt to randomised groups of bounded size, and each group is packed on its
own: longest piece first, each into the first sequence with room.  A tournament
tree over the free room of all sequences finds that one in logarithmic time.

Only lengths and checksums leave the tokenising pass, so neither texts nor ids
are shuffled, and the pieces of one huge document spread over many groups.

Defined cases: a null or empty text is the end id alone; repeated rows are
packed separately; an empty table gives no sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamspark.llm import tokens
from loamspark.llm.batches import short, small_batches
from loamspark.session import materialize

#: Tokens in a sequence, the id that ends a document, and pieces packed together.
SEQUENCE, END_ID, GROUP = 2048, 1, 16_384


def first_fit(sizes: list[int], room: int) -> list[int]:
    """Sequence of each size, taken in the given order, first sequence with room wins."""
    width = 1 << max(1, (len(sizes) - 1).bit_length())
    most = [room] * (2 * width)  # most[1] is the winner: the largest room below each node
    out = []
    for size in sizes:
        node = 1
        while node < width:
            node *= 2
            if most[node] < size:
                node += 1
        most[node] -= size
        out.append(node - width)
        node //= 2
        while node:
            best = max(most[2 * node], most[2 * node + 1])
            if most[node] == best:
                break
            most[node] = best
            node //= 2
    return out


def document_pieces(docs: DataFrame, definition: str, sequence: int = SEQUENCE) -> DataFrame:
    """Pieces of at most ``sequence`` ids of every document: doc_id, start, length, ids_crc32, doc_tokens."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokens.TextTokenizer(definition)
        for batch in short(batches):
            row, start, length, crc, total = [], [], [], [], []
            for i, ids in enumerate(tokenizer.encode(batch.column(1))):
                ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                for begin in range(0, len(ids), sequence):
                    piece = ids[begin : begin + sequence]
                    row.append(i)
                    start.append(begin)
                    length.append(len(piece))
                    crc.append(zlib.crc32(piece))
                    total.append(len(ids))
            numbers = [pa.array(x, pa.int64()) for x in (start, length, crc, total)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row, pa.int64())), *numbers], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long")


def pack_documents(docs: DataFrame, definition: str, sequence: int = SEQUENCE, group: int | None = None) -> DataFrame:
    """Every piece of every document with its sequence and its offset there."""
    with small_batches(docs.sparkSession):
        pieces = materialize(document_pieces(docs, definition, sequence))
    groups = pieces.count() // (group or GROUP) + 1

    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["length", "doc_id", "start", "ids_crc32"], ascending=[False, True, True, True], ignore_index=True)
        local = np.array(first_fit(pdf["length"].tolist(), sequence))
        pdf["sequence_id"] = local * groups + pdf["pack"]
        pdf["offset"] = pdf.groupby("sequence_id")["length"].cumsum() - pdf["length"]
        return pdf.drop(columns="pack")

    dealt = pieces.withColumn("pack", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    kind = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("pack").applyInPandas(pack, f"{kind}, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokens.definition())
