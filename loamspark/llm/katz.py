"""Scoring texts with a Katz backoff language model counted on the corpus itself.

The model gives every word a chance that depends on the word before it::

    P(w | h) = unknown                    for a word never seen in training
    P(w | h) = (1 - unknown) * K(w | h)   for a known one

``K`` is Katz backoff: a pair seen r times keeps its Good-Turing discounted
share of the context, a pair never seen gets the word's overall share times the
context's backoff weight, and the weights are set so that the chances of all
words add up to exactly 1.  ``unknown`` is the Good-Turing chance of a new word.

Known words are numbered from 1, by hash range and then from frequent to rare.
So the count of every word follows from a short list of steps, and a pair of
numbers fits in 64 bits for up to 2**32 distinct words.

Counting never moves a text.  Documents are read once into blocks of word
numbers, kept in the shared folder.  Every block asks once for each of its
distinct words and pairs; the tables of counts are partitioned by hash range,
and each partition answers its part of every block.  So a word that fills a
third of the corpus is one entry per block, and contexts with many followers
are spread over several partitions.  In the end each block has all counts for
its own words and evaluates them token by token.

Defined cases: a null text is empty and has the end token alone; repeated rows
are counted and scored as often as they occur; without training rows every
token is unknown and the scores are 0; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamspark.llm import packed, rawtext
from loamspark.llm.packed import expand, plain, squeeze, unplain
from loamspark.llm.quality import remainder
from loamspark.session import RoundFiles

#: Counts that get their own discount, tokens held in one block.
DISCOUNTED, BLOCK = 5, 1_500_000
#: The token that ends every text, and is the context of every first word.
END = np.uint64(0x5EED_0F_7E87_0001)


def read_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of whole documents (doc_id, text, train) as numbers of distinct words.

    block; doc_ids and train, one entry per document; sizes: tokens of each;
    words: sorted hashes of the distinct words; tokens: their numbers in text
    order; seen: how often each occurs in training documents.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 24
        names = ["block", "doc_ids", "train", "sizes", "words", "tokens", "seen"]
        ids, train, sizes, hashes, held = [], [], [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal ids, train, sizes, hashes, held, number
            size, told = np.concatenate(sizes), np.concatenate(train)
            words, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
            seen = np.bincount(tokens[np.repeat(told, size)], minlength=len(words))
            docs_here = pa.concat_arrays(ids)
            row = [pa.array([number]), pa.ListArray.from_arrays([0, len(docs_here)], docs_here), pa.array([told.tolist()]), *(pa.array([x], pa.binary()) for x in (plain(size), squeeze(words), plain(tokens), plain(seen)))]
            ids, train, sizes, hashes, held = [], [], [], [], 0
            number += 1
            return pa.RecordBatch.from_arrays(row, names=names)

        for batch in batches:
            for first, raw, offsets in rawtext.chunks(batch.column("text")):
                found = rawtext.words(raw, offsets)
                part = batch.slice(first, len(found.count))
                ids.append(part.column("doc_id"))
                train.append(part.column("train").to_numpy(zero_copy_only=False).astype(bool))
                sizes.append(found.count + 1)
                hashes.append(np.insert(found.hash, np.cumsum(found.count), END))
                held += len(hashes[-1])
                if held >= BLOCK:
                    yield flush()
        if held:
            yield flush()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "train").mapInArrow(read, f"block long, doc_ids array<{kind}>, train array<boolean>, sizes binary, words binary, tokens binary, seen binary")


@dataclass
class Numbering:
    """Numbers of the known words; 0 stands for every unknown one."""

    start: np.ndarray  #: first number of each step of words with one count
    count: np.ndarray  #: that count
    before: np.ndarray  #: training tokens of all words before the step
    offset: np.ndarray  #: known words in the buckets before each bucket
    words: int  #: known words
    tokens: int  #: training tokens

    @classmethod
    def of(cls, steps: list[tuple[int, np.ndarray, np.ndarray]], buckets: int) -> Numbering:
        """From each bucket's counts, falling, and how many words have each."""
        steps = sorted(steps, key=lambda step: step[0])
        held = np.zeros(buckets, np.int64)
        for bucket, _, many in steps:
            held[bucket] = many.sum()
        count = np.concatenate([[0], *(count for _, count, _ in steps)]).astype(np.int64)
        many = np.concatenate([[1], *(many for _, _, many in steps)]).astype(np.int64)
        end, told = np.cumsum(many), np.cumsum(many * count)
        return cls(end - many, count, told - many * count, np.cumsum(held) - held, int(held.sum()), int(told[-1]))

    @property
    def bits(self) -> int:
        return max(1, self.words.bit_length())

    def counts(self, numbers: np.ndarray) -> np.ndarray:
        return self.count[np.searchsorted(self.start, numbers, "right") - 1]

    def part(self, context: np.ndarray, follower: np.ndarray) -> np.ndarray:
        """Bucket of each pair: ranges of equal weight, so a frequent context is cut between its followers."""
        step = np.searchsorted(self.start, context, "right") - 1
        at = self.before[step] + (context - self.start[step] + follower / (self.words + 1)) * self.count[step]
        return np.minimum(at * (len(self.offset) / max(self.tokens, 1)), len(self.offset) - 1).astype(np.int64)

    def split(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Context and follower of each pair code."""
        return (pairs >> np.uint64(self.bits)).astype(np.int64), (pairs & np.uint64((1 << self.bits) - 1)).astype(np.int64)

    def of_block(self, answers: pa.Table) -> np.ndarray:
        """Numbers of a block's words, from their places in the buckets."""
        out = [np.zeros(0, np.int64)]
        for bucket, places in sorted(zip(answers.column("bucket").to_pylist(), answers.column("places").to_pylist())):
            place = unplain(places)
            out.append(np.where(place > 0, place + self.offset[bucket], 0))
        return np.concatenate(out)

    def pairs(self, sizes: np.ndarray, numbers: np.ndarray, end: int) -> np.ndarray:
        """Code of each token and the one before it; the end token comes before a first word."""
        before = np.empty_like(numbers)
        before[1:] = numbers[:-1]
        before[np.cumsum(sizes) - sizes] = end
        return (before.astype(np.uint64) << np.uint64(self.bits)) | numbers.astype(np.uint64)

    def known(self, pairs: np.ndarray) -> np.ndarray:
        context, follower = self.split(pairs)
        return (context > 0) & (follower > 0)


def count_words(table: pa.Table) -> pa.Table:
    """Adds up one bucket of words.

    A row per block has the place of each word asked, from frequent to rare and
    from 1, or 0 if it is unknown; one row (block null) has the steps of the counts.
    """
    own = [expand(k) for k in table.column("keys").to_pylist()]
    distinct, totals, _ = packed.answer(table)
    order = np.argsort(-totals, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(1, len(order) + 1)
    place[totals == 0] = 0
    counts, many = np.unique(totals[totals > 0], return_counts=True)
    rows = len(own)
    return pa.table(
        {
            "bucket": pa.array([table.column("bucket")[0].as_py()] * (rows + 1), pa.int64()),
            "block": pa.array([*table.column("block").to_pylist(), None], pa.int64()),
            "places": pa.array([*(plain(place[np.searchsorted(distinct, k)]) for k in own), None], pa.binary()),
            "steps": pa.array([None] * rows + [squeeze(counts[::-1])], pa.binary()),
            "many": pa.array([None] * rows + [squeeze(many[::-1])], pa.binary()),
        }
    )


def good_turing(times: np.ndarray) -> np.ndarray:
    """Share of a count r that is kept, for r up to ``DISCOUNTED``, from how many pairs occur r times.

    Where the counts of counts are too irregular for the estimate, half an
    occurrence is taken off instead.
    """
    k = DISCOUNTED
    keep = 1 - 0.5 / np.arange(1, k + 1)
    if times[: k + 1].all():
        tail = (k + 1) * times[k] / times[0]
        r = np.arange(1, k + 1)
        if tail < 1:
            found = ((r + 1) * times[1 : k + 1] / (r * times[:k]) - tail) / (1 - tail)
            if ((found > 0) & (found < 1)).all():
                keep = found
    return keep


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores every row of ``docs`` (doc_id, text, train) with a model of the rows marked ``train``.

    Returns doc_id, train, n_tokens, n_known, train_tokens, base_score (the
    chance of the words on their own, with one added to every count) and score,
    both as log10.
    """
    spark = docs.sparkSession
    files = RoundFiles(spark)
    buckets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    blocks = files.write(read_blocks(docs))

    # Words: a bucket holds a range of hashes.
    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own = expand(row["words"])
                yield packed.ask(row["block"], own, unplain(row["seen"]), (own >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), buckets)

    asked = blocks.select("block", "words", "seen").mapInArrow(ask_words, packed.ASKED)
    words = files.write(asked.groupBy("bucket").applyInArrow(count_words, "bucket long, block long, places binary, steps binary, many binary"))
    steps = [(row.bucket, expand(row.steps), expand(row.many)) for row in words.filter("block is null").select("bucket", "steps", "many").collect()]
    once = sum(int(many[count == 1].sum()) for _, count, many in steps)
    numbering = Numbering.of(steps, buckets)
    n = numbering.tokens
    new = min(0.5, max(once, 1) / n) if n else 1.0

    def pairs_in(row: dict, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Number of each token of a block, and its pair with the token before."""
        own = numbering.of_block(answers)
        numbers = own[unplain(row["tokens"])]
        end = own[np.searchsorted(expand(row["words"]), END)]  # every text has one
        return numbers, numbering.pairs(unplain(row["sizes"]), numbers, end)

    def ask_pairs(key: tuple, own: pa.Table, answers: pa.Table) -> pa.Table:
        row = own.to_pylist()[0]
        distinct, place = np.unique(pairs_in(row, answers)[1], return_inverse=True)
        told = np.repeat(np.array(row["train"], bool), unplain(row["sizes"]))
        seen, known = np.bincount(place[told], minlength=len(distinct)), numbering.known(distinct)
        distinct, seen = distinct[known], seen[known]
        return pa.Table.from_batches([packed.ask(row["block"], distinct, seen, numbering.part(*numbering.split(distinct)), buckets)])

    def count_pairs(table: pa.Table) -> pa.Table:
        """Totals of the pairs each block asks for, and what its contexts' backoff weights are made of.

        The row with block null has this for contexts cut between buckets, and how many pairs occur how often.
        """
        distinct, totals, back = packed.answer(table)
        asked = [np.unique(numbering.split(expand(k))[0]) for k in table.column("keys").to_pylist()]
        context, follower = numbering.split(distinct[totals > 0])
        totals = totals[totals > 0]
        every = np.unique(np.concatenate([context, *asked]))
        place = np.searchsorted(every, context)
        kinds = np.bincount(place * (DISCOUNTED + 1) + np.minimum(totals, DISCOUNTED + 1) - 1, minlength=(DISCOUNTED + 1) * len(every)).reshape(-1, DISCOUNTED + 1)
        below = np.bincount(place, numbering.counts(follower) / max(n, 1), minlength=len(every))
        asked.append(every[numbering.part(every, np.zeros(len(every))) != numbering.part(every, np.full(len(every), numbering.words))])
        at = [np.searchsorted(every, x) for x in asked]
        times = np.bincount(np.minimum(totals, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1 : DISCOUNTED + 2]
        return pa.table(
            {
                "bucket": pa.array([table.column("bucket")[0].as_py()] * len(asked), pa.int64()),
                "block": pa.array([*table.column("block").to_pylist(), None], pa.int64()),
                "counts": pa.array([*back, None], pa.binary()),
                "contexts": pa.array([squeeze(x) for x in asked], pa.binary()),
                "kinds": pa.array([plain(kinds[x].ravel()) for x in at], pa.binary()),
                "below": pa.array([below[x].tobytes() for x in at], pa.binary()),
                "times": pa.array([None] * len(back) + [times.tolist()], pa.list_(pa.int64())),
            }
        )

    places = words.filter("block is not null").select("block", "bucket", "places")
    asked = blocks.select("block", "train", "sizes", "words", "tokens").groupBy("block").cogroup(places.groupBy("block")).applyInArrow(ask_pairs, packed.ASKED)
    pairs = files.write(asked.groupBy("bucket").applyInArrow(count_pairs, "bucket long, block long, counts binary, contexts binary, kinds binary, below binary, times array<long>"))
    cut = pairs.filter("block is null").select("contexts", "kinds", "below", "times").collect()  # at most two contexts a bucket
    keep = good_turing(np.sum([np.zeros(DISCOUNTED + 1), *(row.times for row in cut)], axis=0))
    # What a pair seen r times gives up; above the last discounted count it stays the same amount.
    given = np.arange(1, DISCOUNTED + 1) * (1 - keep)
    given = np.append(given, given[-1])

    def weights(rows: list) -> tuple[np.ndarray, np.ndarray]:
        """Contexts and their backoff weights, from (contexts, kinds, below) of all their parts."""
        contexts = np.concatenate([np.zeros(0, np.int64), *(expand(x[0]).astype(np.int64) for x in rows)])
        free = np.concatenate([np.zeros(0), *(unplain(x[1]).reshape(-1, DISCOUNTED + 1) @ given for x in rows)])
        below = np.concatenate([np.zeros(0), *(np.frombuffer(x[2]) for x in rows)])
        contexts, place = np.unique(contexts, return_inverse=True)
        free, below = (np.bincount(place, x, minlength=len(contexts)) for x in (free, below))
        return contexts, free / np.maximum(numbering.counts(contexts), 1) / np.maximum(1 - below, 1e-12)

    wide, wide_weight = weights([(row.contexts, row.kinds, row.below) for row in cut])

    def evaluate(key: tuple, own: pa.Table, answers: pa.Table) -> pa.Table:
        row = own.to_pylist()[0]
        of_words = answers.filter(pc.is_valid(answers.column("places")))
        of_pairs = answers.filter(pc.is_valid(answers.column("counts"))).sort_by("bucket")
        numbers, codes = pairs_in(row, of_words)
        distinct, place = np.unique(codes, return_inverse=True)
        context, follower = numbering.split(distinct)
        seen, weight = np.zeros(len(distinct), np.int64), np.ones(len(distinct))
        known = numbering.known(distinct)
        seen[known] = np.concatenate([np.zeros(0, np.int64), *map(unplain, of_pairs.column("counts").to_pylist())])
        contexts, found = weights(list(zip(*(of_pairs.column(c).to_pylist() for c in ("contexts", "kinds", "below")))))
        found[np.isin(contexts, wide)] = wide_weight[np.isin(wide, contexts)]
        weight[known] = found[np.searchsorted(contexts, context[known])]
        count = numbering.counts(follower)
        chance = np.where(seen > 0, (seen - given[np.clip(seen, 1, DISCOUNTED + 1) - 1]) / np.maximum(numbering.counts(context), 1), weight * count / max(n, 1))
        with np.errstate(divide="ignore"):
            each = np.log10(np.where(count > 0, (1 - new) * chance, new))[place]
        size, count = unplain(row["sizes"]), count[place]
        first = np.cumsum(size) - size
        return pa.table(
            {
                "doc_id": own.column("doc_ids").combine_chunks().flatten(),
                "train": row["train"],
                "n_tokens": size,
                "n_known": np.add.reduceat((count > 0).astype(np.int64), first),
                "train_tokens": np.full(len(size), n),
                "base_score": np.add.reduceat(np.log10((count + 1) / (n + numbering.words + 1)), first),
                "score": np.add.reduceat(each, first),
            }
        )

    answers = places.unionByName(pairs.filter("block is not null").drop("times"), allowMissingColumns=True)
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = blocks.select("block", "doc_ids", "train", "sizes", "words", "tokens").groupBy("block").cogroup(answers.groupBy("block"))
    out = files.write(scored.applyInArrow(evaluate, f"doc_id {kind}, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
    files.release()
    return out


def corpus_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document; a seventh of them is held out of training."""
    held_out = remainder("doc_id", 7) == 2
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", (~held_out).alias("train"))
    return score_texts(docs).select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
