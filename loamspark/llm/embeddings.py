"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming search.

A rotation is learned on a bounded sample so that the signs of the rotated
vectors are balanced and close to them; the signs are each vector's binary
code.  The code is cut into short keys, one table per key, and each vector is
stored under its key and under all keys one bit away.  Two vectors meet if some
key differs in at most one bit.  Keys get longer with the number of vectors, and
longer keys agree less often, so tables from further rotations are added until
trial pairs at the least cosine of a link meet as often as wanted.  Vectors that
meet nobody with a close whole code drop out; the others are compared by the
cosine of the original vectors in double precision.  Pairs that several tables
find count only in the first.

Within a table, links are counted and chained in the task that finds them, so no
list of pairs is ever written.  Keys shared by many vectors are cut into blocks,
and each pair of blocks is one unit of work.  Equal vectors are compared once.

Defined cases: null, zero and non-finite vectors link with nothing; vectors of
different lengths do not link with each other; repeated ids count as separate
vectors of one id; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamspark.llm.components import components
from loamspark.session import materialize

#: Vectors the rotation is learned on, and rounds of learning.
SAMPLE, ROUNDS = 20_000, 40
#: Least cosine of a link, share of code bits in which linked vectors may always differ, vectors compared as one block.
COSINE, APART, BLOCK = 0.9, 0.33, 4096
#: Share of the pairs at the least cosine that must meet, pairs tried, and tables after which shorter keys are taken instead.
RECALL, TRIALS, TABLES = 0.98, 4000, 32
#: Up to so many distinct vectors, too few to learn from, all are compared.
FEW = 256


def learn_rotation(x: np.ndarray, rounds: int = ROUNDS, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Mean and rotation whose signs are the binary code of unit vectors."""
    mean = x.mean(axis=0)
    _, axes = np.linalg.eigh(np.atleast_2d(np.cov((x - mean).T)) if len(x) > 1 else np.eye(x.shape[1]))
    v = (x - mean) @ axes
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(x.shape[1],) * 2))[0]
    for _ in range(rounds):  # codes for the rotation, then the rotation for the codes
        u, _, w = np.linalg.svd(v.T @ np.where(v @ turn > 0, 1.0, -1.0))
        turn = u @ w
    return mean, axes @ turn


@dataclass
class Codes:
    """Keys and whole codes of unit vectors of one length."""

    mean: np.ndarray
    turn: np.ndarray  #: rotations side by side
    columns: np.ndarray  #: columns of ``turn`` that make up the key of each table
    whole: int  #: leading columns of ``turn`` that make up the whole code
    apart: float = 0  #: bits in which the whole codes of linked vectors may differ

    def keys(self, unit: np.ndarray) -> np.ndarray:
        signs = (unit - self.mean) @ self.turn > 0
        return signs[:, self.columns] @ (1 << np.arange(self.columns.shape[1])).astype(np.int64)

    def words(self, unit: np.ndarray) -> np.ndarray:
        """Whole codes as rows of 64-bit words."""
        signs = np.packbits((unit - self.mean) @ self.turn[:, : self.whole] > 0, axis=1)
        return np.pad(signs, ((0, 0), (0, -signs.shape[1] % 8))).view(np.uint64)


def trial_pairs(x: np.ndarray, cosine: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """Vectors of ``x`` with partners at ``cosine``: towards other vectors of ``x``, and in random directions."""
    rng = np.random.default_rng(7)
    x = x[:TRIALS]
    pairs = []
    for across in (x[rng.permutation(len(x))] * rng.choice([-1, 1], (len(x), 1)), rng.normal(size=x.shape)):
        across = across - (across * x).sum(axis=1)[:, None] * x
        length = np.linalg.norm(across, axis=1)
        some = length > 1e-6  # nothing is left of a vector's own direction
        pairs.append((x[some], cosine * x[some] + np.sqrt(max(0.0, 1 - cosine**2)) * across[some] / length[some, None]))
    return [pair for pair in pairs if len(pair[0])]


def learn_codes(x: np.ndarray, bits: int, cosine: float) -> Codes:
    """Codes with keys of ``bits`` bits, or fewer, under which enough pairs at ``cosine`` meet."""
    size, pairs, turns = x.shape[1], trial_pairs(x, cosine), []
    for width in range(min(bits, size), 0, -1):  # keys of one bit always meet
        each = size // width
        missed, columns = [np.ones(len(own), bool) for own, _ in pairs], np.zeros((0, width), int)
        while len(columns) < max(TABLES, each):
            used = len(columns) // each
            if used == len(turns):
                mean, turn = learn_rotation(x, seed=5 + used)
                turns.append(turn)
            new = Codes(mean, turns[used], np.arange(each * width).reshape(each, width), size)
            apart = [new.keys(own) ^ new.keys(other) for own, other in pairs]
            for table in range(each):
                missed = [m & (a[:, table] & (a[:, table] - 1) != 0) for m, a in zip(missed, apart)]
                columns = np.vstack([columns, used * size + new.columns[table]])
                if len(columns) >= each and all(m.mean() <= 1 - RECALL for m in missed):
                    while len(turns) * size < 64:  # short codes tell too little
                        turns.append(learn_rotation(x, seed=5 + len(turns))[1])
                    codes = Codes(mean, np.hstack(turns), columns, size * -(-64 // size))
                    differ = [np.bitwise_count(codes.words(own) ^ codes.words(other)).sum(axis=1, dtype=int) for own, other in pairs]
                    codes.apart = max([APART * codes.whole, *(np.quantile(d, 0.999) for d in differ)])
                    return codes
    raise AssertionError("keys of one bit always meet")


def _chain(linked: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Smallest label reachable through ``linked`` (rows by columns); the rows are among the columns."""
    rows, cols = np.nonzero(linked)
    while True:
        top = np.full(linked.shape[0], np.iinfo(np.int64).max)
        np.minimum.at(top, rows, low[cols])
        new = low.copy()
        np.minimum.at(new, cols, top[rows])
        if (new == low).all():
            return low
        low = new


def key_bits(count: int) -> int:
    """Bits of a key for so many vectors: about sixteen share one."""
    return int(np.clip(np.log2(max(count, 1)) - 4, 6, 16))


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Adds n_links and component to ``vectors`` (vec_id, embedding); see the module for odd vectors."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    norm = F.sqrt(F.aggregate(x, F.lit(0.0), lambda a, v: a + v * v))
    usable = (norm > 0) & (norm < float("inf"))
    rows = vectors.select("vec_id", F.when(usable, F.zip_with(x, F.array_repeat(norm, F.size(x)), lambda v, n: v / n)).alias("unit"))
    sizes = sorted(r["size"] for r in rows.select(F.size("unit").alias("size")).filter("size > 0").distinct().collect())
    if not sizes:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component"))
    reps = reduce(DataFrame.union, (link_distinct(rows.filter(F.size("unit") == size), cosine) for size in sizes))
    return rows.join(reps, "unit", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component"))


def link_distinct(rows: DataFrame, cosine: float) -> DataFrame:
    """Distinct vectors of ``rows`` (vec_id, unit), all of one length, with n_links and component."""
    distinct = materialize(rows.groupBy("unit").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")))
    count = distinct.count()
    if count == 1:
        return distinct.select("unit", (F.col("copies") - 1).alias("n_links"), F.col("rep").alias("component"))
    if count > FEW:
        sample = distinct.orderBy(F.xxhash64("rep")).limit(SAMPLE).select("unit").toPandas()["unit"]
        codes = learn_codes(np.stack(sample), key_bits(count), cosine)
    else:  # one key of no bits, where all meet
        size = distinct.select(F.size("unit")).first()[0]
        codes = Codes(np.zeros(size), np.eye(size), np.zeros((1, 0), int), size, size)
    tables, bits = codes.columns.shape
    weights = (1 << np.arange(bits)).astype(np.int64)

    def blocks(pdf: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows that ask and rows that answer in each block of each key; ``pdf`` is sorted by block."""
        place, asks = pdf[["tab", "key", "i", "j"]].to_numpy(), pdf["asks"].to_numpy()
        edge = np.flatnonzero((place[1:] != place[:-1]).any(axis=1)) + 1
        for a, b in zip([0, *edge], [*edge, len(pdf)]):
            ask, answer = a + np.flatnonzero(asks[a:b]), a + np.flatnonzero(~asks[a:b])
            if len(ask) and len(answer):
                yield ask, answer

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector under its key of every table (near = false) and the keys one bit away."""
        for batch in batches:
            if not len(batch):
                continue
            unit = np.stack(batch.column("unit").to_numpy(zero_copy_only=False))
            own = codes.keys(unit)
            near = np.concatenate([own[:, :, None], own[:, :, None] ^ weights], axis=2)
            row, table, flip = (i.ravel() for i in np.indices(near.shape))
            code = pa.array([x.tobytes() for x in codes.words(unit)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(table), pa.array(near.ravel()), pa.array(flip > 0), batch.column("rep").take(pa.array(row)), code.take(pa.array(row))],
                names=["tab", "key", "near", "rep", "code"],
            )

    stored = distinct.mapInArrow(store, "tab long, key long, near boolean, rep long, code binary")
    # A key only matters where a vector meets another one; large keys are cut into blocks.
    sizes = stored.groupBy("tab", "key").agg(F.count("*").alias("n"), F.count_if(~F.col("near")).alias("own")).filter("n > 1 and own > 0")
    cuts = F.ceil(F.col("n") / BLOCK).cast("int")
    met = stored.join(sizes.select("tab", "key", cuts.alias("cuts")), ["tab", "key"])
    part = F.pmod(F.xxhash64("rep"), F.col("cuts"))
    others = F.sequence(F.lit(0).cast("long"), F.col("cuts").cast("long") - 1)
    asked = met.filter("not near").select("tab", "key", "rep", "code", F.lit(True).alias("asks"), part.alias("i"), F.explode(others).alias("j"))
    answers = met.select("tab", "key", "rep", "code", F.lit(False).alias("asks"), F.explode(others).alias("i"), part.alias("j"))
    # Small keys share a task: a group holds all blocks that hash to it.
    groups = max(1, count * tables // 2000)
    work = asked.union(answers).withColumn("unit_of_work", F.pmod(F.xxhash64("tab", "key", "i", "j"), F.lit(groups)))

    def screen(pdf: pd.DataFrame) -> pd.DataFrame:
        """Rows that meet a whole code close to their own."""
        pdf = pdf.sort_values(["tab", "key", "i", "j"], ignore_index=True)
        code = np.frombuffer(b"".join(pdf["code"]), np.uint64).reshape(len(pdf), -1)
        rep, keep = pdf["rep"].to_numpy(), np.zeros(len(pdf), bool)
        for ask, answer in blocks(pdf):
            apart = np.zeros((len(ask), len(answer)), np.uint16)
            for word in code.T:
                apart += np.bitwise_count(word[ask][:, None] ^ word[answer])
            close = (apart <= codes.apart) & (rep[ask][:, None] != rep[answer])
            keep[ask], keep[answer] = close.any(axis=1), close.any(axis=0)
        return pdf[keep].drop(columns="code")

    kind = "tab long, key long, rep long, asks boolean, i long, j long, unit_of_work long"
    work = materialize(work.select("tab", "key", "rep", "code", "asks", F.col("i").cast("long"), F.col("j").cast("long"), "unit_of_work").groupBy("unit_of_work").applyInPandas(screen, kind)).join(distinct, "rep")

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["tab", "key", "i", "j"], ignore_index=True)
        unit, rep, copies, table = np.stack(pdf["unit"]), pdf["rep"].to_numpy(), pdf["copies"].to_numpy(), pdf["tab"].to_numpy()
        own = codes.keys(unit)
        nodes, links, lows = [], [], []
        for ask, all_ in blocks(pdf):
            linked = (unit[ask] @ unit[all_].T >= cosine) & (rep[ask][:, None] != rep[all_])
            if not linked.any():
                continue
            whole = linked.copy()
            for earlier in range(table[ask[0]]):  # met before: at most one bit apart in an earlier table
                apart = own[ask, earlier][:, None] ^ own[all_, earlier]
                linked &= (apart & (apart - 1)) != 0
            low = _chain(whole, np.minimum(rep[all_], np.where(whole, rep[ask][:, None], np.iinfo(np.int64).max).min(axis=0)))
            top = np.where(whole, low, np.iinfo(np.int64).max).min(axis=1)
            nodes += [rep[ask], rep[all_]]
            links += [linked @ copies[all_], np.zeros(len(all_), np.int64)]
            lows += [np.minimum(top, rep[ask]), low]
        if not nodes:
            return pd.DataFrame({"rep": [], "links": [], "low": []})
        out = pd.DataFrame({"rep": np.concatenate(nodes), "links": np.concatenate(links), "low": np.concatenate(lows)})
        return out[(out["links"] > 0) | (out["low"] != out["rep"])]

    found = materialize(work.groupBy("unit_of_work").applyInPandas(compare, "rep long, links long, low long").groupBy("rep", "low").agg(F.sum("links").alias("links")))
    classes = components(found.select(F.col("rep").alias("a"), F.col("low").alias("b")))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    reps = distinct.join(links, "rep", "left").join(classes, F.col("rep") == F.col("node"), "left")
    return reps.select("unit", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "rep").alias("component"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding; the smallest id of a component is kept."""
    linked = link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding"))
    return linked.select("vec_id", "n_links", F.col("component").alias("component_id"), (F.col("vec_id") == F.col("component")).alias("kept"))
