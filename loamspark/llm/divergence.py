"""How far the sources of each language drift apart in their use of words.

Every (language, source) group and every whole language gives each common term a
share of its words, smoothed so that an unseen term keeps a small one.  Shares
are whole numbers of billionths, so results are exact on any cluster.  Two
sources differ by the sum over all common terms of the distance of their shares.

A group is a sorted array of term ids with their counts, cut into ranges of ids.
Each unordered pair of sources is a task of its own for each range: it brings
the two arrays together, finds the terms of the shorter in the longer one by
binary search, and prices the terms that both have and that only one has.  Terms
that neither has all cost the same and are added by their number.

Defined cases: null text, language and source count as empty strings; a group
without common terms still takes part; a language with one source has no pairs;
without common terms every distance is 0; repeated rows count each time; an
empty table gives no rows.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loamspark.llm import rawtext
from loamspark.llm.batches import small_batches
from loamspark.session import RoundFiles

#: Documents of a language that a common term occurs in, at least.
MIN_DOCUMENTS = 30
#: Added to every count, so that unseen terms keep a share.
SMOOTHING = 5
#: Shares are counted in these parts.
PARTS = 1_000_000_000
#: Terms listed for each group.
TOP_TERMS = 50
#: Terms of one range of ids that a pair task holds of either group.
RANGE_TERMS = 1 << 18
#: Distinct terms that a task gathers before it passes their counts on.
GATHERED = 400_000


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, n, in_docs) added up over many documents of one task."""
    waiting: list[pa.Table] = []

    def added_up() -> pa.Table:
        whole = pa.concat_tables(waiting).group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ("in_docs", "sum")])
        return whole.select(["lang", "source", "term", "n_sum", "in_docs_sum"]).rename_columns(["lang", "source", "term", "n", "in_docs"])

    for batch in batches:
        first: dict[tuple, int] = {}  # the first row of each group stands for it
        group = np.array([first.setdefault(own, i) for i, own in enumerate(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist()))])
        for at, raw, offsets in rawtext.chunks(batch.column("text")):
            found = rawtext.words(raw, offsets, rawtext.LETTER_TERMS)
            own = group[at + found.doc]
            by = np.lexsort((found.doc, found.hash, own))
            own, term, doc = own[by], found.hash[by], found.doc[by]
            fresh = np.ones(len(by), bool)
            fresh[1:] = (own[1:] != own[:-1]) | (term[1:] != term[:-1])
            in_new_doc = fresh.copy()
            in_new_doc[1:] |= doc[1:] != doc[:-1]
            head = np.flatnonzero(fresh)
            if not len(head):
                continue
            waiting.append(pa.table({
                "lang": batch.column("lang").take(pa.array(own[head])),
                "source": batch.column("source").take(pa.array(own[head])),
                "term": rawtext.slices(raw, found.start[by[head]], found.end[by[head]]),
                "n": np.diff(np.append(head, len(by))),
                "in_docs": np.add.reduceat(in_new_doc.astype(np.int64), head),
            }))
        if sum(map(len, waiting)) > 4 * GATHERED:
            waiting = [added_up()]
            if len(waiting[0]) > GATHERED:
                yield from waiting[0].to_batches(max_chunksize=50_000)
                waiting = []
    if waiting:
        yield from added_up().to_batches(max_chunksize=50_000)


def billionths(count: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(PARTS * count / total), exact for counts up to 10**14."""
    first, rest = np.divmod(np.asarray(count, np.int64) * 31_250, total)
    return 1 + first * 32_000 + rest * 32_000 // total


def merge_pair(one: pa.Table, other: pa.Table) -> pa.Table:
    """One range of terms of two groups: the distance over terms that either has, and their number."""
    size = {}
    for table in (one, other):
        if len(table):
            size = {c: table.column(c)[0].as_py() for c in ("lang", "a", "b", "part", "n_a", "n_b", "terms")}

    def arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        if not len(table):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return tuple(table.column(c).combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in ("ids", "counts"))

    (ids, n), (other_ids, m) = arrays(one), arrays(other)
    total, other_total = (size[c] + SMOOTHING * size["terms"] for c in ("n_a", "n_b"))
    p, q = billionths(n + SMOOTHING, total), billionths(m + SMOOTHING, other_total)
    unseen_p, unseen_q = billionths(SMOOTHING, total), billionths(SMOOTHING, other_total)
    if len(ids) > len(other_ids):
        ids, p, unseen_p, other_ids, q, unseen_q = other_ids, q, unseen_q, ids, p, unseen_p
    at = np.searchsorted(other_ids, ids)
    both = np.zeros(len(ids), bool)
    inside = at < len(other_ids)
    both[inside] = other_ids[at[inside]] == ids[inside]
    alone = np.ones(len(other_ids), bool)
    alone[at[both]] = False
    value = np.abs(p[both] - q[at[both]]).sum() + np.abs(p[~both] - unseen_q).sum() + np.abs(q[alone] - unseen_p).sum()
    return pa.table({"lang": [size["lang"]], "a": [size["a"]], "b": [size["b"]], "priced": [int(value)], "seen": [len(ids) + int(alone.sum())]})


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term as an exact whole number of billionths."""
    wide = "decimal(24,0)"
    return 1 + F.call_function("div", F.lit(PARTS).cast("decimal(10,0)") * (count + SMOOTHING).cast(wide), (total + SMOOTHING * terms).cast(wide))


def compare_sources(docs: DataFrame) -> DataFrame:
    """Distances between the sources of each language, and each source's overused terms.

    Takes text, lang and source.  Returns lang, source, part, item, value and
    rank: in part ``pair`` the item is another source of the language and the
    value their distance; in part ``term`` it is a term that the source uses more
    than its language does, with the excess, for the TOP_TERMS largest.
    """
    files = RoundFiles(docs.sparkSession)
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    with small_batches(docs.sparkSession):
        counts = docs.mapInArrow(count_terms, "lang string, source string, term string, n long, in_docs long").repartition("lang", "term")
        counts = counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("in_docs").alias("in_docs"))
        term = Window.partitionBy("lang", "term")
        kept = counts.withColumns({"in_docs": F.sum("in_docs").over(term), "in_lang": F.sum("n").over(term)}).filter(F.col("in_docs") >= MIN_DOCUMENTS)
        kept = files.write(kept.select("lang", "source", "term", "n", "in_lang"))

    of_lang = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_n"))
    groups = docs.select("lang", "source").distinct().join(kept.groupBy("lang", "source").agg(F.sum("n").alias("group_n")), ["lang", "source"], "left")
    groups = files.write(groups.join(of_lang, "lang", "left").na.fill(0))
    ranges = 1 + (groups.agg(F.max("terms")).first()[0] or 0) // RANGE_TERMS

    one = groups.select("lang", F.col("source").alias("a"), F.col("group_n").alias("n_a"), "terms")
    other = groups.select("lang", F.col("source").alias("b"), F.col("group_n").alias("n_b"))
    pairs = files.write(one.join(other, "lang").filter("a < b"))
    entry = F.struct(F.xxhash64("term").alias("id"), "n")
    sets = kept.groupBy("lang", "source", F.pmod(F.xxhash64("term"), F.lit(ranges)).alias("part")).agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    sets = files.write(sets.select("lang", "source", "part", F.col("entries.id").alias("ids"), F.col("entries.n").alias("counts")))
    sides = (pairs.join(sets.withColumnRenamed("source", side), ["lang", side]) for side in ("a", "b"))
    left, right = (side.toDF(*side.columns).groupBy("lang", "a", "b", "part") for side in sides)
    merged = left.cogroup(right).applyInArrow(merge_pair, "lang string, a string, b string, priced long, seen long")
    merged = merged.groupBy("lang", "a", "b").agg(F.sum("priced").alias("priced"), F.sum("seen").alias("seen"))

    unseen = F.abs(share(F.lit(0), F.col("n_a"), F.col("terms")) - share(F.lit(0), F.col("n_b"), F.col("terms")))
    distance = F.when(F.col("terms") == 0, 0).otherwise(F.coalesce("priced", F.lit(0)) + (F.col("terms") - F.coalesce("seen", F.lit(0))) * unseen)
    priced = pairs.join(merged, ["lang", "a", "b"], "left").withColumn("value", distance.cast("long"))
    apart = priced.select("lang", F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("x"), "value")
    apart = apart.select("lang", "x.source", F.lit("pair").alias("part"), "x.item", "value")

    excess = share(F.col("n"), F.col("group_n"), F.col("terms")) - share(F.col("in_lang"), F.col("lang_n"), F.col("terms"))
    terms = kept.join(groups, ["lang", "source"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), excess.cast("long").alias("value")).filter("value > 0")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = terms.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= TOP_TERMS)
    out = files.write(apart.withColumn("rank", F.row_number().over(order)).unionByName(terms))
    files.release()
    return out


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of the documents, and the terms that set each apart."""
    return compare_sources(spark.read.parquet(f"{folder}/documents.parquet"))
