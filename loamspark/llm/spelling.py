"""Groups of words that are one letter apart, each led by its most frequent spelling.

Two words are near if one letter inserted, deleted or replaced turns one into
the other.  One edit can break only one of two pairs of letters that don't
overlap, so every word is looked up by two such pairs, its pivots.  They are
chosen among its rarest letter pairs, where dynamic programming finds the two
that the fewest words hold.  Words are indexed by all of their rarest letter
pairs.  Whichever word of a near pair has the rarer ones finds the other.

A pivot that survives the edit also fixes its place: the edit lies behind it, and
both words are equal up to its end, or before it, and they are equal from its
start on.  These equal parts are the keys that words meet by, together with the
letter at the other end of the word.  An edit of that letter leaves all the
others, so words also meet by what they are without their first or last letter.
The join then verifies the distance itself.

Defined cases: a null text has no words; repeated rows count each time; of equally
frequent near words the first in code-point order leads; an empty table gives no
rows.  Other columns are ignored.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamspark.session import RoundFiles

#: Letters of a word, and the fewest it has.
LETTERS, MIN_LETTERS = "A-Za-zÀ-ÿ", 5
#: Times that a word occurs, at least.
MIN_COUNT = 3
#: How many times as frequent as a word its leading spelling must be.
LEADS_BY = 2
#: Edits allowed between near words; one pivot more than edits is needed.
EDITS = 1


def words_of(docs: DataFrame) -> DataFrame:
    """(doc_id, word): every occurrence of a word of ``docs`` (doc_id, text), with A-Z in lower case."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(f"[{LETTERS}]{{{MIN_LETTERS},}}"), F.lit(0))).alias("word"))


def count_words(occurrences: DataFrame) -> DataFrame:
    """(word, n) of all words that are long and frequent enough."""
    long_enough = occurrences.filter(F.char_length("word") >= MIN_LETTERS)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= MIN_COUNT)


def pivots(pairs: list[tuple[int, int]]) -> list[int]:
    """Places of the ``EDITS`` + 1 letter pairs that don't overlap and cost least; ``pairs`` holds (place, cost) by place."""
    best = [[(0, ())] + [(float("inf"), ())] * (EDITS + 1)]  # cheapest choice of 0, 1, ... among the first pairs
    for i, (place, cost) in enumerate(pairs):
        free = i
        while free and pairs[free - 1][0] > place - 2:
            free -= 1
        with_it = [(best[free][k][0] + cost, (*best[free][k][1], place)) for k in range(EDITS + 1)]
        best.append([best[i][0], *(min(old, new) for old, new in zip(best[i][1:], with_it))])
    return list(best[-1][-1][1])


def rare_pairs(word: str, words_with: dict[str, int]) -> list[tuple[int, int]]:
    """(place, words that hold it) of the rarest letter pairs, by place: enough that ``EDITS`` edits leave two apart."""
    ranked = sorted((words_with[word[i : i + 2]], word[i : i + 2], i) for i in range(len(word) - 1))
    last = ranked[min(2 * EDITS, len(ranked) - 1)][:2]
    return sorted((i, cost) for cost, pair, i in ranked if (cost, pair) <= last)


def odd_letters(word: str) -> int:
    """One bit for each letter that ``word`` has an odd number of times; an edit changes two of them at most."""
    bits = 0
    for letter in word:
        bits ^= 1 << ord(letter) % 63
    return bits


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for every pair of near words in ``words`` (word, n), both ways."""
    place = F.explode(F.sequence(F.lit(1), F.char_length("word") - 1))
    pairs = words.select("word", place.alias("i")).select(F.expr("substring(word, i, 2)").alias("pair")).groupBy("pair").count()
    words_with = {row.pair: row["count"] for row in pairs.collect()}  # at most the square of the alphabet

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for word, n in zip(batch["word"], batch["n"]):
                rare = rare_pairs(word, words_with)
                chosen = set(pivots(rare))
                letters = odd_letters(word)
                for i, _ in rare:
                    rows += [(word, n, letters, i in chosen, f"{word[: i + 2]}>{word[-1]}"), (word, n, letters, i in chosen, f"{word[0]}<{word[i:]}")]
                rows += [(word, n, letters, True, key) for key in (f"{word}|", f"{word[:-1]}|", f"|{word}", f"|{word[1:]}")]
            yield pd.DataFrame(rows, columns=["word", "n", "letters", "pivot", "key"])

    files = RoundFiles(words.sparkSession)
    listed = files.write(words.mapInPandas(keys, "word string, n long, letters long, pivot boolean, key string"))
    asked = listed.filter("pivot").select("key", F.col("word").alias("one"), F.col("n").alias("one_n"), F.col("letters").alias("one_letters"))
    alike = F.bit_count(F.col("one_letters").bitwiseXOR(F.col("letters"))) <= 2 * EDITS
    one_edit = alike & (F.abs(F.char_length("one") - F.char_length("word")) <= EDITS) & (F.levenshtein("one", "word", EDITS) == EDITS)
    found = files.write(asked.join(listed, "key").filter(one_edit).select("one", "one_n", "word", "n"))
    both = found.union(found.select("word", "n", "one", "one_n")).toDF("word", "n", "near", "near_n").select("word", "near", "near_n")
    out = files.write(both.distinct())
    files.release()
    return out


def spelling_groups(occurrences: DataFrame) -> DataFrame:
    """Every word of ``occurrences`` (word, one row for each time it occurs) with its leading spelling.

    Returns word, form (its most frequent near word, if that is LEADS_BY times as
    frequent), root (the last form of the chain from the word on; the word itself
    without a form), n, n_near and form_n.
    """
    files = RoundFiles(occurrences.sparkSession)
    words = files.write(count_words(occurrences))
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    leads = -F.col("best.less") >= LEADS_BY * F.col("n")
    formed = words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(leads, F.col("best.near")).alias("form"), F.when(leads, -F.col("best.less")).alias("form_n"))
    formed = files.write(formed)
    # Forms grow more frequent along a chain, so it ends; each round doubles the steps taken.
    steps, moved = files.write_counting(formed.filter("form is not null").select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), F.col("moved"))
    while moved:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps, moved = files.write_counting(steps.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), F.col("moved"))
    out = files.write(formed.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
    files.release()
    return out


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Words of the documents with their near words and leading spellings."""
    return spelling_groups(words_of(spark.read.parquet(f"{folder}/documents.parquet")))
