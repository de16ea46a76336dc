"""Benchmark search against a direct word-by-word search."""

import random
import re

from loamspark.llm.decontaminate import benchmark_passages, find_passages
from tests.conftest import write_tables

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def direct(text, items, window=10):
    own, hit, named = split(text), set(), set()
    for item, other in items:
        other = split(other)
        size = min(window, len(other))
        for k in range(len(other) - size + 1 if other else 0):
            for i in range(len(own) - size + 1):
                if own[i : i + size] == other[k : k + size]:
                    hit.update(range(i, i + size))
                    if item is not None:
                        named.add(str(item))
    return len(own), len(hit), sorted(named)


def made_up(seed=3):
    rng = random.Random(seed)
    vocabulary = ["ab", "Ab", "été", "x9", "c", "dd", "É", "mot"]
    line = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))
    items = [(i, line(n)) for i, n in enumerate([3, 1, 12, 25, 10, 9, 40])] + [(7, None), (8, ""), (None, line(11)), (9, "..."), (2, line(14))]
    docs = [(i, line(rng.choice([0, 2, 9, 30, 700]))) for i in range(40)]
    docs += [(100 + i, line(5) + text + line(300)) for i, (_, text) in enumerate(items) if text]
    return docs + [(200, None), (201, ""), (5, docs[5][1])], items


def test_matches_direct_search(spark):
    docs, items = made_up()
    found = find_passages(
        spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, contamination int"),
        spark.createDataFrame(items, "item_id long, text string"),
    ).collect()
    assert len(found) == len(docs)
    got = sorted((r.doc_id, r.contamination.n_words, sum(b - a for a, b in zip(r.contamination.hit_spans[::2], r.contamination.hit_spans[1::2])), r.contamination.item_ids) for r in found)
    assert got == sorted((i, *direct(t, items)) for i, t in docs)
    assert any(x[2] for x in got) and not all(x[2] for x in got)


def test_blocks_of_the_benchmark_add_up(spark, monkeypatch):
    docs, items = made_up(5)
    monkeypatch.setattr("loamspark.llm.decontaminate.BLOCK_BYTES", 200)
    found = find_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = sorted((r.doc_id, sum(b - a for a, b in zip(r.contamination.hit_spans[::2], r.contamination.hit_spans[1::2])), r.contamination.item_ids) for r in found.collect())
    assert got == sorted((i, *direct(t, items)[1:]) for i, t in docs)


def test_empty_tables(spark, scratch):
    write_tables(spark, scratch, {"documents": ([], "doc_id long, text string"), "benchmark": ([], "item_id long, text string")})
    assert benchmark_passages(spark, scratch).count() == 0
