"""Differencing against its own rules: whole groups, near equal bytes, gapless slots."""

import random
from collections import defaultdict

from loamspark.llm import shards


def test_difference_beats_dealing_in_turn():
    rng = random.Random(1)
    sizes = [rng.randint(1, 10_000) for _ in range(400)]
    placed = shards.difference([[0, 0, 0, s] for s in sizes])
    sums = [0] * 4
    for size, part in zip(sizes, placed):
        sums[part[-1]] += size
        assert sorted(part) == [0, 1, 2, 3]
    assert sum(sums) == sum(sizes) and max(sums) - min(sums) < 100


def test_classic_example():
    # 8, 7, 6, 5, 4 in two parts: differencing ends with a difference of 2.
    placed = shards.difference([[0, s] for s in (8, 7, 6, 5, 4)])
    sums = [0, 0]
    for size, part in zip((8, 7, 6, 5, 4), placed):
        sums[part[1]] += size
    assert abs(sums[0] - sums[1]) == 2


def test_documents(spark, monkeypatch):
    monkeypatch.setattr(shards, "BUCKET", 30)  # several levels
    rng = random.Random(2)
    texts = ["word " * rng.randint(0, 300) + str(i % 170) for i in range(500)] + ["copied text"] * 300 + [None, "", None]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(4, texts[4], 7), (None, "x", 7)]
    found = shards.shard_documents(spark.createDataFrame(rows, "doc_id long, text string, shard int"), 8).collect()
    assert len(found) == len(rows)
    by_text, slots, sizes = defaultdict(set), defaultdict(list), defaultdict(int)
    for r in found:
        if r.doc_id is not None:
            by_text[texts[r.doc_id] or ""].add(r.shard)
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(len(x) == 1 for x in by_text.values())
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values())


def test_empty(spark):
    assert shards.shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
