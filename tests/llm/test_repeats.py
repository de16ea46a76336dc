"""Repeated passages against comparing every start with every other."""

import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from loamspark.llm import repeats


def direct(texts, length):
    """What is kept of each text, byte by byte."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((bytes(b for b, g in zip(d, gone) if not g), sum(gone), spans))
    return out


def made_up():
    rng = random.Random(21)
    line = lambda n: "".join(rng.choice("abcdeéß \n") for _ in range(n))
    passage, other = line(700), line(450)
    texts = [line(rng.randrange(1500)) for _ in range(30)]
    texts += [line(rng.randrange(300)) + passage[rng.randrange(200) :] + line(rng.randrange(300)) for _ in range(15)]
    texts += [other, line(50) + other[:399] + line(50), other[1:], line(20) + other + other + line(9)]
    texts += ["z" * 401, "ab" * 500, "ab" * 300 + line(100), "é" * 250, "x" * 400, "x" * 399]
    near = line(3000)
    texts += [near[:k] + "#" + near[k:] for k in (0, 10, 900, 1500, 2999)]
    return texts + [None, "", texts[3], texts[3]]


@pytest.mark.parametrize("block", [1 << 20, 3000])
def test_kept_bytes(spark, monkeypatch, block):
    monkeypatch.setattr(repeats, "BLOCK", block)
    monkeypatch.setattr("loamspark.llm.rawtext.CHUNK_BYTES", 2000)
    texts = made_up()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, repeats string").repartition(3)
    got = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    assert len(got) == len(texts)
    for i, (kept, removed, spans) in enumerate(direct(texts, repeats.LENGTH)):
        found = got[i].repeats
        assert bytes(found.kept or b"") == kept and got[i].text == texts[i]
        assert sum(b - a for a, b in zip(found.spans[::2], found.spans[1::2])) == removed and len(found.spans) == 2 * spans


def test_kept_text_and_empty_tables(spark):
    text = "soil " * 100  # followed by letters that differ in their second byte only
    docs = spark.createDataFrame([(1, text + "é."), (2, text + "è,"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r.repeats.kept for r in repeats.remove_repeats(docs, as_text=True).collect()}
    assert got == {1: ".", 2: ",", 3: None}
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_only_passages_of_full_length_go(spark):
    rng = random.Random(9)
    own = lambda: "".join(rng.choice("abcdefghij ") for _ in range(300))
    short, full = ("".join(rng.choice("klmnopqrst ") for _ in range(n)) for n in (repeats.LENGTH - 1, repeats.LENGTH))
    texts = [f"{own()}[{short}]{own()}", f"{own()}({short}){own()}", f"{own()}[{full}]{own()}", f"{own()}({full}){own()}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.repeats.kept for r in repeats.remove_repeats(docs, as_text=True).collect()}
    assert got == {0: texts[0], 1: texts[1], 2: texts[2].replace(full, ""), 3: texts[3].replace(full, "")}


def test_a_block_is_parsed_in_little_memory(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdefgh \n", k=3000)) for _ in range(2000)]
    (block,) = repeats.read_blocks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)).collect()
    data = pa.py_buffer(bytes(block.data))
    tracemalloc.start()
    try:
        repeats._first_keys(data)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 8 * sum(map(len, texts))
