"""Patterns against their plain definitions, the field against trying all labellings."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from loamspark.llm import personal

PLAIN = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(x) <= 255 for x in t.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda t: 13 <= len(re.sub("[ -]", "", t)) <= 19 and personal.luhn(re.sub("[ -]", "", t))),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(re.sub("[^0-9]", "", t)) <= 15),
]


def plain(text):
    return [(k, *m.span()) for k, (pattern, holds) in enumerate(PLAIN) for m in re.finditer(pattern, text) if holds(m[0])]


@pytest.fixture(scope="module")
def field():
    return personal.train(map(personal.parse_line, personal.LABELLED_LINES))


def test_patterns_equal_their_definitions():
    rng = random.Random(6)
    for alphabet in ("a@.-_1 é", "0012.. 9", "04 -", "+1() .-5", "a@.1+ -("):
        for _ in range(3000):
            text = "".join(rng.choices(alphabet, k=rng.randrange(45)))
            assert personal.by_pattern(text) == plain(text)
    assert personal.luhn("4111111111111111") and not personal.luhn("4111111111111112")


def test_patterns_take_linear_time():
    for piece in ("a", "1", "1.", "@", "a@", "+1", "1 "):
        personal.by_pattern(piece * 500_000)


def test_viterbi_finds_the_best_of_all_labellings():
    rng = np.random.default_rng(8)
    field = personal.Field({}, rng.normal(size=(6, personal.LABELS)), rng.normal(size=(personal.LABELS,) * 2) + personal.allowed_steps())
    numbers = [rng.integers(0, 6, (n, 2)) for n in (3, 1, 4, 4)]
    for own, path in zip(numbers, personal.viterbi(field, numbers)):
        score = field.weights[own].sum(axis=1)

        def worth(labels):
            return sum(score[i, y] for i, y in enumerate(labels)) + sum(field.steps[a, b] for a, b in zip(labels, labels[1:]))

        assert tuple(path) == max(itertools.product(range(personal.LABELS), repeat=len(own)), key=worth)


def test_field_finds_what_patterns_miss(field):
    # All numbers and addresses are made up for the test.
    unseen = ["they took 7301558820415566 from it", "dial (812) 555-0177 again", "then +1 (205) 555-0131 10.20.30.40 came"]
    found = personal.find_in(field, unseen)
    assert [[(personal.KINDS[k], t[a:b]) for k, a, b, p in own if not p] for t, own in zip(unseen, found)] == [
        [("card", "7301558820415566")], [("phone", "(812) 555-0177")], [("phone", "+1 (205) 555-0131")],
    ]
    harmless = ["In 2017 we saw 312 birds.", "version 3.1 of 12 May 2020", "key = \"aa41bd90ffe2713300c1\"", "1 2 3 4 5", "no numbers here"]
    assert personal.find_in(field, harmless) == [[]] * len(harmless)


def test_rows(spark, field, scratch):
    long = "word " * 300_000 + "a.b@c.example"
    texts = [None, "", "é +49 30 5550101 or x@y.example", long, long]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    docs.repartition(2).write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in personal.personal_data(spark, scratch).collect()}
    assert len(got) == len(rows)
    for i, text in enumerate(texts):
        own = plain(text or "")
        listed = ",".join(f"{personal.KINDS[k]}:{a}:{b}" for k, a, b in own)
        assert got[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and got[i].spans == listed
        assert [got[i][f"n_{k}"] for k in personal.KINDS] == [sum(k == x[0] for x in own) for k in range(4)]
    assert personal.find_personal_data(docs.limit(0), field).count() == 0
