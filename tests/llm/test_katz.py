"""The language model against plain counting and its own normalisation."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from loamspark.llm import katz, packed, rawtext

WORD = re.compile("[^\x20\x09-\x0d]+")


def made_up():
    rng = random.Random(8)
    vocabulary = ["Clay", "silt", "sand", "loam", "é", "peat", "x"]
    texts = [" ".join(rng.choices(vocabulary, [9, 7, 5, 3, 2, 1, 1], k=rng.randrange(40))) for _ in range(200)]
    return texts + [None, "", " \n", "novel words only here", "CLAY clay\tCLAY"] + [texts[0]] * 5


def brute(texts, train):
    """Scores by direct counting, one word at a time."""
    rows = [[rawtext.words(np.frombuffer(w.encode(), np.uint8), np.array([0, len(w.encode())])).hash[0] for w in WORD.findall(t or "")] + [katz.END] for t in texts]
    word, pair = Counter(), Counter()
    for row, told in zip(rows, train):
        if told:
            word.update(map(int, row))
            pair.update(zip(map(int, [katz.END, *row]), map(int, row)))
    n, v = sum(word.values()), len(word)
    times = Counter(min(c, 99) for c in pair.values())
    keep = katz.good_turing(np.array([times[r] for r in range(1, katz.DISCOUNTED + 2)], float))
    lost = lambda c: min(c, katz.DISCOUNTED) * (1 - keep[min(c, katz.DISCOUNTED) - 1])
    after = defaultdict(dict)
    for (h, s), c in pair.items():
        after[h][s] = c

    def chance(s, h):
        if h not in after:
            return word[s] / n
        if s in after[h]:
            return (after[h][s] - lost(after[h][s])) / word[h]
        room = sum(map(lost, after[h].values())) / word[h]
        return room * word[s] / n / (1 - sum(word[x] / n for x in after[h]))

    for h in after:
        if len(after[h]) < len(word):
            assert math.isclose(sum(chance(s, h) for s in word), 1, rel_tol=1e-9)
    new = min(0.5, max(1, sum(c == 1 for c in word.values())) / n)
    out = []
    for row in rows:
        base = sum(math.log10((word[int(w)] + 1) / (n + v + 1)) for w in row)
        score = 0.0
        for h, w in zip([katz.END, *row], row):
            c = word[int(w)]
            score += math.log10((1 - new) * chance(int(w), int(h)) if c else new)
        out.append((len(row), sum(word[int(w)] > 0 for w in row), n, base, score))
    return out


def test_scores_match_direct_counting(spark, monkeypatch):
    monkeypatch.setattr(katz, "BLOCK", 700)  # several blocks
    texts = made_up()
    train = [i % 7 != 2 for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, x) for i, (t, x) in enumerate(zip(texts, train))], "doc_id long, text string, train boolean")
    got = katz.score_texts(docs.repartition(3)).orderBy("doc_id").collect()
    for r, want in zip(got, brute(texts, train), strict=True):
        assert (r.n_tokens, r.n_known, r.train_tokens) == want[:3]
        assert (r.base_score, r.score) == (pytest.approx(want[3]), pytest.approx(want[4]))


def test_every_word_has_its_own_pairs(spark):
    texts = [f"w{i} v{i}" for i in range(3000)]  # so many that some hashes begin with the same 20 bits
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, train boolean")
    scores = [r.score for r in katz.score_texts(docs).collect()]
    assert max(scores) == pytest.approx(min(scores))


def test_nothing_to_learn_from(spark):
    rows = katz.score_texts(spark.createDataFrame([(1, "a b", False), (None, None, False)], "doc_id long, text string, train boolean")).collect()
    assert sorted((r.n_tokens, r.n_known, r.score) for r in rows) == [(1, 0, 0.0), (3, 0, 0.0)]
    assert katz.score_texts(spark.createDataFrame([], "doc_id long, text string, train boolean")).count() == 0


def test_stored_numbers_round_trip():
    x = np.array([3, 3, 9, 2**63, 2**64 - 1], np.uint64)
    assert (packed.expand(packed.squeeze(x)) == x).all() and len(packed.expand(packed.squeeze(x[:0]))) == 0
    assert packed.unplain(packed.plain(np.array([5, 0, 70_000]))).tolist() == [5, 0, 70_000]
