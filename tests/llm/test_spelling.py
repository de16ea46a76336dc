"""Spelling groups against comparing every pair of words."""

import random
import re
from collections import Counter
from itertools import combinations

from loamspark.llm import spelling

RUN = re.compile("[A-Za-zÀ-ÿ]+")


def counted(rows):
    words = Counter()
    for _, text in rows:
        for run in RUN.findall(text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            words[run] += 1
    return {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(rows):
    words, near = counted(rows), {}
    for a, b in combinations(words, 2):
        if one_edit(a, b):
            near.setdefault(a, []).append(b)
            near.setdefault(b, []).append(a)
    form = {}
    for word, n in words.items():
        best = min(near.get(word, []), key=lambda o: (-words[o], o), default=None)
        form[word] = best if best and words[best] >= 2 * n else None
    out = set()
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, n, len(near.get(word, [])), words.get(form[word])))
    return out


def test_equals_all_pairs(spark):
    rng = random.Random(4)
    words = {"".join(rng.choices("abé", k=rng.choice([5, 5, 6, 7]))) for _ in range(250)}
    words |= {"".join(rng.choices("abcdefgh", k=9)) for _ in range(60)}
    for word in list(words):
        i = rng.randrange(len(word))
        words |= {word[:i] + word[i + 1 :], word[:i] + "x" + word[i:], word[:i] + "Ü" + word[i + 1 :]}
    words = sorted(words)
    rows = [(i, " ".join(rng.choices(words, weights=[1 + j % 9 * 3 for j in range(len(words))], k=60)).capitalize()) for i in range(200)]
    rows += [(900, None), (901, ""), (902, "12 + 7 of"), rows[3], (903, "immense " * 200_000)]
    got = spelling.spelling_groups(spelling.words_of(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, word string").repartition(3)))
    assert {tuple(r) for r in got.collect()} == plain(rows)


def test_pivots_are_the_cheapest_apart():
    rng = random.Random(1)
    for _ in range(300):
        pairs = sorted((i, rng.randrange(20)) for i in rng.sample(range(9), rng.randrange(3, 7)))
        cost = dict(pairs)
        least = min(cost[a] + cost[b] for a, b in combinations(cost, 2) if abs(a - b) > 1)
        a, b = spelling.pivots(pairs)
        assert b - a > 1 and cost[a] + cost[b] == least


def test_no_documents(spark):
    assert spelling.spelling_groups(spelling.words_of(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
