"""Distances between sources against a plain count over all terms."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from loamspark.llm import divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
COLUMNS = "doc_id long, text string, lang string, source string, n long"


def plain(rows, least):
    counts, seen, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, _ in rows:
        lang, source = lang or "", source or ""
        found = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang, source].update(found)
        seen[lang].update(set(found))
        groups.add((lang, source))
    out = set()
    for lang, source in groups:
        kept = [t for t, n in seen[lang].items() if n >= least]
        whole = sum((counts[g] for g in groups if g[0] == lang), Counter())

        def shares(of):
            total = sum(of[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (of[t] + 5) // total for t in kept}

        p, q = shares(counts[lang, source]), shares(whole)
        apart = [(sum(abs(p[t] - r[t]) for t in kept), s) for l, s in groups if l == lang and s != source for r in [shares(counts[l, s])]]
        over = [(p[t] - q[t], t) for t in kept if counts[lang, source][t] and p[t] > q[t]]
        for part, found, limit in (("pair", apart, None), ("term", over, 50)):
            ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:limit]
            out |= {(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)}
    return out


@pytest.mark.parametrize("range_terms", [1 << 18, 40])
def test_equals_plain_count(spark, monkeypatch, range_terms):
    monkeypatch.setattr(divergence, "RANGE_TERMS", range_terms)
    rng = random.Random(2)
    vocabulary = [f"{a}{b}" for a in ["the", "Émile", "xö", "w", "q'"] for b in "abcdefghijklmnopqrstuvwxyz"]
    rows = []
    for i in range(600):
        lang, source = rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s2", "s2", "S3", None])
        own = vocabulary[: 90 if source == "s1" else 130]
        rows.append((i, " ".join(rng.choices(own, weights=range(1, len(own) + 1), k=rng.randrange(60))), lang, source, 0))
    rows += [(1000, None, "en", "silent", 0), (1001, "42 + 7", "xx", "a", 0), (1002, "rare", "xx", "b", 0), (1003, "alone", "zz", "a", 0), rows[5]]
    rows += [(1004, "thea " * 500_000, "de", "s1", 0)]
    got = divergence.compare_sources(spark.createDataFrame(rows, COLUMNS).repartition(4))
    assert {tuple(r) for r in got.select("lang", "source", "part", "item", "value", "rank").collect()} == plain(rows, 30)


def test_shares_are_exact_for_huge_counts():
    counts, total = [5, 123_456_789_012_345, 99_999_999_999_999], 233_456_789_012_349
    assert divergence.billionths(np.array(counts), total).tolist() == [1 + 10**9 * c // total for c in counts]


def test_no_documents(spark):
    assert divergence.compare_sources(spark.createDataFrame([], COLUMNS)).count() == 0
