"""Links between embeddings against comparing all pairs, and components against a plain search."""

import random

import numpy as np
import pandas as pd
import pytest

from loamspark.llm.components import components
from loamspark.llm.embeddings import link_vectors


def smallest_reachable(nodes, links):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def test_components(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(600, 700)] + [(rng.randrange(90), rng.randrange(90)) for _ in range(50)] + [(3, 3), (7, 8), (8, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame([*links, (None, 3)], "a long, b long")).collect()}
    low = smallest_reachable({x for pair in links for x in pair}, links)
    assert got == {n: c for n, c in low.items() if any(a != b and n in (a, b) for a, b in links)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_found(spark, monkeypatch):
    monkeypatch.setattr("loamspark.llm.embeddings.BLOCK", 40)  # large keys in several blocks
    rng = np.random.default_rng(6)
    x = rng.normal(size=(500, 32))
    x[100:160] = x[5] + rng.normal(size=(60, 32)) * 0.2
    x[200:210] = x[7] + rng.normal(size=(10, 32)) * 0.3
    x[300:330] = x[9]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None), (1001, [0.0] * 32), (1002, [float("nan")] * 32), (1003, [1.0] * 5), (1004, [None, *[1.0] * 31])]
    got = {r.vec_id: (r.n_links, r.component) for r in link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()}
    unit = x.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    found, wanted = sum(got[i][0] for i in range(500)), int(near.sum())
    assert 0.95 * wanted <= found <= wanted
    assert all(got[i][0] <= near[i].sum() for i in range(500))
    low = smallest_reachable(range(500), np.argwhere(near).tolist())
    assert np.mean([got[i][1] == low[i] for i in range(500)]) > 0.98
    assert all(got[i] == (0, i) for i, _ in odd)


def pairs_found(spark, size):
    """Links found between 2,500 vectors and one partner each at a cosine just above the least, and how many there are."""
    rng = np.random.default_rng(11)
    x, across = rng.normal(size=(2, 2500, size))
    x /= np.linalg.norm(x, axis=1)[:, None]
    across -= (across * x).sum(axis=1)[:, None] * x
    across /= np.linalg.norm(across, axis=1)[:, None]
    rows = np.concatenate([x, 0.902 * x + np.sqrt(1 - 0.902**2) * across])
    got = link_vectors(spark.createDataFrame(pd.DataFrame({"vec_id": range(5000), "embedding": rows.tolist()}))).toPandas()
    return got["n_links"].sum() / 2, 2500


@pytest.mark.parametrize("size", [64, 128])
def test_codes_of_whole_words(spark, size):
    found, wanted = pairs_found(spark, size)
    assert 0.985 * wanted <= found <= wanted


def test_keys_of_a_large_table(spark, monkeypatch):
    monkeypatch.setattr("loamspark.llm.embeddings.key_bits", lambda count: 16)  # as for a million vectors
    found, wanted = pairs_found(spark, 64)
    assert 0.95 * wanted <= found <= wanted


def test_each_length_on_its_own(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [0.0, 2.0]), (4, [1.0, 0.1]), (5, [1.0, 0.0, 0.0]), (6, [3.0, 0.0, 0.0]), (7, [1.0, 0.1, 0.0]), (8, [5.0])]
    got = {r.vec_id: (r.n_links, r.component) for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert got == {1: (1, 1), 2: (1, 2), 3: (1, 2), 4: (1, 1), 5: (2, 5), 6: (2, 5), 7: (2, 5), 8: (0, 8)}


def test_no_usable_vector(spark):
    rows = link_vectors(spark.createDataFrame([(1, None), (2, [0.0])], "vec_id long, embedding array<float>")).collect()
    assert sorted(map(tuple, rows)) == [(1, 0, 1), (2, 0, 2)]
