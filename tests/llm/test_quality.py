"""The kernel ridge classifier against plain versions of its parts, and its defined cases."""

import numpy as np
import pytest

from loamspark.llm import quality

DOCS, LABELS = "doc_id long, text string, score string", "doc_id long, quality int"


def texts(n):
    """Plain sentences (good) and shouted signs (bad), by turns."""
    rng = np.random.default_rng(2)
    words = ["rain", "river", "Stone", "field", "water", "under", "light"]
    return [" ".join(rng.choice(words, 30)) + "." if i % 2 else " ".join(rng.choice(["$$$", "WIN!!", "###", "BUY"], 30)) for i in range(n)]


def test_isotonic_steps_are_the_closest():
    rng = np.random.default_rng(1)
    for _ in range(50):
        x, y = np.arange(8.0), rng.integers(0, 2, 8).astype(float)
        steps, values = quality.isotonic(x, y)
        got = np.interp(x, steps, values)
        # Min-max formula: the greatest of the least averages of the runs around each place.
        plain = [max(min(y[a : b + 1].mean() for b in range(i, 8)) for a in range(i + 1)) for i in range(8)]
        assert got == pytest.approx(plain)


def test_weights_solve_the_whole_ridge_problem(spark):
    rows = [(i, t, "x") for i, t in enumerate(texts(400))]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], LABELS)
    model = quality.fit(docs, labels, features=20)
    used = quality.labelled_rows(docs, labels, "quality", 1000).toPandas()
    used = used[used["fold"] % 4 > 0]
    import pyarrow as pa

    raw, offsets = quality.rawtext.bytes_and_offsets(pa.array(used["text"]))
    z = model.lift(quality.statistics(raw, offsets))
    plain = np.linalg.solve(z.T @ z + quality.RIDGE * 400 * np.eye(21), z.T @ used["label"].to_numpy())
    assert model.weights == pytest.approx(plain, rel=1e-5, abs=1e-7)
    new = spark.createDataFrame([(1, t, "x") for t in texts(40)], DOCS)
    scores = [r.score for r in quality.with_score(new.coalesce(1), model).collect()]
    assert min(scores[1::2]) > 0.9 and max(scores[::2]) < 0.1


def test_defined_cases(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "some text", "c"), (3, "some text", "c"), (4, "word " * 500_000, "d")], DOCS)

    def scores(labels):
        return {r.doc_id: r.score for r in quality.with_score(docs, quality.fit(docs, spark.createDataFrame(labels, LABELS))).collect()}

    assert set(scores([]).values()) == {0.5} and set(scores([(1, None), (None, 1)]).values()) == {0.5}
    assert set(scores([(2, 1), (3, 1)]).values()) == {1.0}
    mixed = scores([(2, 1), (3, 0), (3, 1), (4, 0)])
    assert mixed[1] == mixed[2] and all(0 <= s <= 1 for s in mixed.values())
    assert quality.with_score(docs.limit(0), quality.fit(docs.limit(0), spark.createDataFrame([], LABELS))).count() == 0
