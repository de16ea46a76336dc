"""Learning from confirmed and unlabelled rows: both branches of the risk, and the defined cases."""

import numpy as np

from loamspark.llm import toxicity

DOCS = "doc_id long, text string, score string"


def test_mixed_in_positives_are_found():
    rng = np.random.default_rng(4)
    positive = rng.random((300, 12)) < np.r_[np.full(6, 0.8), np.full(6, 0.2)]
    hidden = rng.random((300, 12)) < np.r_[np.full(6, 0.8), np.full(6, 0.2)]
    negative = rng.random((700, 12)) < np.r_[np.full(6, 0.1), np.full(6, 0.2)]
    weights, bias = toxicity.non_negative_fit(positive, np.concatenate([hidden, negative]), 0.3)
    assert (hidden @ weights + bias > 0).mean() > 0.95 and (negative @ weights + bias > 0).mean() < 0.05


def test_a_negative_estimate_is_pushed_back():
    # With a prior of 0.9 the corrected loss of the negatives soon falls below zero on equal rows.
    same = np.eye(4, dtype=np.float32)
    x = np.concatenate([same, same])

    def corrected(rounds):
        weights, bias = toxicity.non_negative_fit(same, same, 0.9, rounds)
        loss = np.logaddexp(0, x @ weights + bias)
        return loss[4:].mean() - 0.9 * loss[:4].mean()

    assert all(corrected(rounds) > -0.05 for rounds in (1, 5, 50, 200))
    few, many = np.ones((1, 1), np.float32), np.zeros((9, 1), np.float32)
    weights, bias = toxicity.non_negative_fit(few, many, 0.5)  # without the reversal the weight runs away
    loss = np.logaddexp(0, np.array([weights[0] + bias, bias]))
    assert loss[1] - 0.5 * loss[0] > -0.5


def test_defined_cases(spark):
    rng = np.random.default_rng(5)
    plain, vile = [f"word{i}" for i in range(40)], ["vile1", "vile2", "vile3"]  # stand-ins for offensive words
    rows = [(i, " ".join([*rng.choice(plain, 20), *(vile if i % 5 == 0 else [])]), "x") for i in range(500)]
    rows += [(900, None, "x"), (901, "", "x"), (902, "word1 " * 400_000, "x"), rows[5]]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    confirmed = spark.createDataFrame([(i,) for i in [*range(0, 250, 5), 5, None]], "doc_id long")
    scores = {r.doc_id: r.score for r in toxicity.with_score(docs, toxicity.fit(docs, confirmed, 0.2)).collect()}
    assert all((scores[i] >= toxicity.TOXIC) == (i % 5 == 0) for i in range(500))
    assert scores[900] == scores[901] < 0.5 and scores[902] < 0.5
    nothing = toxicity.fit(docs, confirmed.limit(0), 0.2)
    assert max(r.score for r in toxicity.with_score(docs, nothing).collect()) < 1e-17
    assert toxicity.with_score(docs.limit(0), toxicity.fit(docs.limit(0), confirmed, 0.2)).count() == 0
