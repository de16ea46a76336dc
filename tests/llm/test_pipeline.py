"""The document pipeline over small made-up documents."""

import random

import corpus_pipeline
from tests.conftest import write_tables


def test_stages(spark, scratch):
    rng = random.Random(31)
    line = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(n)).capitalize() + "."
    good = [line(rng.randrange(40, 280)) for _ in range(120)]
    junk = [" ".join(["BUY!!!"] * 90) + str(i) for i in range(60)]
    passage, item = line(90), line(14)
    texts = good + junk + [good[0], good[0] + " End"] + [line(60) + passage + line(60) for _ in range(2)] + [line(50) + item + line(50)] + ["", None]
    docs = [(i, t, "en", "made up", len(t or ""), 1) for i, t in enumerate(texts)] + [(1, good[1], "en", "made up", 1, 1), (None, line(80), None, None, None, None)]
    ddl = "doc_id long, text string, lang string, source string, n_chars long, repeats int"
    labels = [(i, int(i < 120), 0) for i in range(180)] + [(None, 1, 0), (5, None, None)]
    write_tables(spark, scratch, {"documents": (docs, ddl), "labels": (labels, "doc_id long, quality int, toxic int"), "benchmark": ([(1, item), (2, None)], "item_id long, text string")})
    frame = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, frame, scratch).write.parquet(f"{scratch}/stage{i}")
        frame = spark.read.parquet(f"{scratch}/stage{i}")
        assert frame.columns == [c.split()[0] for c in ddl.split(", ")]
        kept.append({r.doc_id: r.text for r in frame.collect()})
    by_quality, by_group, cut, clean = kept
    assert not by_quality.keys() & set(range(120, 180)) and len(by_quality.keys() & set(range(120))) > 110
    assert 0 in by_group and 180 not in by_group and 181 not in by_group
    assert passage in by_group[182] and passage not in cut[182] and passage not in cut[183]
    assert 184 in cut and 184 not in clean and None in clean
    assert corpus_pipeline.run(spark, scratch).select("doc_id").distinct().count() == len(clean)
