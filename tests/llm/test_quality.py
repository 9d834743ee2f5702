"""Quality scores on held-out labels and on odd texts."""

import os

from shoplens.llm import quality
from shoplens.sources.tables import read_table


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = quality.document_quality(spark, folder).join(read_table(spark, folder, "labels"), "doc_id").filter(
        "held_out and quality is not null").collect()
    good = [r for r in rows if r.quality == 1]
    bad = [r for r in rows if r.quality == 0]
    assert sum(r.predicted for r in good) >= 0.97 * len(good)
    assert sum(1 - r.predicted for r in bad) >= 0.7 * len(bad)


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", "b"), (3, "x", "c"), (4, "é" * 100_000, "d")]
    df = spark.createDataFrame(rows, "doc_id long, text string, score string")
    scores = {r.doc_id: r.score for r in quality.score(df, quality.ChunkNetwork()).collect()}
    assert len(scores) == 4 and scores[1] == scores[2] and all(0 <= s <= 1 for s in scores.values())
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.train(df, none).score("x") == 1
