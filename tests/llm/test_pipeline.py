"""The corpus pipeline on small tables: what each stage drops, and what it leaves alone."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from shoplens.sources.tables import read_table


def test_stages_keep_columns_and_clean_documents(spark, small):
    docs = read_table(spark, small, "documents")
    # Made up for the test: a near copy, a document of benchmark text, a text of one long own line.
    own = " ".join(f"word{i}" for i in range(90))
    item = read_table(spark, small, "benchmark").filter("text is not null").first().text
    new = spark.createDataFrame([(90001, own, "en", "x", 9), (90002, own + " more", "en", "x", 9),
                                 (90003, "see: " + item, "en", "x", 9), (90004, None, None, None, None)], docs.schema)
    docs = docs.unionByName(new).checkpoint()
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        before = docs.columns
        docs = stage(spark, docs, small).checkpoint()
        assert docs.columns == before
    left = {r.doc_id: r.text for r in docs.filter("doc_id > 90000").collect()}
    assert left == {90001: own, 90004: None}


def test_run(spark, small):
    out = corpus_pipeline.run(spark, small)
    n = read_table(spark, small, "documents").count()
    assert 0.4 * n < out.count() < n
    assert out.filter(F.size("ids") != F.col("n_tokens")).isEmpty()
    assert os.environ["TOKENIZER_DIR"]
