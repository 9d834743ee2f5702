"""Turns a folder of raw documents into token ids for training.

The stages drop documents of low quality, later copies of repeated passages,
near-duplicates and documents that hold benchmark text, and encode the rest.
``run`` writes each stage's result to the shared folder of ``spark.checkpoint.dir``
and reads it back for the next, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import byte_bpe, decontamination, line_runs, near_duplicates, quality
from shoplens.session import checkpoint_dir
from shoplens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.train(docs, read_table(spark, sf_dir, "labels").filter(~quality.held_out()))
    rejected = quality.score(docs, model).filter(F.col("score") < quality.KEEP)
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds, and documents of which nothing is left."""
    cut = line_runs.drop_later_copies(docs)
    changed = F.col("removed_lines") > 0
    return cut.filter(~changed | (F.trim("text") != "")).withColumn(
        "n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    ).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    copies = near_duplicates.near_duplicates(docs).filter(~F.col("kept"))
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    hits = decontamination.benchmark_hits(docs, read_table(spark, sf_dir, "benchmark")).filter("n_hit > 0")
    return docs.join(hits.select("doc_id"), "doc_id", "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document that is left."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    return byte_bpe.encode(docs, byte_bpe.Tokenizer.from_file(path)).select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good),
    ("repeated passages", drop_repeated_passages),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark text", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the documents in a folder of tables that pass every stage."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
