"""Scores texts with a word model counted over the whole corpus and a self-attention model.

Word counts cover every training text. Words with more than a fixed share of all
tokens are few by definition, so their counts go to every task. The counts of all
others are joined, and no such word is frequent enough to load one task.

The attention model reads the subword ids of a public tokenizer, into which every text
is encoded once. It learns from every training text: in each of a few rounds, tasks
improve the same model on texts of their own, and the mean of their weights begins the
next round. A null text counts as empty: it has the end token alone for the word
model and a probability of 1 for the attention model.
"""

from __future__ import annotations

import copy
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ..session import checkpoint_dir
from ..sources.tables import read_table
from .attention import LEAST_SLOPE, AttentionModel
from .batches import slices
from .byte_bpe import RANK_FILE, Tokenizer
from .quality import Adam, held_out

ROUNDS = 5
LEAST_TOKENS = 3_000_000  # fewer training tokens are learnt repeatedly until they are as many, at most MOST_PASSES times
MOST_PASSES = 400
FREQUENT = 2e-6  # share of all tokens from which on a word's count is sent to every task: half a million words at most
END = xxh3_64_intdigest(b"\n")  # no word holds a line break


class Subwords(Tokenizer):
    """The same ids as its base class, with the merges of rarer words done by the tokenizer's own library."""

    def _start(self) -> None:
        super()._start()
        self.library = tiktoken.Encoding("subwords", pat_str=self.pattern, mergeable_ranks=self.ranks, special_tokens={})

    def merge(self, piece: bytes) -> list[int]:
        return self.library._encode_single_piece(piece)


def _hashes(text: str | None) -> np.ndarray:
    words = (text or "").encode().lower().split()
    return np.append(np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)), np.uint64(END)).view(np.int64)


def word_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """``word`` (a hash) and ``n`` over all texts, with one end token for each."""
    def run(batches):
        for batch in batches:
            for part in slices(batch, 0):
                words, n = np.unique(np.concatenate([_hashes(t) for t in part.column(0).to_pylist()]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], ["word", "n"])

    return documents.select(F.col(text).alias("text")).mapInArrow(run, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


def token_ids(documents: DataFrame, tokenizer: Broadcast[Tokenizer], key: str = "doc_id", text: str = "text",
              learn_from: Column | None = None) -> DataFrame:
    """``id``, the ``tokens`` of its text as 32-bit numbers, and whether to ``learn`` from it."""
    def run(batches):
        bpe = tokenizer.value
        for batch in batches:
            for part in slices(batch):
                tokens = [bpe.encode(t or "").astype("<u4").tobytes() for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(tokens, pa.binary()), part.column(2)], ["id", "tokens", "learn"])

    learn = F.lit(True) if learn_from is None else F.coalesce(learn_from, F.lit(False))
    return documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"), learn.alias("learn")).mapInArrow(
        run, "id long, tokens binary, learn boolean")


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for part in slices(batch):
            yield part, [np.frombuffer(t, "<u4").astype(np.int64) for t in part.column(1).to_pylist()]


def subword_counts(encoded: DataFrame, vocabulary: int) -> DataFrame:
    """``token`` and ``n`` over all texts; no more rows than the vocabulary has tokens."""
    def run(batches):
        n = np.zeros(vocabulary, np.int64)
        for _, texts in _texts(batches):
            n += np.bincount(np.concatenate(texts), minlength=vocabulary)
        found = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n[found])], ["token", "n"])

    return encoded.select("id", "tokens").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def train(encoded: DataFrame, vocabulary: int) -> AttentionModel:
    """An attention model that has learnt from every text of ``encoded`` (see ``token_ids``)."""
    spark = encoded.sparkSession
    counts = subword_counts(encoded, vocabulary).toArrow()
    times = counts["n"].to_numpy()
    model = AttentionModel(vocabulary).fit([], counted=(counts["token"].to_numpy(), times))
    passes = min(MOST_PASSES, -(-LEAST_TOKENS // max(1, int(times.sum()))))
    columns = [f"w{i}" for i in range(model.width)]
    for turn in range(ROUNDS):
        shared = spark.sparkContext.broadcast(model)

        def improve(batches):
            own = copy.deepcopy(shared.value)
            adam, seen = Adam(own.weights, 0.01 / (1 + turn), LEAST_SLOPE), np.zeros(vocabulary + 1, np.int64)
            for _, texts in _texts(batches):
                for _ in range(passes):
                    own.fit(texts, adam=adam)
                seen += np.bincount(np.concatenate(texts), minlength=len(seen))
                seen[own.start] += len(texts)
            if seen.any():
                rows, weight = own.rows(seen)
                at = np.flatnonzero(weight)
                yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weight[at]), *map(pa.array, rows[at].T.astype(float))],
                                                 ["row", "n", *columns])

        texts = encoded.filter(F.pmod(F.xxhash64("id"), F.lit(ROUNDS)) == turn).select("id", "tokens")
        means = texts.mapInArrow(improve, "row long, n long, " + ", ".join(f"{c} double" for c in columns)).groupBy("row").agg(
            *((F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(c) for c in columns)).toArrow()
        model = copy.deepcopy(model)
        model.set_rows(means["row"].to_numpy(), np.column_stack([means[c].to_numpy() for c in columns]))
    return model


def score(documents: DataFrame, learn_from: Column, tokenizer: Tokenizer, key: str = "doc_id",
          text: str = "text") -> DataFrame:
    """``key``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` (log10) of every text.

    ``learn_from`` says which rows the models may learn from. ``key`` must be a unique integer.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    training = documents.filter(learn_from)
    counts = word_counts(training, text).checkpoint()
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = counts.filter(F.col("n") > FREQUENT * tokens).toArrow().sort_by("word")
    encoded = token_ids(documents, spark.sparkContext.broadcast(tokenizer), key, text, learn_from).checkpoint()
    attention = spark.sparkContext.broadcast(train(encoded.filter("learn"), len(tokenizer.lengths)))
    shared = spark.sparkContext.broadcast((frequent["word"].to_numpy(), frequent["n"].to_numpy()))
    scale = np.log10(tokens + 0.1 * (distinct + 1))
    names = ["id", "word", "n", "n_tokens", "n_known", "base"]

    def attend(batches):
        for part, texts in _texts(batches):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(attention.value.score(texts) / np.log(10))], ["id", "score"])

    def run(batches):
        """A row for each rarer word of a text, and one (without a word, n = 0) with the sums of the rest."""
        known, known_n = shared.value
        for batch in batches:
            for part in slices(batch):
                texts = part.column(1).to_pylist()
                columns = [[] for _ in names]
                for i, t in zip(part.column(0).to_pylist(), texts):
                    words, n = np.unique(_hashes(t), return_counts=True)
                    at = np.minimum(np.searchsorted(known, words), max(0, len(known) - 1))
                    common = known[at] == words if len(known) else np.zeros(len(words), bool)
                    base = (n[common] * (np.log10(known_n[at[common]] + 0.1) - scale)).sum() if len(known) else 0.0
                    rare = int((~common).sum())
                    row = (np.append(words[~common], i), np.append(n[~common], 0), n.sum(), n[common].sum(), base)
                    columns[0].append(np.full(rare + 1, i))
                    for column, values in zip(columns[1:], row):
                        column.append(values if np.ndim(values) else np.append(np.zeros(rare, np.asarray(values).dtype), values))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], names)

    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
        run, "id long, word long, n long, n_tokens long, n_known long, base double")
    found = F.coalesce("count", F.lit(0))
    parts = rows.join(counts.withColumnRenamed("n", "count"), "word", "left").select(
        "id", "n_tokens", (F.col("n_known") + F.when(found > 0, F.col("n")).otherwise(0)).alias("n_known"),
        (F.col("base") + F.col("n") * (F.log10(found + 0.1) - F.lit(float(scale)))).alias("base"))
    scores = encoded.select("id", "tokens").mapInArrow(attend, "id long, score double")
    return parts.unionByName(scores, allowMissingColumns=True).groupBy("id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        F.sum("base").alias("base_score"), F.sum("score").alias("score")).withColumnRenamed("id", key)


def document_scores(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Scores of every document by models that learn from nine tenths of them."""
    tokenizer = Subwords.from_file(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE))
    scores = score(read_table(spark, folder, "documents"), ~held_out(parts=10), tokenizer)
    return scores.select("doc_id", held_out(parts=10).alias("held_out"), *(c for c in scores.columns if c != "doc_id"))
