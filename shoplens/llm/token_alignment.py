"""Aligns the tokens of two tokenizers over the same text, and counts which tokens of one stand for which of the other.

Both tokenizers cut the same bytes, so their tokens are byte intervals. All
intervals of many texts are sorted by their start, and the running maximum of
their ends shows where a group closes: at the first start that reaches it.
Tokens that overlap stay in one group, so a group is the least run of bytes that
both tokenizers cut off. Where a group closes, one token of each ends; those two
are linked. How often two ids are linked in a whole corpus tells how well one
stands for the other.

Token A is a byte-level BPE and reads a space and the text; B is a sentence-piece
BPE, which adds the space itself. Texts that are null or empty, or that a
tokenizer does not keep byte by byte, have no tokens.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from ..sources.tables import read_table
from .batches import map_texts
from .byte_bpe import SPLIT_PATTERN

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Id pairs that hold at least one in so many of all links are sent to every task; so there are never more of them.
FREQUENT = 1 << 20

_BYTE = re.compile("<0x([0-9A-F]{2})>").fullmatch
_LONG_SPACE = re.compile(r"\s{20000}").search


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenTable:
    """The bytes of each id of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.fromiter(map(len, self.tokens), np.int64, len(self.tokens))

    def spell(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class ByteTokenizer:
    """A byte-level BPE from its JSON file; sent to tasks as the file's text."""

    def __init__(self, definition: str):
        self.definition = definition

    def __getstate__(self) -> dict:
        return {"definition": self.definition}

    @cached_property
    def table(self) -> TokenTable:
        vocabulary, values = json.loads(self.definition)["model"]["vocab"], byte_characters()
        tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            tokens[i] = bytes(map(values.__getitem__, token)) if values.keys() >= set(token) else token.encode()
        return TokenTable(tokens)

    @cached_property
    def _by_rank(self) -> tiktoken.Encoding:
        """The same vocabulary with ids as ranks, which takes a fifth of the time."""
        special = {t["id"] for t in json.loads(self.definition)["added_tokens"]}
        ranks = {token: i for i, token in enumerate(self.table.tokens) if i not in special}
        return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def _plain(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str) -> list[int]:
        if len(text) >= 20000 and _LONG_SPACE(text):  # the other matcher runs out of stack on very long white space
            return self._plain.encode(text, add_special_tokens=False).ids
        return self._by_rank.encode_ordinary(text)


class PieceTokenizer:
    """A sentence-piece BPE with byte fallback; sent to tasks as the model's bytes."""

    def __init__(self, model: bytes):
        self.model = model

    def __getstate__(self) -> dict:
        return {"model": self.model}

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def table(self) -> TokenTable:
        pieces = map(self._processor.id_to_piece, range(self._processor.get_piece_size()))
        return TokenTable([bytes([int(b[1], 16)]) if (b := _BYTE(p)) else p.replace("▁", " ").encode() for p in pieces])

    def encode(self, text: str) -> list[int]:
        return self._processor.encode(text, num_threads=1)


def read_tokenizers(folder: str | None = None) -> tuple[ByteTokenizer, PieceTokenizer]:
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_FILE), encoding="utf-8") as a, open(os.path.join(folder, PIECE_FILE), "rb") as b:
        return ByteTokenizer(a.read()), PieceTokenizer(b.read())


def coalesce(starts_a: np.ndarray, ends_a: np.ndarray, starts_b: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order and group of the tokens of A followed by those of B: by group, then A before B, then by start."""
    starts, ends = np.concatenate([starts_a, starts_b]), np.concatenate([ends_a, ends_b])
    second = np.arange(len(starts)) >= len(starts_a)
    order = np.lexsort((second, starts))
    reached = np.maximum.accumulate(ends[order])
    opens = np.ones(len(order), bool)
    opens[1:] = starts[order][1:] >= reached[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(opens) - 1
    return np.argsort(group * 2 + second, kind="stable"), group


class Aligner:
    """Aligns slices of texts; kept by a worker between slices."""

    def __init__(self, a: ByteTokenizer, b: PieceTokenizer):
        self.a, self.b = a, b

    def __getstate__(self) -> dict:
        return {"a": self.a, "b": self.b}

    @cached_property
    def _written(self) -> list[str]:
        """Ids as text behind each sign: a group's first A id, later A ids, the first B id, later B ids."""
        sizes = len(self.a.table.tokens), len(self.b.table.tokens)
        return [f"{sign}{i}" for sign, n in zip(";,|,", (sizes[0], sizes[0], sizes[1], sizes[1])) for i in range(n)]

    def align(self, texts: list[str]) -> list:
        a, b = self.a.table, self.b.table
        ids_a, ids_b = [], []
        for text in texts:
            x, y, raw = [], [], b" " + text.encode()
            if text:
                x, y = self.a.encode(" " + text), self.b.encode(text)
                if a.spell(x) != raw or b.spell(y) != raw:
                    x, y = [], []
            ids_a.append(x)
            ids_b.append(y)
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(texts)) for ids in (ids_a, ids_b))
        flat_a, flat_b = (np.fromiter(chain.from_iterable(x), np.int64, n.sum()) for x, n in ((ids_a, n_a), (ids_b, n_b)))
        # The kept texts follow each other without a gap, so one text ends where the next begins, and with it a group.
        ends_a, ends_b = np.cumsum(a.lengths[flat_a]), np.cumsum(b.lengths[flat_b])
        order, group = coalesce(ends_a - a.lengths[flat_a], ends_a, ends_b - b.lengths[flat_b], ends_b)

        size_a, size_b = len(a.tokens), len(b.tokens)
        kind_and_group = group[order] * 2 + (order >= len(flat_a))
        later = np.zeros(len(order), bool)
        later[1:] = kind_and_group[1:] == kind_and_group[:-1]
        codes = np.concatenate([flat_a, flat_b + 2 * size_a])[order] + later * np.where(order < len(flat_a), size_a, size_b)
        words = list(map(self._written.__getitem__, codes.tolist()))
        bounds = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
        groups = ["".join(words[i:j])[1:] for i, j in zip(bounds, bounds[1:])]

        # Tokens of A and of B that end together, by text.
        place = np.searchsorted(ends_b, ends_a)
        linked = ends_b[place] == ends_a if len(ends_b) else np.zeros(0, bool)
        text = np.repeat(np.arange(len(texts)), n_a)[linked]
        pair = flat_a[linked] << 32 | flat_b[place[linked]]
        by_pair = np.lexsort((pair, text))
        text, pair = text[by_pair], pair[by_pair]
        first = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (pair[1:] != pair[:-1])])[:len(pair)])
        times = np.diff(np.append(first, len(pair)))
        offsets = pa.array(np.searchsorted(text[first], np.arange(len(texts) + 1)).astype(np.int32))
        n_links = np.bincount(text, minlength=len(texts))
        return [n_a, n_b, n_links, pa.array(groups, pa.large_string()).cast(pa.string()),
                pa.ListArray.from_arrays(offsets, pa.array(pair[first])),
                pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32)))]


def align(documents: DataFrame, a: ByteTokenizer, b: PieceTokenizer, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text's alignment.

    ``groups`` lists the ids of each group, those of A before those of B: ``a1,a2|b1;a3|b2,b3``. ``pairs`` holds the distinct
    linked id pairs (A's id in the upper 32 bits) and ``times`` how often each is linked in the text.
    """
    aligner = documents.sparkSession.sparkContext.broadcast(Aligner(a, b))
    return map_texts(documents, key, text, lambda texts: aligner.value.align(texts),
                     "n_a long, n_b long, n_links long, groups string, pairs array<long>, times array<int>", limit=1 << 20)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Links of each id pair in all texts (``count``), and whether no other id of A is linked more often to that id of B."""
    links = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("link")).groupBy(
        F.col("link.pairs").alias("pair")).agg(F.sum("link.times").alias("count")).withColumn(
        "id_b", F.col("pair").bitwiseAND(0xFFFFFFFF)).checkpoint()
    highest = links.groupBy("id_b").agg(F.max("count").alias("highest"))  # at most one row for each id of B's vocabulary
    return links.join(F.broadcast(highest), "id_b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def score_links(aligned: DataFrame, counts: DataFrame, key: str = "doc_id", frequent: int = FREQUENT) -> DataFrame:
    """``key``, ``n_best`` (links that are their B id's best) and ``count_sum`` (corpus-wide counts, summed over links).

    Common pairs stand in nearly every text, so their counts are sent to all tasks. The others are looked up in a join.
    """
    spark = aligned.sparkSession
    total = counts.agg(F.sum("count")).first()[0] or 0
    common = counts.filter(F.col("count") * frequent >= total).orderBy("pair").toArrow()
    known = spark.sparkContext.broadcast([common.column(c).to_numpy() for c in ("pair", "count", "best")])

    def run(batches):
        pairs, count, best = known.value
        for batch in batches:
            lists, times = batch.column(1), batch.column(2).flatten().to_numpy().astype(np.int64)
            flat = lists.flatten().to_numpy()
            n = lists.value_lengths().to_numpy()
            row = np.repeat(np.arange(len(n)), n)
            at = np.minimum(np.searchsorted(pairs, flat), max(len(pairs) - 1, 0))
            found = pairs[at] == flat if len(pairs) else np.zeros(len(flat), bool)
            sums = np.zeros((2, len(n)), np.int64)
            np.add.at(sums[0], row[found], times[found] * best[at[found]])
            np.add.at(sums[1], row[found], times[found] * count[at[found]])
            offsets = pa.array(np.concatenate([[0], np.cumsum(np.bincount(row[~found], minlength=len(n)))]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, sums), pa.ListArray.from_arrays(offsets, pa.array(flat[~found])),
                 pa.ListArray.from_arrays(offsets, pa.array(times[~found]))], ["id", "n_best", "count_sum", "pairs", "times"])

    kind = aligned.schema[key].dataType.simpleString()
    scored = aligned.select(F.col(key).alias("id"), "pairs", "times").mapInArrow(
        run, f"id {kind}, n_best long, count_sum long, pairs array<long>, times array<long>").checkpoint()
    rare = scored.select("id", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "id", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")).join(counts, "pair").groupBy("id").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("count")).alias("more"))
    return scored.join(rare, "id", "left").select(
        F.col("id").alias(key), (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"))


def document_alignments(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token groups and links of every document, with how common its links are in all documents."""
    path = f"{checkpoint_dir(spark)}/token-links-{uuid.uuid4().hex}"
    aligned = align(read_table(spark, folder, "documents"), *read_tokenizers(tokenizers))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", digest.alias("groups_sha256"),
                   "pairs", "times").write.option("compression", "zstd").parquet(path)
    saved = spark.read.parquet(path)
    scores = score_links(saved, pair_counts(saved))
    return saved.join(scores, "doc_id").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
