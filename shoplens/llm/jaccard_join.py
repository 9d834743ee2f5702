"""Exact similarity join of texts on word shingles, by prefixes of token combinations.

Texts with equal shingle sets form a class, and one member stands for it. Most
sets can have no partner, which a cheap test shows first: in any fixed order of
tokens, similar sets share a known number of those at the start. Here the start
is twice as long as the usual prefix, in the order of hashes, and a set drops out
if other sets have less than half of the tokens there.

The sets that stay order their tokens by rarity. Within each token of a prefix
all sets are compared with the one that has the fewest tokens of its own, which
links a group of copies through its common text in time proportional to its
size. Sets that are still apart meet through combinations of tokens
(``set_pairs``). Every link is confirmed on the full sets, and none between
different groups is missed. The sets themselves are never stored, since they take more room
than their texts; they are made anew from the texts that a step needs.

Texts that are null or without words have an empty set and are linked with
nothing. Ties go to the smallest key.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ..session import checkpoint_dir
from ..sources.sinks import write_table
from ..sources.tables import read_table
from .batches import map_texts
from .near_duplicates import components, shingle_set
from .set_pairs import common_tokens, needed, pairs_across, pairs_with_hubs, prefixes, reaches, shared

BITS = 1 << 25


def _digest(words: int):
    def compute(texts: list[str]) -> list:
        sets = [shingle_set(t, words) for t in texts]
        return [pa.array(map(len, sets), pa.int64()),
                pa.array([xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary())]

    return compute


def _sets(words: int, start: int = 200):
    """Each set's tokens in the order of their hashes, or those at its start: so many two-hundredths, rounded up, and one more."""
    def compute(texts: list[str]) -> list:
        sets = (shingle_set(t, words) for t in texts)
        return [pa.array([s[:(len(s) * start + 199) // 200 + 1].view(np.int64) for s in sets], pa.list_(pa.int64()))]

    return compute


def _with_partners(rows: DataFrame, digests: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """Ids of one set of each class, if enough tokens at its start occur in other classes."""
    start, size = 4 * (100 - percent), F.col("n_shingles")
    starts = map_texts(rows, "id", "text", _sets(words, start), "start array<long>")
    found = shared(starts.join(classes.select(F.col("first").alias("id")), "id", "left_semi"), "start").groupBy("id").agg(
        F.count(F.lit(1)).alias("found"))
    held = F.least(size, F.ceil(size * start / 200) + 1)
    wanted = F.greatest(held - (size - needed(size, percent)), F.lit(1))
    return digests.select("id", "n_shingles").join(found, "id").filter(F.col("found") >= wanted).select("id")


def _only(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows with one of the given distinct ids.

    Most other rows stay out of the shuffle, since their bit is missing in a map of ``BITS`` bits that every task gets.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(BITS))
    word, bit = F.shiftright(place, 6), (place % 64).cast("int")
    bits = ids.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(
        F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    likely = rows.withColumn("word", word).join(F.broadcast(bits), "word").filter(F.getbit("bits", bit) == 1)
    return likely.select(rows.columns).join(ids, "id")  # Spark would move a semi-join before the map


def _stored(df: DataFrame) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back; it takes a fraction of a checkpoint's room."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/jaccard-join-{uuid.uuid4().hex[:12]}"
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def jaccard_groups(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                   percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` (smallest key reachable over links) for every row.

    Two texts are linked if their sets share ``percent`` of their union, which must be over 50. ``key`` must be a unique integer.
    """
    checkpoint_dir(documents.sparkSession)
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    digests = map_texts(rows, "id", "text", _digest(words), "n_shingles long, set_key binary").checkpoint()
    classes = digests.filter("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("first"))
    candidates = _with_partners(rows, digests, classes, words, percent).checkpoint()

    def sets_of(ids: DataFrame) -> DataFrame:
        return map_texts(_only(rows, ids), "id", "text", _sets(words), "shingles array<long>")

    sizes = digests.select("id", F.col("n_shingles").cast("int").alias("size"))
    starts = _stored(prefixes(common_tokens(sets_of(candidates), sizes), percent))

    def confirmed(pairs: DataFrame) -> DataFrame:
        pairs = pairs.checkpoint()
        compared = sets_of(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
        a, b = (compared.select(F.col("id").alias(x), F.col("shingles").alias(f"{x}_set")) for x in "ab")
        both = F.size(F.array_intersect("a_set", "b_set"))
        return pairs.join(a, "a").join(b, "b").filter(
            reaches(both, F.size("a_set"), F.size("b_set"), percent)).select("a", "b").checkpoint()

    links = confirmed(pairs_with_hubs(starts, percent))
    labels = components(links)
    placed = starts.join(labels.select("id", "component"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    found = confirmed(pairs_across(placed, percent))
    known = labels.select(F.col("id").alias("a"), F.col("component").alias("b"))
    labels = components(links.unionByName(found).unionByName(known)).select(F.col("id").alias("first"), "component")
    return digests.select("id", "n_shingles", "set_key").join(classes, "set_key", "left").withColumn(
        "first", F.coalesce("first", "id")).join(labels, "first", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component", "first").alias("component_id"))


def document_join(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose shingles of three words overlap by nine tenths, in groups."""
    return jaccard_groups(read_table(spark, folder, "documents"), words=3, percent=90)
