"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

Each text becomes its set of word shingles. Texts with equal sets form a class,
and only one member of a class takes part in the search. Two permutations of
the hashed shingles give the whole signature: the first scatters the shingles,
the second is shifted circularly by one more place for each coordinate. Bands
of coordinates put similar sets into common buckets with a probability of over
0.9999 at the threshold.

A bucket may hold a large part of a corpus, so its members are not compared in
all pairs but with one hub, chosen by a hash. The members of buckets that then
still hold several components are compared with the text nearest to the common
one of their group, and what is left meets through its rarest shingles
(``set_pairs``), which finds every link that remains. Members of one component do
not meet there, and neither does a copy with many words of its own. Each link is
confirmed on the full sets.

Texts that are null or without words have an empty set and are linked with
nothing. Ties go to the smallest key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from ..session import checkpoint_dir
from ..sources.tables import read_table
from .batches import map_texts
from .set_pairs import common_tokens, pairs_across, pairs_with_hubs, prefixes

BANDS, ROWS = 28, 5

_FACTORS = np.random.default_rng(11).integers(1, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = np.arange(BANDS * ROWS, dtype=np.uint32)[:, None]


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words; of the whole text if it has fewer."""
    found = text.encode().lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    if not len(found):
        return hashes
    if len(found) < words:
        return np.array([xxh3_64_intdigest(hashes.tobytes())], np.uint64)
    n = len(found) - words + 1
    mixed = np.zeros(n, np.uint64)
    for i in range(words):
        mixed += hashes[i:i + n] * _FACTORS[i]
    return np.unique(mixed ^ mixed >> np.uint64(32))


def _scatter(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each shifted permutation over a set that is not empty."""
    first = _scatter((shingles >> np.uint64(32)).astype(np.uint32) ^ np.uint32(0x9E3779B9))
    least = np.full(len(_SHIFTS), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(first), 1024):
        np.minimum(least, _scatter(first[start:start + 1024] + _SHIFTS).min(axis=1), out=least)
    return least


def _digest(words: int):
    def compute(texts: list[str]) -> list:
        sizes, keys, bands = [], [], []
        for text in texts:
            found = shingle_set(text, words)
            sizes.append(len(found))
            keys.append(xxh3_128_digest(found.tobytes()) if len(found) else None)
            least = signature(found).reshape(BANDS, ROWS) if len(found) else np.zeros((0, ROWS), np.uint32)
            bands.append([xxh3_64_intdigest(b.tobytes(), i) >> 1 for i, b in enumerate(least)])
        return [pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]

    return compute


def _sets(words: int):
    return lambda texts: [pa.array([shingle_set(t, words).view(np.int64) for t in texts], pa.list_(pa.int64()))]


def components(links: DataFrame, rounds: int | None = None) -> DataFrame:
    """``id``, ``component`` (the smallest id reachable over the links ``a``, ``b``) and ``links`` (their number).

    Every round takes the least label among the neighbours and then the label's
    own label, so that long chains take few rounds. After a given number of
    ``rounds``, ids with equal labels are connected, but others may be as well.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).toDF(
        "id", "other").checkpoint()
    labels = both.groupBy("id").agg(F.least("id", F.min("other")).alias("component"),
                                    F.count(F.lit(1)).alias("links")).checkpoint()
    done = 0
    while done != rounds:
        near = both.join(labels.select(F.col("id").alias("other"), "component"), "other").groupBy("id").agg(
            F.min("component").alias("near"))
        lower = labels.join(near, "id").select("id", F.least("component", "near").alias("next"), "component", "links")
        jump = labels.select(F.col("id").alias("next"), F.col("component").alias("further"))
        moved = lower.join(jump, "next", "left").select(
            "id", F.least("next", "further").alias("component"), "links",
            (F.least("next", "further") != F.col("component")).alias("changed")).checkpoint()
        labels = moved.drop("changed")
        done += 1
        if rounds is None and moved.filter("changed").isEmpty():
            break
    return labels


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` (smallest key of the group) and ``kept`` for every row.

    Two texts are linked if their sets share ``percent`` of their union. ``key`` must be a unique integer.
    """
    checkpoint_dir(documents.sparkSession)
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    digests = map_texts(rows, "id", "text", _digest(words),
                        "n_shingles long, set_key binary, bands array<long>").checkpoint()
    # Equal sets have equal sizes and bands.
    first = digests.filter("n_shingles > 0").groupBy("set_key").agg(
        F.min("id").alias("first"), F.first("n_shingles").alias("n_shingles"),
        F.first("bands").alias("bands")).checkpoint()

    members = first.select(F.col("first").alias("id"), "n_shingles", F.explode("bands").alias("band"))
    hubs = members.groupBy("band").agg(
        F.max(F.struct(F.xxhash64("id", "band"), "id", "n_shingles")).alias("hub"),
        F.count(F.lit(1)).alias("n")).filter("n > 1")
    buckets = members.join(hubs.select("band", "hub"), "band").checkpoint()
    sets = map_texts(rows.join(buckets.select("id").distinct(), "id", "left_semi"), "id", "text", _sets(words),
                     "shingles array<long>").checkpoint()

    def confirmed(pairs: DataFrame) -> DataFrame:
        a, b = (sets.select(F.col("id").alias(x), F.col("shingles").alias(f"{x}_set")) for x in "ab")
        common = F.size(F.array_intersect("a_set", "b_set"))
        return pairs.select("a", "b").distinct().join(a, "a").join(b, "b").filter(
            common * 100 >= (F.size("a_set") + F.size("b_set") - common) * percent).select("a", "b").checkpoint()

    size, hub_size = F.col("n_shingles") * 100, F.col("hub.n_shingles") * 100
    alike = (size >= F.col("hub.n_shingles") * percent) & (hub_size >= F.col("n_shingles") * percent)
    pair = F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")
    links = confirmed(buckets.filter((F.col("id") != F.col("hub.id")) & alike).select(*pair))

    # One round of labels is enough to find the buckets that hold texts of one component only.
    labels = components(links, rounds=1).select("id", "component")
    members = buckets.select("id", "band").join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    open_bands = members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    apart = members.join(open_bands, "band", "left_semi").select("id").distinct()
    starts = prefixes(common_tokens(sets.join(apart, "id", "left_semi")), percent).checkpoint()
    links = links.unionByName(confirmed(pairs_with_hubs(starts, percent)))
    # From here on labels are complete, so that texts which are linked already do not meet again.
    labels = components(links)
    found = confirmed(pairs_across(starts.join(labels.select("id", "component"), "id", "left").withColumn(
        "component", F.coalesce("component", "id")), percent))
    # The labels link each id with the smallest one known, which saves rounds.
    known = labels.select(F.col("id").alias("a"), F.col("component").alias("b"))
    labels = components(links.unionByName(found).unionByName(known))

    classes = digests.select("id", "n_shingles", "set_key").join(
        first.select("set_key", "first"), "set_key", "left").select(
        "id", "n_shingles", F.coalesce("first", "id").alias("first"))
    return classes.join(labels.select(F.col("id").alias("first"), "component"), "first", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component", "first").alias("component_id"),
        (F.coalesce("component", "first") == F.col("id")).alias("kept"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents on shingles of four words."""
    return near_duplicates(read_table(spark, folder, "documents"), words=4)
