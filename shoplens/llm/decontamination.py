"""Finds benchmark passages in documents with a prefix-filtered join.

Each benchmark item is cut into windows of ten words, or one window if it is
shorter. A document contains a window only if it contains every word of it, so it
is enough to look for the window's rarest word. Corpus counts decide which that
is. Where it occurs, the window's place follows from the word's offset; places
that would start before the text or end after it are dropped, and the words there
are compared with the whole window.

Windows are sent to the tasks in blocks of a fixed number, so a benchmark of any
size takes bounded memory. A text that is null or has no words has no hits.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from ..sources.tables import read_table

WINDOW = 10
BLOCK_WINDOWS = 100_000


def split_words(text: str) -> Column:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters.

    Text that starts or ends with a separator gives an empty word there.
    """
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def benchmark_windows(benchmark: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """Distinct windows and the items that hold them, as text ids."""
    items = benchmark.select(F.col(key).cast("string").alias("item"),
                             F.filter(split_words(text), lambda w: w != "").alias("words")).filter(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(words))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - length + 1))
    return items.select("item", "words", length.alias("length"), starts.alias("start")).groupBy(
        F.slice("words", F.col("start"), F.col("length")).alias("window")).agg(F.collect_set("item").alias("items"))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                   item: str = "item_id", item_text: str = "text", words: int = WINDOW) -> DataFrame:
    """``key``, ``n_words``, ``n_hit`` (words inside a window) and ``items`` (sorted text ids) of every document."""
    checkpoint_dir(documents.sparkSession)
    split = documents.select(F.col(key).alias("id"), split_words(text).alias("words"))
    windows = benchmark_windows(benchmark, item, item_text, words).checkpoint()
    blocks = windows.count() // BLOCK_WINDOWS + 1
    found = []
    for block in range(blocks):
        own = windows.filter(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        wanted = own.select(F.explode("window").alias("word")).distinct()
        counts = split.select(F.explode_outer("words").alias("word")).join(
            F.broadcast(wanted), "word", "left_semi").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        # A window with a word that no document has cannot occur; the inner join with the counts leaves it
        # with fewer words than it needs.
        rarest = own.select("window", "items", F.posexplode("window").alias("offset", "word")).join(
            counts, "word").groupBy("window").agg(
            F.min(F.struct("n", "offset", "word")).alias("rarest"), F.first("items").alias("items"),
            F.count(F.lit(1)).alias("present")).filter(F.col("present") == F.size("window")).select(
            "window", "items", "rarest.word", "rarest.offset").checkpoint()
        start = F.col("pos") - F.col("offset")
        found.append(split.select("id", "words", F.posexplode_outer("words").alias("pos", "word"))
                     .join(F.broadcast(rarest), "word")
                     .filter((start >= 0) & (start + F.size("window") <= F.size("words")))
                     .filter(F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window"))
                     .select("id", start.alias("start"), F.size("window").alias("length"), "items"))
    hits = reduce(DataFrame.unionByName, found).groupBy("id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set(
            F.sequence("start", F.col("start") + F.col("length") - 1))))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    n = F.size("words")
    n_words = n - (F.element_at("words", 1) == "").cast("int") - ((n > 1) & (F.element_at("words", -1) == "")).cast("int")
    return split.select("id", n_words.cast("long").alias("n_words")).join(hits, "id", "left").select(
        F.col("id").alias(key), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and from how many items."""
    hits = benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))
