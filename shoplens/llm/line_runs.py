"""Deletes later copies of repeated runs of lines, with a suffix array over line ids.

Every line that occurs more than once gets an id, and the ids of consecutive such
lines form sequences. Distributed prefix doubling ranks the suffixes of all
sequences by their first 1, 2, 4, ... lines. Suffixes that share their first n
lines are one interval of the suffix array; the ranks of the two overlapping
halves of those n lines name it. The first suffix of an interval, by document
and line, is the original and the others are later copies.

A run counts from ``min_words`` words on. For each line the shortest such runs
that start and end there are looked up; together they cover every maximal
repeated run of that length, and nothing else.

Texts that are null or empty stay as they are, as does any text without a later
copy. A text of nothing but later copies becomes empty. Copies may overlap: of a
line that fills a whole text, the first one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ranking import global_rank
from ..session import checkpoint_dir
from ..sources.tables import read_table

MIN_WORDS = 50


def _ranked(rows: DataFrame, first: str, second: str, name: str) -> DataFrame:
    """Add the rank of the pair (``first``, ``second``) among all distinct pairs; null without a second."""
    pairs = rows.filter(F.col(second).isNotNull()).select(first, second).distinct()
    ranks = global_rank(pairs, [F.col(first), F.col(second)], name)
    return rows.join(ranks, [first, second], "left").drop(second)


def _repeated_lines(documents: DataFrame, min_words: int) -> DataFrame:
    """Lines that occur more than once, in sequences of at least ``min_words`` words.

    ``before`` and ``after`` count the words of the sequence up to the line, without and with it.
    """
    line = F.col("line")
    lines = documents.select("id", F.posexplode(F.split("text", "\n")).alias("at", "line")).select(
        "id", "at", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(7), "line").alias("h2"),
        F.when(F.trim(line) == "", 0).otherwise(F.size(F.split(F.trim(line), r"\s+"))).alias("words"))
    repeated = lines.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    document = Window.partitionBy("id").orderBy("at")
    sequence = Window.partitionBy("id", "sequence")
    return (
        lines.join(repeated, ["h1", "h2"], "left_semi")
        .withColumn("sequence", F.col("at") - F.row_number().over(document))
        .withColumn("after", F.sum("words").over(sequence.orderBy("at")))
        .withColumn("total", F.sum("words").over(sequence))
        .withColumns({"first": F.min("at").over(sequence), "last": F.max("at").over(sequence)})
        .filter(F.col("total") >= min_words)
        .withColumn("before", F.col("after") - F.col("words"))
        .checkpoint()
    )


def _shortest_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs of at least ``min_words`` words from each line on and up to each line."""
    sequence = Window.partitionBy("id", "sequence")
    following = F.min("at").over(sequence.orderBy("before").rangeBetween(min_words, Window.unboundedFollowing)) - 1
    preceding = F.max("at").over(sequence.orderBy("after").rangeBetween(Window.unboundedPreceding, -min_words)) + 1
    end = F.coalesce(following, F.when(F.col("total") - F.col("before") >= min_words, F.col("last")))
    start = F.coalesce(preceding, F.when(F.col("after") >= min_words, F.col("first")))
    runs = lines.select("id", "at", start.alias("start"), end.alias("end")).select("id", F.explode(F.array(
        F.struct(F.col("at").alias("start"), F.col("end")), F.struct(F.col("start"), F.col("at").alias("end")))).alias("run"))
    length = F.col("end") - F.col("start") + 1
    return runs.select("id", "run.*").filter("start is not null and end is not null").distinct().select(
        "id", "start", "end", F.floor(F.log2(length.cast("double"))).cast("int").alias("level")).checkpoint()


def later_copies(documents: DataFrame, key: str = "doc_id", text: str = "text",
                 min_words: int = MIN_WORDS) -> DataFrame:
    """``id``, ``start`` and ``end`` (line numbers from 0) of runs that repeat an earlier one."""
    checkpoint_dir(documents.sparkSession)
    lines = _repeated_lines(documents.select(F.col(key).alias("id"), F.col(text).alias("text")), min_words)
    runs = _shortest_runs(lines, min_words)
    deepest = runs.agg(F.max("level")).first()[0] or 0
    suffixes = _ranked(lines.select("id", "sequence", "at", "h1", "h2"), "h1", "h2", "rank0").drop("h1").checkpoint()
    order = Window.partitionBy("id", "sequence").orderBy("at")
    for level in range(1, deepest + 1):
        previous = f"rank{level - 1}"
        suffixes = _ranked(suffixes.withColumn("rest", F.lead(previous, 2 ** (level - 1)).over(order)),
                           previous, "rest", f"rank{level}").checkpoint()
    ranks = suffixes.select("id", "at", F.array(*(f"rank{i}" for i in range(deepest + 1))).alias("ranks"))
    half = F.pow(F.lit(2), F.col("level")).cast("int")
    named = (
        runs.join(ranks.withColumnRenamed("at", "start"), ["id", "start"])
        .withColumns({"head": F.col("ranks")[F.col("level")], "at": F.col("end") - half + 1}).drop("ranks")
        .join(ranks, ["id", "at"])
        .select("id", "start", "end", "head", F.col("ranks")[F.col("level")].alias("tail"), "level",
                (F.col("end") - F.col("start")).alias("span"))
    ).checkpoint()
    interval = ["level", "span", "head", "tail"]
    originals = named.groupBy(*interval).agg(F.min(F.struct("id", "start")).alias("original"),
                                             F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    return named.join(originals, interval).filter(F.struct("id", "start") != F.col("original")).select(
        "id", "start", "end")


def drop_later_copies(documents: DataFrame, key: str = "doc_id", text: str = "text",
                      min_words: int = MIN_WORDS) -> DataFrame:
    """All columns and rows of ``documents``, ``text`` without later copies, and ``removed_lines``."""
    copies = later_copies(documents, key, text, min_words)
    ends = Window.partitionBy("id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    # What stays before a copy begins where all earlier copies have ended.
    gaps = copies.withColumn("from", F.coalesce(F.max("end").over(ends) + 1, F.lit(0))).groupBy("id").agg(
        F.array_sort(F.collect_list(F.when(F.col("start") > F.col("from"), F.struct("from", "start")))).alias("gaps"),
        (F.max("end") + 1).alias("rest"))
    cut = gaps.select(F.struct("id", "gaps", "rest").alias("__cut"))
    lines = F.split(F.col(text), "\n")
    kept = F.concat(
        F.flatten(F.transform("__cut.gaps", lambda g: F.slice(lines, g["from"] + 1, g["start"] - g["from"]))),
        F.slice(lines, F.col("__cut.rest") + 1, F.greatest(F.size(lines) - F.col("__cut.rest"), F.lit(0))))
    joined = documents.join(cut, F.col(key) == F.col("__cut.id"), "left")
    return joined.select(
        *(F.when(F.col("__cut").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")).alias(text)
          if c == text else F.col(f"`{c}`") for c in documents.columns if c != "removed_lines"),
        F.when(F.col("__cut").isNull(), 0).otherwise(F.size(lines) - F.size(kept)).alias("removed_lines"))


def documents_without_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document or line holds."""
    return drop_later_copies(read_table(spark, folder, "documents").select("doc_id", "text"))
