"""Candidate pairs of similar sets in different groups, from combinations of their rarest tokens.

With all tokens in one order, rare ones first, two sets that share ``percent`` of
their union have at least two common tokens near the start of both: in a prefix
one token longer than the usual one. A rare token finds its partners by itself.
Frequent tokens are only looked up in pairs, so sets meet if they share two of
them. Very long sets, whose prefixes hold too many pairs, look them up singly;
sets near that length do both, so no pair falls between the two.

Sets that are already known to belong together need not meet. So a token counts
only where several groups have it, and a set leaves a token if even the smallest
of the others there is too large for what is left of the set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tokens of more sets than this are frequent.
FREQUENT = 64
#: Sets of more tokens than this look frequent tokens up singly.
LONG = 1000


def needed(size: Column, percent: int) -> Column:
    """Tokens that a set must share with any set that it is similar to."""
    return F.ceil(size * percent / 100).cast("int")


def reaches(rest: Column, size: Column, other: Column, percent: int) -> Column:
    """Whether ``rest`` common tokens could make sets of these two sizes similar."""
    return rest * (100 + percent) >= (size + other) * percent


def shared(sets: DataFrame, tokens: str) -> DataFrame:
    """``id``, ``token`` and its number of sets, ``n``, for each token of the array ``tokens`` that several sets have.

    The tokens are shuffled once, for their count and for the join with it. A set has each token once, so no token can have
    more rows than there are sets.
    """
    dealt = sets.select("id", F.explode(tokens).alias("token")).repartition("token")
    # Counting ids keeps both uses of the shuffled rows alike.
    return dealt.join(dealt.groupBy("token").agg(F.count("id").alias("n")).filter("n > 1"), "token")


def common_tokens(sets: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
    """``id``, ``size`` and the tokens that another set has as well (``common``), the rarest first, with their number of sets.

    ``sizes`` (``id`` and ``size``) saves a second look at the sets where they are not stored.
    """
    common = shared(sets, "shingles").repartition("id").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "token"))).alias("common"))
    return common.join(sets.select("id", F.size("shingles").alias("size")) if sizes is None else sizes, "id")


def prefixes(common: DataFrame, percent: int, extra: int = 1) -> DataFrame:
    """A row for each common token in the prefix of its set: ``id``, ``size``, ``token``, ``n`` and the tokens from it on (``rest``).

    Tokens of one set only come first in the order, so a set with many of them has no row.
    """
    own = F.col("size") - F.size("common")
    length = F.greatest(F.col("size") - needed(F.col("size"), percent) + 1 + extra - own, F.lit(0))
    return common.select("id", "size", own.alias("own"), F.posexplode(F.slice("common", F.lit(1), length))).select(
        "id", "size", F.col("col.token").alias("token"), F.col("col.n").alias("n"), (F.col("size") - F.col("own") - F.col("pos")).alias("rest"))


def pairs_with_hubs(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of each set with the one that has the fewest tokens of its own, for every token of a prefix.

    In a group of copies of one text that is the text itself or the copy nearest to it, so these few pairs link most of the group.
    """
    hubs = rows.groupBy("token").agg(F.max(F.struct((F.col("rest") / F.col("size")).alias("share"), "id", "size", "rest")).alias("hub"))
    near = rows.join(hubs, "token").filter((F.col("id") != F.col("hub.id")) & reaches(
        F.least("rest", "hub.rest"), F.col("size"), F.col("hub.size"), percent))
    return near.select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")).distinct()


def _contested(rows: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Rows whose key several groups have, without sets that are too different from all others there."""
    held = rows.groupBy(*keys).agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("size").alias("least"))
    least = F.greatest("least", needed(F.col("size"), percent))
    return rows.join(held.filter("low < high"), keys).filter(reaches(F.col("rest"), F.col("size"), least, percent)).select(rows.columns)


def pairs_across(rows: DataFrame, percent: int, frequent: int = FREQUENT, long: int = LONG) -> DataFrame:
    """Pairs ``a`` < ``b`` of sets in different groups that can be similar; ``rows`` are prefixes with a ``component``."""
    # The second pass drops the tokens that only one group has left after the first.
    rows = _contested(_contested(rows, ["token"], percent), ["token"], percent).checkpoint()
    alone = (F.col("n") <= frequent) | (F.col("size") > long)
    single = rows.filter(alone).withColumn("second", F.lit(None).cast("long"))
    held = rows.filter((F.col("n") > frequent) & (F.col("size") * percent <= long * 100)).groupBy("id", "size", "component").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("rest")).alias("place"), "token"))).alias("held"))
    heads = held.select("id", "size", "component", "held", F.posexplode("held").alias("at", "head"))
    combined = heads.select("id", "size", "component", F.col("head.token").alias("token"),
                            F.explode(F.slice("held", F.col("at") + 2, F.size("held"))).alias("next")).select(
        "id", "size", "component", "token", F.col("next.token").alias("second"), (1 - F.col("next.place")).alias("rest"))

    def meet(keyed: DataFrame, keys: list[str]) -> DataFrame:
        columns = [*keys, "id", "size", "component", "rest"]
        one = keyed.select(columns)
        other = one.toDF(*keys, "id_b", "size_b", "component_b", "rest_b")
        return one.join(other, keys).filter(
            (F.col("id") < F.col("id_b")) & (F.col("component") != F.col("component_b"))
            & reaches(F.least("rest", "rest_b"), F.col("size"), F.col("size_b"), percent)).select(
            F.col("id").alias("a"), F.col("id_b").alias("b"))

    pairs = _contested(combined, ["token", "second"], percent)
    return meet(single, ["token"]).unionByName(meet(pairs, ["token", "second"])).distinct()
