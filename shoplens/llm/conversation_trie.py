"""The trie of conversations that begin alike, with subtree sums from an Euler tour.

A node is a distinct sequence of first turns; the root is the empty one. A turn
is known by its place and the digest of its role and text, and the exclusive or
of the first d turns names their node at depth d, so no text is shuffled.

Subtrees are summed without walking the tree level by level. Each node gives an
enter and an exit arc, and each arc knows the next one of the tour. Ranking this
list finds every arc's distance from the end: tasks follow it through their own
range of arcs, and pointer jumping joins the pieces. Running sums over the arcs in that order then give a subtree's sum as the
difference between its exit and its enter arc.

No step gathers a conversation, a node's members or its children in one task:
turns and nodes are numbered by a sort in ranges, and running totals are taken in
blocks of equal size.

A null role or text counts as empty. Turns of a conversation follow their number,
null first, then their role and the MD5 of their text; repeated turns all
count. Without conversations there are no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ranking import global_rank
from ..session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Rows of one block of a running total; the blocks themselves are totalled in one task.
BLOCK = 1 << 16
#: Arcs that one task follows at once.
RANGE = 1 << 20


def running(rows: DataFrame, place: str, columns: list[str], total: Callable = F.sum,
            add: Callable[[Column, Column], Column] = Column.__add__) -> DataFrame:
    """Turn ``columns`` into their totals over all rows up to each, in the order of ``place`` (1, 2, 3, ...)."""
    blocks = rows.withColumn("block", F.shiftright(place, BLOCK.bit_length() - 1))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = blocks.groupBy("block").agg(*(total(c).alias(c) for c in columns)).select(
        "block", *(F.coalesce(total(c).over(before), F.lit(0)).alias(f"earlier_{c}") for c in columns))
    inside = Window.partitionBy("block").orderBy(place)
    return blocks.withColumns({c: total(c).over(inside) for c in columns}).join(earlier, "block").withColumns(
        {c: add(F.col(c), F.col(f"earlier_{c}")) for c in columns}).select(rows.columns)


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Each turn's ``conv_id``, ``depth`` and ``words``, the names of its node (``k1``, ``k2``) and of the parent, and whether it is the last."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", F.coalesce("turn", F.lit(-2**63)).alias("turn"), role.alias("role"), F.md5(text).alias("digest"),
                        F.regexp_count(text, F.lit(WORD)).alias("words"))
    ranked = global_rank(rows, [F.col(c) for c in ("conv_id", "turn", "role", "digest")])
    spans = ranked.groupBy("conv_id").agg(F.min("rank").alias("first"), F.max("rank").alias("last"))
    placed = ranked.join(spans, "conv_id").withColumn("depth", F.col("rank") - F.col("first") + 1)
    hashes = {f"own{i}": F.xxhash64(F.lit(i), "depth", "role", "digest") for i in (1, 2)}
    hashed = placed.withColumns(hashes).select(
        "conv_id", "rank", "depth", "words", (F.col("rank") == F.col("last")).alias("ends"), *hashes,
        F.col("own1").alias("k1"), F.col("own2").alias("k2")).checkpoint()
    through = running(hashed, "rank", ["k1", "k2"], F.bit_xor, Column.bitwiseXOR).checkpoint()
    # What stands before a conversation's first turn is taken out again.
    starts = through.filter("depth = 1").select("conv_id", *((F.col(f"k{i}").bitwiseXOR(F.col(f"own{i}"))).alias(f"start{i}") for i in (1, 2)))
    node = {f"k{i}": F.col(f"k{i}").bitwiseXOR(F.col(f"start{i}")) for i in (1, 2)}
    parent = {f"p{i}": F.col(f"k{i}").bitwiseXOR(F.col(f"own{i}")) for i in (1, 2)}
    return through.join(starts, "conv_id").withColumns(node).withColumns(parent).select(
        "conv_id", "depth", "words", *node, *parent, "ends")


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where the tour leaves the arcs of this task (``out``), and after how many steps, for each of them."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    rows = pa.Table.from_batches(held).sort_by("arc")
    arc, ahead = rows["arc"].to_numpy(), rows["next"].fill_null(-1).to_numpy()
    place = np.minimum(np.searchsorted(arc, ahead), len(arc) - 1)
    inside = arc[place] == ahead
    to, steps = np.where(inside, place, np.arange(len(arc))), inside.astype(np.int64)
    while (to != to[to]).any():
        steps, to = steps + steps[to], to[to]
    out = ahead[to]
    yield pa.RecordBatch.from_arrays([pa.array(arc), pa.array(out, mask=out < 0), pa.array(steps)], ["arc", "out", "steps"])


def distance_from_end(arcs: DataFrame, count: int) -> DataFrame:
    """``arc`` and ``steps`` to the last of ``count`` arcs, each of which names the ``next`` one (null: the last).

    Arcs of neighbouring conversations (``conv_id``) mostly follow each other. So each task first follows its own range of
    them, and only the arcs where the tour enters another range are ranked by pointer jumping.
    """
    partitions = max(int(arcs.sparkSession.conf.get("spark.sql.shuffle.partitions")), count // RANGE + 1)
    local = arcs.repartitionByRange(partitions, "conv_id", "arc").select("arc", "next").mapInArrow(
        _follow, "arc long, out long, steps long").checkpoint()
    entered = local.filter("out is not null").select(F.col("out").alias("arc")).distinct()
    crossing = F.col("out").isNotNull().cast("long")
    ranked = local.join(entered, "arc", "left_semi").select("arc", F.col("out").alias("next"), (F.col("steps") + crossing).alias("steps")).checkpoint()
    for _ in range(max(ranked.count() - 1, 0).bit_length()):
        ahead = ranked.select(F.col("arc").alias("next"), F.col("next").alias("further"), F.col("steps").alias("more"))
        jumped = ranked.filter("next is not null").join(ahead, "next").select(
            "arc", F.col("further").alias("next"), (F.col("steps") + F.col("more")).alias("steps"))
        ranked = ranked.filter("next is null").unionByName(jumped).checkpoint()
    rest = ranked.select(F.col("arc").alias("out"), F.col("steps").alias("rest"))
    return local.join(rest, "out", "left").select("arc", (F.col("steps") + F.coalesce(F.col("rest") + 1, F.lit(0))).alias("steps"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which each conversation ends.

    ``turns`` has the columns ``conv_id`` (an integer, never null), ``turn``, ``role`` and ``text``; ``conversations`` may list
    further ``conv_id`` without turns, which end at the root. A node is named by its smallest member, ``conv_id``, and its
    ``depth``. Besides its members and children it has the leaves of its subtree, and the words that a cache of common
    beginnings saves there: each node's last turn once for every member but one.

    The second table has ``member``, ``conv_id`` and ``depth``.
    """
    checkpoint_dir(turns.sparkSession)
    prefixes = turn_prefixes(turns).checkpoint()
    talking = prefixes.filter("depth = 1").select("conv_id", F.lit(False).alias("ends"))
    silent = conversations.select("conv_id").distinct().join(talking, "conv_id", "left_anti").select(
        "conv_id", F.lit(True).alias("ends")) if conversations is not None else talking.limit(0)
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    roots = talking.unionByName(silent).select(
        "conv_id", zero.alias("depth"), F.lit(0).alias("words"), zero.alias("k1"), zero.alias("k2"), none.alias("p1"), none.alias("p2"), "ends")
    members = prefixes.unionByName(roots)
    nodes = members.groupBy("depth", "k1", "k2").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"),
        F.max("p1").alias("p1"), F.max("p2").alias("p2")).checkpoint()
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("k1").alias("p1"), F.col("k2").alias("p2"),
                         F.col("conv_id").alias("parent_conv_id"))
    # In this order the children of a node have successive numbers.
    numbered = global_rank(nodes.join(above, ["depth", "p1", "p2"], "left"),
                           [F.col("depth"), F.col("parent_conv_id"), F.col("conv_id")], "id").checkpoint()
    families = numbered.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_conv_id").alias("conv_id")).agg(
        F.count(F.lit(1)).alias("n_children"), F.min("id").alias("first"), F.max("id").alias("last"))
    tree = numbered.join(families, ["depth", "conv_id"], "left").checkpoint()

    enter, leave = F.col("id") * 2, F.col("id") * 2 + 1
    lasts = tree.filter("last is not null").select(F.col("last").alias("id"), leave.alias("above"))
    after = F.when(F.col("depth") > 0, F.coalesce("above", enter + 2))
    arcs = tree.join(lasts, "id", "left").select("conv_id", F.explode(F.array(
        F.struct(enter.alias("arc"), F.coalesce(F.col("first") * 2, leave).alias("next")),
        F.struct(leave.alias("arc"), after.alias("next")))).alias("arc")).select("conv_id", "arc.*")
    count = 2 * tree.count()
    saved = (F.col("n_convs") - 1) * F.col("words")
    entering = F.col("arc") % 2 == 0
    tour = distance_from_end(arcs, count).withColumns({"id": F.shiftright("arc", 1), "place": F.lit(count) - F.col("steps")}).join(
        tree.select("id", F.col("first").isNull().cast("long").alias("leaves"), saved.alias("saved")), "id").select(
        "id", "place", entering.alias("entering"), *(F.when(entering, F.col(c)).otherwise(0).alias(c) for c in ("leaves", "saved")),
        F.col("leaves").alias("own_leaves"), F.col("saved").alias("own_saved"))
    subtrees = running(tour, "place", ["leaves", "saved"]).groupBy("id").agg(*(
        F.sum(F.when(F.col("entering"), F.col(f"own_{c}") - F.col(c)).otherwise(F.col(c))).alias(c) for c in ("leaves", "saved")))
    result = tree.join(subtrees, "id").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"),
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"))
    ends = members.filter("ends").select(F.col("conv_id").alias("member"), "depth", "k1", "k2").join(
        nodes.select("depth", "k1", "k2", "conv_id"), ["depth", "k1", "k2"]).select("member", "conv_id", "depth")
    return result, ends


def member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined members that end at each node, in ascending order.

    A digest needs its members one after the other, so a node's members pass through one task, but as a stream of ids of
    which the task keeps none.
    """
    keys = ["conv_id", "depth"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None

        def finished(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(rows, pa.schema({"conv_id": pa.int64(), "depth": pa.int64(), "digest": pa.string()}))

        for batch in batches:
            done = []
            for *key, member in zip(*(c.to_pylist() for c in batch.columns)):
                if key == node:
                    digest.update(b",%d" % member)
                    continue
                if node:
                    done.append({"conv_id": node[0], "depth": node[1], "digest": digest.hexdigest()})
                node, digest = key, hashlib.sha256(b"%d" % member)
            yield finished(done)
        if node:
            yield finished([{"conv_id": node[0], "depth": node[1], "digest": digest.hexdigest()}])

    return ends.select(*keys, "member").repartition(*keys).sortWithinPartitions(*keys, "member").mapInArrow(
        run, "conv_id long, depth long, digest string")


def trie_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie, each with a digest of the conversations that end there."""
    nodes, ends = conversation_trie(turns, conversations)
    return nodes.join(member_digests(ends), ["conv_id", "depth"], "left").select(
        *nodes.columns, F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
