"""Document fingerprints from closed syncmers.

A run of 16 bytes is a closed syncmer if the least hash among its inner runs of
8 bytes is that of the first or of the last one. Whether a run is chosen depends
on its own bytes alone, so an edit moves no anchor outside the edited place. The fingerprint holds
the hash of every syncmer in the order of the text, repeated ones too, so it grows
with the text and keeps its part of any shared passage. Two fingerprints are alike
in so far as they share anchors in the same order.

A text of fewer than 16 bytes has one anchor, the hash of the whole; an empty or
null text has an empty fingerprint. Equal texts have equal fingerprints.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh32_intdigest

from ..sources.tables import read_table
from .batches import SLICE_BYTES, map_texts

LONG, SHORT = 16, 8

_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
_HALF = np.uint64(32)


def anchors(text: str) -> np.ndarray:
    """32-bit hashes of the anchors in text order."""
    data = text.encode()
    if len(data) < LONG:
        return np.array([xxh32_intdigest(data)][:len(data)], np.uint32)
    runs = np.ndarray(len(data) - SHORT + 1, "<u8", data, strides=(1,))
    order = (runs * _ODD[0] >> _HALF).astype(np.uint32)
    inner = LONG - SHORT
    least = np.minimum(order[:-1], order[1:])
    least = np.minimum(least[:-2], least[2:])
    least = np.minimum(least[:-4], least[4:])
    least = np.minimum(least[:len(order) - inner], order[inner:])
    at = np.flatnonzero((order[:-inner] == least) | (order[inner:] == least))
    mixed = runs[at] * _ODD[1] ^ (runs[at + inner] ^ runs[at] >> _HALF) * _ODD[2]
    return (mixed >> _HALF).astype(np.uint32)


def encoded(found: np.ndarray) -> str:
    return found.astype(">u4").tobytes().hex()


def _numbered(found: np.ndarray) -> np.ndarray:
    """Anchors told apart by how often the same one stood before."""
    order = np.argsort(found, kind="stable")
    ranked = found[order]
    result = np.empty(len(found), np.uint64)
    result[order] = ranked.astype(np.uint64) << _HALF | (np.arange(len(found)) - np.searchsorted(ranked, ranked)).astype(np.uint64)
    return result


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Largest number of anchors that both hold in the same order, as a share of the larger fingerprint.

    The first of several equal anchors is compared with the first in the other fingerprint, the second with the second.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    _, own, other = np.intersect1d(_numbered(a), _numbered(b), assume_unique=True, return_indices=True)
    ends: list[int] = []
    for i in other[np.argsort(own)].tolist():
        if not ends or i > ends[-1]:
            ends.append(i)
        else:
            ends[bisect_left(ends, i)] = i
    return len(ends) / max(len(a), len(b))


def fingerprint(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the ``fingerprint`` of each whole text, as hexadecimal digits."""
    return map_texts(documents, key, text, lambda texts: [[encoded(anchors(t)) for t in texts]], "fingerprint string")


def with_next(documents: DataFrame, compute, schema: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Apply ``compute(text, next_text, carried)`` to every document and the one after it by descending key.

    The first document follows the last. ``compute`` returns the row's values and what to carry to the next call.
    The texts are shuffled once, into ranges of keys. The document that starts a range also goes to the range
    below, where its successor is, so no range waits for another and no task sees more than it streams.
    """
    spark = documents.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    shares = [i / (4 * tasks) for i in range(1, 4 * tasks)]
    low, high, cuts = rows.agg(F.min("id"), F.max("id"), F.percentile_approx("id", shares, 20 * len(shares))).first()
    cuts = np.array(sorted({low, *(cuts or [])}) if low is not None else [0])

    def place(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            own = np.searchsorted(cuts, ids, side="right") - 1
            starts, ends = np.flatnonzero(cuts[own] == ids), np.flatnonzero(ids == high)
            take = np.concatenate([np.arange(len(ids)), starts, ends])
            ranges = np.concatenate([own, own[starts] - 1, np.full(len(ends), -1)])
            turn = np.concatenate([-ids, -ids[starts], np.full(len(ends), np.iinfo(np.int64).max)])
            for at in range(0, len(take), 1000):
                part = batch.take(pa.array(take[at:at + 1000]))
                yield pa.RecordBatch.from_arrays([pa.array(ranges[at:at + 1000]), pa.array(turn[at:at + 1000]),
                                                  *part.columns], ["range", "turn", "id", "text"])

    def pairs(batches):
        before, out, size = None, [], 0
        for batch in batches:
            for span, doc, words in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))):
                carried = None
                if before and before[0] == span:
                    values, carried = compute(before[2], words, before[3])
                    out.append([before[1], *values])
                    size += len(before[2])
                before = (span, doc, words, carried)
                if size > SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in out], kinds)
                    out, size = [], 0
        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in out], kinds)

    result = f"`{key}` long, {schema}"
    kinds = to_arrow_schema(StructType.fromDDL(result))
    names = kinds.names
    return rows.mapInArrow(place, "range long, turn long, id long, text string").repartition(tasks, "range") \
        .sortWithinPartitions("range", "turn").mapInArrow(pairs, result)


def _edited(text: str, following: str, carried: np.ndarray | None) -> tuple[list, np.ndarray]:
    half = len(text) // 2
    edited = text[:len(text) - half] + following[:half]
    own = anchors(text) if carried is None else carried
    changed, other = anchors(edited), anchors(following)
    return [len(text), hashlib.sha256(edited.encode()).hexdigest(), encoded(own), encoded(changed),
            likeness(own, changed), likeness(own, other)], other


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How far fingerprints tell a half-replaced document from an unrelated one.

    The second half of each document is replaced by the start of the next document.
    """
    return with_next(read_table(spark, folder, "documents"), _edited,
                     "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                     "near_edited double, near_next double")
