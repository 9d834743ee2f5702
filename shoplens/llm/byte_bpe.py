"""Byte-level BPE encoding and decoding with the rank files of public tokenizers.

A text is cut into pre-tokens by the tokenizer's split pattern. Encoding a
pre-token has two tiers: a minimal perfect hash over the vocabulary finds the
id of a pre-token that is itself a token; any other is merged pair by pair, with
a heap of candidate merges over its linked bytes, so a pre-token of n bytes
takes O(n log n) steps.

Texts that are null count as empty and give no ids. No special tokens are used:
their strings are ordinary text.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ..sources.tables import read_table
from .batches import map_texts

RANK_FILE = "byte_bpe_50k.tiktoken"
#: Split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens whose ids a worker remembers; it starts afresh beyond that.
REMEMBERED = 1_000_000


_BEYOND_LATIN = re.compile("[^\\x00-\\x1b\\x20-\\u024f]").search  # nor the four separators that only one matcher counts as space


def _for_latin(pattern: str) -> str:
    """The same pattern for texts of characters below U+0250, with its classes spelt out.

    The standard library's matcher knows no such classes, but takes half the time.
    """
    for name in (r"\p{L}", r"\p{N}"):
        members = regex.findall(name, "".join(map(chr, range(0x250))))
        pattern = pattern.replace(f" ?{name}+", f" ?[{''.join(members)}]+").replace(name, "".join(members))
    return pattern


class PerfectHash:
    """Gives each of n keys a slot of its own among n, from one seed per bucket of about four keys."""

    def __init__(self, keys: list[bytes]):
        self.size = max(1, len(keys))
        self.seeds = [0] * (self.size // 4 + 1)
        self.slots = [-1] * self.size
        buckets: dict[int, list[int]] = {}
        for i, key in enumerate(keys):
            buckets.setdefault(xxh3_64_intdigest(key) % len(self.seeds), []).append(i)
        for bucket, members in sorted(buckets.items(), key=lambda x: -len(x[1])):
            seed = 1
            while True:
                taken = {xxh3_64_intdigest(keys[i], seed) % self.size for i in members}
                if len(taken) == len(members) and all(self.slots[s] < 0 for s in taken):
                    break
                seed += 1
            self.seeds[bucket] = seed
            for i in members:
                self.slots[xxh3_64_intdigest(keys[i], seed) % self.size] = i

    def find(self, key: bytes) -> int:
        """Index of the only key that ``key`` can equal."""
        seed = self.seeds[xxh3_64_intdigest(key) % len(self.seeds)]
        return self.slots[xxh3_64_intdigest(key, seed) % self.size]


class Tokenizer:
    """Encodes and decodes with one rank file; small enough to be sent to every task."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.pattern = pattern
        self.keys = list(ranks)
        self.ids = list(ranks.values())
        self.hash = PerfectHash(self.keys)
        self._start()

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Tokenizer:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}, pattern)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k in ("ranks", "pattern", "keys", "ids", "hash")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def _start(self) -> None:
        self.split_any = regex.compile(self.pattern).findall
        self.split_latin = re.compile(_for_latin(self.pattern)).findall
        self.known = _Remembered(self)
        by_id = [b""] * (max(self.ids, default=-1) + 1)
        for key, i in self.ranks.items():
            by_id[i] = key
        self.lengths = np.fromiter(map(len, by_id), np.int64, len(by_id))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(by_id), np.uint8)

    def encode_piece(self, piece: bytes) -> list[int]:
        i = self.hash.find(piece)
        return [self.ids[i]] if i >= 0 and self.keys[i] == piece else self.merge(piece)

    def merge(self, piece: bytes) -> list[int]:
        """Join the adjacent pair of lowest rank, leftmost first, until no pair is a token."""
        rank, n = self.ranks.get, len(piece)
        end = list(range(1, n + 1))  # where the part that starts here ends; 0 once it is joined to the left
        before = list(range(-1, n))
        # A candidate is one number: rank, start and end of the joined part, 32 bits for each of the last two.
        heap = [r << 64 | i << 32 | i + 2 for i in range(n - 1) if (r := rank(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            candidate = heapq.heappop(heap)
            left, stop = candidate >> 32 & 0xFFFFFFFF, candidate & 0xFFFFFFFF
            middle = end[left]
            if not middle or middle >= n or end[middle] != stop:
                continue  # one of the two parts has changed since
            end[left], end[middle] = stop, 0
            if stop < n:
                before[stop] = left
                if (r := rank(piece[left:end[stop]])) is not None:
                    heapq.heappush(heap, r << 64 | left << 32 | end[stop])
            if left and (r := rank(piece[before[left]:stop])) is not None:
                heapq.heappush(heap, r << 64 | before[left] << 32 | stop)
        parts, i = [], 0
        while i < n:
            parts.append(self.ranks[piece[i:end[i]]])
            i = end[i]
        return parts

    def encode(self, text: str) -> np.ndarray:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        return np.frombuffer(b"".join(map(self.known.__getitem__, self.split(text))), np.int32)

    def split(self, text: str) -> list[str]:
        return (self.split_any if _BEYOND_LATIN(text) else self.split_latin)(text)

    def decode(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        offsets = np.repeat(self.starts[ids] - ends + lengths, lengths)
        return self.bytes[offsets + np.arange(len(offsets))].tobytes()


class _Remembered(dict):
    """Packed ids by pre-token, worked out when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        self.encode = tokenizer.encode_piece

    def __missing__(self, piece: str) -> bytes:
        self[piece] = ids = array("i", self.encode(piece.encode())).tobytes()
        return ids


def encode(documents: DataFrame, tokenizer: Tokenizer, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` (array<int>), the token ids of each whole text."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def compute(texts: list[str]) -> list:
        ids = [shared.value.encode(t) for t in texts]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))]

    return map_texts(documents, key, text, compute, "ids array<int>")


def decode(encoded: DataFrame, tokenizer: Tokenizer, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """All columns of ``encoded`` and ``decoded`` (binary), the bytes its ids stand for; null ids give none."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)
    rest = [f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema]
    at = encoded.columns.index(ids)

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts = [shared.value.decode(x.values.to_numpy() if x.is_valid else np.zeros(0, np.int32))
                         for x in part.column(at)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())],
                                                 [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, ", ".join([*rest, "decoded binary"]))


def token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    tokenizer = Tokenizer.from_file(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE))
    encoded = encode(read_table(spark, folder, "documents"), tokenizer)
    return decode(encoded, tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
