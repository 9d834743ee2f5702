"""Quality scores from a byte-level convolutional network written in numpy.

A text is covered by overlapping chunks of 256 bytes. Learned filters slide over
every byte, each filter's largest response in a chunk is kept, and a small dense
layer turns them into the chunk's logit. The mean, the least and the greatest
logit of all chunks give one probability for the document.

The network learns from a bounded sample of labelled texts, chosen by a hash of
their keys. Texts that are null or empty are scored as one chunk of padding.
Without labels of both kinds every text gets the share of good labels, or 1.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .batches import map_texts

SAMPLE = 6000
STEPS = 900
STEP, WIDTH, FILTERS, HIDDEN = 128, 6, 24, 12
KEEP = 0.3


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Adam:
    """Adam updates of named arrays in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float, least: float = 1e-8):
        self.weights, self.rate, self.least, self.step = weights, rate, least, 0  # slopes far below ``least`` move nothing
        self.first = {k: np.zeros_like(v) for k, v in weights.items()}
        self.second = {k: np.zeros_like(v) for k, v in weights.items()}

    def update(self, slopes: dict[str, np.ndarray], rows: dict[str, np.ndarray] | None = None) -> None:
        """Move the weights down their slopes; an array named in ``rows`` has slopes for those rows
        only, and the rest of it stands still."""
        self.step += 1
        scale = self.rate * np.sqrt(1 - 0.99**self.step) / (1 - 0.9**self.step)
        for k, slope in slopes.items():
            at = (rows or {}).get(k)
            first, second = (m[k] if at is None else m[k].take(at, 0) for m in (self.first, self.second))
            first += 0.1 * (slope - first)
            second += 0.01 * (slope * slope - second)
            if at is not None:
                self.first[k][at], self.second[k][at] = first, second
            self.weights[k][... if at is None else at] -= scale * first / (np.sqrt(second) + self.least)


class ChunkNetwork:
    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.weights = {
            "filters": rng.normal(0, 0.3, (WIDTH, 256, FILTERS)),
            "hidden": rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN)),
            "hidden_bias": np.zeros(HIDDEN),
            "out": rng.normal(0, HIDDEN**-0.5, HIDDEN),
            "out_bias": np.zeros(1),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}
        self.document = np.array([1, 0, 0, 0], np.float32)  # weights of mean, least, greatest and 1

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Each filter at each place of the last axis; the last places lack bytes to look at."""
        n = data.shape[-1] - WIDTH + 1
        total = self.weights["filters"][0].take(data[..., :n], axis=0)
        for i in range(1, WIDTH):
            total += self.weights["filters"][i].take(data[..., i:i + n], axis=0)
        return total

    def _chunk_logits(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w = self.weights
        active = np.maximum(np.tanh(pooled) @ w["hidden"] + w["hidden_bias"], 0)
        return active, active @ w["out"] + w["out_bias"]

    def logits(self, text: str) -> np.ndarray:
        """The logit of every chunk."""
        data = np.frombuffer(text.encode(), np.uint8)
        blocks = max(2, -(-len(data) // STEP))
        padded = np.zeros(blocks * STEP + WIDTH - 1, np.uint8)
        padded[:len(data)] = data
        pooled = np.concatenate([
            self.responses(padded[i * STEP:min(i + 16, blocks) * STEP + WIDTH - 1]).reshape(-1, STEP, FILTERS).max(axis=1)
            for i in range(0, blocks, 16)])
        return self._chunk_logits(np.maximum(pooled[:-1], pooled[1:]))[1]

    def summary(self, text: str) -> np.ndarray:
        logits = np.clip(self.logits(text), -20, 20)
        return np.array([logits.mean(), logits.min(), logits.max(), 1])

    def score(self, text: str) -> float:
        return float(_sigmoid(self.summary(text) @ self.document))

    def fit(self, texts: list[str], good: np.ndarray, steps: int = STEPS, batch: int = 64) -> ChunkNetwork:
        """Learn the chunk network from random chunks, then how to combine a document's chunks."""
        rng, adam, w = np.random.default_rng(1), Adam(self.weights, 0.004), self.weights
        data = [np.frombuffer(t.encode(), np.uint8) for t in texts]
        kinds = [np.flatnonzero(good == k) for k in (0, 1)]
        size = 2 * STEP + WIDTH - 1
        for _ in range(steps):
            chosen = np.concatenate([rng.choice(k, batch // 2) for k in kinds])
            chunks = np.zeros((batch, size), np.uint8)
            for row, i in zip(chunks, chosen):
                start = rng.integers(0, max(1, len(data[i]) - size + 1))
                part = data[i][start:start + size]
                row[:len(part)] = part
            responses = self.responses(chunks)
            at = responses.argmax(axis=1)
            squashed = np.tanh(np.take_along_axis(responses, at[:, None], 1)[:, 0])
            active, logits = self._chunk_logits(np.arctanh(np.clip(squashed, -0.999999, 0.999999)))
            error = ((_sigmoid(logits) - good[chosen]) / batch).astype(np.float32)
            back = error[:, None] * w["out"] * (active > 0)
            slopes = {"out": error @ active, "out_bias": error.sum(keepdims=True), "hidden": squashed.T @ back,
                      "hidden_bias": back.sum(0), "filters": np.zeros_like(w["filters"])}
            pooled = (back @ w["hidden"].T) * (1 - squashed**2)
            for i in range(WIDTH):
                seen = np.take_along_axis(chunks, at + i, 1)
                np.add.at(slopes["filters"][i], (seen, np.arange(FILTERS)), pooled)
            adam.update(slopes)
        features = np.array([self.summary(t) for t in texts])
        document = {"w": np.array([0.5, 0, 0, 0])}
        adam = Adam(document, 0.02)
        for _ in range(1500):
            error = _sigmoid(features @ document["w"]) - good
            adam.update({"w": error @ features / len(good) + 0.001 * document["w"]})
        self.document = document["w"]
        return self


class Constant:
    """Scores every text alike."""

    def __init__(self, value: float):
        self.value = value

    def score(self, text: str) -> float:
        return self.value


def train(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          sample: int = SAMPLE) -> ChunkNetwork | Constant:
    """Fit a network on at most ``sample`` labelled texts."""
    # The limit bounds what is broadcast and what the driver gets.
    chosen = labels.filter(F.col(label).isin(0, 1)).select(F.col(key).alias("id"), F.col(label).cast("int").alias("good")) \
        .orderBy(F.xxhash64("id"), "id").limit(sample)
    rows = documents.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).join(
        F.broadcast(chosen), "id").select("id", "good", "text").collect()
    rows.sort(key=lambda r: r.id)
    good = np.array([r.good for r in rows])
    if len(set(good.tolist())) < 2:
        return Constant(float(good.mean()) if len(good) else 1.0)
    return ChunkNetwork().fit([r.text for r in rows], good)


def score(documents: DataFrame, model: ChunkNetwork | Constant, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score``, the probability that the whole text is good."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return map_texts(documents, key, text, lambda texts: [[shared.value.score(t) for t in texts]], "score double")


def held_out(key: str = "doc_id", parts: int = 5):
    """True for the rows that no model may learn from."""
    return F.crc32(F.col(key).cast("string")) % parts == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a network that learns from four fifths of the labels."""
    documents = read_table(spark, folder, "documents")
    model = train(documents, read_table(spark, folder, "labels").filter(~held_out()))
    return score(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP).cast("int").alias("predicted"))
