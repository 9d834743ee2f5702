"""Personal data against plain pattern searches, slopes against differences, and spans no pattern finds.

All addresses and numbers are made up.
"""

import random
import re
import time

import numpy as np
import pytest

from shoplens.llm import personal_data as pd_
from shoplens.llm.tagger import Tagger


def plain(text):
    spans = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in m[0] if c.isdigit()]
        if 12 <= len(d) <= 19 and sum(x if i % 2 == 0 else x * 2 - 9 * (x > 4) for i, x in enumerate(d[::-1])) % 10 == 0:
            spans.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def test_patterns():
    rng = random.Random(6)
    pieces = ["a", "b.c", "@", "@@", "x@y.de", ".", "1", "25", "255", "0300", "4111 1111 1111 1111", "+1 (20", ") ", "-", " ", "é", "7" * 9]
    for _ in range(20000):
        text = "".join(rng.choices(pieces, k=rng.randrange(12)))
        assert pd_.pattern_spans(text) == plain(text), text
    assert pd_.pattern_spans("1" * 200_000 + "a." * 100_000) == []


def test_slopes():
    tagger = Tagger(3, hidden=3)
    tagger.weights = {k: v.astype(np.float64) for k, v in tagger.weights.items()}
    rng = np.random.default_rng(0)
    codes, tags = rng.integers(0, 9, (4, 6)), rng.integers(0, 3, (4, 6))
    slopes = tagger.learn(codes, tags)[1]
    for name, weights in tagger.weights.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), weights.shape)
        losses = []
        for step in (1e-2, -2e-2):
            weights[at] += step
            losses.append(tagger.learn(codes, tags)[0])
        weights[at] += 1e-2
        assert (losses[0] - losses[1]) / 2e-2 == pytest.approx(slopes[name][at], rel=0.02, abs=1e-3)


def test_tagger_finds_what_patterns_miss(spark):
    rng = random.Random(1)

    def text(i, phone):
        words = [rng.choice("lorem ipsum dolor sit amet".split()) for _ in range(40)]
        words[rng.randrange(40)] = phone
        words[rng.randrange(40)] = f"item {rng.randrange(90)}"
        return " ".join(words)

    def number():
        return f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"

    df = spark.createDataFrame([(i, text(i, "+1 " + number())) for i in range(200)], "doc_id long, text string")
    tagger = pd_.train(df)
    new = [(i, text(i, number()), "x") for i in range(100)] + [(900, None, ""), (901, "", ""), (902, "no sign", "")]
    out = {r.doc_id: r.spans for r in pd_.find_personal_data(
        spark.createDataFrame(new, "doc_id long, text string, spans string"), tagger).collect()}
    found = sum(any(s.kind == "phone" and "555-" in t[s.start:s.end] for s in out[i]) for i, t, _ in new[:100])
    assert found >= 85 and out[900] == out[901] == out[902] == []


def test_tagger_reads_addresses_in_texts_without_digits():
    rng = random.Random(3)

    def name(n):
        return "".join(rng.choices("abcdefghijklmnoprstuvw", k=n))

    def text(at, size=6):
        words = [rng.choice("lorem ipsum dolor sit amet".split()) for _ in range(60)]
        address = f"{name(size)}.{name(size)}{at}{name(size)}.{rng.choice(['com', 'org'])}"
        words[rng.randrange(60)] = address
        return " ".join(words), address

    tagger = Tagger(2 * len(pd_.KINDS) + 1).fit(pd_.training_batches(
        [text("@", rng.randrange(3, 16))[0] for _ in range(300)]))
    for at in (" (at) ", "[at]"):
        for size in (6, 14):
            made = [text(at, size) for _ in range(100)]
            assert not any(map(pd_.pattern_spans, (t for t, _ in made)))
            found = pd_.tagged_spans([t for t, _ in made], tagger)
            whole = sum(any(t[a:b] == address for a, _, b in spans) for (t, address), spans in zip(made, found))
            assert whole >= 85, (at, size, whole)
    assert pd_.tagged_spans(["lorem ipsum at dolor (sit amet)"], tagger) == [[]]


def test_document_counts(spark, small):
    rows = {r.doc_id: r for r in pd_.document_personal_data(spark, small).collect()}
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    for i, text in texts.items():
        spans = plain(text)
        assert [rows[i][f"n_{k}"] for k in pd_.KINDS] == [sum(s[1] == k for s in spans) for k in range(4)]
        assert {f"{pd_.KINDS[k]}:{a}:{b}" for a, k, b in spans} <= set(rows[i].spans.split(","))


def test_long_pages_of_mentions_take_linear_time():
    started = time.perf_counter()
    assert pd_.pattern_spans(" @user.name" * 180_000) == []
    assert len(pd_.pattern_spans(" a@user.name" * 20_000)) == 20_000
    assert time.perf_counter() - started < 5  # about half a second; comparing each mention with all text before it takes minutes
