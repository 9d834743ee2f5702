"""Benchmark hits against a search at every position, over made-up texts of few words."""

import random
import re

from shoplens.llm import decontamination


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute(documents, items, length):
    out = {}
    for i, text in documents:
        doc, hit, found = words(text), set(), set()
        for item, item_text in items:
            w = words(item_text)
            size = min(length, len(w))
            for s in range(len(w) - size + 1 if w else 0):
                for at in range(len(doc) - size + 1):
                    if doc[at:at + size] == w[s:s + size]:
                        hit.update(range(at, at + size))
                        found.add(str(item))
        out[i] = (len(doc), len(hit), sorted(found))
    return out


def test_hits_equal_brute_force(spark, monkeypatch):
    rng = random.Random(3)

    def made(n):
        return "".join(rng.choice(["Ab", "b", "É", "é", "d7", "zz"]) + rng.choice([" ", "-", ". ", "\n"]) for _ in range(n))

    items = [(1, made(14)), (2, "b"), (10, "zz, d7 é"), (3, None), (4, " !"), (5, made(6)), (6, "never seen words")]
    items.append((7, items[0][1]))
    documents = [(i, made(rng.randrange(60))) for i in range(40)] + [(90, None), (91, ""), (92, "..."), (93, "!zz d7 É")]
    documents.append((94, "x " + items[0][1] + items[0][1]))
    df = spark.createDataFrame([(i, t, "x") for i, t in documents], "doc_id long, text string, words string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for length in (10, 4):
        monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", 3 if length == 4 else 1000)
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in
               decontamination.benchmark_hits(df, bench, words=length).collect()}
        assert got == brute(documents, items, length)


def test_empty_tables(spark):
    df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert decontamination.benchmark_hits(df.limit(0), bench).collect() == []
    assert decontamination.benchmark_hits(df, bench.limit(0)).first().n_hit == 0
