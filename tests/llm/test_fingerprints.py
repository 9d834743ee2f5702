"""Syncmer anchors against a plain search, and the pairing of documents across ranges. The texts are made up."""

import hashlib
import random

from shoplens.llm import fingerprints as fp


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeé", k=rng.randrange(1, 9))) for _ in range(n))


def test_an_edit_moves_no_other_anchor():
    text = words(1, 60)
    before, after = fp.anchors(text[:200]), fp.anchors(text[:200] + "~" * 5)
    assert set(before.tolist()) <= set(after.tolist())


def test_every_syncmer_is_an_anchor():
    text = f"{words(4, 1500)} {words(5, 50)} {words(6, 1500)} {words(5, 50)}"
    data, half = text.encode(), 2**32
    runs = [int.from_bytes(data[i:i + fp.SHORT], "little") for i in range(len(data) - fp.SHORT + 1)]
    order = [(r * int(fp._ODD[0]) % 2**64) // half for r in runs]
    want, inner = [], fp.LONG - fp.SHORT
    for i in range(len(data) - fp.LONG + 1):
        if min(order[i:i + inner + 1]) in (order[i], order[i + inner]):
            mixed = runs[i] * int(fp._ODD[1]) ^ (runs[i + inner] ^ runs[i] // half) * int(fp._ODD[2])
            want.append(mixed % 2**64 // half)
    assert fp.anchors(text).tolist() == want
    assert len(set(want)) < len(want)


def test_repeated_anchors_count_each_time():
    a, b = fp.anchors("one made-up line of a log\n" * 40), fp.anchors("one made-up line of a log\n" * 20)
    assert fp.likeness(a, a) == 1
    assert 0.4 < fp.likeness(a, b) < 0.6


def test_likeness():
    a, b = words(2, 900), words(3, 900)
    assert fp.likeness(fp.anchors(a), fp.anchors(a)) == 1
    assert fp.likeness(fp.anchors(a), fp.anchors(b)) < 0.1
    assert fp.likeness(fp.anchors(a), fp.anchors(a[:len(a) // 2] + b[:len(b) // 2])) > 0.25
    assert fp.likeness(fp.anchors(""), fp.anchors("")) == 1
    assert fp.likeness(fp.anchors(""), fp.anchors("x")) == 0


def test_long_texts_keep_anchors_of_a_shared_passage():
    for seed in range(10, 30):
        passage = words(seed, 60)
        a, b = (fp.anchors(f"{words(seed + i, 3000)} {passage} {words(seed + i + 1, 3000)}") for i in (100, 200))
        own = set(fp.anchors(passage).tolist())
        assert own.intersection(a.tolist()) & set(b.tolist())


def check(spark, rows):
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, range int")
    got = {r.doc_id: r.edited_sha256 for r in fp.with_next(
        df, fp._edited, "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                        "near_edited double, near_next double").collect()}
    ordered = sorted(((i, t or "") for i, t in rows), reverse=True)
    want = {}
    for (i, t), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        h = len(t) // 2
        want[i] = hashlib.sha256((t[:len(t) - h] + following[:h]).encode()).hexdigest()
    assert got == want


def test_next_document(spark):
    rows = [(i * i - 50, words(i, i % 40)) for i in range(100, 0, -1)] + [(99999, None), (-100, "")]
    check(spark, rows)
    check(spark, rows[:1])
    check(spark, rows[:2])
    check(spark, [])
    assert fp.fingerprint(spark.createDataFrame(rows, "doc_id long, text string")).count() == len(rows)
