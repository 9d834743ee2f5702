"""Near-duplicate groups against a comparison of all pairs of small, made-up texts."""

import random

from shoplens.llm.near_duplicates import near_duplicates


def brute(rows, words, percent):
    def shingles(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i:i + words]) for i in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} - {()}

    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and both * 100 >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                label[y] = x
    return {i: (len(sets[i]), root(i)) for i in sets}


def made_texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(4000)]
    rows = [(1000, None), (1001, ""), (1002, "  \n"), (1003, "One two"), (1004, "one TWO"), (1005, "É a b c"), (1006, "é a b c")]
    for group in range(12):
        base = rng.choices(words, k=rng.choice([8, 60, 300]))
        for _ in range(rng.choice([1, 4, 30])):
            copy = [rng.choice(words) if rng.random() < rng.choice([0, 0.01, 0.03]) else w for w in base]
            rows.append((len(rows) * 7 % 991, " ".join(copy)))
    return rows


def test_groups_equal_brute_force(spark):
    rows = made_texts()
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, band int, id string")
    for words in (4, 5):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df, words=words).collect()}
        assert got == brute(rows, words, 80)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(df).collect() == []
