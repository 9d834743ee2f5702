"""Groups of the similarity join against a comparison of all pairs of small, made-up texts."""

import random

import pytest

from shoplens.llm import jaccard_join, near_duplicates, set_pairs
from shoplens.llm.jaccard_join import jaccard_groups

from .test_near_duplicates import brute, made_texts


def edited_copies(copies, words=150, edits=12, seed=3):
    """Copies of one text, each with up to ``edits`` words replaced; some are copies of copies or cut short."""
    rng = random.Random(seed)
    texts = [[f"w{i}" for i in range(words)]]
    for n in range(copies):
        text = list(rng.choice(texts[-3:] if n % 4 == 0 else texts[:1]))
        for _ in range(rng.randrange(edits)):
            text[rng.randrange(len(text))] = f"x{rng.randrange(10**9)}"
        texts.append(text[:len(text) - rng.choice([0, 0, 0, 5])])
    return [(i, " ".join(t)) for i, t in enumerate(texts)]


def groups(spark, rows, **options):
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, size int, id string")
    return {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_groups(df, **options).collect()}


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_groups_equal_brute_force(spark, words, percent):
    rows = made_texts() + [(2000 + i, t) for i, t in edited_copies(60)]
    assert groups(spark, rows, words=words, percent=percent) == brute(rows, words, percent)


def test_frequent_tokens_and_long_sets(spark, monkeypatch):
    """Small bounds make most tokens frequent and some sets long."""
    monkeypatch.setattr(set_pairs.pairs_across, "__defaults__", (2, 140))
    rows = edited_copies(120, edits=20)
    rows += [(1000 + i, t + " " + " ".join(f"y{j}" for j in range(30 * (i % 3)))) for i, t in edited_copies(40, seed=9)]
    assert groups(spark, rows, words=3, percent=90) == brute(rows, 3, 90)


@pytest.mark.parametrize("find, module", [(jaccard_join.jaccard_groups, jaccard_join), (near_duplicates.near_duplicates, near_duplicates)])
def test_compared_pairs_grow_with_one_group_of_copies(spark, monkeypatch, find, module):
    """All copies stem from one text. Comparing them with each other would take four times as many pairs for twice the copies."""
    compared = []

    def count(source):
        def pairs(*args):
            found = source(*args).checkpoint()
            compared[-1] += found.count()
            return found

        return pairs

    for name in ("pairs_with_hubs", "pairs_across"):
        monkeypatch.setattr(module, name, count(getattr(set_pairs, name)))
    for copies in (300, 600):
        rng = random.Random(copies)
        texts = [[f"w{i}" if rng.random() > share else f"x{rng.randrange(10**9)}" for i in range(150)]
                 for share in (rng.random() * 0.06 for _ in range(copies))]
        compared.append(0)
        find(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    assert compared[1] < 2.6 * compared[0] + 20 and compared[1] < 20 * 600


def test_empty_table_and_very_long_text(spark):
    assert groups(spark, []) == {}
    text = " ".join(f"w{i}" for i in range(200_000))
    assert groups(spark, [(5, text), (3, text + " more"), (4, None)]) == {5: (199_996, 3), 3: (199_997, 3), 4: (0, 4)}
