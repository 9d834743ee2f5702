"""Later copies of line runs against a comparison of all pairs of lines, over made-up texts of few lines."""

import random

from shoplens.llm.line_runs import drop_later_copies


def brute(rows, min_words):
    flat = [(i, n, line) for i, t in sorted(rows, key=lambda r: r[0]) if t is not None for n, line in enumerate(t.split("\n"))]
    gone = set()
    for b in range(len(flat)):
        for a in range(b):
            n = words = 0
            while b + n < len(flat) and flat[b + n][2] == flat[a + n][2] and flat[b + n][0] == flat[b][0] \
                    and flat[a + n][0] == flat[a][0]:
                words += len(flat[b + n][2].split())
                n += 1
            if words >= min_words:
                gone.update(flat[b + k][:2] for k in range(n))
    out = {i: None if t is None else "" for i, t in rows}
    for i, t in rows:
        if t is not None:
            out[i] = "\n".join(line for n, line in enumerate(t.split("\n")) if (i, n) not in gone)
    return out


def test_equals_brute_force(spark):
    rng = random.Random(8)
    lines = ["a b", "a b c", "", "d", "e f g h i", " j  k ", "l"]
    passage = "\n".join(rng.choices(lines, k=9))
    rows = [(i, "\n".join(rng.choices(lines + [passage, f"own {i}", f"line {i}"], k=rng.randrange(1, 9)))) for i in range(30)]
    rows += [(50, None), (51, ""), (52, "x y z\n" * 12), (53, rows[3][1])]
    df = spark.createDataFrame([(i, t, "z", 5) for i, t in rows], "doc_id long, text string, start string, id int")
    for min_words in (6, 15):
        out = drop_later_copies(df, min_words=min_words)
        assert {r.doc_id: r.text for r in out.collect()} == brute(rows, min_words)
        assert out.columns == [*df.columns, "removed_lines"]


def test_empty_table(spark):
    assert drop_later_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
