"""Nodes of the conversation trie against a plain dictionary of prefixes. The chat turns are made up for the tests."""

import hashlib
import re
from collections import defaultdict

import pytest

from shoplens.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, id int, depth string"


def brute(rows, silent=()):
    talks = defaultdict(list, {c: [] for c in silent})
    for conv, turn, role, text in rows:
        talks[conv].append((turn is not None, turn or 0, role or "", hashlib.md5((text or "").encode()).hexdigest(), text or ""))
    nodes = defaultdict(list)
    for conv, turns in talks.items():
        path = [(role, text) for _, _, role, _, text in sorted(turns)]
        for depth in range(len(path) + 1):
            nodes[tuple(path[:depth])].append((conv, depth == len(path)))
    found = []
    for path, members in nodes.items():
        inside = {p: m for p, m in nodes.items() if p[:len(path)] == path}
        parents = {p[:-1] for p in nodes if p}
        ends = ",".join(str(c) for c, last in sorted(members) if last)
        found.append((
            min(members)[0], len(path), min(nodes[path[:-1]])[0] if path else None, len(members),
            sum(p[:-1] == path for p in nodes if p), sum(p not in parents for p in inside),
            sum((len(m) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p, m in inside.items() if p),
            hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=lambda r: r[:2])


def nodes(spark, rows, silent=()):
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    convs = spark.createDataFrame([(c,) for c in silent], "conv_id long") if silent else None
    return sorted(map(tuple, conversation_trie.trie_digests(turns, convs).collect()), key=lambda r: r[:2])


@pytest.mark.parametrize("block", [4, 1 << 16])
def test_trie_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_trie, "BLOCK", block)
    rows = [(c, t, "user", f"{'same' if t < c % 4 else c} turn {t}") for c in range(20, 0, -1) for t in range(c % 6 + 1)]
    rows += [(30, None, None, None), (30, 0, "user", "b"), (30, 0, "user", "a"), (30, 0, "user", "a"), (31, 5, "", "")]
    rows += [(c, t, "system", "one two") for c in (40, 41, 42) for t in range(60)]  # long copies
    assert nodes(spark, rows, (7, 50, 51)) == brute(rows, (50, 51))


def test_no_conversations_and_only_silent_ones(spark):
    assert nodes(spark, []) == []
    assert nodes(spark, [], (4, 3)) == brute([], (3, 4))
