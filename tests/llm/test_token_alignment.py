"""Token groups, links and their counts against a plain loop over the tokens of each text."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tokenizers

from shoplens.llm.token_alignment import BYTE_FILE, PIECE_FILE, align, byte_characters, pair_counts, read_tokenizers, score_links

# Texts made up for the test.
TEXTS = [None, "", " ", "a", "Hello, world!", "Hello, world!", "naïve café — 東京 🙂", "▁ is not kept by one tokenizer",
         "<|endoftext|> and <s> are plain text", "<0x41>", "tabs\tand\nbreaks\r\n  ", " lead", "x" * 3000, "a\u0000b",
         "the cat sat on the mat. " * 200, "ﬁne ligatures", "1234567890 " * 30]


@pytest.fixture(scope="module")
def plain():
    folder = os.environ["TOKENIZER_DIR"]
    a = tokenizers.Tokenizer.from_file(os.path.join(folder, BYTE_FILE))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_FILE))


def tokens(plain, text):
    """(id, end) of each token of both tokenizers, or nothing if one of them changes the text."""
    if not text:
        return [], []
    encoded, values = plain[0].encode(" " + text, add_special_tokens=False), byte_characters()
    a = [(i, bytes(values[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens)]
    pieces = plain[1].encode(text, out_type=str)
    b = [(i, bytes.fromhex(p[3:5]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode())
         for i, p in zip(plain[1].encode(text), pieces)]
    if any(b"".join(t for _, t in x) != (" " + text).encode() for x in (a, b)):
        return [], []
    return tuple([(i, sum(len(t) for _, t in x[:k + 1])) for k, (i, _) in enumerate(x)] for x in (a, b))


def brute(plain, text):
    a, b = tokens(plain, text)
    cuts = sorted({end for _, end in a} & {end for _, end in b})
    groups = []
    for low, high in zip([0, *cuts], cuts):
        groups.append("|".join(",".join(str(i) for i, end in x if low < end <= high) for x in (a, b)))
    return len(a), len(b), ";".join(groups), [(dict((e, i) for i, e in a)[c], dict((e, i) for i, e in b)[c]) for c in cuts]


@pytest.mark.parametrize("frequent", [1, 50, 1 << 20])
def test_alignment_equals_brute_force(spark, plain, frequent):
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, pairs string, id int")
    aligned = align(df, *read_tokenizers()).checkpoint()
    want = [brute(plain, t) for t in TEXTS]
    got = {r.doc_id: r for r in aligned.collect()}
    for i, (n_a, n_b, groups, links) in enumerate(want):
        assert (got[i].n_a, got[i].n_b, got[i].groups, got[i].n_links) == (n_a, n_b, groups, len(links)), TEXTS[i]
    count, highest = Counter(link for *_, links in want for link in links), defaultdict(int)
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    scores = {r.doc_id: (r.n_best, r.count_sum) for r in score_links(aligned, pair_counts(aligned), frequent=frequent).collect()}
    assert scores == {i: (sum(count[x] == highest[x[1]] for x in links), sum(count[x] for x in links))
                      for i, (*_, links) in enumerate(want)}


def test_very_long_texts(spark):
    texts = ["word " * 300_000, "a" + " " * 1_000_000 + "b"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for row in align(df, *read_tokenizers()).collect():
        assert row.n_a > 0 and row.n_b > 0 and row.groups.count(";") == row.n_links - 1
        assert len(hashlib.sha256(row.groups.encode()).hexdigest()) == 64


def test_empty_table(spark):
    aligned = align(spark.createDataFrame([], "doc_id long, text string"), *read_tokenizers()).checkpoint()
    assert aligned.collect() == [] and score_links(aligned, pair_counts(aligned)).collect() == []
