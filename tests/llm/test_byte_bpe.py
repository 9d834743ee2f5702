"""Byte-level BPE against the tokenizer library that defines the ids, and an exact round trip."""

import os
import random

import pytest
import tiktoken

from shoplens.llm import byte_bpe

# Made-up texts: spaces, contractions, emoji, long runs, text that looks like a special token.
ODD = ["", " ", "\n\n  x", "It's we'll  DON'T", "a" * 3000, "é" * 500 + "€😀", "<|endoftext|>", "x ​\ty 12345", "ab" * 700]


@pytest.fixture(scope="module")
def tokenizer():
    return byte_bpe.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))


@pytest.fixture(scope="module")
def library(tokenizer):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=tokenizer.ranks, special_tokens={})


def test_ids_equal_the_library(tokenizer, library):
    rng = random.Random(1)
    made = ["".join(rng.choices("abcdef th'e\n .,é7", k=rng.randrange(200))) for _ in range(300)]
    for text in ODD + made:
        ids = tokenizer.encode(text)
        assert ids.tolist() == library.encode_ordinary(text)
        assert tokenizer.decode(ids) == text.encode()


def test_perfect_hash_is_minimal(tokenizer):
    assert sorted(tokenizer.hash.slots) == list(range(len(tokenizer.keys)))
    assert all(tokenizer.hash.find(k) == i for i, k in enumerate(tokenizer.keys[:2000]))


def test_frames_round_trip(spark, tokenizer):
    rows = [(i, t, 0) for i, t in enumerate([*ODD, None])]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    out = byte_bpe.decode(byte_bpe.encode(df, tokenizer), tokenizer).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in out} == {i: t or "" for i, t, _ in rows}
    assert byte_bpe.encode(df.limit(0), tokenizer).count() == 0
