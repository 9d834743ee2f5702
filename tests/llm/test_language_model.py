"""Word scores against plain counts; the attention model's slopes, coverage and held-out likelihood."""

import math
import os
import pickle
import zlib
from collections import Counter

import numpy as np
import pytest

from shoplens.llm import byte_bpe, language_model
from shoplens.llm.attention import CLASSES, SPAN, AttentionModel
from shoplens.llm.quality import held_out
from shoplens.sources.tables import read_table


@pytest.fixture(scope="module")
def tokenizer():
    return byte_bpe.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))


def test_word_scores(spark, small, tokenizer, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 1e-3)
    documents = read_table(spark, small, "documents").select("doc_id", "text")
    odd = spark.createDataFrame([(10**6 + i, t) for i, t in enumerate([None, "", " \t", "É é A a"])], documents.schema)
    documents = documents.unionByName(odd)
    texts = {r.doc_id: (r.text or "").encode().lower().split() + [None] for r in documents.collect()}
    outside = {i for i in texts if zlib.crc32(str(i).encode()) % 10 == 0}
    counts = Counter(w for i, t in texts.items() if i not in outside for w in t)
    n, v = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in language_model.score(documents, ~held_out(parts=10), tokenizer).collect()}
    assert got.keys() == texts.keys()
    for i, t in texts.items():
        want = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in t)
        assert got[i].base_score == pytest.approx(want, rel=1e-9)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(t), sum(counts[w] > 0 for w in t), n)
    assert got[10**6].score == 0 and all(r.score <= 0 for r in got.values())


def test_subwords_are_counted_over_all_texts(spark, tokenizer):
    texts = ["one", "two two two", "three " * 40, None, ""]
    df = spark.createDataFrame(list(enumerate(texts * 5)), "doc_id long, text string")
    model = language_model.train(language_model.token_ids(df, spark.sparkContext.broadcast(tokenizer)), len(tokenizer.lengths))
    counts = np.full(len(tokenizer.lengths), 0.05)
    for t in texts * 5:
        np.add.at(counts, tokenizer.encode(t or ""), 1)
    totals = np.bincount(model.classes, counts)
    assert model.shares == pytest.approx(np.log(counts / totals[model.classes]), abs=1e-5)


def test_weights_learn_from_every_text(spark, tokenizer):
    df = spark.range(3000).selectExpr("id AS doc_id", "concat('made up ', id, ' again') AS text")
    model = language_model.train(language_model.token_ids(df, spark.sparkContext.broadcast(tokenizer)), len(tokenizer.lengths))
    seen = np.unique(np.concatenate([tokenizer.encode(f"made up {i} again") for i in range(3000)]))
    moved = (model.weights["tokens"] != AttentionModel(len(tokenizer.lengths)).weights["tokens"]).any(axis=1)
    assert moved[seen].all() and moved.sum() == len(seen) + 1


def test_slopes():
    model = AttentionModel(40, width=4)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    rng = np.random.default_rng(0)
    model._classify(rng.integers(0, 40, 500))
    seen, following = rng.integers(0, 40, (2, 3, SPAN))
    slopes = model.learn(seen, following)[1]
    for name, weights in model.weights.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), weights.shape)
        losses = []
        for step in (1e-4, -2e-4):
            weights[at] += step
            losses.append(model.learn(seen, following)[0])
        weights[at] += 1e-4
        assert (losses[0] - losses[1]) / 2e-4 == pytest.approx(slopes[name][at], rel=0.01, abs=1e-5)


def test_a_step_has_slopes_of_the_tokens_it_read_only():
    rng = np.random.default_rng(4)
    model = AttentionModel(5000)
    model._classify(rng.integers(0, 5000, 9000))
    seen, following = rng.integers(0, 5000, (2, 3, SPAN))
    loss, every = model.learn(seen, following)
    same, slopes, tokens = model._learn(seen, following)
    assert same == loss and tokens.tolist() == sorted(set(seen.ravel().tolist()))
    assert slopes["tokens"].shape == (len(tokens), model.width)
    assert (every["tokens"][tokens] == slopes["tokens"]).all() and not np.delete(every["tokens"], tokens, 0).any()


def test_subwords_have_the_ids_of_plain_merging(tokenizer):
    quick = pickle.loads(pickle.dumps(language_model.Subwords(tokenizer.ranks)))
    for text in ("", "Zwölf Boxkämpfer jagen Viktor", "qzxv" * 40, "a\n\n  b\t 's  ", "数据 🙂 \x00", "<|endoftext|>"):
        assert quick.encode(text).tolist() == tokenizer.encode(text).tolist(), text


def test_scores_each_token_once_and_learns_order():
    rng = np.random.default_rng(1)
    model = AttentionModel(50)
    plain = [rng.integers(0, 50, n) for n in (0, 1, SPAN - 1, SPAN, SPAN + 1, 28, 29, 400)]
    model._classify(np.concatenate(plain))
    model.weights["out"][:] = 0
    model.weights["out_bias"][:] = 0
    want = [(model.shares[t] - math.log(CLASSES)).sum() for t in plain]
    assert model.score(plain) == pytest.approx(want, rel=1e-5)
    turns = [(np.arange(200) * 7 + i) % 50 for i in range(50)]
    model = AttentionModel(50).fit(turns, steps=150)
    shuffled = [rng.permutation(t) for t in turns]
    assert model.score(turns).sum() > 0.5 * model.score(shuffled).sum()


def test_every_token_sees_the_eight_before_it():
    rng = np.random.default_rng(3)
    model = AttentionModel(90)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    model._classify(np.arange(90))
    assert len(set(model.classes.tolist())) >= 64
    text = rng.integers(0, 90, 100)
    for at in range(8, 100):
        other = text.copy()
        other[at - 8] = (text[at - 8] + 45) % 90
        own, changed = (np.diff(model.score([t[:at], t[:at + 1]]))[0] for t in (text, other))
        assert abs(own - changed) > 1e-9, at


def test_empty_table(spark, tokenizer):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.score(df, ~held_out(), tokenizer).collect() == []
