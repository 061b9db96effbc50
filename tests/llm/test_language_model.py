"""Language model scores: exact unigram figures, gradients, and gains on held-out texts. All texts are made up."""

import math
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from riskloom.llm import language_model
from riskloom.llm.recurrent import RecurrentModel


def test_gradient_equals_finite_differences():
    draw = np.random.default_rng(0)
    model = RecurrentModel(np.arange(70, 0, -1), 30.0, hidden=5)
    model = RecurrentModel(np.arange(70, 0, -1), 30.0, hidden=5, flat=model.flat.astype(np.float64))
    docs = [draw.integers(0, 71, n) for n in (5, 40, 1, 17, 3)]
    inputs, fresh, targets, _ = next(model._windows(docs, 3))
    state = draw.normal(size=(inputs.shape[1], 5))
    slope = model.gradient(inputs, fresh, targets, state)[1]
    for i in draw.choice(len(model.flat), 25):
        value, losses = model.flat[i], []
        for step in (1e-3, -1e-3):
            model.flat[i] = value + step
            losses.append(model.gradient(inputs, fresh, targets, state)[0])
        model.flat[i] = value
        assert slope[i] == pytest.approx((losses[0] - losses[1]) / 2e-3, abs=2e-4)


def test_probabilities_sum_to_one_and_do_not_depend_on_other_documents():
    model = RecurrentModel(np.array([9, 5, 1]), 4.0)
    model.train([np.array([0, 1, 3, 2] * 30)], 20)
    texts = [np.array([1, 0, word]) for word in range(4)]
    assert np.exp(model.score(texts) - model.score([np.array([1, 0])])).sum() == pytest.approx(1, abs=1e-4)
    long = np.tile([0, 1, 3], 500)
    assert model.score([long, *texts], count=2)[1:] == pytest.approx(model.score(texts), abs=1e-3)


def test_the_network_tells_common_words_apart():
    known = language_model.Vocabulary(np.arange(5000, dtype=np.uint64), np.arange(5000, 0, -1), 12_502_500, 5000)
    model = RecurrentModel(known.network_counts, known.rare_tokens)
    assert known.frequent >= 2000 and model.hidden >= 24
    assert len(set(np.round(model.score([np.array([word]) for word in range(2000)]), 4))) > 1000


def test_the_network_learns_from_every_text_of_a_large_corpus(spark):
    words = [" ", "red", "green", "blue", "grey"]
    hashes = np.array([xxhash.xxh3_64_intdigest(w.encode()) for w in words], np.uint64)
    known = language_model.Vocabulary(hashes, np.full(5, 10**7), 5 * 10**7, 5)
    before = RecurrentModel(known.network_counts, known.rare_tokens)
    for turn in range(1, 5):
        text = " ".join((words[turn:] + words[1:turn]) * 20)
        docs = spark.createDataFrame([(text, i, True) for i in range(20)], "text string, doc_id int, learn boolean")
        flat = language_model.train(language_model.tokenized(docs), known)
        ids = [np.array([*map(words.index, text.split()), 0])]
        assert RecurrentModel(known.network_counts, known.rare_tokens, flat=flat).score(ids)[0] > before.score(ids)[0] / 2


@pytest.mark.parametrize("common", [3, 200_000])
def test_counts_are_exact_and_the_network_learns(spark, monkeypatch, common):
    monkeypatch.setattr(language_model, "COMMON_WORDS", common)
    draw = random.Random(4)
    speech = {"a": [f"a{i}" for i in range(40)], "b": [f"B{i}" for i in range(40)]}
    texts = [" ".join(draw.choices(speech[draw.choice("ab")], k=draw.randrange(1, 120))) for _ in range(1500)]
    texts += [None, "", "\xa0 \x1c new words\n", "new", "long " * 5000]
    held_out = {i for i in range(len(texts)) if i % 5 == 0} | {1502}
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row int").repartition(3)
    scored = language_model.score(table.withColumn("learn", ~table.doc_id.isin(held_out)))
    got = {r.doc_id: r for r in scored.collect()}
    tokens = [(t or "").lower().encode().split() + [None] for t in texts]
    counts = Counter(w for i, own in enumerate(tokens) if i not in held_out for w in own)
    total, distinct = sum(counts.values()), len(counts)
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert got[i].base_score == pytest.approx(base)
    if common > 3:
        gain = sum(got[i].score - got[i].base_score for i in held_out if i < 1500) / sum(len(tokens[i]) for i in held_out if i < 1500)
        assert gain > 0.1
    assert language_model.score(table.where("false").selectExpr("*", "true as learn")).count() == 0
    assert language_model.score(table.limit(2).selectExpr("*", "false as learn")).count() == 2
