"""Toxicity and quality models: what they learn on made-up texts, and odd rows."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from basketry.llm.quality import learn_quality, preferences, score_quality
from basketry.llm.toxicity import FactorizationMachine, fit, learn_toxicity, score_toxicity


@pytest.fixture(scope="module")
def labelled(spark, documents):
    """Texts with an invented insult are toxic, shouted ones poor."""
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(200)]
    rows, labels = [], []
    for i in range(600):
        text = list(rng.choice(words, 40))
        toxic, poor = i % 4 == 0, i % 5 == 0
        if toxic:
            text[int(rng.integers(40))] = "zorgling"
        line = " ".join(text) + "."
        rows.append((i, "!! ".join(line.upper().split()) if poor else line))
        labels.append((i, int(not poor), int(toxic)))
    return documents(rows), spark.createDataFrame([*labels, (None, 1, 1), (7, None, None)], "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("learn, score, column", [(learn_toxicity, score_toxicity, 2), (learn_quality, score_quality, 1)])
def test_held_out_documents_are_told_apart(labelled, documents, odd_rows, learn, score, column):
    docs, labels = labelled
    truth = {r[0]: r[column] for r in labels.where("toxic is not null").collect()}
    model = learn(docs, labels)
    rows = score(docs, model).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    held = [r for r in rows if r.held_out]
    assert len(held) > 60 and np.mean([r.predicted == truth[r.doc_id] for r in held]) > 0.97
    odd = score(documents(odd_rows), model).collect()
    assert len(odd) == len(odd_rows) and all(0 <= r.score <= 1 for r in odd)
    assert score(documents([]), model).count() == 0


@pytest.mark.parametrize("learn, score", [(learn_toxicity, score_toxicity), (learn_quality, score_quality)])
def test_without_labels_every_document_still_gets_a_score(spark, documents, odd_rows, learn, score):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert score(documents(odd_rows), learn(documents(odd_rows), none)).count() == len(odd_rows)


def test_quality_is_learned_from_every_labelled_document(spark, documents):
    """One poor document among thousands of good ones still counts, and each document is in a pair."""
    learned = [i for i in range(30_000) if zlib.crc32(str(i).encode()) % 5]
    docs = documents([(i, "A calm line of prose." if i != learned[-1] else "BUY !! BUY !! BUY !!") for i in learned])
    labels = spark.createDataFrame([(i, int(i != learned[-1])) for i in learned], "doc_id long, quality int")
    model = learn_quality(docs, labels)
    wrong = [r.doc_id for r in score_quality(docs, model).where("predicted = 0").collect()]
    assert wrong == [learned[-1]]

    rows = spark.range(1000).selectExpr("id", "array(double(id)) features", "int(id >= 300) label")
    good, poor = rows.where("label = 1"), rows.where("label = 0")
    for some, others, n in [(good, poor, 300), (poor, good, 700)]:
        pairs = preferences(some, others, n).collect()
        assert sorted(p.features[0] for p in pairs) == sorted(r.id for r in some.collect())
        assert all((p.other[0] >= 300) != (p.features[0] >= 300) for p in pairs)


def test_pairs_of_terms_are_learned():
    """Two terms are harmless alone and toxic together, which no sum of weights can express."""
    rng = np.random.default_rng(6)
    have = rng.random((3000, 2)) < 0.5
    rows = [np.array([k for k in (0, 1) if h[k]] + [int(rng.integers(2, 60))]) for h in have]
    labels = have.all(axis=1).astype(float)
    model = fit(rows, labels, 64, steps=400)
    alone = max(model.score(np.array([0])), model.score(np.array([1])))
    assert model.score(np.array([0, 1])) > 0.8 and alone < 0.2
    assert abs(float(model.factors[model.slot[0]] @ model.factors[model.slot[1]])) > 0.5


def test_terms_that_tell_nothing_alone_are_learned_together():
    """Exactly one of two terms makes a row toxic, among many terms without meaning."""
    rng = np.random.default_rng(1)
    have = rng.random((5000, 2)) < 0.5
    rows = [np.unique([k for k in (0, 1) if h[k]] + rng.integers(2, 2000, 30).tolist()) for h in have]
    labels = (have.sum(axis=1) == 1).astype(float)
    model = fit(rows[:4000], labels[:4000], 2048)
    assert np.mean([(model.score(r) >= 0.5) == y for r, y in zip(rows[4000:], labels[4000:])]) > 0.97


def test_scores_equal_a_plain_sum_over_pairs():
    rng = np.random.default_rng(2)
    slot = rng.permutation(12).astype(np.int32)
    model = FactorizationMachine(slot, rng.normal(size=12), rng.normal(size=(12, 3)), 0.3)
    for n in range(6):
        terms = rng.choice(12, n, replace=False)
        raw = 0.3 + sum(model.weights[slot[t]] for t in terms)
        raw += sum(model.factors[slot[a]] @ model.factors[slot[b]] for i, a in enumerate(terms) for b in terms[:i])
        assert model.score(terms) == pytest.approx(1 / (1 + np.exp(-raw)))
