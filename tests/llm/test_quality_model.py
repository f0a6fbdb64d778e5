import random

import numpy as np
from pyspark.sql import functions as F

from panelscope.llm.quality_model import FEATURES, PRIOR_BYTES, AttentionModel, held_out, passage_features, train, with_quality
from tests.llm.conftest import DOCUMENTS


def test_features_cover_the_whole_text():
    text = "ab" * 1_000_000 + "c"
    found = passage_features(text)
    assert found.shape == (2001, FEATURES)
    assert np.allclose((found[:-1] ** 2).sum(axis=1), 1000 / (1000 + PRIOR_BYTES), rtol=1e-4)
    assert passage_features(None).shape == passage_features("").shape == (1, FEATURES)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = AttentionModel()
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    x, starts = rng.random((9, FEATURES)), np.array([0, 2, 3])
    labels, weight = np.array([0, 1, 1]), np.array([1.0, 2.0, 0.5])

    def loss():
        p = model.forward(x, starts)["score"]
        return -(weight * np.log(np.where(labels == 1, p, 1 - p))).sum() / weight.sum()

    for name, grad in model.gradients(x, starts, labels, weight).items():
        w = model.weights[name]
        at = tuple(rng.integers(n) for n in w.shape)
        before = w[at]
        w[at] = before + 1e-5
        up = loss()
        w[at] = before - 1e-5
        assert np.isclose((up - loss()) / 2e-5, grad[at], atol=1e-6), name
        w[at] = before


def corpus(n):
    """Made-up texts: good ones are words, bad ones have symbols in one half."""
    rng = random.Random(1)
    for i in range(n):
        words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(rng.randint(5, 600))]
        if i % 4 == 0:
            words = words[::2] + [w + "@@~" for w in words[1::2]]
        yield i, " ".join(words), int(i % 4 != 0)


def test_learns_without_the_held_out_labels(spark, odd_documents, no_documents):
    rows = list(corpus(600))
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t, _ in rows], DOCUMENTS).withColumn(
        "held_out", held_out(F.col("doc_id"))
    )
    labels = spark.createDataFrame([(i, q, 0) for i, _, q in rows], "doc_id long, quality int, toxic int")
    model = train(docs, labels)
    truth = {i: q for i, _, q in rows}
    tested = with_quality(docs, model).where("held_out").collect()
    assert len(tested) > 100
    assert np.mean([(r.quality_score >= 0.5) == truth[r.doc_id] for r in tested]) > 0.95
    scores = with_quality(odd_documents, model).collect()
    assert len(scores) == odd_documents.count() and all(0 <= r.quality_score <= 1 for r in scores)
    assert with_quality(no_documents, train(no_documents, labels.limit(0))).count() == 0


def test_trains_on_every_passage(spark, monkeypatch):
    """Made-up texts, one of them long."""
    ids = [r.id for r in spark.range(20).where(~held_out(F.col("id"))).limit(2).collect()]
    docs = spark.createDataFrame([(ids[0], "a" * 100_000, None, None, None), (ids[1], "b", None, None, None)], DOCUMENTS)
    labels = spark.createDataFrame([(ids[0], 0, 0), (ids[1], 1, 0)], "doc_id long, quality int, toxic int")
    seen = []
    monkeypatch.setattr(AttentionModel, "fit", lambda self, bags, *_: seen.extend(map(len, bags)))
    train(docs, labels)
    assert sorted(seen) == [1, 100]
