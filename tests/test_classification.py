"""Naive Bayes from aggregates, F1, and the logistic optimum."""

import math

import numpy as np

from plover.operators import classification as C

TRAIN = [(1, 0, "good day"), (2, 0, "good good fun"), (3, 0, "nice day"), (4, 1, "bad day"), (5, 1, "bad awful")]


def _weights(spark):
    rows = spark.createDataFrame(TRAIN, "id int, label int, text string")
    counts = C.term_counts(rows, "id", "text")
    return rows, counts, C.naive_bayes_weights(counts, rows.select("id", "label"), "id")


def test_vocabulary_fixture(spark):
    _, counts, _ = _weights(spark)
    vocab = {r["term"]: (r["term_count"], r["doc_count"]) for r in C.vocabulary(counts, "id").collect()}
    assert sorted(vocab) == ["awful", "bad", "day", "fun", "good", "nice"]
    assert vocab["good"] == (3, 2)


def test_naive_bayes_fixture(spark):
    _, _, weights = _weights(spark)
    w = {(r["label"], r["term"]): r["log_weight"] for r in weights.collect()}
    assert math.isclose(w[(0, None)], math.log(3 / 5)) and math.isclose(w[(1, None)], math.log(2 / 5))
    assert math.isclose(w[(0, "bad")], math.log(1 / 13)) and math.isclose(w[(1, "bad")], math.log(3 / 10))
    assert math.isclose(w[(0, "day")], math.log(3 / 13)) and math.isclose(w[(1, "day")], math.log(2 / 10))
    texts = spark.createDataFrame([(10, "bad day"), (11, ""), (12, "zzz qqq")], "id int, text string")
    counts = C.term_counts(texts, "id", "text")
    got = {r["id"]: r["predicted"] for r in C.naive_bayes_predict(counts, texts.select("id"), "id", weights).collect()}
    assert got == {10: 1, 11: 0, 12: 0}


def test_binary_f1_fixture(spark):
    pairs = spark.createDataFrame([(0, 0), (0, 0), (0, 0), (1, 0), (1, 1)], "label int, predicted int")
    row = C.binary_f1(pairs).first()
    assert (row["tp"], row["fp"], row["fn"]) == (1, 0, 1) and math.isclose(row["f1"], 2 / 3)
    empty = spark.createDataFrame([(0, 0)], "label int, predicted int")
    assert C.binary_f1(empty).first()["f1"] == 0.0


def test_logistic_gradient_near_zero(spark):
    rng = np.random.default_rng(1)
    words = ["good", "bad", "fine", "awful", "day", "night", "ok", "sad"]
    rows = []
    for i in range(300):
        label = int(rng.random() < 0.4)
        picks = rng.choice(words[1::2] if label else words[0::2], size=3).tolist() + rng.choice(words, size=2).tolist()
        rows.append((i, label, " ".join(picks)))
    df = spark.createDataFrame(rows, "id bigint, label int, text string")
    model = C.fit_logistic_pipeline(df, "text")
    weights = {r["term"]: r["weight"] for r in C.logistic_weights(spark, model).collect()}
    b = weights.pop(None)
    vocab = sorted(weights)
    x = np.array([[t.split().count(v) for v in vocab] for _, _, t in rows], dtype=float)
    y = np.array([label for _, label, _ in rows], dtype=float)
    w = np.array([weights[v] for v in vocab])
    p = 1 / (1 + np.exp(-(x @ w + b)))
    grad = np.concatenate([w + x.T @ (p - y), [np.sum(p - y)]])
    assert np.linalg.norm(grad) < 1e-4 * len(rows)


def test_logistic_pipeline_scores_stream_like_batch(spark):
    df = spark.createDataFrame([(i, i % 2, "bad day" if i % 2 else "good day") for i in range(40)], "id bigint, label int, text string")
    model = C.fit_logistic_pipeline(df, "text")
    got = {r["id"]: r["predicted"] for r in C.logistic_predict(model, df).collect()}
    assert all(got[i] == i % 2 for i in got)
