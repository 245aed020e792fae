"""Classifier and threshold choice against a plain computation with NumPy."""

import hashlib
import re

import numpy as np
import pytest
from conftest import table_dir

from plover.operators import classification, logistic
from plover.operators import selection as S
from plover.plans import salary, selection, sentiment
from plover.sinks.models import publish_model, published_model
from plover.sinks.tables import unique_table_name


def _hash(text):
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16)


def _plain_rows(spark):
    rows = [r for r in sentiment.training_rows(spark, table_dir("sf0.001")).collect() if not r["held_out"]]
    return [(5 * _hash(f"1:{r['post_id']}") >> 32, r["label"], re.findall(r"\w\w+", r["text"].lower())) for r in rows]


def _counts(texts, vocabulary):
    return np.array([[t.count(v) for v in vocabulary] for t in texts], float)


def _logistic(x, y, c):
    """Newton's method on the penalised loss; the intercept is free."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w, penalty = np.zeros(x.shape[1]), np.append(np.full(x.shape[1] - 1, 1 / c), 0)
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(penalty + 1e-12), x.T @ (p - y) + penalty * w)
    return w


def _plain_scores(rows, penalty):
    for fold in range(5):
        learn, held = [r for r in rows if r[0] != fold], [r for r in rows if r[0] == fold]
        vocabulary = sorted({t for r in learn for t in r[2]})
        x, y = _counts([r[2] for r in learn], vocabulary), np.array([r[1] for r in learn])
        if penalty is None:
            theta = [np.log((x[y == k].sum(0) + 1) / (x[y == k].sum() + len(vocabulary))) for k in (0, 1)]
            w = np.append(theta[1] - theta[0], np.log(y.mean() / (1 - y.mean())))
        else:
            w = _logistic(x, y, penalty)
        yield np.array([r[1] for r in held]), _counts([r[2] for r in held], vocabulary) @ w[:-1] + w[-1]


def _f1(y, flagged):
    return 2 * (y & flagged).sum() / max(1, y.sum() + flagged.sum())


def test_means_equal_a_plain_computation_and_the_winner_is_stored(spark, scratch):
    out, rows = scratch("select"), _plain_rows(spark)
    got = {r["candidate"]: r for r in selection.select_text_classifier(spark, table_dir("sf0.001"), out).collect()}
    for name, penalty in S.CANDIDATES.items():
        folds = [(y, s) for y, s in _plain_scores(rows, penalty) if 0 < y.sum() < len(y)]
        pairs = [np.sign(np.round(s[y == 1][:, None] - s[y == 0], 6)).mean() / 2 + 0.5 for y, s in folds]
        assert got[name]["mean_f1"] == pytest.approx(np.mean([_f1(y, s > 1e-9) for y, s in folds]))
        assert got[name]["mean_auc"] == pytest.approx(np.mean(pairs), abs=1e-3)
    best = max(r["mean_f1"] for r in got.values())
    assert [r["mean_f1"] for r in got.values() if r["chosen"]] == [best]
    assert sentiment.label_posts(spark, table_dir("sf0.001"), model_path=f"{out}/model").count() > 0


def test_threshold_counts_equal_a_plain_computation(spark, scratch):
    out, rows = scratch("threshold"), _plain_rows(spark)
    got = sorted(selection.tune_negative_threshold(spark, table_dir("sf0.001"), out).collect())
    y, s = (np.concatenate(part) for part in zip(*_plain_scores(rows, 1.0), strict=True))
    p = 1 / (1 + np.exp(-s))
    for r in got:
        flagged = p >= r["percent"] / 100
        close = (abs(p - r["percent"] / 100) < 1e-4).sum()
        assert abs(r["found"] - (y & flagged).sum()) <= close and abs(r["false_alarms"] - (flagged & (y == 0)).sum()) <= close
    assert [r["percent"] for r in got] == list(range(1, 100))
    assert [r["percent"] for r in got if r["chosen"]] == [max(got, key=lambda r: (r["f1"], -r["percent"]))["percent"]]
    report = spark.read.parquet(f"{out}/report").first()
    assert report["percent"] in range(1, 100) and 0 <= report["f1_at_half"] <= 1


def test_auc_counts_ties_half_and_takes_infinite_scores(spark):
    rows = [("a", 1, 2.0), ("a", 0, 2.0), ("a", 0, 1.0), ("a", 1, float("-inf")), ("b", 1, 0.0)]
    got = dict(S.auc(spark.createDataFrame(rows, "g string, label int, score double"), ["g"]).collect())
    assert got == {"a": 1.5 / 4, "b": None}


def test_one_sided_folds(spark):
    """Made-up posts: the only negative one is in fold 0."""
    rows = spark.createDataFrame([(0, 1, "bad day"), (0, 0, "good day"), (1, 0, "nice day")], "fold int, label int, text string")
    got = S.cross_validate(rows, ["naive_bayes"], 2).where("fold = 0").select("label", "score", "predicted").collect()
    assert sorted(map(tuple, got)) == [(0, 0.0, 0), (1, 0.0, 0)]
    assert S.cross_validate(rows, ["logistic_1"], 2, skip_one_sided=True).where("fold = 0").count() == 0


def test_half_finished_saves_are_passed_over(spark, scratch):
    folder, rows = scratch("models"), spark.createDataFrame([(0, "good"), (1, "bad")], "label int, text string")
    assert published_model(spark, folder) is None
    model = selection._fit("logistic_1", rows)
    model.write().save(f"{folder}/model-died")
    assert published_model(spark, folder) is None
    publish_model(spark, model, folder)
    assert published_model(spark, folder).stages[1].vocabulary == model.stages[1].vocabulary


@pytest.mark.parametrize("job", [salary.load_salary_table, salary.score_with_stored_model, sentiment.label_posts])
def test_named_tables_keep_the_rows_of_every_run(spark, job):
    name = unique_table_name("lasting")
    once = job(spark, table_dir("sf0.001"), table=name).count()
    assert job(spark, table_dir("sf0.001"), table=name).count() == 2 * once == spark.table(name).count()


def test_terms_of_single_posts_are_fitted_without_the_driver(spark, monkeypatch):
    """Made-up posts, most with a link of their own and some twice; scores equal a plain fit over all terms."""
    rows = [(i % 5, int(i * 7 % 11 < 4), f"w{i % 3}x w{i % 7}x w{i % 7}x link{i % 84} link{i % 84}") for i in range(120)]
    sizes, minimise = [], logistic._minimise
    monkeypatch.setattr(logistic, "_minimise", lambda start: sizes.append(len(start)) or minimise(start))
    scores = S.cross_validate(spark.createDataFrame(rows, "fold int, label int, text string"), ["logistic_1"], 5)
    got = sorted((r["fold"], r["label"], r["score"] / 2) for r in scores.collect())
    plain = _plain_scores([(f, y, t.split()) for f, y, t in rows], 1.0)
    want = sorted((f, y, s) for f, (labels, values) in enumerate(plain) for y, s in zip(labels, values, strict=True))
    assert abs(np.array(got) - np.array(want)).max() < 1e-3
    assert max(sizes) < 20


def test_stored_model_is_fitted_without_sending_terms_of_single_posts_in_every_step(spark, monkeypatch):
    """Made-up posts, most with a link of their own; all terms get the weights of a plain fit."""
    rows = [(int(i * 7 % 11 < 4), f"w{i % 3}x w{i % 7}x w{i % 7}x link{i % 84} link{i % 84}") for i in range(120)]
    sizes, minimise = [], logistic._minimise
    monkeypatch.setattr(logistic, "_minimise", lambda start: sizes.append(len(start)) or minimise(start))
    model = classification.fit_logistic_pipeline(spark.createDataFrame(rows, "label int, text string"), "text", c=2.0)
    vocabulary = sorted({t for _, text in rows for t in text.split()})
    want = _logistic(_counts([text.split() for _, text in rows], vocabulary), np.array([y for y, _ in rows]), 2.0)
    got = {r["term"]: r["weight"] for r in classification.logistic_weights(spark, model).collect()}
    assert len(got) == len(want) and max(sizes) < 20
    assert abs(np.array([got[t] for t in (*vocabulary, None)]) - want).max() < 1e-3
    assert not model.stages[-1].isSet("lowerBoundsOnCoefficients")
