"""Choose the classifier of negative posts, and the probability from which a post counts as negative.

Both jobs cross-validate on the training split only, fit their choice on the whole split, report its F1 on
the held-out quarter, and store it with its vocabulary. Scoring jobs take the stored model as ``model_path``.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions.split import fold_of
from plover.operators import classification as C
from plover.operators import selection as S
from plover.plans.sentiment import training_rows
from plover.session import materialise, scratch_path

FOLDS = 5


def _rows(spark: SparkSession, tables_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Training rows with their folds, and held-out rows."""
    rows = materialise(training_rows(spark, tables_dir).withColumn("fold", fold_of(F.col("post_id"), FOLDS)), f"{out}/rows")
    return rows.where(~F.col("held_out")), rows.where("held_out")


def _fit(candidate: str, train: DataFrame) -> PipelineModel:
    penalty = S.CANDIDATES[candidate]
    if penalty is not None:
        return C.fit_logistic_pipeline(train, "text", c=penalty)
    sizes = S.class_sizes(train)
    stages = [C.terms_stage("text"), C.count_stage(), S.estimator(candidate, sizes.get((0,), 0), sizes.get((1,), 0))]
    return Pipeline(stages=stages).fit(train.withColumn("_y", F.col("label").cast("double")))


def _held_out_f1(model: PipelineModel, held: DataFrame) -> float:
    return C.binary_f1(C.logistic_predict(model, held)).first()["f1"]


def select_text_classifier(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Mean F1 and AUC of naive Bayes and of logistic regressions over five folds, and which is chosen.

    The highest mean F1 wins, then the higher AUC, then the first name. The winner goes to
    ``<output>/model`` and its F1 on held-out posts to ``<output>/report``.
    """
    out = output or scratch_path(spark, "select_text_classifier")
    train, held = _rows(spark, tables_dir, out)
    scores = materialise(S.cross_validate(train, list(S.CANDIDATES), FOLDS), f"{out}/scores")
    means = {r["candidate"]: (r["mean_f1"], r["mean_auc"]) for r in S.mean_quality(scores).collect()}
    unknown = (None, None)
    chosen = min(S.CANDIDATES, key=lambda c: (*(-math.inf if m is None else -m for m in means.get(c, unknown)), c))
    model = _fit(chosen, train)
    model.write().save(f"{out}/model")
    spark.createDataFrame([(chosen, _held_out_f1(model, held))], "candidate string, held_out_f1 double").write.parquet(f"{out}/report")
    return spark.createDataFrame([(c, *means.get(c, unknown), c == chosen) for c in S.CANDIDATES],
                                 "candidate string, mean_f1 double, mean_auc double, chosen boolean")


def tune_negative_threshold(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Posts flagged as negative from each percent of probability on, rightly and wrongly, and the best percent.

    Probabilities come from the logistic classifier fitted on the other folds. The model stored at
    ``<output>/model`` predicts with the chosen threshold; ``<output>/report`` has its F1 on held-out posts
    at a half and at that threshold.
    """
    out = output or scratch_path(spark, "tune_negative_threshold")
    train, held = _rows(spark, tables_dir, out)
    scores = materialise(S.cross_validate(train, ["logistic_1"], FOLDS, skip_one_sided=True), f"{out}/scores")
    levels = materialise(S.flagged_by_percent(scores), f"{out}/levels")
    percent = levels.orderBy(F.desc("f1"), "percent").first()["percent"]
    model = _fit("logistic_1", train)
    plain = _held_out_f1(model, held)
    # A post is flagged above the model's threshold, so the next smaller number includes the percent itself.
    model.stages[-1].setThreshold(math.nextafter(percent / 100, 0))
    model.write().save(f"{out}/model")
    spark.createDataFrame([(percent, plain, _held_out_f1(model, held))], "percent int, f1_at_half double, f1_at_percent double").write.parquet(
        f"{out}/report")
    return levels.withColumn("chosen", F.col("percent") == percent)
