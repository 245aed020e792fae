"""Cross-validation of text classifiers: scores of left-out rows, F1 and rank-based AUC per fold."""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plover.operators import classification as C
from plover.operators.logistic import score_left_out

#: Each candidate's penalty weight C of the logistic regression; naive Bayes has none.
CANDIDATES = {"logistic_0.1": 0.1, "logistic_1": 1.0, "logistic_10": 10.0, "naive_bayes": None}
#: Scores are compared to this many digits, so equal sums added up in another order still tie.
SCORE_DIGITS = 9


def estimator(candidate: str, negative: int, positive: int):
    """The candidate, ready to fit on so many rows of class 0 and class 1."""
    penalty = CANDIDATES[candidate]
    return C.naive_bayes_estimator(negative, positive) if penalty is None else C.logistic_estimator(negative + positive, penalty)


def class_sizes(rows: DataFrame, *by: str) -> dict[tuple, int]:
    """Number of rows for each value of ``by`` and label."""
    return {tuple(r)[:-1]: r["count"] for r in rows.groupBy(*by, "label").count().collect()}


def cross_validate(rows: DataFrame, candidates: list[str], folds: int, skip_one_sided: bool = False) -> DataFrame:
    """Every row as seen by classifiers fitted on the other folds.

    ``rows`` has label (0 or 1), text and fold. Returns candidate, fold, label, score (of class 1 less
    that of class 0), probability (of class 1) and predicted. If the other folds hold one class only,
    every row is given that class, or with ``skip_one_sided`` none is returned; without any row to
    learn from, the fold is left out. Folds are fitted side by side, and so are all logistic candidates.
    """
    sizes = class_sizes(rows, "fold")
    terms = C.terms_stage("text").transform(rows).withColumn("_y", F.col("label").cast("double"))
    seen = {f: tuple(sum(n for (g, y), n in sizes.items() if g != f and y == label) for label in (0, 1)) for f in range(folds)}
    fitted = {f: positive / (negative + positive) for f, (negative, positive) in seen.items() if negative and positive}
    penalties = {c: CANDIDATES[c] for c in candidates if CANDIDATES[c] is not None}

    def judge(fold: int) -> list[DataFrame]:
        negative, positive = seen[fold]
        held, learn = terms.where(F.col("fold") == fold), terms.where(F.col("fold") != fold)
        if fold not in fitted:
            only = int(positive > 0)
            constant = held.select("fold", "label", F.lit(0.0).alias("score"), F.lit(float(only)).alias("probability"), F.lit(only).alias("predicted"))
            return [] if skip_one_sided or negative == positive else [constant.withColumn("candidate", F.lit(c)) for c in candidates]
        others = [c for c in candidates if c not in penalties]
        if not others:
            return []
        counter = C.count_stage().fit(learn)
        learn, held, judged = counter.transform(learn), counter.transform(held), []
        for candidate in others:
            scored = estimator(candidate, negative, positive).fit(learn).transform(held)
            raw = vector_to_array("rawPrediction")
            judged.append(scored.select(
                "fold", "label", F.round(raw[1] - raw[0], SCORE_DIGITS).alias("score"), vector_to_array("probability")[1].alias("probability"),
                F.col("prediction").cast("int").alias("predicted"), F.lit(candidate).alias("candidate")))
        return judged

    with ThreadPool(folds) as pool:
        parts = [part for judged in pool.map(inheritable_thread_target(rows.sparkSession)(judge), range(folds)) for part in judged]
    if penalties and fitted:
        odds = F.col("score")
        parts.append(score_left_out(terms, penalties, folds, fitted).select(
            "fold", "label", F.round(2 * odds, SCORE_DIGITS).alias("score"), (1 / (1 + F.exp(-odds))).alias("probability"),
            (odds > 0).cast("int").alias("predicted"), "candidate"))
    if not parts:
        return rows.sparkSession.createDataFrame([], "fold int, label int, score double, probability double, predicted int, candidate string")
    return reduce(DataFrame.unionByName, parts)


def auc(scores: DataFrame, by: list[str]) -> DataFrame:
    """Per group, the share of pairs of a class 1 and a class 0 row in which the former scores higher; ties count half.

    Each distinct score becomes one row of counts. Running totals go over ranges of scores first and
    then within each range, so no task has to hold a whole group.
    """
    counts = scores.groupBy(*by, F.floor(F.col("score") * 64).alias("_range"), "score").agg(
        F.count_if(F.col("label") == 1).alias("n1"), F.count_if(F.col("label") == 0).alias("n0"))
    before = (Window.unboundedPreceding, -1)
    ranges = counts.groupBy(*by, "_range").agg(F.sum("n0").alias("_n")).withColumn(
        "_lower", F.coalesce(F.sum("_n").over(Window.partitionBy(*by).orderBy("_range").rowsBetween(*before)), F.lit(0)))
    below = F.col("_lower") + F.coalesce(F.sum("n0").over(Window.partitionBy(*by, "_range").orderBy("score").rowsBetween(*before)), F.lit(0))
    won = counts.join(ranges.drop("_n"), [*by, "_range"]).withColumn("_won", F.col("n1") * (below + F.col("n0") / 2))
    return won.groupBy(*by).agg((F.sum("_won") / F.nullif(F.sum("n1") * F.sum("n0"), F.lit(0))).alias("auc"))


def mean_quality(scores: DataFrame) -> DataFrame:
    """Mean F1 of class 1 and mean AUC of each candidate, over the folds that hold both classes."""
    y, p = F.col("label"), F.col("predicted")
    found, errors = F.count_if((y == 1) & (p == 1)), F.count_if(y != p)
    f1 = F.when(found + errors == 0, 0.0).otherwise(2 * found / (2 * found + errors))
    folds = scores.groupBy("candidate", "fold").agg(f1.alias("f1"), F.count_distinct("label").alias("classes")).where("classes = 2")
    return folds.join(auc(scores, ["candidate", "fold"]), ["candidate", "fold"]).groupBy("candidate").agg(
        F.avg("f1").alias("mean_f1"), F.avg("auc").alias("mean_auc"))


def flagged_by_percent(scores: DataFrame) -> DataFrame:
    """For every percent from 1 to 99: rows whose probability reaches it, by class, and the F1 of flagging them."""
    # The highest percent that a row reaches; the comparison settles what the product rounds.
    near = F.round(F.col("probability") * 100)
    level = F.when(near / 100 <= F.col("probability"), near).otherwise(near - 1).cast("int")
    reached = scores.groupBy(F.least(level, F.lit(99)).alias("level")).agg(
        F.count_if(F.col("label") == 1).alias("n1"), F.count_if(F.col("label") == 0).alias("n0"))
    percents = scores.sparkSession.range(1, 100).select(F.col("id").cast("int").alias("percent"))
    total = reached.agg(F.coalesce(F.sum("n1"), F.lit(0)).alias("positive"))
    passed = reached.where("level > 0").select(F.explode(F.sequence(F.lit(1), "level")).alias("percent"), "n1", "n0")
    counted = percents.join(passed, "percent", "left").groupBy("percent").agg(
        F.coalesce(F.sum("n1"), F.lit(0)).alias("found"), F.coalesce(F.sum("n0"), F.lit(0)).alias("false_alarms"))
    divisor = F.col("found") + F.col("false_alarms") + F.lit(total.first()["positive"])
    return counted.withColumn("f1", F.when(divisor == 0, 0.0).otherwise(2 * F.col("found") / divisor))
