"""Bag-of-words text classification: vocabulary, term counts, naive Bayes and logistic models.

Term counts are ``(id, term, n)`` rows produced by one grouped count, so vocabulary, naive
Bayes weights and scores are plain aggregates and joins that Spark partitions by term or id.
The logistic model is MLlib's, fitted on sparse count vectors built from the same terms, and
stored as a ``PipelineModel`` whose first stage tokenises in SQL, so scoring stays in the JVM.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, SQLTransformer
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions import text as T
from plover.operators.logistic import NO_VOCABULARY_CAP, fit_weights


def term_counts(rows: DataFrame, key: str, text: str) -> DataFrame:
    """Occurrences of each term in each row: (key, term, n)."""
    exploded = rows.select(key, F.explode(T.terms(F.col(text))).alias("term"))
    return exploded.groupBy(key, "term").agg(F.count(F.lit(1)).alias("n"))


def vocabulary(counts: DataFrame, key: str) -> DataFrame:
    """Each term with its total occurrences and the number of rows containing it."""
    return counts.groupBy("term").agg(
        F.sum("n").alias("term_count"), F.count(key).alias("doc_count")
    )


def known_term_counts(counts: DataFrame, vocab: DataFrame) -> DataFrame:
    """Term counts restricted to vocabulary terms (a semi-join on term)."""
    return counts.join(vocab.select("term"), "term", "left_semi")


def naive_bayes_weights(counts: DataFrame, labels: DataFrame, key: str, label: str = "label",
                        classes: tuple[int, ...] = (0, 1)) -> DataFrame:
    """Multinomial naive Bayes with add-one smoothing and unsmoothed priors, as a table.

    One row (label, term, log_weight) per class and vocabulary term, where
    log_weight = ln((count in class + 1) / (all term occurrences in class + V)), and one row per
    class with a null term holding ln(rows of class / rows). ``labels`` holds (key, label) of
    the training rows; ``counts`` their term counts.
    """
    spark = counts.sparkSession
    labelled = counts.join(labels.select(key, label), key)
    per_class = labelled.groupBy(label, "term").agg(F.sum("n").alias("c"))
    vocab = counts.select("term").distinct()
    grid = vocab.select("term", F.explode(F.array(*[F.lit(c) for c in classes])).alias(label))
    totals = labelled.groupBy(label).agg(F.sum("n").alias("total"))
    v = vocab.count()
    rows_per_class = labels.groupBy(label).agg(F.count(F.lit(1)).alias("docs"))
    stats = {r[label]: r for r in rows_per_class.join(totals, label, "left").collect()}
    n_docs = sum(r["docs"] for r in stats.values())
    denominators = {c: float((stats[c]["total"] or 0) if c in stats else 0) + v for c in classes}
    denom = F.create_map(*[x for c in classes for x in (F.lit(c), F.lit(denominators[c]))])
    weights = grid.join(per_class, [label, "term"], "left").select(
        F.col(label).cast("int").alias(label), "term",
        F.ln((F.coalesce(F.col("c"), F.lit(0)) + 1) / denom[F.col(label)]).alias("log_weight"),
    )
    priors = spark.createDataFrame(
        [(c, None, math.log(stats[c]["docs"] / n_docs) if c in stats and n_docs else float("-inf"))
         for c in classes],
        f"{label} int, term string, log_weight double",
    )
    return weights.unionByName(priors)


def _class_weights(weights: DataFrame, label: str):
    term_w = weights.where(F.col("term").isNotNull()).groupBy("term").agg(
        F.max(F.when(F.col(label) == 0, F.col("log_weight"))).alias("w0"),
        F.max(F.when(F.col(label) == 1, F.col("log_weight"))).alias("w1"),
    )
    priors = weights.where(F.col("term").isNull()).groupBy().agg(
        F.max(F.when(F.col(label) == 0, F.col("log_weight"))).alias("p0"),
        F.max(F.when(F.col(label) == 1, F.col("log_weight"))).alias("p1"),
    ).first()
    return term_w, priors


def naive_bayes_classify(rows: DataFrame, keys: list[str], text: str, weights: DataFrame,
                         label: str = "label") -> DataFrame:
    """Predict class 0 or 1 for every row, in one pass over the rows' terms.

    Each term occurrence is exploded (a row without terms keeps one null term), joined with the
    weight table and summed per row; ``keys`` must identify a row. Score of class c = its
    prior + the weights of its known term occurrences; the higher score wins, class 0 on ties,
    and a row with no known term gets the larger prior. The weight table has one row per
    vocabulary term; Spark broadcasts it when it measures it small and otherwise shuffles by
    term, splitting hot terms.
    """
    term_w, priors = _class_weights(weights, label)
    exploded = rows.select(*keys, F.explode_outer(T.terms(F.col(text))).alias("term"))
    sums = exploded.join(term_w, "term", "left").groupBy(*keys).agg(
        F.sum("w0").alias("s0"), F.sum("w1").alias("s1")
    )
    s0 = F.lit(priors["p0"]) + F.coalesce(F.col("s0"), F.lit(0.0))
    s1 = F.lit(priors["p1"]) + F.coalesce(F.col("s1"), F.lit(0.0))
    return sums.withColumn("predicted", F.when(s1 > s0, 1).otherwise(0)).drop("s0", "s1")


def naive_bayes_predict(counts: DataFrame, rows: DataFrame, key: str, weights: DataFrame,
                        label: str = "label") -> DataFrame:
    """Predict a class for every row of ``rows`` from precomputed (key, term, n) counts."""
    term_w, priors = _class_weights(weights, label)
    sums = counts.join(term_w, "term").groupBy(key).agg(
        F.sum(F.col("n") * F.col("w0")).alias("s0"), F.sum(F.col("n") * F.col("w1")).alias("s1")
    )
    scored = rows.join(sums, key, "left")
    s0 = F.lit(priors["p0"]) + F.coalesce(F.col("s0"), F.lit(0.0))
    s1 = F.lit(priors["p1"]) + F.coalesce(F.col("s1"), F.lit(0.0))
    return scored.withColumn("predicted", F.when(s1 > s0, 1).otherwise(0)).drop("s0", "s1")


def binary_f1(pairs: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """tp, fp, fn and the F1 of class 1 (0 when 2tp + fp + fn is 0), in one aggregate."""
    y, p = F.col(label), F.col(predicted)
    counts = pairs.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )
    divisor = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    return counts.withColumn(
        "f1", F.when(divisor == 0, F.lit(0.0)).otherwise(2 * F.col("tp") / divisor)
    )


def terms_stage(text_col: str, out: str = "terms") -> SQLTransformer:
    """A pipeline stage adding the lower-cased terms of a text column, in Spark SQL."""
    return SQLTransformer(
        statement=(
            # Backslashes are escapes inside Spark SQL string literals, so they are doubled.
            f"SELECT *, regexp_extract_all(lower(`{text_col}`), '{T.TERM.replace(chr(92), chr(92) * 2)}', 0) "
            f"AS `{out}` FROM __THIS__"
        )
    )


def fit_logistic_pipeline(train: DataFrame, text_col: str, label: str = "label", c: float = 1.0) -> PipelineModel:
    """Term counts plus binary logistic regression with an L2 penalty and a free intercept.

    The objective is |w|^2 / 2 + C * sum(loss). Its best weights are found by ``fit_weights``; MLlib then
    takes them as fixed, which makes them a model of its own kind. Rows of one class only are left to MLlib.
    """
    stage = terms_stage(text_col)
    rows = stage.transform(train.withColumn("_y", F.col(label).cast("double")))
    sizes = {r["_y"]: r["count"] for r in rows.groupBy("_y").count().collect()}
    estimator = logistic_estimator(sum(sizes.values()), c)
    if set(sizes) != {0.0, 1.0}:
        return PipelineModel([stage, *Pipeline(stages=[count_stage(), estimator]).fit(rows).stages])
    terms, weights, intercept = fit_weights(rows.select("terms", F.col("_y").alias("label")), c, sizes[1.0] / sum(sizes.values()))
    counter = CountVectorizerModel.from_vocabulary(terms, inputCol="terms", outputCol="features")
    fixed, start = DenseMatrix(1, len(terms), weights), DenseVector([intercept])
    bounds = {estimator.lowerBoundsOnCoefficients: fixed, estimator.upperBoundsOnCoefficients: fixed,
              estimator.lowerBoundsOnIntercepts: start, estimator.upperBoundsOnIntercepts: start}
    model = estimator.fit(counter.transform(rows), {**bounds, estimator.maxIter: 0})
    for bound in bounds:  # They would be stored with the model, as text.
        model.clear(model.getParam(bound.name))
    return PipelineModel([stage, counter, model])


def count_stage() -> CountVectorizer:
    """A pipeline stage counting every term of the rows that it is fitted on."""
    return CountVectorizer(inputCol="terms", outputCol="features", vocabSize=NO_VOCABULARY_CAP, minDF=1.0, minTF=1.0)


def logistic_estimator(n: int, c: float = 1.0, max_iter: int = 500, tol: float = 1e-8) -> LogisticRegression:
    """Logistic regression of ``_y`` on term counts of ``n`` rows, with penalty weight ``c``."""
    return LogisticRegression(featuresCol="features", labelCol="_y", regParam=1.0 / (c * max(n, 1)),
                              elasticNetParam=0.0, standardization=False, fitIntercept=True,
                              maxIter=max_iter, tol=tol, family="binomial")


def naive_bayes_estimator(negative: int, positive: int) -> NaiveBayes:
    """Naive Bayes of ``_y`` on term counts, for so many rows of class 0 and class 1 (none of them 0).

    MLlib smooths the class priors as well as the term weights. Dividing by these thresholds takes the
    smoothing of the priors back, so predictions follow the plain class shares.
    """
    return NaiveBayes(featuresCol="features", labelCol="_y", smoothing=1.0, modelType="multinomial",
                      thresholds=[(rows + 1) / rows for rows in (negative, positive)])


def logistic_weights(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per vocabulary term with its weight, plus a null-term row for the intercept.

    Built from the model's vocabulary and coefficients, which the fit already holds on the
    Spark driver.
    """
    cv, lr = model.stages[1], model.stages[2]
    weights = list(zip(cv.vocabulary, (float(x) for x in lr.coefficients.toArray())))
    weights.append((None, float(lr.intercept)))
    return spark.createDataFrame(weights, "term string, weight double")


def logistic_predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with an int ``predicted`` class from a stored logistic pipeline."""
    scored = model.transform(rows)
    return scored.drop("terms", "features", "rawPrediction", "probability").withColumn(
        "predicted", F.col("prediction").cast("int")
    ).drop("prediction")
