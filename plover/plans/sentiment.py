"""Sentiment jobs: split labelled posts, build the vocabulary, train naive Bayes and logistic
classifiers, report F1, store the models, and label stored posts with them.

Training rows are labelled posts of class 0 or 1 with a text; their '@' tokens are dropped and
the text is cut into lower-cased terms of two or more letters, digits or underscores. A row is
held out for validation when its id's seeded hash falls in the first quarter.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover import __version__
from plover.functions import text as T
from plover.functions.split import is_held_out, split_hash
from plover.operators import classification as C
from plover.operators import posts as P
from plover.session import materialise, scratch_path, shared_dir
from plover.sinks import tables
from plover.sinks.models import publish_model, published_model
from plover.sources.tables import read_table

HOLDOUT_FRACTION = 0.25
SEED = 0


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled posts usable for training: post_id, label, cleaned text, held_out flag."""
    rows = read_table(spark, tables_dir, "labelled_posts").where(
        F.col("label").isin(0, 1) & F.col("tweet").isNotNull()
    )
    return rows.select(
        "post_id", "label", T.drop_mentions(F.col("tweet")).alias("text"),
        is_held_out(F.col("post_id"), HOLDOUT_FRACTION, SEED).alias("held_out"),
    )


def _out(spark, output, label):
    return output or scratch_path(spark, label)


# --- split and vocabulary ------------------------------------------------------------------


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labelled post with its split hash and side (seed 0, a quarter held out)."""
    rows = read_table(spark, tables_dir, "labelled_posts")
    h = split_hash(F.col("post_id"), SEED)
    return rows.select("post_id", h.alias("h"), (h < F.lit(HOLDOUT_FRACTION * float(1 << 32))).alias("held_out"))


def _train_counts(spark, tables_dir):
    train = training_rows(spark, tables_dir).where(~F.col("held_out"))
    return train, C.term_counts(train, "post_id", "text")


def build_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary of the training split: term, term_count, doc_count."""
    _, counts = _train_counts(spark, tables_dir)
    return C.vocabulary(counts, "post_id")


def count_vectorize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term counts of every labelled post over the training vocabulary: post_id, term, n."""
    _, train_counts = _train_counts(spark, tables_dir)
    rows = read_table(spark, tables_dir, "labelled_posts").where(F.col("tweet").isNotNull())
    rows = rows.select("post_id", T.drop_mentions(F.col("tweet")).alias("text"))
    counts = C.term_counts(rows, "post_id", "text")
    return C.known_term_counts(counts, train_counts.select("term").distinct()).select("post_id", "term", "n")


# --- naive Bayes ---------------------------------------------------------------------------


def _nb_weights(spark, tables_dir, path: str) -> DataFrame:
    train, counts = _train_counts(spark, tables_dir)
    weights = C.naive_bayes_weights(counts, train.select("post_id", "label"), "post_id")
    return materialise(weights, path)


def fit_naive_bayes(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Naive Bayes weights (label, term, log_weight) with class priors as null-term rows."""
    return _nb_weights(spark, tables_dir, f"{_out(spark, output, 'naive_bayes')}/weights")


def _nb_holdout_predictions(spark, tables_dir, weights: DataFrame) -> DataFrame:
    held = training_rows(spark, tables_dir).where("held_out")
    return C.naive_bayes_classify(held, ["post_id", "label"], "text", weights)


def train_naive_bayes_classifier(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Train naive Bayes on the 75% split, store its weights, predict each held-out post."""
    out = _out(spark, output, "train_naive_bayes")
    weights = _nb_weights(spark, tables_dir, f"{out}/weights")
    return _nb_holdout_predictions(spark, tables_dir, weights).select("post_id", "label", "predicted")


def binary_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tp, fp, fn and F1 of class 1 for the naive Bayes held-out predictions."""
    return C.binary_f1(train_naive_bayes_classifier(spark, tables_dir))


def classify_text(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Every landed post with text, classified by the stored naive Bayes model."""
    weights = fit_naive_bayes(spark, tables_dir, output)
    posts = read_table(spark, tables_dir, "posts").where(F.col("text").isNotNull())
    # A row id keeps repeated identical rows apart; it is fixed by the scan's file splits.
    rows = posts.select(
        F.monotonically_increasing_id().alias("_row"), "post_id", "ingested_at",
        T.drop_mentions(F.col("text")).alias("text"),
    )
    scored = C.naive_bayes_classify(rows, ["_row", "post_id", "ingested_at"], "text", weights)
    return scored.select("post_id", "ingested_at", "predicted")


def model_roundtrip(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Store the naive Bayes model with its vocabulary, reload it in a fresh session, and
    score the held-out posts with both copies: post_id, before, after."""
    out = _out(spark, output, "model_roundtrip")
    weights = _nb_weights(spark, tables_dir, f"{out}/fitted")
    stored = f"{out}/stored"
    weights.write.mode("errorifexists").parquet(stored)
    fresh = spark.newSession()
    loaded = fresh.read.parquet(stored)
    before = _nb_holdout_predictions(spark, tables_dir, weights).select("post_id", F.col("predicted").alias("before"))
    after = _nb_holdout_predictions(fresh, tables_dir, loaded).select("post_id", F.col("predicted").alias("after"))
    return before.join(after, "post_id", "full_outer")


# --- logistic regression -------------------------------------------------------------------


def fit_text_classifier(spark: SparkSession, tables_dir: str, model_path: str) -> PipelineModel:
    """Fit the logistic pipeline on the training split and store it at ``model_path``."""
    train = training_rows(spark, tables_dir).where(~F.col("held_out"))
    model = C.fit_logistic_pipeline(train, "text")
    model.write().overwrite().save(model_path)
    return model


def fit_logistic(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Logistic weights per vocabulary term plus the intercept (null term), stored with the
    vocabulary in the model folder."""
    out = _out(spark, output, "fit_logistic")
    model = fit_text_classifier(spark, tables_dir, f"{out}/model")
    return materialise(C.logistic_weights(spark, model), f"{out}/weights")


def train_text_classifier(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Train the logistic classifier, report F1 of class 1 on the held-out quarter, store the
    model with its vocabulary at ``<output>/model`` and publish it for the scoring jobs: n_train, n_test, vocabulary_size, f1."""
    out = _out(spark, output, "train_text_classifier")
    rows = materialise(training_rows(spark, tables_dir), f"{out}/rows")
    model = C.fit_logistic_pipeline(rows.where(~F.col("held_out")), "text")
    model.write().save(f"{out}/model")
    publish_model(spark, model, shared_text_classifier_path(spark, tables_dir))
    held = C.logistic_predict(PipelineModel.load(f"{out}/model"), rows.where("held_out"))
    f1 = C.binary_f1(held).first()["f1"]
    sizes = rows.agg(F.count_if(~F.col("held_out")).alias("n_train"), F.count_if("held_out").alias("n_test")).first()
    return spark.createDataFrame(
        [(sizes["n_train"], sizes["n_test"], len(model.stages[1].vocabulary), float(f1))],
        "n_train bigint, n_test bigint, vocabulary_size bigint, f1 double",
    )


# Settings that change the fitted classifier; part of the stored model's identity.
CLASSIFIER_SETTINGS = (
    f"plover-{__version__}-logistic-c1-tol1e-8-holdout{HOLDOUT_FRACTION}-seed{SEED}-drop-mentions"
)


def _fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of the files under ``path`` (names, sizes, modification times)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(root, True)
    parts = []
    while files.hasNext():
        status = files.next()
        parts.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
    digest = hashlib.sha1("\n".join(sorted(parts + [CLASSIFIER_SETTINGS])).encode()).hexdigest()
    return digest[:16]


def shared_text_classifier_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the classifier trained on these labelled posts is kept for the scoring jobs.

    The folder is named by a fingerprint of the labelled-post files and the training settings,
    so any job scoring against the same data finds the same model, and changed data trains a
    new one.
    """
    labelled = f"{tables_dir.rstrip('/')}/labelled_posts.parquet"
    return f"{shared_dir(spark)}/plover/models/text-classifier-{_fingerprint(spark, labelled)}"


def stored_text_classifier(spark: SparkSession, tables_dir: str, model_path: str | None, out: str) -> PipelineModel:
    """The stored logistic pipeline.

    Without ``model_path``, the model last published for these labelled posts is loaded. If there is
    none yet, it is trained and published here.
    """
    if model_path is not None:
        return PipelineModel.load(model_path)
    shared = shared_text_classifier_path(spark, tables_dir)
    model = published_model(spark, shared)
    if model is None:
        model = fit_text_classifier(spark, tables_dir, f"{out}/model")
        publish_model(spark, model, shared)
    return model


def clean_post_line(value) -> object:
    """Cleaning of an uploaded post line before scoring: drop the id field, '@' and '#'
    tokens, then squash runs outside ASCII letters and digits."""
    _, rest = T.drop_leading_field(value)
    return T.squash_non_alnum(T.drop_hashtags(T.drop_mentions(rest)))


def label_posts(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                output: str | None = None, table: str | None = None) -> DataFrame:
    """Clean the uploaded post lines (header lines skipped), label each with the stored
    classifier and append (line_id, tweet, sentiment) to ``table``, which lasts over runs; without
    a name, to a new table."""
    out = _out(spark, output, "label_posts")
    model = stored_text_classifier(spark, tables_dir, model_path, out)
    lines = read_table(spark, tables_dir, "post_lines").where(F.col("line_no") != 0)
    rows = lines.select("line_id", clean_post_line(F.col("value")).alias("tweet"))
    scored = C.logistic_predict(model, rows.withColumn("text", F.col("tweet")))
    labelled = scored.select(
        "line_id", "tweet",
        F.when(F.col("predicted") == 0, "Positive").otherwise("Negative").alias("sentiment"),
    )
    name = table or tables.unique_table_name("labelled_lines")
    tables.append_table(labelled, name, f"{out}/table")
    return spark.table(name)


def hashtag_negative_share(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                           output: str | None = None) -> DataFrame:
    """Share of posts the stored classifier calls negative, per hashtag of the raw text."""
    out = _out(spark, output, "hashtag_negative_share")
    model = stored_text_classifier(spark, tables_dir, model_path, out)
    posts = read_table(spark, tables_dir, "posts").select("post_id", "ingested_at", "lang", "text")
    once = P.earliest_landing(posts).where(F.col("text").isNotNull())
    rows = once.select(
        "post_id", T.hashtags(F.col("text")).alias("tags"),
        T.squash_non_alnum(T.drop_hashtags(T.drop_mentions(F.col("text")))).alias("text"),
    )
    scored = C.logistic_predict(model, rows)
    tagged = scored.select("post_id", "predicted", F.explode("tags").alias("tag"))
    return tagged.groupBy("tag").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(F.col("predicted") == 1).alias("negative")
    ).withColumn("share", F.col("negative") / F.col("posts"))


# --- DuckDB statements of the same results -------------------------------------------------

_TRAIN_ROWS_SQL = r"""
  SELECT post_id, label,
         array_to_string(list_filter(regexp_split_to_array(tweet, '[\s\p{Z}]+'),
           lambda w: w <> '' AND NOT starts_with(w, '@')), ' ') AS text,
         ('0x' || substr(md5('0:' || post_id::VARCHAR), 1, 8))::BIGINT < 0.25 * 4294967296 AS held_out
  FROM labelled_posts WHERE label IN (0, 1) AND tweet IS NOT NULL
"""

_TRAIN_COUNTS_SQL = rf"""
  SELECT post_id, term, count(*) AS n FROM (
    SELECT post_id, unnest(regexp_extract_all(lower(text), '[\p{{L}}\p{{N}}_]{{2,}}')) AS term
    FROM ({_TRAIN_ROWS_SQL}) WHERE NOT held_out) GROUP BY post_id, term
"""

HOLDOUT_SPLIT_SQL = """
SELECT post_id, ('0x' || substr(md5('0:' || post_id::VARCHAR), 1, 8))::BIGINT AS h,
       ('0x' || substr(md5('0:' || post_id::VARCHAR), 1, 8))::BIGINT < 0.25 * 4294967296 AS held_out
FROM labelled_posts
"""

BUILD_VOCABULARY_SQL = f"""
SELECT term, sum(n)::BIGINT AS term_count, count(*) AS doc_count FROM ({_TRAIN_COUNTS_SQL}) GROUP BY term
"""

COUNT_VECTORIZE_SQL = rf"""
SELECT post_id, term, count(*) AS n FROM (
  SELECT post_id, unnest(regexp_extract_all(lower(array_to_string(list_filter(
           regexp_split_to_array(tweet, '[\s\p{{Z}}]+'), lambda w: w <> '' AND NOT starts_with(w, '@')), ' ')),
           '[\p{{L}}\p{{N}}_]{{2,}}')) AS term
  FROM labelled_posts WHERE tweet IS NOT NULL
) WHERE term IN (SELECT term FROM ({_TRAIN_COUNTS_SQL})) GROUP BY post_id, term
"""

FIT_NAIVE_BAYES_SQL = f"""
WITH counts AS ({_TRAIN_COUNTS_SQL}),
     rows AS (SELECT * FROM ({_TRAIN_ROWS_SQL}) WHERE NOT held_out),
     v AS (SELECT count(DISTINCT term) AS v FROM counts),
     lab AS (SELECT c.term, c.n, r.label FROM counts c JOIN rows r USING (post_id)),
     tot AS (SELECT label, sum(n) AS total FROM lab GROUP BY label),
     cls AS (SELECT unnest([0, 1]) AS label),
     grid AS (SELECT DISTINCT term, cls.label FROM counts, cls),
     pc AS (SELECT label, term, sum(n) AS c FROM lab GROUP BY label, term)
SELECT g.label::INTEGER AS label, g.term,
       ln((coalesce(pc.c, 0) + 1) / (coalesce(tot.total, 0) + v.v)) AS log_weight
FROM grid g LEFT JOIN pc USING (label, term) LEFT JOIN tot USING (label), v
UNION ALL
SELECT label::INTEGER, NULL, ln(count(*) / (SELECT count(*) FROM rows)) FROM rows GROUP BY label
"""

TRAIN_NAIVE_BAYES_CLASSIFIER_SQL = rf"""
WITH w AS ({FIT_NAIVE_BAYES_SQL}),
     tw AS (SELECT term, max(CASE WHEN label = 0 THEN log_weight END) AS w0,
                   max(CASE WHEN label = 1 THEN log_weight END) AS w1 FROM w WHERE term IS NOT NULL GROUP BY term),
     pr AS (SELECT max(CASE WHEN label = 0 THEN log_weight END) AS p0,
                   max(CASE WHEN label = 1 THEN log_weight END) AS p1 FROM w WHERE term IS NULL),
     held AS (SELECT * FROM ({_TRAIN_ROWS_SQL}) WHERE held_out),
     hc AS (SELECT post_id, term, count(*) AS n FROM (
              SELECT post_id, unnest(regexp_extract_all(lower(text), '[\p{{L}}\p{{N}}_]{{2,}}')) AS term FROM held)
            GROUP BY post_id, term),
     s AS (SELECT post_id, sum(n * w0) AS s0, sum(n * w1) AS s1 FROM hc JOIN tw USING (term) GROUP BY post_id)
SELECT h.post_id, h.label,
       CASE WHEN pr.p1 + coalesce(s.s1, 0) > pr.p0 + coalesce(s.s0, 0) THEN 1 ELSE 0 END AS predicted
FROM held h LEFT JOIN s USING (post_id), pr
"""

BINARY_F1_SQL = f"""
SELECT tp, fp, fn, CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM (SELECT count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp,
             count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn
      FROM ({TRAIN_NAIVE_BAYES_CLASSIFIER_SQL}))
"""

CLASSIFY_TEXT_SQL = rf"""
WITH w AS ({FIT_NAIVE_BAYES_SQL}),
     tw AS (SELECT term, max(CASE WHEN label = 0 THEN log_weight END) AS w0,
                   max(CASE WHEN label = 1 THEN log_weight END) AS w1 FROM w WHERE term IS NOT NULL GROUP BY term),
     pr AS (SELECT max(CASE WHEN label = 0 THEN log_weight END) AS p0,
                   max(CASE WHEN label = 1 THEN log_weight END) AS p1 FROM w WHERE term IS NULL),
     p AS (SELECT row_number() OVER () AS rid, post_id, ingested_at,
                  array_to_string(list_filter(regexp_split_to_array(text, '[\s\p{{Z}}]+'),
                    lambda x: x <> '' AND NOT starts_with(x, '@')), ' ') AS text
           FROM posts WHERE text IS NOT NULL),
     pc AS (SELECT rid, term, count(*) AS n FROM (
              SELECT rid, unnest(regexp_extract_all(lower(text), '[\p{{L}}\p{{N}}_]{{2,}}')) AS term FROM p)
            GROUP BY rid, term),
     s AS (SELECT rid, sum(n * w0) AS s0, sum(n * w1) AS s1 FROM pc JOIN tw USING (term) GROUP BY rid)
SELECT p.post_id, p.ingested_at,
       CASE WHEN pr.p1 + coalesce(s.s1, 0) > pr.p0 + coalesce(s.s0, 0) THEN 1 ELSE 0 END AS predicted
FROM p LEFT JOIN s USING (rid), pr
"""

MODEL_ROUNDTRIP_SQL = f"""
SELECT post_id, predicted AS before, predicted AS after FROM ({TRAIN_NAIVE_BAYES_CLASSIFIER_SQL})
"""
