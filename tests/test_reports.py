"""Jobs without an exact SQL statement, checked against brute force on the smallest tables,
and the shape of key plans."""

import collections
import datetime as dt
import json
import re

import duckdb
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from conftest import table_dir
from plover.operators import classification as C
from plover.plans import messages, posts, salary, sentiment
from plover.streaming import jobs as streams


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sf(request):
    return table_dir(request.param)


def test_quantiles_within_one_percent_of_rank(spark, sf):
    got = {r["source_file"]: r for r in salary.approx_salary_quantiles_per_file(spark, sf).collect()}
    points = collections.defaultdict(list)
    for r in salary.parse_doubles(spark, sf).join(
            spark.read.parquet(f"{sf}/salary_lines.parquet").select("line_id", "source_file"), "line_id").collect():
        points[r["source_file"]].append(r["salary"])
    assert set(got) == set(points)
    for name, values in points.items():
        values.sort()
        n = len(values)
        assert got[name]["n"] == n
        for q, key in ((0.5, "p50"), (0.9, "p90")):
            value = got[name][key]
            ranks = [i for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(i - q * n) for i in ranks) <= max(0.01 * n, 1)


def test_distinct_users_within_five_percent(spark, sf):
    exact = {(r[0], r[1]): r[2] for r in duckdb.sql(
        f"SELECT created_at::DATE, lang, count(DISTINCT user_id) FROM '{sf}/posts.parquet' GROUP BY 1, 2").fetchall()}
    got = {(r["day"], r["lang"]): r["users"] for r in posts.approx_distinct_users_per_day(spark, sf).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_publish_round_trip(spark, sf):
    rows = spark.read.parquet(f"{sf}/posts.parquet").collect()
    published = collections.Counter()
    for r in messages.publish_messages(spark, sf).collect():
        body = json.loads(r["payload_text"])
        created = dt.datetime.fromisoformat(body["created_at"]) if body["created_at"] else None
        published[(body["id"], created, body["user_id"], body["lang"], body["retweeted"], body["text"])] += 1
    expected = collections.Counter(
        (r["post_id"], r["created_at"], r["user_id"], r["lang"], r["retweeted"], r["text"]) for r in rows)
    assert published == expected


def test_stream_scores_equal_batch_scores(spark, sf, scratch):
    out = scratch("model")
    sentiment.fit_text_classifier(spark, sf, f"{out}/model")
    model = PipelineModel.load(f"{out}/model")
    streamed = {r["message_id"]: r["sentiment"] for r in streams.stream_classify(spark, sf, model_path=f"{out}/model").collect()}
    relay = spark.read.parquet(f"{sf}/relay_messages.parquet")
    decoded = relay.select("message_id", F.try_validate_utf8(F.col("payload").cast("string")).alias("text")).where(
        F.col("text").isNotNull()).dropDuplicates(["message_id"])
    batch = {r["message_id"]: str(r["predicted"]) for r in C.logistic_predict(model, decoded).collect()}
    assert streamed == batch
    hourly = streams.stream_sentiment_share_per_hour(spark, sf, model_path=f"{out}/model")
    totals = hourly.agg(F.sum("messages"), F.sum("negative")).first()
    assert totals[0] == len(batch) and totals[1] == sum(1 for v in batch.values() if v == "1")


def test_label_posts_cleaning_and_labels(spark, sf):
    got = {r["line_id"]: (r["tweet"], r["sentiment"]) for r in sentiment.label_posts(spark, sf).collect()}
    lines = dict(duckdb.sql(f"SELECT line_id, value FROM '{sf}/post_lines.parquet' WHERE line_no <> 0").fetchall())
    assert set(got) == set(lines)
    for line_id, value in lines.items():
        rest = " ".join(value.split(",")[1:])
        words = [w for w in re.split(r"\s+", rest) if w and not w.startswith("@")]
        words = [w for w in " ".join(words).split(" ") if w and not w.startswith("#")]
        assert got[line_id][0] == re.sub("[^A-Za-z0-9]+", " ", " ".join(words))
        assert got[line_id][1] in ("Positive", "Negative")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_keyed_summary_plan_has_one_exchange(spark, sf):
    assert _plan(salary.format_delimited(spark, sf)).count("Exchange") == 1


def test_text_transforms_stay_in_the_jvm(spark, sf):
    for job in (posts.drop_mentions, posts.strip_markup, posts.squash_non_alnum, posts.keep_alnum,
                posts.track_keywords, posts.filter_tokens, posts.label_term_counts):
        plan = _plan(job(spark, sf))
        assert "EvalPython" not in plan, job.__name__


def test_scans_are_pruned(spark, sf):
    plan = _plan(posts.drop_reposts(spark, sf))
    schema = re.search(r"ReadSchema: (\S+)", plan).group(1)
    assert "user_handle" not in schema and "created_at" not in schema


def test_hashtag_share_counts_posts_per_tag(spark, sf):
    got = {r["tag"]: r for r in sentiment.hashtag_negative_share(spark, sf).collect()}
    expected = dict(duckdb.sql(rf"""
        SELECT tag, count(*) FROM (
          SELECT post_id, unnest(list_distinct(list_filter(list_transform(
                   regexp_split_to_array(lower(text), '[\s\p{{Z}}]+'),
                   lambda w: regexp_extract(w, '^#([\p{{L}}\p{{N}}_]+)', 1)), lambda t: t <> ''))) AS tag
          FROM (SELECT *, row_number() OVER (PARTITION BY post_id
                  ORDER BY ingested_at, text NULLS FIRST, lang NULLS FIRST) AS rn FROM '{sf}/posts.parquet')
          WHERE rn = 1 AND text IS NOT NULL)
        GROUP BY tag""").fetchall())
    assert {t: r["posts"] for t, r in got.items()} == expected
    assert all(0 <= r["negative"] <= r["posts"] and r["share"] == r["negative"] / r["posts"] for r in got.values())
