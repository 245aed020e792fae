"""Jobs that set posts and prices side by side, and rank who writes the posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions import text as T
from plover.operators import accounts as A
from plover.operators import messages as M
from plover.operators import quotes as Q
from plover.operators.classification import logistic_predict
from plover.operators.posts import latest_landing
from plover.plans.messages import QUOTE_BARS_SQL
from plover.plans.posts import UPSERT_LANDED_POSTS_SQL
from plover.plans.sentiment import stored_text_classifier
from plover.session import materialise, scratch_path
from plover.sources import topics
from plover.sources.tables import read_table

#: A cashtag: '$' and a whole run of letters, digits or underscores.
CASHTAG = r"\$([\p{L}\p{N}_]+)"


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.quote_bars(topics.read_topic(spark, tables_dir, topics.topic_table_pattern("quote_messages")))


def _posts(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Each landed post once, as it landed last."""
    return latest_landing(read_table(spark, tables_dir, "posts").select("post_id", "ingested_at", "lang", "text", *columns))


def _mentions(posts: DataFrame, symbols: DataFrame) -> DataFrame:
    """Posts beside each symbol that they mention, once, as the bars write it."""
    tags = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(CASHTAG), 1), F.lower))
    return posts.where("text IS NOT NULL").withColumn("tag", F.explode(tags)).join(symbols.withColumn("tag", F.lower("symbol")), "tag").drop("tag")


def daily_quote_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One price bar per symbol and day; redelivered and overlapping messages add nothing."""
    return Q.daily_bars(Q.distinct_bars(_bars(spark, tables_dir)))


def backtest_quote_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and day, how well the line of close on open from earlier days predicts, against close = open."""
    bars = Q.distinct_bars(_bars(spark, tables_dir).where("open IS NOT NULL AND close IS NOT NULL"), ("open", "close"))
    return Q.backtest(materialise(bars, scratch_path(spark, "distinct-bars")))


def sentiment_and_price_by_day(spark: SparkSession, tables_dir: str, model_path: str | None = None, output: str | None = None) -> DataFrame:
    """Each symbol's daily price change beside the posts that mention it, and how many the stored classifier calls negative."""
    out = output or scratch_path(spark, "sentiment_and_price_by_day")
    model = stored_text_classifier(spark, tables_dir, model_path, out)
    days = materialise(daily_quote_bars(spark, tables_dir), f"{out}/daily-bars")
    found = _mentions(_posts(spark, tables_dir, "created_at"), days.select("symbol").distinct())
    clean = T.squash_non_alnum(T.drop_hashtags(T.drop_mentions(F.col("text"))))
    scored = logistic_predict(model, found.select("symbol", F.to_date("created_at").alias("day"), clean.alias("text")))
    counts = scored.groupBy("symbol", "day").agg(F.count(F.lit(1)).alias("posts"), F.count_if(F.col("predicted") == 1).alias("negative"))
    change = F.when(F.col("open") != 0, F.col("close") / F.col("open") - 1)
    joined = days.select("symbol", "day", change.alias("price_change")).join(counts, ["symbol", "day"], "left")
    return joined.fillna(0, ["posts", "negative"]).withColumn("negative_share", F.when(F.col("posts") > 0, F.col("negative") / F.col("posts")))


def price_around_posts(spark: SparkSession, tables_dir: str, horizon_minutes: int = 60) -> DataFrame:
    """Beside each post and symbol that it mentions, the last known price at that moment and ``horizon_minutes`` later."""
    bars = materialise(Q.distinct_bars(_bars(spark, tables_dir)).where("close IS NOT NULL"), scratch_path(spark, "distinct-bars"))
    found = _mentions(_posts(spark, tables_dir, "created_at"), bars.select("symbol").distinct())
    later = F.col("created_at") + F.make_dt_interval(mins=F.lit(horizon_minutes))
    moments = found.select("post_id", "symbol", F.posexplode(F.array("created_at", later)).alias("turn", "moment"))
    prices = Q.latest_bar(moments, bars, "moment").groupBy("post_id", "symbol").agg(
        F.max(F.when(F.col("turn") == 0, F.col("found"))).alias("now"), F.max(F.when(F.col("turn") == 1, F.col("found"))).alias("later"))
    return prices.select("post_id", "symbol", F.col("now.bar_time").alias("bar_time"), F.col("now.close").alias("price"),
                         F.col("later.bar_time").alias("later_bar_time"), F.col("later.close").alias("later_price"))


def rank_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Influence of each posting account, from who mentions whom: handle, mentioned_by, rank."""
    posts = materialise(_posts(spark, tables_dir, "user_handle").select("user_handle", "text"), scratch_path(spark, "post-texts"))
    links = materialise(A.mention_links(posts), scratch_path(spark, "mentions"))
    ranks = A.rank_by_links(posts.select(F.lower("user_handle").alias("account")).distinct(), links)
    return ranks.select(F.col("account").alias("handle"), F.col("linked_by").alias("mentioned_by"), "rank")


def find_tireless_accounts(spark: SparkSession, tables_dir: str, pause_hours: int = 6) -> DataFrame:
    """How long each account posts without a pause of ``pause_hours``, to tell automated accounts from people."""
    return A.longest_stretches(_posts(spark, tables_dir, "user_id", "created_at"), pause_hours)


# --- DuckDB statements of the same results -------------------------------------------------

_DISTINCT_BARS_SQL = f"""
  SELECT symbol, bar_time, b.* FROM (
    SELECT symbol, bar_time, arg_max(struct_pack(open, high, low, close, volume), (publish_ts, message_id)) AS b
    FROM ({QUOTE_BARS_SQL.replace('{topic}', 'quote_messages')}) WHERE symbol IS NOT NULL AND bar_time IS NOT NULL {{known}}
    GROUP BY symbol, bar_time)
"""

DAILY_QUOTE_BARS_SQL = f"""
SELECT symbol, bar_time::DATE AS day, count(*) AS bars, arg_min(open, bar_time) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high,
       min(low) AS low, arg_max(close, bar_time) FILTER (WHERE close IS NOT NULL) AS close, sum(volume)::BIGINT AS volume
FROM ({_DISTINCT_BARS_SQL.format(known='')}) GROUP BY ALL
"""

BACKTEST_QUOTE_MODEL_SQL = f"""
WITH b AS MATERIALIZED (SELECT *, bar_time::DATE AS day FROM ({_DISTINCT_BARS_SQL.format(known='AND open IS NOT NULL AND close IS NOT NULL')})),
     m AS (SELECT d.symbol, d.day, count(*) AS n, CASE WHEN min(open) = max(open) THEN 0 ELSE regr_slope(close, open) END AS slope,
                  CASE WHEN min(open) = max(open) THEN avg(close) ELSE regr_intercept(close, open) END AS intercept
           FROM (SELECT DISTINCT symbol, day FROM b) d JOIN b ON b.symbol = d.symbol AND b.day < d.day GROUP BY d.symbol, d.day)
SELECT symbol, day, any_value(n) AS train_bars, count(*) AS test_bars, sqrt(avg((intercept + slope * open - close) ** 2)) AS rmse,
       sqrt(avg((open - close) ** 2)) AS naive_rmse
FROM b JOIN m USING (symbol, day) GROUP BY symbol, day
"""

PRICE_AROUND_POSTS_SQL = f"""
WITH b AS MATERIALIZED (SELECT symbol, bar_time, close FROM ({_DISTINCT_BARS_SQL.format(known='')}) WHERE close IS NOT NULL),
     p AS (SELECT DISTINCT post_id, created_at, lower(unnest(regexp_extract_all(text, '\\$([\\p{{L}}\\p{{N}}_]+)', 1))) AS tag FROM ({UPSERT_LANDED_POSTS_SQL})),
     m AS (SELECT post_id, created_at, symbol FROM p JOIN (SELECT DISTINCT symbol FROM b) ON lower(symbol) = tag)
SELECT m.post_id, m.symbol, x.bar_time, x.close AS price, y.bar_time AS later_bar_time, y.close AS later_price
FROM m ASOF LEFT JOIN b x ON m.symbol = x.symbol AND x.bar_time <= m.created_at
       ASOF LEFT JOIN b y ON m.symbol = y.symbol AND y.bar_time <= m.created_at + INTERVAL 1 HOUR
"""

FIND_TIRELESS_ACCOUNTS_SQL = f"""
WITH g AS (SELECT user_id, post_id, created_at, coalesce(created_at >= lag(created_at) OVER w + INTERVAL 6 HOUR, false)::INT AS rests
           FROM ({UPSERT_LANDED_POSTS_SQL}) WINDOW w AS (PARTITION BY user_id ORDER BY created_at, post_id)),
     n AS (SELECT *, sum(rests) OVER (PARTITION BY user_id ORDER BY created_at, post_id) AS stretch FROM g),
     s AS (SELECT user_id, min(created_at) AS a, max(created_at) AS z, count(*) AS n FROM n GROUP BY user_id, stretch),
     r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY epoch_us(z) - epoch_us(a) DESC, a) AS k FROM s)
SELECT user_id, sum(n)::BIGINT AS posts, count(*) AS stretches, max(a) FILTER (WHERE k = 1) AS longest_start,
       max((epoch_us(z) - epoch_us(a)) // 1000000) FILTER (WHERE k = 1) AS longest_seconds, max(n) FILTER (WHERE k = 1) AS longest_posts
FROM r GROUP BY user_id
"""
