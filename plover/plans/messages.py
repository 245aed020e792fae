"""Batch jobs over message topics: post messages, relayed texts and quote-bar series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.operators import messages as MSG
from plover.operators.regression import fit_ols_by_group
from plover.session import scratch_path
from plover.sinks.topics import json_payload, publish, to_messages
from plover.sources import topics
from plover.sources.tables import read_table


def _topic(spark, tables_dir, name) -> DataFrame:
    return topics.read_topic(spark, tables_dir, topics.topic_table_pattern(name))


def parse_posts(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Every post message with ok, text and retweeted; unreadable ones also go, with their raw
    payload, to ``<output>/rejects``."""
    out = output or scratch_path(spark, "parse_posts")
    parsed = MSG.parse_posts(_topic(spark, tables_dir, "post_messages"))
    parsed.where(~F.col("ok")).select("message_id", "publish_ts", "payload").write.mode(
        "errorifexists").parquet(f"{out}/rejects")
    return parsed.drop("payload")


def pull_messages(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` post messages in publish order, read without moving any position."""
    return topics.pull_messages(_topic(spark, tables_dir, "post_messages"), n)


def publish_messages(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Publish every landed post as a UTF-8 JSON message to a topic folder and read back
    post_id and the decoded payload."""
    out = output or scratch_path(spark, "publish_messages")
    posts = read_table(spark, tables_dir, "posts")
    payload = json_payload({
        "id": F.col("post_id"), "created_at": F.col("created_at"), "user_id": F.col("user_id"),
        "lang": F.col("lang"), "retweeted": F.col("retweeted"), "text": F.col("text"),
    })
    publish(to_messages(posts, payload), f"{out}/topic")
    sent = topics.read_topic(spark, f"{out}/topic")
    text = F.col("payload").cast("string")
    return sent.select(F.get_json_object(text, "$.id").cast("bigint").alias("post_id"), text.alias("payload_text"))


def flatten_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per one-minute bar of every quote message (redeliveries repeat bars)."""
    bars = MSG.quote_bars(_topic(spark, tables_dir, "quote_messages"))
    return bars.select("message_id", "publish_ts", "bar_time", "open", "high", "low", "close", "volume")


def attach_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out bars of each quote message with their own message's predicted close."""
    topic = MSG.first_copy(_topic(spark, tables_dir, "quote_messages"), "message_id", ["publish_ts", "payload"])
    return MSG.fit_per_message(MSG.quote_bars(topic))


def fit_quotes_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close on open per symbol over all distinct bars; a bar seen in several messages counts
    once, from the latest-published message (ties: the larger message id)."""
    bars = MSG.quote_bars(_topic(spark, tables_dir, "quote_messages")).where(
        F.col("symbol").isNotNull() & F.col("bar_time").isNotNull()
        & F.col("open").isNotNull() & F.col("close").isNotNull()
    )
    pick = F.max_by(F.struct("open", "close"), F.struct("publish_ts", "message_id"))
    distinct_bars = bars.groupBy("symbol", "bar_time").agg(pick.alias("b")).select(
        "symbol", "bar_time", F.col("b.open").alias("open"), F.col("b.close").alias("close")
    )
    fits = fit_ols_by_group(distinct_bars, "symbol", "open", "close")
    return fits.select("symbol", F.col("n").alias("bars"), "slope", "intercept")


# --- DuckDB statements of the same results -------------------------------------------------

# Post messages decoded: payload text (null when not UTF-8) and whether it is a JSON object.
POST_FIELDS_SQL = r"""
  SELECT message_id, publish_ts, payload, t,
         CASE WHEN json_type(t, '$.text') = 'VARCHAR' THEN json_extract_string(t, '$.text') END AS text,
         CASE WHEN json_type(t, '$.retweeted') = 'BOOLEAN' THEN json_extract_string(t, '$.retweeted')::BOOLEAN END AS retweeted,
         CASE WHEN json_type(t, '$.id') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(t, '$.id') AS BIGINT) END AS post_id,
         CASE WHEN json_type(t, '$.user.id') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(t, '$.user.id') AS BIGINT) END AS user_id,
         CASE WHEN json_type(t, '$.user.screen_name') = 'VARCHAR' THEN json_extract_string(t, '$.user.screen_name') END AS user_handle,
         CASE WHEN json_type(t, '$.lang') = 'VARCHAR' THEN json_extract_string(t, '$.lang') END AS lang,
         CASE WHEN json_type(t, '$.created_at') = 'VARCHAR' AND regexp_full_match(json_extract_string(t, '$.created_at'),
                   '[A-Za-z]{3} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}')
              THEN try_strptime(regexp_replace(json_extract_string(t, '$.created_at'), '^[A-Za-z]+ ', ''),
                                '%b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC' END AS created_at
  FROM (
    SELECT message_id, publish_ts, payload,
           CASE WHEN json_valid(d) AND json_type(d) = 'OBJECT' THEN d END AS t
    FROM (SELECT *, try(decode(payload)) AS d FROM post_messages)
  )
"""

PARSE_POSTS_SQL = f"""
SELECT message_id, publish_ts, text IS NOT NULL AS ok, text,
       CASE WHEN text IS NOT NULL THEN retweeted END AS retweeted
FROM ({POST_FIELDS_SQL})
"""

PULL_MESSAGES_SQL = """
SELECT message_id, publish_ts, payload FROM post_messages ORDER BY publish_ts, message_id, payload LIMIT 5
"""

# One row per entry of each quote message's series, typed as in quote_bars.
QUOTE_BARS_SQL = r"""
  SELECT message_id, publish_ts, symbol, bar_key,
         try_strptime(bar_key, '%Y-%m-%d %H:%M:%S') AS bar_time,
         CASE WHEN regexp_full_match(trim(o), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(try_cast(trim(o) AS DOUBLE)) THEN try_cast(trim(o) AS DOUBLE) END AS open,
         CASE WHEN regexp_full_match(trim(h), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(try_cast(trim(h) AS DOUBLE)) THEN try_cast(trim(h) AS DOUBLE) END AS high,
         CASE WHEN regexp_full_match(trim(l), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(try_cast(trim(l) AS DOUBLE)) THEN try_cast(trim(l) AS DOUBLE) END AS low,
         CASE WHEN regexp_full_match(trim(c), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(try_cast(trim(c) AS DOUBLE)) THEN try_cast(trim(c) AS DOUBLE) END AS close,
         CASE WHEN regexp_full_match(trim(v), '[+-]?[0-9]+') THEN try_cast(trim(v) AS BIGINT)
              WHEN regexp_full_match(trim(v), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND try_cast(trim(v) AS DOUBLE) = floor(try_cast(trim(v) AS DOUBLE))
              THEN try_cast(try_cast(trim(v) AS DOUBLE) AS BIGINT) END AS volume
  FROM (
    SELECT message_id, publish_ts, symbol, bar_key,
           json_extract_string(t, '$."Time Series (1min)"."' || bar_key || '".open') AS o,
           json_extract_string(t, '$."Time Series (1min)"."' || bar_key || '".high') AS h,
           json_extract_string(t, '$."Time Series (1min)"."' || bar_key || '".low') AS l,
           json_extract_string(t, '$."Time Series (1min)"."' || bar_key || '".close') AS c,
           json_extract_string(t, '$."Time Series (1min)"."' || bar_key || '".volume') AS v
    FROM (
      SELECT message_id, publish_ts, t,
             CASE WHEN json_type(t, '$."Meta Data".symbol') = 'VARCHAR' THEN json_extract_string(t, '$."Meta Data".symbol') END AS symbol,
             unnest(CASE WHEN json_type(t, '$."Time Series (1min)"') = 'OBJECT'
                         THEN json_keys(t, '$."Time Series (1min)"') ELSE [] END) AS bar_key
      FROM (SELECT message_id, publish_ts,
                   CASE WHEN json_valid(d) AND json_type(d) = 'OBJECT' THEN d END AS t
            FROM (SELECT *, try(decode(payload)) AS d FROM {topic}))
    )
  )
"""

FLATTEN_SERIES_SQL = f"""
SELECT message_id, publish_ts, bar_time, open, high, low, close, volume
FROM ({QUOTE_BARS_SQL.replace('{topic}', 'quote_messages')})
"""

# Quote messages, each message id once: the copy published first (ties: smaller payload).
FIRST_QUOTE_COPIES_SQL = """
  SELECT message_id, publish_ts, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY publish_ts, payload) AS rn FROM quote_messages)
  WHERE rn = 1
"""

PER_MESSAGE_FIT_SQL = f"""
  WITH bars AS ({QUOTE_BARS_SQL.replace('{topic}', '(' + FIRST_QUOTE_COPIES_SQL + ')')}),
       usable AS (
         SELECT *, row_number() OVER (PARTITION BY message_id
                     ORDER BY ('0x' || substr(md5('0:' || bar_key), 1, 8))::BIGINT, bar_key) AS r,
                   count(*) OVER (PARTITION BY message_id) AS n
         FROM bars WHERE open IS NOT NULL AND close IS NOT NULL),
       split AS (SELECT *, r <= ceil(n * 0.2) AS held_out FROM usable),
       m AS (SELECT message_id,
                    CASE WHEN min(open) = max(open) THEN 0.0 ELSE regr_slope(close, open) END AS slope,
                    CASE WHEN min(open) = max(open) THEN avg(close) ELSE regr_intercept(close, open) END AS intercept
             FROM split WHERE NOT held_out GROUP BY message_id)
  SELECT s.message_id, s.bar_time, s.open, s.close, m.intercept + m.slope * s.open AS predicted_close
  FROM split s JOIN m USING (message_id) WHERE s.held_out
"""

ATTACH_PREDICTIONS_SQL = PER_MESSAGE_FIT_SQL

FIT_QUOTES_BY_SYMBOL_SQL = f"""
WITH bars AS ({QUOTE_BARS_SQL.replace('{topic}', 'quote_messages')}),
     d AS (SELECT symbol, bar_time, arg_max(open, (publish_ts, message_id)) AS open,
                  arg_max(close, (publish_ts, message_id)) AS close
           FROM bars WHERE symbol IS NOT NULL AND bar_time IS NOT NULL AND open IS NOT NULL AND close IS NOT NULL
           GROUP BY symbol, bar_time)
SELECT symbol, count(*) AS bars,
       CASE WHEN min(open) = max(open) THEN 0.0 ELSE regr_slope(close, open) END AS slope,
       CASE WHEN min(open) = max(open) THEN avg(close) ELSE regr_intercept(close, open) END AS intercept
FROM d GROUP BY symbol
"""
