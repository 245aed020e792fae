"""Streaming jobs over the post, relay and quote topics.

Each job takes the folder holding the topics, runs its stream until it has caught up and
returns its output table. Outputs, quarantine folders and checkpoints go under ``output``, or a
fresh folder in the shared checkpoint folder; calling a job again with the same ``output``
resumes from its checkpoint and adds only what arrived since.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions import text as T
from plover.functions.messages import json_object, json_string, utf8_text
from plover.functions.times import floor_to_hour, floor_to_minute
from plover.operators import messages as MSG
from plover.operators.classification import logistic_predict
from plover.operators.posts import match_phrases
from plover.plans.messages import FIRST_QUOTE_COPIES_SQL, PER_MESSAGE_FIT_SQL, POST_FIELDS_SQL, QUOTE_BARS_SQL
from plover.session import materialise, scratch_path
from plover.sinks import tables
from plover.sinks.topics import text_payload
from plover.sources import topics
from plover.streaming.engine import BatchOutput, run_until_caught_up, write_once


# Files taken per micro-batch (None: everything available); lower it to bound batch sizes.
MAX_FILES_PER_TRIGGER: int | None = None


def _stream(spark, tables_dir, name):
    return topics.read_topic_stream(spark, tables_dir, topics.topic_table_pattern(name), MAX_FILES_PER_TRIGGER)


def _run(stream_factory, handle, checkpoint):
    """Run the stream until it has caught up with its topic."""
    run_until_caught_up(stream_factory(), handle, checkpoint)


def _store(report: DataFrame, folder: str) -> DataFrame:
    """Write a final report as a new version under ``folder`` and read it back."""
    return materialise(report, f"{folder}/version-{uuid.uuid4().hex[:12]}")


# --- topic to table ------------------------------------------------------------------------


def read_message_stream(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Read the post topic as a stream into a Parquet sink: message_id, publish_ts and the
    payload decoded as UTF-8 (null when invalid). The file sink's log and the checkpoint make
    a restart resume after the last written batch."""
    out = output or scratch_path(spark, "read_message_stream")
    stream = MSG.decoded(_stream(spark, tables_dir, "post_messages")).drop("payload")
    query = (stream.writeStream.format("parquet").option("path", f"{out}/rows")
             .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{out}/rows")


def stream_append_table(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Continuously append the relay topic's rows, unchanged, to a catalog table."""
    out = output or scratch_path(spark, "stream_append_table")
    name = tables.unique_table_name("relay_copy")
    tables.ensure_table(spark, name, _stream(spark, tables_dir, "relay_messages").schema, f"{out}/table")
    query = (_stream(spark, tables_dir, "relay_messages").writeStream
             .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).toTable(name))
    query.awaitTermination()
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name)


def stream_dedup_messages(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Each post message id once: the copy with the earliest publish_ts (ties: smaller payload)."""
    out = output or scratch_path(spark, "stream_dedup_messages")
    kept = BatchOutput(f"{out}/messages")

    def handle(batch: DataFrame, batch_id: int) -> None:
        kept.write(MSG.first_copy(batch, "message_id", ["publish_ts", "payload"]), batch_id)

    _run(lambda: _stream(spark, tables_dir, "post_messages"), handle, f"{out}/checkpoint")
    return kept.first_copies(spark, "message_id", ["publish_ts", "payload"]).drop("batch_id")


def land_post_messages(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Parse the post topic into a typed posts table, one row per post id (earliest publish,
    then smallest message id); unreadable messages go to ``<output>/rejects`` with a reason."""
    out = output or scratch_path(spark, "land_post_messages")
    landed, rejects = BatchOutput(f"{out}/posts"), BatchOutput(f"{out}/rejects")
    columns = ["post_id", "created_at", "user_id", "user_handle", "lang", "retweeted", "text"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = MSG.readable_posts(batch).persist()
        rejects.write(parsed.where(F.col("reason").isNotNull()).select("message_id", "publish_ts", "payload", "reason"), batch_id)
        good = parsed.where(F.col("reason").isNull()).select("message_id", "publish_ts", *columns)
        landed.write(MSG.first_copy(good, "post_id", ["publish_ts", "message_id"]), batch_id)
        parsed.unpersist()

    _run(lambda: _stream(spark, tables_dir, "post_messages"), handle, f"{out}/checkpoint")
    return landed.first_copies(spark, "post_id", ["publish_ts", "message_id"]).select(*columns)


def _relay(stream: DataFrame, keep, out: str) -> None:
    """Publish the text of every readable, original post for which ``keep`` holds, each message and text once.

    The stream remembers what it has sent, so a copy that arrives in a later batch adds nothing to the
    relay topic. Unreadable messages go to ``<out>/rejects``.
    """
    parsed = MSG.parse_posts(stream)
    original = T.not_true(F.col("retweeted")) & ~T.is_repost_text(F.col("text"))
    rows = parsed.where(~F.col("ok") | (original & keep)).select(
        "message_id", "publish_ts", "ok", "text", F.when(~F.col("ok"), F.col("payload")).alias("payload"))
    rejects = BatchOutput(f"{out}/rejects")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        rejects.write(batch.where("NOT ok").select("message_id", "publish_ts", "payload"), batch_id)
        sent = batch.where("ok").select("message_id", "publish_ts", text_payload(F.col("text")).alias("payload"))
        write_once(sent, f"{out}/relay/relay_messages-{batch_id}.parquet")
        batch.unpersist()

    run_until_caught_up(rows.dropDuplicates(["message_id", "ok", "text"]), handle, f"{out}/checkpoint")


def stream_relay_posts(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Relay the text of original posts to a text topic, each message once.

    Kept: readable JSON posts with a string text, retweeted not true and no 'RT @' in the
    text. Unreadable messages go to ``<output>/rejects``. The relay topic is ``relay_messages`` in
    the folder ``<output>/relay``, where ``stream_classify`` can read it. Returns message_id and text.
    """
    out = output or scratch_path(spark, "stream_relay_posts")
    _relay(_stream(spark, tables_dir, "post_messages"), F.lit(True), out)
    relayed = topics.read_topic(spark, f"{out}/relay", topics.topic_table_pattern("relay_messages"))
    # Copies of one message that differ in their text are sent one by one; the earliest counts here.
    return MSG.first_copy(relayed, "message_id", ["publish_ts", "payload"]).select(
        "message_id", F.col("payload").cast("string").alias("text"))


# --- scoring streams -----------------------------------------------------------------------


def _classifier(spark, tables_dir, model_path, out) -> PipelineModel:
    from plover.plans.sentiment import stored_text_classifier

    return stored_text_classifier(spark, tables_dir, model_path, out)


def _score_relay(batch: DataFrame, model: PipelineModel, scored: BatchOutput, rejects: BatchOutput,
                 batch_id: int) -> None:
    """Write the batch's undecodable messages, and one scored row for each other message id."""
    decoded = MSG.decoded(batch).persist()
    rejects.write(decoded.where(F.col("payload_text").isNull()).select("message_id", "publish_ts", "payload"), batch_id)
    valid = decoded.where(F.col("payload_text").isNotNull()).select("message_id", "publish_ts", F.col("payload_text").alias("tweet"))
    once = MSG.first_copy(valid, "message_id", ["publish_ts", "tweet"])
    rows = logistic_predict(model, once.withColumn("text", F.col("tweet")))
    scored.write(rows.select("message_id", "publish_ts", "tweet", "predicted"), batch_id)
    decoded.unpersist()


def stream_classify(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                    output: str | None = None) -> DataFrame:
    """Classify each relayed text (uncleaned) with the stored classifier, once per message id;
    undecodable payloads go to ``<output>/rejects``. Returns message_id, tweet, sentiment."""
    out = output or scratch_path(spark, "stream_classify")
    model = _classifier(spark, tables_dir, model_path, out)
    scored, rejects = BatchOutput(f"{out}/sentiment"), BatchOutput(f"{out}/rejects")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _score_relay(batch, model, scored, rejects, batch_id)

    _run(lambda: _stream(spark, tables_dir, "relay_messages"), handle, f"{out}/checkpoint")
    return scored.first_copies(spark, "message_id", ["publish_ts", "tweet"]).select(
        "message_id", "tweet", F.col("predicted").cast("string").alias("sentiment"))


TRACKED_PHRASES = ("coffee", "train delay", "summer travel")


def live_sentiment(spark: SparkSession, tables_dir: str, model_path: str | None = None, output: str | None = None,
                   phrases: tuple[str, ...] = TRACKED_PHRASES, langs: tuple[str, ...] = ("en",)) -> DataFrame:
    """Relay original posts on the tracked phrases to a text topic, and classify them from there.

    Two chained streams: one publishes each message and text once, the other scores the relay topic's
    texts, uncleaned, with the stored classifier and appends them to the table ``<output>/sentiment``.
    Each keeps a checkpoint and remembers what it has passed on, so restarts and late copies add no rows.
    Returns message_id, tweet and sentiment.
    """
    out = output or scratch_path(spark, "live_sentiment")
    model = _classifier(spark, tables_dir, model_path, out)
    payload = json_object(utf8_text(F.col("payload")))
    keep = json_string(payload, "$.lang").isin(*langs) & (F.size(match_phrases(F.col("text"), list(phrases))) > 0)
    _relay(_stream(spark, tables_dir, "post_messages"), keep, out)
    scored, rejects = BatchOutput(f"{out}/sentiment"), BatchOutput(f"{out}/undecodable")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        rejects.write(batch.where("tweet IS NULL").select("message_id"), batch_id)
        rows = logistic_predict(model, batch.where("tweet IS NOT NULL").withColumn("text", F.col("tweet")))
        scored.write(rows.select("message_id", "tweet", F.col("predicted").cast("string").alias("sentiment")), batch_id)
        batch.unpersist()

    texts = MSG.decoded(_stream(spark, f"{out}/relay", "relay_messages")).select("message_id", F.col("payload_text").alias("tweet"))
    run_until_caught_up(texts.dropDuplicates(["message_id", "tweet"]), handle, f"{out}/scoring-checkpoint")
    return scored.read(spark).drop("batch_id")


def stream_sentiment_share_per_hour(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                                    output: str | None = None) -> DataFrame:
    """Share of relayed messages classified negative per hour of (first) publish time.

    Each batch writes its scored messages. The hourly table, stored under ``<output>/hourly``, counts
    each message once, in the hour of its earliest copy, however late that copy arrives.
    """
    out = output or scratch_path(spark, "stream_sentiment_share_per_hour")
    model = _classifier(spark, tables_dir, model_path, out)
    scored, rejects = BatchOutput(f"{out}/scored"), BatchOutput(f"{out}/rejects")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _score_relay(batch, model, scored, rejects, batch_id)

    _run(lambda: _stream(spark, tables_dir, "relay_messages"), handle, f"{out}/checkpoint")
    hourly = scored.first_copies(spark, "message_id", ["publish_ts", "tweet"]).groupBy(
        floor_to_hour(F.col("publish_ts")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("predicted") == 1).alias("negative"))
    return _store(hourly.withColumn("negative_share", F.col("negative") / F.col("messages")), f"{out}/hourly")


def stream_post_counts_per_minute(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Distinct readable posts and reposts per minute of creation and language.

    Each batch lands its posts as ``land_post_messages`` does. The table of counts, stored under
    ``<output>/minutes``, covers all of them, so late messages are never dropped and no post is
    counted twice. Posts without a parseable creation time are left out.
    """
    out = output or scratch_path(spark, "stream_post_counts_per_minute")
    landed, rejects = BatchOutput(f"{out}/posts"), BatchOutput(f"{out}/rejects")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = MSG.readable_posts(batch).persist()
        rejects.write(parsed.where(F.col("reason").isNotNull()).select("message_id", "publish_ts", "payload", "reason"), batch_id)
        good = parsed.where(F.col("reason").isNull()).select("message_id", "publish_ts", "post_id", "created_at",
                                                              "lang", "retweeted", "text")
        landed.write(MSG.first_copy(good, "post_id", ["publish_ts", "message_id"]), batch_id)
        parsed.unpersist()

    _run(lambda: _stream(spark, tables_dir, "post_messages"), handle, f"{out}/checkpoint")
    posts = landed.first_copies(spark, "post_id", ["publish_ts", "message_id"]).where("created_at IS NOT NULL")
    repost = T.starts_as_repost(F.col("text")) | F.coalesce(F.col("retweeted"), F.lit(False))
    counts = posts.groupBy(floor_to_minute(F.col("created_at")).alias("window_start"), "lang").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(repost).alias("reposts"))
    return _store(counts, f"{out}/minutes")


def stream_hashtag_counts_per_hour(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Distinct posts per hashtag and hour of creation from the post topic, late messages
    included: the streaming form of the daily hashtag report.

    Each batch lands its posts as ``land_post_messages`` does. The table of counts, stored under
    ``<output>/hourly``, covers all of them, so a post is counted once however late it arrives. Posts without a parseable creation time are left out.
    """
    out = output or scratch_path(spark, "stream_hashtag_counts_per_hour")
    landed, rejects = BatchOutput(f"{out}/posts"), BatchOutput(f"{out}/rejects")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = MSG.readable_posts(batch).persist()
        rejects.write(parsed.where(F.col("reason").isNotNull()).select("message_id", "publish_ts", "payload", "reason"), batch_id)
        good = parsed.where(F.col("reason").isNull()).select("message_id", "publish_ts", "post_id", "created_at", "text")
        landed.write(MSG.first_copy(good, "post_id", ["publish_ts", "message_id"]), batch_id)
        parsed.unpersist()

    _run(lambda: _stream(spark, tables_dir, "post_messages"), handle, f"{out}/checkpoint")
    posts = landed.first_copies(spark, "post_id", ["publish_ts", "message_id"]).where("created_at IS NOT NULL")
    tags = posts.select(floor_to_hour(F.col("created_at")).alias("hour_start"), F.explode(T.hashtags(F.col("text"))).alias("tag"))
    return _store(tags.groupBy("hour_start", "tag").agg(F.count(F.lit(1)).alias("posts")), f"{out}/hourly")


# --- quote streams -------------------------------------------------------------------------


def _quote_copies(batch: DataFrame, copies: BatchOutput, rejects: BatchOutput, batch_id: int) -> DataFrame:
    """Store the batch's unreadable messages and its first copy of each message; returns the copies."""
    rejects.write(MSG.quote_rejects(batch), batch_id)
    copies.write(MSG.first_copy(batch, "message_id", ["publish_ts", "payload"]), batch_id)
    return batch.sparkSession.read.parquet(f"{copies.folder}/batch_id={batch_id}")


def _of_first_copies(rows: BatchOutput, copies: BatchOutput, spark: SparkSession) -> DataFrame:
    """The rows made from the earliest copy of each message over all batches."""
    first = copies.first_copies(spark, "message_id", ["publish_ts", "payload"]).select("message_id", "batch_id")
    return rows.read(spark).join(first, ["message_id", "batch_id"], "left_semi").drop("batch_id")


def land_quote_bars(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Flatten each quote message (once per message id) into typed one-minute bar rows."""
    out = output or scratch_path(spark, "land_quote_bars")
    copies, rejects, bars = BatchOutput(f"{out}/messages"), BatchOutput(f"{out}/rejects"), BatchOutput(f"{out}/bars")

    def handle(batch: DataFrame, batch_id: int) -> None:
        once = _quote_copies(batch, copies, rejects, batch_id)
        bars.write(MSG.quote_bars(once).drop("publish_ts", "bar_key"), batch_id)

    _run(lambda: _stream(spark, tables_dir, "quote_messages"), handle, f"{out}/checkpoint")
    return _of_first_copies(bars, copies, spark)


def stream_fit_per_message(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """For each quote message (once per id), fit close on open over 80% of its usable bars and
    predict the held-out bars; a message never spans batches, so each batch fits its own."""
    out = output or scratch_path(spark, "stream_fit_per_message")
    copies, rejects, predictions = (BatchOutput(f"{out}/messages"), BatchOutput(f"{out}/rejects"),
                                 BatchOutput(f"{out}/predictions"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        once = _quote_copies(batch, copies, rejects, batch_id)
        fitted = MSG.fit_per_message(MSG.quote_bars(once))
        predictions.write(fitted.select("message_id", "bar_time", "open", "predicted_close"), batch_id)

    _run(lambda: _stream(spark, tables_dir, "quote_messages"), handle, f"{out}/checkpoint")
    return _of_first_copies(predictions, copies, spark)


# --- DuckDB statements of the final results over the whole topics --------------------------

READ_MESSAGE_STREAM_SQL = "SELECT message_id, publish_ts, try(decode(payload)) AS payload_text FROM post_messages"

STREAM_APPEND_TABLE_SQL = "SELECT message_id, publish_ts, payload FROM relay_messages"

STREAM_DEDUP_MESSAGES_SQL = """
SELECT message_id, publish_ts, payload FROM (
  SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY publish_ts, payload) AS rn FROM post_messages)
WHERE rn = 1
"""

_LANDED_POSTS_SQL = f"""
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY publish_ts, message_id) AS rn
    FROM ({POST_FIELDS_SQL}) WHERE post_id IS NOT NULL AND text IS NOT NULL)
  WHERE rn = 1
"""

LAND_POST_MESSAGES_SQL = f"""
SELECT post_id, created_at, user_id, user_handle, lang, retweeted, text FROM ({_LANDED_POSTS_SQL})
"""

STREAM_RELAY_POSTS_SQL = f"""
SELECT message_id, text FROM (
  SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY publish_ts, text) AS rn
  FROM ({POST_FIELDS_SQL})
  WHERE text IS NOT NULL AND NOT coalesce(retweeted, false) AND NOT contains(text, 'RT @'))
WHERE rn = 1
"""

STREAM_POST_COUNTS_PER_MINUTE_SQL = f"""
SELECT date_trunc('minute', created_at) AS window_start, lang, count(*) AS posts,
       count(*) FILTER (WHERE starts_with(text, 'RT @') OR coalesce(retweeted, false)) AS reposts
FROM ({_LANDED_POSTS_SQL}) WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

LAND_QUOTE_BARS_SQL = f"""
SELECT message_id, symbol, bar_time, open, high, low, close, volume
FROM ({QUOTE_BARS_SQL.replace('{topic}', '(' + FIRST_QUOTE_COPIES_SQL + ')')})
"""

STREAM_FIT_PER_MESSAGE_SQL = f"SELECT message_id, bar_time, open, predicted_close FROM ({PER_MESSAGE_FIT_SQL})"

STREAM_HASHTAG_COUNTS_PER_HOUR_SQL = rf"""
SELECT date_trunc('hour', created_at) AS hour_start, tag, count(*)::BIGINT AS posts FROM (
  SELECT created_at, unnest(list_distinct(list_filter(list_transform(regexp_split_to_array(lower(text), '[\s\p{{Z}}]+'),
           lambda w: regexp_extract(w, '^#([\p{{L}}\p{{N}}_]+)', 1)), lambda t: t <> ''))) AS tag
  FROM ({_LANDED_POSTS_SQL}) WHERE created_at IS NOT NULL
) GROUP BY 1, 2
"""
