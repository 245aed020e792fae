"""Operators over message topics in the envelope (message_id, publish_ts, payload).

The same functions serve batch reads and streams: they are row-wise projections and filters,
plus grouped aggregates keyed by message or post id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.functions import messages as M
from plover.functions.numbers import parse_finite_double, parse_long
from plover.functions.times import parse_wall_time

ENVELOPE = "message_id string, publish_ts timestamp_ntz, payload binary"
SERIES_FIELD = "Time Series (1min)"


def decoded(topic: DataFrame) -> DataFrame:
    """The envelope with the payload also as text (null when not valid UTF-8)."""
    return topic.withColumn("payload_text", M.utf8_text(F.col("payload")))


def parse_posts(topic: DataFrame) -> DataFrame:
    """Text and repost flag of JSON post messages, with an ``ok`` flag.

    ok is true when the payload is UTF-8 holding a JSON object whose ``text`` is a string; then
    ``retweeted`` is the JSON boolean (null when missing or not a boolean). Otherwise ok is false
    and both fields are null. The raw payload is kept for the rejects output.
    """
    parsed = topic.select(
        "message_id", "publish_ts", "payload", M.json_object(M.utf8_text(F.col("payload"))).alias("_obj")
    )
    obj = F.col("_obj")
    fields = parsed.select(
        "message_id", "publish_ts", "payload", M.json_string(obj, "$.text").alias("text"),
        M.json_boolean(obj, "$.retweeted").alias("_retweeted"),
    )
    ok = F.col("text").isNotNull()
    return fields.select(
        "message_id", "publish_ts", ok.alias("ok"), "text",
        F.when(ok, F.col("_retweeted")).alias("retweeted"), "payload",
    )


def readable_posts(topic: DataFrame) -> DataFrame:
    """Post messages with an integer id and a string text, typed; ``reason`` says why not.

    Columns: message_id, publish_ts, payload, post_id, created_at, user_id, user_handle, lang,
    retweeted, text, reason (null for readable messages).
    """
    # Decoding, parsing and field extraction each get their own projection, so a payload is
    # decoded and parsed once.
    decoded_rows = topic.select("message_id", "publish_ts", "payload", M.utf8_text(F.col("payload")).alias("_text"))
    parsed = decoded_rows.select("*", M.json_object(F.col("_text")).alias("_obj"))
    obj = F.col("_obj")
    fields = parsed.select(
        "message_id", "publish_ts", "payload", "_text", "_obj",
        M.json_long(obj, "$.id").alias("post_id"),
        M.post_time(M.json_string(obj, "$.created_at")).alias("created_at"),
        M.json_long(obj, "$.user.id").alias("user_id"),
        M.json_string(obj, "$.user.screen_name").alias("user_handle"),
        M.json_string(obj, "$.lang").alias("lang"),
        M.json_boolean(obj, "$.retweeted").alias("retweeted"),
        M.json_string(obj, "$.text").alias("text"),
    )
    reason = (
        F.when(F.col("_text").isNull(), "payload is not valid UTF-8")
        .when(obj.isNull(), "payload is not a JSON object")
        .when(F.col("post_id").isNull(), "no integer id")
        .when(F.col("text").isNull(), "no string text")
    )
    return fields.select(
        "message_id", "publish_ts", "payload", "post_id", "created_at", "user_id", "user_handle",
        "lang", "retweeted", "text", reason.alias("reason"),
    )


def first_copy(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per key: the one that sorts first by ``order`` (a grouped min_by)."""
    cols = rows.columns
    pick = F.min_by(F.struct(*cols), F.struct(*[F.col(c) for c in order]))
    return rows.groupBy(key).agg(pick.alias("_r")).select(*[F.col("_r")[c].alias(c) for c in cols])


def quote_bars(topic: DataFrame) -> DataFrame:
    """One row per entry of each quote message's one-minute series, typed.

    Columns: message_id, publish_ts, symbol, bar_key (the entry's key as written), bar_time,
    open, high, low, close (double) and volume (bigint); a field that is missing, empty or not
    a numeral is null. Payloads that are not UTF-8 JSON objects, and messages without a series,
    give no rows.
    """
    # Each step in its own projection, so a payload is parsed once and its series extracted
    # once before the explode.
    parsed = topic.select("message_id", "publish_ts", M.json_object(M.utf8_text(F.col("payload"))).alias("_obj"))
    parts = parsed.select(
        "message_id", "publish_ts",
        M.json_string(F.col("_obj"), '$["Meta Data"].symbol').alias("symbol"),
        F.try_variant_get(F.col("_obj"), f'$["{SERIES_FIELD}"]', "map<string, variant>").alias("_series"),
    )
    entries = parts.select("message_id", "publish_ts", "symbol", F.explode("_series").alias("bar_key", "bar"))
    texts = entries.select(
        "message_id", "publish_ts", "symbol", "bar_key",
        *[M.json_text(F.col("bar"), f"$.{name}").alias(f"_{name}") for name in ("open", "high", "low", "close", "volume")],
    )

    def field(name: str) -> Column:
        return F.col(f"_{name}")

    volume_text = field("volume")
    volume_double = parse_finite_double(volume_text)
    volume = F.coalesce(
        parse_long(volume_text),
        F.when(volume_double == F.floor(volume_double), volume_double.try_cast("bigint")),
    )
    return texts.select(
        "message_id", "publish_ts", "symbol", "bar_key",
        parse_wall_time(F.col("bar_key")).alias("bar_time"),
        parse_finite_double(field("open")).alias("open"),
        parse_finite_double(field("high")).alias("high"),
        parse_finite_double(field("low")).alias("low"),
        parse_finite_double(field("close")).alias("close"),
        volume.alias("volume"),
    )


def quote_rejects(topic: DataFrame) -> DataFrame:
    """Quote messages whose payload is not a UTF-8 JSON object, with a reason."""
    decoded_rows = topic.select("message_id", "publish_ts", "payload", M.utf8_text(F.col("payload")).alias("_text"))
    parsed = decoded_rows.select("*", M.json_object(F.col("_text")).alias("_obj"))
    reason = (
        F.when(F.col("_text").isNull(), "payload is not valid UTF-8")
        .when(F.col("_obj").isNull(), "payload is not a JSON object")
    )
    return parsed.select("message_id", "publish_ts", "payload", reason.alias("reason")).where(F.col("reason").isNotNull())


def fit_per_message(bars: DataFrame, fraction: float = 0.2, seed: int = 0) -> DataFrame:
    """Within each message: hold out ceil(fraction * n) usable bars, fit close on open on the
    rest, and predict the held-out bars with their own message's line.

    Usable bars have finite open and close. Bars are held out by the smallest seeded hash of
    their time key (ties by time). A message's bars are bounded (one message), so the per-message
    window is small; the fit is a grouped aggregate. Returns message_id, bar_time, open, close,
    predicted_close for held-out bars of messages with at least one training bar.
    """
    from plover.operators.regression import exact_holdout, fit_ols_by_group

    usable = bars.where(F.col("open").isNotNull() & F.col("close").isNotNull())
    split = exact_holdout(usable, "message_id", "bar_key", fraction, seed)
    models = fit_ols_by_group(split.where(~F.col("held_out")), "message_id", "open", "close")
    held = split.where("held_out").join(models.where(F.col("n") > 0), "message_id")
    return held.select(
        "message_id", "bar_time", "open", "close",
        (F.col("intercept") + F.col("slope") * F.col("open")).alias("predicted_close"),
    )
