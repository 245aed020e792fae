"""Operators over landed social posts: landing choice, filters, searches and daily reports.

Repeated landings of a post are resolved with one grouped ``min_by``/``max_by`` per post id,
which Spark aggregates partially on the map side. Counts per user or day aggregate partially
too, so the automated account that writes a tenth of all posts is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plover.functions import text as T
from plover.functions.times import wall_time


def _pick(df: DataFrame, key: str, order: Column, pick) -> DataFrame:
    cols = df.columns
    chosen = df.groupBy(key).agg(pick(F.struct(*cols), order).alias("_row"))
    return chosen.select(*[F.col("_row")[c].alias(c) for c in cols])


def earliest_landing(posts: DataFrame, key: str = "post_id", ts: str = "ingested_at") -> DataFrame:
    """One row per post: its earliest landing (ties: the smaller text, then lang)."""
    order = F.struct(F.col(ts), F.col("text"), F.col("lang")) if "text" in posts.columns else F.col(ts)
    return _pick(posts, key, order, F.min_by)


def latest_landing(posts: DataFrame, key: str = "post_id", ts: str = "ingested_at") -> DataFrame:
    """One row per post: its latest landing (ties: the row whose text, then lang, sorts last)."""
    return _pick(posts, key, F.struct(F.col(ts), F.col("text"), F.col("lang")), F.max_by)


def drop_reposts(posts: DataFrame, text: str = "text", flag: str = "retweeted") -> DataFrame:
    """Keep original posts: repost flag not true and no 'RT @' in the text; null text goes."""
    return posts.where(
        F.col(text).isNotNull() & T.not_true(F.col(flag)) & ~T.is_repost_text(F.col(text))
    )


def match_phrases(text: Column, phrases: list[str]) -> Column:
    """The phrases whose every word is a whole token of the text, in parameter order."""
    tokens = T.words(text)
    literal = F.array(*[F.lit(p) for p in phrases])
    return F.filter(
        literal,
        lambda p: F.forall(F.split(F.lower(p), " "), lambda w: F.array_contains(tokens, w)),
    )


def track_keywords(posts: DataFrame, phrases: list[str], langs: list[str] | None = None) -> DataFrame:
    """Posts matching at least one tracked phrase (optionally only in ``langs``), with matches."""
    rows = posts.where(F.col("text").isNotNull())
    if langs is not None:
        rows = rows.where(F.col("lang").isin(langs))
    rows = rows.withColumn("matched", match_phrases(F.col("text"), phrases))
    return rows.where(F.size("matched") > 0)


def has_hashtag(text: Column, tag: str) -> Column:
    """True when a '#' token of the text carries exactly ``tag`` (case ignored)."""
    return F.array_contains(T.hashtags(text), tag.lower())


def search_posts(posts: DataFrame, tag: str, lang: str, since: dt.datetime,
                 no_reposts: bool = True) -> DataFrame:
    """Posts with a hashtag, in a language, created at or after ``since``; each post once."""
    rows = posts.select("post_id", "created_at", "ingested_at", "user_id", "lang", "retweeted", "text").where(
        F.col("text").isNotNull() & has_hashtag(F.col("text"), tag)
        & (F.col("lang") == lang) & (F.col("created_at") >= wall_time(since.strftime("%Y-%m-%d %H:%M:%S")))
    )
    if no_reposts:
        rows = drop_reposts(rows)
    return earliest_landing(rows)


def latest_posts(found: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recent posts (ties: larger post id), ranked from 1.

    A global top-n: each task keeps its own n best and only those meet in one task.
    """
    top = found.orderBy(F.desc("created_at"), F.desc("post_id")).limit(n)
    w = Window.orderBy(F.desc("created_at"), F.desc("post_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "post_id", "created_at", "text")


# Slices each day's tags are spread over before the per-day ranking (see top_hashtags_per_day).
TOP_K_SLICES = 64


def top_hashtags_per_day(posts: DataFrame, n: int = 10, slices: int = TOP_K_SLICES) -> DataFrame:
    """The ``n`` hashtags carried by the most posts per day of creation (ties: tag order).

    A two-stage top-n: tags are first ranked within (day, hash slice of the tag), keeping n per
    slice, and only those survivors are ranked per day, so no task sorts all of a day's tags.
    """
    needed = posts.select("post_id", "created_at", "ingested_at", "lang", "text")
    once = earliest_landing(needed).where(F.col("text").isNotNull())
    tags = once.select(
        F.to_date("created_at").alias("day"), "post_id", F.explode(T.hashtags(F.col("text"))).alias("tag")
    )
    counts = tags.groupBy("day", "tag").agg(F.count(F.lit(1)).alias("posts"))
    order = [F.desc("posts"), F.asc("tag")]
    sliced = counts.withColumn("_slice", F.pmod(F.xxhash64("tag"), F.lit(slices)))
    local = sliced.withColumn("_r", F.row_number().over(Window.partitionBy("day", "_slice").orderBy(*order)))
    survivors = local.where(F.col("_r") <= n)
    ranked = survivors.withColumn("rank", F.row_number().over(Window.partitionBy("day").orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") <= n).select("day", "rank", "tag", "posts")


def user_posts_per_day(posts: DataFrame) -> DataFrame:
    """Distinct posts and distinct reposts per user and day of creation.

    Each post is first reduced to its (user, day) landings and one repost flag over all its
    landings; the second aggregate then counts posts, partially per task, so a hot user is
    summed across the cluster.
    """
    flag = T.starts_as_repost(F.col("text")) | F.coalesce(F.col("retweeted"), F.lit(False))
    per_post = posts.groupBy("post_id").agg(
        F.collect_set(F.struct(F.col("user_id"), F.to_date("created_at").alias("day"))).alias("_where"),
        F.bool_or(flag).alias("_repost"),
    )
    spots = per_post.select("post_id", "_repost", F.explode("_where").alias("_w"))
    return spots.groupBy(F.col("_w.user_id").alias("user_id"), F.col("_w.day").alias("day")).agg(
        F.count(F.lit(1)).alias("posts"), F.count_if("_repost").alias("reposts")
    )


def approx_distinct_users_per_day(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct posting users per day and language (nulls grouped)."""
    return posts.groupBy(F.to_date("created_at").alias("day"), "lang").agg(
        F.approx_count_distinct("user_id", rsd).alias("users")
    )
