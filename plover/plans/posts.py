"""Jobs over landed posts (``posts``), labelled training posts (``labelled_posts``) and raw
lines of uploaded post files (``post_lines``): cleaning, filters, searches and daily reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions import text as T
from plover.functions.stems import porter_stems
from plover.functions.times import wall_time
from plover.operators import posts as P
from plover.operators.tokens import filter_tokens as filter_token_lists
from plover.session import input_bytes, partitions_for, scratch_path
from plover.sinks import tables
from plover.sinks.files import write_lines
from plover.sources.tables import read_table

TRACKED_PHRASES = ["coffee", "train delay", "summer travel"]
SEARCH_TAG = "coffee"
SEARCH_LANG = "en"
SEARCH_SINCE = dt.datetime(2024, 3, 1)


def _labelled(spark, tables_dir):
    return read_table(spark, tables_dir, "labelled_posts")


def _posts(spark, tables_dir):
    return read_table(spark, tables_dir, "posts")


# --- text cleaning -------------------------------------------------------------------------


def drop_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets without their '@' tokens, re-joined with single spaces."""
    return _labelled(spark, tables_dir).select("post_id", T.drop_mentions(F.col("tweet")).alias("cleaned"))


def drop_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets without their '#' tokens, re-joined with single spaces."""
    return _labelled(spark, tables_dir).select("post_id", T.drop_hashtags(F.col("tweet")).alias("cleaned"))


def squash_non_alnum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets with each run outside ASCII letters and digits replaced by one space."""
    return _labelled(spark, tables_dir).select("post_id", T.squash_non_alnum(F.col("tweet")).alias("squashed"))


def keep_alnum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets with every non-alphanumeric character deleted."""
    return _labelled(spark, tables_dir).select("post_id", T.keep_alnum(F.col("tweet")).alias("kept"))


def strip_markup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post texts without cashtags, a leading 'RT', URLs (with the rest of the line) and '#'."""
    posts = _posts(spark, tables_dir).where(F.col("text").isNotNull())
    return posts.select("post_id", "ingested_at", T.strip_markup(F.col("text")).alias("stripped"))


def drop_leading_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw post line split into its leading id field and the rest joined by spaces."""
    lines = read_table(spark, tables_dir, "post_lines")
    lead, rest = T.drop_leading_field(F.col("value"))
    return lines.select("line_id", lead.alias("lead"), rest.alias("rest"))


def line_lengths(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Length in characters (code points) of every raw post line, also written as text lines."""
    lines = read_table(spark, tables_dir, "post_lines")
    lengths = lines.select("line_id", F.length("value").cast("int").alias("length"))
    out = output or scratch_path(spark, "line_lengths")
    write_lines(lengths, "length", f"{out}/lines")
    return lengths


def tokenize_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post with its normalised tokens (lower-cased, handles dropped, runs shortened)."""
    posts = _posts(spark, tables_dir)
    return posts.select("post_id", "ingested_at", T.post_tokens(F.col("text")).alias("tokens"))


def filter_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased white-space tokens of each tweet without listed terms and punctuation pieces."""
    rows = _labelled(spark, tables_dir).where(F.col("tweet").isNotNull()).select(
        "post_id", T.whitespace_tokens(F.lower("tweet")).alias("tokens")
    )
    terms = read_table(spark, tables_dir, "filter_terms")
    return filter_token_lists(rows, "post_id", "tokens", terms)


def stem_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tweet as its Porter stems (ASCII letter runs, lower-cased), in token order."""
    rows = _labelled(spark, tables_dir).where(F.col("tweet").isNotNull())
    return rows.select("post_id", porter_stems(T.ascii_words(F.col("tweet"))).alias("stems"))


def label_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each term in the labelled posts of each class ('@' tokens dropped)."""
    rows = _labelled(spark, tables_dir).where(F.col("label").isNotNull() & F.col("tweet").isNotNull())
    exploded = rows.select("label", F.explode(T.terms(T.drop_mentions(F.col("tweet")))).alias("term"))
    return exploded.groupBy("label", "term").agg(F.count(F.lit(1)).alias("occurrences"))


def name_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class numbers named: 0 Positive, any other Negative; also the bare digit."""
    rows = _labelled(spark, tables_dir)
    return rows.select(
        "post_id",
        F.when(F.col("label") == 0, "Positive").when(F.col("label").isNotNull(), "Negative").alias("sentiment"),
        F.col("label").cast("string").alias("digit"),
    )


def filter_by_label(spark: SparkSession, tables_dir: str, k: int = 1) -> DataFrame:
    """Labelled posts of class ``k``."""
    return _labelled(spark, tables_dir).where(F.col("label") == k)


def union_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled posts stacked with landed posts by column name; label is null for the latter."""
    left = _labelled(spark, tables_dir).select("post_id", "label", "tweet")
    right = _posts(spark, tables_dir).select("post_id", F.col("text").alias("tweet"))
    return left.unionByName(right, allowMissingColumns=True)


# --- filters and searches ------------------------------------------------------------------


def drop_reposts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Original posts only: not flagged as reposts and without 'RT @' in the text."""
    return P.drop_reposts(_posts(spark, tables_dir)).select("post_id", "ingested_at", "text")


def track_keywords(spark: SparkSession, tables_dir: str, phrases: list[str] | None = None,
                   langs: list[str] | None = None) -> DataFrame:
    """Landed posts matching any tracked phrase by whole tokens, with the phrases matched."""
    found = P.track_keywords(_posts(spark, tables_dir), phrases or TRACKED_PHRASES, langs)
    return found.select("post_id", "ingested_at", "matched")


def search_posts(spark: SparkSession, tables_dir: str, tag: str = SEARCH_TAG, lang: str = SEARCH_LANG,
                 since: dt.datetime = SEARCH_SINCE, no_reposts: bool = True) -> DataFrame:
    """Posts with a hashtag in a language since a time, optionally without reposts; each once."""
    found = P.search_posts(_posts(spark, tables_dir), tag, lang, since, no_reposts)
    return found.select("post_id", "created_at", "user_id", "text")


def latest_posts(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most recent posts of the search, ranked."""
    found = P.search_posts(_posts(spark, tables_dir), SEARCH_TAG, SEARCH_LANG, SEARCH_SINCE, True)
    return P.latest_posts(found, n)


# --- daily reports -------------------------------------------------------------------------


def top_hashtags_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten hashtags carried by most posts per day of creation."""
    return P.top_hashtags_per_day(_posts(spark, tables_dir), 10)


def user_posts_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts and reposts per user and creation day, each post counted once."""
    return P.user_posts_per_day(_posts(spark, tables_dir))


def approx_distinct_users_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct posting users per day and language."""
    return P.approx_distinct_users_per_day(_posts(spark, tables_dir))


# --- keyed merge of landings ---------------------------------------------------------------


def upsert_landed_posts(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Merge the landed posts into a post-keyed table in three arrival batches, one re-run.

    Batches are the landings of successive arrival periods; the middle one is merged twice to
    show that re-running a batch changes nothing. Returns the merged table.
    """
    from plover.sinks.merge import upsert_latest

    out = output or scratch_path(spark, "upsert_landed_posts")
    posts = _posts(spark, tables_dir)
    name = tables.unique_table_name("landed_posts")
    t1 = wall_time("2024-03-01 00:00:00")
    t2 = wall_time("2024-05-01 00:00:00")
    batches = [
        posts.where(F.col("ingested_at") < t1),
        posts.where((F.col("ingested_at") >= t1) & (F.col("ingested_at") < t2)),
        posts.where((F.col("ingested_at") >= t1) & (F.col("ingested_at") < t2)),
        posts.where(F.col("ingested_at") >= t2),
    ]
    # Parquet expands several-fold in memory; aim for about 128 MB of rows per bucket.
    buckets = partitions_for(4 * input_bytes(spark, f"{tables_dir.rstrip('/')}/posts.parquet"))
    for batch in batches:
        upsert_latest(batch, name, f"{out}/table", key="post_id",
                      order=["ingested_at", "text", "lang"], work=f"{out}/work", buckets=buckets)
    return spark.table(name).drop("_bucket")


# --- DuckDB statements of the same results -------------------------------------------------

DROP_MENTIONS_SQL = r"""
SELECT post_id,
       CASE WHEN tweet IS NOT NULL THEN array_to_string(list_filter(regexp_split_to_array(tweet, '[\s\p{Z}]+'),
            lambda w: w <> '' AND NOT starts_with(w, '@')), ' ') END AS cleaned
FROM labelled_posts
"""

DROP_HASHTAGS_SQL = DROP_MENTIONS_SQL.replace("'@'", "'#'")

SQUASH_NON_ALNUM_SQL = r"""
SELECT post_id, regexp_replace(tweet, '[^A-Za-z0-9]+', ' ', 'g') AS squashed FROM labelled_posts
"""

KEEP_ALNUM_SQL = r"""
SELECT post_id, regexp_replace(tweet, '[^\p{L}\p{N}]', '', 'g') AS kept FROM labelled_posts
"""

STRIP_MARKUP_SQL = r"""
SELECT post_id, ingested_at,
       replace(regexp_replace(regexp_replace(regexp_replace(text,
         '\$[\p{L}\p{N}_]*', '', 'g'), '^RT[\s\p{Z}]+', ''), 'https?://[^\r\n]*[\r\n]*', '', 'g'), '#', '') AS stripped
FROM posts WHERE text IS NOT NULL
"""

DROP_LEADING_FIELD_SQL = """
SELECT line_id, string_split(value, ',')[1] AS lead,
       array_to_string(string_split(value, ',')[2:], ' ') AS rest
FROM post_lines
"""

LINE_LENGTHS_SQL = "SELECT line_id, length(value)::INTEGER AS length FROM post_lines"

LABEL_TERM_COUNTS_SQL = r"""
SELECT label, term, count(*) AS occurrences
FROM (
  SELECT label, unnest(regexp_extract_all(lower(array_to_string(list_filter(
           regexp_split_to_array(tweet, '[\s\p{Z}]+'), lambda w: w <> '' AND NOT starts_with(w, '@')), ' ')),
           '[\p{L}\p{N}_]{2,}')) AS term
  FROM labelled_posts WHERE label IS NOT NULL AND tweet IS NOT NULL
) GROUP BY label, term
"""

NAME_LABELS_SQL = """
SELECT post_id,
       CASE WHEN label = 0 THEN 'Positive' WHEN label IS NOT NULL THEN 'Negative' END AS sentiment,
       label::VARCHAR AS digit
FROM labelled_posts
"""

FILTER_BY_LABEL_SQL = "SELECT post_id, label, tweet FROM labelled_posts WHERE label = 1"

UNION_BY_NAME_SQL = """
SELECT post_id, label, tweet FROM labelled_posts
UNION ALL SELECT post_id, NULL::INTEGER AS label, text AS tweet FROM posts
"""

DROP_REPOSTS_SQL = """
SELECT post_id, ingested_at, text FROM posts
WHERE text IS NOT NULL AND NOT coalesce(retweeted, false) AND NOT contains(text, 'RT @')
"""

TRACK_KEYWORDS_SQL = r"""
SELECT post_id, ingested_at, matched FROM (
  SELECT post_id, ingested_at,
         list_filter(['coffee', 'train delay', 'summer travel'],
           lambda p: list_bool_and(list_transform(string_split(p, ' '),
                  lambda w: list_contains(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+'), w)))) AS matched
  FROM posts WHERE text IS NOT NULL
) WHERE len(matched) > 0
"""

# Distinct lower-cased hashtags of a text: '#' opening a white-space token, then a word run.
_TAGS_SQL = r"""list_distinct(list_filter(list_transform(regexp_split_to_array(lower(text), '[\s\p{Z}]+'),
                 lambda w: regexp_extract(w, '^#([\p{L}\p{N}_]+)', 1)), lambda t: t <> ''))"""

SEARCH_POSTS_SQL = rf"""
SELECT post_id, created_at, user_id, text FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY ingested_at, text NULLS FIRST, lang NULLS FIRST) AS rn
  FROM posts
  WHERE text IS NOT NULL AND list_contains({_TAGS_SQL}, 'coffee') AND lang = 'en'
    AND created_at >= TIMESTAMP '2024-03-01 00:00:00'
    AND NOT coalesce(retweeted, false) AND NOT contains(text, 'RT @')
) WHERE rn = 1
"""

LATEST_POSTS_SQL = f"""
SELECT row_number() OVER (ORDER BY created_at DESC, post_id DESC)::INTEGER AS rank, post_id, created_at, text
FROM ({SEARCH_POSTS_SQL}) ORDER BY created_at DESC, post_id DESC LIMIT 10
"""

_EARLIEST_SQL = """
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY ingested_at, text NULLS FIRST, lang NULLS FIRST) AS rn
    FROM posts) WHERE rn = 1
"""

TOP_HASHTAGS_PER_DAY_SQL = rf"""
SELECT day, rank::INTEGER AS rank, tag, posts FROM (
  SELECT day, tag, posts, row_number() OVER (PARTITION BY day ORDER BY posts DESC, tag) AS rank
  FROM (
    SELECT day, tag, count(*) AS posts FROM (
      SELECT created_at::DATE AS day, post_id, unnest({_TAGS_SQL}) AS tag
      FROM ({_EARLIEST_SQL}) WHERE text IS NOT NULL
    ) GROUP BY day, tag
  )
) WHERE rank <= 10
"""

USER_POSTS_PER_DAY_SQL = """
WITH flags AS (
  SELECT post_id, bool_or(coalesce(starts_with(text, 'RT @'), false) OR coalesce(retweeted, false)) AS rep
  FROM posts GROUP BY post_id
), spots AS (SELECT DISTINCT post_id, user_id, created_at::DATE AS day FROM posts)
SELECT user_id, day, count(*) AS posts, count(*) FILTER (WHERE rep) AS reposts
FROM spots JOIN flags USING (post_id) GROUP BY user_id, day
"""

UPSERT_LANDED_POSTS_SQL = """
SELECT post_id, created_at, ingested_at, user_id, user_handle, lang, retweeted, text FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id
            ORDER BY ingested_at DESC, text DESC NULLS LAST, lang DESC NULLS LAST) AS rn
  FROM posts) WHERE rn = 1
"""

FILTER_TOKENS_SQL = r"""
SELECT post_id,
       list_filter(list_filter(regexp_split_to_array(lower(tweet), '[\s\p{Z}]+'), lambda w: w <> ''),
         lambda t: NOT list_contains(ft.terms, t)
                   AND NOT contains('!"#$%&''()*+,-./:;<=>?@[\]^_`{|}~', t)) AS tokens
FROM labelled_posts, (SELECT list(term) AS terms FROM filter_terms) ft
WHERE tweet IS NOT NULL
"""
