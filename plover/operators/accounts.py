"""Posting accounts: their influence over one another, and how long they post without a pause."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plover.session import materialise, scratch_path

#: A white-space token that opens with '@' and a name.
MENTION = r"(?<![^\s\p{Z}])@([A-Za-z0-9_]+)"


def mention_links(posts: DataFrame) -> DataFrame:
    """Who mentions whom, each pair once: ``source`` and ``target``, both lower-cased names of posting accounts."""
    accounts = posts.select(F.lower("user_handle").alias("target")).distinct()
    named = posts.select(F.lower("user_handle").alias("source"), F.explode(F.array_distinct(
        F.transform(F.regexp_extract_all("text", F.lit(MENTION), 1), F.lower))).alias("target"))
    return named.where("source != target").distinct().join(accounts, "target", "left_semi").select("source", "target")


def rank_by_links(accounts: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 2e-4, steps: int = 5) -> DataFrame:
    """``account``, ``linked_by`` and ``rank``: the share of attention that reaches each account; shares add up to 1.

    An account passes ``damping`` of its rank on along its links, in equal parts, or to everyone if it has none.
    What goes to everyone is the same for all, so it is left out of the passing and made up for by scaling at the end.
    ``steps`` rounds run in one job, until no rank is further than the share ``tolerance`` from its limit.
    """
    spark = accounts.sparkSession
    out = links.groupBy("source").agg(F.count(F.lit(1)).alias("links"))
    weighted = materialise(links.join(out, "source").select("source", "target", (F.lit(damping) / F.col("links")).alias("weight")), scratch_path(spark, "links"))
    linked_by = links.groupBy(F.col("target").alias("account")).agg(F.count(F.lit(1)).alias("linked_by"))
    ranks = materialise(accounts.join(linked_by, "account", "left").select("account", F.coalesce("linked_by", F.lit(0)).alias("linked_by"),
                        F.lit(1.0).alias("rank"), F.lit(0.0).alias("before")), scratch_path(spark, "ranks"))
    while True:
        for _ in range(steps):
            passed = weighted.join(ranks.select(F.col("account").alias("source"), "rank"), "source").groupBy(
                F.col("target").alias("account")).agg(F.sum(F.col("rank") * F.col("weight")).alias("passed"))
            ranks = ranks.join(passed, "account", "left").select("account", "linked_by", (1 + F.coalesce("passed", F.lit(0.0))).alias("rank"), F.col("rank").alias("before"))
        ranks = materialise(ranks, scratch_path(spark, "ranks"))
        total = ranks.agg(F.sum("rank").alias("rank"), F.sum("before").alias("before")).first()
        share, before = F.col("rank") / F.lit(total["rank"]), F.col("before") / F.lit(total["before"])
        change = ranks.agg(F.max(F.abs(share - before) / share).alias("change")).first()["change"]
        # Further rounds shrink the changes by ``damping`` at least, so this is a bound on their sum.
        if change is None or change * damping / (1 - damping) < tolerance:
            return ranks.select("account", "linked_by", share.alias("rank"))


def longest_stretches(posts: DataFrame, pause_hours: int = 6) -> DataFrame:
    """Per user_id: posts, stretches without a pause of ``pause_hours``, and start, seconds and posts of the longest.

    A day of an account holds few stretches however much it posts. They are found day by day and then joined over the days.
    """
    def stretches(rows: DataFrame, keys: list[str]) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("start", "end")
        rests = F.col("start") >= F.lag("end").over(order) + F.make_dt_interval(hours=F.lit(pause_hours))
        numbered = rows.withColumn("rests", F.coalesce(rests, F.lit(False)).cast("int")).withColumn("stretch", F.sum("rests").over(order))
        return numbered.groupBy(*keys, "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("posts").alias("posts")).drop("stretch")

    single = posts.select("user_id", F.to_date("created_at").alias("day"), F.col("created_at").alias("start"), F.col("created_at").alias("end"), F.lit(1).alias("posts"))
    found = stretches(stretches(single, ["user_id", "day"]), ["user_id"]).withColumn("length", F.col("end") - F.col("start"))
    longest = found.groupBy("user_id").agg(F.sum("posts").alias("posts"), F.count(F.lit(1)).alias("stretches"), F.max("length").alias("length"))
    first = found.join(longest.select("user_id", "length"), ["user_id", "length"]).groupBy("user_id").agg(
        F.min(F.struct("start", F.col("posts").alias("longest_posts"))).alias("first"))
    seconds = sum((F.extract(F.lit(unit), "length").cast("long") * size for unit, size in (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60))),
                  F.floor(F.extract(F.lit("SECOND"), "length")).cast("long"))
    return longest.join(first, "user_id").select("user_id", "posts", "stretches", F.col("first.start").alias("longest_start"),
                                                 seconds.alias("longest_seconds"), "first.longest_posts")
