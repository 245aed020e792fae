"""How far landed posts have moved from the posts that the classifier was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions import text as T
from plover.operators import classification as C
from plover.operators import posts as P
from plover.plans.sentiment import build_vocabulary, stored_text_classifier
from plover.session import materialise, scratch_path
from plover.sources.tables import read_table


def term_drift(terms: DataFrame, known: DataFrame, by: list[str]) -> DataFrame:
    """Compare each group's term shares with those of a vocabulary (term, term_count).

    ``terms`` has one row per occurrence. Returns the groups with their number of ``terms``, the share
    outside the vocabulary, and ``drift``: the Jensen-Shannon divergence in bits, from 0 (same shares) to
    1 (no term in common). Terms that a group lacks are counted by what the others leave of the
    vocabulary, so no group is joined with all of it.
    """
    total = known.agg(F.sum("term_count")).first()[0] or 1
    shares = known.select("term", (F.col("term_count") / total).alias("q"))
    counts = terms.groupBy(*by, "term").agg(F.count("*").alias("n")).join(shares, "term", "left")
    sizes = counts.groupBy(*by).agg(F.sum("n").alias("terms"), F.sum(F.when(F.col("q").isNull(), F.col("n"))).alias("unknown"))
    # Null groups must meet too.
    same = [F.col(f"c.{c}").eqNullSafe(F.col(f"s.{c}")) for c in by]
    joined = counts.alias("c").join(sizes.alias("s"), same).select(*[f"c.{c}" for c in by], "n", "terms", "unknown", F.coalesce("q", F.lit(0.0)).alias("q"))
    p, q = F.col("n") / F.col("terms"), F.col("q")
    apart = p * F.log2(2 * p / (p + q)) + F.when(q > 0, q * F.log2(2 * q / (p + q))).otherwise(0.0) - q
    drift = (F.sum(apart) + 1) / 2
    return joined.groupBy(*by, "terms", "unknown").agg(F.greatest(F.lit(0.0), F.least(F.lit(1.0), drift)).alias("drift")).select(
        *by, "terms", (F.coalesce("unknown", F.lit(0)) / F.col("terms")).alias("unknown_share"), "drift")


def watch_classifier_drift(spark: SparkSession, tables_dir: str, model_path: str | None = None, output: str | None = None) -> DataFrame:
    """Posts, terms, unknown terms, drift and posts called negative, per week of creation and language."""
    out = output or scratch_path(spark, "watch_classifier_drift")
    model = stored_text_classifier(spark, tables_dir, model_path, out)
    posts = P.latest_landing(read_table(spark, tables_dir, "posts").select("post_id", "created_at", "ingested_at", "lang", "text"))
    rows = posts.where(F.col("text").isNotNull()).select(
        F.date_trunc("week", "created_at").cast("date").alias("week"), "lang", T.drop_mentions(F.col("text")).alias("text"))
    scored = materialise(C.logistic_predict(model, rows), f"{out}/scored")
    by = ["week", "lang"]
    terms = scored.select(*by, F.explode(T.terms(F.col("text"))).alias("term"))
    moved = term_drift(terms, build_vocabulary(spark, tables_dir), by)
    counted = scored.groupBy(*by).agg(F.count("*").alias("posts"), F.count_if(F.col("predicted") == 1).alias("negative"))
    # Grouping brings both sides together, also where the language is null.
    both = counted.unionByName(moved, allowMissingColumns=True).groupBy(*by)
    return both.agg(F.max("posts").alias("posts"), F.coalesce(F.max("terms"), F.lit(0)).alias("terms"), F.max("unknown_share").alias("unknown_share"),
                    F.max("drift").alias("drift"), F.max("negative").alias("negative"))
