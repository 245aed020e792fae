"""Token-list filtering against a lookup list of terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.functions import text as T

# Largest term list inlined into the query plan as a literal set; longer lists are joined.
INLINE_TERMS_LIMIT = 10_000


def _keep(token: Column) -> Column:
    return ~T.is_punctuation_piece(token)


def filter_tokens(rows: DataFrame, key: str, tokens: str, terms: DataFrame, term: str = "term") -> DataFrame:
    """Drop tokens equal to a listed term or made of a piece of the ASCII punctuation string.

    Order and repeats of the remaining tokens are kept. A term list within
    ``INLINE_TERMS_LIMIT`` (checked by counting it) is inlined as a literal set, so the filter
    is one projection with no shuffle; a longer list is anti-joined with the exploded tokens,
    which are then regrouped per row in their original order. Both ways give the same rows: repeated
    keys stay apart, and a null list stays null.
    """
    distinct_terms = terms.select(F.col(term).alias("_t")).where(F.col("_t").isNotNull()).distinct()
    if distinct_terms.count() <= INLINE_TERMS_LIMIT:
        listed = [r["_t"] for r in distinct_terms.collect()]
        # An IN list of literals becomes a hash-set lookup in the optimised plan.
        kept = F.filter(F.col(tokens), lambda t: (~t.isin(*listed) if listed else F.lit(True)) & _keep(t))
        return rows.withColumn(tokens, kept)
    numbered = rows.withColumn("_row", F.monotonically_increasing_id())
    exploded = numbered.select("_row", F.posexplode(tokens).alias("_pos", "_tok"))
    survivors = exploded.join(distinct_terms, exploded["_tok"] == distinct_terms["_t"], "left_anti").where(_keep(F.col("_tok")))
    regrouped = survivors.groupBy("_row").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_pos", "_tok"))), lambda s: s["_tok"]).alias("_kept")
    )
    kept = F.when(F.col(tokens).isNotNull(), F.coalesce("_kept", F.array().cast("array<string>")))
    return numbered.join(regrouped, "_row", "left").withColumn(tokens, kept).drop("_row", "_kept")
