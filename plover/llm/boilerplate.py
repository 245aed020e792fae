"""Drop lines that a large part of a site's pages repeat: menus, notices, footers.

Lines are counted per site by hash, so a line's text isn't shuffled and a site of any size is summed
across all tasks. A page has few lines on average, so few lines can be on a large share of pages:
the list that each site's pages are then filtered with stays short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.session import materialise, scratch_path

#: Up to so many common lines travel to all tasks; more are joined by a shuffle of the pages.
BROADCAST_LINES = 1 << 20
_BLOCK_TAGS = "address|article|aside|blockquote|body|br|dd|div|dl|dt|figcaption|footer|form|h[1-6]|head|header|hr|html|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul"


def page_text(html: Column) -> Column:
    """Visible text of a web page, one line for each block element."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " ")
    text = F.regexp_replace(text, r"[\r\n]+", " ")
    text = F.regexp_replace(text, rf"(?i)</?(?:{_BLOCK_TAGS})\b[^>]*>", "\n")
    return F.trim(F.regexp_replace(F.regexp_replace(text, "<[^>]*>", ""), r"\s*\n\s*", "\n"), F.lit("\n "))


def drop_boilerplate(docs: DataFrame, site_column: str, text_column: str = "text", ratio: float = 0.1, min_pages: int = 3) -> DataFrame:
    """All rows and columns, without the lines found on more than ``ratio`` of their site's pages.

    Lines compare without white space at their ends; blank lines always stay. The ratio holds for sites
    of every size; only a line on fewer than ``min_pages`` pages stays too, as one or two pages don't
    show that a site repeats it. A page counts once for a line it repeats. Rows with a null site form one site. Null texts stay null, and a page of boilerplate
    only becomes empty.
    """
    def name(line: Column) -> Column:
        return F.xxhash64(F.trim(line))

    rows = docs.select(F.struct(*[docs[c].alias(c) for c in docs.columns]).alias("row"),
                       F.coalesce(docs[site_column].cast("string"), F.lit("")).alias("site"), F.split(docs[text_column], "\n").alias("lines"))
    filled = F.filter("lines", lambda line: F.trim(line) != "")
    pages = rows.groupBy("site").agg(F.count("*").alias("pages"))
    counts = rows.select("site", F.explode(F.array_distinct(F.transform(filled, name))).alias("line")).groupBy("site", "line").agg(F.count("*").alias("n"))
    frequent = counts.where(F.col("n") >= min_pages).join(pages, "site").where(F.col("n") > ratio * F.col("pages"))
    common = materialise(frequent.groupBy("site").agg(F.collect_list("line").alias("common")), scratch_path(docs.sparkSession, "common-lines"))
    if (common.agg(F.sum(F.size("common"))).first()[0] or 0) <= BROADCAST_LINES:
        common = F.broadcast(common)
    kept = F.filter("lines", lambda line: (F.trim(line) == "") | ~F.array_contains("common", name(line)))
    cleaned = F.when(F.col("common").isNull(), F.col("row")[text_column]).otherwise(F.array_join(kept, "\n"))
    joined = rows.join(common, "site", "left").select("row", cleaned.alias("cleaned"))
    return joined.select(*[F.col("cleaned").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns])
