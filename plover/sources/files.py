"""Uploaded text and CSV files.

``read_lines`` numbers the lines of each file without putting a file into one task: Spark reads
each file in byte-range splits, so a line's number is the line count of the earlier splits of
its file (a small per-split table) plus its position inside its own split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plover.sources.csv_records import csv_records

def read_lines(spark: SparkSession, path: str | list[str], skip_header: bool = False,
               **options: str) -> DataFrame:
    """One row per line of every file: ``file_path``, ``line_no`` (from 0), ``value``.

    Lines end at a line feed; one trailing CR is removed, so CRLF files read cleanly. Empty
    lines are rows with the empty value. With ``skip_header`` the first line of every file is
    dropped. Partition columns of a partitioned folder are kept.
    """
    raw = spark.read.option("lineSep", "\n").options(**options).text(path)
    extra = [c for c in raw.columns if c != "value"]
    rows = raw.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.regexp_replace("value", r"\r\z", "").alias("value"),
        *extra,
    )
    # Rows of one split are consecutive ids inside one task; count and anchor each split.
    splits = rows.groupBy("file_path", "_block").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines")
    )
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    numbered = rows.join(splits, ["file_path", "_block"]).select(
        "file_path",
        (F.col("_offset") + F.col("_row") - F.col("_first")).cast("int").alias("line_no"),
        "value",
        *extra,
    )
    if skip_header:
        numbered = numbered.where(F.col("line_no") != 0)
    return numbered


def read_csv(spark: SparkSession, path: str | list[str], **options: str) -> DataFrame:
    """Read post CSV files (header line, comma separators, double-quote quoting) as id, tweet.

    Each file's first record is its header. Extra fields are dropped, and a missing second field is
    null, while an empty one is empty text. See ``csv_records`` for quotes, line ends and splitting.
    """
    records = csv_records(spark, path, **options).where("NOT is_header")
    return records.select(F.get("fields", F.lit(0)).alias("id"), F.get("fields", F.lit(1)).alias("tweet"))


def typed_post_ids(posts: DataFrame, column: str = "id") -> DataFrame:
    """Turn the text id of read_csv into a bigint: an optional sign and digits, else null."""
    raw = F.col(column)
    return posts.withColumn(column, F.when(raw.rlike(r"^[+-]?[0-9]+$"), raw.try_cast("bigint")))
