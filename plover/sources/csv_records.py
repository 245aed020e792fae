"""CSV records of uploaded files, each file read by many tasks although quoted fields may span lines.

Whether a line begins inside quotes depends on everything before it in the file. But each line can
only do one of four things to that state: leave it, flip it, open or close it. So every block of a file is
summed up in one small row, a running scan over those rows tells each block how it begins, and the
lines of a block are then joined to records on their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plover.session import materialise, scratch_path

_QUOTED = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED}"[^,]*+|(?!")[^,]*+)'
#: Lines after which no quoted field is open, if none, or one, was open before.
CLOSED_FROM_OUTSIDE, CLOSED_FROM_INSIDE = rf"^{_FIELD}(?:,{_FIELD})*+\z", rf'^{_QUOTED}"[^,]*+(?:,{_FIELD})*+\z'
#: A field behind its comma; the last one may lack its closing quote.
_ANY_FIELD = rf',((?:"{_QUOTED}(?:"[^,]*+|\z))|[^,]*+)'
_INNER = rf'(?s)\A"({_QUOTED})(?:"(.*))?\z'


def _unquoted(field: Column) -> Column:
    inner = F.replace(F.regexp_extract(field, _INNER, 1), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), F.concat(inner, F.regexp_extract(field, _INNER, 2))).otherwise(field)


def _state(flips: Column, known: Column, start: Column) -> Column:
    """Whether quotes are open: the last known state, or that at the start, flipped as often as lines did."""
    return F.pmod(F.coalesce(known, start) + flips, F.lit(2))


def csv_records(spark: SparkSession, path: str | list[str], **options: str) -> DataFrame:
    """Every record of every file: ``file_path``, ``is_header`` (the file's first record), ``fields``.

    A field in double quotes may hold commas and line breaks, and a doubled quote inside stands for one. A quote
    within an unquoted field is an ordinary character. Records end at a line feed; a CR before it belongs
    to the line end, but within quotes it stays. Empty lines give no record. A quote that is never
    closed takes in the rest of its file. Partition columns of the folder are kept.
    """
    raw = spark.read.option("lineSep", "\n").options(**options).text(path)
    extra = [c for c in raw.columns if c != "value"]
    lines = raw.select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block"),
                       F.monotonically_increasing_id().alias("row"), "value", *extra)
    outside, inside = (F.when(F.col("value").rlike(p), 0).otherwise(1) for p in (CLOSED_FROM_OUTSIDE, CLOSED_FROM_INSIDE))
    # Lines without a quote, by far the most, leave the state as it is.
    plain = ~F.contains(F.col("value"), F.lit('"'))
    judged = lines.select("*", F.when(plain, 0).otherwise(outside).alias("a"), F.when(plain, 1).otherwise(inside).alias("b"))
    so_far = Window.partitionBy("file_path", "block").orderBy("row")
    counted = judged.withColumn("flips", F.sum((F.col("a") > F.col("b")).cast("long")).over(so_far)).withColumn(
        "known", F.last(F.when(F.col("a") == F.col("b"), F.pmod(F.col("a") + F.col("flips"), F.lit(2))), ignorenulls=True).over(so_far))
    # Stored once: the blocks are summed up first, and their lines joined to records afterwards.
    counted = materialise(counted.drop("a", "b"), scratch_path(spark, "csv-lines"))

    blocks = counted.groupBy("file_path", "block").agg(F.max_by("flips", "row").alias("flips"), F.max_by("known", "row").alias("known"))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("flips").over(earlier), F.lit(0))
    blocks = blocks.withColumn("before", before).withColumn("known", F.pmod(F.col("known") + F.col("before"), F.lit(2)))
    blocks = blocks.select("file_path", "block", _state(before, F.last("known", ignorenulls=True).over(earlier), F.lit(0)).alias("start"))

    after = counted.join(blocks, ["file_path", "block"]).withColumn("open_after", _state(F.col("flips"), F.col("known"), F.col("start")))
    tagged = after.withColumn("open_before", F.coalesce(F.lag("open_after").over(so_far), F.col("start")))
    tagged = tagged.withColumn("first", F.last(F.when(F.col("open_before") == 0, F.col("row")), ignorenulls=True).over(so_far))
    whole = tagged.where("open_before = 0 AND open_after = 0").select("file_path", "block", "row", *extra, "value")
    # Parts of longer records. Those that begin in an earlier block take that block's last beginning.
    parts = tagged.where("open_before = 1 OR open_after = 1")
    begun = parts.where("open_before = 0").groupBy("file_path", "block").agg(F.max("row").alias("last_begun"))
    begun = blocks.join(begun, ["file_path", "block"], "left").select(
        "file_path", "block", F.last(F.when(F.col("last_begun").isNotNull(), F.struct("block", F.col("last_begun").alias("row"))), ignorenulls=True).over(earlier).alias("carried"))
    key = F.when(F.col("first").isNotNull(), F.struct("block", F.col("first").alias("row"))).otherwise(F.col("carried"))
    joined = parts.join(begun, ["file_path", "block"]).groupBy("file_path", key.alias("at"), *extra).agg(
        F.sort_array(F.collect_list(F.struct("block", "row", "value"))).alias("lines"))
    longer = joined.select("file_path", "at.block", "at.row", *extra, F.array_join(F.transform("lines", lambda x: x["value"]), "\n").alias("value"))

    records = whole.unionByName(longer).withColumn("value", F.regexp_replace("value", r"\r\z", "")).where("value != ''")
    headers = records.groupBy("file_path").agg(F.min(F.struct("block", "row")).alias("header"))
    fields = F.transform(F.regexp_extract_all(F.concat(F.lit(","), F.col("value")), F.lit(_ANY_FIELD), 1), _unquoted)
    return records.join(headers, "file_path").select(
        "file_path", (F.struct("block", "row") == F.col("header")).alias("is_header"), fields.alias("fields"), *extra)
