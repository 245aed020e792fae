"""What the columns of delimited files hold: inferred type and missing values, per file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.functions.numbers import parse_finite_double, parse_long, trimmed

#: Texts that stand for a missing value, in any case.
MISSING = ("", "na", "n/a", "nan", "null")


def profile_columns(records: DataFrame, file: str = "file_path") -> DataFrame:
    """One row for each file and column of its header: ``file``, position, name, type, records, missing.

    ``records`` is as ``csv_records`` gives it. The type is ``integer`` (64 bits) or ``double`` if all values
    are, ``empty`` if none is there, else ``text``. Fields beyond the header are left out, absent ones are missing. Values are
    counted partially in each task, so a file of any size is summed up by many.
    """
    rows = records.where("NOT is_header").select("file_path", F.posexplode("fields").alias("position", "value"))
    clean = rows.select("file_path", "position", trimmed(F.col("value")).alias("value")).where(~F.lower("value").isin(*MISSING))
    values = clean.groupBy("file_path", "position").agg(
        F.count(F.lit(1)).alias("values"), F.count(parse_long(F.col("value"))).alias("integers"), F.count(parse_finite_double(F.col("value"))).alias("doubles"))
    sizes = records.groupBy("file_path").agg(F.count_if(~F.col("is_header")).alias("records"))
    headers = records.where("is_header").select(F.col(file).alias("file"), "file_path", F.posexplode("fields").alias("position", "name"))
    found = F.coalesce("values", F.lit(0))
    kind = F.when(found == 0, "empty").when(F.col("integers") == found, "integer").when(F.col("doubles") == found, "double").otherwise("text")
    return headers.join(sizes, "file_path").join(values, ["file_path", "position"], "left").select(
        F.col("file").alias(file), "position", "name", kind.alias("type"), "records", (F.col("records") - found).alias("missing"))
