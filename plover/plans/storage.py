"""Table and file storage jobs: append, atomic overwrite, checked insert, and text folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from plover.session import scratch_path
from plover.sinks import tables
from plover.sinks.files import write_lines as write_text_lines
from plover.sources.files import read_lines
from plover.sources.tables import read_table

LABELLED_SCHEMA = StructType([
    StructField("post_id", LongType(), False),
    StructField("label", IntegerType(), False),
    StructField("tweet", StringType(), False),
])


def append_table(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Append all labelled posts to a new table twice (the first call creates it)."""
    out = output or scratch_path(spark, "append_table")
    rows = read_table(spark, tables_dir, "labelled_posts").select("post_id", "label", "tweet")
    name = tables.unique_table_name("appended")
    tables.append_table(rows, name, f"{out}/table")
    tables.append_table(rows, name, f"{out}/table")
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name)


def overwrite_table(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the class-1 labelled posts to a table, then replace them with the class-0 ones."""
    out = output or scratch_path(spark, "overwrite_table")
    rows = read_table(spark, tables_dir, "labelled_posts").select("post_id", "label", "tweet")
    name = tables.unique_table_name("overwritten")
    tables.overwrite_table(rows.where(F.col("label") == 1), name, f"{out}/table")
    tables.overwrite_table(rows.where(F.col("label") == 0), name, f"{out}/table")
    return spark.table(name)


def checked_insert(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Insert into a table of required columns: the complete rows succeed, then an insert of
    all rows fails as a whole on the rows with a null label or tweet. The refusal, with its
    count of violating rows, is written to ``<output>/refused``. Returns the table."""
    out = output or scratch_path(spark, "checked_insert")
    rows = read_table(spark, tables_dir, "labelled_posts").select("post_id", "label", "tweet")
    name = tables.unique_table_name("required")
    tables.ensure_table(spark, name, LABELLED_SCHEMA, f"{out}/table")
    tables.checked_insert(rows.where(F.col("label").isNotNull() & F.col("tweet").isNotNull()), name)
    try:
        tables.checked_insert(rows, name)
        refused = 0
    except tables.SchemaViolation as violation:
        refused = violation.violations
    spark.createDataFrame([(name, refused)], "table string, violating_rows bigint").write.parquet(f"{out}/refused")
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name)


def write_lines(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write every raw post line to a new folder of text files and read the lines back."""
    out = output or scratch_path(spark, "write_lines")
    lines = read_table(spark, tables_dir, "post_lines")
    write_text_lines(lines, "value", f"{out}/lines")
    return read_lines(spark, f"{out}/lines").select("value")


# --- DuckDB statements of the same results -------------------------------------------------

APPEND_TABLE_SQL = """
SELECT post_id, label, tweet FROM labelled_posts UNION ALL SELECT post_id, label, tweet FROM labelled_posts
"""

OVERWRITE_TABLE_SQL = "SELECT post_id, label, tweet FROM labelled_posts WHERE label = 0"

CHECKED_INSERT_SQL = """
SELECT post_id, label, tweet FROM labelled_posts WHERE label IS NOT NULL AND tweet IS NOT NULL
"""

WRITE_LINES_SQL = r"SELECT regexp_replace(value, '\r$', '') AS value FROM post_lines"
