"""Text-file output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_lines(df: DataFrame, column: str, path: str) -> str:
    """Write one line per row of a string column into a new folder of text files.

    Spark names and counts the shards; every line ends with a line feed. Returns ``path``.
    """
    df.select(F.col(column).cast("string").alias("value")).write.mode("errorifexists").text(path)
    return path
