"""Message topics stored as folders of Parquet files in the envelope
(message_id string, publish_ts timestamp_ntz, payload binary).

A topic is read as a batch, or as a stream that picks up new files as they land. ``pattern`` names
the topic's entries in ``folder``: each is a Parquet file, or a folder of part files as Spark writes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plover.operators.messages import ENVELOPE


def _entries(folder: str, pattern: str | None) -> str:
    return f"{folder.rstrip('/')}/{pattern}" if pattern else folder


def read_topic(spark: SparkSession, folder: str, pattern: str | None = None) -> DataFrame:
    """The whole topic as a batch."""
    return spark.read.schema(ENVELOPE).parquet(_entries(folder, pattern))


def read_topic_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as an unbounded stream in its envelope schema."""
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_entries(folder, pattern))


def pull_messages(topic: DataFrame, n: int = 5) -> DataFrame:
    """Peek at the first ``n`` messages in publish order without any consumer state.

    Order: publish_ts, then message_id, then payload bytes. A plain batch read, so nothing is
    acknowledged and no checkpoint moves. Each task keeps only its own first ``n`` rows.
    """
    return topic.orderBy("publish_ts", "message_id", "payload").limit(n)


def topic_table_pattern(table: str) -> str:
    """The file-name pattern of a topic's files in a folder: '<table>.parquet', or further
    files landed beside it as '<table>-<part>.parquet'."""
    return f"{table}{{,-*}}.parquet"
