"""Publishing rows to a topic folder in the message envelope."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_messages(rows: DataFrame, payload: Column, run_id: str | None = None) -> DataFrame:
    """Rows as messages: a message id unique within the output, publish time in UTC, payload bytes.

    Ids are the run's id plus Spark's partition-and-position number, which is stable when a
    task is retried on the same input split.
    """
    run_id = run_id or uuid.uuid4().hex[:12]
    return rows.select(
        F.format_string("%s-%d", F.lit(run_id), F.monotonically_increasing_id()).alias("message_id"),
        F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.current_timestamp().cast("timestamp_ntz")).alias("publish_ts"),
        payload.alias("payload"),
    )


# Wall times in payloads keep all six fraction digits, so they read back unchanged.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def json_payload(columns: dict[str, Column]) -> Column:
    """UTF-8 bytes of a JSON object of the given fields; null values are written as null."""
    body = F.to_json(F.struct(*[c.alias(k) for k, c in columns.items()]), JSON_OPTIONS)
    return F.encode(body, "UTF-8")


def text_payload(text: Column) -> Column:
    """UTF-8 bytes of a text."""
    return F.encode(text, "UTF-8")


def publish(messages: DataFrame, folder: str) -> None:
    """Append messages to a topic folder as new Parquet files."""
    messages.write.mode("append").parquet(folder)
