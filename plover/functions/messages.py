"""Decoding message payloads: UTF-8 bytes holding a JSON object.

Payloads are parsed once into Spark's VARIANT type, whose per-value type lets a field be taken
only when it has the JSON type asked for (a text that is a number, or an id that is a fraction,
is treated as absent). Invalid UTF-8 and anything that is not strict JSON, such as Python
literals with single quotes, decode to null; nothing raises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plover.functions.times import month_number

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def utf8_text(payload: Column) -> Column:
    """The payload bytes as text, or null when they are not valid UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def json_object(text: Column) -> Column:
    """The text parsed as a VARIANT when it is a JSON object; otherwise null."""
    value = F.try_parse_json(text)
    return F.when(F.schema_of_variant(value).startswith("OBJECT"), value)


def json_type(value: Column, path: str) -> Column:
    """The JSON type name of the field at ``path`` ('STRING', 'BIGINT', 'VOID', ...), or null."""
    return F.schema_of_variant(F.variant_get(value, path, "variant"))


def json_string(value: Column, path: str) -> Column:
    """The field at ``path`` when it is a JSON string."""
    return F.when(json_type(value, path) == "STRING", F.try_variant_get(value, path, "string"))


def json_boolean(value: Column, path: str) -> Column:
    """The field at ``path`` when it is a JSON boolean."""
    return F.when(json_type(value, path) == "BOOLEAN", F.try_variant_get(value, path, "boolean"))


def json_long(value: Column, path: str) -> Column:
    """The field at ``path`` when it is a JSON integer that fits 64 bits."""
    return F.when(json_type(value, path).isin(*_INTEGER_TYPES), F.try_variant_get(value, path, "bigint"))


def json_text(value: Column, path: str) -> Column:
    """The field at ``path`` as text, whatever its scalar JSON type (numbers in their JSON form)."""
    return F.try_variant_get(value, path, "string")


def post_time(text: Column) -> Column:
    """Parse 'Mon Jan 01 06:30:25 +0000 2024' to UTC wall time (timestamp_ntz), else null.

    The parts are rearranged to 'YYYY-MM-DD HH:MM:SS' and cast straight to timestamp_ntz, then
    the numeric offset is subtracted, so the session time zone plays no part.
    """
    pattern = r"^[A-Za-z]{3} ([A-Za-z]{3}) (\d{2}) (\d{2}:\d{2}:\d{2}) ([+-])(\d{2})(\d{2}) (\d{4})\z"

    def part(i: int) -> Column:
        return F.regexp_extract(text, pattern, i)

    iso = F.concat_ws(" ", F.concat_ws("-", part(7), month_number(part(1)), part(2)), part(3))
    wall = iso.try_cast("timestamp_ntz")
    sign = F.when(part(4) == "-", -1).otherwise(1)
    minutes = sign * (part(5).cast("int") * 60 + part(6).cast("int"))
    return F.when(text.rlike(pattern), wall - F.make_dt_interval(F.lit(0), F.lit(0), minutes))
