"""Parsing raw lines of uploaded delimited files into typed records.

Each parser returns the parsed rows and, separately, the rejected lines, so a job can write the
rejects to a quarantine output while the good rows flow on. Both come from one scan.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.functions.numbers import finite, parse_double, parse_long


class Parsed(NamedTuple):
    """Parsed rows and the lines that were rejected, with a reason."""

    rows: DataFrame
    rejects: DataFrame


def comma_fields(value: Column) -> Column:
    """The line split at every comma; quotes are ordinary characters, empty fields stay."""
    return F.split(value, ",", -1)


def split_fields(lines: DataFrame, value: str = "value", out: str = "fields") -> DataFrame:
    """Add the comma-split fields of each line as an array column."""
    return lines.withColumn(out, comma_fields(F.col(value)))


def _field_count_rejects(lines: DataFrame, value: str, n: int) -> DataFrame:
    count = F.size(comma_fields(F.col(value)))
    return lines.where(count != n).withColumn(
        "reason", F.format_string(f"expected {n} fields, found %d", count)
    )


def parse_ints_or_zero(
    lines: DataFrame,
    value: str = "value",
    names: tuple[str, str, str] = ("years", "salary", "time"),
    keep: tuple[str, ...] = ("line_id",),
) -> Parsed:
    """Parse three-field lines into three integers; if any field is not one, all three are 0.

    A field is an integer when, trimmed of white space, it is an optional sign and ASCII digits
    that fit a signed 64-bit integer. Lines with another number of fields are rejected.
    """
    split = lines.select(*keep, comma_fields(F.col(value)).alias("_p"))
    three = split.where(F.size("_p") == 3)
    # Parsed in their own projection, so each field's pattern runs once per line.
    parsed = three.select(*keep, *[parse_long(F.col("_p").getItem(i)).alias(f"_v{i}") for i in range(3)])
    ok = F.col("_v0").isNotNull() & F.col("_v1").isNotNull() & F.col("_v2").isNotNull()
    rows = parsed.select(
        *keep,
        *[F.when(ok, F.col(f"_v{i}")).otherwise(F.lit(0).cast("bigint")).alias(n) for i, n in enumerate(names)],
    )
    return Parsed(rows, _field_count_rejects(lines, value, 3))


def parse_doubles(
    lines: DataFrame,
    value: str = "value",
    skip_header: bool = True,
    names: tuple[str, str] = ("years", "salary"),
    keep: tuple[str, ...] = ("line_id",),
) -> Parsed:
    """Strictly parse the first two of exactly three fields as finite doubles.

    With ``skip_header`` the first line of every file (``line_no`` 0) is dropped first. Lines
    with another field count, or whose first two fields are not finite decimal numerals, are
    rejected with a reason.
    """
    if skip_header:
        lines = lines.where(F.col("line_no") != 0)
    split = lines.select("*", comma_fields(F.col(value)).alias("_p"))
    # Parsed in their own projection, so each field's pattern runs once per line.
    raw = split.select(
        *lines.columns, F.size("_p").alias("_fields"),
        parse_double(F.col("_p").getItem(0)).alias("_x"), parse_double(F.col("_p").getItem(1)).alias("_y"),
    )
    x, y = finite(F.col("_x")), finite(F.col("_y"))
    valid = (F.col("_fields") == 3) & x.isNotNull() & y.isNotNull()
    tagged = raw.select(
        *lines.columns, "_fields", F.when(valid, x).alias(names[0]), F.when(valid, y).alias(names[1]),
        valid.alias("_valid"),
    )
    rows = tagged.where("_valid").select(*keep, *names)
    rejects = tagged.where(~F.col("_valid")).select(
        *lines.columns,
        F.when(F.col("_fields") != 3, F.format_string("expected 3 fields, found %d", "_fields"))
        .otherwise(F.lit("years or salary is not a finite number"))
        .alias("reason"),
    )
    return Parsed(rows, rejects)


def project_key_value(records: DataFrame, key: str, value: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Pick a key and a value column from parsed records."""
    return records.select(*keep, F.col(key).alias("key"), F.col(value).alias("value"))
