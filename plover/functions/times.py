"""Wall-clock time handling that never passes through the session time zone.

Timestamps here are timestamp_ntz (wall time, no zone). Parsing goes straight to
timestamp_ntz with a cast, and truncation rebuilds the value from its fields, so results are
the same in every session time zone, including wall times that a daylight-saving change skips.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DD HH:MM:SS' exactly.
WALL_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# Month abbreviations in calendar order, as written in post timestamps.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def wall_time(value: str) -> Column:
    """A timestamp_ntz literal from 'YYYY-MM-DD HH:MM:SS'."""
    return F.lit(value).try_cast("timestamp_ntz")


def parse_wall_time(text: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' text as timestamp_ntz; null for any other form or an invalid date."""
    return F.when(text.rlike(WALL_TIME), text.try_cast("timestamp_ntz"))


def month_number(abbreviation: Column) -> Column:
    """'Jan' to '01' ... 'Dec' to '12'; null for anything else."""
    pairs = [x for i, m in enumerate(MONTHS, start=1) for x in (F.lit(m), F.lit(f"{i:02d}"))]
    return F.create_map(*pairs)[abbreviation]


def floor_to_minute(ts: Column) -> Column:
    """The start of the ts's minute."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.lit(0))


def floor_to_hour(ts: Column) -> Column:
    """The start of the ts's hour."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
