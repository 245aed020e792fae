"""Property checks of number formatting and parsing against plain Python."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plover.functions.numbers import parse_finite_double, parse_long, plain_decimal

FINITE = st.floats(allow_nan=False, allow_infinity=False)


@settings(max_examples=4, deadline=None)
@given(st.lists(FINITE, min_size=1, max_size=300))
def test_plain_decimal_reads_back_exactly(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for x, text in df.select("x", plain_decimal(F.col("x")).alias("s")).collect():
        assert "E" not in text and "e" not in text and "." in text
        assert float(text) == x


FIELD = st.builds(
    lambda pad1, sign, digits, pad2: f"{pad1}{sign}{digits}{pad2}",
    st.sampled_from(["", " ", "\t", "\r", "  "]),
    st.sampled_from(["", "+", "-"]),
    st.one_of(st.from_regex(r"\A[0-9]{1,22}\Z"), st.sampled_from(["", "1.5", "1e5", "x", "nan", "--1", "1 2"])),
    st.sampled_from(["", " ", "\r", "\t "]),
)


def _python_long(text):
    t = text.strip(" \t\r")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    value = int(t)
    return value if -(2 ** 63) <= value < 2 ** 63 else None


def _python_double(text):
    t = text.strip(" \t\r")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    value = float(t)
    return value if abs(value) != float("inf") else None


@settings(max_examples=4, deadline=None)
@given(st.lists(FIELD, min_size=1, max_size=300))
def test_field_parsing_matches_python(spark, fields):
    df = spark.createDataFrame([(f,) for f in fields], "f string")
    rows = df.select("f", parse_long(F.col("f")).alias("i"), parse_finite_double(F.col("f")).alias("d")).collect()
    for text, as_long, as_double in rows:
        assert as_long == _python_long(text)
        assert as_double == _python_double(text)
