"""Strict parsing of numeric text fields, without raising on bad input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from both ends of a field before parsing (CR included).
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+\z"


def trimmed(field: Column) -> Column:
    """The field without leading or trailing white space."""
    return F.regexp_replace(field, _EDGE_SPACE, "")


# An optional sign and ASCII digits; or an optional sign, digits with an optional fraction and
# an optional exponent. Surrounding white space is matched in the same pass ('\z' is the very
# end of the text; '$' would also match before a final line break).
_INTEGER_FIELD = r"^[\s\p{Z}]*([+-]?[0-9]+)[\s\p{Z}]*\z"
_DECIMAL_FIELD = r"^[\s\p{Z}]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\s\p{Z}]*\z"


def parse_long(field: Column) -> Column:
    """The trimmed field as a signed 64-bit integer, or null if it is not one."""
    digits = F.regexp_extract(field, _INTEGER_FIELD, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def parse_double(field: Column) -> Column:
    """The trimmed field as a double when it is a decimal numeral (may be infinite)."""
    numeral = F.regexp_extract(field, _DECIMAL_FIELD, 1)
    return F.when(numeral != "", numeral.try_cast("double"))


def finite(value: Column) -> Column:
    """The value when it is finite, else null."""
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def parse_finite_double(field: Column) -> Column:
    """The trimmed field as a finite double, or null for junk, NaN, infinity or overflow."""
    return finite(parse_double(field))


def plain_decimal(x: Column) -> Column:
    """A double in plain notation with at least one fraction digit (no exponent).

    Spark prints doubles at or above 1e7 and below 1e-3 with an exponent; the mantissa's digits
    are moved around the decimal point here instead.
    """
    s = x.cast("string")
    has_exp = s.contains("E")
    mantissa = F.split(s, "E").getItem(0)
    exp = F.split(s, "E").getItem(1).cast("int")
    negative = mantissa.startswith("-")
    unsigned = F.regexp_replace(mantissa, "^-", "")
    int_digits = F.split(unsigned, r"\.").getItem(0)
    digits = F.regexp_replace(unsigned, r"\.", "")
    point = F.length(int_digits) + exp
    width = F.greatest(point, F.length(digits))
    padded = F.rpad(digits, width, "0")
    whole = F.substring(padded, 1, point)
    frac = F.substring(padded, point + 1, 1 << 20)
    frac = F.regexp_replace(frac, "0+$", "")
    frac = F.when(frac == "", "0").otherwise(frac)
    big = F.concat(whole, F.lit("."), frac)
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), F.regexp_replace(digits, "0+$", ""))
    body = F.when(point > 0, big).otherwise(small)
    rendered = F.concat(F.when(negative, "-").otherwise(""), body)
    return F.when(x.isNull(), None).when(has_exp, rendered).otherwise(s)
