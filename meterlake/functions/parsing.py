"""Parsing of the feed's flag and consumption text into typed columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flag texts read as true, after trimming spaces and lower-casing.
TRUE_FLAG_TEXTS = ["true", "t", "yes", "y", "1"]

# Plain decimal text: ASCII digits, optional sign, fraction and exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def parse_flag(text: Column) -> Column:
    """True only for the accepted true texts; null and anything else is false."""
    return F.coalesce(F.lower(F.trim(text)).isin(TRUE_FLAG_TEXTS), F.lit(False))


def parse_consumption(text: Column) -> Column:
    """decimal(14,3) from plain decimal text, rounded half away from zero.

    Text that is not a plain ASCII number (empty, NaN, comma decimals, other
    digit scripts) or that overflows decimal(14,3) gives null.  With an
    exponent, a zero mantissa is 0.000 whatever the exponent, and an exponent
    too large for the decimal parser is decided directly: negative rounds to
    0.000, positive overflows.
    """
    trimmed = F.trim(text)
    cast = trimmed.try_cast("decimal(14,3)")
    has_exponent = trimmed.contains("e") | trimmed.contains("E")
    exponent = F.regexp_extract(trimmed, r"[eE]([+-]?)0*([0-9]*)\z", 2)
    negative = F.regexp_extract(trimmed, r"[eE]([+-]?)[0-9]+\z", 1) == "-"
    zero_mantissa = trimmed.rlike(r"^[+-]?0+(\.0+)?[eE]")
    huge = F.length(exponent) > 9
    zero = F.lit(0).cast("decimal(14,3)")
    value = (F.when(~has_exponent, cast)
             .when(zero_mantissa, zero)
             .when(~huge, cast)
             .when(negative, zero))
    return F.when(trimmed.rlike(NUMBER_PATTERN), value)
