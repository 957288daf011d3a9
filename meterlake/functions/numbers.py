"""Exact rounding helpers.

Percentages and averages in the reporting views round half away from zero on
exact decimals.  They are computed with integer arithmetic so that no
intermediate decimal scale can round twice.  Health figures instead round the
binary double to nearest with exact ties to even, which ``format_number``
does (it formats the exact binary value).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def idiv(numerator: Column, denominator: Column) -> Column:
    """Integer division of longs, truncating toward zero."""
    return F.call_function("div", numerator, denominator)


def percent_2dp(part: Column, whole: Column) -> Column:
    """100 * part / whole as decimal(5,2), half away from zero; null when whole is 0.

    Both arguments are non-negative counts.
    """
    part = part.cast("long")
    whole = F.nullif(whole.cast("long"), F.lit(0))
    hundredths = idiv(part * 20000 + whole, whole * 2)
    return (hundredths.cast("decimal(20,0)") / 100).cast("decimal(5,2)")


def ratio_3dp(total: Column, count: Column) -> Column:
    """decimal(18,3) total divided by a positive count, half away from zero.

    Null when the count is 0 or null.
    """
    unscaled = (total * 1000).cast("long")
    count = F.nullif(count.cast("long"), F.lit(0))
    magnitude = idiv(F.abs(unscaled) * 2 + count, count * 2)
    signed = F.when(unscaled < 0, -magnitude).otherwise(magnitude)
    return (signed.cast("decimal(20,0)") / 1000).cast("decimal(18,3)")


def round_half_even_binary(value: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals from its exact binary value, ties to even."""
    return F.regexp_replace(F.format_number(value, digits), ",", "").cast("double")


EPOCH = "1970-01-01 00:00:00"


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, exact.

    Built from the wall-clock fields, so the session time zone (and its
    daylight-saving changes) plays no part.
    """
    day = F.unix_date(F.to_date(ts)).cast("long") * 86_400_000_000
    clock = (F.hour(ts).cast("long") * 3_600_000_000 + F.minute(ts).cast("long") * 60_000_000
             + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long"))
    return day + clock


def lag_micros(start: Column, end: Column) -> Column:
    """Exact microseconds from ``start`` to ``end`` (zone-less timestamps)."""
    return epoch_micros(end) - epoch_micros(start)


def round_div(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded half away from zero, as a long.

    Both are integers; null when the denominator is 0 or null.
    """
    numerator = numerator.cast("long")
    denominator = F.nullif(denominator.cast("long"), F.lit(0))
    magnitude = idiv(F.abs(numerator) * 2 + F.abs(denominator), F.abs(denominator) * 2)
    negative = (numerator < 0) != (denominator < 0)
    return F.when(negative & (numerator != 0), -magnitude).otherwise(magnitude)


def ntz(value) -> Column:
    """A zone-less timestamp literal from a naive datetime (no session-zone conversion)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
