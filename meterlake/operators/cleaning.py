"""Cleaning of raw readings and the reading-level rules built on it.

Cleaning types the feed's text columns and never removes or merges a row;
duplicates, negatives and late arrivals are flagged and kept, because the
reports count them and the checks report them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.numbers import epoch_micros, lag_micros, ntz
from meterlake.functions.parsing import parse_consumption, parse_flag
from meterlake.operators.calendar import Calendar
from meterlake.schemas import READING_COLUMNS

DEFAULT_NOW = dt.datetime(2026, 1, 1)
DEFAULT_DELAY_HOURS = 24
READING_KEY = ["meter_id", "reading_timestamp"]


def clean_readings(raw: DataFrame) -> DataFrame:
    """Typed readings: parsed flags and values, value blanked on missing rows.

    One output row per input row; identifiers and timestamps are unchanged.
    """
    missing = parse_flag(F.col("is_missing"))
    return raw.select(
        "reading_id",
        "meter_id",
        F.col("date_key").cast("int").alias("date_key"),
        "reading_timestamp",
        F.when(~missing, parse_consumption(F.col("consumption_value"))).alias("consumption_value"),
        missing.alias("is_missing"),
        parse_flag(F.col("is_estimated")).alias("is_estimated"),
        parse_flag(F.col("is_anomaly")).alias("is_anomaly"),
        "ingestion_timestamp",
    )


def duplicate_groups(readings: DataFrame) -> DataFrame:
    """(meter_id, reading_timestamp) pairs held by two or more rows, with their size.

    An aggregate (combined map-side) rather than a window, so one very large
    group never has to sit in a single task's sort buffer.
    """
    return (readings.groupBy(*READING_KEY).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def _match_groups(readings: DataFrame, groups: DataFrame, how: str) -> DataFrame:
    g = groups.select(F.col("meter_id").alias("_dup_meter"),
                      F.col("reading_timestamp").alias("_dup_ts"), F.lit(True).alias("_dup"))
    cond = (readings["meter_id"].eqNullSafe(g["_dup_meter"])
            & (readings["reading_timestamp"] == g["_dup_ts"]))
    return readings.join(g, cond, how)


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Every row whose (meter_id, reading_timestamp) occurs more than once.

    All members of a group are returned; null meter ids match each other.
    """
    return _match_groups(readings, duplicate_groups(readings), "left_semi")


def with_duplicate_flag(readings: DataFrame) -> DataFrame:
    """The readings plus ``is_duplicate``: the row belongs to a repeated pair."""
    joined = _match_groups(readings, duplicate_groups(readings), "left")
    return joined.withColumn("is_duplicate", F.coalesce(F.col("_dup"), F.lit(False))).drop(
        "_dup_meter", "_dup_ts", "_dup")


def is_negative(readings_value: Column | None = None) -> Column:
    value = F.col("consumption_value") if readings_value is None else readings_value
    return F.coalesce(value < 0, F.lit(False))


def negative_readings(readings: DataFrame) -> DataFrame:
    """Rows whose cleaned value is below zero (null is not negative)."""
    return readings.filter(F.col("consumption_value") < 0)


def is_delayed(hours: float = DEFAULT_DELAY_HOURS) -> Column:
    """Arrived strictly more than ``hours`` after capture, to the microsecond."""
    limit = int(round(hours * 3_600_000_000))
    return lag_micros(F.col("reading_timestamp"), F.col("ingestion_timestamp")) > limit


def delayed_readings(readings: DataFrame, hours: float = DEFAULT_DELAY_HOURS) -> DataFrame:
    """Rows ingested strictly more than ``hours`` after they were captured."""
    return readings.filter(is_delayed(hours))


def classify_orphans(readings: DataFrame, meters: DataFrame, calendar: Calendar,
                     now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The readings plus ``quarantine_reason``, null for accepted rows.

    Reasons, first match wins: unknown_meter, outside_calendar, future_timestamp.
    """
    # meter_id is the key of meters; without another step between shuffle and join, adaptive
    # execution can split the readings of a busy meter.
    known = meters.select(F.col("meter_id").alias("_known"))
    joined = readings.join(known, readings["meter_id"] == known["_known"], "left")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_meter"))
        .when(~calendar.contains_key(F.col("date_key")), F.lit("outside_calendar"))
        .when(F.col("reading_timestamp") > ntz(now),
              F.lit("future_timestamp"))
    )
    return joined.select(*READING_COLUMNS, reason.alias("quarantine_reason"))


def orphan_reading_quarantine(readings: DataFrame, meters: DataFrame, calendar: Calendar,
                              now: dt.datetime = DEFAULT_NOW) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined): the accepted readings and the quarantined rows with reason."""
    classified = classify_orphans(readings, meters, calendar, now)
    accepted = classified.filter(F.col("quarantine_reason").isNull()).drop("quarantine_reason")
    quarantined = classified.filter(F.col("quarantine_reason").isNotNull())
    return accepted, quarantined


def _payload() -> Column:
    return F.struct(*[F.col(c) for c in READING_COLUMNS])


def resolution_order() -> Column:
    """Of readings that share a meter and capture time, the smallest by this order is kept.

    That is the latest arrival.  Ties go to the smallest reading_id, then the largest value (nulls
    last), the smallest date_key, then true before false for the three flags.
    """
    v = F.col("consumption_value")
    return F.struct(
        (-epoch_micros(F.col("ingestion_timestamp"))).alias("a"),
        F.col("reading_id").alias("b"),
        v.isNull().alias("c"),
        (-v).alias("d"),
        F.col("date_key").alias("e"),
        (~F.col("is_missing")).alias("f"),
        (~F.col("is_estimated")).alias("g"),
        (~F.col("is_anomaly")).alias("h"),
    )


def duplicate_resolution(readings: DataFrame) -> DataFrame:
    """One row per (meter_id, reading_timestamp), chosen by ``resolution_order``.

    The choice is an aggregate, combined map-side, so a very large group of
    copies never sits in one task.
    """
    kept = readings.groupBy(*READING_KEY).agg(F.min_by(_payload(), resolution_order()).alias("_kept"))
    return kept.select(*[F.col("_kept")[c].alias(c) for c in READING_COLUMNS])


# Cleaning in SQL over the raw table, used as a common table expression by the
# SQL statements that state what the operators return.
CLEANED_READINGS_SQL = r"""
cleaned AS (
  SELECT reading_id, meter_id, CAST(date_key AS INTEGER) AS date_key, reading_timestamp,
         CASE WHEN NOT coalesce(lower(trim(is_missing)) IN ('true','t','yes','y','1'), false)
               AND regexp_full_match(trim(consumption_value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(consumption_value) AS DECIMAL(14,3)) END AS consumption_value,
         coalesce(lower(trim(is_missing)) IN ('true','t','yes','y','1'), false) AS is_missing,
         coalesce(lower(trim(is_estimated)) IN ('true','t','yes','y','1'), false) AS is_estimated,
         coalesce(lower(trim(is_anomaly)) IN ('true','t','yes','y','1'), false) AS is_anomaly,
         ingestion_timestamp
  FROM fact_meter_reading
)"""

CLEAN_READINGS_SQL = f"WITH {CLEANED_READINGS_SQL} SELECT * FROM cleaned"

DUPLICATE_READINGS_SQL = f"""WITH {CLEANED_READINGS_SQL},
groups AS (SELECT meter_id, reading_timestamp FROM cleaned
           GROUP BY meter_id, reading_timestamp HAVING count(*) > 1)
SELECT c.* FROM cleaned c
WHERE EXISTS (SELECT 1 FROM groups g WHERE g.meter_id IS NOT DISTINCT FROM c.meter_id
              AND g.reading_timestamp = c.reading_timestamp)"""

NEGATIVE_READINGS_SQL = f"WITH {CLEANED_READINGS_SQL} SELECT * FROM cleaned WHERE consumption_value < 0"

DELAYED_READINGS_SQL = f"""WITH {CLEANED_READINGS_SQL}
SELECT * FROM cleaned WHERE ingestion_timestamp - reading_timestamp > INTERVAL 24 HOURS"""

ORPHAN_READING_QUARANTINE_SQL = f"""WITH {CLEANED_READINGS_SQL}
SELECT c.*, CASE
    WHEN c.meter_id IS NULL OR m.meter_id IS NULL THEN 'unknown_meter'
    WHEN c.date_key NOT BETWEEN 20250101 AND 20251231 THEN 'outside_calendar'
    WHEN c.reading_timestamp > TIMESTAMP '2026-01-01 00:00:00' THEN 'future_timestamp' END
  AS quarantine_reason
FROM cleaned c LEFT JOIN dim_meter m ON c.meter_id = m.meter_id
WHERE c.meter_id IS NULL OR m.meter_id IS NULL
   OR c.date_key NOT BETWEEN 20250101 AND 20251231
   OR c.reading_timestamp > TIMESTAMP '2026-01-01 00:00:00'"""

DUPLICATE_RESOLUTION_SQL = f"""WITH {CLEANED_READINGS_SQL},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY meter_id, reading_timestamp
    ORDER BY ingestion_timestamp DESC, reading_id ASC, consumption_value DESC NULLS LAST,
             date_key ASC, is_missing DESC, is_estimated DESC, is_anomaly DESC) AS rn
  FROM cleaned)
SELECT reading_id, meter_id, date_key, reading_timestamp, consumption_value, is_missing,
       is_estimated, is_anomaly, ingestion_timestamp FROM ranked WHERE rn = 1"""
