"""The data-quality event log: one event per rule hit, numbered densely."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.ids import with_surrogate_id
from meterlake.functions.numbers import idiv, ntz
from meterlake.operators.calendar import Calendar
from meterlake.operators.cleaning import DEFAULT_DELAY_HOURS, is_delayed, with_duplicate_flag
from meterlake.schemas import QUALITY_EVENT

DEFAULT_DETECTED_AT = dt.datetime(2026, 1, 1)

# Rule number, event type, severity and the fixed description of each rule.
RULES = [
    (1, "Missing Reading", "Medium", "The meter sent a reading flagged as missing."),
    (2, "Abnormal Spike", "High", "The feed flagged this reading as an abnormal consumption spike."),
    (3, "Duplicate Reading", "High", "Another reading has the same meter and capture time."),
    (4, "Negative Consumption", "Critical", "The cleaned consumption value is below zero."),
    (5, "Delayed Reading", "Low", "The reading arrived more than 24 hours after capture."),
    (6, "Inactive Meter", "Info", "The meter is marked inactive."),
]

SEVERITY_RANK = ["Critical", "High", "Medium", "Low", "Info"]


def reading_rule_hits(readings: DataFrame, delay_hours: float = DEFAULT_DELAY_HOURS,
                      rules: tuple[int, ...] = (1, 2, 3, 4, 5)) -> DataFrame:
    """One row per (reading row, rule hit) for the given ``rules`` of 1-5, from a single pass.

    Columns: rule, reading_id, meter_id, date_key, event_type, severity, description.
    """
    flagged = with_duplicate_flag(readings) if 3 in rules else readings.withColumn("is_duplicate", F.lit(False))
    conditions = {
        1: F.col("is_missing"),
        2: F.col("is_anomaly"),
        3: F.col("is_duplicate"),
        4: F.coalesce(F.col("consumption_value") < 0, F.lit(False)),
        5: is_delayed(delay_hours),
    }
    hits = F.array_compact(F.array(*[
        F.when(conditions[n], F.struct(F.lit(n).alias("rule"), F.lit(t).alias("event_type"),
                                       F.lit(s).alias("severity"), F.lit(d).alias("description")))
        for n, t, s, d in RULES if n in rules
    ]))
    return flagged.select("reading_id", "meter_id", "date_key", F.inline(hits))


def quality_events(readings: DataFrame, meters: DataFrame, calendar: Calendar,
                   detected_at: dt.datetime = DEFAULT_DETECTED_AT,
                   delay_hours: float = DEFAULT_DELAY_HOURS) -> DataFrame:
    """Events of rules 1-6 before numbering, with their rule and sort id."""
    hits = reading_rule_hits(readings, delay_hours).select(
        "rule", F.col("reading_id").alias("sort_id"), "meter_id", "date_key",
        "event_type", "severity", "description")
    n, event_type, severity, description = RULES[5]
    inactive = meters.filter(F.col("status") == "Inactive").select(
        F.lit(n).alias("rule"), F.col("meter_id").alias("sort_id"), "meter_id",
        F.lit(calendar.last_key).cast("int").alias("date_key"),
        F.lit(event_type).alias("event_type"), F.lit(severity).alias("severity"),
        F.lit(description).alias("description"))
    return hits.unionByName(inactive).withColumn(
        "detected_at", ntz(detected_at.replace(microsecond=0)))


def quality_event_log(readings: DataFrame, meters: DataFrame, calendar: Calendar,
                      detected_at: dt.datetime = DEFAULT_DETECTED_AT,
                      delay_hours: float = DEFAULT_DELAY_HOURS,
                      events: DataFrame | None = None) -> DataFrame:
    """Events of rules 1-6, numbered DQE00000001.. by rule, then reading or meter id."""
    if events is None:
        events = quality_events(readings, meters, calendar, detected_at, delay_hours)
    order = [F.col("rule"), F.col("sort_id"), F.col("meter_id"), F.col("date_key")]
    numbered = with_surrogate_id(events, order, "event_id", "DQE", 8)
    return numbered.select([F.col(f.name) for f in QUALITY_EVENT.fields])


def event_type_summary(events: DataFrame) -> DataFrame:
    """Events and affected meters by type, severity and yyyymm month of the event date."""
    return (events.withColumn("year_month", idiv(F.col("date_key"), F.lit(100)).cast("int"))
            .groupBy("event_type", "severity", "year_month")
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.count_distinct("meter_id").alias("meter_count")))


def severity_rank(column: str = "severity"):
    """0 for Critical .. 4 for Info, 5 for anything else."""
    pos = F.array_position(F.array(*[F.lit(s) for s in SEVERITY_RANK]), F.col(column))
    return F.when(pos == 0, F.lit(len(SEVERITY_RANK))).otherwise(pos - 1)


def meter_incidents(events: DataFrame, calendar: Calendar, quiet_days: int = 3) -> DataFrame:
    """Each meter's events joined into incidents: dates at most ``quiet_days`` apart belong together.

    Events are counted per meter and date first, so the windows hold one row for each calendar date
    at most.  An incident is open if it may still go on after the calendar's last date.
    """
    dated = events.where(F.col("meter_id").isNotNull() & calendar.contains_key(F.col("date_key")))
    days = dated.groupBy("meter_id", F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("event_type").alias("types"), F.min(severity_rank()).alias("rank"))
    by_day = Window.partitionBy("meter_id").orderBy("day")
    starts = F.coalesce(F.datediff("day", F.lag("day").over(by_day)) > quiet_days, F.lit(True))
    cases = days.withColumn("starts", starts.cast("int")).withColumn("case", F.sum("starts").over(by_day))
    end = F.lit(calendar.last if calendar.dates else None).cast("date")
    return cases.groupBy("meter_id", "case").agg(
        F.min("day").alias("first_date"), F.max("day").alias("last_date"), F.sum("n").alias("event_count"),
        F.size(F.array_distinct(F.flatten(F.collect_set("types")))).alias("event_type_count"),
        F.element_at(F.array(*map(F.lit, SEVERITY_RANK)), F.min("rank").cast("int") + 1).alias("worst_severity"),
    ).withColumn("is_open", F.datediff(end, "last_date") <= quiet_days).drop("case")


def _event_sql() -> dict[str, str]:
    from meterlake.operators.cleaning import CLEANED_READINGS_SQL
    text = {n: (t, s, d.replace("'", "''")) for n, t, s, d in RULES}

    def pick(n: int, where: str) -> str:
        t, s, d = text[n]
        return (f"SELECT {n} AS rule, reading_id AS sort_id, meter_id, date_key, '{t}' AS event_type, "
                f"'{s}' AS severity, '{d}' AS description FROM flagged WHERE {where}")

    t6, s6, d6 = text[6]
    hits = f"""WITH {CLEANED_READINGS_SQL},
dups AS (SELECT meter_id, reading_timestamp FROM cleaned GROUP BY meter_id, reading_timestamp HAVING count(*) > 1),
flagged AS (
  SELECT c.*, g.reading_timestamp IS NOT NULL AS is_dup FROM cleaned c
  LEFT JOIN dups g ON g.meter_id IS NOT DISTINCT FROM c.meter_id AND g.reading_timestamp = c.reading_timestamp),
hits AS (
  {pick(1, "is_missing")}
  UNION ALL {pick(2, "is_anomaly")}
  UNION ALL {pick(3, "is_dup")}
  UNION ALL {pick(4, "consumption_value < 0")}
  UNION ALL {pick(5, "ingestion_timestamp - reading_timestamp > INTERVAL 24 HOURS")}
  UNION ALL SELECT 6, meter_id, meter_id, 20251231, '{t6}', '{s6}', '{d6}' FROM dim_meter WHERE status = 'Inactive'),
events AS (
  SELECT 'DQE' || lpad(CAST(row_number() OVER (ORDER BY rule, sort_id, meter_id NULLS FIRST, date_key) AS VARCHAR), 8, '0') AS event_id,
         meter_id, date_key, event_type, severity, description,
         TIMESTAMP '2026-01-01 00:00:00' AS detected_at
  FROM hits)"""
    return {
        "log": hits + " SELECT * FROM events",
        "summary": hits + """ SELECT event_type, severity, CAST(date_key // 100 AS INTEGER) AS year_month,
            count(*) AS event_count, count(DISTINCT meter_id) AS meter_count
            FROM hits GROUP BY 1, 2, 3""",
        "cte": hits,
    }


QUALITY_EVENT_LOG_SQL = _event_sql()["log"]
EVENT_TYPE_SUMMARY_SQL = _event_sql()["summary"]
EVENTS_CTE_SQL = _event_sql()["cte"]
METER_INCIDENTS_SQL = EVENTS_CTE_SQL + """,
dated AS (SELECT meter_id, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS day, event_type, severity
          FROM events WHERE meter_id IS NOT NULL AND date_key BETWEEN 20250101 AND 20251231),
days AS (SELECT DISTINCT meter_id, day FROM dated),
starts AS (SELECT *, coalesce(day - lag(day) OVER (PARTITION BY meter_id ORDER BY day) > 3, true) AS s FROM days),
cases AS (SELECT *, count(*) FILTER (WHERE s) OVER (PARTITION BY meter_id ORDER BY day) AS no FROM starts)
SELECT meter_id, min(day) AS first_date, max(day) AS last_date, count(*) AS event_count,
       CAST(count(DISTINCT event_type) AS INTEGER) AS event_type_count,
       ['Critical', 'High', 'Medium', 'Low', 'Info'][min(list_position(['Critical', 'High', 'Medium', 'Low', 'Info'], severity))]
         AS worst_severity,
       DATE '2025-12-31' - max(day) <= 3 AS is_open
FROM dated JOIN cases USING (meter_id, day) GROUP BY meter_id, no"""
