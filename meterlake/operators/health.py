"""Meter health: trailing issue counts, freshness, score and status.

Health is computed from one aggregate of the readings per meter, joined to
the meters; no per-meter scan of the readings and no window over raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.ids import with_surrogate_id
from meterlake.functions.numbers import lag_micros, ntz
from meterlake.operators.calendar import Calendar
from meterlake.schemas import METER_HEALTH

TRAILING_DAYS = 30
NO_READING_HOURS = 9999.0  # freshness placeholder of a meter without a real reading
HEALTHY_FROM = 80.0
WATCH_FROM = 60.0
INACTIVE_SCORE = 25.0


def _fixed(value: Column, digits: int) -> Column:
    """Text of a double rounded from its binary value, ties to even, without separators."""
    return F.regexp_replace(F.format_number(value, digits), ",", "")


def freshness_hours(latest: Column, as_of: Column) -> Column:
    """Hours from the latest real reading to the as-of, floored at 0, as 2-decimal text."""
    hours = lag_micros(latest, as_of) / 3_600_000_000.0
    return F.when(latest.isNull(), F.lit("9999.00")).otherwise(_fixed(F.greatest(hours, F.lit(0.0)), 2))


def with_score(df: DataFrame, keep: list[str]) -> DataFrame:
    """Add health_status and health_score decimal(5,2) from the scoring rule.

    ``df`` holds status, _missing, _anomalies and _fresh (freshness text).  The
    rounded score is computed once as a column and the status read from it.
    """
    fresh = F.col("_fresh").cast("double")
    raw = (F.lit(100.0) - F.col("_missing") * 7 - F.col("_anomalies") * 15) - F.least(fresh / 4, F.lit(25.0))
    clamped = F.greatest(F.lit(0.0), F.least(F.lit(100.0), raw))
    rounded = df.select("*", _fixed(clamped, 1).cast("double").alias("_rounded"))
    inactive = F.col("status") == "Inactive"
    score = F.when(inactive, F.lit(INACTIVE_SCORE)).otherwise(F.col("_rounded"))
    label = (F.when(inactive, "Inactive").when(F.col("_rounded") >= HEALTHY_FROM, "Healthy")
             .when(F.col("_rounded") >= WATCH_FROM, "Watch").otherwise("Critical"))
    return rounded.select(*keep, label.alias("health_status"),
                          score.cast("decimal(5,2)").alias("health_score"))


def meter_reading_stats(readings: DataFrame, calendar: Calendar,
                        days: int = TRAILING_DAYS) -> DataFrame:
    """Per-meter figures every health and KPI report needs, in one aggregate.

    rows, missing_rows, anomaly_rows, estimated_rows, total_consumption (non-missing
    values), latest_any_timestamp, latest_real_timestamp (non-missing rows) and the
    missing and anomalous rows dated in the calendar's last ``days`` dates.
    """
    window_keys = calendar.trailing_keys(days)
    in_window = F.col("date_key").isin(window_keys) if window_keys else F.lit(False)
    real = ~F.col("is_missing")
    return readings.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_missing")).alias("missing_rows"),
        F.count_if(F.col("is_anomaly")).alias("anomaly_rows"),
        F.count_if(F.col("is_estimated")).alias("estimated_rows"),
        F.sum(F.when(real, F.col("consumption_value"))).alias("total_consumption"),
        F.max("reading_timestamp").alias("latest_any_timestamp"),
        F.max(F.when(real, F.col("reading_timestamp"))).alias("latest_real_timestamp"),
        F.count_if(F.col("is_missing") & in_window).alias("missing_30d"),
        F.count_if(F.col("is_anomaly") & in_window).alias("anomalies_30d"),
    )


def meter_health_snapshot(meters: DataFrame, readings: DataFrame, calendar: Calendar,
                          days: int = TRAILING_DAYS, stats: DataFrame | None = None) -> DataFrame:
    """One health row per meter, dated the calendar's last day, keyed HLTH000001...

    Missing and anomalous rows in the last ``days`` calendar dates cost 7 and 15
    points; staleness of the latest real reading up to 25.  Inactive meters get
    25 and status Inactive.  Readings of unknown meters are ignored.
    """
    scored = meter_health_scores(meters, readings, calendar, days, stats)
    with_id = with_surrogate_id(scored, [F.col("meter_id")], "health_id", "HLTH", 6)
    return with_id.select([F.col(f.name) for f in METER_HEALTH.fields])


def meter_health_scores(meters: DataFrame, readings: DataFrame, calendar: Calendar,
                        days: int = TRAILING_DAYS, stats: DataFrame | None = None) -> DataFrame:
    """The snapshot's rows without the surrogate key (what reports join on meter_id)."""
    if stats is None:
        stats = meter_reading_stats(readings, calendar, days)
    return scored_meters(meters, stats, calendar).select(*[f.name for f in METER_HEALTH.fields if f.name != "health_id"])


def scored_meters(meters: DataFrame, stats: DataFrame, calendar: Calendar) -> DataFrame:
    """One row per meter: its status, the columns of ``stats`` and those of the health table."""
    as_of = ntz(calendar.as_of())
    joined = meters.select("meter_id", "status").join(stats, "meter_id", "left")
    base = joined.select(
        "*",
        F.lit(calendar.last_key).cast("int").alias("date_key"),
        F.col("latest_real_timestamp").alias("latest_reading_timestamp"),
        F.coalesce(F.col("missing_30d"), F.lit(0)).alias("_missing"),
        F.coalesce(F.col("anomalies_30d"), F.lit(0)).alias("_anomalies"),
        freshness_hours(F.col("latest_real_timestamp"), as_of).alias("_fresh"))
    return with_score(base, [
        *joined.columns, "date_key", "latest_reading_timestamp",
        F.col("_missing").cast("int").alias("missing_reading_count_30d"),
        F.col("_anomalies").cast("int").alias("anomaly_count_30d"),
        F.col("_fresh").cast("decimal(12,2)").alias("data_freshness_hours")])


def health_score_drivers(health: DataFrame) -> DataFrame:
    """Points each meter's health score lost to missing readings, anomalies and staleness.

    Inactive meters carry no drivers (their score is fixed).  main_driver is
    the largest loss (missing, then anomalies, then staleness on ties), or
    none when nothing was lost.
    """
    active = F.col("health_status") != "Inactive"
    missing = F.when(active, F.col("missing_reading_count_30d") * 7)
    anomalies = F.when(active, F.col("anomaly_count_30d") * 15)
    stale = F.when(active, F.least(F.col("data_freshness_hours").cast("double") / 4, F.lit(25.0)))
    base = health.select("meter_id", "health_status", "health_score",
                         missing.alias("missing_points"), anomalies.alias("anomaly_points"),
                         stale.alias("staleness_points"))
    lost = F.col("missing_points") + F.col("anomaly_points") + F.col("staleness_points")
    top = F.greatest("missing_points", "anomaly_points", "staleness_points")
    driver = (F.when(~active, F.lit(None)).when(lost <= 0, "none")
              .when(F.col("missing_points") == top, "missing")
              .when(F.col("anomaly_points") == top, "anomalies").otherwise("staleness"))
    return base.select("*", lost.alias("lost_points"), driver.alias("main_driver"))


def health_history(meters: DataFrame, readings: DataFrame, calendar: Calendar,
                   days: int = TRAILING_DAYS) -> DataFrame:
    """Health of every meter as of the end of each calendar month.

    For a month the as-of is midnight after its last calendar day and the
    window is the ``days`` calendar dates ending on that day.  The latest real
    reading counts only rows captured before the as-of.  Readings are reduced
    to one row per meter and day (window counts) and per meter and month
    (latest real reading) before anything is joined.
    """
    spark = meters.sparkSession
    months = calendar.months()
    # Which month-end windows each calendar date falls in (a date is in at most a few).
    window_rows = []
    for idx, (year, month, last_day, _) in enumerate(months):
        for key in calendar.trailing_keys(days, end=last_day):
            window_rows.append((key, idx))
    windows = spark.createDataFrame(window_rows, "date_key int, month_idx int")
    as_ofs = [dt.datetime.combine(last + dt.timedelta(days=1), dt.time()) for _, _, last, _ in months]
    month_grid = spark.createDataFrame(
        [(i, y, m, a) for i, ((y, m, _, _), a) in enumerate(zip(months, as_ofs))],
        "month_idx int, year int, month int, as_of timestamp_ntz")

    daily = (readings.filter(F.col("is_missing") | F.col("is_anomaly"))
             .groupBy("meter_id", "date_key")
             .agg(F.count_if("is_missing").alias("m"), F.count_if("is_anomaly").alias("a")))
    # Calendar-derived mapping, bounded by days x months: safe to broadcast.
    window_counts = (daily.join(F.broadcast(windows), "date_key")
                     .groupBy("meter_id", "month_idx")
                     .agg(F.sum("m").alias("missing_30d"), F.sum("a").alias("anomalies_30d")))

    # Month index of the first as-of after each real reading; later ones never count.
    ts = F.col("reading_timestamp")
    first_as_of = F.lit(None).cast("int")
    for idx in reversed(range(len(as_ofs))):
        first_as_of = F.when(ts < ntz(as_ofs[idx]), F.lit(idx)).otherwise(first_as_of)
    latest_by_month = (readings.filter(~F.col("is_missing"))
                       .withColumn("month_idx", first_as_of)
                       .filter(F.col("month_idx").isNotNull())
                       .groupBy("meter_id", "month_idx")
                       .agg(F.max("reading_timestamp").alias("latest_in_month")))

    # Every meter once per calendar month, generated per meter row (no join fan-out).
    grid = meters.select("meter_id", "status", F.explode(F.sequence(
        F.lit(0), F.lit(len(months) - 1))).alias("month_idx")).join(F.broadcast(month_grid), "month_idx")
    running = Window.partitionBy("meter_id").orderBy("month_idx").rowsBetween(
        Window.unboundedPreceding, 0)
    joined = (grid.join(window_counts, ["meter_id", "month_idx"], "left")
              .join(latest_by_month, ["meter_id", "month_idx"], "left")
              .withColumn("latest_real", F.max("latest_in_month").over(running)))
    base = joined.select(
        "meter_id", "status", "year", "month",
        F.coalesce(F.col("missing_30d"), F.lit(0)).alias("_missing"),
        F.coalesce(F.col("anomalies_30d"), F.lit(0)).alias("_anomalies"),
        freshness_hours(F.col("latest_real"), F.col("as_of")).alias("_fresh"))
    return with_score(base, [
        "meter_id", "year", "month",
        F.col("_missing").cast("int").alias("missing_reading_count_30d"),
        F.col("_anomalies").cast("int").alias("anomaly_count_30d"),
        F.col("_fresh").cast("decimal(12,2)").alias("data_freshness_hours")])


def region_health_trend(history: DataFrame, context: DataFrame) -> DataFrame:
    """Meters in each health status per region and calendar month, from the month-end history.

    Meters outside the meter context (unknown customer or region) are left out.
    """
    regions = context.select("meter_id", "region_name")
    return (history.join(regions, "meter_id")
            .groupBy("region_name", "year", "month", "health_status")
            .agg(F.count_distinct("meter_id").alias("meter_count")))


def health_transitions(history: DataFrame) -> DataFrame:
    """Changes of a meter's health status from one calendar month to the next."""
    order = Window.partitionBy("meter_id").orderBy("year", "month")
    with_prev = (history
                 .withColumn("previous_status", F.lag("health_status").over(order))
                 .withColumn("previous_score", F.lag("health_score").over(order)))
    return with_prev.filter(F.col("previous_status").isNotNull()
                            & (F.col("previous_status") != F.col("health_status"))).select(
        "meter_id", "year", "month", "previous_status", "health_status",
        "previous_score", "health_score")



# SQL statement of the snapshot's scoring rule over the raw tables, for the
# default 2025 calendar (window 2025-12-02..2025-12-31, as-of 2026-01-01).
HEALTH_CTE_SQL = r"""
meter_stats AS (
  SELECT meter_id,
         count(*) FILTER (WHERE is_missing AND date_key BETWEEN 20251202 AND 20251231) AS m30,
         count(*) FILTER (WHERE is_anomaly AND date_key BETWEEN 20251202 AND 20251231) AS a30,
         max(reading_timestamp) FILTER (WHERE NOT is_missing) AS latest
  FROM cleaned GROUP BY meter_id
),
health_fresh AS (
  SELECT m.meter_id, m.status, coalesce(s.m30, 0) AS m30, coalesce(s.a30, 0) AS a30, s.latest,
         CASE WHEN s.latest IS NULL THEN '9999.00'
              ELSE printf('%.2f', greatest((epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(s.latest)) / 3600000000.0, 0.0)) END AS fresh_text
  FROM dim_meter m LEFT JOIN meter_stats s ON m.meter_id = s.meter_id
),
health_scored AS (
  SELECT *, CAST(printf('%.1f', greatest(0.0, least(100.0,
            CAST(100 AS DOUBLE) - 7 * m30 - 15 * a30 - least(CAST(fresh_text AS DOUBLE) / 4, 25.0)))) AS DOUBLE) AS sc
  FROM health_fresh
),
health AS (
  SELECT 'HLTH' || lpad(CAST(row_number() OVER (ORDER BY meter_id) AS VARCHAR), 6, '0') AS health_id,
         meter_id, 20251231 AS date_key, latest AS latest_reading_timestamp,
         CAST(m30 AS INTEGER) AS missing_reading_count_30d, CAST(a30 AS INTEGER) AS anomaly_count_30d,
         CAST(fresh_text AS DECIMAL(12,2)) AS data_freshness_hours,
         CASE WHEN status = 'Inactive' THEN 'Inactive' WHEN sc >= 80 THEN 'Healthy'
              WHEN sc >= 60 THEN 'Watch' ELSE 'Critical' END AS health_status,
         CAST(CASE WHEN status = 'Inactive' THEN 25.0 ELSE sc END AS DECIMAL(5,2)) AS health_score
  FROM health_scored
)"""

def _snapshot_sql() -> str:
    from meterlake.operators.cleaning import CLEANED_READINGS_SQL
    return f"WITH {CLEANED_READINGS_SQL},{HEALTH_CTE_SQL} SELECT * FROM health"


METER_HEALTH_SNAPSHOT_SQL = _snapshot_sql()


def _drivers_sql() -> str:
    return METER_HEALTH_SNAPSHOT_SQL.replace(" SELECT * FROM health", """,
b AS (SELECT meter_id, health_status, health_score,
        CASE WHEN health_status <> 'Inactive' THEN missing_reading_count_30d * 7 END AS missing_points,
        CASE WHEN health_status <> 'Inactive' THEN anomaly_count_30d * 15 END AS anomaly_points,
        CASE WHEN health_status <> 'Inactive' THEN least(CAST(data_freshness_hours AS DOUBLE) / 4, 25.0) END
          AS staleness_points
      FROM health)
SELECT *, missing_points + anomaly_points + staleness_points AS lost_points,
  CASE WHEN health_status = 'Inactive' THEN NULL
       WHEN missing_points + anomaly_points + staleness_points <= 0 THEN 'none'
       WHEN missing_points = greatest(missing_points, anomaly_points, staleness_points) THEN 'missing'
       WHEN anomaly_points = greatest(missing_points, anomaly_points, staleness_points) THEN 'anomalies'
       ELSE 'staleness' END AS main_driver
FROM b""")


# Score losses per meter, over the snapshot statement.
HEALTH_SCORE_DRIVERS_SQL = _drivers_sql()


def _history_sql() -> str:
    from meterlake.operators.cleaning import CLEANED_READINGS_SQL
    return f"""WITH {CLEANED_READINGS_SQL},
months AS (
  SELECT CAST(m AS INTEGER) AS month, last_day(make_date(2025, CAST(m AS INTEGER), 1)) AS last_date
  FROM range(1, 13) t(m)),
bounds AS (
  SELECT month, CAST(strftime(greatest(last_date - INTERVAL 29 DAY, DATE '2025-01-01'), '%Y%m%d') AS INTEGER) AS lo,
         CAST(strftime(last_date, '%Y%m%d') AS INTEGER) AS hi,
         CAST(last_date + INTERVAL 1 DAY AS TIMESTAMP) AS as_of FROM months),
grid AS (SELECT m.meter_id, m.status, b.* FROM dim_meter m, bounds b),
agg AS (
  SELECT g.meter_id, g.status, g.month, g.as_of,
         count(c.reading_id) FILTER (WHERE c.is_missing AND c.date_key BETWEEN g.lo AND g.hi) AS m30,
         count(c.reading_id) FILTER (WHERE c.is_anomaly AND c.date_key BETWEEN g.lo AND g.hi) AS a30,
         max(c.reading_timestamp) FILTER (WHERE NOT c.is_missing AND c.reading_timestamp < g.as_of) AS latest
  FROM grid g LEFT JOIN cleaned c ON c.meter_id = g.meter_id
  GROUP BY g.meter_id, g.status, g.month, g.as_of),
fresh AS (
  SELECT *, CASE WHEN latest IS NULL THEN '9999.00'
    ELSE printf('%.2f', greatest((epoch_us(as_of) - epoch_us(latest)) / 3600000000.0, 0.0)) END AS fresh_text
  FROM agg),
scored AS (
  SELECT *, CAST(printf('%.1f', greatest(0.0, least(100.0,
         CAST(100 AS DOUBLE) - 7 * m30 - 15 * a30 - least(CAST(fresh_text AS DOUBLE) / 4, 25.0)))) AS DOUBLE) AS sc
  FROM fresh),
history AS (
  SELECT meter_id, 2025 AS year, month, CAST(m30 AS INTEGER) AS missing_reading_count_30d,
         CAST(a30 AS INTEGER) AS anomaly_count_30d, CAST(fresh_text AS DECIMAL(12,2)) AS data_freshness_hours,
         CASE WHEN status = 'Inactive' THEN 'Inactive' WHEN sc >= 80 THEN 'Healthy'
              WHEN sc >= 60 THEN 'Watch' ELSE 'Critical' END AS health_status,
         CAST(CASE WHEN status = 'Inactive' THEN 25.0 ELSE sc END AS DECIMAL(5,2)) AS health_score
  FROM scored)"""


HEALTH_HISTORY_SQL = _history_sql() + " SELECT * FROM history"

REGION_HEALTH_TREND_SQL = _history_sql() + """
SELECT r.region_name, h.year, h.month, h.health_status, count(DISTINCT h.meter_id) AS meter_count
FROM history h JOIN dim_meter m ON m.meter_id = h.meter_id
JOIN dim_customer c ON c.customer_id = m.customer_id JOIN dim_region r ON r.region_id = c.region_id
GROUP BY 1, 2, 3, 4"""

HEALTH_TRANSITIONS_SQL = _history_sql() + """,
t AS (SELECT *, lag(health_status) OVER (PARTITION BY meter_id ORDER BY year, month) AS previous_status,
             lag(health_score) OVER (PARTITION BY meter_id ORDER BY year, month) AS previous_score
      FROM history)
SELECT meter_id, year, month, previous_status, health_status, previous_score, health_score
FROM t WHERE previous_status IS NOT NULL AND previous_status <> health_status"""
