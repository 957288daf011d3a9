"""The six reporting views: KPIs, daily and monthly consumption, meter health,
regional data quality and the anomaly list.

Readings are reduced per meter (or per meter and day) before they meet the
meter context, so the joins see one row per meter or meter-day instead of one
per reading; one very busy meter never dominates a join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.numbers import percent_2dp, ratio_3dp, round_div
from meterlake.model import MeterData

SPIKE_REASON = "Consumption spike above expected range"
NULL_SPIKE_REASON = "Missing anomaly value"


def total_decimal(col) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("decimal(18,3)")


def meter_facts(d: MeterData) -> DataFrame:
    """One row per known meter: active flag, critical flag and its reading figures."""
    figures = ["rows", "missing_rows", "anomaly_rows", "total_consumption", "latest_any_timestamp"]
    return d.figures.groupBy("meter_id").agg(
        F.max(F.col("status") == "Active").alias("is_active"), F.max(F.col("health_status") == "Critical").alias("is_critical"),
        *[F.max(c).alias(c) for c in figures])


def executive_kpis(d: MeterData) -> DataFrame:
    """Headline figures over readings of known meters, in one row."""
    rows = F.coalesce(F.sum("rows"), F.lit(0))
    missing = F.coalesce(F.sum("missing_rows"), F.lit(0))
    return meter_facts(d).agg(
        total_decimal("total_consumption").alias("total_consumption"),
        F.count_if("is_active").alias("active_meters"),
        F.count(F.lit(1)).alias("total_meters"),
        percent_2dp(rows - missing, rows).alias("reading_success_rate"),
        percent_2dp(missing, rows).alias("missing_reading_percentage"),
        F.coalesce(F.sum("anomaly_rows"), F.lit(0)).alias("anomaly_count"),
        F.count_if(F.coalesce(F.col("is_critical"), F.lit(False))).alias("critical_meter_count"),
        F.max("latest_any_timestamp").alias("latest_reading_timestamp"),
    )


def meter_days(d: MeterData) -> DataFrame:
    """Calendar-dated readings reduced to one row per (meter_id, date_key)."""
    real = ~F.col("is_missing")
    return d.in_calendar().groupBy("meter_id", "date_key").agg(
        F.sum(F.when(real, F.col("consumption_value"))).alias("total"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if("is_anomaly").alias("anomalies"),
        F.count_if("is_missing").alias("missing"),
        F.count_if("is_estimated").alias("estimated"),
        F.count_if(real).alias("real_rows"),
    )


def kept_meter_days(d: MeterData) -> DataFrame:
    """Meter-days of kept readings (calendar dates, meters of the context) with context."""
    days = meter_days(d).join(d.context, "meter_id")
    return days.withColumn("date", F.to_date(F.col("date_key").cast("string"), "yyyyMMdd"))


def report_days(d: MeterData) -> DataFrame:
    """What daily and monthly consumption need of the kept meter-days, for a caller that makes both."""
    return kept_meter_days(d).select("meter_id", "status", "date", "region_name", "customer_type", "meter_type",
                                     "total", "anomalies", "missing")


def daily_consumption(d: MeterData, days: DataFrame | None = None) -> DataFrame:
    """Daily totals by region, customer type and meter type, from ``days`` if given (see ``report_days``).

    Kept rows are already one per meter and day, and meter ids are unique in
    the meter table, so active meters per day are a conditional count rather
    than a distinct aggregate (which would add two shuffles).
    """
    days = kept_meter_days(d) if days is None else days
    return days.groupBy("date", "region_name", "customer_type", "meter_type").agg(
        total_decimal("total").alias("total_consumption"),
        F.count_if(F.col("status") == "Active").alias("active_meters"),
        F.sum("anomalies").cast("long").alias("anomaly_count"),
        F.sum("missing").cast("long").alias("missing_reading_count"),
    )


def monthly_consumption(d: MeterData, days: DataFrame | None = None) -> DataFrame:
    """Monthly totals by region, customer type and meter type, from ``days`` if given (see ``report_days``)."""
    days = kept_meter_days(d) if days is None else days
    active = F.when(F.col("status") == "Active", F.col("meter_id"))
    grouped = (days
               .withColumn("year", F.year("date")).withColumn("month", F.month("date"))
               .groupBy("year", "month", "region_name", "customer_type", "meter_type")
               .agg(total_decimal("total").alias("total_consumption"),
                    F.count_distinct("date").alias("_days"),
                    F.count_distinct(active).alias("active_meters")))
    return grouped.select(
        "year", "month", "region_name", "customer_type", "meter_type", "total_consumption",
        ratio_3dp(F.col("total_consumption"), F.col("_days")).alias("avg_daily_consumption"),
        "active_meters")


HEALTH_VIEW_COLUMNS = ["meter_id", "customer_id", "region_name", "meter_type", "status",
                       "health_status", "health_score", "missing_reading_count_30d",
                       "anomaly_count_30d", "data_freshness_hours"]


def meter_health_view(d: MeterData) -> DataFrame:
    health = d.health.select("meter_id", "health_status", "health_score",
                             "missing_reading_count_30d", "anomaly_count_30d",
                             "data_freshness_hours")
    return d.context.join(health, "meter_id", "left").select(*HEALTH_VIEW_COLUMNS)


def region_data_quality(d: MeterData, weighting: str = "reading") -> DataFrame:
    """Per region: meters, missing percentage, anomalies, average health, critical meters.

    ``weighting="reading"`` weights each meter's score by its reading rows (at
    least 1); ``"meter"`` counts each meter once.  The rows are one per meter
    (meter ids are unique), so meter counts are conditional counts.
    """
    per_meter = d.context.select("meter_id", "status", "region_name").join(d.figures.drop("status"), "meter_id", "left")
    weight = (F.greatest(F.coalesce(F.col("rows"), F.lit(0)), F.lit(1))
              if weighting == "reading" else F.lit(1))
    scored = F.col("health_score").isNotNull()
    unscaled = (F.col("health_score") * 100).cast("long")
    rows = F.coalesce(F.sum("rows"), F.lit(0))
    grouped = per_meter.groupBy("region_name").agg(
        F.count(F.lit(1)).alias("total_meters"),
        F.count_if(F.col("status") == "Active").alias("active_meters"),
        rows.alias("_rows"),
        F.coalesce(F.sum("missing_rows"), F.lit(0)).alias("_missing"),
        F.coalesce(F.sum("anomaly_rows"), F.lit(0)).cast("long").alias("anomaly_count"),
        F.sum(F.when(scored, unscaled * weight)).alias("_score_w"),
        F.sum(F.when(scored, weight)).alias("_w"),
        F.count_if(F.col("health_status") == "Critical").alias("critical_meter_count"),
    )
    avg = (round_div(F.col("_score_w"), F.col("_w")).cast("decimal(20,0)") / 100).cast("decimal(5,2)")
    return grouped.select(
        "region_name", "total_meters", "active_meters",
        percent_2dp(F.col("_missing"), F.col("_rows")).alias("missing_reading_percentage"),
        "anomaly_count", avg.alias("avg_health_score"), "critical_meter_count")


ANOMALY_COLUMNS = ["reading_id", "meter_id", "region_name", "meter_type", "reading_timestamp",
                   "consumption_value", "customer_type", "anomaly_reason"]


def anomaly_summary(d: MeterData) -> DataFrame:
    """Anomaly-flagged readings of context meters with region, types and a reason."""
    flagged = d.readings.filter(F.col("is_anomaly")).select(
        "reading_id", "meter_id", "reading_timestamp", "consumption_value")
    reason = F.when(F.col("consumption_value").isNull(), NULL_SPIKE_REASON).otherwise(SPIKE_REASON)
    context = d.context.select("meter_id", "region_name", "meter_type", "customer_type")
    return flagged.join(context, "meter_id").withColumn("anomaly_reason", reason).select(
        *ANOMALY_COLUMNS)


# SQL statements of the views over the raw tables (default 2025 calendar),
# written in the plain join-then-aggregate form.
def _with(*parts: str) -> str:
    from meterlake.operators.cleaning import CLEANED_READINGS_SQL
    from meterlake.operators.health import HEALTH_CTE_SQL
    ctes = {"cleaned": CLEANED_READINGS_SQL, "health": HEALTH_CTE_SQL, "ctx": CONTEXT_CTE_SQL,
            "kept": KEPT_CTE_SQL}
    return "WITH " + ",".join(ctes[p] for p in parts)


CONTEXT_CTE_SQL = """
ctx AS (
  SELECT m.meter_id, m.customer_id, m.meter_type, m.status, m.expected_readings_per_day,
         c.customer_type, r.region_name
  FROM dim_meter m JOIN dim_customer c ON m.customer_id = c.customer_id
  JOIN dim_region r ON c.region_id = r.region_id
)"""

KEPT_CTE_SQL = """
kept AS (
  SELECT r.*, x.customer_id, x.meter_type, x.status, x.customer_type, x.region_name,
         strptime(CAST(r.date_key AS VARCHAR), '%Y%m%d')::DATE AS full_date
  FROM cleaned r JOIN ctx x ON r.meter_id = x.meter_id
  WHERE r.date_key BETWEEN 20250101 AND 20251231
)"""

PCT_SQL = "CAST(CAST((2 * 10000 * ({n}) + ({d})) // (2 * ({d})) AS DOUBLE) / 100 AS DECIMAL(5,2))"

EXECUTIVE_KPIS_SQL = _with("cleaned", "health") + """
, counted AS (SELECT r.* FROM cleaned r WHERE r.meter_id IN (SELECT meter_id FROM dim_meter))
SELECT
  CAST(coalesce((SELECT sum(consumption_value) FROM counted WHERE NOT is_missing), 0) AS DECIMAL(18,3)) AS total_consumption,
  (SELECT count(DISTINCT meter_id) FROM dim_meter WHERE status = 'Active') AS active_meters,
  (SELECT count(DISTINCT meter_id) FROM dim_meter) AS total_meters,
  (SELECT CASE WHEN count(*) = 0 THEN NULL ELSE """ + PCT_SQL.format(n="count(*) FILTER (WHERE NOT is_missing)", d="count(*)") + """ END FROM counted) AS reading_success_rate,
  (SELECT CASE WHEN count(*) = 0 THEN NULL ELSE """ + PCT_SQL.format(n="count(*) FILTER (WHERE is_missing)", d="count(*)") + """ END FROM counted) AS missing_reading_percentage,
  (SELECT count(*) FILTER (WHERE is_anomaly) FROM counted) AS anomaly_count,
  (SELECT count(DISTINCT meter_id) FROM health WHERE health_status = 'Critical') AS critical_meter_count,
  (SELECT max(reading_timestamp) FROM counted) AS latest_reading_timestamp
"""

DAILY_CONSUMPTION_SQL = _with("cleaned", "ctx", "kept") + """
SELECT full_date AS date, region_name, customer_type, meter_type,
       CAST(coalesce(sum(consumption_value) FILTER (WHERE NOT is_missing), 0) AS DECIMAL(18,3)) AS total_consumption,
       count(DISTINCT meter_id) FILTER (WHERE status = 'Active') AS active_meters,
       count(*) FILTER (WHERE is_anomaly) AS anomaly_count,
       count(*) FILTER (WHERE is_missing) AS missing_reading_count
FROM kept GROUP BY 1, 2, 3, 4
"""

MONTHLY_CONSUMPTION_SQL = _with("cleaned", "ctx", "kept") + """
, g AS (
  SELECT year(full_date) AS year, month(full_date) AS month, region_name, customer_type, meter_type,
         CAST(coalesce(sum(consumption_value) FILTER (WHERE NOT is_missing), 0) AS DECIMAL(18,3)) AS total_consumption,
         count(DISTINCT full_date) AS days,
         count(DISTINCT meter_id) FILTER (WHERE status = 'Active') AS active_meters
  FROM kept GROUP BY 1, 2, 3, 4, 5)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, region_name, customer_type, meter_type,
       total_consumption,
       CAST(CAST(sign(CAST(total_consumption * 1000 AS BIGINT)) * ((2 * abs(CAST(total_consumption * 1000 AS BIGINT)) + days) // (2 * days)) AS DOUBLE) / 1000 AS DECIMAL(18,3)) AS avg_daily_consumption,
       active_meters
FROM g
"""

METER_HEALTH_VIEW_SQL = _with("cleaned", "health", "ctx") + """
SELECT x.meter_id, x.customer_id, x.region_name, x.meter_type, x.status, h.health_status, h.health_score,
       h.missing_reading_count_30d, h.anomaly_count_30d, h.data_freshness_hours
FROM ctx x LEFT JOIN health h ON x.meter_id = h.meter_id
"""

REGION_DATA_QUALITY_SQL = _with("cleaned", "health", "ctx") + """
, fan AS (
  SELECT x.region_name, x.meter_id, x.status, r.reading_id, r.is_missing, r.is_anomaly,
         h.health_score, h.health_status
  FROM ctx x LEFT JOIN cleaned r ON r.meter_id = x.meter_id LEFT JOIN health h ON h.meter_id = x.meter_id),
g AS (
  SELECT region_name, count(DISTINCT meter_id) AS total_meters,
         count(DISTINCT meter_id) FILTER (WHERE status = 'Active') AS active_meters,
         count(reading_id) AS n, count(reading_id) FILTER (WHERE is_missing) AS m,
         count(reading_id) FILTER (WHERE is_anomaly) AS anomaly_count,
         sum(CAST(health_score * 100 AS BIGINT)) AS sw, count(health_score) AS w,
         count(DISTINCT meter_id) FILTER (WHERE health_status = 'Critical') AS critical_meter_count
  FROM fan GROUP BY region_name)
SELECT region_name, total_meters, active_meters,
       CASE WHEN n = 0 THEN NULL ELSE """ + PCT_SQL.format(n="m", d="n") + """ END AS missing_reading_percentage,
       anomaly_count,
       CASE WHEN w = 0 THEN NULL ELSE CAST(CAST((2 * sw + w) // (2 * w) AS DOUBLE) / 100 AS DECIMAL(5,2)) END AS avg_health_score,
       critical_meter_count
FROM g
"""

ANOMALY_SUMMARY_SQL = _with("cleaned", "ctx") + """
SELECT r.reading_id, r.meter_id, x.region_name, x.meter_type, r.reading_timestamp, r.consumption_value,
       x.customer_type,
       CASE WHEN r.consumption_value IS NULL THEN 'Missing anomaly value'
            ELSE 'Consumption spike above expected range' END AS anomaly_reason
FROM cleaned r JOIN ctx x ON r.meter_id = x.meter_id WHERE r.is_anomaly
"""
