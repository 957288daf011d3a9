"""The six reporting views as SQL over the warehouse tables, for the catalog to keep.

They return what the functions in ``operators/views.py`` return over the same tables.
"""

CONTEXT = """context AS (
  SELECT m.meter_id, m.customer_id, m.meter_type, m.status, c.customer_type, r.region_name
  FROM {schema}.dim_meter m JOIN {schema}.dim_customer c ON c.customer_id = m.customer_id
  JOIN {schema}.dim_region r ON r.region_id = c.region_id)"""

STATS = """stats AS (
  SELECT meter_id, count(*) AS n, count_if(is_missing) AS missing, count_if(is_anomaly) AS anomalies,
         sum(consumption_value) AS total, max(reading_timestamp) AS latest
  FROM {schema}.fact_meter_reading GROUP BY meter_id)"""

DAYS = """days AS (
  SELECT x.region_name, x.customer_type, x.meter_type, x.status, x.meter_id, d.full_date, f.total, f.anomalies, f.missing
  FROM (SELECT meter_id, date_key, sum(consumption_value) AS total, count_if(is_anomaly) AS anomalies,
               count_if(is_missing) AS missing
        FROM {schema}.fact_meter_reading GROUP BY meter_id, date_key) f
  JOIN {schema}.dim_date d ON d.date_key = f.date_key JOIN context x ON x.meter_id = f.meter_id)"""


def _percent(part: str, whole: str) -> str:
    """A percentage with two decimals, rounded half up; null if ``whole`` is 0."""
    return f"CAST((({part}) * 20000 + {whole}) div nullif({whole} * 2, 0) / 100 AS DECIMAL(5,2))"


VIEWS = {
    "vw_executive_kpis": f"""WITH {STATS}, sums AS (
  SELECT CAST(coalesce(sum(s.total), 0) AS DECIMAL(18,3)) AS total_consumption,
         count_if(m.status = 'Active') AS active_meters, count(*) AS total_meters,
         coalesce(sum(s.n), 0) AS n, coalesce(sum(s.missing), 0) AS missing,
         coalesce(sum(s.anomalies), 0) AS anomaly_count,
         count_if(h.health_status = 'Critical') AS critical_meter_count, max(s.latest) AS latest_reading_timestamp
  FROM {{schema}}.dim_meter m LEFT JOIN stats s ON s.meter_id = m.meter_id
  LEFT JOIN {{schema}}.fact_meter_health h ON h.meter_id = m.meter_id)
SELECT total_consumption, active_meters, total_meters, {_percent("n - missing", "n")} AS reading_success_rate,
       {_percent("missing", "n")} AS missing_reading_percentage, anomaly_count, critical_meter_count,
       latest_reading_timestamp
FROM sums""",
    "vw_daily_consumption": f"""WITH {CONTEXT}, {DAYS}
SELECT full_date AS date, region_name, customer_type, meter_type,
       CAST(coalesce(sum(total), 0) AS DECIMAL(18,3)) AS total_consumption, count_if(status = 'Active') AS active_meters,
       sum(anomalies) AS anomaly_count, sum(missing) AS missing_reading_count
FROM days GROUP BY full_date, region_name, customer_type, meter_type""",
    "vw_monthly_consumption": f"""WITH {CONTEXT}, {DAYS}, sums AS (
  SELECT year(full_date) AS year, month(full_date) AS month, region_name, customer_type, meter_type,
         CAST(coalesce(sum(total), 0) AS DECIMAL(18,3)) AS total_consumption, count(DISTINCT full_date) AS n,
         count(DISTINCT CASE WHEN status = 'Active' THEN meter_id END) AS active_meters
  FROM days GROUP BY ALL)
SELECT year, month, region_name, customer_type, meter_type, total_consumption,
       CAST(CAST(sign(total_consumption) * ((CAST(abs(total_consumption) * 1000 AS BIGINT) * 2 + n) div (n * 2))
            AS DECIMAL(20,0)) / 1000 AS DECIMAL(18,3)) AS avg_daily_consumption, active_meters
FROM sums""",
    "vw_meter_health": f"""WITH {CONTEXT}
SELECT x.meter_id, x.customer_id, x.region_name, x.meter_type, x.status, h.health_status, h.health_score,
       h.missing_reading_count_30d, h.anomaly_count_30d, h.data_freshness_hours
FROM context x LEFT JOIN {{schema}}.fact_meter_health h ON h.meter_id = x.meter_id""",
    "vw_region_data_quality": f"""WITH {CONTEXT}, {STATS}, sums AS (
  SELECT x.region_name, count(*) AS total_meters, count_if(x.status = 'Active') AS active_meters,
         coalesce(sum(s.n), 0) AS n, coalesce(sum(s.missing), 0) AS missing, coalesce(sum(s.anomalies), 0) AS anomaly_count,
         sum(CAST(h.health_score * 100 AS BIGINT) * greatest(coalesce(s.n, 0), 1)) AS score,
         sum(CASE WHEN h.health_score IS NOT NULL THEN greatest(coalesce(s.n, 0), 1) END) AS weight,
         count_if(h.health_status = 'Critical') AS critical_meter_count
  FROM context x LEFT JOIN stats s ON s.meter_id = x.meter_id
  LEFT JOIN {{schema}}.fact_meter_health h ON h.meter_id = x.meter_id GROUP BY x.region_name)
SELECT region_name, total_meters, active_meters, {_percent("missing", "n")} AS missing_reading_percentage, anomaly_count,
       CAST((score * 2 + weight) div (weight * 2) / 100 AS DECIMAL(5,2)) AS avg_health_score, critical_meter_count
FROM sums""",
    "vw_anomaly_summary": f"""WITH {CONTEXT}
SELECT f.reading_id, f.meter_id, x.region_name, x.meter_type, f.reading_timestamp, f.consumption_value, x.customer_type,
       CASE WHEN f.consumption_value IS NULL THEN '{{null_spike}}' ELSE '{{spike}}' END AS anomaly_reason
FROM {{schema}}.fact_meter_reading f JOIN context x ON x.meter_id = f.meter_id WHERE f.is_anomaly""",
}
