"""Application lookups: KPI summary, meter lists and pages, meter detail,
regional quality, newest anomalies and events, and the sample report queries.

Every sorted result ends its order with a unique key and carries a 1-based
``position``.  Limited results are planned as top-k; unlimited ones are
numbered without a single-task window (see ``dense_positions``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.ids import top_positions
from meterlake.functions.numbers import ntz
from meterlake.model import MeterData
from meterlake.operators import views
from meterlake.operators.events import severity_rank

MAX_ANOMALIES = 500
MAX_EVENTS = 1000


def _given(value) -> bool:
    return value is not None and value != ""


def _check_limit(limit: int, most: int | None = None) -> int:
    if limit < 1 or (most is not None and limit > most):
        raise ValueError(f"limit must lie between 1 and {most}" if most else "limit must be at least 1")
    return limit


def kpi_summary(d: MeterData) -> DataFrame:
    """executive_kpis without total_meters; rates are 0.00 when no reading row counts."""
    k = views.executive_kpis(d)
    return k.select(
        "total_consumption", "active_meters",
        F.coalesce("reading_success_rate", F.lit(0).cast("decimal(5,2)")).alias("reading_success_rate"),
        F.coalesce("missing_reading_percentage", F.lit(0).cast("decimal(5,2)"))
        .alias("missing_reading_percentage"),
        "anomaly_count", "critical_meter_count", "latest_reading_timestamp")


def _filtered_meters(d: MeterData, meter_type=None, region=None, health_status=None) -> DataFrame:
    rows = views.meter_health_view(d)
    for column, value in (("meter_type", meter_type), ("region_name", region),
                          ("health_status", health_status)):
        if _given(value):
            rows = rows.filter(F.col(column) == value)
    return rows


def meter_order() -> list:
    """Worst health first (nulls last), then meter_id."""
    return [F.col("health_score").asc_nulls_last(), F.col("meter_id").asc()]


def list_meters(d: MeterData, meter_type=None, region=None, health_status=None,
                limit: int = 250) -> DataFrame:
    """Meters worst health first (nulls last), optionally filtered, up to ``limit``."""
    rows = _filtered_meters(d, meter_type, region, health_status)
    out = top_positions(rows, meter_order(), _check_limit(limit))
    return out.select("position", *views.HEALTH_VIEW_COLUMNS)


def page_meters(d: MeterData, meter_type=None, region=None, health_status=None,
                limit: int = 250, offset: int = 0) -> DataFrame:
    """One page of the filtered meter list; positions are absolute."""
    if offset < 0:
        raise ValueError("offset must be at least 0")
    rows = _filtered_meters(d, meter_type, region, health_status)
    out = top_positions(rows, meter_order(), _check_limit(limit), offset)
    return out.select("position", *views.HEALTH_VIEW_COLUMNS)


def meter_detail(d: MeterData, meter_id: str | None = None) -> DataFrame:
    """Health view row of a meter (or every meter) with its latest real reading and totals."""
    view = views.meter_health_view(d)
    readings = d.readings
    if meter_id is not None:
        view = view.filter(F.col("meter_id") == meter_id)
        readings = readings.filter(F.col("meter_id") == meter_id)
    real = ~F.col("is_missing")
    latest = F.max(F.when(real, F.struct(
        F.col("reading_timestamp").alias("ts"), F.col("ingestion_timestamp").alias("ing"),
        F.col("reading_id").alias("rid"), F.col("consumption_value").alias("v"))))
    per_meter = readings.groupBy("meter_id").agg(
        latest.alias("_latest"),
        F.sum(F.when(real, F.col("consumption_value"))).alias("_total"),
        F.count(F.lit(1)).alias("reading_count"),
        F.count_if(real).alias("valid_reading_count"))
    types = d.context.select("meter_id", "customer_type")
    joined = view.join(types, "meter_id", "left").join(per_meter, "meter_id", "left")
    return joined.select(
        *views.HEALTH_VIEW_COLUMNS, "customer_type",
        F.col("_latest.ts").alias("latest_reading_timestamp"),
        F.col("_latest.v").alias("latest_consumption_value"),
        F.coalesce(F.col("_total"), F.lit(0)).cast("decimal(18,3)").alias("total_consumption"),
        F.coalesce(F.col("reading_count"), F.lit(0)).alias("reading_count"),
        F.coalesce(F.col("valid_reading_count"), F.lit(0)).alias("valid_reading_count"))


REGION_COLUMNS = ["region_name", "total_meters", "active_meters", "missing_reading_percentage",
                  "anomaly_count", "avg_health_score", "critical_meter_count"]


def region_quality(d: MeterData) -> DataFrame:
    """Regional quality averaging health once per meter, ordered by region name."""
    rows = views.region_data_quality(d, weighting="meter").withColumn(
        "missing_reading_percentage",
        F.coalesce("missing_reading_percentage", F.lit(0).cast("decimal(5,2)")))
    return top_positions(rows, [F.col("region_name")]).select("position", *REGION_COLUMNS)


def anomaly_order() -> list:
    """Newest first, then reading_id, then the larger value (nulls last)."""
    return [F.col("reading_timestamp").desc(), F.col("reading_id").asc(),
            F.col("consumption_value").desc_nulls_last()]


def latest_anomalies(d: MeterData, limit: int = 100) -> DataFrame:
    """The newest anomalous readings of context meters, up to ``limit`` (1-500)."""
    out = top_positions(views.anomaly_summary(d), anomaly_order(), _check_limit(limit, MAX_ANOMALIES))
    return out.select("position", *views.ANOMALY_COLUMNS)


EVENT_COLUMNS = ["event_id", "meter_id", "date_key", "event_type", "severity", "description",
                 "detected_at"]


def list_quality_events(d: MeterData, limit: int = 250) -> DataFrame:
    """Newest events first, then severity as text descending, up to ``limit`` (1-1000)."""
    order = [F.col("detected_at").desc(), F.col("severity").desc(), F.col("event_id").asc()]
    out = top_positions(d.events, order, _check_limit(limit, MAX_EVENTS))
    return out.select("position", *EVENT_COLUMNS)


def events_by_severity(d: MeterData, limit: int = 250, offset: int = 0) -> DataFrame:
    """Events ranked Critical, High, Medium, Low, Info, newest first, one page."""
    if offset < 0:
        raise ValueError("offset must be at least 0")
    order = [severity_rank().asc(), F.col("detected_at").desc(), F.col("event_id").asc()]
    events, skipped, limit = d.events, 0, _check_limit(limit, MAX_EVENTS)
    if d.events_table is not None:
        events, skipped = _severities_of_page(events, limit, offset)
    out = top_positions(events, order, limit, offset - skipped)
    return out.select((F.col("position") + skipped).cast("int").alias("position"), *EVENT_COLUMNS)


def _severities_of_page(events: DataFrame, limit: int, offset: int) -> tuple[DataFrame, int]:
    """The events of the severities that a page lies in, and how many rank before these.

    The counts read one column.  A stored log is sorted by rule, and so mostly by severity, which
    lets the scan skip the rest.
    """
    counts = events.groupBy("severity", severity_rank().alias("rank")).count().orderBy("rank").collect()
    skipped, seen, wanted, rank = 0, 0, [], None
    for r in counts:
        if seen <= offset and r["rank"] != rank:  # severities without a rank of their own stay together
            skipped, wanted = seen, []
        if seen < offset + limit or r["rank"] == rank:
            wanted.append(r["severity"])
        seen, rank = seen + r["count"], r["rank"]
    known = [s for s in wanted if s is not None]
    return events.where(F.col("severity").isin(known) | (F.col("severity").isNull() if None in wanted else F.lit(False))), skipped


def monthly_trend(d: MeterData) -> DataFrame:
    """Monthly view rows without customer_type, not regrouped, in trend order."""
    return views.monthly_consumption(d).select(
        "year", "month", "region_name", "meter_type", "total_consumption",
        "avg_daily_consumption").orderBy("year", "month", "region_name", "meter_type")


def critical_meters(d: MeterData) -> DataFrame:
    """Critical meters, lowest score first, then the stalest; all of them."""
    rows = views.meter_health_view(d).filter(F.col("health_status") == "Critical")
    order = [F.col("health_score").asc(), F.col("data_freshness_hours").desc(),
             F.col("meter_id").asc()]
    return top_positions(rows, order).select("position", *views.HEALTH_VIEW_COLUMNS)


def region_quality_ranking(d: MeterData) -> DataFrame:
    """Regions worst first: missing percentage (nulls first), then anomalies."""
    order = [F.col("missing_reading_percentage").desc_nulls_first(),
             F.col("anomaly_count").desc(), F.col("region_name").asc()]
    return top_positions(views.region_data_quality(d), order).select("position", *REGION_COLUMNS)


def anomaly_filters(rows: DataFrame, from_date=None, to_date=None, region_name=None,
                    meter_type=None, customer_type=None, anomaly_reason=None) -> DataFrame:
    """Filters on anomaly rows; dates apply to the date of reading_timestamp, inclusive."""
    if _given(from_date):
        rows = rows.filter(F.col("reading_timestamp") >= ntz(dt.datetime.combine(_date(from_date), dt.time())))
    if _given(to_date):
        rows = rows.filter(F.col("reading_timestamp") < ntz(dt.datetime.combine(_date(to_date) + dt.timedelta(days=1), dt.time())))
    for column, value in (("region_name", region_name), ("meter_type", meter_type),
                          ("customer_type", customer_type), ("anomaly_reason", anomaly_reason)):
        if _given(value):
            rows = rows.filter(F.col(column) == value)
    return rows


def _date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def search_anomalies(d: MeterData, from_date=None, to_date=None, region_name=None,
                     meter_type=None, customer_type=None, anomaly_reason=None,
                     limit: int = 100, offset: int = 0) -> DataFrame:
    """Anomalies under the given filters, newest first, one page with absolute positions."""
    if offset < 0:
        raise ValueError("offset must be at least 0")
    rows = anomaly_filters(views.anomaly_summary(d), from_date, to_date, region_name,
                           meter_type, customer_type, anomaly_reason)
    out = top_positions(rows, anomaly_order(), _check_limit(limit), offset)
    return out.select("position", *views.ANOMALY_COLUMNS)



# SQL statements of the lookups over the raw tables, default parameters.
def _sql():
    from meterlake.operators.events import EVENTS_CTE_SQL
    v = views
    hv = f"({v.METER_HEALTH_VIEW_SQL})"
    an = f"({v.ANOMALY_SUMMARY_SQL})"
    cols = ", ".join(views.HEALTH_VIEW_COLUMNS)
    acols = ", ".join(views.ANOMALY_COLUMNS)
    ecols = ", ".join(EVENT_COLUMNS)
    rcols = ", ".join(REGION_COLUMNS)
    meter_order = "health_score ASC NULLS LAST, meter_id"
    anomaly_order = "reading_timestamp DESC, reading_id ASC, consumption_value DESC NULLS LAST"
    sev = ("CASE severity WHEN 'Critical' THEN 0 WHEN 'High' THEN 1 WHEN 'Medium' THEN 2 "
           "WHEN 'Low' THEN 3 WHEN 'Info' THEN 4 ELSE 5 END")
    out = {
        "kpi_summary": f"""SELECT total_consumption, active_meters,
            coalesce(reading_success_rate, CAST(0 AS DECIMAL(5,2))) AS reading_success_rate,
            coalesce(missing_reading_percentage, CAST(0 AS DECIMAL(5,2))) AS missing_reading_percentage,
            anomaly_count, critical_meter_count, latest_reading_timestamp FROM ({v.EXECUTIVE_KPIS_SQL}) k""",
        "list_meters": f"""SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY {meter_order}) AS INTEGER) AS position,
            {cols} FROM {hv} x) WHERE position <= 250""",
        "page_meters": f"""SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY {meter_order}) AS INTEGER) AS position,
            {cols} FROM {hv} x) WHERE position <= 250""",
        "latest_anomalies": f"""SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY {anomaly_order}) AS INTEGER)
            AS position, {acols} FROM {an} x) WHERE position <= 100""",
        "search_anomalies": f"""SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY {anomaly_order}) AS INTEGER)
            AS position, {acols} FROM {an} x) WHERE position <= 100""",
        "list_quality_events": EVENTS_CTE_SQL + f""" SELECT * FROM (SELECT CAST(row_number() OVER
            (ORDER BY detected_at DESC, severity DESC, event_id) AS INTEGER) AS position, {ecols}
            FROM events) WHERE position <= 250""",
        "events_by_severity": EVENTS_CTE_SQL + f""" SELECT * FROM (SELECT CAST(row_number() OVER
            (ORDER BY {sev}, detected_at DESC, event_id) AS INTEGER) AS position, {ecols}
            FROM events) WHERE position <= 250""",
        "monthly_trend": f"""SELECT year, month, region_name, meter_type, total_consumption, avg_daily_consumption
            FROM ({v.MONTHLY_CONSUMPTION_SQL}) m""",
        "critical_meters": f"""SELECT CAST(row_number() OVER (ORDER BY health_score, data_freshness_hours DESC,
            meter_id) AS INTEGER) AS position, {cols} FROM {hv} x WHERE health_status = 'Critical'""",
        "region_quality_ranking": f"""SELECT CAST(row_number() OVER (ORDER BY missing_reading_percentage DESC NULLS FIRST,
            anomaly_count DESC, region_name) AS INTEGER) AS position, {rcols}
            FROM ({v.REGION_DATA_QUALITY_SQL}) r""",
        "region_quality": views._with("cleaned", "health", "ctx") + f"""
            , per_meter AS (
              SELECT x.region_name, x.meter_id, x.status, h.health_score, h.health_status,
                     (SELECT count(*) FROM cleaned r WHERE r.meter_id = x.meter_id) AS n,
                     (SELECT count(*) FROM cleaned r WHERE r.meter_id = x.meter_id AND r.is_missing) AS m,
                     (SELECT count(*) FROM cleaned r WHERE r.meter_id = x.meter_id AND r.is_anomaly) AS a
              FROM ctx x LEFT JOIN health h ON h.meter_id = x.meter_id),
            g AS (
              SELECT region_name, count(DISTINCT meter_id) AS total_meters,
                     count(DISTINCT meter_id) FILTER (WHERE status = 'Active') AS active_meters,
                     sum(n) AS n, sum(m) AS m, sum(a) AS anomaly_count,
                     sum(CAST(health_score * 100 AS BIGINT)) AS sw, count(health_score) AS w,
                     count(DISTINCT meter_id) FILTER (WHERE health_status = 'Critical') AS critical_meter_count
              FROM per_meter GROUP BY region_name)
            SELECT CAST(row_number() OVER (ORDER BY region_name) AS INTEGER) AS position, region_name,
                   total_meters, active_meters,
                   CASE WHEN n = 0 THEN CAST(0 AS DECIMAL(5,2)) ELSE {v.PCT_SQL.format(n="m", d="n")} END
                     AS missing_reading_percentage,
                   CAST(anomaly_count AS BIGINT) AS anomaly_count,
                   CASE WHEN w = 0 THEN NULL ELSE CAST(CAST((2 * sw + w) // (2 * w) AS DOUBLE) / 100 AS DECIMAL(5,2)) END
                     AS avg_health_score, critical_meter_count
            FROM g""",
        "meter_detail": views._with("cleaned", "health", "ctx") + f"""
            , view AS (SELECT x.meter_id, x.customer_id, x.region_name, x.meter_type, x.status, h.health_status,
                        h.health_score, h.missing_reading_count_30d, h.anomaly_count_30d, h.data_freshness_hours,
                        x.customer_type
                       FROM ctx x LEFT JOIN health h ON x.meter_id = h.meter_id),
            latest AS (SELECT meter_id, reading_timestamp, consumption_value FROM (
                SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY reading_timestamp DESC,
                  ingestion_timestamp DESC, reading_id DESC, consumption_value DESC NULLS LAST) AS rn
                FROM cleaned WHERE NOT is_missing) WHERE rn = 1),
            totals AS (SELECT meter_id, sum(consumption_value) FILTER (WHERE NOT is_missing) AS total,
                         count(*) AS n, count(*) FILTER (WHERE NOT is_missing) AS valid
                       FROM cleaned GROUP BY meter_id)
            SELECT v.*, l.reading_timestamp AS latest_reading_timestamp,
                   l.consumption_value AS latest_consumption_value,
                   CAST(coalesce(t.total, 0) AS DECIMAL(18,3)) AS total_consumption,
                   coalesce(t.n, 0) AS reading_count, coalesce(t.valid, 0) AS valid_reading_count
            FROM view v LEFT JOIN latest l ON l.meter_id = v.meter_id LEFT JOIN totals t ON t.meter_id = v.meter_id""",
    }
    return out


_LOOKUP_SQL = _sql()
KPI_SUMMARY_SQL = _LOOKUP_SQL["kpi_summary"]
LIST_METERS_SQL = _LOOKUP_SQL["list_meters"]
PAGE_METERS_SQL = _LOOKUP_SQL["page_meters"]
LATEST_ANOMALIES_SQL = _LOOKUP_SQL["latest_anomalies"]
SEARCH_ANOMALIES_SQL = _LOOKUP_SQL["search_anomalies"]
LIST_QUALITY_EVENTS_SQL = _LOOKUP_SQL["list_quality_events"]
EVENTS_BY_SEVERITY_SQL = _LOOKUP_SQL["events_by_severity"]
MONTHLY_TREND_SQL = _LOOKUP_SQL["monthly_trend"]
CRITICAL_METERS_SQL = _LOOKUP_SQL["critical_meters"]
REGION_QUALITY_RANKING_SQL = _LOOKUP_SQL["region_quality_ranking"]
REGION_QUALITY_SQL = _LOOKUP_SQL["region_quality"]
METER_DETAIL_SQL = _LOOKUP_SQL["meter_detail"]
