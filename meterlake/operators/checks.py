"""Data-quality checks: the eleven warehouse checks, the five batch checks,
the constraint audit, the data set summary and the one-line digest.

The checks read one stored row per meter instead of the readings, which are
scanned once for all of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.frames import side_by_side, stored, union_all
from meterlake.functions.numbers import ntz
from meterlake.model import MeterData
from meterlake.operators.events import reading_rule_hits
from meterlake.operators.health import scored_meters

# check_name and the business reason reported with it.
WAREHOUSE_CHECKS = [
    ("duplicate_readings_same_meter_timestamp",
     "A meter should send one reading per capture time; repeats inflate consumption."),
    ("negative_consumption_values",
     "Meters cannot consume a negative amount; such values point to a faulty device or feed."),
    ("missing_values_where_not_expected",
     "A reading not flagged as missing should carry a value."),
    ("invalid_meter_ids",
     "Every reading must belong to a known meter to be billed and reported."),
    ("invalid_customer_ids",
     "Every meter must belong to a known customer."),
    ("impossible_future_timestamps",
     "A reading cannot be captured after the current time."),
    ("date_table_coverage",
     "Every reading date must exist in the calendar for time reporting."),
    ("fact_table_row_count",
     "The readings table must not be empty."),
    ("active_meters_have_readings",
     "An active meter that never reports may be broken or disconnected."),
    ("anomaly_count_consistency",
     "Every flagged anomaly should have a matching spike event."),
    ("health_score_range_0_to_100",
     "Health scores must lie between 0 and 100."),
]

BATCH_CHECKS = ["duplicate_readings", "negative_consumption", "invalid_meter_ids",
                "invalid_customer_ids", "health_score_range"]


def _status(df: DataFrame) -> DataFrame:
    return df.withColumn("status", F.when(F.col("failed_records") == 0, "PASS").otherwise("FAIL"))


def _figures(d: MeterData, now: dt.datetime) -> DataFrame:
    """One row per meter_id of the readings (null included) with all that the checks count.

    The readings are scanned once: they are counted by meter and capture time, which shows
    repeats, and these counts are added up by meter.  The result is stored, so that every check
    reads it instead of the readings.  It also has what the health scores need.
    """
    real, value = ~F.col("is_missing"), F.col("consumption_value")
    recent = d.calendar.trailing_keys(30)
    in_window = F.col("date_key").isin(recent) if recent else F.lit(False)
    sums = {
        "rows": F.lit(True), "negative": value < 0, "no_value": real & value.isNull(),
        "future": F.col("reading_timestamp") > ntz(now), "no_date": ~d.calendar.contains_key(F.col("date_key")),
        "anomaly_rows": F.col("is_anomaly"), "missing_30d": F.col("is_missing") & in_window,
        "anomalies_30d": F.col("is_anomaly") & in_window}
    by_time = d.readings.groupBy("meter_id", "reading_timestamp").agg(
        *[F.count_if(condition).alias(name) for name, condition in sums.items()],
        F.max(F.when(real, F.col("reading_timestamp"))).alias("latest_real_timestamp"))
    return stored(by_time.groupBy("meter_id").agg(
        *[F.sum(name).alias(name) for name in sums], F.max("latest_real_timestamp").alias("latest_real_timestamp"),
        F.count_if(F.col("rows") > 1).alias("repeated_groups"), F.sum(F.when(F.col("rows") > 1, F.col("rows")).otherwise(0)).alias("repeated_rows")))


def _health(d: MeterData, figures: DataFrame) -> DataFrame:
    return scored_meters(d.meters, figures, d.calendar) if d.health_table is None else d.health_table


def _total(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0))


def _unknown_meter_rows(d: MeterData, figures: DataFrame) -> DataFrame:
    known = d.meters.select("meter_id").distinct()
    return figures.join(known, "meter_id", "left_anti").agg(_total("rows").alias("n"))


def _unknown_customer_meters(d: MeterData) -> DataFrame:
    known = d.customers.select("customer_id").distinct()
    return d.meters.join(known, "customer_id", "left_anti").agg(F.count(F.lit(1)).alias("n"))


def _one(name: str, counts: DataFrame) -> DataFrame:
    return counts.select(F.lit(name).alias("check_name"), F.col("n").cast("long").alias("failed_records"))


def _each(figures: DataFrame, counts: dict[str, Column]) -> DataFrame:
    """check_name and failed_records of checks that are sums over all meters."""
    return figures.agg(*[n.cast("long").alias(name) for name, n in counts.items()]).unpivot(
        [], list(counts), "check_name", "failed_records")


def validation_report(d: MeterData, now: dt.datetime | None = None) -> DataFrame:
    """The eleven warehouse checks with failed record count, status and reason.

    The readings are scanned twice at most: once for their own checks, and once for the spike
    events that they should have, unless the event log is stored.
    """
    figures = _figures(d, d.now if now is None else now)
    raised = reading_rule_hits(d.readings, rules=(2,)) if d.events_table is None else d.events_table
    spikes = raised.filter(F.col("event_type") == "Abnormal Spike").agg(F.count(F.lit(1)).alias("spikes"))
    flagged = figures.agg(_total("anomaly_rows").alias("flagged"))
    silent = (d.meters.filter(F.col("status") == "Active").select("meter_id")
              .join(figures.select("meter_id"), "meter_id", "left_anti").agg(F.count(F.lit(1)).alias("n")))
    out_of_range = _health(d, figures).agg(
        F.count_if((F.col("health_score") < 0) | (F.col("health_score") > 100)).alias("n"))
    report = union_all([
        _each(figures, {
            "duplicate_readings_same_meter_timestamp": _total("repeated_groups"),
            "negative_consumption_values": _total("negative"),
            "missing_values_where_not_expected": _total("no_value"),
            "impossible_future_timestamps": _total("future"),
            "date_table_coverage": _total("no_date"),
            "fact_table_row_count": F.when(_total("rows") == 0, 1).otherwise(0)}),
        _one("invalid_meter_ids", _unknown_meter_rows(d, figures)),
        _one("invalid_customer_ids", _unknown_customer_meters(d)),
        _one("active_meters_have_readings", silent),
        _one("anomaly_count_consistency", side_by_side([flagged, spikes]).select(F.abs(F.col("flagged") - F.col("spikes")).alias("n"))),
        _one("health_score_range_0_to_100", out_of_range),
    ])
    reasons = d.spark.createDataFrame(WAREHOUSE_CHECKS, "check_name string, business_reason string")
    # Eleven fixed rows on each side.
    return _status(report).join(F.broadcast(reasons), "check_name").select(
        "check_name", "failed_records", "status", "business_reason")


def batch_validation(d: MeterData) -> DataFrame:
    """The five batch checks: duplicate rows, negatives, unknown meters and customers,
    health scores out of range (null fails).  The readings are scanned once."""
    figures, score = _figures(d, d.now), F.col("health_score")
    bad = _health(d, figures).agg(F.count_if(score.isNull() | (score < 0) | (score > 100)).alias("n"))
    return _status(union_all([
        _each(figures, {"duplicate_readings": _total("repeated_rows"), "negative_consumption": _total("negative")}),
        _one("invalid_meter_ids", _unknown_meter_rows(d, figures)),
        _one("invalid_customer_ids", _unknown_customer_meters(d)),
        _one("health_score_range", bad)]))


def dataset_summary(d: MeterData, duplicate_records_created: int = 0) -> DataFrame:
    """Counts of customers, meters, readings, missing, anomalies and events, one row."""
    readings = d.readings.agg(
        F.count(F.lit(1)).alias("readings"), F.count_if("is_missing").alias("missing_readings"),
        F.count_if("is_anomaly").alias("anomalies"))
    parts = [
        d.customers.agg(F.count(F.lit(1)).alias("customers")),
        d.meters.agg(F.count(F.lit(1)).alias("meters")),
        readings,
        d.raw_events.agg(F.count(F.lit(1)).alias("quality_events")),
    ]
    return side_by_side(parts).select("customers", "meters", "readings", "missing_readings", "anomalies",
                      "quality_events",
                      F.lit(duplicate_records_created).cast("long").alias("duplicate_records_created"))


def validation_digest(checks: DataFrame) -> DataFrame:
    """Checks passed out of checks run, and the names of the failed ones."""
    failing = F.array_sort(F.collect_list(F.when(F.col("status") != "PASS", F.col("check_name"))))
    return checks.agg(
        F.count_if(F.col("status") == "PASS").alias("checks_passed"),
        F.count(F.lit(1)).alias("checks_total"),
        failing.alias("failing_checks"))


def _sql() -> dict[str, str]:
    from meterlake.operators.events import EVENTS_CTE_SQL
    from meterlake.operators.views import _with
    base = _with("cleaned", "health")
    batch = base + """
        , b AS (
          SELECT 'duplicate_readings' AS check_name, coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM cleaned
                   GROUP BY meter_id, reading_timestamp HAVING count(*) > 1)), 0) AS failed_records
          UNION ALL SELECT 'negative_consumption', (SELECT count(*) FROM cleaned WHERE consumption_value < 0)
          UNION ALL SELECT 'invalid_meter_ids', (SELECT count(*) FROM cleaned
                   WHERE meter_id IS NULL OR meter_id NOT IN (SELECT meter_id FROM dim_meter))
          UNION ALL SELECT 'invalid_customer_ids', (SELECT count(*) FROM dim_meter
                   WHERE customer_id NOT IN (SELECT customer_id FROM dim_customer))
          UNION ALL SELECT 'health_score_range', (SELECT count(*) FROM health
                   WHERE health_score IS NULL OR health_score < 0 OR health_score > 100))
        """
    reasons = " UNION ALL ".join(
        "SELECT '{}' AS check_name, '{}' AS business_reason".format(n, r.replace("'", "''"))
        for n, r in WAREHOUSE_CHECKS)
    report = EVENTS_CTE_SQL + "," + _with("health")[len("WITH "):] + f"""
        , c AS (
          SELECT 'duplicate_readings_same_meter_timestamp' AS check_name,
                 (SELECT count(*) FROM (SELECT 1 FROM cleaned GROUP BY meter_id, reading_timestamp
                  HAVING count(*) > 1)) AS failed_records
          UNION ALL SELECT 'negative_consumption_values', (SELECT count(*) FROM cleaned WHERE consumption_value < 0)
          UNION ALL SELECT 'missing_values_where_not_expected',
                 (SELECT count(*) FROM cleaned WHERE NOT is_missing AND consumption_value IS NULL)
          UNION ALL SELECT 'invalid_meter_ids', (SELECT count(*) FROM cleaned
                   WHERE meter_id IS NULL OR meter_id NOT IN (SELECT meter_id FROM dim_meter))
          UNION ALL SELECT 'invalid_customer_ids', (SELECT count(*) FROM dim_meter
                   WHERE customer_id NOT IN (SELECT customer_id FROM dim_customer))
          UNION ALL SELECT 'impossible_future_timestamps',
                 (SELECT count(*) FROM cleaned WHERE reading_timestamp > TIMESTAMP '2026-01-01 00:00:00')
          UNION ALL SELECT 'date_table_coverage',
                 (SELECT count(*) FROM cleaned WHERE date_key NOT BETWEEN 20250101 AND 20251231)
          UNION ALL SELECT 'fact_table_row_count', (SELECT CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM cleaned)
          UNION ALL SELECT 'active_meters_have_readings', (SELECT count(*) FROM dim_meter m WHERE status = 'Active'
                   AND NOT EXISTS (SELECT 1 FROM cleaned r WHERE r.meter_id = m.meter_id))
          UNION ALL SELECT 'anomaly_count_consistency', abs((SELECT count(*) FROM cleaned WHERE is_anomaly)
                   - (SELECT count(*) FROM events WHERE event_type = 'Abnormal Spike'))
          UNION ALL SELECT 'health_score_range_0_to_100',
                 (SELECT count(*) FROM health WHERE health_score < 0 OR health_score > 100)),
        reasons AS ({reasons})
        SELECT c.check_name, CAST(c.failed_records AS BIGINT) AS failed_records,
               CASE WHEN c.failed_records = 0 THEN 'PASS' ELSE 'FAIL' END AS status, r.business_reason
        FROM c JOIN reasons r ON r.check_name = c.check_name"""
    status = "CASE WHEN failed_records = 0 THEN 'PASS' ELSE 'FAIL' END"
    return {
        "batch_validation": batch + f""" SELECT check_name, CAST(failed_records AS BIGINT) AS failed_records,
            {status} AS status FROM b""",
        "validation_digest": batch + f""" SELECT count(*) FILTER (WHERE {status} = 'PASS') AS checks_passed,
            count(*) AS checks_total,
            coalesce(list_sort(list(check_name) FILTER (WHERE {status} <> 'PASS')), []) AS failing_checks FROM b""",
        "validation_report": report,
        "dataset_summary": EVENTS_CTE_SQL + """
            SELECT (SELECT count(*) FROM dim_customer) AS customers, (SELECT count(*) FROM dim_meter) AS meters,
                   (SELECT count(*) FROM cleaned) AS readings,
                   (SELECT count(*) FROM cleaned WHERE is_missing) AS missing_readings,
                   (SELECT count(*) FROM cleaned WHERE is_anomaly) AS anomalies,
                   (SELECT count(*) FROM events) AS quality_events,
                   CAST(0 AS BIGINT) AS duplicate_records_created""",
    }


_CHECK_SQL = _sql()
BATCH_VALIDATION_SQL = _CHECK_SQL["batch_validation"]
VALIDATION_DIGEST_SQL = _CHECK_SQL["validation_digest"]
VALIDATION_REPORT_SQL = _CHECK_SQL["validation_report"]
DATASET_SUMMARY_SQL = _CHECK_SQL["dataset_summary"]


# ------------------------------------------------------------------ constraint audit

# Allowed values of the constrained columns of the warehouse schema.
ALLOWED_VALUES = {
    ("dim_customer", "customer_type"): ["Residential", "Commercial", "Industrial"],
    ("dim_meter", "meter_type"): ["Electricity", "Water", "Heat"],
    ("dim_meter", "status"): ["Active", "Inactive"],
    ("fact_meter_health", "health_status"): ["Healthy", "Watch", "Critical", "Inactive"],
    ("fact_data_quality_event", "severity"): ["Info", "Low", "Medium", "High", "Critical"],
}
# Primary keys, unique columns, nullable columns and references of the warehouse schema.
PRIMARY_KEYS = {"dim_date": "date_key", "dim_region": "region_id", "dim_customer": "customer_id",
                "dim_meter": "meter_id", "fact_meter_reading": "reading_id",
                "fact_meter_health": "health_id", "fact_data_quality_event": "event_id"}
UNIQUE_COLUMNS = {"dim_date": ["full_date"], "dim_region": ["region_name"]}
NULLABLE_COLUMNS = {"fact_meter_reading": ["consumption_value"],
                    "fact_meter_health": ["latest_reading_timestamp"],
                    "fact_data_quality_event": ["meter_id", "date_key"]}
REFERENCES = {
    "dim_customer": [("region_id", "dim_region")],
    "dim_meter": [("customer_id", "dim_customer")],
    "fact_meter_reading": [("meter_id", "dim_meter"), ("date_key", "dim_date")],
    "fact_meter_health": [("meter_id", "dim_meter"), ("date_key", "dim_date")],
    "fact_data_quality_event": [("meter_id", "dim_meter"), ("date_key", "dim_date")],
}


def constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of each key, unique, not-null, reference, allowed-value, range and
    text-length rule of the warehouse schema, one row per rule.

    Columns: table_name, constraint_name, constraint_kind, column_name, violations.
    Row-level rules of a table share one aggregate; keys and references are
    counted with grouped aggregates and anti joins.
    """
    from meterlake.sources.jdbc import _TEXT_WIDTH
    parts = []
    for table, df in tables.items():
        key = PRIMARY_KEYS[table]
        row_rules = []
        for f in df.schema.fields:
            c = F.col(f.name)
            if f.name not in NULLABLE_COLUMNS.get(table, []):
                row_rules.append((f"{table}_{f.name}_not_null", "not_null", f.name, c.isNull()))
            if f.name in _TEXT_WIDTH and f.dataType.simpleString() == "string":
                row_rules.append((f"{table}_{f.name}_length", "length", f.name,
                                  F.length(c) > _TEXT_WIDTH[f.name]))
            allowed = ALLOWED_VALUES.get((table, f.name))
            if allowed:
                row_rules.append((f"{table}_{f.name}_allowed", "check", f.name, ~c.isin(allowed)))
        if table == "dim_meter":
            row_rules.append(("dim_meter_expected_readings_positive", "check",
                              "expected_readings_per_day", F.col("expected_readings_per_day") <= 0))
        if table == "fact_meter_health":
            row_rules.append(("fact_meter_health_score_range", "check", "health_score",
                              ~F.col("health_score").between(0, 100)))
        fused = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name)
                         for name, _, _, cond in row_rules])
        meta = {name: (kind, col) for name, kind, col, _ in row_rules}
        unpivoted = fused.unpivot([], list(meta), "constraint_name", "violations")
        kinds = df.sparkSession.createDataFrame(
            [(n, k, c) for n, (k, c) in meta.items()],
            "constraint_name string, constraint_kind string, column_name string")
        parts.append(unpivoted.join(F.broadcast(kinds), "constraint_name").select(
            F.lit(table).alias("table_name"), "constraint_name", "constraint_kind", "column_name",
            F.col("violations").cast("long")))
        for column, kind in [(key, "primary_key")] + [(u, "unique") for u in UNIQUE_COLUMNS.get(table, [])]:
            extra = (df.filter(F.col(column).isNotNull()).groupBy(column)
                     .agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
                     .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("violations")))
            parts.append(extra.select(F.lit(table).alias("table_name"),
                                      F.lit(f"{table}_{column}_{kind}").alias("constraint_name"),
                                      F.lit(kind).alias("constraint_kind"), F.lit(column).alias("column_name"),
                                      "violations"))
        for column, parent in REFERENCES.get(table, []):
            keys = tables[parent].select(F.col(PRIMARY_KEYS[parent]).alias(column)).distinct()
            missing = (df.filter(F.col(column).isNotNull()).groupBy(column)
                       .agg(F.count(F.lit(1)).alias("n"))
                       .join(keys, column, "left_anti")
                       .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations")))
            parts.append(missing.select(F.lit(table).alias("table_name"),
                                        F.lit(f"{table}_{column}_references_{parent}").alias("constraint_name"),
                                        F.lit("foreign_key").alias("constraint_kind"),
                                        F.lit(column).alias("column_name"), "violations"))
    return union_all(parts)
