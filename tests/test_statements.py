"""Each report against the SQL statement of its result, run by DuckDB on the same tables."""

import decimal

import duckdb
import pytest

from meterlake.operators import accounting, analytics, checks, cleaning, conform, events, expected, health, lookups, measures, shifts, views
from meterlake.plans import checked_load, jobs, statements, upsert
from meterlake.streaming import readings as streams

STATEMENTS = {
    "clean_readings": cleaning.CLEAN_READINGS_SQL,
    "duplicate_readings": cleaning.DUPLICATE_READINGS_SQL,
    "negative_readings": cleaning.NEGATIVE_READINGS_SQL,
    "delayed_readings": cleaning.DELAYED_READINGS_SQL,
    "duplicate_resolution": cleaning.DUPLICATE_RESOLUTION_SQL,
    "orphan_reading_quarantine": cleaning.ORPHAN_READING_QUARANTINE_SQL,
    "meter_health_snapshot": health.METER_HEALTH_SNAPSHOT_SQL,
    "health_score_drivers": health.HEALTH_SCORE_DRIVERS_SQL,
    "region_health_trend": health.REGION_HEALTH_TREND_SQL,
    "detector_agreement": analytics.DETECTOR_AGREEMENT_SQL,
    "health_history": health.HEALTH_HISTORY_SQL,
    "health_transitions": health.HEALTH_TRANSITIONS_SQL,
    "quality_event_log": events.QUALITY_EVENT_LOG_SQL,
    "event_type_summary": events.EVENT_TYPE_SUMMARY_SQL,
    "executive_kpis": views.EXECUTIVE_KPIS_SQL,
    "daily_consumption": views.DAILY_CONSUMPTION_SQL,
    "monthly_consumption": views.MONTHLY_CONSUMPTION_SQL,
    "meter_health_view": views.METER_HEALTH_VIEW_SQL,
    "region_data_quality": views.REGION_DATA_QUALITY_SQL,
    "anomaly_summary": views.ANOMALY_SUMMARY_SQL,
    "kpi_summary": lookups.KPI_SUMMARY_SQL,
    "list_meters": lookups.LIST_METERS_SQL,
    "page_meters": lookups.PAGE_METERS_SQL,
    "meter_detail": lookups.METER_DETAIL_SQL,
    "region_quality": lookups.REGION_QUALITY_SQL,
    "latest_anomalies": lookups.LATEST_ANOMALIES_SQL,
    "search_anomalies": lookups.SEARCH_ANOMALIES_SQL,
    "list_quality_events": lookups.LIST_QUALITY_EVENTS_SQL,
    "events_by_severity": lookups.EVENTS_BY_SEVERITY_SQL,
    "monthly_trend": lookups.MONTHLY_TREND_SQL,
    "critical_meters": lookups.CRITICAL_METERS_SQL,
    "region_quality_ranking": lookups.REGION_QUALITY_RANKING_SQL,
    "consumption_time_series": measures.CONSUMPTION_TIME_SERIES_SQL,
    "anomalies_over_time": measures.ANOMALIES_OVER_TIME_SQL,
    "consumption_breakdown": measures.CONSUMPTION_BREAKDOWN_SQL,
    "top_consumers": measures.TOP_CONSUMERS_SQL,
    "issues_by_region": measures.ISSUES_BY_REGION_SQL,
    "health_distribution": measures.HEALTH_DISTRIBUTION_SQL,
    "abnormal_meters": measures.ABNORMAL_METERS_SQL,
    "spikes_by_meter_type": measures.SPIKES_BY_METER_TYPE_SQL,
    "kpi_cards": measures.KPI_CARDS_SQL,
    "measure_slice": measures.MEASURE_SLICE_SQL,
    "monthly_measures": measures.MONTHLY_MEASURES_SQL,
    "segment_measures": measures.SEGMENT_MEASURES_SQL,
    "batch_validation": checks.BATCH_VALIDATION_SQL,
    "validation_report": checks.VALIDATION_REPORT_SQL,
    "dataset_summary": checks.DATASET_SUMMARY_SQL,
    "validation_digest": checks.VALIDATION_DIGEST_SQL,
    "expected_reading_grid": expected.EXPECTED_READING_GRID_SQL,
    "meter_completeness": expected.METER_COMPLETENESS_SQL,
    "silent_meter_runs": expected.SILENT_METER_RUNS_SQL,
    "expected_consumption": expected.EXPECTED_CONSUMPTION_SQL,
    "seasonal_factors": expected.SEASONAL_FACTORS_SQL,
    "late_arrival_profile": analytics.LATE_ARRIVAL_PROFILE_SQL,
    "region_quality_monthly": analytics.REGION_QUALITY_MONTHLY_SQL,
    "rolling_baseline_anomalies": analytics.ROLLING_BASELINE_ANOMALIES_SQL,
    "spike_rule_detection": analytics.SPIKE_RULE_DETECTION_SQL,
    "gap_filled_consumption": accounting.GAP_FILLED_CONSUMPTION_SQL,
    "consumption_reconciliation": accounting.CONSUMPTION_RECONCILIATION_SQL,
    "month_close_restatement": accounting.MONTH_CLOSE_RESTATEMENT_SQL,
    "peer_usage_benchmark": accounting.PEER_USAGE_BENCHMARK_SQL,
    "meter_incidents": events.METER_INCIDENTS_SQL,
    "usage_level_shifts": shifts.USAGE_LEVEL_SHIFTS_SQL,
    "conform_dimensions": conform.CONFORM_DIMENSIONS_SQL,
    "checked_warehouse_load": checked_load.CHECKED_WAREHOUSE_LOAD_SQL,
    "customer_statements": statements.CUSTOMER_STATEMENTS_SQL,
    "raw_reading_ingest": cleaning.CLEAN_READINGS_SQL,
    "incremental_reading_upsert": upsert.INCREMENTAL_READING_UPSERT_SQL,
    "incremental_report_tables": upsert.INCREMENTAL_REPORT_TABLES_SQL,
    "stream_daily_consumption": streams.STREAM_DAILY_CONSUMPTION_SQL,
    "stream_meter_freshness": streams.STREAM_METER_FRESHNESS_SQL,
    "stream_dedup_readings": streams.STREAM_DEDUP_READINGS_SQL,
    "stream_quality_events": streams.STREAM_QUALITY_EVENTS_SQL,
}
TABLES = ["dim_region", "dim_customer", "dim_meter", "fact_meter_reading", "usage_profile"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(rows):
    return sorted(repr(tuple(_norm(x) for x in r)) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_report_matches_statement(spark, folder, duck, name):
    got = getattr(jobs, name)(spark, folder).collect()
    want = duck.execute(STATEMENTS[name]).fetchall()
    assert _rows(got) == _rows(want)
