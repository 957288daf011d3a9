"""Named jobs over a folder of raw tables.

Each job takes a session and the folder holding the raw Parquet tables
(dim_region, dim_customer, dim_meter, fact_meter_reading, usage_profile),
runs with the default parameters (the 2025 calendar, clock 2026-01-01) and
returns its result as a DataFrame.  Jobs that write first write below the
session's shared folder and return what they read back.  Exports and loads get a new folder for
each run; tables that a later run replaces or goes on with stay in a folder of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.files import lasting_folder
from meterlake.model import MeterData
from meterlake.operators import (accounting, analytics, checks, cleaning, conform, events, expected, health, learning,
                                 lookups, measures, shifts, views)
from meterlake.plans import checked_load, refresh, statements, upsert
from meterlake.session import run_folder
from meterlake.sources import csv, ingest, published, warehouse
from meterlake.sources.tables import read_raw
from meterlake.streaming import readings as streams

READINGS_FILE = "fact_meter_reading*.parquet"


def _data(spark: SparkSession, folder: str) -> MeterData:
    return MeterData.load(spark, folder)


def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_readings(read_raw(spark, folder, "fact_meter_reading"))


def duplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.duplicate_readings(clean_readings(spark, folder))


def negative_readings(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.negative_readings(clean_readings(spark, folder))


def delayed_readings(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.delayed_readings(clean_readings(spark, folder))


def duplicate_resolution(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.duplicate_resolution(clean_readings(spark, folder))


def meter_health_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The scores, stored in place of those of the run before."""
    name = "fact_meter_health"
    return published.publish({name: _data(spark, folder).health_snapshot}, lasting_folder(spark, name, folder))[name]


def health_history(spark: SparkSession, folder: str) -> DataFrame:
    d = _data(spark, folder)
    return health.health_history(d.meters, d.readings, d.calendar)


def region_health_trend(spark: SparkSession, folder: str) -> DataFrame:
    d = _data(spark, folder)
    return health.region_health_trend(health.health_history(d.meters, d.readings, d.calendar), d.context)


def health_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return health.health_transitions(health_history(spark, folder))


def quality_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """The events, stored in place of those of the run before."""
    name = "fact_data_quality_event"
    return published.publish({name: _data(spark, folder).events}, lasting_folder(spark, name, folder))[name]


def event_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    return events.event_type_summary(_data(spark, folder).raw_events)


def executive_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return views.executive_kpis(_data(spark, folder))


def daily_consumption(spark: SparkSession, folder: str) -> DataFrame:
    return views.daily_consumption(_data(spark, folder))


def monthly_consumption(spark: SparkSession, folder: str) -> DataFrame:
    return views.monthly_consumption(_data(spark, folder))


def meter_health_view(spark: SparkSession, folder: str) -> DataFrame:
    return views.meter_health_view(_data(spark, folder))


def region_data_quality(spark: SparkSession, folder: str) -> DataFrame:
    return views.region_data_quality(_data(spark, folder))


def anomaly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return views.anomaly_summary(_data(spark, folder))


# ------------------------------------------------------------------ lookups

def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.kpi_summary(_data(spark, folder))


def list_meters(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.list_meters(_data(spark, folder))


def page_meters(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.page_meters(_data(spark, folder))


def meter_detail(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.meter_detail(_data(spark, folder))


def region_quality(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.region_quality(_data(spark, folder))


def latest_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.latest_anomalies(_data(spark, folder))


def _with_event_log(spark: SparkSession, folder: str) -> MeterData:
    """The tables with the stored event log; it is made first if no run has done so."""
    d, name = _data(spark, folder), "fact_data_quality_event"
    try:
        d.events_table = published.read_published(spark, lasting_folder(spark, name, folder), name)
    except FileNotFoundError:
        d.events_table = quality_event_log(spark, folder)
    return d


def list_quality_events(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.list_quality_events(_with_event_log(spark, folder))


def events_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.events_by_severity(_with_event_log(spark, folder))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.monthly_trend(_data(spark, folder))


def critical_meters(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.critical_meters(_data(spark, folder))


def region_quality_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.region_quality_ranking(_data(spark, folder))


def search_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.search_anomalies(_data(spark, folder))


# ------------------------------------------------------------------ measures

def consumption_time_series(spark: SparkSession, folder: str) -> DataFrame:
    return measures.consumption_time_series(_data(spark, folder), "day")


def kpi_cards(spark: SparkSession, folder: str) -> DataFrame:
    return measures.kpi_cards(_data(spark, folder))


def monthly_measures(spark: SparkSession, folder: str) -> DataFrame:
    return measures.monthly_measures(_data(spark, folder))


def segment_measures(spark: SparkSession, folder: str) -> DataFrame:
    return measures.segment_measures(_data(spark, folder))


def measure_slice(spark: SparkSession, folder: str) -> DataFrame:
    """All thirteen measures by month and meter type for the second quarter."""
    return measures.measure_slice(_data(spark, folder), None, ["year", "month", "meter_type"],
                                  measures.Slicers(from_date="2025-04-01", to_date="2025-06-30"))


def consumption_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return measures.consumption_breakdown(_data(spark, folder))


def top_consumers(spark: SparkSession, folder: str) -> DataFrame:
    return measures.top_consumers(_data(spark, folder))


def issues_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return measures.issues_by_region(_data(spark, folder))


def health_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return measures.health_distribution(_data(spark, folder))


def anomalies_over_time(spark: SparkSession, folder: str) -> DataFrame:
    return measures.anomalies_over_time(_data(spark, folder), "day")


def abnormal_meters(spark: SparkSession, folder: str) -> DataFrame:
    return measures.abnormal_meters(_data(spark, folder))


def spikes_by_meter_type(spark: SparkSession, folder: str) -> DataFrame:
    return measures.spikes_by_meter_type(_data(spark, folder))


# ------------------------------------------------------------------ checks

def batch_validation(spark: SparkSession, folder: str) -> DataFrame:
    return checks.batch_validation(_data(spark, folder))


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    return checks.validation_report(_data(spark, folder))


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    return checks.dataset_summary(_data(spark, folder))


def validation_digest(spark: SparkSession, folder: str) -> DataFrame:
    return checks.validation_digest(batch_validation(spark, folder))


# ------------------------------------------------------------------ analytics

def expected_reading_grid(spark: SparkSession, folder: str) -> DataFrame:
    return expected.expected_reading_grid(_data(spark, folder))


def meter_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return expected.meter_completeness(_data(spark, folder))


def silent_meter_runs(spark: SparkSession, folder: str) -> DataFrame:
    return expected.silent_meter_runs(_data(spark, folder))


def expected_consumption(spark: SparkSession, folder: str) -> DataFrame:
    return expected.expected_consumption(_data(spark, folder))


def seasonal_factors(spark: SparkSession, folder: str) -> DataFrame:
    return expected.seasonal_factors(_data(spark, folder))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.late_arrival_profile(_data(spark, folder))


def region_quality_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.region_quality_monthly(_data(spark, folder))


def rolling_baseline_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rolling_baseline_anomalies(_data(spark, folder))


def detector_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.detector_agreement(_data(spark, folder))


def health_score_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return health.health_score_drivers(_data(spark, folder).health)


def spike_rule_detection(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.spike_rule_detection(_data(spark, folder))


def meter_baseline_trimmed(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.meter_baseline_trimmed(_data(spark, folder))


def approx_daily_active_meters(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_daily_active_meters(_data(spark, folder))


def approx_consumption_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_consumption_quantiles(_data(spark, folder))


def approx_heavy_meters(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_heavy_meters(read_raw(spark, folder, "fact_meter_reading"))


def unsupervised_reading_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return learning.unsupervised_reading_outliers(_data(spark, folder))


def learned_spike_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return learning.learned_spike_classifier(_data(spark, folder))


# ------------------------------------------------------------------ accounting

def gap_filled_consumption(spark: SparkSession, folder: str) -> DataFrame:
    return accounting.gap_filled_consumption(_data(spark, folder))


def consumption_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return accounting.consumption_reconciliation(_data(spark, folder))


def month_close_restatement(spark: SparkSession, folder: str) -> DataFrame:
    return accounting.month_close_restatement(_data(spark, folder))


def peer_usage_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return accounting.peer_usage_benchmark(_data(spark, folder))


def usage_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return shifts.usage_level_shifts(_data(spark, folder))


def monthly_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return accounting.monthly_demand_forecast(_data(spark, folder))


def meter_incidents(spark: SparkSession, folder: str) -> DataFrame:
    d = _data(spark, folder)
    return events.meter_incidents(d.raw_events, d.calendar)


# ------------------------------------------------------------------ sinks and whole runs
# These write below the session's shared folder (spark.checkpoint.dir), one
# fresh folder per run, and return what they read back.

def orphan_reading_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "quarantine")
    return refresh.quarantine_orphans(_data(spark, folder), f"{out}/accepted", f"{out}/quarantine")


def raw_reading_ingest(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "ingest")
    return ingest.raw_reading_ingest(spark, f"{folder.rstrip('/')}/fact_meter_reading.parquet",
                                     f"{out}/fact_meter_reading")


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.daily_refresh(spark, folder, run_folder(spark, "refresh"))


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    return csv.csv_export(warehouse.seven_tables(_data(spark, folder)), run_folder(spark, "csv"))


def sample_export(spark: SparkSession, folder: str) -> DataFrame:
    return csv.sample_export(warehouse.seven_tables(_data(spark, folder)), run_folder(spark, "samples"))



def warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "warehouse")
    tables = refresh.write_tables(warehouse.seven_tables(_data(spark, folder)), f"{out}/tables")
    return warehouse.warehouse_load(spark, tables, location=f"{out}/utility.db")


def checked_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    return checked_load.checked_warehouse_load(_data(spark, folder), "utility_checked", f"{run_folder(spark, 'checked')}/utility.db")


def register_views(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.register_views(_data(spark, folder))



def _merge_arrivals(spark: SparkSession, folder: str, table: str, reports: MeterData | None = None) -> DataFrame:
    """Merge the readings, split by ingestion date, 120 batches at a time; a rerun goes on after the last one merged."""
    arrivals = upsert.daily_batches(clean_readings(spark, folder))
    return upsert.apply_in_steps(spark, table, arrivals, 120, reports=reports)


def incremental_reading_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return _merge_arrivals(spark, folder, lasting_folder(spark, "readings", folder, READINGS_FILE))


def incremental_report_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Daily consumption, kept current with the monthly table while readings and corrections arrive."""
    table = lasting_folder(spark, "reports", folder, "*.parquet")
    _merge_arrivals(spark, folder, table, _data(spark, folder))
    return upsert.read_report(spark, table, "daily")


def customer_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Issue the statements of every closed month that has none yet, and return all issued so far."""
    return statements.issue_statements(_data(spark, folder), lasting_folder(spark, "statements", folder))


# ------------------------------------------------------------------ streams
# The feed is the folder's raw readings, one file or a folder of files, read as a file stream and
# run until everything available is processed.  A rerun resumes where the last run stopped.

def _feed(folder: str) -> str:
    return f"{folder.rstrip('/')}/{READINGS_FILE}"


def stream_daily_consumption(spark: SparkSession, folder: str) -> DataFrame:
    out = lasting_folder(spark, "stream-daily", folder, READINGS_FILE)
    streams.stream_daily_consumption(spark, _feed(folder), read_raw(spark, folder, "dim_meter"),
                                     f"{out}/totals", f"{out}/checkpoint")
    return streams.latest_totals(spark, f"{out}/totals")


def stream_meter_freshness(spark: SparkSession, folder: str) -> DataFrame:
    out = lasting_folder(spark, "stream-fresh", folder, READINGS_FILE)
    streams.stream_meter_freshness(spark, _feed(folder), f"{out}/freshness", f"{out}/checkpoint")
    return streams.latest_freshness(spark, f"{out}/freshness")


def stream_dedup_readings(spark: SparkSession, folder: str) -> DataFrame:
    out = lasting_folder(spark, "stream-dedup", folder, READINGS_FILE)
    streams.stream_dedup_readings(spark, _feed(folder), f"{out}/readings", f"{out}/checkpoint")
    return streams.read_table(spark, f"{out}/readings")


def stream_quality_events(spark: SparkSession, folder: str) -> DataFrame:
    out = lasting_folder(spark, "stream-events", folder, READINGS_FILE)
    streams.stream_quality_events(spark, _feed(folder), f"{out}/events", f"{out}/keys", f"{out}/checkpoint")
    return streams.read_table(spark, f"{out}/events")


def conform_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Store the repaired customers and meters, and return what was wrong."""
    d = _data(spark, folder)
    proposed = conform.proposals(d.regions, d.customers, d.meters)
    published.publish(conform.conformed(proposed), lasting_folder(spark, "conformed", folder))
    return conform.repairs(proposed)


def constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    return checks.constraint_audit(warehouse.seven_tables(_data(spark, folder)))
