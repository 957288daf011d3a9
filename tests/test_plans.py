"""Physical plans: no Python evaluation in the reports, pruned and pushed-down scans."""

from pyspark.sql import functions as F

from meterlake.model import MeterData
from meterlake.operators import analytics, checks, cleaning, expected, learning, lookups, measures, views
from meterlake.plans import statements, upsert
from tests.fixture import golden


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_views_stay_in_the_jvm(spark, data_root):
    d = MeterData.load(spark, f"{data_root}/sf0.001")
    for df in (views.executive_kpis(d), views.monthly_consumption(d), views.region_data_quality(d),
               lookups.latest_anomalies(d)):
        plan = _plan(df)
        assert "PythonEval" not in plan and "ArrowEval" not in plan and "BatchEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, data_root):
    d = MeterData.load(spark, f"{data_root}/sf0.001")
    plan = _plan(views.anomaly_summary(d).filter(F.col("meter_type") == "Water"))
    reading_scan = [line for line in plan.splitlines() if "fact_meter_reading" in line]
    assert reading_scan and all("ingestion_timestamp" not in line for line in reading_scan)
    meter_scan = [line for line in plan.splitlines() if "dim_meter" in line]
    assert meter_scan and all("EqualTo(meter_type,Water)" in line for line in meter_scan)


def _reading_scans(plan: str) -> list[str]:
    """The distinct scans of the readings; exchanges that Spark reuses are listed once."""
    return [line for line in plan.splitlines() if "FileScan" in line and "fact_meter_reading" in line]


def test_reports_scan_the_readings_once(spark, data_root):
    d = MeterData.load(spark, f"{data_root}/sf0.001")
    for df in (views.executive_kpis(d), views.region_data_quality(d), measures.segment_measures(d)):
        assert len(_reading_scans(_plan(df))) == 1
    # The checks read stored figures; only the spike events are counted anew.
    assert len(_reading_scans(_plan(checks.validation_report(d)))) == 1
    assert not _reading_scans(_plan(checks.batch_validation(d)))


def test_date_slicers_reach_the_scan(spark, data_root):
    d = MeterData.load(spark, f"{data_root}/sf0.001")
    days = measures.Slicers(from_date="2025-04-01", to_date="2025-04-02")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    for df in (measures.consumption_time_series(d, "day", days), measures.top_consumers(d, slicers=days),
               measures.measure_slice(d, ["total_consumption"], ["meter_type"], days)):
        scans = _reading_scans(_plan(df))
        assert scans and all("GreaterThanOrEqual(date_key,20250401)" in s and "LessThanOrEqual(date_key,20250402)" in s for s in scans)
    assert "GreaterThanOrEqual(reading_timestamp,2025-04-01T00:00)" in _plan(measures.abnormal_meters(d, slicers=days))


def test_limited_lookups_plan_as_top_k(spark, data_root):
    d = MeterData.load(spark, f"{data_root}/sf0.001")
    assert "TakeOrderedAndProject" in _plan(lookups.latest_anomalies(d, 10))


def test_busy_meters_are_split_in_joins(spark, data_root):
    d = MeterData.load(spark, f"{data_root}/sf0.01")
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        d.readings = d.readings.repartition(8)
        for df in (cleaning.classify_orphans(d.readings, d.meters, d.calendar), analytics.spike_rule_flags(d),
                   learning.unsupervised_reading_outliers(d), learning.learned_spike_classifier(d)):
            df.collect()
            assert "skew=true" in _plan(df)
    finally:
        for key in small:
            spark.conf.unset(key)


def test_the_merge_shuffles_each_version_once(spark):
    plan = _plan(upsert.merge_latest(golden(spark).readings))
    assert "partial_max(struct" in plan and "max_by" not in plan


def test_statements_shuffle_each_version_once(spark):
    plan = _plan(statements.customer_statements(golden(spark)))
    assert "partial_max(struct" in plan and "max_by" not in plan and "min_by" not in plan


def test_the_expected_grid_is_built_after_the_join(spark):
    lines = _plan(expected.expected_reading_grid(golden(spark))).splitlines()
    grid = next(i for i, line in enumerate(lines) if "Generate" in line)
    assert not any("Join" in line or "Exchange" in line for line in lines[:grid])
