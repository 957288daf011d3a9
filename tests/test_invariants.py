"""Invariants: reports that slice the same rows agree, and results do not depend on partitioning."""

from pyspark.sql import functions as F

from meterlake.model import MeterData
from meterlake.operators import measures, views


def _total(df, column="total_consumption"):
    return df.agg(F.sum(column)).first()[0]


def test_daily_monthly_and_series_totals_agree(spark, data_root):
    d = MeterData.load(spark, f"{data_root}/sf0.001")
    daily = _total(views.daily_consumption(d))
    assert daily == _total(views.monthly_consumption(d))
    assert daily == _total(measures.consumption_time_series(d, "day"))
    assert daily == _total(measures.consumption_time_series(d, "month"))
    by_dim = measures.consumption_breakdown(d).groupBy("dimension").agg(F.sum("total_consumption")).collect()
    assert {r[1] for r in by_dim} == {daily}


def test_results_do_not_depend_on_partitioning(spark, data_root):
    folder = f"{data_root}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            d = MeterData.load(spark, folder)
            results.append((sorted(d.events.collect()), sorted(d.health_snapshot.collect()),
                            views.executive_kpis(d).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_cleaning_keeps_every_row(spark, data_root):
    d = MeterData.load(spark, f"{data_root}/odd")
    raw = spark.read.parquet(f"{data_root}/odd/fact_meter_reading.parquet")
    assert d.readings.count() == raw.count()
    summary = d.readings.agg(F.count_if("is_missing"), F.count_if("is_anomaly")).first()
    events = {r.event_type: r["count"] for r in d.events.groupBy("event_type").count().collect()}
    assert events["Missing Reading"] == summary[0] and events["Abnormal Spike"] == summary[1]
