"""Sinks and sources: CSV round trips, catalog warehouse, JDBC, fallback, ingest and upsert."""

import datetime as dt
import glob
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meterlake.functions.files import lasting_folder
from meterlake.model import MeterData
from meterlake.plans import jobs, upsert
from meterlake.schemas import RAW_READING, READING
from meterlake.sources import csv, fallback, ingest, published, warehouse
from tests.fixture import golden


@pytest.fixture(scope="module")
def data(spark):
    return golden(spark)


def test_csv_round_trip_keeps_microseconds(spark, scratch):
    rows = [("R1", "M1", 20250101, dt.datetime(2025, 1, 1, 1, 2, 3, 456789), " 1.5", "True", None, "x",
             dt.datetime(2025, 1, 1, 2, 0, 0, 1))]
    df = spark.createDataFrame(rows, RAW_READING)
    counts = csv.csv_export({"fact_meter_reading": df}, scratch).collect()
    assert counts[0].row_count == 1
    back = csv.csv_scan(spark, scratch, "fact_meter_reading", RAW_READING).collect()[0]
    assert back.reading_timestamp == rows[0][3] and back.ingestion_timestamp == rows[0][8]
    assert back.consumption_value == " 1.5" and back.is_estimated is None


def test_absent_csv_gives_empty_typed_table(spark, scratch):
    df = csv.csv_scan(spark, scratch, "nothing_here", READING)
    assert df.count() == 0 and df.schema == READING


def test_samples_take_first_rows_by_key(spark, scratch, data):
    counts = {r.table_name: r.row_count for r in
              csv.sample_export(warehouse.seven_tables(data), scratch, n=3).collect()}
    assert counts["fact_meter_reading"] == 3 and counts["dim_region"] == 3 and counts["dim_date"] == 3
    sample = csv.csv_scan(spark, scratch, "fact_meter_reading_sample", READING)
    assert sorted(r.reading_id for r in sample.collect()) == ["READ1", "READ2", "READ3"]


def test_warehouse_load_replaces_contents(spark, scratch, data):
    tables = warehouse.seven_tables(data)
    first = {r.table_name: r.row_count for r in warehouse.warehouse_load(
        spark, tables, schema="wh_test", reset=True, location=f"{scratch}/wh").collect()}
    again = {r.table_name: r.row_count for r in warehouse.warehouse_load(
        spark, tables, schema="wh_test", location=f"{scratch}/wh").collect()}
    assert first == again
    assert first["fact_meter_reading"] == 8 and first["fact_data_quality_event"] == 10
    kpi = spark.table("vw_executive_kpis").first()
    assert kpi.total_consumption == Decimal("1909.000")


def test_stored_views_equal_the_reports(spark, scratch, data_root):
    d = MeterData.load(spark, f"{data_root}/sf0.001")
    warehouse.warehouse_load(spark, warehouse.seven_tables(d), schema="wh_views", location=f"{scratch}/wh")
    later = spark.newSession()
    for name, report in warehouse.VIEW_BUILDERS.items():
        stored, built = later.table(f"wh_views.{name}"), report(d)
        assert stored.columns == built.columns
        assert sorted(map(repr, stored.collect())) == sorted(map(repr, built.collect())), name


def test_register_views_counts(data):
    counts = {r.view_name: r.row_count for r in warehouse.register_views(data).collect()}
    assert counts["vw_executive_kpis"] == 1 and counts["vw_meter_health"] == 5
    assert counts["vw_anomaly_summary"] == 3


def test_fallback_names_its_source(spark, scratch, data):
    tables = warehouse.seven_tables(data)
    csv.csv_export(tables, f"{scratch}/csv").collect()
    via_csv = fallback.source_fallback(spark, f"{scratch}/csv", schema="no_such_schema").first()
    assert via_csv.source == "csv" and via_csv.total_consumption == Decimal("1909.000")
    warehouse.warehouse_load(spark, tables, schema="wh_fallback", location=f"{scratch}/wh2").collect()
    via_wh = fallback.source_fallback(spark, f"{scratch}/csv", schema="wh_fallback").first()
    assert via_wh.source == "warehouse" and via_wh.asDict() | {"source": "csv"} == via_csv.asDict()
    with pytest.raises(Exception):
        fallback.source_fallback(spark, f"{scratch}/csv", schema="no_such_schema", strict=True)


def test_ingest_rejects_other_columns(spark, scratch, data_root):
    src = f"{data_root}/sf0.001/fact_meter_reading.parquet"
    n = ingest.raw_reading_ingest(spark, src, f"{scratch}/readings").count()
    assert n == spark.read.parquet(src).count()
    assert ingest.raw_reading_ingest(spark, src, f"{scratch}/readings").count() == n
    with pytest.raises(ingest.SchemaMismatch):
        ingest.raw_reading_ingest(spark, f"{data_root}/sf0.001/dim_meter.parquet", f"{scratch}/bad")


@pytest.mark.parametrize("bad", ["lacking", "more", "type"])
def test_ingest_rejects_one_bad_file_among_many(spark, scratch, data_root, bad):
    raw = spark.read.parquet(f"{data_root}/sf0.001/fact_meter_reading.parquet")
    raw.repartition(5).write.parquet(f"{scratch}/feed")
    other = {"lacking": raw.drop("is_anomaly"), "more": raw.withColumn("note", F.lit("x")),
             "type": raw.withColumn("date_key", F.col("date_key").cast("string"))}[bad]
    other.limit(50).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
    with pytest.raises(ingest.SchemaMismatch):
        ingest.raw_reading_ingest(spark, f"{scratch}/feed", f"{scratch}/readings")


def test_ingest_takes_files_with_an_empty_column(spark, scratch, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/fact_meter_reading.parquet")
    raw.limit(9).withColumn("is_anomaly", F.lit(None).cast("string")).write.parquet(f"{scratch}/a feed")
    assert ingest.raw_reading_ingest(spark, f"{scratch}/a feed", f"{scratch}/readings").count() == 9


def test_fallback_survives_a_damaged_file(spark, scratch, data):
    tables = warehouse.seven_tables(data)
    csv.csv_export(tables, f"{scratch}/csv").collect()
    warehouse.warehouse_load(spark, tables, schema="wh_damaged", location=f"{scratch}/wh3").collect()
    damaged = glob.glob(f"{scratch}/wh3/fact_meter_reading/*.parquet")[-1]
    with open(damaged, "r+b") as f:  # corrupted for this test
        f.seek(-8, 2)
        f.write(b"deadbeef")
    found = fallback.source_fallback(spark, f"{scratch}/csv", schema="wh_damaged").first()
    assert found.source == "csv" and found.total_consumption == Decimal("1909.000")
    with pytest.raises(Exception, match="footer|Parquet|magic"):
        fallback.source_fallback(spark, f"{scratch}/csv", schema="wh_damaged", strict=True)


def test_published_tables_change_together(spark, scratch, data):
    folder = f"{scratch}/published"
    with pytest.raises(FileNotFoundError):
        published.read_published(spark, folder, "fact_meter_health")
    tables = {"fact_meter_health": data.health_snapshot, "fact_data_quality_event": data.events}
    published.publish(tables, folder)
    old = {name: published.read_published(spark, folder, name) for name in tables}
    with pytest.raises(Exception):  # stopped before the second table
        published.publish({"fact_meter_health": data.health_snapshot.limit(1), "fact_data_quality_event": data.events.select(
            F.raise_error(F.lit("stopped")).alias("event_id"))}, folder)
    assert published.read_published(spark, folder, "fact_meter_health").count() == 5
    published.publish({name: df.limit(2) for name, df in tables.items()}, folder)
    assert [published.read_published(spark, folder, name).count() for name in tables] == [2, 2]
    assert [df.count() for df in old.values()] == [5, 10]


def test_health_and_event_jobs_replace_their_tables(spark, data_root):
    source = f"{data_root}/sf0.001"
    for job, name in ((jobs.meter_health_snapshot, "fact_meter_health"), (jobs.quality_event_log, "fact_data_quality_event")):
        first, second = job(spark, source).count(), job(spark, source).count()
        stored = published.read_published(spark, lasting_folder(spark, name, source), name)
        assert first == second == stored.count()


def test_upsert_resumes_and_is_idempotent(spark, scratch, data_root):
    d = MeterData.load(spark, f"{data_root}/sf0.001")
    arrivals = upsert.daily_batches(d.readings)
    one_go = upsert.merge_latest(d.readings)
    table = f"{scratch}/upsert"
    upsert.apply_batches(spark, table, arrivals, max_batches=50)
    first_version, _, applied = upsert.current(spark, table)
    assert len(applied) == 50
    while True:
        before = upsert.current(spark, table)[0]
        result = upsert.apply_batches(spark, table, arrivals, max_batches=200)
        if upsert.current(spark, table)[0] == before:
            break
    assert sorted(result.collect()) == sorted(one_go.collect())
    # Re-applying an already applied batch changes nothing.
    again = upsert.merge_latest(result.unionByName(arrivals.filter("batch_id = '2025-03-01'").drop("batch_id")))
    assert sorted(again.collect()) == sorted(result.collect())
    assert result.select("reading_id").distinct().count() == result.count()
