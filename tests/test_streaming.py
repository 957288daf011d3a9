"""Streams fed file by file equal the batch answers, and a restart repeats nothing."""

import pytest
from pyspark.sql import functions as F

from meterlake.functions.files import lasting_folder
from meterlake.model import MeterData
from meterlake.operators import cleaning, events
from meterlake.plans import jobs, upsert
from meterlake.schemas import DIM_METER, RAW_READING
from meterlake.streaming import readings as streams
from tests.fixture import METERS, READINGS, golden


@pytest.fixture(scope="module")
def feed(spark, data_root):
    """The small readings split by ingestion month into separate files, written in two waves."""
    import tempfile
    root = tempfile.mkdtemp(prefix="meterlake-feed-")
    raw = spark.read.parquet(f"{data_root}/sf0.001/fact_meter_reading.parquet")
    months = sorted(r[0] for r in raw.select(F.date_format("ingestion_timestamp", "yyyyMM")).distinct().collect())
    return root, raw, months


def _write(raw, root, months):
    for m in months:
        raw.filter(F.date_format("ingestion_timestamp", "yyyyMM") == m).coalesce(1) \
            .write.mode("overwrite").parquet(f"{root}/feed/{m}")


def test_streams_match_batch_and_resume(spark, data_root, feed):
    root, raw, months = feed
    half = len(months) // 2
    _write(raw, root, months[:half])
    src = f"{root}/feed/*"
    d = MeterData.load(spark, f"{data_root}/sf0.001")
    kw = {"pattern": "*.parquet"}

    def run_all():
        streams.stream_dedup_readings(spark, src, f"{root}/dedup", f"{root}/ck1", **kw)
        streams.stream_quality_events(spark, src, f"{root}/events", f"{root}/keys", f"{root}/ck2", **kw)
        streams.stream_daily_consumption(spark, src, d.meters, f"{root}/daily", f"{root}/ck3", **kw)
        streams.stream_meter_freshness(spark, src, f"{root}/fresh", f"{root}/ck4", **kw)

    run_all()
    _write(raw, root, months[half:])
    run_all()
    run_all()  # nothing new: a rerun must not repeat rows

    dedup = streams.read_table(spark, f"{root}/dedup")
    assert dedup.count() == dedup.select("meter_id", "reading_timestamp").distinct().count()
    assert dedup.count() == cleaning.duplicate_resolution(d.readings).count()
    # Files arrive by month of ingestion, so the copy kept over all triggers is the first arrival.
    assert sorted(map(repr, dedup.collect())) == sorted(map(repr, streams.first_arrivals(d.readings).collect()))

    got = sorted(tuple(r) for r in streams.read_table(spark, f"{root}/events").collect())
    want = sorted(tuple(r) for r in events.reading_rule_hits(d.readings).select(
        "reading_id", "meter_id", "date_key", "event_type", "severity").collect())
    assert got == want

    daily = streams.latest_totals(spark, f"{root}/daily")
    batch = streams.daily_consumption_totals(d.readings, d.meters)
    assert sorted(daily.collect()) == sorted(batch.collect())

    fresh = streams.latest_freshness(spark, f"{root}/fresh")
    assert fresh.count() == fresh.select("meter_id").distinct().count()
    assert sorted(fresh.collect()) == sorted(streams.meter_freshness(d.readings).collect())


@pytest.mark.parametrize("job", [jobs.stream_daily_consumption, jobs.stream_meter_freshness, jobs.stream_dedup_readings, jobs.stream_quality_events])
def test_a_rerun_of_a_job_repeats_nothing(spark, data_root, job):
    first = sorted(map(repr, job(spark, f"{data_root}/sf0.001").collect()))
    assert first and sorted(map(repr, job(spark, f"{data_root}/sf0.001").collect())) == first


@pytest.mark.parametrize(("job", "batch"), [
    (jobs.stream_daily_consumption, lambda d: streams.daily_consumption_totals(d.readings, d.meters)),
    (jobs.stream_dedup_readings, lambda d: streams.first_arrivals(d.readings)),
    (jobs.stream_meter_freshness, lambda d: streams.meter_freshness(d.readings)),
    (jobs.stream_quality_events, lambda d: events.reading_rule_hits(d.readings)),
])
def test_readings_may_be_a_folder_of_files(spark, scratch, job, batch):
    spark.createDataFrame(METERS, DIM_METER).write.parquet(f"{scratch}/dim_meter.parquet")
    spark.createDataFrame(READINGS, RAW_READING).repartition(3).write.parquet(f"{scratch}/fact_meter_reading.parquet")
    found, wanted = job(spark, scratch), batch(golden(spark))
    assert sorted(map(repr, found.collect())) == sorted(map(repr, wanted.select(*found.columns).collect()))


def test_a_stopped_upsert_job_goes_on(spark, data_root):
    source = f"{data_root}/sf0.001"
    jobs.incremental_reading_upsert(spark, source)
    table = lasting_folder(spark, "readings", source, jobs.READINGS_FILE)
    version, rows, applied = upsert.current(spark, table)
    again = jobs.incremental_reading_upsert(spark, source)
    assert upsert.current(spark, table)[0] == version and len(applied) > 300
    assert sorted(map(repr, again.collect())) == sorted(map(repr, rows.collect()))
