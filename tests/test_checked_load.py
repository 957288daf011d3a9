"""A load that sets rows with bad keys aside, on a hand-worked example invented for the test."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from meterlake.plans import checked_load
from meterlake.plans.checked_load import checked_warehouse_load
from meterlake.schemas import DIM_CUSTOMER, DIM_METER, READING_COLUMNS, WAREHOUSE_SCHEMAS
from tests.fixture import D, golden


def test_rejections_cascade_and_nothing_is_lost(spark, scratch):
    d = golden(spark)
    customers = d.customers.unionByName(spark.createDataFrame(
        [("C3", "No region", "Residential", None, None, None), ("C4", "Wrong region", "Commercial", 99, None, None)], DIM_CUSTOMER))
    meters = d.meters.unionByName(spark.createDataFrame(
        [("MTR6", "C4", "Heat", D(2021, 1, 1), "Active", 1), ("MTR7", "C9", "Heat", D(2021, 1, 1), "Active", 1)], DIM_METER))
    one = d.readings.where("reading_id = 'READ2'")
    later = one.withColumn("ingestion_timestamp", F.expr("ingestion_timestamp + INTERVAL 1 DAY")).withColumn("consumption_value", F.lit(11).cast("decimal(14,3)"))
    extra = [
        later, later,  # the later version stays once
        one.withColumns({"reading_id": F.lit("R6"), "meter_id": F.lit("MTR6")}),  # of a rejected meter
        one.withColumns({"reading_id": F.lit("R7"), "meter_id": F.lit(None).cast("string")}),
        one.withColumns({"reading_id": F.lit("R8"), "date_key": F.lit(20240101)}),
        # A later version with a bad key doesn't replace a good one.
        later.withColumns({"date_key": F.lit(20240101), "ingestion_timestamp": F.expr("ingestion_timestamp + INTERVAL 1 DAY")}),
    ]
    readings = d.readings
    for rows in extra:
        readings = readings.unionByName(rows)
    whole = replace(d, customers=customers, meters=meters, readings=readings)
    expected = sorted([
        ("dim_customer", "C3", "unknown_region"), ("dim_customer", "C4", "unknown_region"),
        ("dim_meter", "MTR6", "unknown_customer"), ("dim_meter", "MTR7", "unknown_customer"),
        ("fact_meter_reading", "READ2", "repeated_reading"), ("fact_meter_reading", "READ2", "repeated_reading"),
        ("fact_meter_reading", "R6", "unknown_meter"), ("fact_meter_reading", "R7", "unknown_meter"),
        ("fact_meter_reading", "R8", "outside_calendar"), ("fact_meter_reading", "READ2", "outside_calendar")])
    for _ in range(2):  # a rerun leaves the same contents
        assert sorted(map(tuple, checked_warehouse_load(whole, "wh_checked", f"{scratch}/wh").collect())) == expected
        for name, source in (("dim_customer", customers), ("dim_meter", meters), ("fact_meter_reading", readings)):
            rejected = spark.table(f"wh_checked.rejected_{name}")
            assert rejected.columns == [*WAREHOUSE_SCHEMAS[name].names, "reason"]
            kept = spark.table(f"wh_checked.{name}").unionByName(rejected.drop("reason"))
            assert sorted(map(repr, kept.collect())) == sorted(map(repr, source.collect()))
        kept = spark.table("wh_checked.fact_meter_reading").where("reading_id = 'READ2'").select(*READING_COLUMNS).collect()
        assert kept == later.collect()
        assert spark.table("wh_checked.fact_meter_health").count() == 5
        assert spark.table("wh_checked.fact_data_quality_event").where("meter_id = 'MTR6'").count() == 0
        assert spark.newSession().table("wh_checked.vw_meter_health").count() == 5


@pytest.mark.parametrize("few", [0, 100])  # repeated ids are joined, or sent to every task
def test_only_repeated_readings_are_compared(spark, monkeypatch, few):
    readings = golden(spark).readings
    one = readings.where("reading_id = 'READ2'")
    nameless = one.withColumn("reading_id", F.lit(None).cast("string"))
    whole = readings.unionByName(one).unionByName(one.withColumn("consumption_value", F.lit(None).cast("decimal(14,3)")))
    whole = whole.unionByName(nameless).unionByName(nameless)
    compared, first_versions = [], checked_load._first_versions
    monkeypatch.setattr(checked_load, "FEW", few)
    monkeypatch.setattr(checked_load, "_first_versions", lambda rows: compared.append(rows.count()) or first_versions(rows))
    d = golden(spark)
    d.readings = whole
    loaded, rejected = checked_load.check_keys(d)
    assert compared == [5]
    assert sorted(map(repr, loaded.readings.collect())) == sorted(map(repr, readings.unionByName(nameless).collect()))
    found = rejected["fact_meter_reading"].select("reading_id", "consumption_value", "reason").collect()
    value = one.first().consumption_value
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, [
        ("READ2", value, "repeated_reading"), ("READ2", None, "repeated_reading"), (None, value, "repeated_reading")]))
