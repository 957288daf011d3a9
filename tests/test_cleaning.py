"""Cleaning and the reading-level rules on rows built here (values invented for the tests)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from meterlake.operators import cleaning
from meterlake.operators.calendar import Calendar
from meterlake.schemas import DIM_METER, RAW_READING

T = dt.datetime(2025, 3, 1, 12)


def raw_row(rid, value, missing="False", meter="M1", ts=T, lag=dt.timedelta(hours=1), flag="False"):
    return (rid, meter, 20250301, ts, value, missing, flag, flag, ts + lag)


def test_value_parsing(spark):
    cases = {
        "12.5": Decimal("12.500"), " 12.5 ": Decimal("12.500"), "1.2E2": Decimal("120.000"),
        "2.0005": Decimal("2.001"), "-2.0005": Decimal("-2.001"), "-0.0004": Decimal("0.000"),
        "+7": Decimal("7.000"), "abc": None, "n/a": None, "12,5": None, "": None, "NaN": None,
        "１２": None, "1e400": None, "123456789012": None, "12.": None, ".5": None,
    }
    rows = [raw_row(f"R{i}", text) for i, text in enumerate(cases)]
    got = {r.reading_id: r.consumption_value
           for r in cleaning.clean_readings(spark.createDataFrame(rows, RAW_READING)).collect()}
    for i, (text, want) in enumerate(cases.items()):
        assert got[f"R{i}"] == want, text


def test_flag_parsing_and_masking(spark):
    texts = ["True", "true", " True", "t", "YES", "y", "1", "False", "FALSE", "0", "no", "?", None]
    rows = [raw_row(f"R{i}", "5", missing=t) for i, t in enumerate(texts)]
    out = {r.reading_id: r for r in
           cleaning.clean_readings(spark.createDataFrame(rows, RAW_READING)).collect()}
    for i, t in enumerate(texts):
        truth = t is not None and t.strip().lower() in ("true", "t", "yes", "y", "1")
        assert out[f"R{i}"].is_missing is truth
        assert out[f"R{i}"].consumption_value == (None if truth else Decimal("5.000"))
    assert len(out) == len(texts)


def test_duplicates_and_negatives_are_separate(spark):
    # A triple of one capture time, a lone negative, and a negative inside a pair.
    later = T + dt.timedelta(minutes=15)
    rows = [raw_row(f"triple{i}", str(i), meter="north") for i in range(3)]
    rows += [raw_row("lone", "-0.25", meter="south"),
             raw_row("pair1", "-7", meter="south", ts=later), raw_row("pair2", "7", meter="south", ts=later)]
    r = cleaning.clean_readings(spark.createDataFrame(rows, RAW_READING))
    doubled = {x.reading_id for x in cleaning.duplicate_readings(r).collect()}
    assert doubled == {"triple0", "triple1", "triple2", "pair1", "pair2"}
    assert {x.reading_id for x in cleaning.negative_readings(r).collect()} == {"lone", "pair1"}


def test_null_meters_match_each_other(spark):
    rows = [raw_row("A", "1", meter=None), raw_row("B", "1", meter=None), raw_row("C", "1", meter="M")]
    r = cleaning.clean_readings(spark.createDataFrame(rows, RAW_READING))
    assert sorted(x.reading_id for x in cleaning.duplicate_readings(r).collect()) == ["A", "B"]


def test_delay_boundary(spark):
    rows = [raw_row("EXACT", "1", lag=dt.timedelta(hours=24)),
            raw_row("OVER", "1", lag=dt.timedelta(hours=24, microseconds=1)),
            raw_row("EARLY", "1", lag=-dt.timedelta(hours=1))]
    r = cleaning.clean_readings(spark.createDataFrame(rows, RAW_READING))
    assert [x.reading_id for x in cleaning.delayed_readings(r).collect()] == ["OVER"]


def test_duplicate_resolution_prefers_latest_and_is_idempotent(spark):
    rows = [raw_row("R1", "1", lag=dt.timedelta(hours=1)), raw_row("R2", "2", lag=dt.timedelta(hours=5)),
            raw_row("R3", "3", lag=dt.timedelta(hours=5)), raw_row("R4", "4", meter="M2")]
    r = cleaning.clean_readings(spark.createDataFrame(rows, RAW_READING))
    once = cleaning.duplicate_resolution(r)
    assert sorted(x.reading_id for x in once.collect()) == ["R2", "R4"]
    twice = cleaning.duplicate_resolution(once)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_quarantine_splits_every_row_once(spark):
    meters = spark.createDataFrame([("M1", "C1", "Water", dt.date(2021, 1, 1), "Active", 1)], DIM_METER)
    rows = [raw_row("OK", "1"), raw_row("UNKNOWN", "1", meter="M9"), raw_row("NULL", "1", meter=None),
            ("OUT", "M1", 20240101, dt.datetime(2024, 1, 1), "1", "False", "False", "False",
             dt.datetime(2024, 1, 1, 1)),
            ("FUTURE", "M1", 20251231, dt.datetime(2032, 12, 31), "1", "False", "False", "False",
             dt.datetime(2032, 12, 31, 1))]
    r = cleaning.clean_readings(spark.createDataFrame(rows, RAW_READING))
    accepted, quarantined = cleaning.orphan_reading_quarantine(
        r, meters, Calendar.between("2025-01-01", "2025-12-31"), dt.datetime(2026, 1, 1))
    reasons = {x.reading_id: x.quarantine_reason for x in quarantined.collect()}
    assert reasons == {"UNKNOWN": "unknown_meter", "NULL": "unknown_meter",
                       "OUT": "outside_calendar", "FUTURE": "future_timestamp"}
    assert [x.reading_id for x in accepted.collect()] == ["OK"]
    assert accepted.count() + quarantined.count() == r.count()


def test_cleaning_keeps_rows_and_schema(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/fact_meter_reading.parquet")
    cleaned = cleaning.clean_readings(raw)
    assert cleaned.count() == raw.count()
    assert [f.dataType.simpleString() for f in cleaned.schema.fields] == [
        "string", "string", "int", "timestamp_ntz", "decimal(14,3)", "boolean", "boolean", "boolean",
        "timestamp_ntz"]
    assert cleaned.filter(F.col("is_missing") & F.col("consumption_value").isNotNull()).count() == 0
