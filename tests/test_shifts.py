"""Lasting changes of use, on readings invented for the test."""

import dataclasses
import datetime as dt

from pyspark.sql import functions as F

from meterlake.operators.cleaning import clean_readings
from meterlake.operators.shifts import usage_level_shifts
from meterlake.schemas import RAW_READING, USAGE_PROFILE
from tests.fixture import T, golden, reading


def test_a_doubled_level_is_found_beyond_the_season(spark):
    # MTR1 doubles on 10 February, one day is missing, one is a spike; January is expected to be twice February.
    season = {1: 20.0, 2: 10.0}
    rows = []
    for n in range(59):
        day = T(2025, 1, 1, 12) + dt.timedelta(days=n)
        level = 2 if day >= T(2025, 2, 10) else 1
        if n not in (20, 40):
            rows.append(reading(f"A{n}", "MTR1", day, str(season[day.month] * level * (30 if n == 25 else 1))))
        if n < 20:
            rows.append(reading(f"B{n}", "MTR2", day, "5"))  # too few days on the other side
    profile = spark.createDataFrame([("Residential", kind, month, use) for kind in ("Electricity", "Water") for month, use in season.items()], USAGE_PROFILE)
    d = dataclasses.replace(golden(spark), readings=clean_readings(spark.createDataFrame(rows, RAW_READING)), profile=profile)
    found = usage_level_shifts(d).collect()
    # From 28 January on, 14 of the 27 measured days that follow within 28 dates are doubled, so the median is.
    assert [tuple(r) for r in found] == [("MTR1", dt.date(2025, 1, 28), 1.0, 2.0, 2.0)]
    scaled = dataclasses.replace(d, readings=d.readings.withColumn("consumption_value", (F.col("consumption_value") * 4).cast("decimal(14,3)")))
    again = usage_level_shifts(scaled).first()
    assert (again.shift_date, again.change) == (found[0].shift_date, found[0].change)
