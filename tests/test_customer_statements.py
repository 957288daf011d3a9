"""Usage statements of a few readings made up for the test, with amounts worked out by hand."""

import datetime as dt
from dataclasses import replace

from meterlake.operators.cleaning import clean_readings
from meterlake.plans.statements import issue_statements
from meterlake.schemas import RAW_READING
from tests.fixture import dec, golden, reading

T, DAYS = dt.datetime, dt.timedelta


def test_late_readings_and_corrections_are_settled_on_the_next_statement(spark, scratch):
    rows = [reading("R1", "MTR1", T(2025, 1, 5), "10"),
            reading("R1", "MTR1", T(2025, 1, 5), "12", lag=DAYS(days=30)),  # corrected in February
            reading("R2", "MTR1", T(2025, 1, 20), "5", lag=DAYS(days=20)),  # arrives in February
            reading("R3", "MTR1", T(2025, 2, 3), "7"), reading("R4", "MTR1", T(2025, 2, 3), "7", lag=DAYS(hours=9)),  # sent twice
            reading("R5", "MTR4", T(2025, 2, 9), "-2"), reading("R6", "MTR4", T(2025, 2, 10), "99", lag=DAYS(days=40))]
    d = replace(golden(spark), readings=clean_readings(spark.createDataFrame(rows, RAW_READING)))

    def billed(now):
        found = issue_statements(replace(d, now=now), scratch).collect()
        assert len(found) == len({(r.meter_id, r.month) for r in found})
        return {(r.meter_id, r.month): (r.consumption, r.adjustment, r.billed_consumption) for r in found if r.billed_consumption}

    january = {("MTR1", 1): (dec(10), dec(0), dec(10))}
    assert billed(T(2025, 2, 1)) == january
    both = january | {("MTR1", 2): (dec(7), dec(7), dec(14)), ("MTR4", 2): (dec(-2), dec(0), dec(-2))}
    assert billed(T(2025, 3, 1)) == both

    # Readings that come to light after the close change nothing that was issued.
    more = clean_readings(spark.createDataFrame([reading("R7", "MTR1", T(2025, 1, 6), "50")], RAW_READING))
    d = replace(d, readings=d.readings.unionByName(more))
    assert billed(T(2025, 4, 1)) == both
