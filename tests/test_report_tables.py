"""The readings table and its reports while batches arrive: which months change, and what readers see."""

import datetime as dt
from functools import reduce

from meterlake.operators import views
from meterlake.operators.cleaning import clean_readings
from meterlake.plans import upsert
from meterlake.schemas import RAW_READING
from meterlake.sources.parts import PartedTables
from tests.fixture import golden, reading

T = dt.datetime


def _batches(spark, number, rows):
    return clean_readings(spark.createDataFrame(rows, RAW_READING)).selectExpr("*", f"{number} AS batch_id")


def _same(found, wanted):
    assert sorted(map(repr, found.collect())) == sorted(map(repr, wanted.select(*found.columns).collect()))


def test_a_correction_moves_a_reading_out_of_its_month(spark, scratch):
    # Readings made up for the test: R2, alone in February, is corrected to a day in January.
    d, table = golden(spark), f"{scratch}/table"
    first = _batches(spark, 1, [reading("R1", "MTR1", T(2025, 1, 5), "10"), reading("R2", "MTR4", T(2025, 2, 5), "20")])
    upsert.apply_batches(spark, table, first, reports=d)
    assert set(PartedTables(spark, table).places["monthly"]) == {202501, 202502}

    moved = _batches(spark, 2, [reading("R2", "MTR4", T(2025, 1, 6), "21", lag=dt.timedelta(days=60))])
    rows = upsert.apply_batches(spark, table, first.unionByName(moved), reports=d)
    assert {(r.reading_id, r.date_key) for r in rows.collect()} == {("R1", 20250105), ("R2", 20250106)}
    assert set(PartedTables(spark, table).places["daily"]) == {202501}

    # February is filled again, after its other place held an older version.
    again = _batches(spark, 3, [reading("R3", "MTR2", T(2025, 2, 7), "5")])
    rows = upsert.apply_batches(spark, table, first.unionByName(moved).unionByName(again), reports=d)
    d.readings = rows
    _same(upsert.read_report(spark, table, "daily"), views.daily_consumption(d))
    _same(upsert.read_report(spark, table, "monthly"), views.monthly_consumption(d))


def test_other_months_stay_and_a_stop_before_the_commit_changes_nothing(spark, scratch, monkeypatch):
    table = f"{scratch}/table"
    first = _batches(spark, 1, [reading("R1", "MTR1", T(2025, 1, 5), "10"), reading("R2", "MTR4", T(2025, 2, 5), "20")])
    upsert.apply_batches(spark, table, first)
    before = PartedTables(spark, table).places["readings"]
    both = first.unionByName(_batches(spark, 2, [reading("R3", "MTR1", T(2025, 2, 6), "30")]))

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as stopped:
        stopped.setattr(PartedTables, "commit", stop)
        try:
            upsert.apply_batches(spark, table, both)
        except InterruptedError:
            pass
    version, rows, done = upsert.current(spark, table)
    assert (version, rows.count(), done) == (1, 2, {"1"})

    assert upsert.apply_batches(spark, table, both).count() == 3
    after = PartedTables(spark, table).places["readings"]
    assert after[202501] == before[202501] and after[202502] != before[202502]


def test_steps_commit_what_one_merge_would_give(spark, scratch, monkeypatch):
    # Readings made up for the test: R1 is corrected by the third batch, into another month.
    rows = [[reading("R1", "MTR1", T(2025, 1, 5), "10")], [reading("R2", "MTR4", T(2025, 2, 5), "20")],
            [reading("R1", "MTR1", T(2025, 2, 6), "11", lag=dt.timedelta(days=3))]]
    batches = reduce(lambda a, b: a.unionByName(b), [_batches(spark, n, found) for n, found in enumerate(rows)])
    looked, pending = [], upsert._pending
    monkeypatch.setattr(upsert, "_pending", lambda *args: looked.append(1) or pending(*args))
    stepped = upsert.apply_in_steps(spark, f"{scratch}/steps", batches, 1, reports=golden(spark))
    assert upsert.current(spark, f"{scratch}/steps")[0] == 3 and looked == [1]
    _same(stepped, upsert.apply_batches(spark, f"{scratch}/once", batches, reports=golden(spark)))
    for report in ("daily", "monthly"):
        _same(upsert.read_report(spark, f"{scratch}/steps", report), upsert.read_report(spark, f"{scratch}/once", report))


def test_both_reports_reduce_the_readings_once(spark, scratch, monkeypatch):
    # Readings made up for the test: one comes twice, one without a meter, one of an unknown meter, one without a value.
    rows = [reading("R1", "MTR1", T(2025, 1, 5), "10"), reading("R1", "MTR1", T(2025, 1, 5), "10"), reading("R2", None, T(2025, 1, 5), "1"),
            reading("R3", "MTR9", T(2025, 1, 5), "2"), reading("R4", "MTR2", T(2025, 2, 5), None, missing="True")]
    d, reduced, meter_days = golden(spark), [], views.meter_days
    monkeypatch.setattr(views, "meter_days", lambda *args: reduced.append(1) or meter_days(*args))
    merged = upsert.apply_batches(spark, f"{scratch}/table", _batches(spark, 1, rows), reports=d)
    assert reduced == [1]
    d.readings = merged
    _same(upsert.read_report(spark, f"{scratch}/table", "daily"), views.daily_consumption(d))
    _same(upsert.read_report(spark, f"{scratch}/table", "monthly"), views.monthly_consumption(d))


def test_a_step_reads_the_arrivals_once(spark, scratch):
    # Readings made up for the test: a copy, a correction into another month, and nulls.
    rows = [[reading("R1", "MTR1", T(2025, 1, 5), "10")] * 2, [reading("R2", None, T(2025, 2, 5), None)],
            [reading("R1", "MTR1", T(2025, 2, 6), "11", lag=dt.timedelta(days=3))], [reading("R3", "MTR2", T(2025, 3, 1), "7")]]
    batches = reduce(lambda a, b: a.unionByName(b), [_batches(spark, n, found) for n, found in enumerate(rows)])
    read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(part.num_rows)
            yield part

    stepped = upsert.apply_in_steps(spark, f"{scratch}/table", batches.mapInArrow(counted, batches.schema), 1)
    assert read.value == 5 + 4 * 5  # once to find the batches, and once in each of four steps
    _same(stepped, upsert.merge_latest(batches))
