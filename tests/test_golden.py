"""Reports on the hand-worked fixture against answers worked out by hand."""

import dataclasses
import datetime as dt
from decimal import Decimal

import pytest

from meterlake.operators import checks, lookups, measures, views
from tests.fixture import golden


@pytest.fixture(scope="module")
def data(spark):
    return golden(spark)


def test_health_scores(data):
    rows = {r.meter_id: r for r in data.health_snapshot.collect()}
    expect = {
        "MTR1": (0, 0, "1.00", "99.80", "Healthy"),
        "MTR2": (1, 0, "52.00", "80.00", "Healthy"),
        "MTR3": (0, 0, "9999.00", "25.00", "Inactive"),
        "MTR4": (1, 2, "48.00", "51.00", "Critical"),
        "MTR5": (0, 0, "9999.00", "75.00", "Watch"),
    }
    for meter, (m, a, fresh, score, status) in expect.items():
        r = rows[meter]
        assert (r.missing_reading_count_30d, r.anomaly_count_30d) == (m, a)
        assert r.data_freshness_hours == Decimal(fresh)
        assert r.health_score == Decimal(score)
        assert r.health_status == status
    assert sorted(r.health_id for r in rows.values()) == [f"HLTH{i:06d}" for i in range(1, 6)]
    assert rows["MTR1"].health_id == "HLTH000001"
    assert rows["MTR1"].date_key == 20250228


def test_event_log(data):
    events = data.events.collect()
    by_type = {}
    for e in events:
        by_type[e.event_type] = by_type.get(e.event_type, 0) + 1
    assert by_type == {"Missing Reading": 2, "Abnormal Spike": 3, "Duplicate Reading": 2,
                       "Negative Consumption": 1, "Delayed Reading": 1, "Inactive Meter": 1}
    assert sorted(e.event_id for e in events) == [f"DQE{i:08d}" for i in range(1, 11)]
    first = min(events, key=lambda e: e.event_id)
    assert (first.event_type, first.meter_id) == ("Missing Reading", "MTR2")
    delayed = [e for e in events if e.event_type == "Delayed Reading"]
    assert delayed[0].meter_id == "MTR2"


def test_executive_kpis(data):
    k = views.executive_kpis(data).collect()[0]
    assert k.total_consumption == Decimal("1909.000")
    assert (k.active_meters, k.total_meters) == (4, 5)
    assert (k.reading_success_rate, k.missing_reading_percentage) == (Decimal("75.00"), Decimal("25.00"))
    assert (k.anomaly_count, k.critical_meter_count) == (3, 1)
    assert k.latest_reading_timestamp == dt.datetime(2025, 2, 28, 23, 30)


def test_monthly_consumption(data):
    got = {(r.month, r.region_name, r.meter_type): (r.total_consumption, r.avg_daily_consumption)
           for r in views.monthly_consumption(data).collect()}
    assert got == {
        (1, "North", "Electricity"): (Decimal("100.000"), Decimal("100.000")),
        (1, "North", "Water"): (Decimal("0.000"), Decimal("0.000")),
        (2, "North", "Electricity"): (Decimal("10.000"), Decimal("5.000")),
        (2, "North", "Water"): (Decimal("-1.000"), Decimal("-1.000")),
        (2, "South", "Electricity"): (Decimal("1800.000"), Decimal("900.000")),
    }


def test_regional_health_averages(data):
    weighted = {r.region_name: r.avg_health_score for r in views.region_data_quality(data).collect()}
    per_meter = {r.region_name: r.avg_health_score for r in lookups.region_quality(data).collect()}
    assert weighted == {"North": Decimal("80.73"), "South": Decimal("57.00")}
    assert per_meter == {"North": Decimal("68.27"), "South": Decimal("63.00")}


def test_validation_report(data):
    report = {r.check_name: (r.failed_records, r.status) for r in checks.validation_report(data).collect()}
    failing = {k: v[0] for k, v in report.items() if v[1] == "FAIL"}
    assert failing == {"duplicate_readings_same_meter_timestamp": 1, "negative_consumption_values": 1,
                       "missing_values_where_not_expected": 1, "active_meters_have_readings": 1}
    assert len(report) == 11
    batch = {r.check_name: r.failed_records for r in checks.batch_validation(data).collect()}
    assert batch["duplicate_readings"] == 2


def test_february_measures(data):
    feb = [r for r in measures.monthly_measures(data).collect() if r.month == 2][0]
    assert feb.total_consumption == Decimal("1809.000")
    assert feb.previous_month_consumption == Decimal("100.000")
    assert feb.mom_consumption_change == pytest.approx(17.09)
    assert feb.average_daily_consumption == pytest.approx(1809 / 28)


def test_measure_slice_respects_filter_flow(data):
    # Meter counts ignore the date slicer; health measures see only the snapshot day.
    s = measures.Slicers(from_date="2025-01-01", to_date="2025-01-31")
    row = measures.measure_slice(data, ["total_consumption", "active_meters", "critical_meter_count"],
                                 [], s).collect()[0]
    assert row.total_consumption == Decimal("100.000")
    assert row.active_meters == 4
    assert row.critical_meter_count == 0


def test_kpi_cards_without_rows(data):
    s = measures.Slicers(region_name="Empty")
    row = measures.kpi_cards(data, s).collect()[0]
    assert row.total_consumption is None
    assert row.missing_reading_ratio is None
    assert row.reading_success_ratio == 1.0
    assert row.anomaly_count == 0


def test_health_score_drivers(data):
    from meterlake.operators.health import health_score_drivers
    rows = {r.meter_id: r for r in health_score_drivers(data.health).collect()}
    assert (rows["MTR2"].missing_points, rows["MTR2"].anomaly_points) == (7, 0)
    assert rows["MTR2"].staleness_points == pytest.approx(13.0) and rows["MTR2"].main_driver == "staleness"
    assert rows["MTR4"].lost_points == pytest.approx(49.0) and rows["MTR4"].main_driver == "anomalies"
    assert rows["MTR5"].staleness_points == pytest.approx(25.0)
    assert rows["MTR3"].main_driver is None and rows["MTR3"].lost_points is None


def test_slices_by_date_or_by_region_keep_every_group(data):
    by_month = measures.measure_slice(data, ["total_consumption", "active_meters", "total_meters"], ["month"])
    assert {r.month: (r.total_consumption, r.active_meters, r.total_meters) for r in by_month.collect()} == {
        1: (Decimal("100.000"), 4, 5), 2: (Decimal("1809.000"), 4, 5)}
    by_region = measures.measure_slice(data, ["average_daily_consumption", "previous_month_consumption"], ["region_name"])
    found = {r.region_name: r for r in by_region.collect()}
    assert found["North"].average_daily_consumption == pytest.approx(109 / 59)
    assert found["South"].average_daily_consumption == pytest.approx(1800 / 59)
    assert found["South"].previous_month_consumption is None


def test_spike_check_compares_readings_with_logged_events(data):
    def failed(d):
        return {r.check_name: r.failed_records for r in checks.validation_report(d).collect()}["anomaly_count_consistency"]

    assert failed(data) == 0
    log = data.raw_events.where("event_type <> 'Abnormal Spike'")
    assert failed(dataclasses.replace(data, events_table=log)) == 3


def test_pages_of_a_stored_event_log_equal_those_of_the_whole(spark):
    d = golden(spark)
    whole = lookups.events_by_severity(d, 100).collect()
    d.events_table = d.events.cache()
    for limit in (1, 3, 100):
        for offset in range(len(whole) + 1):
            assert lookups.events_by_severity(d, limit, offset).collect() == whole[offset:offset + limit]
