"""The demand forecast against what the month really brought."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterlake.model import MeterData
from meterlake.operators.accounting import monthly_demand_forecast
from meterlake.operators.views import daily_consumption


@pytest.fixture(scope="module")
def data(spark, data_root):
    return MeterData.load(spark, f"{data_root}/sf0.01")


def test_forecast_is_near_the_month_that_followed(data):
    forecast = {tuple(r[:2]): r[2] for r in monthly_demand_forecast(data).collect()}
    actual = {tuple(r[:2]): float(r[2]) for r in daily_consumption(data).where(F.month("date") == 12)
              .groupBy("region_name", "meter_type").agg(F.sum("total_consumption")).collect()}
    missed = sum(abs(forecast.get(k, 0) - actual.get(k, 0)) for k in forecast.keys() | actual.keys())
    assert all(v >= 0 for v in forecast.values())
    assert missed <= 0.15 * sum(actual.values())


def test_rows_that_came_later_do_not_matter(data):
    start = F.lit(dt.datetime(2025, 12, 1).isoformat(sep=" ")).cast("timestamp_ntz")
    early = MeterData(data.spark, data.regions, data.customers, data.meters,
                      data.readings.where((F.col("ingestion_timestamp") < start) & (F.col("date_key") < 20251201)),
                      data.calendar, data.profile)
    from_early, from_all = ({tuple(r[:2]): r[2] for r in monthly_demand_forecast(d).collect()} for d in (early, data))
    assert from_early == pytest.approx(from_all)
