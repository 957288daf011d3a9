"""A small hand-worked data set (invented for the tests) with known answers.

Calendar 2025-01-01..2025-02-28, so the 30-day window starts 2025-01-30 and
freshness is measured to 2025-03-01 00:00.
"""

import datetime as dt
from decimal import Decimal

from meterlake.model import MeterData
from meterlake.operators.calendar import Calendar
from meterlake.operators.cleaning import clean_readings
from meterlake.schemas import DIM_CUSTOMER, DIM_METER, DIM_REGION, RAW_READING

T = dt.datetime
D = dt.date

REGIONS = [(1, "North", "Testland"), (2, "South", "Testland"), (3, "Empty", "Testland")]
CUSTOMERS = [("C1", "First customer", "Residential", 1, "Northtown", D(2020, 1, 1)),
             ("C2", "Second customer", "Industrial", 2, "Southtown", D(2020, 1, 1))]
METERS = [("MTR1", "C1", "Electricity", D(2021, 1, 1), "Active", 1),
          ("MTR2", "C1", "Water", D(2021, 1, 1), "Active", 1),
          ("MTR3", "C1", "Heat", D(2021, 1, 1), "Inactive", 1),
          ("MTR4", "C2", "Electricity", D(2021, 1, 1), "Active", 1),
          ("MTR5", "C2", "Heat", D(2021, 1, 1), "Active", 1)]


def reading(rid, meter, ts, value, missing="False", estimated="False", anomaly="False",
            lag=dt.timedelta(hours=1)):
    key = int(ts.strftime("%Y%m%d"))
    return (rid, meter, key, ts, value, missing, estimated, anomaly, ts + lag)


READINGS = [
    reading("READ1", "MTR1", T(2025, 1, 29, 10), "100", anomaly="True"),
    reading("READ2", "MTR1", T(2025, 2, 28, 23), "10", estimated="True", lag=dt.timedelta(hours=24)),
    reading("READ3", "MTR2", T(2025, 1, 30, 8), "5", missing="True"),
    reading("READ4", "MTR2", T(2025, 2, 26, 20), "-1", lag=dt.timedelta(hours=24, minutes=30)),
    reading("READ5", "MTR4", T(2025, 2, 27, 0), "900", anomaly="True"),
    reading("READ6", "MTR4", T(2025, 2, 27, 0), "900", anomaly="True"),
    reading("READ7", "MTR4", T(2025, 2, 28, 23, 30), None, missing="True"),
    reading("READ8", "MTR1", T(2025, 2, 10, 6), "abc", None, None, None),
]


def golden(spark) -> MeterData:
    raw = spark.createDataFrame(READINGS, RAW_READING)
    return MeterData(
        spark=spark,
        regions=spark.createDataFrame(REGIONS, DIM_REGION),
        customers=spark.createDataFrame(CUSTOMERS, DIM_CUSTOMER),
        meters=spark.createDataFrame(METERS, DIM_METER),
        readings=clean_readings(raw),
        calendar=Calendar.between("2025-01-01", "2025-02-28"),
    )


def dec(x) -> Decimal:
    return Decimal(str(x))
