"""The reporting calendar (dim_date).

The calendar is a job parameter rather than a table: a sorted set of dates,
by default every day of 2025.  It is small (one row per day) and known on the
driver, so operators can use its bounds as literals and broadcast its rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.schemas import DIM_DATE

DEFAULT_START = "2025-01-01"
DEFAULT_END = "2025-12-31"


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_key_of(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


@dataclass(frozen=True)
class Calendar:
    """An ordered set of calendar dates; contiguous unless built with gaps."""

    dates: tuple[dt.date, ...]

    @classmethod
    def between(cls, start=DEFAULT_START, end=DEFAULT_END) -> "Calendar":
        first, last = _as_date(start), _as_date(end)
        if last < first:
            return cls(())
        days = (last - first).days + 1
        return cls(tuple(first + dt.timedelta(days=i) for i in range(days)))

    @classmethod
    def of(cls, dates) -> "Calendar":
        return cls(tuple(sorted({_as_date(d) for d in dates})))

    @property
    def keys(self) -> list[int]:
        return [date_key_of(d) for d in self.dates]

    @property
    def first(self) -> dt.date:
        return self.dates[0]

    @property
    def last(self) -> dt.date:
        return self.dates[-1]

    @property
    def last_key(self) -> int | None:
        return date_key_of(self.last) if self.dates else None

    @property
    def contiguous(self) -> bool:
        return not self.dates or (self.last - self.first).days + 1 == len(self.dates)

    def as_of(self) -> dt.datetime | None:
        """Midnight after the last calendar date."""
        if not self.dates:
            return None
        return dt.datetime.combine(self.last + dt.timedelta(days=1), dt.time())

    def trailing_keys(self, days: int = 30, end: dt.date | None = None) -> list[int]:
        """Keys of the last ``days`` calendar dates up to ``end`` (default: the last date)."""
        chosen = [d for d in self.dates if end is None or d <= end]
        return [date_key_of(d) for d in chosen[-days:]]

    def contains_key(self, key: Column) -> Column:
        """Predicate: the date_key is a calendar date."""
        if not self.dates:
            return F.lit(False)
        if self.contiguous:
            return key.between(date_key_of(self.first), date_key_of(self.last))
        return key.isin(self.keys)

    def months(self) -> list[tuple[int, int, dt.date, int]]:
        """(year, month, last calendar date in it, number of calendar days) per month."""
        out: dict[tuple[int, int], list[dt.date]] = {}
        for d in self.dates:
            out.setdefault((d.year, d.month), []).append(d)
        return [(y, m, ds[-1], len(ds)) for (y, m), ds in sorted(out.items())]

    def frame(self, spark: SparkSession) -> DataFrame:
        """The dim_date rows: key, date, ISO week, month name, quarter, weekend flag."""
        if self.contiguous and self.dates:
            days = spark.range(len(self.dates)).select(
                F.date_add(F.lit(self.first), F.col("id").cast("int")).alias("full_date"))
        else:
            days = spark.createDataFrame([(d,) for d in self.dates], "full_date date")
        return date_dimension_from(days)


def date_dimension_from(days: DataFrame) -> DataFrame:
    d = F.col("full_date")
    out = days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        d.alias("full_date"),
        F.dayofmonth(d).alias("day"),
        F.weekofyear(d).alias("week"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )
    return out.select([F.col(f.name).cast(f.dataType) for f in DIM_DATE.fields])


def date_dimension(spark: SparkSession, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """dim_date for every day from start to end inclusive."""
    return Calendar.between(start, end).frame(spark)
