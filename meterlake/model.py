"""The table bundle every report works on.

``MeterData`` holds the dimension tables, the cleaned readings and the
calendar, and derives health and the event log once, lazily.  Nothing is
computed until a report is written or collected.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators.calendar import DEFAULT_END, DEFAULT_START, Calendar
from meterlake.operators.cleaning import DEFAULT_NOW, clean_readings
from meterlake.operators.events import DEFAULT_DETECTED_AT, quality_event_log, quality_events
from meterlake.operators.health import (meter_health_scores, meter_health_snapshot,
                                         meter_reading_stats, scored_meters)
from meterlake.sources.tables import read_raw


@dataclass
class MeterData:
    spark: SparkSession
    regions: DataFrame
    customers: DataFrame
    meters: DataFrame
    readings: DataFrame
    calendar: Calendar = field(default_factory=Calendar.between)
    profile: DataFrame | None = None
    now: dt.datetime = DEFAULT_NOW
    detected_at: dt.datetime = DEFAULT_DETECTED_AT
    health_table: DataFrame | None = None
    events_table: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END,
             now: dt.datetime = DEFAULT_NOW, detected_at: dt.datetime = DEFAULT_DETECTED_AT,
             ) -> "MeterData":
        """Read the raw tables of ``folder`` and clean the readings."""
        return cls(
            spark=spark,
            regions=read_raw(spark, folder, "dim_region"),
            customers=read_raw(spark, folder, "dim_customer"),
            meters=read_raw(spark, folder, "dim_meter"),
            readings=clean_readings(read_raw(spark, folder, "fact_meter_reading")),
            calendar=Calendar.between(start, end),
            profile=read_raw(spark, folder, "usage_profile"),
            now=now,
            detected_at=detected_at,
        )

    @cached_property
    def dates(self) -> DataFrame:
        return self.calendar.frame(self.spark)

    @cached_property
    def stats(self) -> DataFrame:
        """Per-meter reading figures (see ``meter_reading_stats``)."""
        return meter_reading_stats(self.readings, self.calendar)

    @cached_property
    def health_snapshot(self) -> DataFrame:
        """The health table with its HLTH keys."""
        if self.health_table is not None:
            return self.health_table
        return meter_health_snapshot(self.meters, self.readings, self.calendar, stats=self.stats)

    @cached_property
    def health(self) -> DataFrame:
        """Health rows as reports use them (joined on meter_id; no surrogate key needed)."""
        if self.health_table is not None:
            return self.health_table
        return meter_health_scores(self.meters, self.readings, self.calendar, stats=self.stats)

    @cached_property
    def figures(self) -> DataFrame:
        """One row per meter: status, reading figures and health, from one pass over the readings."""
        if self.health_table is None:
            return scored_meters(self.meters, self.stats, self.calendar)
        return self.meters.select("meter_id", "status").join(self.stats, "meter_id", "left").join(
            self.health_table, "meter_id", "left")

    @cached_property
    def raw_events(self) -> DataFrame:
        """Event rows before numbering: enough for counts and summaries."""
        if self.events_table is not None:
            return self.events_table
        return quality_events(self.readings, self.meters, self.calendar, self.detected_at)

    @cached_property
    def events(self) -> DataFrame:
        if self.events_table is not None:
            return self.events_table
        return quality_event_log(self.readings, self.meters, self.calendar, self.detected_at,
                                 events=self.raw_events)

    @cached_property
    def context(self) -> DataFrame:
        """Meters with their customer and region; unknown customers or regions drop out.

        Regions are a fixed, small table and are broadcast; customers grow
        with the data, so that join is left to the planner (AQE).
        """
        customers = self.customers.select("customer_id", "customer_type", "region_id")
        regions = self.regions.select("region_id", "region_name")
        return (self.meters.join(customers, "customer_id")
                .join(F.broadcast(regions), "region_id")
                .select("meter_id", "customer_id", "meter_type", "status",
                        "expected_readings_per_day", "customer_type", "region_name"))

    def tables(self) -> dict[str, DataFrame]:
        """The seven cleaned and derived tables, parents before children."""
        return {
            "dim_date": self.dates, "dim_region": self.regions, "dim_customer": self.customers,
            "dim_meter": self.meters, "fact_meter_reading": self.readings,
            "fact_meter_health": self.health_snapshot, "fact_data_quality_event": self.events,
        }

    def in_calendar(self, readings: DataFrame | None = None) -> DataFrame:
        r = self.readings if readings is None else readings
        return r.filter(self.calendar.contains_key(F.col("date_key")))
