"""The daily batch run and the orphan quarantine."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from meterlake.model import MeterData
from meterlake.operators.checks import batch_validation
from meterlake.operators.cleaning import DEFAULT_NOW, classify_orphans
from meterlake.operators.events import DEFAULT_DETECTED_AT
from meterlake.schemas import WAREHOUSE_SCHEMAS
from meterlake.sources.csv import csv_export, sample_export
from meterlake.sources.warehouse import bundle_from_tables

log = logging.getLogger(__name__)


def write_tables(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write each table as Parquet under ``folder`` (replacing) and return them read back.

    Health and events are derived from the written readings, so the readings
    are cleaned once and every later table reads the stored copy.
    """
    spark = next(iter(tables.values())).sparkSession
    out = {}
    for name, df in tables.items():
        path = f"{folder.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        out[name] = spark.read.schema(WAREHOUSE_SCHEMAS[name]).parquet(path)
    return out


def daily_refresh(spark: SparkSession, source: str, target: str, start=None, end=None,
                  detected_at: dt.datetime = DEFAULT_DETECTED_AT,
                  sample_rows: int = 250) -> DataFrame:
    """Clean, derive, write and export everything; report the batch checks.

    ``target`` receives ``tables/<name>`` (Parquet), ``csv/<name>.csv`` and
    ``csv/<name>_sample.csv``.  Every write replaces, so a rerun after a stop
    gives the same outputs.  Failing checks are logged, not raised.
    """
    kwargs = {k: v for k, v in (("start", start), ("end", end)) if v is not None}
    d = MeterData.load(spark, source, detected_at=detected_at, **kwargs)
    folder = target.rstrip("/")
    first = write_tables({"dim_date": d.dates, "dim_region": d.regions, "dim_customer": d.customers,
                          "dim_meter": d.meters, "fact_meter_reading": d.readings},
                         f"{folder}/tables")
    stored = MeterData(spark=spark, regions=first["dim_region"], customers=first["dim_customer"],
                       meters=first["dim_meter"], readings=first["fact_meter_reading"],
                       calendar=d.calendar, detected_at=detected_at)
    derived = write_tables({"fact_meter_health": stored.health_snapshot,
                            "fact_data_quality_event": stored.events}, f"{folder}/tables")
    tables = {**first, **derived}
    csv_export(tables, f"{folder}/csv").collect()
    sample_export(tables, f"{folder}/csv", sample_rows).collect()
    checks = batch_validation(bundle_from_tables(spark, tables, d.calendar)).cache()
    for row in checks.filter("status != 'PASS'").collect():
        log.warning("batch check %s failed with %d records", row.check_name, row.failed_records)
    return checks


def quarantine_orphans(d: MeterData, accepted_path: str, quarantine_path: str,
                       now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Write accepted readings and quarantined rows (with reason); return the quarantine.

    The classification is computed once and kept for both writes.
    """
    classified = classify_orphans(d.readings, d.meters, d.calendar, now).persist()
    try:
        classified.filter("quarantine_reason IS NULL").drop("quarantine_reason") \
            .write.mode("overwrite").parquet(accepted_path)
        classified.filter("quarantine_reason IS NOT NULL").write.mode("overwrite").parquet(quarantine_path)
    finally:
        classified.unpersist()
    return d.spark.read.parquet(quarantine_path)
