"""A warehouse load in which every key holds; rows with a bad key are set aside with the reason.

Rejection cascades: a customer of an unknown region takes its meters along, and they take their
readings.  Health and events come from the loaded rows alone.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.frames import stored, union_all
from meterlake.model import MeterData
from meterlake.plans.upsert import FEW, preference
from meterlake.schemas import READING_COLUMNS
from meterlake.sources.warehouse import DEFAULT_SCHEMA, warehouse_load

REJECTED = ["dim_customer", "dim_meter", "fact_meter_reading"]


def _known(rows: DataFrame, column: str, parents: DataFrame, key: str, reason: str) -> DataFrame:
    """``rows`` with ``reason``, null where ``column`` is a ``key`` of ``parents``."""
    keys = parents.select(F.col(key).alias("_key"))
    return rows.join(keys, F.col(column) == F.col("_key"), "left").withColumn(
        "reason", F.when(F.col("_key").isNull(), F.lit(reason))).drop("_key")


def _first_versions(readings: DataFrame) -> DataFrame:
    """``readings`` with reason ``repeated_reading`` on all rows of a reading_id but the preferred one.

    Copies are counted before versions are compared, so however often a reading was sent, only
    its different versions meet in a task.
    """
    versions = readings.groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    best = Window.partitionBy("reading_id").orderBy(preference().desc())
    kept = F.when(F.row_number().over(best) == 1, 1).otherwise(0)
    ranked = versions.withColumn("_kept", kept)
    copies = F.explode(F.sequence(1 - F.col("_kept"), F.col("_n") - F.col("_kept")))
    return ranked.select(*READING_COLUMNS, copies.alias("_copy")).select(
        *READING_COLUMNS, F.when(F.col("_copy") > 0, F.lit("repeated_reading")).alias("reason"))


def _chosen(readings: DataFrame) -> DataFrame:
    """The result of ``_first_versions``, which gets only readings whose reading_id comes more than once.

    To find these, ids and their counts are shuffled, not whole readings.  Up to ``FEW`` repeated
    ids go to every task; more are joined.
    """
    repeated = stored(readings.groupBy(F.col("reading_id").alias("_id")).count().where("count > 1").select("_id"))
    ids = F.broadcast(repeated) if repeated.count() <= FEW else repeated
    same = F.col("reading_id").eqNullSafe(F.col("_id"))
    once = readings.join(ids, same, "left_anti").select(*READING_COLUMNS, F.lit(None).cast("string").alias("reason"))
    return once.unionByName(_first_versions(readings.join(ids, same, "left_semi")))


def check_keys(d: MeterData) -> tuple[MeterData, dict[str, DataFrame]]:
    """The bundle of the rows whose keys hold, and per table the rejected rows with their reason.

    Reasons, the first that applies: unknown_region (customers), unknown_customer (meters),
    unknown_meter, outside_calendar and repeated_reading (readings).  Keys are compared exactly,
    and a null matches nothing.  Of readings that share a reading_id, the version that an upsert
    would keep is loaded.  Checked rows are written once, since loading and rejecting read them.
    """
    customers = stored(_known(d.customers, "region_id", F.broadcast(d.regions), "region_id", "unknown_region"))
    loaded_customers = customers.where("reason IS NULL").drop("reason")
    meters = stored(_known(d.meters, "customer_id", loaded_customers, "customer_id", "unknown_customer"))
    loaded_meters = meters.where("reason IS NULL").drop("reason")
    keyed = _known(d.readings, "meter_id", loaded_meters, "meter_id", "unknown_meter").withColumn(
        "reason", F.coalesce("reason", F.when(F.coalesce(d.calendar.contains_key(F.col("date_key")), F.lit(False)), None)
                             .otherwise("outside_calendar")))
    keyed = stored(keyed.select(*READING_COLUMNS, "reason"))
    versions = stored(_chosen(keyed.where("reason IS NULL")))
    loaded = replace(d, customers=loaded_customers, meters=loaded_meters,
                     readings=versions.where("reason IS NULL").drop("reason"))
    rejected = {"dim_customer": customers, "dim_meter": meters, "fact_meter_reading": keyed.unionByName(versions)}
    return loaded, {name: rows.where("reason IS NOT NULL") for name, rows in rejected.items()}


def checked_warehouse_load(d: MeterData, schema: str = DEFAULT_SCHEMA, location: str | None = None) -> DataFrame:
    """Load the rows whose keys hold into ``schema``, and the others into its ``rejected_*`` tables.

    Every table is replaced, so a rerun after a stop leaves the same contents.  Returns one row
    for each rejected row: table_name, row_id (its first column) and reason.
    """
    loaded, rejected = check_keys(d)
    warehouse_load(d.spark, loaded.tables(), schema=schema, location=location).collect()
    parts = []
    for name, rows in rejected.items():
        table = f"{schema}.rejected_{name}"
        rows.write.mode("overwrite").format("parquet").saveAsTable(table)
        parts.append(d.spark.table(table).select(F.lit(name).alias("table_name"), F.col(rows.columns[0]).cast("string").alias("row_id"), "reason"))
    return union_all(parts)


def _sql() -> str:
    from meterlake.operators.cleaning import CLEANED_READINGS_SQL
    from meterlake.plans.upsert import PREFERENCE_SQL
    return f"""WITH {CLEANED_READINGS_SQL},
customers AS (SELECT *, region_id IN (SELECT region_id FROM dim_region) IS TRUE AS good FROM dim_customer),
meters AS (SELECT *, customer_id IN (SELECT customer_id FROM customers WHERE good) AS good FROM dim_meter),
readings AS (
  SELECT *, CASE WHEN (meter_id IN (SELECT meter_id FROM meters WHERE good)) IS NOT TRUE THEN 'unknown_meter'
                 WHEN date_key NOT IN (SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER)
                                       FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)) THEN 'outside_calendar'
            END AS reason FROM cleaned),
ranked AS (SELECT *, row_number() OVER (PARTITION BY reading_id, reason IS NULL ORDER BY {PREFERENCE_SQL}) AS place FROM readings)
SELECT 'dim_customer' AS table_name, customer_id AS row_id, 'unknown_region' AS reason FROM customers WHERE NOT good
UNION ALL SELECT 'dim_meter', meter_id, 'unknown_customer' FROM meters WHERE NOT good
UNION ALL SELECT 'fact_meter_reading', reading_id, coalesce(reason, 'repeated_reading') FROM ranked WHERE reason IS NOT NULL OR place > 1"""


# The rejected rows of a load with the calendar of 2025.
CHECKED_WAREHOUSE_LOAD_SQL = _sql()
