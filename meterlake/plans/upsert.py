"""Incremental merge of reading batches into a readings table keyed by reading_id.

The table is stored in one part per month of the reading's date.  A batch rewrites the months its
readings fall in, before or after a correction, and leaves the others as they are.  Daily and
monthly consumption can be kept beside it: they are recomputed for the same months and change in
the same commit.  A run that stops goes on with the first batch not applied, and applying a batch
twice changes nothing, because the merge keeps the preferred version of each reading_id.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.numbers import idiv
from meterlake.model import MeterData
from meterlake.operators import views
from meterlake.schemas import DAILY_CONSUMPTION, MONTHLY_CONSUMPTION, READING, READING_COLUMNS
from meterlake.sources.parts import PartedTables

REPORTS = {"daily": DAILY_CONSUMPTION, "monthly": MONTHLY_CONSUMPTION}


def preference() -> Column:
    """Latest ingestion, then largest value (nulls last), then the other columns, largest first.

    The struct holds every column, so its maximum is the preferred version itself.
    """
    first = ["ingestion_timestamp", "consumption_value"]
    return F.struct(*first, *[c for c in READING_COLUMNS if c not in first])


def merge_latest(rows: DataFrame) -> DataFrame:
    """One row per reading_id: its preferred version (a map-side-combined aggregate)."""
    kept = rows.groupBy("reading_id").agg(F.max(preference()).alias("_k"))
    return kept.select(*[F.col("_k")[c].alias(c) for c in READING_COLUMNS])


def _month() -> Column:
    """The part a reading lies in: the year and month of its date, 0 without one."""
    return F.coalesce(idiv(F.col("date_key"), F.lit(100)), F.lit(0)).cast("int").alias("part")


def current(spark: SparkSession, table: str) -> tuple[int, DataFrame, set[str]]:
    """(version, rows, applied batch ids) of the newest committed version."""
    tables = PartedTables(spark, table)
    return tables.number, tables.read("readings", READING).drop("part"), tables.done


# Up to so many incoming ids go to every task that looks for their earlier versions.
FEW = 100_000


def touched_months(tables: PartedTables, incoming: DataFrame) -> set[int]:
    """The months of incoming readings, and those that hold an earlier version of one.

    Of the stored readings only the ids are read, and only those of months not known to be touched.
    """
    counts = {row.part: row["count"] for row in incoming.groupBy(_month()).count().collect()}
    others = set(tables.places.get("readings", {})) - set(counts)
    if not others:
        return set(counts)
    ids = incoming.select(F.col("reading_id").alias("_id"))
    ids = F.broadcast(ids) if sum(counts.values()) <= FEW else ids
    held = tables.read("readings", READING, others).select("reading_id", "part")
    before = held.join(ids, F.col("reading_id").eqNullSafe(F.col("_id")), "left_semi")
    return set(counts) | {row.part for row in before.select("part").distinct().collect()}


def apply_batches(spark: SparkSession, table: str, batches: DataFrame, batch_column: str = "batch_id",
                  max_batches: int | None = None, reports: MeterData | None = None) -> DataFrame:
    """Merge the not yet applied batches (oldest first, up to ``max_batches``) into the table.

    ``batches`` holds reading rows plus ``batch_column``.  Returns the table after the merge.
    With ``reports``, whose meters, customers, regions and calendar are used, the tables of daily
    and monthly consumption are kept too (see ``read_report``); a table has them from its first
    batch on or not at all.
    """
    tables = PartedTables(spark, table)
    _merge(tables, batches, batch_column, _pending(tables, batches, batch_column)[:max_batches], reports)
    return tables.read("readings", READING).drop("part")


def apply_in_steps(spark: SparkSession, table: str, batches: DataFrame, step: int, batch_column: str = "batch_id",
                   reports: MeterData | None = None) -> DataFrame:
    """Merge every batch not yet applied as ``apply_batches`` does, with a commit after each ``step`` of them."""
    tables = PartedTables(spark, table)
    pending = _pending(tables, batches, batch_column)
    for start in range(0, len(pending), step):
        _merge(tables, batches, batch_column, pending[start:start + step], reports)
    return tables.read("readings", READING).drop("part")


def _pending(tables: PartedTables, batches: DataFrame, batch_column: str) -> list:
    ids = sorted(r[0] for r in batches.select(batch_column).distinct().collect())
    return [b for b in ids if str(b) not in tables.done]


def _merge(tables: PartedTables, batches: DataFrame, batch_column: str, pending: list, reports: MeterData | None) -> None:
    if not pending:
        return
    # Only the first use below scans all arrivals; the readings of these batches wait on disk for the others.
    incoming = batches.filter(F.col(batch_column).isin(pending)).select(*READING_COLUMNS).persist(StorageLevel.DISK_ONLY)
    try:
        months = touched_months(tables, incoming)
        earlier = tables.read("readings", READING, months).drop("part")
        tables.replace("readings", READING, merge_latest(earlier.unionByName(incoming)).select("*", _month()), months)
    finally:
        incoming.unpersist()
    if reports:
        _replace_reports(tables, replace(reports, readings=tables.read("readings", READING, months).drop("part")), months)
    tables.commit({str(b) for b in pending})


def _replace_reports(tables: PartedTables, d: MeterData, months: set[int]) -> None:
    """Recompute both reports for ``months``, whose readings ``d`` holds.

    The readings are reduced to meter-days once.  These wait on disk for the second report, so they
    take no memory from the tasks.
    """
    days = views.report_days(d).persist(StorageLevel.DISK_ONLY)
    try:
        daily = views.daily_consumption(d, days).withColumn("part", F.date_format("date", "yyyyMM").cast("int"))
        monthly = views.monthly_consumption(d, days).withColumn("part", F.col("year") * 100 + F.col("month"))
        tables.replace("daily", DAILY_CONSUMPTION, daily, months)
        tables.replace("monthly", MONTHLY_CONSUMPTION, monthly, months)
    finally:
        days.unpersist()


def read_report(spark: SparkSession, table: str, name: str) -> DataFrame:
    """The stored ``daily`` or ``monthly`` consumption, as of the last batch applied."""
    return PartedTables(spark, table).read(name, REPORTS[name]).drop("part")


def daily_batches(readings: DataFrame) -> DataFrame:
    """Stand-in arrivals: readings with the ingestion date (yyyy-MM-dd) as batch id."""
    return readings.withColumn("batch_id", F.date_format("ingestion_timestamp", "yyyy-MM-dd"))


# The order of ``preference`` in SQL, best version first.
PREFERENCE_SQL = ", ".join(
    ["ingestion_timestamp DESC", "consumption_value DESC NULLS LAST"]
    + [f"{c} DESC NULLS LAST" for c in READING_COLUMNS if c not in ("ingestion_timestamp", "consumption_value")])


def _upsert_sql() -> str:
    from meterlake.operators.cleaning import CLEANED_READINGS_SQL
    return f"""WITH {CLEANED_READINGS_SQL},
ranked AS (SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY {PREFERENCE_SQL}) AS rn FROM cleaned)
SELECT {", ".join(READING_COLUMNS)} FROM ranked WHERE rn = 1"""


# The final table of the merge, stated over the raw readings in one statement.
INCREMENTAL_READING_UPSERT_SQL = _upsert_sql()


def _reports_sql() -> str:
    from meterlake.operators.cleaning import CLEANED_READINGS_SQL
    arrived = CLEANED_READINGS_SQL.replace("cleaned AS", "arrived AS")
    kept = f"""cleaned AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY {PREFERENCE_SQL}) AS rn FROM arrived) WHERE rn = 1)"""
    return views.DAILY_CONSUMPTION_SQL.replace(CLEANED_READINGS_SQL, f"{arrived}, {kept}")


# Daily consumption of the versions that the merge keeps.
INCREMENTAL_REPORT_TABLES_SQL = _reports_sql()
