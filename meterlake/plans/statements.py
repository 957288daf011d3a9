"""Monthly usage statements, which settle late readings and corrections on the next statement.

A month closes at midnight after its last day.  Its statement bills the use known at that close,
and by how much the use of earlier months has changed since the close before.  What arrives later
never changes a statement once it is issued.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.numbers import idiv, ntz
from meterlake.model import MeterData
from meterlake.operators.cleaning import CLEANED_READINGS_SQL, READING_KEY, resolution_order
from meterlake.operators.views import total_decimal
from meterlake.plans.upsert import PREFERENCE_SQL, preference
from meterlake.schemas import CUSTOMER_STATEMENT
from meterlake.sources.parts import PartedTables


def closing_time(month: int) -> dt.datetime:
    """When a month, given as yyyymm, closes."""
    year, number = divmod(month, 100)
    return dt.datetime(year + number // 12, number % 12 + 1, 1)


def calendar_months(d: MeterData) -> list[int]:
    return [year * 100 + month for year, month, _, _ in d.calendar.months()]


def customer_statements(d: MeterData, months: list[int] | None = None) -> DataFrame:
    """One statement per meter and month of the calendar, or of the ``months`` (yyyymm) in it.

    Per reading_id the version counts that the incremental merge would hold at the close, and of
    versions with the same meter and capture time the one that duplicate resolution keeps.  Both
    choices are aggregates for all closes at once, so neither a busy meter nor a large group of
    copies has to fit into a task.
    """
    every = calendar_months(d)
    months = every if months is None else [m for m in every if m in months]
    if not months:
        return d.spark.createDataFrame([], CUSTOMER_STATEMENT)
    before = dict(zip(every[1:], every))
    closes = sorted({*months, *(before[m] for m in months if m in before)})
    arrived = F.col("ingestion_timestamp")
    since = F.year(arrived) * 100 + F.month(arrived)
    versions = d.readings.where(arrived < ntz(closing_time(months[-1]))).groupBy("reading_id", since.alias("since")).agg(
        F.max(preference()).alias("version"))
    # A version is in force from the month it arrived in until the month of the next version.
    until = F.lead("since").over(Window.partitionBy("reading_id").orderBy("since"))
    versions = versions.withColumn("until", until).select("version.*", "since", "until").where(F.col("meter_id").isNotNull())

    def counted(close: int) -> Column:
        in_force = (F.col("since") <= close) & (F.col("until").isNull() | (F.col("until") > close))
        return F.min(F.when(in_force, resolution_order())).alias(f"at_{close}")

    def total(close: int, of: list[int]) -> Column:
        # The order holds the date as e and the value, negated, as d.
        month = idiv(F.col(f"at_{close}.e"), F.lit(100))
        return total_decimal(F.when(month.isin(of), -F.col(f"at_{close}.d")))

    def adjustment(month: int) -> Column:
        earlier = [m for m in every if m < month]
        return total(month, earlier) - total(before[month], earlier) if earlier else F.lit(0)

    known = versions.groupBy(*READING_KEY).agg(*map(counted, closes))
    figures = known.groupBy("meter_id").agg(*[
        F.struct(total(m, [m]).alias("consumption"), adjustment(m).cast("decimal(18,3)").alias("adjustment")).alias(f"in_{m}")
        for m in months])

    def statement(month: int) -> Column:
        none = F.lit(0).cast("decimal(18,3)")
        return F.struct(F.lit(month // 100).alias("year"), F.lit(month % 100).alias("month"),
                        *[F.coalesce(F.col(f"in_{month}.{c}"), none).alias(c) for c in ("consumption", "adjustment")])

    rows = d.meters.select("customer_id", "meter_id").join(figures, "meter_id", "left").select(
        "customer_id", "meter_id", F.inline(F.array(*map(statement, months))))
    return rows.withColumn("billed_consumption", (F.col("consumption") + F.col("adjustment")).cast("decimal(18,3)"))


def issue_statements(d: MeterData, folder: str) -> DataFrame:
    """Add the statements of months that closed by ``d.now`` to the table in ``folder``.

    Months that have statements keep them, whatever has arrived since.  Returns the whole table.
    """
    table = PartedTables(d.spark, folder)
    months = [m for m in calendar_months(d) if closing_time(m) <= d.now and str(m) not in table.done]
    if months:
        rows = customer_statements(d, months).withColumn("part", F.col("year") * 100 + F.col("month"))
        table.replace("statements", CUSTOMER_STATEMENT, rows, set(months))
        table.commit({str(m) for m in months})
    return table.read("statements", CUSTOMER_STATEMENT).drop("part")


# The statements of 2025, each close worked out by itself from all readings that had arrived.
CUSTOMER_STATEMENTS_SQL = f"""WITH {CLEANED_READINGS_SQL},
closes AS (SELECT CAST(n AS INTEGER) AS close, make_timestamp(2025 + n // 12, n % 12 + 1, 1, 0, 0, 0) AS closed_at
           FROM range(1, 13) t(n)),
versions AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY close, reading_id ORDER BY {PREFERENCE_SQL}) AS rn
  FROM cleaned JOIN closes ON ingestion_timestamp < closed_at) WHERE rn = 1),
counted AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY close, meter_id, reading_timestamp
    ORDER BY ingestion_timestamp DESC, reading_id, consumption_value DESC NULLS LAST, date_key,
             is_missing DESC, is_estimated DESC, is_anomaly DESC) AS rn FROM versions) WHERE rn = 1),
known AS (SELECT meter_id, close, date_key // 100 - 202500 AS month, sum(consumption_value) AS used
          FROM counted WHERE date_key // 100 BETWEEN 202501 AND 202512 GROUP BY 1, 2, 3),
figures AS (
  SELECT m.customer_id, m.meter_id, c.close,
         coalesce((SELECT sum(used) FROM known k WHERE k.meter_id = m.meter_id AND k.close = c.close AND k.month = c.close), 0) AS own,
         coalesce((SELECT sum(used) FROM known k WHERE k.meter_id = m.meter_id AND k.close = c.close AND k.month < c.close), 0)
         - coalesce((SELECT sum(used) FROM known k WHERE k.meter_id = m.meter_id AND k.close = c.close - 1 AND k.month < c.close), 0)
           AS changed
  FROM dim_meter m CROSS JOIN closes c)
SELECT customer_id, meter_id, 2025 AS year, close AS month, CAST(own AS DECIMAL(18,3)) AS consumption,
       CAST(changed AS DECIMAL(18,3)) AS adjustment, CAST(own + changed AS DECIMAL(18,3)) AS billed_consumption
FROM figures"""
