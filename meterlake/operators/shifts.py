"""Lasting changes in a meter's level of use, beyond the season: leaks, faults, changed occupancy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.model import MeterData
from meterlake.operators.accounting import GAP_FILLED_CONSUMPTION_SQL, gap_filled_consumption

# Calendar dates on each side of a change, and how many of them must be measured.
SIDE_DAYS, LEAST_DAYS = 28, 14


def usage_level_shifts(d: MeterData, side: int = SIDE_DAYS, least: int = LEAST_DAYS) -> DataFrame:
    """The date at which each active meter's level of use changed most, and by which factor.

    A measured day counts as its use over what the usage profile expects of such a meter in that
    month.  The level on either side of a date is the median of these over ``side`` calendar dates.
    Changes up and down by the same factor are equally large; ties go to the earliest date.  Meters
    without enough measured days around any date have no row.
    """
    meters = d.meters.join(d.customers.select("customer_id", "customer_type"), "customer_id").select(
        "meter_id", "customer_type", "meter_type")
    # One row for each customer type, meter type and month: broadcast.
    profile = F.broadcast(d.profile.where("expected_daily_consumption > 0").select(
        "customer_type", "meter_type", "month", F.col("expected_daily_consumption").alias("expected")).distinct())
    days = (gap_filled_consumption(d).withColumn("date", F.to_date(F.col("date_key").cast("string"), "yyyyMMdd"))
            .withColumn("month", F.month("date")).join(meters, "meter_id").join(profile, ["customer_type", "meter_type", "month"], "left")
            .select("meter_id", "date", F.unix_date("date").alias("day"),
                    F.when(F.col("source") == "measured", F.col("daily_value") / F.col("expected")).alias("index")))
    by_day = Window.partitionBy("meter_id").orderBy("day")  # one row for each calendar date
    sides = {"before": by_day.rangeBetween(-side, -1), "after": by_day.rangeBetween(0, side - 1)}
    levels = days.select("meter_id", "date", *[c for name, window in sides.items() for c in (
        F.count("index").over(window).alias(f"days_{name}"), F.percentile("index", 0.5).over(window).alias(f"level_{name}"))])
    before, after = F.col("level_before"), F.col("level_after")
    found = levels.where((F.least("days_before", "days_after") >= least) & (before > 0) & (after > 0))
    best = found.groupBy("meter_id").agg(F.min(F.struct(
        (-F.greatest(after / before, before / after)).alias("size"), "date", "level_before", "level_after")).alias("best"))
    return best.select("meter_id", F.col("best.date").alias("shift_date"), "best.level_before", "best.level_after",
                       (F.col("best.level_after") / F.col("best.level_before")).alias("change"))


# The result for the calendar of 2025.
USAGE_LEVEL_SHIFTS_SQL = f"""WITH filled AS ({GAP_FILLED_CONSUMPTION_SQL}),
days AS (
  SELECT f.meter_id, strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d')::DATE AS day,
         CASE WHEN source = 'measured' AND expected_daily_consumption > 0 THEN daily_value / expected_daily_consumption END AS v
  FROM filled f JOIN dim_meter m ON m.meter_id = f.meter_id JOIN dim_customer c ON c.customer_id = m.customer_id
  LEFT JOIN usage_profile p ON p.customer_type = c.customer_type AND p.meter_type = m.meter_type AND p.month = f.date_key // 100 % 100),
levels AS (
  SELECT meter_id, day, count(v) OVER b AS n_before, median(v) OVER b AS level_before, count(v) OVER a AS n_after, median(v) OVER a AS level_after
  FROM days WINDOW b AS (PARTITION BY meter_id ORDER BY day RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING),
                   a AS (PARTITION BY meter_id ORDER BY day RANGE BETWEEN CURRENT ROW AND INTERVAL 27 DAY FOLLOWING))
SELECT meter_id, day AS shift_date, level_before, level_after, level_after / level_before AS change FROM levels
WHERE n_before >= 14 AND n_after >= 14 AND level_before > 0 AND level_after > 0
QUALIFY row_number() OVER (PARTITION BY meter_id
  ORDER BY greatest(level_after / level_before, level_before / level_after) DESC, day) = 1"""
