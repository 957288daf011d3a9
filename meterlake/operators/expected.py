"""Expected readings and expected consumption.

The expected grid has one row per active meter per calendar day; it is
generated per meter row from the (small, driver-known) calendar instead of
joining meters to dates.  Expected consumption comes from the usage profile:
base use per customer type and meter type times a monthly factor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.numbers import idiv
from meterlake.model import MeterData


def _calendar_keys(d: MeterData):
    return F.array(*[F.lit(k) for k in d.calendar.keys])


def expected_reading_grid(d: MeterData) -> DataFrame:
    """Active meter x calendar day, with reading counts and a gap flag.

    Each meter meets one list of its days with readings, and its days without are added after that
    join, so the grid itself is never shuffled or sorted.
    """
    counts = d.in_calendar().groupBy("meter_id", "date_key").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.count_if(~F.col("is_missing")).alias("received_count")).where(F.col("date_key").isin(d.calendar.keys))
    days = counts.groupBy("meter_id").agg(F.collect_list(F.struct("date_key", "reading_count", "received_count")).alias("days"))
    none = F.lit(0).cast("long")
    gaps = F.transform(F.array_except(_calendar_keys(d), F.coalesce("days.date_key", F.array().cast("array<int>"))),
                       lambda key: F.struct(key.alias("date_key"), none.alias("reading_count"), none.alias("received_count")))
    meters = d.meters.filter(F.col("status") == "Active").select("meter_id", "expected_readings_per_day")
    grid = meters.join(days, "meter_id", "left").select(
        "meter_id", "expected_readings_per_day", F.inline(F.when(F.col("days").isNull(), gaps).otherwise(F.concat("days", gaps))))
    return grid.select("meter_id", "date_key", "expected_readings_per_day", "reading_count", "received_count",
                       (F.col("reading_count") == 0).alias("is_gap"))


def meter_completeness(d: MeterData) -> DataFrame:
    """Monthly readings expected, distinct real capture times received, and gap days."""
    months = d.calendar.months()
    month_info = F.array(*[F.struct(F.lit(y).alias("year"), F.lit(m).alias("month"),
                                    F.lit(n).alias("days")) for y, m, _, n in months])
    grid = d.meters.filter(F.col("status") == "Active").select(
        "meter_id", "expected_readings_per_day", F.inline(month_info))
    dated = (d.in_calendar()
             .withColumn("year", idiv(F.col("date_key"), F.lit(10000)).cast("int"))
             .withColumn("month", (idiv(F.col("date_key"), F.lit(100)) % 100).cast("int")))
    received = (dated.filter(~F.col("is_missing"))
                .select("meter_id", "year", "month", "reading_timestamp").distinct()
                .groupBy("meter_id", "year", "month").agg(F.count(F.lit(1)).alias("received_count")))
    active_days = (dated.select("meter_id", "year", "month", "date_key").distinct()
                   .groupBy("meter_id", "year", "month").agg(F.count(F.lit(1)).alias("_days_with_rows")))
    joined = (grid.join(received, ["meter_id", "year", "month"], "left")
              .join(active_days, ["meter_id", "year", "month"], "left"))
    expected = (F.col("days") * F.col("expected_readings_per_day")).cast("long")
    received_count = F.coalesce("received_count", F.lit(0)).cast("long")
    return joined.select(
        "meter_id", "year", "month", expected.alias("expected_count"),
        received_count.alias("received_count"),
        (F.col("days") - F.coalesce("_days_with_rows", F.lit(0))).cast("long").alias("gap_days"),
        F.try_divide(received_count, expected).cast("double").alias("completeness"))


def silent_meter_runs(d: MeterData) -> DataFrame:
    """Per active meter: runs of consecutive calendar days without a real reading.

    Real days are reduced to one row per meter and calendar day first, so the
    per-meter window holds at most one row per calendar day.
    """
    spark = d.spark
    dates = d.calendar.dates
    n = len(dates)
    index = spark.createDataFrame([(k, i) for i, k in enumerate(d.calendar.keys)],
                                  "date_key int, idx int")
    idx_dates = F.array(*[F.lit(x) for x in dates])
    real = (d.readings.filter(~F.col("is_missing") & F.col("meter_id").isNotNull())
            .select("meter_id", "date_key").distinct()
            .join(F.broadcast(index), "date_key"))  # one row per calendar day: bounded
    w = Window.partitionBy("meter_id").orderBy("idx")
    runs = (real.withColumn("prev", F.lag("idx").over(w))
            .withColumn("next", F.lead("idx").over(w))
            .select("meter_id", F.inline(F.array(
                F.struct((F.coalesce(F.col("prev"), F.lit(-1)) + 1).alias("s"),
                         (F.col("idx") - 1).alias("e")),
                F.struct((F.col("idx") + 1).alias("s"),
                         F.when(F.col("next").isNull(), F.lit(n - 1)).otherwise(F.lit(-1)).alias("e"))
            )))
            .filter(F.col("e") >= F.col("s")))
    per_meter = runs.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("silent_runs"),
        F.min(F.struct((F.col("s") - F.col("e")).alias("neg_len"), F.col("s").alias("s"),
                       F.col("e").alias("e"))).alias("_longest"))
    has_real = real.select("meter_id").distinct().withColumn("_has_real", F.lit(True))
    active = d.meters.filter(F.col("status") == "Active").select("meter_id")
    joined = active.join(has_real, "meter_id", "left").join(per_meter, "meter_id", "left")
    never = F.col("_has_real").isNull()
    start_idx = F.when(never, F.lit(0)).otherwise(F.col("_longest.s"))
    end_idx = F.when(never, F.lit(n - 1)).otherwise(F.col("_longest.e"))
    longest = F.when(never, F.lit(n)).otherwise(
        F.coalesce(F.col("_longest.e") - F.col("_longest.s") + 1, F.lit(0)))
    return joined.select(
        "meter_id",
        F.when(never, F.lit(1 if n else 0)).otherwise(F.coalesce("silent_runs", F.lit(0)))
        .cast("long").alias("silent_runs"),
        (longest if n else F.lit(0)).cast("int").alias("longest_silent_days"),
        _date_at(idx_dates, start_idx, n).alias("gap_start"),
        _date_at(idx_dates, end_idx, n).alias("gap_end"),
    )


def _date_at(dates: Column, index: Column, n: int) -> Column:
    """The calendar date at a 0-based index; null for a null index or an empty calendar."""
    if not n:
        return F.lit(None).cast("date")
    return F.when(index.isNotNull(), F.element_at(dates, index + 1))


def expected_consumption(d: MeterData) -> DataFrame:
    """Each reading of a context meter with its segment-month expectation and ratio."""
    profile = d.profile.select("customer_type", "meter_type", "month",
                               "expected_daily_consumption").distinct()
    ctx = d.context.select("meter_id", "customer_type", "meter_type")
    rows = (d.readings.select("reading_id", "meter_id", "reading_timestamp", "consumption_value")
            .join(ctx, "meter_id")
            .withColumn("month", F.month("reading_timestamp")))
    # The profile holds one row per customer type, meter type and month: broadcast.
    joined = rows.join(F.broadcast(profile), ["customer_type", "meter_type", "month"], "left")
    expected = F.col("expected_daily_consumption")
    return joined.select(
        "reading_id", "meter_id", "reading_timestamp", "consumption_value", expected,
        F.when(expected != 0, F.col("consumption_value").cast("double") / expected)
        .alias("actual_to_expected"))


def seasonal_factors(d: MeterData) -> DataFrame:
    """Mean daily use per meter and the monthly factor per customer and meter type."""
    valued = F.col("consumption_value").isNotNull() & ~F.col("is_missing")
    days = (d.in_calendar().filter(valued).groupBy("meter_id", "date_key")
            .agg(F.sum("consumption_value").alias("total"))
            .join(d.context.select("meter_id", "customer_type", "meter_type"), "meter_id")
            .withColumn("month", (idiv(F.col("date_key"), F.lit(100)) % 100).cast("int")))
    monthly = days.groupBy("customer_type", "meter_type", "month").agg(
        (F.sum("total").cast("double") / F.count(F.lit(1))).alias("mean_daily_consumption"))
    annual = days.groupBy("customer_type", "meter_type").agg(
        (F.sum("total").cast("double") / F.count(F.lit(1))).alias("_annual"))
    return monthly.join(annual, ["customer_type", "meter_type"]).select(
        "customer_type", "meter_type", "month", "mean_daily_consumption",
        F.when(F.col("_annual") != 0, F.col("mean_daily_consumption") / F.col("_annual"))
        .alias("seasonal_factor"))




def _sql() -> dict[str, str]:
    from meterlake.operators.views import _with
    cal = """cal AS (SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date
                 FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d))"""
    return {
        "expected_reading_grid": _with("cleaned") + f""", {cal}
            SELECT m.meter_id, c.date_key, m.expected_readings_per_day,
                   count(r.reading_id) AS reading_count,
                   count(r.reading_id) FILTER (WHERE NOT r.is_missing) AS received_count,
                   count(r.reading_id) = 0 AS is_gap
            FROM dim_meter m CROSS JOIN cal c
            LEFT JOIN cleaned r ON r.meter_id = m.meter_id AND r.date_key = c.date_key
            WHERE m.status = 'Active' GROUP BY 1, 2, 3""",
        "meter_completeness": _with("cleaned") + f""", {cal},
            months AS (SELECT CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
                         count(*) AS days FROM cal GROUP BY 1, 2)
            SELECT m.meter_id, mo.year, mo.month, CAST(mo.days * m.expected_readings_per_day AS BIGINT) AS expected_count,
                   (SELECT count(DISTINCT r.reading_timestamp) FROM cleaned r WHERE r.meter_id = m.meter_id
                      AND NOT r.is_missing AND r.date_key // 100 = mo.year * 100 + mo.month) AS received_count,
                   mo.days - (SELECT count(DISTINCT r.date_key) FROM cleaned r WHERE r.meter_id = m.meter_id
                      AND r.date_key // 100 = mo.year * 100 + mo.month) AS gap_days,
                   (SELECT count(DISTINCT r.reading_timestamp) FROM cleaned r WHERE r.meter_id = m.meter_id
                      AND NOT r.is_missing AND r.date_key // 100 = mo.year * 100 + mo.month)
                     / (mo.days * m.expected_readings_per_day) AS completeness
            FROM dim_meter m CROSS JOIN months mo WHERE m.status = 'Active'""",
        "silent_meter_runs": _with("cleaned") + f""", {cal},
            grid AS (SELECT m.meter_id, c.full_date,
                       NOT EXISTS (SELECT 1 FROM cleaned r WHERE r.meter_id = m.meter_id AND r.date_key = c.date_key
                                   AND NOT r.is_missing) AS silent
                     FROM dim_meter m CROSS JOIN cal c WHERE m.status = 'Active'),
            islands AS (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY full_date)
                                  - row_number() OVER (PARTITION BY meter_id, silent ORDER BY full_date) AS grp
                        FROM grid),
            runs AS (SELECT meter_id, min(full_date) AS s, max(full_date) AS e, count(*) AS len
                     FROM islands WHERE silent GROUP BY meter_id, grp),
            best AS (SELECT meter_id, s, e, len, row_number() OVER (PARTITION BY meter_id ORDER BY len DESC, s) AS rn
                     FROM runs)
            SELECT m.meter_id, (SELECT count(*) FROM runs x WHERE x.meter_id = m.meter_id) AS silent_runs,
                   CAST(coalesce(b.len, 0) AS INTEGER) AS longest_silent_days, b.s AS gap_start, b.e AS gap_end
            FROM dim_meter m LEFT JOIN best b ON b.meter_id = m.meter_id AND b.rn = 1
            WHERE m.status = 'Active'""",
        "expected_consumption": _with("cleaned", "ctx") + """
            , profile AS (SELECT DISTINCT customer_type, meter_type, month, expected_daily_consumption FROM usage_profile)
            SELECT r.reading_id, r.meter_id, r.reading_timestamp, r.consumption_value, p.expected_daily_consumption,
                   CASE WHEN p.expected_daily_consumption <> 0
                        THEN CAST(r.consumption_value AS DOUBLE) / p.expected_daily_consumption END AS actual_to_expected
            FROM cleaned r JOIN ctx x ON r.meter_id = x.meter_id
            LEFT JOIN profile p ON p.customer_type = x.customer_type AND p.meter_type = x.meter_type
                 AND p.month = month(r.reading_timestamp)""",
        "seasonal_factors": _with("cleaned", "ctx", "kept") + """
            , v AS (SELECT * FROM kept WHERE NOT is_missing AND consumption_value IS NOT NULL),
            m AS (SELECT customer_type, meter_type, CAST(month(full_date) AS INTEGER) AS month,
                    CAST(sum(consumption_value) AS DOUBLE) / count(DISTINCT (meter_id, date_key)) AS mean_daily_consumption
                  FROM v GROUP BY 1, 2, 3),
            a AS (SELECT customer_type, meter_type,
                    CAST(sum(consumption_value) AS DOUBLE) / count(DISTINCT (meter_id, date_key)) AS annual
                  FROM v GROUP BY 1, 2)
            SELECT m.customer_type, m.meter_type, m.month, m.mean_daily_consumption,
                   CASE WHEN a.annual <> 0 THEN m.mean_daily_consumption / a.annual END AS seasonal_factor
            FROM m JOIN a ON a.customer_type = m.customer_type AND a.meter_type = m.meter_type""",
    }


_EXPECTED_SQL = _sql()
EXPECTED_READING_GRID_SQL = _EXPECTED_SQL["expected_reading_grid"]
METER_COMPLETENESS_SQL = _EXPECTED_SQL["meter_completeness"]
SILENT_METER_RUNS_SQL = _EXPECTED_SQL["silent_meter_runs"]
EXPECTED_CONSUMPTION_SQL = _EXPECTED_SQL["expected_consumption"]
SEASONAL_FACTORS_SQL = _EXPECTED_SQL["seasonal_factors"]
