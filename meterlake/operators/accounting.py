"""Consumption accounting: complete daily series, reconciliation of the reports, restated month
closes, peer benchmarks and the demand forecast.

Readings are reduced per meter, or per meter and day, before they meet other tables; windows run
over those reduced rows only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.numbers import idiv, ntz, ratio_3dp
from meterlake.model import MeterData
from meterlake.operators.calendar import date_key_of
from meterlake.operators.cleaning import duplicate_resolution
from meterlake.operators.views import total_decimal
from meterlake.plans.upsert import PREFERENCE_SQL, preference

# Days of history behind a forecast, and the last days before the month that are left out
# because many of their readings are still on their way.
FORECAST_DAYS, FORECAST_GAP = 56, 5


def _day_of(key: Column) -> Column:
    return F.to_date(key.cast("string"), "yyyyMMdd")


def gap_filled_consumption(d: MeterData) -> DataFrame:
    """A value for every active meter and calendar date.

    Dates with real values hold their sum (``measured``).  Others lie on the straight line between
    the measured dates around them (``interpolated``), repeat the nearest one at either end
    (``carried``), or, for meters without any, follow the usage profile (``profile``, or ``none``).
    """
    if not d.calendar.dates:
        return d.meters.where("false").select(
            "meter_id", F.lit(0).alias("date_key"), F.lit(0.0).alias("daily_value"), F.lit("").alias("source"))
    resolved = d.in_calendar(duplicate_resolution(d.readings)).where(F.col("consumption_value").isNotNull())
    days = resolved.groupBy("meter_id", "date_key").agg(F.sum("consumption_value").cast("double").alias("value"))
    customers = d.customers.select("customer_id", "customer_type")
    active = (d.meters.where(F.col("status") == "Active").select("meter_id", "customer_id", "meter_type")
              .join(customers, "customer_id", "left"))
    by_day = Window.partitionBy("meter_id").orderBy("day")  # one row for each calendar date at most
    # Each measured date answers for the dates up to the next one; the first also for those before it.
    spans = (active.join(days.withColumn("day", _day_of(F.col("date_key"))).drop("date_key"), "meter_id", "left")
             .withColumn("next_day", F.lead("day").over(by_day))
             .withColumn("next_value", F.lead("value").over(by_day))
             .withColumn("first", F.lag("day").over(by_day).isNull()))
    start = F.when(F.col("first"), F.lit(d.calendar.first)).otherwise(F.col("day"))
    end = F.coalesce(F.date_sub("next_day", 1), F.lit(d.calendar.last))
    dated = spans.withColumn("date", F.explode(F.sequence(start, end))).withColumn(
        "date_key", F.date_format("date", "yyyyMMdd").cast("int")).where(d.calendar.contains_key(F.col("date_key")))
    # One row for each customer type, meter type and month: broadcast.
    profile = d.profile.select("customer_type", "meter_type", "month", "expected_daily_consumption").distinct()
    known = dated.withColumn("month", F.month("date")).join(
        F.broadcast(profile), ["customer_type", "meter_type", "month"], "left")
    between = F.col("next_day").isNotNull() & (F.col("date") > F.col("day"))
    share = F.datediff("date", "day") / F.datediff("next_day", "day")
    expected = F.col("expected_daily_consumption")
    return known.select(
        "meter_id", "date_key",
        F.when(F.col("day").isNull(), expected)
        .when(between, F.col("value") + (F.col("next_value") - F.col("value")) * share)
        .otherwise(F.col("value")).alias("daily_value"),
        F.when(F.col("day").isNull(), F.when(expected.isNull(), "none").otherwise("profile"))
        .when(F.col("date") == F.col("day"), "measured")
        .when(between, "interpolated").otherwise("carried").alias("source"))


def consumption_reconciliation(d: MeterData) -> DataFrame:
    """Rows and consumption by the reports that count them and by the condition they are in.

    ``coverage`` is all_reports, headline_only (known meter, but no region or calendar date) or
    unreported.  ``condition`` is the first that applies of repeated, no_value, negative,
    anomalous, estimated and regular.
    """
    value = F.col("consumption_value")
    condition = (F.when(value.isNull(), "no_value").when(value < 0, "negative")
                 .when(F.col("is_anomaly"), "anomalous").when(F.col("is_estimated"), "estimated")
                 .otherwise("regular"))

    def entry(name, sign: int) -> Column:
        return F.struct(F.lit(name).alias("condition") if isinstance(name, str) else name.alias("condition"),
                        F.lit(sign).alias("n"), (value * sign).cast("decimal(14,3)").alias("value"))

    # Every row counts as repeated until its group's kept row is moved to its own condition.
    columns = ["meter_id", F.coalesce(d.calendar.contains_key(F.col("date_key")), F.lit(False)).alias("dated")]
    every = d.readings.select(*columns, F.inline(F.array(entry("repeated", 1))))
    moved = duplicate_resolution(d.readings).select(
        *columns, F.inline(F.array(entry(condition, 1), entry("repeated", -1))))
    per_meter = every.unionByName(moved).groupBy("meter_id", "dated", "condition").agg(
        F.sum("n").alias("n"), F.sum("value").alias("value"))
    meters = d.meters.select("meter_id", F.lit(True).alias("known")).join(
        d.context.select("meter_id", F.lit(True).alias("placed")), "meter_id", "left")
    coverage = (F.when(F.col("placed") & F.col("dated"), "all_reports")
                .when(F.col("known"), "headline_only").otherwise("unreported"))
    return (per_meter.join(meters, "meter_id", "left").groupBy(coverage.alias("coverage"), "condition")
            .agg(F.sum("n").alias("reading_count"), total_decimal("value").alias("total_consumption"))
            .where(F.col("reading_count") > 0))


def month_close_restatement(d: MeterData) -> DataFrame:
    """Each month's consumption as it was known at its own close and at every later one.

    A close is midnight after a month's last day.  Per reading_id the version preferred by the
    incremental merge counts, among those that had arrived.
    """
    months = [(y, m, y * 12 + m, dt.datetime(y + m // 12, m % 12 + 1, 1)) for y, m, _, _ in d.calendar.months()]
    grid = d.spark.createDataFrame(months, "year int, month int, number int, closed_at timestamp_ntz")
    arrived = F.col("ingestion_timestamp")
    known = d.readings.where(arrived < ntz(months[-1][3])) if months else d.readings.where("false")
    # A version is in force from the month it arrived in until the month of the next version.
    versions = known.groupBy("reading_id", (F.year(arrived) * 12 + F.month(arrived)).alias("since")).agg(
        F.max_by(F.struct("date_key", "consumption_value"), preference()).alias("kept"))
    until = F.lead("since").over(Window.partitionBy("reading_id").orderBy("since"))
    value = F.col("kept.consumption_value")
    changes = versions.withColumn("until", until).select(
        idiv(F.col("kept.date_key"), F.lit(100)).alias("_month"),
        F.inline(F.array_compact(F.array(
            F.struct(F.col("since").alias("at"), F.lit(1).alias("n"), value.cast("decimal(14,3)").alias("value")),
            F.when(F.col("until").isNotNull(), F.struct(
                F.col("until").alias("at"), F.lit(-1).alias("n"), (-value).cast("decimal(14,3)").alias("value")))))))
    changes = changes.groupBy("_month", "at").agg(F.sum("n").alias("n"), F.sum("value").alias("value"))
    closes = grid.select(F.col("number").alias("close"), "closed_at")
    pairs = grid.drop("closed_at").join(F.broadcast(closes), F.col("close") >= F.col("number"))  # months only
    figures = pairs.join(changes, (F.col("_month") == F.col("year") * 100 + F.col("month")) & (F.col("at") <= F.col("close")), "left")
    totals = figures.groupBy("year", "month", "closed_at").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("reading_count"), total_decimal("value").alias("total_consumption"))
    before = F.lag("total_consumption").over(Window.partitionBy("year", "month").orderBy("closed_at"))
    return totals.withColumn("restated_by", (F.col("total_consumption") - before).cast("decimal(18,3)"))


def peer_usage_benchmark(d: MeterData) -> DataFrame:
    """Each meter's average daily use beside that of meters of its region, customer and meter type.

    Ranks come from counts of distinct averages within whole units of use, so that no task holds
    all meters of a large peer group.
    """
    valued = d.in_calendar().where(F.col("consumption_value").isNotNull())
    use = (valued.groupBy("meter_id", "date_key").agg(F.sum("consumption_value").alias("total"))
           .groupBy("meter_id").agg(F.sum("total").alias("total"), F.count(F.lit(1)).alias("days")))
    peers = F.struct("region_name", "customer_type", "meter_type")
    meters = use.join(d.context, "meter_id").select(
        "meter_id", peers.alias("peers"), ratio_3dp(F.col("total"), F.col("days")).alias("use"))
    values = meters.groupBy("peers", "use").agg(F.count(F.lit(1)).alias("n")).withColumn("unit", F.floor("use"))
    units = values.groupBy("peers", "unit").agg(F.sum("n").alias("unit_n"))
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    units = units.select(
        "peers", "unit", F.sum("unit_n").over(Window.partitionBy("peers")).alias("peer_count"),
        F.coalesce(F.sum("unit_n").over(earlier(Window.partitionBy("peers").orderBy("unit"))), F.lit(0)).alias("unit_below"))
    within = F.sum("n").over(earlier(Window.partitionBy("peers", "unit").orderBy("use")))
    ranked = values.join(units, ["peers", "unit"]).withColumn("below", F.col("unit_below") + F.coalesce(within, F.lit(0)))

    def at(place: Column) -> Column:
        return F.max(F.when((F.col("below") <= place) & (place < F.col("below") + F.col("n")), F.col("use").cast("double")))

    medians = ranked.groupBy("peers").agg(
        ((at(idiv(F.col("peer_count") - 1, F.lit(2))) + at(idiv(F.col("peer_count"), F.lit(2)))) / 2).alias("peer_median"))
    ranks = ranked.select("peers", "use", "below", "peer_count")
    return meters.join(ranks, ["peers", "use"]).join(medians, "peers").select(
        "meter_id", "peers.*", F.col("use").alias("average_daily_use"), "peer_count", "peer_median",
        (F.col("below") / F.col("peer_count")).alias("share_below"))


def monthly_demand_forecast(d: MeterData, year: int = 2025, month: int = 12) -> DataFrame:
    """Expected consumption of a month by region and meter type, from what was known at its start.

    The daily use of the latest weeks, moved to the month's season by the usage profile, times the
    month's days.  Regions and meter types whose meters have gone silent get 0.
    """
    first = dt.date(year, month, 1)
    days = (dt.date(year + month // 12, month % 12 + 1, 1) - first).days
    end = first - dt.timedelta(days=FORECAST_GAP)
    window = [x for x in d.calendar.dates if end - dt.timedelta(days=FORECAST_DAYS) <= x < end]
    history = d.in_calendar().where(
        (F.col("date_key") < date_key_of(first)) & (F.col("ingestion_timestamp") < ntz(dt.datetime.combine(first, dt.time()))))
    recent = F.col("date_key").between(date_key_of(end - dt.timedelta(days=FORECAST_DAYS)), date_key_of(end) - 1)
    use = history.groupBy("meter_id", (idiv(F.col("date_key"), F.lit(100)) % 100).cast("int").alias("month")).agg(
        F.sum(F.when(recent, F.col("consumption_value"))).cast("double").alias("total"))
    segments = use.join(d.context, "meter_id").groupBy("region_name", "customer_type", "meter_type", "month").agg(
        F.sum("total").alias("total"))
    # One row for each customer type, meter type and month: broadcast.
    clean = lambda name: F.initcap(F.trim(name))
    profile = d.profile.select("customer_type", "meter_type", F.col("month").alias("_month"), "expected_daily_consumption")
    target = profile.where(F.col("_month") == month).select(
        "customer_type", "meter_type", F.col("expected_daily_consumption").alias("_target"))
    season = profile.join(F.broadcast(target), ["customer_type", "meter_type"]).select(
        F.col("customer_type").alias("_customer"), F.col("meter_type").alias("_meter"), "_month",
        F.try_divide("_target", "expected_daily_consumption").alias("factor"))
    moved = segments.join(F.broadcast(season), (clean("customer_type") == F.col("_customer"))
                          & (clean("meter_type") == F.col("_meter")) & (F.col("month") == F.col("_month")), "left")
    daily = F.sum(F.col("total") * F.coalesce("factor", F.lit(1.0))) / max(1, len(window))
    return moved.groupBy("region_name", "meter_type").agg(
        F.greatest(F.coalesce(daily * days, F.lit(0.0)), F.lit(0.0)).alias("forecast_consumption"))


# SQL statements of the reports over the raw tables (default 2025 calendar).
def _sql() -> dict[str, str]:
    from meterlake.operators.views import _with
    calendar = """cal AS (SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS day
        FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d))"""
    ranked = """ranked AS (SELECT *, row_number() OVER (PARTITION BY meter_id, reading_timestamp
        ORDER BY ingestion_timestamp DESC, reading_id, consumption_value DESC NULLS LAST, date_key,
                 is_missing DESC, is_estimated DESC, is_anomaly DESC) AS rn FROM cleaned)"""
    return {
        "gaps": _with("cleaned") + f""", {calendar}, {ranked},
            days AS (SELECT meter_id, day, CAST(sum(consumption_value) AS DOUBLE) AS v FROM ranked JOIN cal USING (date_key)
                     WHERE rn = 1 AND consumption_value IS NOT NULL GROUP BY 1, 2),
            grid AS (SELECT m.meter_id, c.date_key, c.day, p.expected_daily_consumption AS expected
                     FROM dim_meter m CROSS JOIN cal c LEFT JOIN dim_customer u ON u.customer_id = m.customer_id
                     LEFT JOIN usage_profile p ON p.customer_type = u.customer_type AND p.meter_type = m.meter_type
                          AND p.month = month(c.day)
                     WHERE m.status = 'Active'),
            sides AS (SELECT g.*, b.day AS b_day, b.v AS b, a.day AS a_day, a.v AS a FROM grid g
                      ASOF LEFT JOIN days b ON b.meter_id = g.meter_id AND g.day >= b.day
                      ASOF LEFT JOIN days a ON a.meter_id = g.meter_id AND g.day <= a.day)
            SELECT meter_id, date_key,
                   CASE WHEN b_day = day THEN b WHEN b IS NOT NULL AND a IS NOT NULL
                        THEN b + (a - b) * ((day - b_day) / (a_day - b_day)) ELSE coalesce(b, a, expected) END AS daily_value,
                   CASE WHEN b_day = day THEN 'measured' WHEN b IS NOT NULL AND a IS NOT NULL THEN 'interpolated'
                        WHEN b IS NOT NULL OR a IS NOT NULL THEN 'carried' WHEN expected IS NOT NULL THEN 'profile'
                        ELSE 'none' END AS source
            FROM sides""",
        "reconciliation": _with("cleaned", "ctx") + f""", {ranked}
            SELECT CASE WHEN date_key BETWEEN 20250101 AND 20251231 AND meter_id IN (SELECT meter_id FROM ctx) THEN 'all_reports'
                        WHEN meter_id IN (SELECT meter_id FROM dim_meter) THEN 'headline_only' ELSE 'unreported' END AS coverage,
                   CASE WHEN rn > 1 THEN 'repeated' WHEN consumption_value IS NULL THEN 'no_value'
                        WHEN consumption_value < 0 THEN 'negative' WHEN is_anomaly THEN 'anomalous'
                        WHEN is_estimated THEN 'estimated' ELSE 'regular' END AS condition,
                   count(*) AS reading_count, CAST(coalesce(sum(consumption_value), 0) AS DECIMAL(18,3)) AS total_consumption
            FROM ranked GROUP BY 1, 2""",
        "closes": _with("cleaned") + f""",
            months AS (SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, d + INTERVAL 1 MONTH AS closed_at
                       FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) t(d)),
            known AS (SELECT m.closed_at, c.date_key // 100 AS ym, c.consumption_value,
                             row_number() OVER (PARTITION BY m.closed_at, c.reading_id ORDER BY {PREFERENCE_SQL}) AS rn
                      FROM months m JOIN cleaned c ON c.ingestion_timestamp < m.closed_at),
            totals AS (SELECT m.year, m.month, x.closed_at, count(k.rn) AS reading_count,
                              CAST(coalesce(sum(k.consumption_value), 0) AS DECIMAL(18,3)) AS total_consumption
                       FROM months m JOIN months x ON x.closed_at >= m.closed_at
                       LEFT JOIN known k ON k.closed_at = x.closed_at AND k.rn = 1 AND k.ym = m.year * 100 + m.month
                       GROUP BY 1, 2, 3)
            SELECT *, total_consumption - lag(total_consumption) OVER (PARTITION BY year, month ORDER BY closed_at) AS restated_by
            FROM totals""",
        "peers": _with("cleaned", "ctx") + """,
            sums AS (SELECT x.meter_id, x.region_name, x.customer_type, x.meter_type,
                            CAST(sum(r.consumption_value) * 1000 AS BIGINT) AS total, count(DISTINCT r.date_key) AS days
                     FROM cleaned r JOIN ctx x ON x.meter_id = r.meter_id
                     WHERE r.consumption_value IS NOT NULL AND r.date_key BETWEEN 20250101 AND 20251231 GROUP BY 1, 2, 3, 4),
            uses AS (SELECT * EXCLUDE (total, days),
                            CAST(CAST(sign(total) * ((2 * abs(total) + days) // (2 * days)) AS DOUBLE) / 1000 AS DECIMAL(18,3)) AS u
                     FROM sums)
            SELECT meter_id, region_name, customer_type, meter_type, u AS average_daily_use, count(*) OVER p AS peer_count,
                   median(CAST(u AS DOUBLE)) OVER p AS peer_median,
                   (rank() OVER (PARTITION BY region_name, customer_type, meter_type ORDER BY u) - 1) / count(*) OVER p AS share_below
            FROM uses WINDOW p AS (PARTITION BY region_name, customer_type, meter_type)""",
    }


_ACCOUNTING_SQL = _sql()
GAP_FILLED_CONSUMPTION_SQL = _ACCOUNTING_SQL["gaps"]
CONSUMPTION_RECONCILIATION_SQL = _ACCOUNTING_SQL["reconciliation"]
MONTH_CLOSE_RESTATEMENT_SQL = _ACCOUNTING_SQL["closes"]
PEER_USAGE_BENCHMARK_SQL = _ACCOUNTING_SQL["peers"]
