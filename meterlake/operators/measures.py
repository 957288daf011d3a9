"""Dashboard measures under slicers.

A measure is an aggregate with a home table: readings (consumption, ratios,
anomalies), meters (meter counts) or health (critical meters, average health
and freshness).  Slicers flow from dimensions to facts only: a date slicer
reaches readings and health but not meters; region, customer type and meter
type slicers reach all three through the meter context.  Each home table is
aggregated on its own and the small results are joined on the grouping keys;
two facts are never joined row to row.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.frames import side_by_side
from meterlake.functions.ids import top_positions
from meterlake.model import MeterData
from meterlake.operators import views
from meterlake.operators.calendar import date_key_of
from meterlake.operators.lookups import anomaly_filters


def _date(value) -> dt.date | None:
    if value is None or value == "":
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class Slicers:
    """Optional report slicers; None or empty means no filter."""

    from_date: object = None
    to_date: object = None
    region_name: str | None = None
    customer_type: str | None = None
    meter_type: str | None = None

    @property
    def dates(self) -> tuple[dt.date | None, dt.date | None]:
        return _date(self.from_date), _date(self.to_date)

    @property
    def has_dates(self) -> bool:
        return any(v is not None for v in self.dates)

    @property
    def members(self) -> dict[str, str]:
        given = {"region_name": self.region_name, "customer_type": self.customer_type,
                 "meter_type": self.meter_type}
        return {k: v for k, v in given.items() if v is not None and v != ""}

    def date_filter(self) -> Column:
        """The date slicers as a range of date_key, by which scans can skip row groups."""
        lo, hi = self.dates
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("date_key") >= date_key_of(lo))
        if hi is not None:
            cond = cond & (F.col("date_key") <= date_key_of(hi))
        return cond

    def member_filter(self) -> Column:
        cond = F.lit(True)
        for column, value in self.members.items():
            cond = cond & (F.col(column) == value)
        return cond


def key_date(column: str = "date_key") -> Column:
    return F.to_date(F.col(column).cast("string"), "yyyyMMdd")


def _kept_days(d: MeterData, s: Slicers) -> DataFrame:
    """Kept meter-days (calendar dates, context meters) passing the slicers."""
    days = views.kept_meter_days(d)
    return days.filter(s.date_filter() & s.member_filter())


def _period(grain: str) -> Column:
    if grain == "day":
        return F.col("date")
    if grain == "month":
        return F.trunc(F.col("date"), "month")
    raise ValueError("grain must be day or month")


def consumption_time_series(d: MeterData, grain: str = "day", slicers: Slicers = Slicers()) -> DataFrame:
    """Consumption and reading rows per day or month of kept, filtered readings."""
    return _kept_days(d, slicers).groupBy(_period(grain).alias("period_start")).agg(
        views.total_decimal("total").alias("total_consumption"),
        F.sum("rows").cast("long").alias("reading_count"))


def anomalies_over_time(d: MeterData, grain: str = "day", slicers: Slicers = Slicers()) -> DataFrame:
    """Anomalous rows per day or month; periods with rows but no anomaly give 0."""
    return _kept_days(d, slicers).groupBy(_period(grain).alias("period_start")).agg(
        F.sum("anomalies").cast("long").alias("anomaly_count"))


def consumption_breakdown(d: MeterData, slicers: Slicers = Slicers()) -> DataFrame:
    """Totals by region, by customer type and by meter type of the same kept rows.

    One grouping-sets aggregate over the meter-day rows computes all three.
    """
    days = _kept_days(d, slicers)
    sets = [[F.col("region_name")], [F.col("customer_type")], [F.col("meter_type")]]
    grouped = days.groupingSets(sets, "region_name", "customer_type", "meter_type").agg(
        views.total_decimal("total").alias("total_consumption"),
        F.grouping_id("region_name", "customer_type", "meter_type").alias("_set"))
    dimension = (F.when(F.col("_set") == 3, "region").when(F.col("_set") == 5, "customer_type")
                 .otherwise("meter_type"))
    member = F.coalesce(F.col("region_name"), F.col("customer_type"), F.col("meter_type"))
    return grouped.select(dimension.alias("dimension"), member.alias("member"), "total_consumption")


def top_consumers(d: MeterData, entity: str = "meter", n: int = 10,
                  slicers: Slicers = Slicers()) -> DataFrame:
    """The n highest-consuming meters (or customers) of kept, filtered readings."""
    key = {"meter": "meter_id", "customer": "customer_id"}[entity]
    totals = _kept_days(d, slicers).groupBy(F.col(key).alias("entity_id")).agg(
        views.total_decimal("total").alias("total_consumption"))
    order = [F.col("total_consumption").desc(), F.col("entity_id").asc()]
    return top_positions(totals, order, n).select("position", "entity_id", "total_consumption")


def issues_by_region(d: MeterData, slicers: Slicers = Slicers()) -> DataFrame:
    return _kept_days(d, slicers).groupBy("region_name").agg(
        F.sum("rows").cast("long").alias("reading_count"),
        F.sum("missing").cast("long").alias("missing_reading_count"),
        F.sum("anomalies").cast("long").alias("anomaly_count"))


def health_distribution(d: MeterData, slicers: Slicers = Slicers()) -> DataFrame:
    """Meters per health status, under region, customer type and meter type slicers."""
    rows = (views.meter_health_view(d)
            .join(d.context.select("meter_id", "customer_type"), "meter_id")
            .filter(F.col("health_status").isNotNull() & slicers.member_filter()))
    return rows.groupBy("health_status").agg(F.count_distinct("meter_id").alias("meter_count"))


def _anomaly_rows(d: MeterData, slicers: Slicers) -> DataFrame:
    return anomaly_filters(views.anomaly_summary(d), slicers.from_date, slicers.to_date,
                           slicers.region_name, slicers.meter_type, slicers.customer_type)


def abnormal_meters(d: MeterData, n: int = 10, slicers: Slicers = Slicers()) -> DataFrame:
    """Meters with the most anomalous readings, most first."""
    counts = _anomaly_rows(d, slicers).groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("anomaly_count"),
        F.first("meter_type").alias("meter_type"), F.first("region_name").alias("region_name"))
    order = [F.col("anomaly_count").desc(), F.col("meter_id").asc()]
    return top_positions(counts, order, n).select(
        "position", "meter_id", "meter_type", "region_name", "anomaly_count")


def spikes_by_meter_type(d: MeterData, slicers: Slicers = Slicers()) -> DataFrame:
    """Count and size of anomalous values per meter type."""
    v = F.col("consumption_value")
    return _anomaly_rows(d, slicers).groupBy("meter_type").agg(
        F.count(F.lit(1)).alias("anomaly_count"), F.count(v).alias("valued_count"),
        F.min(v).alias("min_value"), (F.sum(v).cast("double") / F.count(v)).alias("avg_value"),
        F.max(v).alias("max_value"))


# ---------------------------------------------------------------- named measures

READING_MEASURES = ["total_consumption", "missing_reading_ratio", "reading_success_ratio",
                    "anomaly_count", "estimated_reading_ratio", "average_daily_consumption",
                    "previous_month_consumption", "mom_consumption_change"]
METER_MEASURES = ["active_meters", "total_meters"]
HEALTH_MEASURES = ["critical_meter_count", "average_health_score", "average_freshness_hours"]
MEASURES = READING_MEASURES[:4] + METER_MEASURES[:1] + METER_MEASURES[1:] + [
    "estimated_reading_ratio", "critical_meter_count", "average_daily_consumption",
    "previous_month_consumption", "mom_consumption_change", "average_health_score",
    "average_freshness_hours"]
DATE_KEYS = ["date", "year", "month"]
MEMBER_KEYS = ["region_name", "customer_type", "meter_type"]


def _reading_aggs() -> list[Column]:
    rows = F.count(F.lit(1))
    missing = F.count_if("is_missing")
    return [
        F.sum("consumption_value").cast("decimal(18,3)").alias("total_consumption"),
        F.try_divide(missing, rows).cast("double").alias("missing_reading_ratio"),
        (F.lit(1.0) - F.coalesce(F.try_divide(missing, rows), F.lit(0.0))).alias("reading_success_ratio"),
        F.count_if("is_anomaly").alias("anomaly_count"),
        F.try_divide(F.count_if("is_estimated"), rows).cast("double").alias("estimated_reading_ratio"),
    ]


def _sum_aggs() -> list[Column]:
    """The reading measures from meter-day sums (every reading measure adds up over them)."""
    rows = F.sum("_rows")
    missing = F.sum("_missing")
    return [
        F.sum("_total").cast("decimal(18,3)").alias("total_consumption"),
        F.try_divide(missing, rows).cast("double").alias("missing_reading_ratio"),
        (F.lit(1.0) - F.coalesce(F.try_divide(missing, rows).cast("double"), F.lit(0.0)))
        .alias("reading_success_ratio"),
        F.sum("_anomalies").alias("anomaly_count"),
        F.try_divide(F.sum("_estimated"), rows).cast("double").alias("estimated_reading_ratio"),
    ]


def _scoped_readings(d: MeterData, s: Slicers, by: list[str]) -> DataFrame:
    """Readings in scope of the slicers, reduced to one row per meter and day.

    The reduction happens before the join with the meter context, so the join
    sees meter-days rather than readings.
    """
    r = d.readings
    needs_context = bool(s.members) or any(k in MEMBER_KEYS for k in by)
    needs_date = s.has_dates or any(k in DATE_KEYS for k in by)
    if needs_date:
        r = d.in_calendar(r)
    sums = r.groupBy("meter_id", "date_key").agg(
        F.sum("consumption_value").alias("_total"), F.count(F.lit(1)).alias("_rows"),
        F.count_if("is_missing").alias("_missing"), F.count_if("is_anomaly").alias("_anomalies"),
        F.count_if("is_estimated").alias("_estimated"))
    if needs_date:
        sums = sums.filter(s.date_filter()).withColumn("date", key_date())
        sums = sums.withColumn("year", F.year("date")).withColumn("month", F.month("date"))
    if needs_context:
        ctx = d.context.select("meter_id", *MEMBER_KEYS)
        sums = sums.join(ctx, "meter_id").filter(s.member_filter())
    return sums


def _scoped_meters(d: MeterData, s: Slicers, by: list[str]) -> DataFrame:
    if s.members or any(k in MEMBER_KEYS for k in by):
        return d.context.filter(s.member_filter())
    return d.meters


def _scoped_health(d: MeterData, s: Slicers, by: list[str]) -> DataFrame:
    h = d.health
    if s.has_dates or any(k in DATE_KEYS for k in by):
        h = h.filter(s.date_filter()).withColumn("date", key_date())
        h = h.withColumn("year", F.year("date")).withColumn("month", F.month("date"))
    if s.members or any(k in MEMBER_KEYS for k in by):
        h = h.join(d.context.select("meter_id", *MEMBER_KEYS), "meter_id").filter(s.member_filter())
    return h


def measure_slice(d: MeterData, measures: list[str] | None = None, by: list[str] | None = None,
                  slicers: Slicers = Slicers()) -> DataFrame:
    """Evaluate named measures grouped by ``by`` under ``slicers``.

    ``by`` may hold date, year, month, region_name, customer_type and
    meter_type.  Meter counts ignore date slicers and date groupings, so with
    a date grouping they repeat on every date row of their member group.
    """
    measures = list(MEASURES if measures is None else measures)
    by = list(by or [])
    unknown = set(measures) - set(MEASURES)
    if unknown:
        raise ValueError(f"unknown measures: {sorted(unknown)}")
    member_by = [k for k in by if k in MEMBER_KEYS]
    readings = _scoped_readings(d, slicers, by)
    result = readings.groupBy(*by).agg(*_sum_aggs())

    if any(m in measures for m in ("average_daily_consumption", "previous_month_consumption",
                                   "mom_consumption_change")):
        result = _add_calendar_measures(d, slicers, by, result)

    if any(m in measures for m in METER_MEASURES):
        meters = _scoped_meters(d, slicers, by).groupBy(*member_by).agg(
            F.count_distinct(F.when(F.col("status") == "Active", F.col("meter_id"))).alias("active_meters"),
            F.count_distinct("meter_id").alias("total_meters"))
        result = _join_on(result, meters, member_by) if member_by or not by else _attach(result, meters)

    if any(m in measures for m in HEALTH_MEASURES):
        health = _scoped_health(d, slicers, by).groupBy(*by).agg(
            F.count_distinct(F.when(F.col("health_status") == "Critical", F.col("meter_id")))
            .alias("critical_meter_count"),
            (F.sum("health_score").cast("double") / F.count("health_score")).alias("average_health_score"),
            (F.sum("data_freshness_hours").cast("double") / F.count("data_freshness_hours"))
            .alias("average_freshness_hours"))
        result = _join_on(result, health, by)
    for count in ("anomaly_count", "critical_meter_count", "active_meters", "total_meters"):
        if count in result.columns:
            result = result.withColumn(count, F.coalesce(F.col(count), F.lit(0)).cast("long"))
    if "reading_success_ratio" in result.columns:
        result = result.withColumn("reading_success_ratio",
                                   F.coalesce(F.col("reading_success_ratio"), F.lit(1.0)))
    return result.select(*by, *measures)


def _attach(left: DataFrame, one_row: DataFrame) -> DataFrame:
    """``left`` with the columns of a one-row aggregate on every row."""
    keyed = one_row.withColumn("_one", F.lit(1))
    return left.withColumn("_one", F.lit(1)).join(F.broadcast(keyed), "_one").drop("_one")


def _join_on(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join of two aggregates on their (null-safe) grouping keys."""
    if not keys:
        return side_by_side([left, right])
    cond = None
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, "full")
    for k in keys:
        joined = joined.withColumn(k, F.coalesce(F.col(k), F.col(f"_r_{k}"))).drop(f"_r_{k}")
    return joined


def _add_calendar_measures(d: MeterData, s: Slicers, by: list[str], result: DataFrame) -> DataFrame:
    """Calendar-day average, previous month's consumption and month-over-month change.

    The calendar-day count comes from the (filtered) calendar, with or without
    readings.  The previous month ignores the date slicers and keeps the others.
    """
    spark = d.spark
    date_keys = [k for k in by if k in DATE_KEYS]
    member_keys = [k for k in by if k in MEMBER_KEYS]
    lo, hi = s.dates
    cal = [x for x in d.calendar.dates if (lo is None or x >= lo) and (hi is None or x <= hi)]
    if date_keys:
        cal_df = spark.createDataFrame([(x, x.year, x.month) for x in cal], "date date, year int, month int")
        days = cal_df.groupBy(*date_keys).agg(F.count(F.lit(1)).alias("_days"), F.min("date").alias("_first"))
        with_days = result.join(F.broadcast(days), date_keys, "left")
    else:
        with_days = result.withColumn("_days", F.lit(len(cal))).withColumn(
            "_first", F.lit(min(cal, default=None)).cast("date"))
    # The whole month before the first date in context, any date slicer ignored.
    month_totals = (_scoped_readings(d, Slicers(region_name=s.region_name,
                                                customer_type=s.customer_type,
                                                meter_type=s.meter_type), by + ["year", "month"])
                    .withColumn("_month_start", F.trunc(F.col("date"), "month"))
                    .groupBy("_month_start", *member_keys)
                    .agg(F.sum("_total").cast("decimal(18,3)").alias("previous_month_consumption")))
    prev = with_days.withColumn("_month_start", F.add_months(F.trunc(F.col("_first"), "month"), -1))
    joined = _join_prev(prev, month_totals, ["_month_start"] + member_keys)
    change = F.try_divide(
        F.coalesce(F.col("total_consumption"), F.lit(0)).cast("double")
        - F.col("previous_month_consumption").cast("double"),
        F.col("previous_month_consumption").cast("double"))
    return (joined.withColumn("average_daily_consumption",
                              F.try_divide(F.col("total_consumption").cast("double"), F.col("_days")))
            .withColumn("mom_consumption_change",
                        F.when(F.col("previous_month_consumption") != 0, change))
            .drop("_days", "_first", "_month_start"))


def _join_prev(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_p_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_p_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, "left").drop(*[f"_p_{k}" for k in keys])


def kpi_cards(d: MeterData, slicers: Slicers = Slicers()) -> DataFrame:
    """One row of dashboard cards under the slicers."""
    out = measure_slice(d, ["total_consumption", "active_meters", "missing_reading_ratio",
                            "reading_success_ratio", "anomaly_count", "average_freshness_hours"],
                        [], slicers)
    return out


def monthly_measures(d: MeterData) -> DataFrame:
    """Monthly measures for every calendar month, with or without readings."""
    spark = d.spark
    months = spark.createDataFrame([(y, m, n) for y, m, _, n in d.calendar.months()],
                                   "year int, month int, _days int")
    per_month = (d.in_calendar().withColumn("date", key_date())
                 .groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
                 .agg(*_reading_aggs()))
    # One row per calendar month: bounded by the calendar, safe to broadcast.
    joined = F.broadcast(months).join(per_month, ["year", "month"], "left")
    prev = per_month.select(
        F.col("year").alias("_py"), F.col("month").alias("_pm"),
        F.col("total_consumption").alias("previous_month_consumption"))
    prev_key_y = F.when(F.col("month") == 1, F.col("year") - 1).otherwise(F.col("year"))
    prev_key_m = F.when(F.col("month") == 1, F.lit(12)).otherwise(F.col("month") - 1)
    joined = joined.join(prev, (prev_key_y == prev["_py"]) & (prev_key_m == prev["_pm"]), "left")
    prevc = F.col("previous_month_consumption").cast("double")
    return joined.select(
        "year", "month", "total_consumption", "missing_reading_ratio",
        F.coalesce(F.col("reading_success_ratio"), F.lit(1.0)).alias("reading_success_ratio"),
        "estimated_reading_ratio",
        F.coalesce(F.col("anomaly_count"), F.lit(0)).cast("long").alias("anomaly_count"),
        (F.col("total_consumption").cast("double") / F.col("_days")).alias("average_daily_consumption"),
        "previous_month_consumption",
        F.when(prevc != 0, (F.coalesce(F.col("total_consumption").cast("double"), F.lit(0.0)) - prevc)
               / prevc).alias("mom_consumption_change"))


def segment_measures(d: MeterData) -> DataFrame:
    """All measures per (region, customer type, meter type) of the meter context."""
    ctx = d.context
    per_meter = (ctx.select("meter_id", "status", *MEMBER_KEYS)
                 .join(d.figures.drop("status"), "meter_id", "left"))
    rows = F.sum("rows")
    missing = F.sum("missing_rows")
    grouped = per_meter.groupBy(*MEMBER_KEYS).agg(
        F.sum("total_consumption").cast("decimal(18,3)").alias("total_consumption"),
        F.count_if(F.col("status") == "Active").alias("active_meters"),
        F.count(F.lit(1)).alias("total_meters"),
        F.try_divide(missing, rows).cast("double").alias("missing_reading_ratio"),
        (F.lit(1.0) - F.coalesce(F.try_divide(missing, rows).cast("double"), F.lit(0.0)))
        .alias("reading_success_ratio"),
        F.try_divide(F.sum("estimated_rows"), rows).cast("double").alias("estimated_reading_ratio"),
        F.coalesce(F.sum("anomaly_rows"), F.lit(0)).cast("long").alias("anomaly_count"),
        F.count_if(F.col("health_status") == "Critical").alias("critical_meter_count"),
        (F.sum("health_score").cast("double") / F.count("health_score")).alias("average_health_score"),
        (F.sum("data_freshness_hours").cast("double") / F.count("data_freshness_hours"))
        .alias("average_freshness_hours"))
    return grouped


# SQL statements of the measures over the raw tables, default parameters.
def _sql() -> dict[str, str]:
    kept = views._with("cleaned", "ctx", "kept")
    an = f"({views.ANOMALY_SUMMARY_SQL})"
    total = "CAST(coalesce(sum(consumption_value) FILTER (WHERE NOT is_missing), 0) AS DECIMAL(18,3))"
    return {
        "consumption_time_series": kept + f"""
            SELECT full_date AS period_start, {total} AS total_consumption, count(*) AS reading_count
            FROM kept GROUP BY 1""",
        "anomalies_over_time": kept + """
            SELECT full_date AS period_start,
                   count(*) FILTER (WHERE is_anomaly) AS anomaly_count FROM kept GROUP BY 1""",
        "consumption_breakdown": kept + f"""
            SELECT 'region' AS dimension, region_name AS member, {total} AS total_consumption FROM kept GROUP BY 2
            UNION ALL SELECT 'customer_type', customer_type, {total} FROM kept GROUP BY 2
            UNION ALL SELECT 'meter_type', meter_type, {total} FROM kept GROUP BY 2""",
        "top_consumers": kept + f"""
            SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY total_consumption DESC, entity_id) AS INTEGER)
                   AS position, entity_id, total_consumption
                   FROM (SELECT meter_id AS entity_id, {total} AS total_consumption FROM kept GROUP BY 1))
            WHERE position <= 10""",
        "issues_by_region": kept + """
            SELECT region_name, count(*) AS reading_count, count(*) FILTER (WHERE is_missing) AS missing_reading_count,
                   count(*) FILTER (WHERE is_anomaly) AS anomaly_count FROM kept GROUP BY 1""",
        "health_distribution": f"""SELECT health_status, count(DISTINCT meter_id) AS meter_count
            FROM ({views.METER_HEALTH_VIEW_SQL}) v WHERE health_status IS NOT NULL GROUP BY 1""",
        "abnormal_meters": f"""SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY anomaly_count DESC, meter_id)
                AS INTEGER) AS position, meter_id, meter_type, region_name, anomaly_count
            FROM (SELECT meter_id, any_value(meter_type) AS meter_type, any_value(region_name) AS region_name,
                         count(*) AS anomaly_count FROM {an} a GROUP BY meter_id)) WHERE position <= 10""",
        "spikes_by_meter_type": f"""SELECT meter_type, count(*) AS anomaly_count, count(consumption_value) AS valued_count,
            min(consumption_value) AS min_value,
            CAST(sum(consumption_value) AS DOUBLE) / count(consumption_value) AS avg_value,
            max(consumption_value) AS max_value FROM {an} a GROUP BY meter_type""",
        "kpi_cards": views._with("cleaned", "health") + """
            SELECT CAST(sum(consumption_value) AS DECIMAL(18,3)) AS total_consumption,
                   (SELECT count(DISTINCT meter_id) FROM dim_meter WHERE status = 'Active') AS active_meters,
                   CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE is_missing) / count(*) END
                     AS missing_reading_ratio,
                   1 - coalesce(CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE is_missing) / count(*) END, 0)
                     AS reading_success_ratio,
                   count(*) FILTER (WHERE is_anomaly) AS anomaly_count,
                   (SELECT CAST(sum(data_freshness_hours) AS DOUBLE) / count(data_freshness_hours) FROM health)
                     AS average_freshness_hours
            FROM cleaned""",
        "monthly_measures": views._with("cleaned") + """
            , months AS (SELECT CAST(m AS INTEGER) AS month,
                           day(last_day(make_date(2025, CAST(m AS INTEGER), 1))) AS days FROM range(1, 13) t(m)),
            agg AS (SELECT CAST(date_key // 100 % 100 AS INTEGER) AS month,
                      CAST(sum(consumption_value) AS DECIMAL(18,3)) AS total_consumption,
                      count(*) FILTER (WHERE is_missing) / count(*) AS missing_reading_ratio,
                      count(*) FILTER (WHERE is_estimated) / count(*) AS estimated_reading_ratio,
                      count(*) FILTER (WHERE is_anomaly) AS anomaly_count
                    FROM cleaned WHERE date_key BETWEEN 20250101 AND 20251231 GROUP BY 1)
            SELECT 2025 AS year, m.month, a.total_consumption, a.missing_reading_ratio,
                   1 - coalesce(a.missing_reading_ratio, 0) AS reading_success_ratio, a.estimated_reading_ratio,
                   coalesce(a.anomaly_count, 0) AS anomaly_count,
                   CAST(a.total_consumption AS DOUBLE) / m.days AS average_daily_consumption,
                   p.total_consumption AS previous_month_consumption,
                   CASE WHEN p.total_consumption <> 0 THEN
                     (coalesce(CAST(a.total_consumption AS DOUBLE), 0) - CAST(p.total_consumption AS DOUBLE))
                     / CAST(p.total_consumption AS DOUBLE) END AS mom_consumption_change
            FROM months m LEFT JOIN agg a ON a.month = m.month LEFT JOIN agg p ON p.month = m.month - 1""",
        "segment_measures": views._with("cleaned", "health", "ctx") + """
            , r AS (SELECT x.region_name, x.customer_type, x.meter_type,
                      CAST(sum(c.consumption_value) AS DECIMAL(18,3)) AS total_consumption,
                      count(c.reading_id) AS n, count(c.reading_id) FILTER (WHERE c.is_missing) AS m,
                      count(c.reading_id) FILTER (WHERE c.is_estimated) AS e,
                      count(c.reading_id) FILTER (WHERE c.is_anomaly) AS anomaly_count
                    FROM ctx x LEFT JOIN cleaned c ON c.meter_id = x.meter_id GROUP BY 1, 2, 3),
            h AS (SELECT x.region_name, x.customer_type, x.meter_type,
                      count(DISTINCT x.meter_id) FILTER (WHERE x.status = 'Active') AS active_meters,
                      count(DISTINCT x.meter_id) AS total_meters,
                      count(DISTINCT x.meter_id) FILTER (WHERE h.health_status = 'Critical') AS critical_meter_count,
                      CAST(sum(h.health_score) AS DOUBLE) / count(h.health_score) AS average_health_score,
                      CAST(sum(h.data_freshness_hours) AS DOUBLE) / count(h.data_freshness_hours) AS average_freshness_hours
                    FROM ctx x LEFT JOIN health h ON h.meter_id = x.meter_id GROUP BY 1, 2, 3)
            SELECT r.region_name, r.customer_type, r.meter_type, r.total_consumption, h.active_meters, h.total_meters,
                   CASE WHEN n = 0 THEN NULL ELSE m / n END AS missing_reading_ratio,
                   1 - coalesce(CASE WHEN n = 0 THEN NULL ELSE m / n END, 0) AS reading_success_ratio,
                   CASE WHEN n = 0 THEN NULL ELSE e / n END AS estimated_reading_ratio,
                   r.anomaly_count, h.critical_meter_count, h.average_health_score, h.average_freshness_hours
            FROM r JOIN h ON r.region_name = h.region_name AND r.customer_type = h.customer_type
                     AND r.meter_type = h.meter_type""",
    }


_MEASURE_SQL = _sql()
CONSUMPTION_TIME_SERIES_SQL = _MEASURE_SQL["consumption_time_series"]
ANOMALIES_OVER_TIME_SQL = _MEASURE_SQL["anomalies_over_time"]
CONSUMPTION_BREAKDOWN_SQL = _MEASURE_SQL["consumption_breakdown"]
TOP_CONSUMERS_SQL = _MEASURE_SQL["top_consumers"]
ISSUES_BY_REGION_SQL = _MEASURE_SQL["issues_by_region"]
HEALTH_DISTRIBUTION_SQL = _MEASURE_SQL["health_distribution"]
ABNORMAL_METERS_SQL = _MEASURE_SQL["abnormal_meters"]
SPIKES_BY_METER_TYPE_SQL = _MEASURE_SQL["spikes_by_meter_type"]
KPI_CARDS_SQL = _MEASURE_SQL["kpi_cards"]
MONTHLY_MEASURES_SQL = _MEASURE_SQL["monthly_measures"]
SEGMENT_MEASURES_SQL = _MEASURE_SQL["segment_measures"]


def _slice_sql() -> str:
    """The thirteen measures by year, month and meter type for 2025-04-01..2025-06-30."""
    return views._with("cleaned", "health", "ctx") + """
, r AS (SELECT c.*, x.meter_type AS mt, strptime(CAST(c.date_key AS VARCHAR), '%Y%m%d')::DATE AS d
        FROM cleaned c JOIN ctx x ON c.meter_id = x.meter_id
        WHERE c.date_key BETWEEN 20250101 AND 20251231),
q AS (SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, mt AS meter_type,
        CAST(sum(consumption_value) AS DECIMAL(18,3)) AS total_consumption,
        count(*) FILTER (WHERE is_missing) / count(*) AS missing_reading_ratio,
        1 - count(*) FILTER (WHERE is_missing) / count(*) AS reading_success_ratio,
        count(*) FILTER (WHERE is_anomaly) AS anomaly_count,
        count(*) FILTER (WHERE is_estimated) / count(*) AS estimated_reading_ratio
      FROM r WHERE d BETWEEN DATE '2025-04-01' AND DATE '2025-06-30' GROUP BY 1, 2, 3),
prev AS (SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, mt AS meter_type,
           CAST(sum(consumption_value) AS DECIMAL(18,3)) AS total FROM r GROUP BY 1, 2, 3),
m AS (SELECT meter_type, count(DISTINCT meter_id) FILTER (WHERE status = 'Active') AS active_meters,
        count(DISTINCT meter_id) AS total_meters FROM ctx GROUP BY 1),
days AS (SELECT CAST(m AS INTEGER) AS month, day(last_day(make_date(2025, CAST(m AS INTEGER), 1))) AS n
         FROM range(4, 7) t(m))
SELECT q.year, q.month, q.meter_type, q.total_consumption, q.missing_reading_ratio, q.reading_success_ratio,
       q.anomaly_count, m.active_meters, m.total_meters, q.estimated_reading_ratio,
       CAST(0 AS BIGINT) AS critical_meter_count,
       CAST(q.total_consumption AS DOUBLE) / days.n AS average_daily_consumption,
       p.total AS previous_month_consumption,
       CASE WHEN p.total <> 0 THEN (coalesce(CAST(q.total_consumption AS DOUBLE), 0) - CAST(p.total AS DOUBLE))
            / CAST(p.total AS DOUBLE) END AS mom_consumption_change,
       CAST(NULL AS DOUBLE) AS average_health_score, CAST(NULL AS DOUBLE) AS average_freshness_hours
FROM q JOIN m ON m.meter_type = q.meter_type JOIN days ON days.month = q.month
LEFT JOIN prev p ON p.meter_type = q.meter_type AND p.year = q.year AND p.month = q.month - 1"""


MEASURE_SLICE_SQL = _slice_sql()
