"""Data-driven analytics: arrival lags, monthly regional quality, rolling and
median baselines, robust trimmed baselines and approximate aggregates.

Per-meter statistics are computed from a value histogram (meter, value,
copies) built with a map-side-combined aggregate, so one very busy meter
contributes one row per distinct value instead of one per reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.frames import stored
from meterlake.functions.numbers import idiv, lag_micros, percent_2dp
from meterlake.model import MeterData
from meterlake.operators import views
from meterlake.session import shared_dir

HOUR_MICROS = 3_600_000_000


def late_arrival_profile(d: MeterData) -> DataFrame:
    """Per reading day: rows early, on time (<= 24 h), delayed (<= 96 h) and very late."""
    lag = lag_micros(F.col("reading_timestamp"), F.col("ingestion_timestamp"))
    return d.readings.withColumn("_lag", lag).groupBy("date_key").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.count_if(F.col("_lag") < 0).alias("early_count"),
        F.count_if(F.col("_lag").between(0, 24 * HOUR_MICROS)).alias("on_time_count"),
        F.count_if((F.col("_lag") > 24 * HOUR_MICROS) & (F.col("_lag") <= 96 * HOUR_MICROS))
        .alias("delayed_count"),
        F.count_if(F.col("_lag") > 96 * HOUR_MICROS).alias("very_late_count"),
        (F.max("_lag") / float(HOUR_MICROS)).alias("max_lag_hours"))


def region_quality_monthly(d: MeterData) -> DataFrame:
    """Monthly readings, missing percentage, anomalies, estimates and reporting meters per region."""
    days = views.kept_meter_days(d)
    grouped = days.groupBy("region_name", F.year("date").alias("year"),
                           F.month("date").alias("month")).agg(
        F.sum("rows").cast("long").alias("reading_count"),
        F.sum("missing").cast("long").alias("_missing"),
        F.sum("anomalies").cast("long").alias("anomaly_count"),
        F.sum("estimated").cast("long").alias("estimated_count"),
        F.count_distinct(F.when(F.col("real_rows") > 0, F.col("meter_id"))).alias("reporting_meters"))
    return grouped.select(
        "region_name", "year", "month", "reading_count",
        percent_2dp(F.col("_missing"), F.col("reading_count")).alias("missing_reading_percentage"),
        "anomaly_count", "estimated_count", "reporting_meters")


def _real_values(d: MeterData) -> DataFrame:
    return d.readings.filter(~F.col("is_missing") & F.col("consumption_value").isNotNull()
                             & F.col("meter_id").isNotNull())


def rolling_baseline_anomalies(d: MeterData, days: int = 28, min_days: int = 14,
                               k: float = 3.0) -> DataFrame:
    """Meter-days whose total rises above mean + k std of the previous ``days`` calendar days."""
    return rolling_baseline_days(d, days, min_days, k).filter("rule_flag").drop("rule_flag")


def rolling_baseline_days(d: MeterData, days: int = 28, min_days: int = 14,
                          k: float = 3.0) -> DataFrame:
    """Every meter-day with a value, its trailing baseline and ``rule_flag``.

    Daily totals are one row per meter and day, so the per-meter window holds
    at most one row per calendar day however many readings a meter sends.
    """
    spark = d.spark
    index = spark.createDataFrame([(key, i) for i, key in enumerate(d.calendar.keys)],
                                  "date_key int, idx int")
    daily = (d.in_calendar(_real_values(d)).groupBy("meter_id", "date_key")
             .agg(F.sum("consumption_value").cast("decimal(18,3)").alias("daily_value"))
             .join(F.broadcast(index), "date_key"))  # one row per calendar day
    flagged = (d.readings.filter(F.col("is_anomaly")).groupBy("meter_id", "date_key")
               .agg(F.count(F.lit(1)).alias("flagged_rows")))
    w = Window.partitionBy("meter_id").orderBy("idx").rangeBetween(-days, -1)
    x = F.col("daily_value").cast("double")
    base = (daily.withColumn("baseline_mean", F.avg(x).over(w))
            .withColumn("baseline_std", F.stddev_pop(x).over(w))
            .withColumn("baseline_days", F.count(x).over(w).cast("int")))
    rule = ((F.col("baseline_days") >= min_days) & (F.col("baseline_std") > 0)
            & (x > F.col("baseline_mean") + F.col("baseline_std") * k))
    return base.withColumn("rule_flag", F.coalesce(rule, F.lit(False))).join(
        flagged, ["meter_id", "date_key"], "left").select(
        "meter_id", "date_key", "daily_value", "baseline_mean", "baseline_std", "baseline_days",
        F.coalesce("flagged_rows", F.lit(0)).alias("flagged_rows"), "rule_flag")


def value_histogram(values: DataFrame, key: str = "meter_id", value: str = "consumption_value") -> DataFrame:
    """(key, value, copies): one row per distinct value of each key."""
    return values.groupBy(key, value).agg(F.count(F.lit(1)).alias("copies"))


def exact_medians(histogram: DataFrame, key: str = "meter_id",
                  value: str = "consumption_value") -> DataFrame:
    """Exact median per key (mean of the two middle values for an even count), and the count.

    A running total over each key's distinct values finds the middle ranks;
    the window holds one row per distinct value, not per reading.
    """
    w = Window.partitionBy(key).orderBy(value)
    cum = (histogram.withColumn("_cum", F.sum("copies").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("_n", F.sum("copies").over(Window.partitionBy(key))))
    lo_rank = idiv(F.col("_n") + 1, F.lit(2))
    hi_rank = idiv(F.col("_n"), F.lit(2)) + 1
    before = F.col("_cum") - F.col("copies")

    def covers(rank: Column) -> Column:
        return (before < rank) & (rank <= F.col("_cum"))

    return cum.groupBy(key).agg(
        F.first("_n").alias("value_count"),
        F.max(F.when(covers(lo_rank), F.col(value))).alias("_lo"),
        F.max(F.when(covers(hi_rank), F.col(value))).alias("_hi"),
    ).select(key, "value_count",
             ((F.col("_lo") + F.col("_hi")) / 2).cast("double").alias("median"))


def spike_rule_detection(d: MeterData, k: float = 3.0, min_history: int = 5) -> DataFrame:
    """Readings above k times their meter's exact median value, with the feed's own flag."""
    return spike_rule_flags(d, k, min_history).filter("rule_flag").drop("rule_flag")


def spike_rule_flags(d: MeterData, k: float = 3.0, min_history: int = 5) -> DataFrame:
    """Every real, valued reading with its meter median, ratio and ``rule_flag``."""
    values = _real_values(d)
    medians = stored(exact_medians(value_histogram(values)))
    usable = (F.col("value_count") >= min_history) & (F.col("median") > 0)
    rule = usable & (F.col("consumption_value").cast("double") > F.col("median") * k)
    return values.join(medians, "meter_id", "left").select(
        "reading_id", "meter_id", "reading_timestamp", "consumption_value",
        F.col("median").alias("meter_median"),
        F.when(usable, F.col("consumption_value").cast("double") / F.col("median")).alias("ratio"),
        "is_anomaly", F.coalesce(rule, F.lit(False)).alias("rule_flag"))


def detector_agreement(d: MeterData) -> DataFrame:
    """How the data-driven spike rules agree with the feed's anomaly flag.

    spike_rule at reading level (real, valued readings of non-null meters);
    rolling_baseline at meter-day level (meter-days with a value; the feed
    flags a day when any of its rows is flagged).  precision and recall
    treat the feed flag as the truth; null when their denominator is 0.
    """
    readings = spike_rule_flags(d).select(
        F.lit("spike_rule").alias("detector"), F.lit("reading").alias("unit"),
        F.col("is_anomaly").alias("feed"), F.col("rule_flag").alias("rule"))
    days = rolling_baseline_days(d).select(
        F.lit("rolling_baseline").alias("detector"), F.lit("meter_day").alias("unit"),
        (F.col("flagged_rows") > 0).alias("feed"), F.col("rule_flag").alias("rule"))
    counts = readings.unionByName(days).groupBy("detector", "unit").agg(
        F.count(F.lit(1)).alias("candidates"), F.count_if("feed").alias("feed_flagged"),
        F.count_if("rule").alias("detector_flagged"),
        F.count_if(F.col("feed") & F.col("rule")).alias("both_flagged"))
    return counts.select(
        "*", F.try_divide(F.col("both_flagged"), F.col("detector_flagged")).cast("double").alias("precision"),
        F.try_divide(F.col("both_flagged"), F.col("feed_flagged")).cast("double").alias("recall"))


def meter_baseline_trimmed(d: MeterData, k: float = 3.0) -> DataFrame:
    """Per meter: mean and population std after repeatedly removing values beyond k std.

    Each pass is one aggregate over the value histogram of the meters still
    changing; the kept set is always the values between the smallest and
    largest kept value, so a meter's state is two numbers.  The loop stops
    when no meter removes anything; state is checkpointed every pass so the
    plan does not grow with the number of passes.
    """
    shared_dir(d.spark)
    hist = value_histogram(_real_values(d)).withColumn(
        "v", F.col("consumption_value").cast("double")).checkpoint(eager=True)

    def moments(rows: DataFrame) -> DataFrame:
        sums = rows.groupBy("meter_id").agg(
            F.sum("copies").alias("n"),
            F.sum(F.col("v") * F.col("copies")).alias("_s"),
            F.min("consumption_value").alias("lo"), F.max("consumption_value").alias("hi"))
        mean = sums.withColumn("m", F.col("_s") / F.col("n")).drop("_s")
        var = (rows.join(mean.select("meter_id", "m"), "meter_id")
               .groupBy("meter_id").agg(F.sum(F.col("copies") * (F.col("v") - F.col("m")) ** 2)
                                        .alias("_ss")))
        return mean.join(var, "meter_id").withColumn(
            "s", F.sqrt(F.col("_ss") / F.col("n"))).drop("_ss")

    state = moments(hist).select("meter_id", "n", "lo", "hi", "m", "s",
                                 F.col("n").alias("start_n"), F.lit(0).alias("rounds"),
                                 F.lit(False).alias("done")).checkpoint(eager=True)
    while True:
        open_ = state.filter(~F.col("done"))
        kept = (hist.join(open_.select("meter_id", "lo", "hi", "m", "s"), "meter_id")
                .filter(F.col("consumption_value").between(F.col("lo"), F.col("hi"))
                        & (F.abs(F.col("v") - F.col("m")) <= F.col("s") * k))
                .select("meter_id", "consumption_value", "copies", "v"))
        new = moments(kept).checkpoint(eager=True)
        changed = (open_.select("meter_id", "n", "rounds")
                   .join(new.select("meter_id", F.col("n").alias("n2")), "meter_id", "left")
                   .filter(F.coalesce(F.col("n2"), F.lit(0)) != F.col("n")))
        if changed.limit(1).count() == 0:
            break
        updated = (open_.join(new.select("meter_id", F.col("n").alias("n2"), F.col("lo").alias("lo2"),
                                         F.col("hi").alias("hi2"), F.col("m").alias("m2"),
                                         F.col("s").alias("s2")), "meter_id", "left"))
        moved = F.col("n2") != F.col("n")
        updated = updated.select(
            "meter_id",
            F.when(moved, F.col("n2")).otherwise(F.col("n")).alias("n"),
            F.when(moved, F.col("lo2")).otherwise(F.col("lo")).alias("lo"),
            F.when(moved, F.col("hi2")).otherwise(F.col("hi")).alias("hi"),
            F.when(moved, F.col("m2")).otherwise(F.col("m")).alias("m"),
            F.when(moved, F.col("s2")).otherwise(F.col("s")).alias("s"),
            "start_n",
            (F.col("rounds") + F.when(moved, 1).otherwise(0)).alias("rounds"),
            (~F.coalesce(moved, F.lit(False))).alias("done"))
        state = state.filter(F.col("done")).unionByName(updated).checkpoint(eager=True)
    return state.select(
        "meter_id", F.col("m").alias("baseline_mean"), F.col("s").alias("baseline_std"),
        F.col("n").cast("long").alias("kept_count"),
        (F.col("start_n") - F.col("n")).cast("long").alias("removed_count"),
        F.col("rounds").cast("int").alias("rounds"))


# ------------------------------------------------------------ approximate aggregates

def approx_daily_active_meters(d: MeterData, rsd: float = 0.01) -> DataFrame:
    """Per calendar day and meter type: exact real rows and approximate distinct meters.

    The distinct count is a HyperLogLog++ sketch merged map-side, so no
    (meter, day) shuffle is needed.
    """
    meters = d.meters.select("meter_id", "meter_type")
    rows = d.in_calendar().filter(~F.col("is_missing")).join(meters, "meter_id")
    return rows.groupBy("date_key", "meter_type").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.approx_count_distinct("meter_id", rsd).alias("approx_meters"))


def approx_consumption_quantiles(d: MeterData, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of real values per meter type, with the exact count."""
    meters = d.meters.select("meter_id", "meter_type")
    values = _real_values(d).join(meters, "meter_id")
    q = F.percentile_approx(F.col("consumption_value").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return values.groupBy("meter_type").agg(F.count(F.lit(1)).alias("value_count"),
                                            q.alias("_q")).select(
        "meter_type", "value_count", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def approx_heavy_meters(raw_readings: DataFrame, share: float = 0.01) -> DataFrame:
    """Meters sending at least ``share`` of all rows, with their counts and share.

    Counts come from a map-side-combined aggregate (one partial row per meter
    and task), which is exact and handles a meter holding a large part of the
    feed; the row total is one scalar.
    """
    total = raw_readings.count()
    counts = (raw_readings.filter(F.col("meter_id").isNotNull())
              .groupBy("meter_id").agg(F.count(F.lit(1)).alias("approx_reading_count")))
    if total == 0:
        return counts.withColumn("share_of_rows", F.lit(0.0))
    return counts.filter(F.col("approx_reading_count") >= share * total).withColumn(
        "share_of_rows", F.col("approx_reading_count") / F.lit(float(total)))




def _sql() -> dict[str, str]:
    from meterlake.operators.views import PCT_SQL, _with
    lag = "(epoch_us(ingestion_timestamp) - epoch_us(reading_timestamp))"
    h = HOUR_MICROS
    return {
        "late_arrival_profile": _with("cleaned") + f"""
            SELECT date_key, count(*) AS reading_count,
                   count(*) FILTER (WHERE {lag} < 0) AS early_count,
                   count(*) FILTER (WHERE {lag} BETWEEN 0 AND {24 * h}) AS on_time_count,
                   count(*) FILTER (WHERE {lag} > {24 * h} AND {lag} <= {96 * h}) AS delayed_count,
                   count(*) FILTER (WHERE {lag} > {96 * h}) AS very_late_count,
                   max({lag}) / {float(h)} AS max_lag_hours
            FROM cleaned GROUP BY date_key""",
        "region_quality_monthly": _with("cleaned", "ctx", "kept") + f"""
            , g AS (SELECT region_name, CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
                      count(*) AS reading_count, count(*) FILTER (WHERE is_missing) AS m,
                      count(*) FILTER (WHERE is_anomaly) AS anomaly_count,
                      count(*) FILTER (WHERE is_estimated) AS estimated_count,
                      count(DISTINCT meter_id) FILTER (WHERE NOT is_missing) AS reporting_meters
                    FROM kept GROUP BY 1, 2, 3)
            SELECT region_name, year, month, reading_count, {PCT_SQL.format(n="m", d="reading_count")}
                   AS missing_reading_percentage, anomaly_count, estimated_count, reporting_meters FROM g""",
        "rolling_baseline_anomalies": _with("cleaned") + """
            , daily AS (SELECT meter_id, date_key, CAST(sum(consumption_value) AS DECIMAL(18,3)) AS daily_value,
                          datediff('day', DATE '2025-01-01', strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE) AS idx
                        FROM cleaned WHERE NOT is_missing AND consumption_value IS NOT NULL AND meter_id IS NOT NULL
                          AND date_key BETWEEN 20250101 AND 20251231 GROUP BY meter_id, date_key),
            b AS (SELECT *, avg(CAST(daily_value AS DOUBLE)) OVER w AS baseline_mean,
                    stddev_pop(CAST(daily_value AS DOUBLE)) OVER w AS baseline_std,
                    CAST(count(daily_value) OVER w AS INTEGER) AS baseline_days
                  FROM daily WINDOW w AS (PARTITION BY meter_id ORDER BY idx RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING))
            SELECT b.meter_id, b.date_key, b.daily_value, b.baseline_mean, b.baseline_std, b.baseline_days,
                   (SELECT count(*) FROM cleaned r WHERE r.meter_id = b.meter_id AND r.date_key = b.date_key
                      AND r.is_anomaly) AS flagged_rows
            FROM b WHERE baseline_days >= 14 AND baseline_std > 0
              AND CAST(daily_value AS DOUBLE) > baseline_mean + baseline_std * 3.0""",
        "spike_rule_detection": _with("cleaned") + """
            , v AS (SELECT * FROM cleaned WHERE NOT is_missing AND consumption_value IS NOT NULL AND meter_id IS NOT NULL),
            o AS (SELECT meter_id, consumption_value, count(*) OVER (PARTITION BY meter_id) AS n,
                    row_number() OVER (PARTITION BY meter_id ORDER BY consumption_value) AS rk FROM v),
            med AS (SELECT meter_id, CAST((max(consumption_value) FILTER (WHERE rk = (n + 1) // 2)
                                          + max(consumption_value) FILTER (WHERE rk = n // 2 + 1)) / 2 AS DOUBLE) AS median,
                           max(n) AS n
                    FROM o GROUP BY meter_id)
            SELECT v.reading_id, v.meter_id, v.reading_timestamp, v.consumption_value, med.median AS meter_median,
                   CAST(v.consumption_value AS DOUBLE) / med.median AS ratio, v.is_anomaly
            FROM v JOIN med ON med.meter_id = v.meter_id
            WHERE med.n >= 5 AND med.median > 0 AND CAST(v.consumption_value AS DOUBLE) > med.median * 3.0""",
    }


_ANALYTICS_SQL = _sql()
LATE_ARRIVAL_PROFILE_SQL = _ANALYTICS_SQL["late_arrival_profile"]
REGION_QUALITY_MONTHLY_SQL = _ANALYTICS_SQL["region_quality_monthly"]
ROLLING_BASELINE_ANOMALIES_SQL = _ANALYTICS_SQL["rolling_baseline_anomalies"]
SPIKE_RULE_DETECTION_SQL = _ANALYTICS_SQL["spike_rule_detection"]


def _agreement_sql() -> str:
    from meterlake.operators.views import _with
    return _with("cleaned") + """
, v AS (SELECT * FROM cleaned WHERE NOT is_missing AND consumption_value IS NOT NULL AND meter_id IS NOT NULL),
o AS (SELECT meter_id, consumption_value, count(*) OVER (PARTITION BY meter_id) AS n,
        row_number() OVER (PARTITION BY meter_id ORDER BY consumption_value) AS rk FROM v),
med AS (SELECT meter_id, CAST((max(consumption_value) FILTER (WHERE rk = (n + 1) // 2)
                              + max(consumption_value) FILTER (WHERE rk = n // 2 + 1)) / 2 AS DOUBLE) AS median,
               max(n) AS n FROM o GROUP BY meter_id),
readings AS (SELECT v.is_anomaly AS feed,
               coalesce(med.n >= 5 AND med.median > 0 AND CAST(v.consumption_value AS DOUBLE) > med.median * 3.0, false)
                 AS rule
             FROM v LEFT JOIN med ON med.meter_id = v.meter_id),
daily AS (SELECT meter_id, date_key, CAST(sum(consumption_value) AS DOUBLE) AS x,
            datediff('day', DATE '2025-01-01', strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE) AS idx
          FROM v WHERE date_key BETWEEN 20250101 AND 20251231 GROUP BY meter_id, date_key),
b AS (SELECT *, avg(x) OVER w AS m, stddev_pop(x) OVER w AS s, count(x) OVER w AS c
      FROM daily WINDOW w AS (PARTITION BY meter_id ORDER BY idx RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING)),
days AS (SELECT EXISTS (SELECT 1 FROM cleaned r WHERE r.meter_id = b.meter_id AND r.date_key = b.date_key
                        AND r.is_anomaly) AS feed,
                coalesce(c >= 14 AND s > 0 AND x > m + s * 3.0, false) AS rule FROM b),
g AS (SELECT 'spike_rule' AS detector, 'reading' AS unit, count(*) AS candidates,
        count(*) FILTER (WHERE feed) AS feed_flagged, count(*) FILTER (WHERE rule) AS detector_flagged,
        count(*) FILTER (WHERE feed AND rule) AS both_flagged FROM readings
      UNION ALL
      SELECT 'rolling_baseline', 'meter_day', count(*), count(*) FILTER (WHERE feed),
        count(*) FILTER (WHERE rule), count(*) FILTER (WHERE feed AND rule) FROM days)
SELECT *, CASE WHEN detector_flagged = 0 THEN NULL ELSE both_flagged / detector_flagged END AS precision,
          CASE WHEN feed_flagged = 0 THEN NULL ELSE both_flagged / feed_flagged END AS recall
FROM g"""


# Agreement of the spike rule and the rolling baseline with the feed flag.
DETECTOR_AGREEMENT_SQL = _agreement_sql()
