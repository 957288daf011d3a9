"""Learned and unsupervised spike scoring.

Both work from per-meter robust statistics (approximate quantile sketches,
merged map-side) joined back to the readings; the classifier is a Spark ML
logistic regression trained on ratios of a reading to its meter's and its
segment's typical level.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.frames import stored
from meterlake.model import MeterData

# Median and mean absolute deviation to standard deviation, for normal data.
ROBUST_SIGMA, MEAN_SIGMA = 1.4826, 1.2533
TRAIN_KEYS = (20250101, 20251031)
SCORE_KEYS = (20251101, 20251231)


def _segments(d: MeterData) -> DataFrame:
    return d.context.select("meter_id", "meter_type", "customer_type", "region_name")


def _eligible(d: MeterData, meters: DataFrame) -> DataFrame:
    """Real, valued readings of ``meters``, with the columns of these.

    Pass stored meters with all that readings need of them: the readings then go through one join,
    which adaptive execution can split for a busy meter.
    """
    return (d.readings.filter(~F.col("is_missing") & F.col("consumption_value").isNotNull())
            .join(meters, "meter_id")
            .withColumn("v", F.col("consumption_value").cast("double"))
            .withColumn("month", F.month("reading_timestamp")))


def _safe_log_ratio(value: Column, level: Column) -> Column:
    """log(value / level), the value floored at a small positive amount; null without a
    positive level."""
    return F.when(level > 0, F.log(F.greatest(value, F.lit(1e-6))) - F.log(level))


def _levels(rows: DataFrame, accuracy: int = 10000) -> tuple[DataFrame, DataFrame]:
    """Per-meter median and MAD, and per segment-month median, from quantile sketches."""
    meter_med = rows.groupBy("meter_id").agg(
        F.percentile_approx("v", 0.5, accuracy).alias("meter_median"))
    mad = (rows.join(meter_med, "meter_id")
           .groupBy("meter_id").agg(
               F.percentile_approx(F.abs(F.col("v") - F.col("meter_median")), 0.5, accuracy)
               .alias("meter_mad"),
               F.avg(F.abs(F.col("v") - F.col("meter_median"))).alias("meter_deviation")))
    segment = rows.groupBy("customer_type", "meter_type", "month").agg(
        F.percentile_approx("v", 0.5, accuracy).alias("segment_median"))
    return meter_med.join(mad, "meter_id"), segment


def unsupervised_reading_outliers(d: MeterData, threshold: float = 3.5) -> DataFrame:
    """Score each real reading against its meter and its segment-month, without labels.

    robust_z: (value - meter median) / (1.4826 * meter MAD), with the mean absolute deviation
    where most values are equal and the MAD is 0; segment_ratio: value over the median of its
    customer type, meter type and month.
    outlier_score: the larger of |robust_z| / threshold and |log segment_ratio| / log 3,
    so 1 marks the edge; is_outlier when it is at least 1.
    """
    meter_levels, segment = _levels(_eligible(d, _segments(d)))
    known = stored(_segments(d).join(meter_levels, "meter_id"))
    scored = _eligible(d, known).join(segment, ["customer_type", "meter_type", "month"])
    spread = F.when(F.col("meter_mad") > 0, F.col("meter_mad") * ROBUST_SIGMA).otherwise(
        F.col("meter_deviation") * MEAN_SIGMA)
    z = F.when(spread > 0, (F.col("v") - F.col("meter_median")) / spread).otherwise(F.lit(0.0))
    seg_ratio = F.when(F.col("segment_median") > 0, F.col("v") / F.col("segment_median"))
    seg_term = F.abs(_safe_log_ratio(F.col("v"), F.col("segment_median"))) / math.log(3.0)
    score = F.greatest(F.abs(z) / threshold, F.coalesce(seg_term, F.lit(0.0)))
    return scored.select(
        "reading_id", "meter_id", "reading_timestamp", "consumption_value", "meter_type",
        "customer_type", "meter_median", "meter_mad", z.alias("robust_z"),
        seg_ratio.alias("segment_ratio"), score.alias("outlier_score"),
        (score >= 1).alias("is_outlier"))


FEATURES = ["log_meter_ratio", "log_recent_ratio", "is_estimated_f"]
RECENT_DAYS = 31


def _meter_levels(train: DataFrame, recent_from: int, accuracy: int = 10000) -> DataFrame:
    """Per meter: median of all training values and of its most recent training days."""
    overall = train.groupBy("meter_id").agg(F.percentile_approx("v", 0.5, accuracy).alias("meter_median"))
    recent = (train.filter(F.col("date_key") >= recent_from).groupBy("meter_id")
              .agg(F.percentile_approx("v", 0.5, accuracy).alias("recent_median")))
    return overall.join(recent, "meter_id", "left")


def _features(rows: DataFrame) -> DataFrame:
    overall = F.coalesce(_safe_log_ratio(F.col("v"), F.col("meter_median")), F.lit(0.0))
    recent = F.coalesce(_safe_log_ratio(F.col("v"), F.col("recent_median")), overall)
    return rows.select("*", overall.alias("log_meter_ratio"), recent.alias("log_recent_ratio"),
                      F.col("is_estimated").cast("double").alias("is_estimated_f"))


def learned_spike_classifier(d: MeterData, train_keys=TRAIN_KEYS, score_keys=SCORE_KEYS) -> DataFrame:
    """Train on flagged readings of the training dates; score the later readings.

    Features are the log ratios of a reading to its meter's median over the
    training dates and over the last month of them (which follows the
    season), plus the estimated flag.  Levels come from training rows only,
    so scored rows' labels never reach their scores.  Medians are quantile
    sketches merged map-side; the model is Spark ML's logistic regression.
    """
    in_training = F.col("date_key").between(*train_keys)
    end = dt.date(train_keys[1] // 10000, train_keys[1] // 100 % 100, train_keys[1] % 100)
    recent_from = int((end - dt.timedelta(days=RECENT_DAYS - 1)).strftime("%Y%m%d"))
    levels = _meter_levels(_eligible(d, _segments(d)).filter(in_training), recent_from)
    rows = _eligible(d, stored(_segments(d).join(levels, "meter_id", "left")))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    train_set = assembler.transform(_features(rows.filter(in_training))).select(
        "features", F.col("is_anomaly").cast("double").alias("label"))
    model = LogisticRegression(maxIter=100, regParam=1e-4).fit(train_set)
    predictions = model.transform(assembler.transform(_features(rows.filter(F.col("date_key").between(*score_keys)))))
    score = vector_to_array("probability")[1]
    return predictions.select(
        "reading_id", "meter_id", "reading_timestamp", "is_anomaly",
        score.alias("spike_score"), (score >= 0.5).alias("predicted_spike"))
