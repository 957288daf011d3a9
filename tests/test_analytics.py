"""Analytics without a SQL statement, against brute-force versions and stated bounds."""

import datetime as dt
import dataclasses
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlake.model import MeterData
from meterlake.operators import analytics, learning
from meterlake.operators.analytics import exact_medians, value_histogram


@pytest.fixture(scope="module")
def sf01(spark, data_root):
    return MeterData.load(spark, f"{data_root}/sf0.01")


def _trim(values, k=3.0):
    vals = np.array(values, dtype=float)
    rounds = 0
    while True:
        m, s = vals.mean(), vals.std()
        keep = np.abs(vals - m) <= k * s
        if keep.all():
            return m, s, len(vals), rounds
        vals = vals[keep]
        rounds += 1


def test_trimmed_baseline_matches_brute_force(spark, sf01):
    got = {r.meter_id: r for r in analytics.meter_baseline_trimmed(sf01).collect()}
    values = (sf01.readings.filter(~F.col("is_missing") & F.col("consumption_value").isNotNull()
                                   & F.col("meter_id").isNotNull())
              .select("meter_id", F.col("consumption_value").cast("double").alias("v")).toPandas())
    assert set(got) == set(values.meter_id.unique())
    for meter, group in values.groupby("meter_id"):
        m, s, n, rounds = _trim(group.v.to_numpy())
        r = got[meter]
        assert r.kept_count == n and r.removed_count == len(group) - n and r.rounds == rounds
        assert r.baseline_mean == pytest.approx(m, rel=1e-9, abs=1e-9)
        assert r.baseline_std == pytest.approx(s, rel=1e-7, abs=1e-9)


def test_exact_median_even_and_odd(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("a", 3.0), ("b", 1.0), ("b", 2.0), ("b", 10.0),
                                ("b", 20.0)], "meter_id string, consumption_value double")
    med = {r.meter_id: r.median for r in exact_medians(value_histogram(df)).collect()}
    assert med == {"a": 3.0, "b": 6.0}


def test_approx_daily_active_meters_within_bound(sf01):
    d = sf01
    approx = {(r.date_key, r.meter_type): r for r in analytics.approx_daily_active_meters(d).collect()}
    exact = (d.in_calendar().filter(~F.col("is_missing"))
             .join(d.meters.select("meter_id", "meter_type"), "meter_id")
             .groupBy("date_key", "meter_type")
             .agg(F.count_distinct("meter_id").alias("n"), F.count(F.lit(1)).alias("rows")).collect())
    assert len(exact) == len(approx)
    for e in exact:
        a = approx[(e.date_key, e.meter_type)]
        assert a.reading_count == e.rows
        assert abs(a.approx_meters - e.n) <= 0.05 * e.n


def test_approx_quantiles_rank_error(sf01):
    d = sf01
    values = (d.readings.filter(~F.col("is_missing") & F.col("consumption_value").isNotNull())
              .join(d.meters.select("meter_id", "meter_type"), "meter_id")
              .select("meter_type", F.col("consumption_value").cast("double").alias("v")).toPandas())
    for r in analytics.approx_consumption_quantiles(d).collect():
        vals = np.sort(values[values.meter_type == r.meter_type].v.to_numpy())
        n = len(vals)
        assert r.value_count == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            at_or_below = np.searchsorted(vals, got, side="right")
            below = np.searchsorted(vals, got, side="left")
            target = q * n
            assert below - 0.01 * n <= target <= at_or_below + 0.01 * n


def test_heavy_meters(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.01/fact_meter_reading.parquet")
    n = raw.count()
    counts = {r.meter_id: r["count"] for r in raw.filter("meter_id IS NOT NULL").groupBy("meter_id").count().collect()}
    got = {r.meter_id: r for r in analytics.approx_heavy_meters(raw, 0.01).collect()}
    for meter, c in counts.items():
        if c >= 0.01 * n:
            assert meter in got
        if meter in got:
            assert c >= 0.005 * n
            assert abs(got[meter].approx_reading_count - c) <= 0.001 * n
            assert got[meter].share_of_rows == pytest.approx(got[meter].approx_reading_count / n)


def _auc(scores, labels):
    order = np.argsort(scores)
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(1, len(scores) + 1)
    pos = labels.sum()
    neg = len(labels) - pos
    return (ranks[labels == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_learned_classifier_quality(sf01):
    out = learning.learned_spike_classifier(sf01).toPandas()
    assert out.reading_timestamp.min() >= dt.datetime(2025, 11, 1)
    labels = out.is_anomaly.astype(int).to_numpy()
    assert _auc(out.spike_score.to_numpy(), labels) >= 0.95
    pred = out.predicted_spike.to_numpy()
    tp = (pred & (labels == 1)).sum()
    assert tp / max(pred.sum(), 1) >= 0.8
    assert tp / max(labels.sum(), 1) >= 0.8
    assert out.spike_score.between(0, 1).all()


def test_outlier_scores_cover_every_real_reading(sf01):
    out = learning.unsupervised_reading_outliers(sf01)
    eligible = (sf01.readings.filter(~F.col("is_missing") & F.col("consumption_value").isNotNull())
                .join(sf01.context.select("meter_id"), "meter_id"))
    assert out.count() == eligible.count()
    assert out.filter(F.col("outlier_score").isNull()).count() == 0
    assert not math.isnan(out.agg(F.avg("outlier_score")).first()[0])


def test_a_planted_spike_scores_high(sf01):
    usual = sf01.readings.filter("NOT is_missing AND NOT is_anomaly AND consumption_value > 0").join(
        sf01.context.select("meter_id"), "meter_id").orderBy("reading_id").first()
    high = sf01.readings.withColumn("consumption_value", F.when(
        F.col("reading_id") == usual.reading_id, (F.col("consumption_value") * 50).cast("decimal(14,3)")).otherwise(F.col("consumption_value")))
    before, after = (learning.unsupervised_reading_outliers(dataclasses.replace(sf01, readings=r)).filter(
        F.col("reading_id") == usual.reading_id).first() for r in (sf01.readings, high))
    assert after.is_outlier and after.outlier_score > 3 > before.outlier_score


def test_detector_agreement_counts_are_consistent(sf01):
    rows = {r.detector: r for r in analytics.detector_agreement(sf01).collect()}
    assert set(rows) == {"spike_rule", "rolling_baseline"}
    for r in rows.values():
        assert r.both_flagged <= min(r.feed_flagged, r.detector_flagged) <= r.candidates
        if r.detector_flagged:
            assert r.precision == pytest.approx(r.both_flagged / r.detector_flagged)
    spikes = analytics.spike_rule_detection(sf01).count()
    assert rows["spike_rule"].detector_flagged == spikes
    assert rows["rolling_baseline"].detector_flagged == analytics.rolling_baseline_anomalies(sf01).count()
