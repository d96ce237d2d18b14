"""Held-out quality of the models, on the months after their training window."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tripwright.functions import hour_start, seconds_between
from tripwright.plans import jobs
from tripwright.plans.inputs import clean

TRAIN = "tpep_pickup_datetime >= '2023-01-01' AND tpep_pickup_datetime < '2023-03-01'"


def test_fare_regression_halves_the_median_error(spark, sf01):
    out = jobs.fare_amount_regression(spark, sf01)
    assert out.where("predicted_fare IS NULL").count() == 0
    base = clean(spark, sf01).where("RatecodeID = 1 AND fare_amount > 0").where(TRAIN)
    median = base.agg(F.percentile("fare_amount", 0.5)).first()[0]
    model_err = out.agg(F.avg(F.abs(F.col("predicted_fare") - F.col("fare_amount")))).first()[0]
    base_err = out.agg(F.avg(F.abs(F.lit(median) - F.col("fare_amount")))).first()[0]
    assert model_err <= 0.5 * base_err


def test_duration_regression_beats_the_median(spark, sf01):
    out = jobs.trip_duration_regression(spark, sf01)
    secs = seconds_between("tpep_pickup_datetime", "tpep_dropoff_datetime")
    base = clean(spark, sf01).where((secs >= 1) & (secs <= 10800)).where(TRAIN)
    median = base.agg(F.percentile(secs, 0.5)).first()[0]
    model_err = out.agg(F.avg(F.abs(F.col("predicted_duration_s") - secs))).first()[0]
    base_err = out.agg(F.avg(F.abs(F.lit(median) - secs))).first()[0]
    assert out.where("predicted_duration_s IS NULL").count() == 0
    assert model_err <= 0.6 * base_err


def test_tip_classifier_auc(spark, sf01):
    out = jobs.tip_given_classifier(spark, sf01).withColumn("label", (F.col("tip_amount") > 0).cast("double"))
    assert out.where("tip_probability < 0 OR tip_probability > 1 OR tip_probability IS NULL").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="tip_probability", labelCol="label").evaluate(out)
    assert auc >= 0.6


def test_forecast_beats_last_week(spark, sf01):
    fc = jobs.zone_hourly_demand_forecast(spark, sf01)
    trips = clean(spark, sf01)
    hours = trips.where("PULocationID IS NOT NULL").groupBy("PULocationID", hour_start("tpep_pickup_datetime").alias("hour_start")).count()
    prev = hours.select("PULocationID", (F.col("hour_start") + F.expr("INTERVAL 168 HOURS")).alias("hour_start"),
                        F.col("count").alias("prev"))
    joined = fc.join(hours, ["PULocationID", "hour_start"], "left").join(prev, ["PULocationID", "hour_start"], "left")
    joined = joined.fillna(0, ["count", "prev"])
    assert fc.count() == 168 * fc.select("PULocationID").distinct().count()
    assert fc.where("forecast < 0").count() == 0
    m = joined.agg(F.sum(F.abs(F.col("forecast") - F.col("count"))), F.sum(F.abs(F.col("prev") - F.col("count")))).first()
    assert m[0] <= 0.95 * m[1]


def test_kmeans_and_anomalies_cover_every_trip(spark, sf001):
    n = clean(spark, sf001).count()
    seg = jobs.trip_kmeans_segments(spark, sf001)
    assert seg.count() == n
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= set(range(6))
    scores = jobs.fare_anomaly_scores(spark, sf001)
    assert scores.count() == n and scores.where("anomaly_score < 0 OR anomaly_score IS NULL").count() == 0
    assert scores.where("total_amount < 0 AND NOT is_anomaly").count() == 0
