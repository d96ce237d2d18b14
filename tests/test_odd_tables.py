"""Jobs without reference SQL on the tables with NULLs, repeats and duplicate lookup rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripwright.functions import seconds_between
from tripwright.plans import jobs
from tripwright.plans.inputs import clean, enriched

MARCH = "tpep_pickup_datetime >= '2023-03-01' AND tpep_pickup_datetime < '2023-04-01'"


@pytest.fixture(scope="module")
def odd(data_dir) -> str:
    return str(data_dir / "odd")


def test_models_score_every_evaluation_row(spark, odd):
    trips = clean(spark, odd).where(MARCH)
    fare = jobs.fare_amount_regression(spark, odd)
    assert fare.count() == trips.where("RatecodeID = 1 AND fare_amount > 0").count()
    assert fare.where("predicted_fare IS NULL").count() == 0
    tips = jobs.tip_given_classifier(spark, odd)
    assert tips.count() == trips.where("payment_type = 1").count()
    assert tips.where("tip_probability IS NULL").count() == 0
    secs = seconds_between("tpep_pickup_datetime", "tpep_dropoff_datetime")
    dur = jobs.trip_duration_regression(spark, odd)
    assert dur.count() == trips.where((secs >= 1) & (secs <= 10800)).count()


def test_segments_scores_and_sample(spark, odd):
    n = clean(spark, odd).count()
    assert jobs.trip_kmeans_segments(spark, odd).count() == n
    assert jobs.fare_anomaly_scores(spark, odd).where("anomaly_score IS NOT NULL").count() == n
    assert jobs.stratified_trip_sample(spark, odd).count() < n


def test_graphs_and_sketches(spark, odd):
    ranks = jobs.zone_flow_pagerank(spark, odd)
    assert abs(ranks.agg(F.sum("score")).first()[0] - 1.0) < 1e-9
    comps = {r.LocationID: r.component for r in jobs.zone_flow_components(spark, odd).collect()}
    assert comps.keys() == {r.LocationID for r in ranks.collect()}
    assert all(c <= v for v, c in comps.items())
    zones = enriched(spark, odd, dropoff=False).select("PU_Zone").distinct().count()
    assert jobs.approx_duration_quantiles_zone(spark, odd).count() <= zones
    assert jobs.zone_hourly_demand_forecast(spark, odd).where("forecast < 0").count() == 0
