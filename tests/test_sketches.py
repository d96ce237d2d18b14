"""Approximate aggregates checked against exact counts; sampling checked for its promises."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripwright.functions import seconds_between
from tripwright.plans import jobs
from tripwright.plans.inputs import clean, enriched


def test_distinct_pairs_within_bounds(spark, sf01):
    est = {r.pickup_date: r.distinct_pairs for r in jobs.approx_distinct_od_pairs_daily(spark, sf01).collect()}
    exact = {
        r.pickup_date: r.n
        for r in clean(spark, sf01).where("pickup_date IS NOT NULL").groupBy("pickup_date")
        .agg(F.count_distinct(F.struct("PULocationID", "DOLocationID")).alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    errors = [abs(est[d] - exact[d]) / exact[d] for d in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_duration_quantiles_rank_error(spark, sf01):
    approx = {r.PU_Zone: r for r in jobs.approx_duration_quantiles_zone(spark, sf01).collect()}
    rows = enriched(spark, sf01, dropoff=False).where("tpep_dropoff_datetime > tpep_pickup_datetime")
    durations = {}
    for r in rows.select("PU_Zone", seconds_between("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("d")).collect():
        durations.setdefault(r.PU_Zone, []).append(r.d)
    assert approx.keys() == durations.keys()
    for zone, values in durations.items():
        values.sort()
        n = len(values)
        got = approx[zone]
        assert got.trips == n and got.p50_s <= got.p90_s
        for p, v in ((0.5, got.p50_s), (0.9, got.p90_s)):
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            slack = max(1.0, 0.01 * n)
            assert lo - slack <= p * n <= hi + slack, (zone, p, v, lo, hi, n)


def test_heavy_hitters_bounds(spark, sf01):
    trips = clean(spark, sf01)
    n = trips.count()
    exact = {(r.PULocationID, r.DOLocationID): r["count"] for r in trips.groupBy("PULocationID", "DOLocationID").count().collect()}
    got = {(r.PULocationID, r.DOLocationID): r.est_trips for r in jobs.heavy_hitter_od_pairs(spark, sf01).collect()}
    for pair, c in exact.items():
        if c >= 0.005 * n:
            assert pair in got
        if c < 0.004 * n:
            assert pair not in got
    for pair, est in got.items():
        assert abs(est - exact[pair]) <= 0.001 * n


def test_sample_is_a_stable_sub_multiset(spark, sf01):
    a = jobs.stratified_trip_sample(spark, sf01)
    b = jobs.stratified_trip_sample(spark, sf01)
    rows_a = sorted((tuple(r) for r in a.collect()), key=repr)
    assert rows_a == sorted((tuple(r) for r in b.collect()), key=repr)
    from collections import Counter

    population = Counter(tuple(r) for r in enriched(spark, sf01).collect())
    assert not Counter(rows_a) - population
    n = sum(population.values())
    assert 0.5 * 0.01 * n <= len(rows_a) <= 1.5 * 0.01 * n
