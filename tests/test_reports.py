"""Ranking ties, invariants of the reports, and the shape of their plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripwright.operators.reports import daily_zone_trips, hourly_pickups, top_zones_daily
from tripwright.plans import jobs
from tripwright.plans.inputs import clean, enriched


def _daily(spark, counts):
    day = dt.date(2023, 2, 1)
    rows = [(day, f"zone {i:02d}", c) for i, c in enumerate(counts)] + [(day, None, 999)]
    return spark.createDataFrame(rows, "pickup_date date, PU_Zone string, trip_count long")


def test_ties_at_the_cut(spark):
    daily = _daily(spark, [20, 19, 18, 17, 16, 15, 14, 13, 12, 5, 5, 1])
    ranked = top_zones_daily(daily, k=10).collect()
    assert len(ranked) == 11 and sorted(r.zone_rank for r in ranked)[-2:] == [10, 10]
    unique = top_zones_daily(daily, k=10, unique_rank=True).collect()
    assert sorted(r.zone_rank for r in unique) == list(range(1, 11))
    assert {r.PU_Zone for r in unique if r.zone_rank == 10} == {"zone 09"}
    assert all(r.PU_Zone is not None for r in ranked + unique)


def test_counts_sum_to_clean_trips(spark, sf001):
    trips = enriched(spark, sf001)
    n = clean(spark, sf001).count()
    assert hourly_pickups(trips).agg(F.sum("trip_count")).first()[0] == n
    assert daily_zone_trips(trips).agg(F.sum("trip_count")).first()[0] == n
    assert trips.count() == n


def test_revenue_sums_to_clean_revenue(spark, sf001):
    weekly = jobs.weekly_revenue_vendor(spark, sf001).agg(F.sum("total_revenue")).first()[0]
    total = clean(spark, sf001).agg(
        F.sum(F.col("total_amount").try_cast("decimal(18,2)")).cast("double")
    ).first()[0]
    assert abs(weekly - total) < 1e-6


def _plan(df) -> str:
    """The formatted physical plan, with every pushed filter spelled out."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _tree(df) -> str:
    """Only the operator tree of the formatted plan (before the per-operator details)."""
    return _plan(df).split("\n\n", 1)[0]


def test_enrichment_broadcasts_the_lookup_and_pushes_filters(spark, sf001):
    plan = _plan(jobs.enrich_zones_job(spark, sf001))
    assert _tree(jobs.enrich_zones_job(spark, sf001)).count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
    assert "GreaterThan(trip_distance,0.0)" in plan and "GreaterThanOrEqual(fare_amount,0.0)" in plan


def test_pickup_reports_skip_the_dropoff_join(spark, sf001):
    assert _tree(jobs.hourly_pickups(spark, sf001)).count("BroadcastHashJoin") == 1


def test_top_k_uses_a_group_limit(spark, sf001):
    assert "WindowGroupLimit" in _plan(jobs.top10_zones_daily(spark, sf001))


def test_no_python_evaluation_in_batch_jobs(spark, sf001):
    for job in (jobs.taxi_etl_run, jobs.hourly_pickups, jobs.trip_quality_profile,
                jobs.trip_duration_percentiles_zone, jobs.voided_trip_pairs):
        plan = _plan(job(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.weekly_revenue_vendor(spark, sf001))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("RatecodeID" not in s and "tip_amount" not in s for s in schemas)
