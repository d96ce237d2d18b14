"""Time bounds on the wall clock, empty months, samples, and trips under way."""

from __future__ import annotations

import datetime as dt

import pytest

from tripwright.operators.analytics import hourly_pickups_dense, peak_trips_daily
from tripwright.operators.quality import trip_quality_profile, voided_trip_pairs
from tripwright.operators.sketches import stratified_sample
from tripwright.plans.inputs import converted_trips, enriched, zone_lookup
from tripwright.schema import DROPOFF_TS, PICKUP_TS
from tripwright.sinks.curated import write_rejected


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_dense_hours_do_not_depend_on_the_session(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        trips = spark.sql(f"SELECT 'A' AS PU_Zone, TIMESTAMP_NTZ'2023-03-12 02:30:00' AS {PICKUP_TS}")
        grid = hourly_pickups_dense(trips, dt.date(2023, 3, 12), dt.date(2023, 3, 12)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert {r.hour_start: r.trip_count for r in grid} == {dt.datetime(2023, 3, 12, h): int(h == 2) for h in range(24)}


def test_empty_months_are_reported(spark, sf001):
    trips = converted_trips(spark, sf001, ["2023-01"], source_column="source_month")
    months = ["2023-01", "2023-02"]
    profile = trip_quality_profile(trips, zone_lookup(spark, sf001), months).collect()
    assert len(profile) == 20 and {r.rows for r in profile if r.source_month == "2023-02"} == {0}
    assert {r.source_month for r in voided_trip_pairs(trips, months).collect()} == set(months)


def test_nothing_to_reject(spark, sf001, tmp_root):
    none = converted_trips(spark, sf001, ["2023-01"]).limit(0)
    assert write_rejected(none, f"{tmp_root}/rejected") == {"input": 0, "clean": 0, "rejected": 0}


def test_sample_does_not_depend_on_partitions(spark, sf001):
    trips = enriched(spark, sf001)
    draw = lambda df: sorted(map(repr, stratified_sample(df, fraction=0.05).collect()))
    assert draw(trips) == draw(trips.repartition(5))


def test_peak_trips(spark):
    spans = [("01 23:00", "02 00:00"), ("01 23:30", "02 01:00"), ("02 00:30", "02 02:00"), ("02 01:00", "04 00:00"), ("05 02:00", "05 01:00")]
    at = lambda t: f"TIMESTAMP_NTZ'2023-01-{t}:00'"
    rows = ", ".join(f"({at(a)}, {at(b)})" for a, b in spans)
    got = peak_trips_daily(spark.sql(f"SELECT * FROM VALUES {rows} AS t({PICKUP_TS}, {DROPOFF_TS})")).collect()
    assert {(r.trip_date.day, r.peak_trips, r.peak_start) for r in got} == {
        (1, 2, dt.datetime(2023, 1, 1, 23, 30)),
        (2, 2, dt.datetime(2023, 1, 2, 0, 30)),
        (3, 1, dt.datetime(2023, 1, 3)),
    }
