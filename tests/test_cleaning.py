"""Cleaning and derived columns on hand-written edge rows."""

from __future__ import annotations

import datetime as dt

import pytest

from tripwright.operators.cleaning import clean_trips, rejected_trips
from tripwright.schema import CLEAN_NAMES

NAN = float("nan")

# Made-up trips, one per edge case: (id, vendor, pickup, passengers, distance,
# fare, total) and the expected (kept, hour, week, vendor name).
EDGE_ROWS = [
    (1, 1, "2023-02-01 00:00:00", 1.0, 1.0, 10.0, 12.5, True, 0, 5, "Creative"),
    (2, 2, "2023-02-01 23:59:59", 2.0, 0.01, 0.0, 2.5, True, 23, 5, "VeriFone"),
    (3, 6, "2023-01-01 08:00:00", 1.0, 2.0, 5.0, 7.5, True, 8, 52, "6"),
    (4, None, "2021-01-01 08:00:00", 1.0, 2.0, 5.0, None, True, 8, 53, "Unknown"),
    (5, 1, "2023-03-12 02:30:00", 1.0, 2.0, 5.0, 7.5, True, 2, 10, "Creative"),
    (6, 1, "2024-02-01 09:00:00", 1.0, 2.0, 5.0, -1.0, True, 9, 5, "Creative"),
    (7, 2, None, 1.0, 2.0, 5.0, 7.5, True, None, None, "VeriFone"),
    (8, 1, "2023-02-01 09:00:00", 0.0, 2.0, 5.0, 7.5, False, None, None, None),
    (9, 1, "2023-02-01 09:00:00", None, 2.0, 5.0, 7.5, False, None, None, None),
    (10, 1, "2023-02-01 09:00:00", 0.6, 2.0, 5.0, 7.5, False, None, None, None),
    (11, 1, "2023-02-01 09:00:00", 1.0, 0.0, 5.0, 7.5, False, None, None, None),
    (12, 1, "2023-02-01 09:00:00", 1.0, NAN, 5.0, 7.5, False, None, None, None),
    (13, 1, "2023-02-01 09:00:00", 1.0, 2.0, -0.01, 7.5, False, None, None, None),
    (14, 1, "2023-02-01 09:00:00", 1.0, 2.0, NAN, 7.5, False, None, None, None),
    (15, 1, "2023-02-01 09:00:00", NAN, 2.0, 5.0, 7.5, False, None, None, None),
]
REASONS = {8: "passenger_count", 9: "passenger_count", 10: "passenger_count", 11: "trip_distance",
           12: "trip_distance", 13: "fare_amount", 14: "fare_amount", 15: "passenger_count"}


@pytest.fixture(scope="module")
def edge_trips(spark):
    rows = [
        (
            r[0], r[1], None if r[2] is None else dt.datetime.fromisoformat(r[2]), r[3], r[4], r[5],
            r[6], 1, 2,
        )
        for r in EDGE_ROWS
    ]
    schema = (
        "trip_id long, VendorID long, tpep_pickup_datetime timestamp_ntz, passenger_count double, "
        "trip_distance double, fare_amount double, total_amount double, PULocationID long, DOLocationID long"
    )
    return spark.createDataFrame(rows, schema)


def test_edge_rows(edge_trips):
    got = {r.trip_id: r for r in clean_trips(edge_trips, keep=("trip_id",)).collect()}
    for row in EDGE_ROWS:
        trip_id, kept, hour, week, vendor = row[0], row[7], row[8], row[9], row[10]
        assert (trip_id in got) == kept, trip_id
        if kept:
            assert got[trip_id].pickup_hour == hour, trip_id
            assert got[trip_id].week_of_year == week, trip_id
            assert got[trip_id].vendor_name == vendor, trip_id


def test_rejected_rows_carry_first_rule(edge_trips):
    got = {r.trip_id: r.reason for r in rejected_trips(edge_trips, keep=("trip_id",)).collect()}
    assert got == REASONS


def test_independent_of_session_time_zone(spark, edge_trips):
    before = sorted((tuple(r) for r in clean_trips(edge_trips).collect()), key=repr)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = sorted((tuple(r) for r in clean_trips(edge_trips).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_cleaning_twice_equals_once(edge_trips):
    once = clean_trips(edge_trips)
    twice = clean_trips(once)
    assert once.columns == CLEAN_NAMES
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_clean_plus_rejected_is_input(spark, sf001):
    from tripwright.plans.inputs import converted_trips

    raw = converted_trips(spark, sf001)
    assert clean_trips(raw).count() + rejected_trips(raw).count() == raw.count()
