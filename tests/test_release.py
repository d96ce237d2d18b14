"""Pooling potential on a few trips made up for the test."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from tripwright.operators.cleaning import clean_trips
from tripwright.operators.release import pooled_ride_potential
from tripwright.schema import TRIP_NAMES, TRIP_SCHEMA, ZONE_COLUMNS, struct


@pytest.fixture()
def pooled(spark):
    def trip(pickup: int, dropoff: int, minute: int, fare: float = 10.0) -> tuple:
        given = {
            "tpep_pickup_datetime": dt.datetime(2023, 1, 1, 23, 50) + dt.timedelta(minutes=minute),
            "passenger_count": 1, "trip_distance": 2.0, "fare_amount": fare,
            "PULocationID": pickup, "DOLocationID": dropoff,
        }
        return tuple(given.get(name) for name in TRIP_NAMES)

    trips = [trip(1, 2, m) for m in (0, 4, 8, 20)] + [trip(1, 3, m) for m in (0, 4, 8, 12, 20)]
    trips += [trip(2, 1, 0), trip(2, 1, 0), trip(2, 1, 0, 11.0), trip(2, 1, 0, 12.0), trip(2, 1, 5), trip(2, 1, 11)]
    trips += [trip(3, 3, 0), trip(1, 9, 0), trip(1, 9, 1)]
    zones = [(1, "Queens", "A", None), (2, "Bronx", "B", None), (3, "Bronx", "C", None), (9, "Unknown", "D", None)]
    clean = clean_trips(spark.createDataFrame(trips, TRIP_SCHEMA))
    return pooled_ride_potential(clean, spark.createDataFrame(zones, struct(ZONE_COLUMNS)))


def test_pairs_of_each_run(pooled):
    assert sorted(map(tuple, pooled.collect())) == [(1, 2, 4, 1), (1, 3, 5, 2), (2, 1, 5, 2), (3, 3, 1, 0)]


def test_runs_are_not_gathered(pooled):
    """Nearly every trip can be a run of its own, so a task that groups by run holds them all."""
    plan = pooled._jdf.queryExecution().optimizedPlan().toString()
    assert re.findall(r"\b(Aggregate|Window) \[", plan)[:2] == ["Aggregate", "Window"]
