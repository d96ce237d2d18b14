"""The value of waiting places against a direct solution of their equations."""

from __future__ import annotations

import numpy as np
import pytest

from tripwright.operators import positions
from tripwright.plans.inputs import clean


def _solved(trips, discount=0.9):
    """(location, hour) -> (trips, value) by one dense linear system."""
    rows = [
        ((r.PULocationID, r.pickup_hour), (r.DOLocationID, r.tpep_dropoff_datetime.hour), r.total_amount)
        for r in trips.collect()
        if r.tpep_dropoff_datetime is not None
    ]
    index = {place: i for i, place in enumerate(dict.fromkeys(r[0] for r in rows))}
    count, earned, moves = np.zeros(len(index)), np.zeros(len(index)), np.zeros((len(index), len(index)))
    for place, following, amount in rows:
        count[index[place]] += 1
        earned[index[place]] += amount
        if following in index:
            moves[index[place], index[following]] += 1
    values = np.linalg.solve(np.eye(len(index)) - discount * moves / count[:, None], earned / count)
    return {place: (count[i], values[i]) for place, i in index.items()}


def _assert_solved(trips):
    want = _solved(trips)
    got = {(r.LocationID, r.pickup_hour): (r.trip_count, r.expected_revenue) for r in positions.position_values(trips).collect()}
    assert got.keys() == want.keys()
    for place, (count, value) in want.items():
        assert got[place][0] == count
        assert got[place][1] == pytest.approx(value, rel=1e-6, abs=1e-12)


def test_values_solve_their_equations(spark, sf001):
    _assert_solved(clean(spark, sf001))


def test_dead_ends_free_trips_and_missing_drop_offs(spark, monkeypatch):
    # Made-up trips: a loop between two places, a free one into a dead end, one that never ended.
    trips = spark.sql("""
        SELECT int(a) AS PULocationID, int(h) AS pickup_hour, int(b) AS DOLocationID,
               CAST(t AS timestamp_ntz) AS tpep_dropoff_datetime, double(x) AS total_amount
        FROM VALUES (1, 23, 2, '2023-01-02 00:10:00', 10), (1, 23, 2, '2023-01-02 00:10:00', 10), (2, 0, 1, '2023-01-01 23:59:00', 1),
                    (3, 5, 4, '2023-01-01 05:30:00', 0), (5, 5, 1, NULL, 9), (1, 23, 3, '2023-01-01 05:00:00', -2) AS v(a, h, b, t, x)
    """)
    _assert_solved(trips)
    monkeypatch.setattr(positions, "BROADCAST_MAX_ROWS", 0)
    _assert_solved(trips)
    assert positions.position_values(trips.limit(0)).count() == 0
