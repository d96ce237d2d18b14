"""Typing, validation and derived columns of trips.

A trip is valid when passenger_count > 0, trip_distance > 0 and
fare_amount >= 0, each known and not NaN; a zero fare stays. Spark orders NaN
above every number, so NaN needs its own test. Nothing else is filtered:
negative totals, NULL pickups, unknown locations and repeated rows stay.
Cleaning is a narrow projection and filter; it never shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.functions import hour_of, iso_week, to_date_ntz, vendor_name
from tripwright.schema import CLEAN_NAMES, PICKUP_TS, TRIP_NAMES
from tripwright.sources.trips import conform_trips


def _rules() -> list[tuple[str, Column]]:
    """Validation rules in the order they are reported: (reason, failing condition)."""
    pc, td, fa = F.col("passenger_count"), F.col("trip_distance"), F.col("fare_amount")
    return [
        ("passenger_count", pc.isNull() | (pc <= 0)),
        ("trip_distance", td.isNull() | F.isnan(td) | (td <= 0)),
        ("fare_amount", fa.isNull() | F.isnan(fa) | (fa < 0)),
    ]


def passes_rule(reason: str) -> Column:
    """True for a trip that passes the one rule named ``reason``."""
    return ~dict(_rules())[reason]


def valid_trip() -> Column:
    """True for a trip that passes every rule (never NULL)."""
    pc, td, fa = F.col("passenger_count"), F.col("trip_distance"), F.col("fare_amount")
    return (
        pc.isNotNull() & (pc > 0)
        & td.isNotNull() & ~F.isnan(td) & (td > 0)
        & fa.isNotNull() & ~F.isnan(fa) & (fa >= 0)
    )


def first_broken_rule() -> Column:
    """The first rule a trip breaks, NULL for a valid trip."""
    expr = None
    for reason, failing in _rules():
        expr = F.when(failing, F.lit(reason)) if expr is None else expr.when(failing, F.lit(reason))
    return expr


def derive_columns(df: DataFrame) -> DataFrame:
    """Add pickup_date, pickup_hour, week_of_year and vendor_name."""
    ts = F.col(PICKUP_TS)
    return df.withColumns(
        {
            "pickup_date": to_date_ntz(ts),
            "pickup_hour": hour_of(ts),
            "week_of_year": iso_week(ts),
            "vendor_name": vendor_name("VendorID"),
        }
    )


def clean_trips(trips: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Converted, valid trips with the four derived columns.

    ``trips`` may be raw or already converted: columns are conformed to the
    target layout first, so cleaning a clean table changes nothing. Columns
    named in ``keep`` (such as a source tag) pass through after the others.
    """
    typed = conform_trips(trips, keep=keep)
    return derive_columns(typed.where(valid_trip())).select(*CLEAN_NAMES, *[F.col(f"`{k}`") for k in keep])


def rejected_trips(trips: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The trips cleaning drops, each with ``reason``, the first rule it breaks.

    Together with ``clean_trips`` every input row is accounted for exactly once.
    """
    typed = conform_trips(trips, keep=keep)
    return (
        typed.where(~valid_trip())
        .withColumn("reason", first_broken_rule())
        .select(*TRIP_NAMES, *keep, "reason")
    )
