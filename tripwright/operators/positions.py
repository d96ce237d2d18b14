"""What a place and hour are worth to a driver who waits there.

A trip earns its own revenue and takes the driver to a new place, from which
further trips follow, each counting a little less than the one before. The
values solve one linear equation per place and hour. Trips are read once, to
count the moves between places; the rest works on that table, which has at
most one row per pair of places and hours.

Most trips end in the hour they start in. So each step settles the moves within
every hour, one task an hour, given the values that the other hours had before.
What still passes slowly from hour to hour is corrected for whole hours at once:
24 equations for what each hour's values lack on average.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.functions.calendar import hour_of
from tripwright.schema import DROPOFF_TS
from tripwright.workspace import stored

# Places, each at one hour, whose values are broadcast to the moves, at most.
BROADCAST_MAX_ROWS = 200_000

def _place(location: str, hour: Column) -> Column:
    """A location at an hour of the day as one number."""
    return F.col(location).cast("bigint") * 24 + hour


def _hour(place: str) -> Column:
    return F.pmod(F.col(place), F.lit(24)).cast("int")


def position_values(clean: DataFrame, discount: float = 0.9, rel_tol: float = 1e-7) -> DataFrame:
    """``LocationID``, ``pickup_hour``, ``trip_count`` and ``expected_revenue`` where trips start.

    A waiting driver gets each of the place's trips with equal chance, then
    waits at its drop-off location in the hour of the drop-off. The expected
    revenue is the mean of a trip's total amount plus ``discount`` times the
    value of where it leads. Places where no trip starts are worth nothing, as
    are unknown drop-off locations. Trips without a drop-off time or a pickup
    location are left out, repeated ones count each time.

    No value is off by more than the largest gap in its equation divided by
    ``1 - discount``; the work ends once that is below ``rel_tol`` of the
    smallest value, or at the rounding of the largest.
    """
    moves = stored(
        clean.where(F.col(DROPOFF_TS).isNotNull() & F.col("PULocationID").isNotNull())
        .groupBy(_place("PULocationID", F.col("pickup_hour")).alias("place"), _place("DOLocationID", hour_of(DROPOFF_TS)).alias("next"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")),
        "driver-moves",
    )
    places = stored(
        moves.groupBy("place").agg(F.sum("trips").alias("all"), (F.sum("revenue") / F.sum("trips")).alias("earned")), "driver-places"
    )
    small = places.count() <= BROADCAST_MAX_ROWS
    live = moves.join(places.select(F.col("place").alias("next")), "next", "left_semi")
    weight = discount * F.col("trips")
    links = stored(
        live.join(places, "place").select("place", "next", weight.alias("weight"), (weight / F.col("all")).alias("share")), "driver-links"
    )
    earned = places.select("place", F.col("earned").alias("value"))

    def with_later(links: DataFrame, values: DataFrame) -> DataFrame:
        """What places earn at once and by these links."""
        known = values.select(F.col("place").alias("next"), F.col("value").alias("there"))
        later = links.join(F.broadcast(known) if small else known, "next")
        return (
            earned.unionByName(later.select("place", (F.col("share") * F.col("there")).alias("value")))
            .groupBy("place")
            .agg(F.sum("value").alias("value"))
        )

    rounds = math.ceil(math.log(1e-16) / math.log(discount))

    def settle(within: pd.DataFrame, bases: pd.DataFrame) -> pd.DataFrame:
        bases = bases.sort_values("place")
        places, base = bases["place"].to_numpy(), bases["value"].to_numpy()
        at, to = (np.searchsorted(places, within[c].to_numpy()) for c in ("place", "next"))
        share, value = within["share"].to_numpy(), base
        for _ in range(rounds):
            value = base + np.bincount(at, share * value[to], minlength=len(base))
        return pd.DataFrame({"place": places, "value": value})

    stays = _hour("place") == _hour("next")
    within, across = links.where(stays), links.where(~stays)

    def step(values: DataFrame) -> DataFrame:
        bases = with_later(across, values)
        return within.groupBy(_hour("place")).cogroup(bases.groupBy(_hour("place"))).applyInPandas(settle, "place bigint, value double")

    # One equation per hour of the day; an hour without trips lacks nothing.
    hours = np.zeros((24, 24))
    for r in places.groupBy(_hour("place").alias("h")).agg(F.sum("all").alias("n")).collect():
        hours[r.h, r.h] = r.n
    for r in links.groupBy(_hour("place").alias("h"), _hour("next").alias("to")).agg(F.sum("weight").alias("n")).collect():
        hours[r.h, r.to] -= r.n
    hours += np.diag(np.diag(hours) == 0)

    values, last, failed = earned, np.inf, 0
    while True:
        values = stored(step(values), "driver-values")
        gap, size = F.col("after.value") - F.col("now.value"), F.abs("now.value")
        found = (
            with_later(links, values).alias("after").join(values.alias("now"), "place").join(places, "place")
            .groupBy(_hour("place").alias("h"))
            .agg(
                F.sum(gap * F.col("all")).alias("lacks"),
                F.max(F.abs(gap)).alias("gap"),
                F.min(F.when(size > 0, size)).alias("least"),
                F.max(size).alias("most"),
            )
            .collect()
        )
        worst = max((r.gap for r in found), default=0.0)
        least = min((r.least for r in found if r.least is not None), default=0.0)
        rounding = 1e-15 * max((r.most for r in found), default=0.0)
        if not worst > max(rel_tol * least * (1 - discount), rounding):
            break
        # Steps alone always converge; corrections end once they have failed to help three times.
        failed += worst > 0.95 * last
        last = worst
        if failed < 3:
            lacks = np.zeros(24)
            for r in found:
                lacks[r.h] = r.lacks
            added = F.array(*[F.lit(float(x)) for x in np.linalg.solve(hours, lacks)])
            values = values.select("place", (F.col("value") + F.get(added, _hour("place"))).alias("value"))
    return places.join(values, "place").select(
        F.floor(F.col("place") / 24).alias("LocationID"),
        _hour("place").alias("pickup_hour"),
        F.col("all").alias("trip_count"),
        F.col("value").alias("expected_revenue"),
    )
