"""Trips for other eyes: a release that singles nobody out, and what pooling could save."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwright.functions import wall_clock_micros
from tripwright.operators.enrichment import zone_roles
from tripwright.schema import DERIVED_COLUMNS, PICKUP_TS

MIN_GROUP = 5


def public_trips(enriched: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """Distinct trips, coarse enough that each shares its time and places with others.

    A trip is released at the first level where at least ``min_group`` trips
    not released before are alike: by hour and zones, by hour and boroughs, by
    date and boroughs. The rest is withheld. Distances and fares are rounded
    down. NULL places are alike.

    Trips alike in all released values are counted before the levels are
    decided, so a busy hour between two places is a few rows, and written out
    again at the end.
    """
    hour, zones, boroughs = ["pickup_date", "pickup_hour"], ["PU_Zone", "DO_Zone"], ["PU_Borough", "DO_Borough"]
    values = [F.floor("trip_distance").cast("double").alias("trip_miles"), F.floor("fare_amount").cast("double").alias("fare_dollars")]
    alike = enriched.distinct().groupBy(*hour, *zones, *boroughs, *values).agg(F.count(F.lit(1)).alias("n"))
    level = F.lit(None).cast("int")
    for number, keys in enumerate([hour + zones, hour + boroughs, ["pickup_date", *boroughs]], start=1):
        left = F.when(level.isNull(), F.col("n")).otherwise(0)
        enough = F.sum(left).over(Window.partitionBy(*keys)) >= min_group
        alike = alike.withColumn("level", F.coalesce(level, F.when(enough, number)))
        level = F.col("level")
    at_zone = F.col("level") == 1
    day = F.col("pickup_date")
    first = F.make_timestamp_ntz(
        F.year(day), F.month(day), F.day(day), F.when(F.col("level") < 3, F.col("pickup_hour")).otherwise(0), F.lit(0), F.lit(0)
    )
    return alike.where("level IS NOT NULL").select(
        "level",
        first.alias("pickup_from"),
        F.when(at_zone, F.col("PU_Zone")).otherwise(F.col("PU_Borough")).alias("pickup_area"),
        F.when(at_zone, F.col("DO_Zone")).otherwise(F.col("DO_Borough")).alias("dropoff_area"),
        "trip_miles",
        "fare_dollars",
        F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"),
    ).drop("copy")


def pooled_ride_potential(clean: DataFrame, lookup: DataFrame, minutes: int = 5) -> DataFrame:
    """Per pair of known locations: distinct trips, and how many pairs of them could have been pooled.

    Two trips can be pooled if their pickups are at most ``minutes`` apart. In
    a run of pickups without a longer gap, neighbours can always be paired, so
    a run of n trips gives n / 2 pairs, rounded down, and no more exist.
    Pickups at one moment are counted first; the window sees moments, not trips.
    Each moment adds the pairs that its trips complete in their run, so runs are
    never gathered: most trips are a run of their own.
    """
    pair = ["PULocationID", "DOLocationID"]
    # Derived columns follow from the others, so trips are as distinct without them.
    trips = clean.drop(*[name for name, _ in DERIVED_COLUMNS]).distinct()
    moments = trips.groupBy(*pair, wall_clock_micros(PICKUP_TS).alias("at")).agg(F.count(F.lit(1)).alias("n"))
    zones = zone_roles(lookup).where(~F.coalesce(F.col("Borough").isin("Unknown", "N/A"), F.lit(False)))
    for column in pair:
        moments = moments.join(zones.select(F.col("LocationID").alias("known")), F.col(column).cast("bigint") == F.col("known"), "left_semi")
    order = Window.partitionBy(*pair).orderBy("at")
    gap = F.col("at") - F.lag("at").over(order) > minutes * 60 * 1_000_000
    placed = moments.withColumns(
        {"opens": F.coalesce(gap, F.lit(True)), "before": F.sum("n").over(order) - F.col("n")}
    ).withColumn("place", F.col("before") - F.max(F.when(F.col("opens"), F.col("before"))).over(order))
    completed = F.floor((F.col("place") + F.col("n")) / 2) - F.floor(F.col("place") / 2)
    pairs = F.when(F.col("at").isNotNull(), completed).otherwise(0)
    return placed.groupBy(*pair).agg(F.sum("n").alias("trip_count"), F.sum(pairs).cast("bigint").alias("pooled_pairs"))
