"""The job's three reports and their building blocks.

Counts and sums are hash aggregations with a map-side partial step, so a hot
zone (an airport holding a tenth of all trips) is combined inside each task
before the shuffle. Rankings run over the aggregated (day, zone) rows, at
most one row per zone and day, never over trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwright.functions import exact_sum, iso_week_year
from tripwright.schema import PICKUP_TS


def hourly_pickups(enriched: DataFrame, by: str = "PU_Zone") -> DataFrame:
    """Trips per (pickup_date, pickup_hour, zone name or borough); NULL groups kept."""
    return enriched.groupBy("pickup_date", "pickup_hour", by).agg(
        F.count(F.lit(1)).alias("trip_count")
    )


def hourly_pickups_borough(enriched: DataFrame) -> DataFrame:
    """Trips per (pickup_date, pickup_hour, PU_Borough)."""
    return hourly_pickups(enriched, by="PU_Borough")


def daily_zone_trips(enriched: DataFrame) -> DataFrame:
    """Trips per (pickup_date, PU_Zone); IDs sharing a name merge, NULLs form groups."""
    return enriched.groupBy("pickup_date", "PU_Zone").agg(F.count(F.lit(1)).alias("trip_count"))


def rank_zones_daily(daily: DataFrame) -> DataFrame:
    """Rank named zones within each day by trip count; ties share a rank, leaving gaps."""
    w = Window.partitionBy("pickup_date").orderBy(F.col("trip_count").desc())
    return (
        daily.where(F.col("PU_Zone").isNotNull())
        .withColumn("zone_rank", F.rank().over(w).cast("int"))
        .select("pickup_date", "PU_Zone", "trip_count", "zone_rank")
    )


def top_zones_daily(daily: DataFrame, k: int = 10, unique_rank: bool = False) -> DataFrame:
    """Each day's ``k`` busiest named zones.

    By default ties at the cut are all kept (``rank() <= k``); with
    ``unique_rank`` ranks are 1..k, ties broken by zone name in code-point
    order. The literal bound lets Spark plan a per-day group limit before
    and after the shuffle.
    """
    order = [F.col("trip_count").desc()]
    if unique_rank:
        order.append(F.col("PU_Zone").asc())
    w = Window.partitionBy("pickup_date").orderBy(*order)
    fn = F.row_number() if unique_rank else F.rank()
    return (
        daily.where(F.col("PU_Zone").isNotNull())
        .withColumn("zone_rank", fn.over(w))
        .where(F.col("zone_rank") <= k)
        .select("pickup_date", "PU_Zone", "trip_count", F.col("zone_rank").cast("int"))
    )


def weekly_revenue_vendor(clean: DataFrame, by_week_year: bool = False) -> DataFrame:
    """Exact cent revenue (total_amount) per vendor name and ISO week.

    By default weeks of different years merge, as the job defines them;
    ``by_week_year`` adds the ISO week-numbering year to keep them apart.
    """
    keys = ["vendor_name", "week_of_year"]
    df = clean
    if by_week_year:
        df = clean.withColumn("week_year", iso_week_year(PICKUP_TS))
        keys = ["vendor_name", "week_year", "week_of_year"]
    return df.groupBy(*keys).agg(exact_sum("total_amount").alias("total_revenue"))
