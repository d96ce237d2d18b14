"""Reports over clean and enriched trips: flows, shares, trends, revenue and profiles.

Every report aggregates trips first (hash aggregation with a map-side
partial step) and applies windows only to the aggregated rows, whose number
is bounded by the key space (days x zones, vendors x weeks), never by trips.
Money is summed exactly in cents (see ``tripwright.functions.money``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright.functions import (
    cents,
    day_of_week,
    exact_sum,
    hour_of,
    hour_start,
    iso_week_year,
    month_text,
    plus_hours,
    seconds_between,
    wall_clock_micros,
    week_start,
)
from tripwright.operators.enrichment import zone_roles
from tripwright.sources.zones import KNOWN_ROWS
from tripwright.schema import DROPOFF_TS, PICKUP_TS


def _count() -> Column:
    return F.count(F.lit(1))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _ranked(df: DataFrame, part: Sequence[str], order: Sequence[Column], k: int, name: str,
            unique: bool = False) -> DataFrame:
    w = Window.partitionBy(*part).orderBy(*order)
    fn = F.row_number() if unique else F.rank()
    return df.withColumn(name, fn.over(w)).where(F.col(name) <= k).withColumn(
        name, F.col(name).cast("int")
    )


# Flows ------------------------------------------------------------------------


def od_borough_matrix(enriched: DataFrame) -> DataFrame:
    """Trips and exact revenue per (pickup borough, drop-off borough)."""
    return enriched.groupBy("PU_Borough", "DO_Borough").agg(
        _count().alias("trip_count"), exact_sum("total_amount").alias("total_revenue")
    )


def top_od_pairs_daily(enriched: DataFrame, k: int = 5) -> DataFrame:
    """Each day's ``k`` busiest named zone pairs, ties at the cut kept."""
    pairs = (
        enriched.where(F.col("PU_Zone").isNotNull() & F.col("DO_Zone").isNotNull())
        .groupBy("pickup_date", "PU_Zone", "DO_Zone")
        .agg(_count().alias("trip_count"))
    )
    return _ranked(pairs, ["pickup_date"], [F.col("trip_count").desc()], k, "pair_rank")


# Shares -----------------------------------------------------------------------


def zone_daily_share(daily: DataFrame) -> DataFrame:
    """Each (day, zone) count with the day's total trips and its share."""
    w = Window.partitionBy("pickup_date")
    return daily.withColumn("day_trips", F.sum("trip_count").over(w)).withColumn(
        "share", F.col("trip_count") / F.col("day_trips")
    )


def vendor_market_share_daily(clean: DataFrame) -> DataFrame:
    """Each vendor's trips, the day's trips and its share, per pickup date."""
    per = clean.groupBy("pickup_date", "vendor_name").agg(_count().alias("trips"))
    w = Window.partitionBy("pickup_date")
    return per.withColumn("day_trips", F.sum("trips").over(w)).withColumn(
        "share", F.col("trips") / F.col("day_trips")
    )


# Trends -----------------------------------------------------------------------


def rolling_zone_trips(daily: DataFrame, days: int = 7) -> DataFrame:
    """Per named zone and date with pickups: the day's count and the trailing ``days``-day sum."""
    named = daily.where(F.col("PU_Zone").isNotNull() & F.col("pickup_date").isNotNull())
    w = (
        Window.partitionBy("PU_Zone")
        .orderBy(F.unix_date("pickup_date"))
        .rangeBetween(-(days - 1), 0)
    )
    return named.select(
        "PU_Zone", "pickup_date", "trip_count", F.sum("trip_count").over(w).alias("rolling_trips")
    )


def weekly_revenue_with_week_start(clean: DataFrame) -> DataFrame:
    """Exact revenue per vendor and ISO week, keyed by week-year, week and its Monday."""
    return (
        clean.withColumns(
            {"week_year": iso_week_year(PICKUP_TS), "_monday": week_start(PICKUP_TS)}
        )
        .groupBy("vendor_name", "week_year", "week_of_year", "_monday")
        .agg(F.sum(cents("total_amount")).alias("_revenue"))
    )


def week_over_week_vendor_revenue(clean: DataFrame) -> DataFrame:
    """Revenue per vendor and ISO week with the preceding week's revenue and the change."""
    weekly = weekly_revenue_with_week_start(clean).where(F.col("week_of_year").isNotNull())
    w = (
        Window.partitionBy("vendor_name")
        .orderBy(F.unix_date("_monday"))
        .rangeBetween(-7, -7)
    )
    prev = F.first("_revenue").over(w)
    return weekly.select(
        "vendor_name",
        "week_year",
        "week_of_year",
        F.col("_revenue").cast("double").alias("total_revenue"),
        prev.cast("double").alias("prev_revenue"),
        (F.col("_revenue") - prev).cast("double").alias("change"),
    )


def month_to_date_revenue_vendor(clean: DataFrame) -> DataFrame:
    """Daily exact revenue per vendor with its running total within the calendar month."""
    daily = (
        clean.where(F.col("pickup_date").isNotNull())
        .groupBy("vendor_name", "pickup_date")
        .agg(F.sum(cents("total_amount")).alias("_day"))
    )
    w = (
        Window.partitionBy("vendor_name", F.trunc("pickup_date", "month"))
        .orderBy("pickup_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select(
        "vendor_name",
        "pickup_date",
        F.col("_day").cast("double").alias("day_revenue"),
        F.sum("_day").over(w).cast("double").alias("month_to_date"),
    )


def zone_month_over_month(enriched: DataFrame, months: Sequence[str]) -> DataFrame:
    """Pickups per named zone for each listed month (0 if none), with the change from the month before.

    Counts are gathered per zone into a map of at most ``len(months)``
    entries, so every zone gets every month from one aggregation, without
    joining the counts back to a grid.
    """
    tagged = enriched.withColumn("pickup_month", month_text(PICKUP_TS)).where(
        F.col("pickup_month").isin(*months) & F.col("PU_Zone").isNotNull()
    )
    counts = tagged.groupBy("PU_Zone", "pickup_month").agg(_count().alias("_n"))
    per_zone = counts.groupBy("PU_Zone").agg(
        F.map_from_entries(F.collect_list(F.struct("pickup_month", "_n"))).alias("_by_month")
    )
    full = per_zone.select(
        "PU_Zone",
        "_by_month",
        F.explode(F.array(*[F.lit(m) for m in months])).alias("pickup_month"),
    ).withColumn(
        "trips", F.coalesce(F.element_at("_by_month", F.col("pickup_month")), F.lit(0)).cast("bigint")
    )
    w = Window.partitionBy("PU_Zone").orderBy("pickup_month")
    prev = F.lag("trips").over(w)
    return full.select(
        "PU_Zone", "pickup_month", "trips", prev.alias("prev_trips"),
        (F.col("trips") - prev).alias("change"),
    )


# Time-of-day profiles -----------------------------------------------------------


def busiest_hour_per_zone_daily(enriched: DataFrame) -> DataFrame:
    """For each (day, named zone), the hour with most pickups (earliest on ties)."""
    per_hour = (
        enriched.where(
            F.col("PU_Zone").isNotNull() & F.col("pickup_date").isNotNull() & F.col("pickup_hour").isNotNull()
        )
        .groupBy("pickup_date", "PU_Zone", "pickup_hour")
        .agg(_count().alias("trip_count"))
    )
    top = _ranked(
        per_hour,
        ["pickup_date", "PU_Zone"],
        [F.col("trip_count").desc(), F.col("pickup_hour").asc()],
        1,
        "_r",
        unique=True,
    )
    return top.select("pickup_date", "PU_Zone", F.col("pickup_hour").alias("peak_hour"), "trip_count")


def midnight(day: dt.date) -> Column:
    """The start of ``day`` on the wall clock, whatever the session's time zone."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def weekday_counts(first: dt.date, last: dt.date) -> dict[int, int]:
    """Number of dates of each ISO weekday (1 Monday .. 7 Sunday) from ``first`` to ``last``."""
    out = {d: 0 for d in range(1, 8)}
    day = first
    while day <= last:
        out[day.isoweekday()] += 1
        day += dt.timedelta(days=1)
    return out


def hourly_demand_profile(enriched: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Pickups per borough, ISO weekday and hour from ``first`` to ``last``, and the average per date."""
    start, end = midnight(first), midnight(last + dt.timedelta(days=1))
    in_range = enriched.where((F.col(PICKUP_TS) >= start) & (F.col(PICKUP_TS) < end))
    per = in_range.groupBy(
        "PU_Borough", day_of_week(PICKUP_TS).alias("day_of_week"), "pickup_hour"
    ).agg(_count().alias("trips"))
    counts = weekday_counts(first, last)
    dates = F.element_at(F.create_map(*[F.lit(x) for kv in counts.items() for x in kv]), F.col("day_of_week"))
    return per.withColumn("avg_trips", F.col("trips") / dates)


def tip_rate_by_hour(clean: DataFrame) -> DataFrame:
    """Card-paid trips with a positive fare: trips, tipped trips and tips / fares, per hour."""
    card = clean.where(
        (F.col("payment_type") == 1) & (F.col("fare_amount") > 0) & F.col("pickup_hour").isNotNull()
    )
    return card.groupBy("pickup_hour").agg(
        _count().alias("trips"),
        _count_if(F.col("tip_amount") > 0).alias("tipped"),
        (exact_sum("tip_amount") / exact_sum("fare_amount")).alias("tip_rate"),
    )


def hourly_dropoffs(enriched: DataFrame) -> DataFrame:
    """Arrivals per drop-off date, hour and drop-off zone name."""
    return enriched.groupBy(
        F.to_date(DROPOFF_TS).alias("dropoff_date"),
        hour_of(DROPOFF_TS).alias("dropoff_hour"),
        "DO_Zone",
    ).agg(_count().alias("trip_count"))


def hourly_pickups_dense(enriched: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Pickups per named zone and hour with every hour from ``first`` to ``last`` present (zeros filled).

    Trips are counted per zone and hour first; the counts then meet the grid
    of all hours in one join, so the cost is linear in the length of the range.
    """
    hours = ((last - first).days + 1) * 24
    lo, hi = midnight(first), midnight(last + dt.timedelta(days=1))
    origin = wall_clock_micros(lo)
    offset = F.floor((wall_clock_micros(PICKUP_TS) - origin) / F.lit(3_600_000_000.0)).cast("int")
    rows = enriched.where(
        F.col("PU_Zone").isNotNull() & (F.col(PICKUP_TS) >= lo) & (F.col(PICKUP_TS) < hi)
    )
    counts = rows.groupBy("PU_Zone", offset.alias("_h")).agg(_count().alias("_n"))
    zones = counts.select("PU_Zone").distinct()
    grid = zones.select("PU_Zone", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("_h"))
    return grid.join(counts, ["PU_Zone", "_h"], "left").select(
        "PU_Zone",
        plus_hours(lo, F.col("_h")).alias("hour_start"),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("trip_count"),
    )


def peak_trips_daily(trips: DataFrame) -> DataFrame:
    """Each date's largest number of trips under way at once, and when it was first reached.

    A trip runs from its pickup up to, not including, its drop-off; trips
    without a positive duration are left out. Trips are cut at midnight, so
    every date is counted on its own from one row per second at most.
    """
    running = trips.where(F.col(DROPOFF_TS) > F.col(PICKUP_TS)).select(PICKUP_TS, DROPOFF_TS)
    dropoff_day = F.col(DROPOFF_TS).cast("date")
    last = F.when(F.col(DROPOFF_TS) == dropoff_day.cast("timestamp_ntz"), F.date_sub(dropoff_day, 1)).otherwise(dropoff_day)
    days = running.select("*", F.explode(F.sequence(F.col(PICKUP_TS).cast("date"), last)).alias("trip_date"))
    begin = F.greatest(F.col(PICKUP_TS), F.col("trip_date").cast("timestamp_ntz"))
    changes = (
        days.select("trip_date", F.explode(F.array(
            F.struct(begin.alias("at"), F.lit(1).alias("change")),
            F.struct(F.col(DROPOFF_TS).alias("at"), F.lit(-1).alias("change")),
        )).alias("e"))
        .where(F.col("e.at").cast("date") == F.col("trip_date"))
        .groupBy("trip_date", "e.at")
        .agg(F.sum("e.change").alias("change"))
    )
    so_far = Window.partitionBy("trip_date").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    counts = changes.select("trip_date", "at", F.sum("change").over(so_far).alias("n"))
    first_peak = F.min(F.struct((-F.col("n")).alias("minus_n"), "at")).alias("peak")
    return counts.groupBy("trip_date").agg(first_peak).select(
        "trip_date", (-F.col("peak.minus_n")).alias("peak_trips"), F.col("peak.at").alias("peak_start")
    )


# Revenue ----------------------------------------------------------------------


def revenue_rollup_borough_zone(enriched: DataFrame) -> DataFrame:
    """Trips and revenue per (borough, zone), per borough and overall, told apart by level."""
    rolled = enriched.rollup("PU_Borough", "PU_Zone").agg(
        F.grouping_id().alias("_g"),
        _count().alias("trip_count"),
        exact_sum("total_amount").alias("total_revenue"),
    )
    level = (
        F.when(F.col("_g") == 0, F.lit("zone"))
        .when(F.col("_g") == 1, F.lit("borough"))
        .otherwise(F.lit("all"))
    )
    return rolled.select(level.alias("level"), "PU_Borough", "PU_Zone", "trip_count", "total_revenue")


def payment_type_revenue_monthly(clean: DataFrame) -> DataFrame:
    """Trips and exact fare, tip and total sums per pickup month and payment type."""
    return clean.groupBy(month_text(PICKUP_TS).alias("pickup_month"), "payment_type").agg(
        _count().alias("trips"),
        exact_sum("fare_amount").alias("fare_sum"),
        exact_sum("tip_amount").alias("tip_sum"),
        exact_sum("total_amount").alias("total_sum"),
    )


def airport_trip_summary(clean: DataFrame, lookup: DataFrame) -> DataFrame:
    """Daily trips, trips from and to airport zones, and exact airport fees."""
    airports = zone_roles(
        lookup.where(F.col("service_zone") == "Airports"), row_bound=KNOWN_ROWS.get(lookup)
    )
    ids = airports.select("LocationID")
    flagged = clean.where(F.col("pickup_date").isNotNull())
    for col, flag in (("PULocationID", "_from"), ("DOLocationID", "_to")):
        side = ids.select(F.col("LocationID").alias(f"{flag}_id"))
        flagged = flagged.join(side, F.col(col).cast("bigint") == F.col(f"{flag}_id"), "left")
    return flagged.groupBy("pickup_date").agg(
        _count().alias("trips"),
        F.count("_from_id").alias("from_airport"),
        F.count("_to_id").alias("to_airport"),
        exact_sum("airport_fee").alias("airport_fees"),
    )


def congestion_surcharge_daily(clean: DataFrame) -> DataFrame:
    """Per pickup date: trips, trips charged, trips with unknown surcharge, exact surcharge sum."""
    cs = F.col("congestion_surcharge")
    return clean.groupBy("pickup_date").agg(
        _count().alias("trips"),
        _count_if(cs > 0).alias("charged"),
        _count_if(cs.isNull()).alias("unknown"),
        exact_sum(cs).alias("surcharge_sum"),
    )


def borough_daily_revenue(enriched: DataFrame) -> DataFrame:
    """Trips and exact revenue per pickup date and borough."""
    return enriched.groupBy("pickup_date", "PU_Borough").agg(
        _count().alias("trips"), exact_sum("total_amount").alias("revenue")
    )


def fare_per_mile_vendor_monthly(clean: DataFrame) -> DataFrame:
    """Per vendor and pickup month: trips, miles, fares and fares per mile."""
    return (
        clean.groupBy("vendor_name", month_text(PICKUP_TS).alias("pickup_month"))
        .agg(
            _count().alias("trips"),
            F.sum("trip_distance").alias("miles"),
            F.sum("fare_amount").alias("fares"),
        )
        .withColumn("fare_per_mile", F.col("fares") / F.col("miles"))
    )


def monthly_kpi_summary(clean: DataFrame) -> DataFrame:
    """Headline figures per pickup month."""
    return clean.groupBy(month_text(PICKUP_TS).alias("pickup_month")).agg(
        _count().alias("trips"),
        exact_sum("total_amount").alias("revenue"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("passenger_count").alias("avg_passengers"),
        _count_if(F.col("total_amount") < 0).alias("voided"),
    )


def distinct_active_zones_daily(enriched: DataFrame) -> DataFrame:
    """Per pickup date: distinct zone names and distinct pickup location IDs."""
    return enriched.groupBy("pickup_date").agg(
        F.countDistinct("PU_Zone").alias("zones"),
        F.countDistinct("PULocationID").alias("location_ids"),
    )


# Distance and duration -----------------------------------------------------------

# Distance bands in miles: (label, lower bound inclusive); the last is open-ended.
DISTANCE_BANDS: list[tuple[str, float]] = [
    ("0-1", 0.0), ("1-2", 1.0), ("2-5", 2.0), ("5-10", 5.0),
    ("10-20", 10.0), ("20-50", 20.0), ("50-100", 50.0), ("100+", 100.0),
]


def distance_band(col: Column | str = "trip_distance") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for label, lower in reversed(DISTANCE_BANDS):
        cond = c >= lower if lower > 0 else c > 0
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def trip_distance_histogram(clean: DataFrame) -> DataFrame:
    """Trips per vendor and distance band, with the share of the vendor's trips."""
    per = clean.groupBy("vendor_name", distance_band().alias("band")).agg(_count().alias("trips"))
    w = Window.partitionBy("vendor_name")
    return per.withColumn("share", F.col("trips") / F.sum("trips").over(w))


def exact_duration_percentiles(
    enriched: DataFrame, by: str = "PU_Zone", percentiles: Sequence[float] = (0.5, 0.9)
) -> DataFrame:
    """Exact nearest-rank duration percentiles per group.

    Durations are whole seconds, so trips are first counted per (group,
    duration): the sort then runs over distinct durations, not trips, and a
    zone holding a tenth of all trips costs no more than any other. The p-th
    percentile is the smallest duration whose cumulative count reaches p * n.
    """
    rows = enriched.where(F.col(DROPOFF_TS) > F.col(PICKUP_TS)).select(
        by, seconds_between(PICKUP_TS, DROPOFF_TS).alias("_d")
    )
    hist = rows.groupBy(by, "_d").agg(_count().alias("_c"))
    ordered = Window.partitionBy(by).orderBy("_d")
    w_cum = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cum = hist.withColumns({"_cum": F.sum("_c").over(w_cum), "_n": F.sum("_c").over(w_all)})
    scale = 1_000_000
    aggs = [F.first("_n").alias("trips")]
    for p in percentiles:
        num = round(p * scale)
        reached = F.col("_cum") * scale >= F.col("_n") * num
        aggs.append(F.min(F.when(reached, F.col("_d"))).alias(f"p{round(p * 100)}_s"))
    return cum.groupBy(by).agg(*aggs)
