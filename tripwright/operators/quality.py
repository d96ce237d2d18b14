"""Data-quality checks on delivered trip files.

All checks are single aggregations over the converted rows, combined inside
each task before the shuffle; lookups are joined only after aggregation, so
the trip rows never move for a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright.functions import cents, month_text, wall_clock_micros
from tripwright.operators.cleaning import clean_trips
from tripwright.operators.enrichment import zone_roles
from tripwright.schema import CLEAN_NAMES, DROPOFF_TS, PICKUP_TS, SOURCE, TRIP_NAMES


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _lookup_hits(df: DataFrame, lookup: DataFrame, id_col: str, flag: str) -> DataFrame:
    """Add a boolean ``flag``: the ID has a lookup row."""
    ids = zone_roles(lookup).select(F.col("LocationID").alias(f"_{flag}_id"))
    return (
        df.join(ids, F.col(id_col).cast("bigint") == F.col(f"_{flag}_id"), "left")
        .withColumn(flag, F.col(f"_{flag}_id").isNotNull())
        .drop(f"_{flag}_id")
    )


def quality_checks() -> list[tuple[str, Column]]:
    """(check name, failing condition) for one converted row tagged with its source month."""
    pc, td, fa = F.col("passenger_count"), F.col("trip_distance"), F.col("fare_amount")
    pickup, dropoff = F.col(PICKUP_TS), F.col(DROPOFF_TS)
    return [
        ("vendor_null", F.col("VendorID").isNull()),
        ("passenger_missing", pc.isNull()),
        ("passenger_nonpositive", pc <= 0),
        ("distance_invalid", td.isNull() | F.isnan(td) | (td <= 0)),
        ("fare_invalid", fa.isNull() | F.isnan(fa) | (fa < 0)),
        ("total_negative", F.col("total_amount") < 0),
        ("dropoff_before_pickup", dropoff < pickup),
        ("pickup_outside_month", pickup.isNull() | (month_text(pickup) != F.col(SOURCE))),
        ("pu_unmatched", ~F.col("_pu_hit")),
        ("do_unmatched", ~F.col("_do_hit")),
    ]


def _every_source(counts: DataFrame, sources: Iterable[str]) -> DataFrame:
    """``counts`` with a row of zeros for each of ``sources`` that delivered no row."""
    sources = list(sources)
    if not sources:
        return counts
    known = counts.sparkSession.range(1).select(F.explode(F.array(*[F.lit(s) for s in sources])).alias(SOURCE))
    numbers = [c for c in counts.columns if c != SOURCE]
    zeros = known.select(SOURCE, *[F.lit(0).cast("bigint").alias(c) for c in numbers])
    # A second sum over a row or two per file; a join would wait for both sides.
    return counts.unionByName(zeros).groupBy(SOURCE).agg(*[F.sum(c).alias(c) for c in numbers])


def trip_quality_profile(converted: DataFrame, lookup: DataFrame, sources: Iterable[str] = ()) -> DataFrame:
    """Rows failing each check, per delivered file: (source_month, check, rows, failing).

    Files named in ``sources`` are reported even if they hold no row.
    """
    flagged = _lookup_hits(_lookup_hits(converted, lookup, "PULocationID", "_pu_hit"), lookup,
                           "DOLocationID", "_do_hit")
    checks = quality_checks()
    wide = flagged.groupBy(SOURCE).agg(
        F.count(F.lit(1)).alias("rows"),
        *[_count_if(cond).alias(name) for name, cond in checks],
    )
    names = [name for name, _ in checks]
    return _every_source(wide, sources).unpivot([SOURCE, "rows"], names, "check", "failing").select(
        SOURCE, "check", "rows", F.col("failing").cast("bigint")
    )


def stray_pickup_trips(converted: DataFrame) -> DataFrame:
    """Rows whose pickup month differs from their file's month (or is NULL)."""
    tagged = converted.withColumn("pickup_month", month_text(PICKUP_TS))
    return (
        tagged.where(F.col("pickup_month").isNull() | (F.col("pickup_month") != F.col(SOURCE)))
        .groupBy(SOURCE, "pickup_month")
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )


def duplicate_trip_rows(converted: DataFrame) -> DataFrame:
    """Distinct rows occurring more than once within one file, with their copies."""
    return (
        converted.groupBy(SOURCE, *TRIP_NAMES)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


_TWIN_KEYS = (
    "VendorID",
    PICKUP_TS,
    DROPOFF_TS,
    "PULocationID",
    "DOLocationID",
    "trip_distance",
)


def voided_trip_pairs(converted: DataFrame, sources: Iterable[str] = ()) -> DataFrame:
    """Voids (total_amount < 0) per file, and how many have an original twin.

    A twin shares the file, vendor, times, locations and distance and carries
    the negated fare and total. Instead of joining voids to originals, every
    row is keyed by its trip and absolute amounts and the keys are counted in
    one aggregation over one scan: a void is matched when its key also holds
    an original. Rows whose key has a NULL part never match; they are all
    counted under one empty key per file, so every file gets a row; files named
    in ``sources`` get one even if they are empty.
    """
    fare, total = F.col("fare_amount"), F.col("total_amount")
    is_void = F.coalesce(total < 0, F.lit(False))
    complete = F.lit(True)
    for k in (*_TWIN_KEYS, "fare_amount", "total_amount"):
        complete = complete & F.col(k).isNotNull()
    matchable = complete & (total != 0)

    def keyed(value: Column, name: str) -> Column:
        return F.when(matchable, value).alias(name)

    rows = converted.select(
        SOURCE,
        matchable.alias("_matchable"),
        *[keyed(F.col(k), k) for k in _TWIN_KEYS],
        keyed(F.when(is_void, -fare).otherwise(fare), "_fare"),
        keyed(F.when(is_void, -total).otherwise(total), "_total"),
        F.when(is_void, 1).otherwise(0).alias("_void"),
        F.when(matchable & ~is_void, 1).otherwise(0).alias("_original"),
    )
    per_key = rows.groupBy(SOURCE, "_matchable", *_TWIN_KEYS, "_fare", "_total").agg(
        F.sum("_void").alias("voids"), F.sum("_original").alias("originals")
    )
    twin = F.col("_matchable") & (F.col("originals") > 0)
    per_source = per_key.groupBy(SOURCE).agg(
        F.sum("voids").cast("bigint").alias("void_rows"),
        F.sum(F.when(twin, F.col("voids")).otherwise(0)).cast("bigint").alias("matched"),
    )
    return _every_source(per_source, sources).withColumn("unmatched", F.col("void_rows") - F.col("matched"))


def net_revenue_weekly_vendor(converted: DataFrame) -> DataFrame:
    """Weekly revenue per vendor, split into repeated uploads, voided trips and the net amount.

    Of equal clean trips, all but one are repeated. Of those left, voids and
    the trips they cancel are voided. A void may itself be no clean trip, come
    in another file, and cancels any trip that equals it in times, places and
    distance and has its fare and total negated. The parts are exact in cents
    and add up to the gross revenue.

    Repeats are folded into a count first, so the join with the voids sees each
    distinct trip once and only the columns that it needs.
    """
    negated = ["fare_amount", "total_amount"]
    voids = (
        converted.where("total_amount < 0")
        .select(*_TWIN_KEYS, *[(-F.col(c)).alias(c) for c in negated])
        .distinct()
        .withColumn("_cancelled", F.lit(True))
    )
    distinct = clean_trips(converted).groupBy(*CLEAN_NAMES).agg(F.count(F.lit(1)).alias("_copies"))
    judged = distinct.select("vendor_name", "week_of_year", "_copies", *_TWIN_KEYS, *negated).join(voids, [*_TWIN_KEYS, *negated], "left")
    amount = cents("total_amount")
    voided = F.col("_cancelled").isNotNull() | F.coalesce(F.col("total_amount") < 0, F.lit(False))
    parts = {
        "gross_revenue": amount * F.col("_copies"),
        "repeated_revenue": amount * (F.col("_copies") - 1),
        "voided_revenue": F.when(voided, amount).otherwise(0),
        "net_revenue": F.when(voided, 0).otherwise(amount),
    }
    return judged.groupBy("vendor_name", "week_of_year").agg(*[F.sum(v).cast("double").alias(n) for n, v in parts.items()])


def deduplicate_trips(df: DataFrame) -> DataFrame:
    """One row per distinct value of all columns (NULL equals NULL)."""
    return df.distinct()


def unknown_location_trips(clean: DataFrame, lookup: DataFrame) -> DataFrame:
    """Clean trips per role and location ID that is missing from the lookup or unknown.

    Trips are first counted per (role, ID) in one pass (both roles from the
    same row); only those few counted rows are joined to the lookup.
    """
    per_id = (
        clean.select(
            F.inline(
                F.array(
                    F.struct(F.lit("pickup").alias("role"), F.col("PULocationID").cast("bigint").alias("LocationID")),
                    F.struct(F.lit("dropoff").alias("role"), F.col("DOLocationID").cast("bigint").alias("LocationID")),
                )
            )
        )
        .groupBy("role", "LocationID")
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )
    boroughs = zone_roles(lookup).select(F.col("LocationID").alias("_id"), "Borough")
    joined = per_id.join(boroughs, F.col("LocationID") == F.col("_id"), "left")
    status = F.when(F.col("_id").isNull(), F.lit("missing")).when(
        F.col("Borough").isin("Unknown", "N/A"), F.lit("unknown")
    )
    return (
        joined.withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select("role", "LocationID", "status", "trip_count")
    )


def zones_without_pickups(clean: DataFrame, lookup: DataFrame, months: Sequence[str]) -> DataFrame:
    """Per pickup month, the lookup zones where no clean trip started."""
    used = (
        clean.select(month_text(PICKUP_TS).alias("pickup_month"),
                     F.col("PULocationID").cast("bigint").alias("LocationID"))
        .where(F.col("pickup_month").isin(*months))
        .distinct()
    )
    grid = lookup.select(
        F.explode(F.array(*[F.lit(m) for m in months])).alias("pickup_month"),
        "LocationID",
        "Borough",
        "Zone",
    )
    return grid.join(used, ["pickup_month", "LocationID"], "left_anti")


def implausible_trips(clean: DataFrame) -> DataFrame:
    """Clean trips with impossible timing or speed, with the first issue found."""
    pickup, dropoff = F.col(PICKUP_TS), F.col(DROPOFF_TS)
    micros = wall_clock_micros(dropoff) - wall_clock_micros(pickup)
    hours = micros / F.lit(3_600_000_000.0)
    issue = (
        F.when(pickup.isNull() | dropoff.isNull(), F.lit("dropoff_missing"))
        .when(dropoff <= pickup, F.lit("nonpositive_duration"))
        .when(micros > F.lit(24 * 3_600_000_000), F.lit("over_24h"))
        .when(F.col("trip_distance") / hours > 100, F.lit("speed_over_100mph"))
    )
    return clean.withColumn("issue", issue).where(F.col("issue").isNotNull())


def store_and_forward_share(clean: DataFrame) -> DataFrame:
    """Per day and vendor: trips, trips held before upload, trips with a known flag, share."""
    flag = F.col("store_and_fwd_flag")
    return (
        clean.groupBy("pickup_date", "vendor_name")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            _count_if(flag == "Y").alias("flagged"),
            F.count(flag).alias("known"),
        )
        .withColumn(
            "share",
            F.when(F.col("known") > 0, F.col("flagged") / F.col("known")),
        )
    )


def restated_days_diff(
    first: DataFrame, reissue: DataFrame, days: Sequence[str]
) -> DataFrame:
    """Rows unchanged, withdrawn and added per restated pickup date.

    Both sides are multisets of whole converted rows; one aggregation counts
    each distinct row on both sides. Every (day, change) pair is reported.
    """
    wanted = [F.lit(d).cast("date") for d in days]
    date = F.to_date(F.col(PICKUP_TS))

    def side(df: DataFrame, a: int, b: int) -> DataFrame:
        return df.select(*TRIP_NAMES).where(date.isin(*wanted)).select(
            "*", F.lit(a).alias("_a"), F.lit(b).alias("_b")
        )

    rows = side(first, 1, 0).unionByName(side(reissue, 0, 1))
    per_row = rows.groupBy(*TRIP_NAMES).agg(F.sum("_a").alias("a"), F.sum("_b").alias("b"))
    both = F.least("a", "b")
    per_day = per_row.groupBy(F.to_date(F.col(PICKUP_TS)).alias("pickup_date")).agg(
        F.sum(both).alias("unchanged"),
        F.sum(F.col("a") - both).alias("withdrawn"),
        F.sum(F.col("b") - both).alias("added"),
    )
    grid = per_day.sparkSession.createDataFrame([(d,) for d in days], "d string").select(
        F.col("d").cast("date").alias("pickup_date")
    )
    long = per_day.unpivot(["pickup_date"], ["unchanged", "withdrawn", "added"], "change", "rows")
    changes = grid.select(
        "pickup_date", F.explode(F.array(F.lit("unchanged"), F.lit("withdrawn"), F.lit("added"))).alias("change")
    )
    return changes.join(long, ["pickup_date", "change"], "left").select(
        "pickup_date", "change", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def passenger_count_distribution(converted: DataFrame) -> DataFrame:
    """Per file and recorded passenger count (NULL included): trips and share of the file."""
    counts = converted.groupBy(SOURCE, "passenger_count").agg(F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy(SOURCE)
    return counts.withColumn("share", F.col("trips") / F.sum("trips").over(w))
