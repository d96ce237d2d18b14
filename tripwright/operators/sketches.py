"""Approximate aggregates and sampling.

The estimators are Spark's mergeable sketches: HyperLogLog++ for distinct
counts and the Greenwald-Khanna summary for quantiles. Each task builds a
partial sketch and only sketches cross the shuffle, so a hot group costs no
more memory than a cold one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.functions import seconds_between
from tripwright.schema import DROPOFF_TS, PICKUP_TS
from tripwright.workspace import checkpoint_root


def _null_safe_pair(a: str, b: str) -> Column:
    """A struct identifying a pair where NULL is an ordinary value distinct from any ID."""
    return F.struct(
        F.coalesce(F.col(a), F.lit(0)), F.col(a).isNull(), F.coalesce(F.col(b), F.lit(0)), F.col(b).isNull()
    )


def approx_distinct_od_pairs_daily(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (pickup, drop-off) location pairs per pickup date (HyperLogLog++)."""
    return (
        clean.where(F.col("pickup_date").isNotNull())
        .groupBy("pickup_date")
        .agg(
            F.approx_count_distinct(_null_safe_pair("PULocationID", "DOLocationID"), rsd)
            .alias("distinct_pairs")
        )
    )


def approx_duration_quantiles(
    enriched: DataFrame, by: str = "PU_Zone", accuracy: int = 10_000
) -> DataFrame:
    """Median and 90th percentile trip duration per group with rank error about n / ``accuracy``."""
    rows = enriched.where(F.col(DROPOFF_TS) > F.col(PICKUP_TS)).select(
        by, seconds_between(PICKUP_TS, DROPOFF_TS).alias("_d")
    )
    q = F.percentile_approx("_d", [0.5, 0.9], accuracy)
    return rows.groupBy(by).agg(F.count(F.lit(1)).alias("trips"), q.alias("_q")).select(
        by,
        "trips",
        F.col("_q")[0].cast("bigint").alias("p50_s"),
        F.col("_q")[1].cast("bigint").alias("p90_s"),
    )


def heavy_hitter_pairs(clean: DataFrame, share: float = 0.005) -> DataFrame:
    """Location pairs carrying at least ``share`` of all trips, with their trip counts.

    The pair key space is bounded by the number of zones squared, so pairs are
    counted exactly with a partial aggregation (each task sends at most one
    row per pair it saw). The pair table is checkpointed, and the total N is
    its sum, so trips are read once.
    """
    checkpoint_root(clean.sparkSession)
    pairs = (
        clean.groupBy("PULocationID", "DOLocationID")
        .agg(F.count(F.lit(1)).alias("est_trips"))
        .checkpoint()
    )
    total = pairs.agg(F.sum("est_trips").alias("n")).first()["n"] or 0
    return pairs.where(F.col("est_trips") >= F.lit(share * total))


def stratified_sample(
    enriched: DataFrame,
    fraction: float = 0.01,
    seed: int = 17,
    by: str = "PU_Borough",
    fractions: Mapping[str, float] | None = None,
) -> DataFrame:
    """Keep each row independently with its stratum's probability (``fraction`` by default).

    Strata are the values of ``by`` (NULL included); ``fractions`` overrides
    the rate of named strata. Every task decides its rows by a hash of the seed
    and the row's values: no shuffle, no per-stratum collection, and the same
    sample however the input is split. Exact copies of a row are drawn together.
    """
    rate: Column = F.lit(fraction)
    if fractions:
        expr = None
        for value, p in fractions.items():
            cond = F.col(by) == value
            expr = F.when(cond, F.lit(p)) if expr is None else expr.when(cond, F.lit(p))
        rate = expr.otherwise(F.lit(fraction))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in enriched.columns]), 11)
    return enriched.where(draw / F.lit(float(1 << 53)) < rate)
