"""Streaming jobs replayed over a data root's monthly files, as (spark, data_root) jobs.

Each job lands the quarter's files one per micro-batch, in month order, into
a fresh folder under the session's checkpoint root, runs its streaming query
to completion and returns the final result as read back from its sink.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripwright.plans.inputs import DEFAULT_MONTHS, RESTATED_DAYS, enriched, month_files, reissue, zone_lookup
from tripwright.schema import SOURCE
from tripwright.sinks.curated import compact_curated, read_curated, restate_days, write_curated
from tripwright.streaming import jobs as J
from tripwright.streaming.replay import ensure_folder, replay_files
from tripwright.streaming.totals import latest_rows
from tripwright.workspace import new_run_dir


def _run(spark: SparkSession, root: str, name: str, *starts) -> str:
    """Replay the quarter through the queries ``starts`` build from (conformed, run folder)."""
    run = new_run_dir(spark, name)
    conformed = f"{run}/conformed"
    builders = [lambda start=start: start(conformed, run) for start in starts]
    replay_files(spark, month_files(root, DEFAULT_MONTHS), conformed, *builders)
    return run


def _split(spark: SparkSession, window: dt.timedelta | None = None):
    def start(conformed: str, run: str):
        return J.start_watermark_split(
            spark, conformed, f"{run}/kept", f"{run}/late", f"{run}/state", f"{run}/checkpoint-split", window=window
        )

    return start


def _windows(spark: SparkSession):
    def start(conformed: str, run: str):
        ensure_folder(spark, f"{run}/kept")
        return J.start_windowed_zone_counts(spark, f"{run}/kept", f"{run}/updates", f"{run}/checkpoint")

    return start


def streaming_curated_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the quarter into the curated dataset (exactly once); return it as read back."""
    lookup = zone_lookup(spark, root)
    run = _run(spark, root, "stream-curated", lambda c, r: J.start_curated_ingest(
        spark, c, lookup, f"{r}/curated", f"{r}/checkpoint"))
    return read_curated(spark, f"{run}/curated")


def curated_compaction(spark: SparkSession, root: str, last_closed: str = "2023-02-28") -> DataFrame:
    """Stream the quarter into the curated dataset, then merge the small files of closed dates."""
    lookup = zone_lookup(spark, root)
    run = _run(spark, root, "stream-curated", lambda c, r: J.start_curated_ingest(
        spark, c, lookup, f"{r}/curated", f"{r}/checkpoint"))
    compact_curated(spark, f"{run}/curated", last_closed).write.parquet(f"{run}/compacted-files")
    return read_curated(spark, f"{run}/curated")


def curated_load_stream_restate(spark: SparkSession, root: str) -> DataFrame:
    """One dataset through its life: a batch load, a stream, restated days, the same stream again."""
    run, files, lookup = new_run_dir(spark, "curated-life"), month_files(root), zone_lookup(spark, root)
    curated = f"{run}/curated"

    def stream(month: str) -> None:
        replay_files(spark, {month: files[month]}, f"{run}/conformed", lambda: J.start_curated_ingest(
            spark, f"{run}/conformed", lookup, curated, f"{run}/checkpoint"))

    write_curated(enriched(spark, root, months=["2023-01"], source_column=SOURCE), curated)
    stream("2023-02")
    other_days = restate_days(reissue(spark, root), curated, RESTATED_DAYS, work="re-issue of 2023-02")
    other_days.write.parquet(f"{run}/reissue-other-days")
    stream("2023-03")
    return read_curated(spark, curated)


def streaming_hourly_pickups(spark: SparkSession, root: str) -> DataFrame:
    """Running hourly pickups per zone; the final state after the quarter."""
    lookup = zone_lookup(spark, root)
    run = _run(spark, root, "stream-hourly", lambda c, r: J.start_hourly_pickups(
        spark, c, lookup, f"{r}/updates", f"{r}/checkpoint"))
    return latest_rows(spark, f"{run}/updates", J.HOURLY_KEYS, ["trip_count"])


def streaming_weekly_revenue_vendor(spark: SparkSession, root: str) -> DataFrame:
    """Running exact weekly revenue per vendor; the final state after the quarter."""
    run = _run(spark, root, "stream-weekly", lambda c, r: J.start_weekly_revenue_vendor(
        spark, c, f"{r}/updates", f"{r}/checkpoint"))
    out = latest_rows(spark, f"{run}/updates", J.WEEKLY_KEYS, ["total_revenue"])
    return out.withColumn("total_revenue", out["total_revenue"].cast("double"))


def _window_counts(spark: SparkSession, root: str, window: dt.timedelta | None = None) -> DataFrame:
    run = _run(spark, root, "stream-windows", _split(spark, window), _windows(spark))
    return latest_rows(spark, f"{run}/updates", J.WINDOW_KEYS, ["window_end", "trip_count"]).select(
        "window_start", "window_end", "PULocationID", "trip_count"
    )


def streaming_windowed_zone_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly windows per location under a two-hour watermark; open windows included."""
    return _window_counts(spark, root)


def streaming_zone_counts_window_rule(spark: SparkSession, root: str) -> DataFrame:
    """The same counts, but a late trip is dropped only once its hour has closed."""
    return _window_counts(spark, root, dt.timedelta(hours=1))


def streaming_late_trip_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows the two-hour watermark drops, per delivering file and pickup month."""
    run = _run(spark, root, "stream-late", _split(spark))
    return J.late_report(spark, f"{run}/late")


def streaming_dedup_trips(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct converted row once, first delivery kept, across the quarter."""
    run = _run(spark, root, "stream-dedup", lambda c, r: J.start_dedup_trips(
        spark, c, f"{r}/dedup", f"{r}/checkpoint"))
    return spark.read.parquet(f"{run}/dedup")
