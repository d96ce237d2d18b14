"""Streaming jobs over conformed trip files.

Each ``start_*`` function starts one streaming query and returns it; its
checkpoint folder holds the source progress and any operator state, so a
query stopped at any point and started again with the same folders resumes
without losing or repeating input.

Sinks are exactly-once: the curated dataset records which batches it holds, so a
replayed batch adds nothing; the deduplicated
trips use Spark's file sink; and running aggregates write each batch's updated
rows to a per-batch folder of an update log, which a replayed batch overwrites.
``latest_rows`` turns an update log into the current state.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripwright.functions import (
    cents,
    instant_wall_clock,
    month_text,
    wall_clock_instant,
    wall_clock_micros,
)
from tripwright.operators.cleaning import clean_trips
from tripwright.operators.enrichment import enrich_zones
from tripwright.schema import CLEAN_SCHEMA, CURATED_NAMES, PICKUP_TS, SOURCE, TRIP_NAMES
from tripwright.sinks.curated import write_curated
from tripwright.streaming.landing import publish_folder, trip_stream
from tripwright.streaming.totals import update_log_writer

# Keys of the running totals.
HOURLY_KEYS = ("pickup_date", "pickup_hour", "PU_Zone")
WEEKLY_KEYS = ("vendor_name", "week_of_year")
WINDOW_KEYS = ("window_start", "PULocationID")

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on disk instead of in executor memory."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, DISK_STATE_STORE)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def _clean_stream(spark: SparkSession, conformed_root: str) -> DataFrame:
    return clean_trips(trip_stream(spark, conformed_root), keep=(SOURCE,))


def start_curated_ingest(
    spark: SparkSession,
    conformed_root: str,
    lookup: DataFrame,
    curated: str,
    checkpoint: str,
    trigger_seconds: float | None = None,
) -> StreamingQuery:
    """Clean, enrich (static lookup, broadcast) and append trips to the curated dataset.

    ``trigger_seconds`` sets a processing-time trigger for a long-running
    service; by default each batch starts as soon as the previous one ends.
    The dataset records the last batch of each checkpoint folder, so a batch
    that is repeated after a restart adds nothing. Batch jobs may write the same
    dataset at any time.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        write_curated(batch, curated, mode="append", work=checkpoint, batch=batch_id)

    enriched = enrich_zones(_clean_stream(spark, conformed_root), lookup).select(*CURATED_NAMES, SOURCE)
    writer = enriched.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def start_hourly_pickups(
    spark: SparkSession, conformed_root: str, lookup: DataFrame, updates: str, checkpoint: str
) -> StreamingQuery:
    """Running trip counts per (pickup_date, pickup_hour, PU_Zone); nothing is late."""
    enriched = enrich_zones(_clean_stream(spark, conformed_root), lookup, dropoff=False)
    counts = enriched.groupBy("pickup_date", "pickup_hour", "PU_Zone").agg(
        F.count(F.lit(1)).alias("trip_count")
    )
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(update_log_writer(updates, HOURLY_KEYS))
        .option("checkpointLocation", checkpoint)
        .start()
    )


def start_weekly_revenue_vendor(
    spark: SparkSession, conformed_root: str, updates: str, checkpoint: str
) -> StreamingQuery:
    """Running exact revenue per (vendor_name, week_of_year); nothing is late."""
    sums = _clean_stream(spark, conformed_root).groupBy("vendor_name", "week_of_year").agg(
        F.sum(cents("total_amount")).alias("total_revenue")
    )
    return (
        sums.writeStream.outputMode("update")
        .foreachBatch(update_log_writer(updates, WEEKLY_KEYS))
        .option("checkpointLocation", checkpoint)
        .start()
    )


def start_watermark_split(
    spark: SparkSession,
    conformed_root: str,
    kept_out: str,
    late_out: str,
    state: str,
    checkpoint: str,
    lateness: dt.timedelta = dt.timedelta(hours=2),
    window: dt.timedelta | None = None,
) -> StreamingQuery:
    """Split clean streamed trips into on-time and late rows by a watermark.

    The watermark of a delivered file is the latest pickup of all earlier
    files minus ``lateness``; a row whose own pickup is at or before it, or
    which has no pickup time, is late. With ``window``, a row is late only once
    the tumbling window of its pickup has ended by the watermark, the rule of
    Spark's own windowed aggregations. Files are told apart by ``source_month`` and stand in the order of
    their first batch, then by name, so a backlog read in one batch gives the
    same split as files that arrive one by one.

    Late rows go to the side output ``late_out``, on-time rows to
    ``kept_out``, each batch as ``batch_id=<id>``. Each file's latest pickup
    is kept in ``state/batch_id=<id>``; a batch reads only earlier batches'
    states, so a replayed batch sees the same watermarks and finds its
    outputs already published.
    """
    kept_root, late_root, state_root = kept_out.rstrip("/"), late_out.rstrip("/"), state.rstrip("/")
    lateness_us = lateness // dt.timedelta(microseconds=1)
    window_us = window and window // dt.timedelta(microseconds=1)

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        held = batch.persist()
        try:
            pickup_us = wall_clock_micros(PICKUP_TS)
            counts_until = pickup_us if window is None else pickup_us - F.pmod(pickup_us, F.lit(window_us)) + window_us
            seen = held.groupBy(SOURCE).agg(F.max(pickup_us).alias("max_pickup_us"))
            seen.coalesce(1).write.mode("overwrite").parquet(f"{state_root}/batch_id={batch_id}")
            files = (
                session.read.schema(f"{SOURCE} string, max_pickup_us long, batch_id long")
                .parquet(state_root)
                .where(F.col("batch_id") <= batch_id)
                .groupBy(SOURCE)
                .agg(F.min("batch_id").alias("first"), F.max("max_pickup_us").alias("latest"))
                .orderBy("first", SOURCE)
                .collect()
            )
            # One row per delivered file, never per trip.
            before, watermarks = None, []
            for file in files:
                watermarks.append((file[SOURCE], None if before is None else before - lateness_us))
                before = max((v for v in (before, file.latest) if v is not None), default=None)
            marks = session.createDataFrame(watermarks, f"{SOURCE} string, _watermark long")
            judged = held.join(F.broadcast(marks), SOURCE, "left").withColumn(
                "_late", F.col(PICKUP_TS).isNull() | F.coalesce(counts_until <= F.col("_watermark"), F.lit(False))
            )
            late_rows = judged.where("_late").withColumn("pickup_month", month_text(PICKUP_TS))
            publish_batch(late_rows.select(*held.columns, "pickup_month"), late_root, batch_id)
            publish_batch(judged.where("NOT _late").select(*held.columns), kept_root, batch_id)
        finally:
            held.unpersist()

    return (
        _clean_stream(spark, conformed_root)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def publish_batch(rows: DataFrame, root: str, batch_id: int) -> bool:
    """Write ``rows`` as ``<root>/batch_id=<id>`` in one step; skip a batch already published."""
    return publish_folder(rows, root, f"batch_id={batch_id}")


def kept_stream(spark: SparkSession, kept_root: str) -> DataFrame:
    """The on-time rows published by ``start_watermark_split``, as a stream."""
    schema = T.StructType([*CLEAN_SCHEMA.fields, T.StructField(SOURCE, T.StringType(), True)])
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(kept_root)


def start_windowed_zone_counts(
    spark: SparkSession,
    kept_root: str,
    updates: str,
    checkpoint: str,
    lateness: str = "2 hours",
    window: str = "1 hour",
) -> StreamingQuery:
    """Tumbling-window pickup counts per location over the on-time rows.

    Reads the rows ``start_watermark_split`` kept, under the same watermark,
    so no kept row is dropped here while the state of windows the watermark
    has passed is released. Wall-clock pickups are mapped to instants read as
    UTC, so windows keep wall-clock hours in any session time zone.
    """
    rows = kept_stream(spark, kept_root).withColumn("_event", wall_clock_instant(PICKUP_TS))
    counts = (
        rows.withWatermark("_event", lateness)
        .groupBy(F.window("_event", window).alias("_w"), "PULocationID")
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .select(
            instant_wall_clock("_w.start").alias("window_start"),
            instant_wall_clock("_w.end").alias("window_end"),
            "PULocationID",
            "trip_count",
        )
    )
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(update_log_writer(updates, WINDOW_KEYS))
        .option("checkpointLocation", checkpoint)
        .start()
    )


def start_dedup_trips(
    spark: SparkSession, conformed_root: str, out: str, checkpoint: str
) -> StreamingQuery:
    """Drop rows equal in every converted column to a row delivered earlier.

    Without a watermark the seen-row state keeps every distinct row, which
    exact deduplication over all files requires; it is spread over the state
    store's partitions by row hash, kept on disk and checkpointed with the query.
    """
    rows = trip_stream(spark, conformed_root).select(*TRIP_NAMES).dropDuplicates(TRIP_NAMES)
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    with _state_on_disk(spark):
        return writer.start(out)


def late_report(spark: SparkSession, late_out: str) -> DataFrame:
    """Late rows per (source_month, pickup_month) from the side output."""
    return (
        spark.read.parquet(late_out)
        .groupBy(SOURCE, "pickup_month")
        .agg(F.count(F.lit(1)).alias("late_rows"))
    )


__all__ = [
    "late_report",
    "start_curated_ingest",
    "start_dedup_trips",
    "start_hourly_pickups",
    "start_watermark_split",
    "start_weekly_revenue_vendor",
    "start_windowed_zone_counts",
]
