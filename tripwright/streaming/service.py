"""Long-running ingest: conform files landing in a folder and append them to the curated dataset.

Run with spark-submit, for example::

    spark-submit tripwright/streaming/service.py \\
        --landing 's3a://bucket/landing/yellow_tripdata_*.parquet' \\
        --zones s3a://bucket/taxi_zone_lookup.csv \\
        --work s3a://bucket/trips --trigger_seconds 60

Under ``--work`` it keeps ``conformed/`` (each landed file converted to the
target layout), ``curated/`` (partitioned by pickup_date) and the two
queries' checkpoints, so a restarted service resumes where it stopped. Both
queries run until one fails or the service is stopped; the session is
released either way.
"""

from __future__ import annotations

import argparse
import time
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tripwright.sources.zones import load_zone_file
from tripwright.streaming.jobs import start_curated_ingest
from tripwright.streaming.landing import start_landing
from tripwright.streaming.replay import ensure_folder


def run(
    spark: SparkSession,
    landing: str,
    zones: str,
    work: str,
    trigger_seconds: float = 60.0,
    timeout_seconds: float | None = None,
) -> None:
    """Start both queries and wait until one ends, fails or ``timeout_seconds`` passes."""
    base = work.rstrip("/")
    conformed = f"{base}/conformed"
    ensure_folder(spark, conformed)
    lookup = load_zone_file(spark, zones)
    queries = [
        start_landing(spark, landing, conformed, f"{base}/_checkpoints/landing", trigger_seconds=trigger_seconds),
        start_curated_ingest(spark, conformed, lookup, f"{base}/curated", f"{base}/_checkpoints/curated",
                             trigger_seconds=trigger_seconds),
    ]
    deadline = None if timeout_seconds is None else time.monotonic() + timeout_seconds
    try:
        # Wait on these two queries only: the session may hold other queries
        # that ended earlier, which would end a session-wide wait at once.
        while all(query.isActive for query in queries):
            if deadline is not None and time.monotonic() >= deadline:
                break
            queries[0].awaitTermination(1)
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        if query.exception() is not None:
            raise query.exception()


def main(argv: Sequence[str] | None = None) -> None:
    p = argparse.ArgumentParser(description="Conform landing trip files and append them to the curated dataset")
    p.add_argument("--landing", required=True, help="glob of landing trip files")
    p.add_argument("--zones", required=True, help="zone lookup, CSV or Parquet")
    p.add_argument("--work", required=True, help="folder for conformed, curated and checkpoints")
    p.add_argument("--trigger_seconds", type=float, default=60.0)
    args = p.parse_args(argv)
    spark = SparkSession.builder.appName("tripwright-ingest").getOrCreate()
    try:
        run(spark, args.landing, args.zones, args.work, args.trigger_seconds)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
