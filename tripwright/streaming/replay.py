"""Replaying a backlog of monthly files through a streaming job.

Files are landed one at a time in the given order and the query processes
each before the next lands, so every file is one micro-batch: the same
sequence of batches the job sees when files arrive month by month. Used to
backfill a streaming job from files already delivered.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripwright.streaming.landing import conform_landed_file
from tripwright.workspace import hadoop_fs


def ensure_folder(spark: SparkSession, path: str) -> None:
    fs, hpath = hadoop_fs(spark, path)
    fs.mkdirs(hpath)


def replay_files(
    spark: SparkSession,
    files: Mapping[str, str],
    conformed_root: str,
    *starts: Callable[[], StreamingQuery],
) -> None:
    """Land each (label, path) in order; after each, let every query catch up in turn.

    Queries are started in the given order (a later one may read what an
    earlier one writes) and all are stopped at the end, also when a step fails.
    """
    ensure_folder(spark, conformed_root)
    queries: list[StreamingQuery] = []
    try:
        for start in starts:
            queries.append(start())
        for label, path in files.items():
            conform_landed_file(spark, path, conformed_root, label)
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
