"""Running totals of a stream, readable at any time.

Each micro-batch writes the rows it updated to an update log. The log is kept in
eras of a fixed number of batches. An era begins with the totals as they stood
at its start, so a reader needs one era, however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.workspace import folder_names

ERA_BATCHES = 50

_BATCH, _START = "batch_id", -1


def _eras(spark: SparkSession, root: str) -> list[int]:
    """Eras whose starting totals are complete, latest first."""
    eras = sorted((int(n.removeprefix("era=")) for n in folder_names(spark, root) if n.startswith("era=")), reverse=True)
    return [e for e in eras if "_SUCCESS" in folder_names(spark, _folder(root, e, _START))]


def _folder(root: str, era: int, batch: int) -> str:
    return f"{root}/era={era:08d}/{_BATCH}={batch}"


def _latest(spark: SparkSession, root: str, era: int, keys: Sequence[str]) -> DataFrame:
    """Per key, the values of its latest batch in an era."""
    folder = f"{root}/era={era:08d}"
    log = spark.read.schema(spark.read.parquet(_folder(root, era, _START)).schema.add(_BATCH, "long")).parquet(folder)
    values = [c for c in log.columns if c not in (*keys, _BATCH)]
    latest = F.max_by(F.struct(*values), F.col(_BATCH)).alias("_v")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def latest_rows(spark: SparkSession, updates_path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The current totals: per key, the latest values of ``values``."""
    root = updates_path.rstrip("/")
    return _latest(spark, root, _eras(spark, root)[0], keys).select(*keys, *values)


def update_log_writer(updates_path: str, keys: Sequence[str], era_batches: int = ERA_BATCHES) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that adds each batch's updated rows to the log.

    A replayed batch overwrites its own rows, so the log is exactly-once. The
    first batch of an era first writes the totals of the era before.
    """
    root = updates_path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, era = batch.sparkSession, batch_id // era_batches
        started = _eras(spark, root)
        if era not in started:
            start = _latest(spark, root, started[0], keys) if started else batch.limit(0)
            start.select(*batch.columns).write.mode("overwrite").parquet(_folder(root, era, _START))
        batch.write.mode("overwrite").parquet(_folder(root, era, batch_id))

    return write
