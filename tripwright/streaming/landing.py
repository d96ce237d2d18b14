"""Conforming landed trip files into one uniform, streamable folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.schema import SOURCE, TRIP_COLUMNS, struct
from tripwright.sinks.publish import is_published, publish_once
from tripwright.sources.trips import read_drifted_trips

STAGING = "_staging"


def conformed_schema() -> T.StructType:
    """Schema of the conformed folder: the target trip columns plus source_month."""
    return struct(TRIP_COLUMNS + [(SOURCE, T.StringType())])


def conform_landed_file(spark: SparkSession, path: str, conformed_root: str, label: str) -> bool:
    """Publish one landed file, converted to the target layout, in a folder of its own.

    The folder is named after ``label`` and a hash of the full path, so files
    of one name in different landing folders are different files.
    A path already published is skipped, which makes landing the same file
    again (after a crash or a retry) a no-op; one published in part is
    completed. Returns whether the file was completed now.
    """
    folder = f"{label}-{hashlib.sha256(path.encode()).hexdigest()[:12]}"
    if is_published(spark, _staging(conformed_root, folder)):
        return False
    rows = read_drifted_trips(spark, {label: path}, source_column=SOURCE)
    return publish_folder(rows, conformed_root, folder)


def _staging(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{STAGING}/{name}"


def publish_folder(rows: DataFrame, root: str, name: str) -> bool:
    """Write ``rows`` as the folder ``<root>/<name>``, once.

    The rows are staged under ``<root>/_staging``, which readers ignore, and
    appear in one step where folders can be renamed atomically (HDFS, local
    disks). On object stores they may appear file by file, and an interrupted
    call is completed by the next one.
    """
    return publish_once(rows, _staging(root, name), f"{root.rstrip('/')}/{name}")


def trip_stream(spark: SparkSession, conformed_root: str) -> DataFrame:
    """The conformed trips as a stream: target columns plus source_month."""
    return (
        spark.readStream.schema(conformed_schema())
        .option("recursiveFileLookup", "true")
        .parquet(conformed_root)
    )


def start_landing(
    spark: SparkSession,
    landing_glob: str,
    conformed_root: str,
    checkpoint: str,
    files_per_batch: int = 1,
    trigger_seconds: float | None = None,
) -> StreamingQuery:
    """Watch a landing folder and conform each new trip file as it arrives.

    The stream lists new files by path only (the file contents are never
    read by this query); each micro-batch conforms its few files with the
    batch reader, in name order, labelled by file name. The source's progress
    is checkpointed and conforming a file twice is a no-op, so a restart
    neither skips nor doubles a file.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        paths = sorted(r.path for r in batch.select("path").collect())
        for path in paths:
            label = path.rstrip("/").rsplit("/", 1)[-1].rsplit(".", 1)[0]
            conform_landed_file(batch.sparkSession, path, conformed_root, label)

    listing = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(landing_glob)
        .select("path")
    )
    writer = listing.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()
