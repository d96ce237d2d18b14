"""Adding rows to a folder exactly once, also when a writer dies half-way.

Rows are first written to a staging folder that stands for one piece of work
(one landed file, one micro-batch). A ``ready`` mark says that this write is
whole; only then are its files moved to the target, and a ``done`` mark
follows. Whoever repeats an interrupted piece of work finds the marks, moves
what is left and writes nothing twice. No step relies on renaming a folder in
one go, which object stores cannot do.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripwright.workspace import folder_names, hadoop_fs

READY, DONE = "ready-", "done-"


def mark(spark: SparkSession, path: str) -> None:
    """An empty file at ``path``."""
    fs, hpath = hadoop_fs(spark, path)
    fs.create(hpath, True).close()


def is_published(spark: SparkSession, staging: str) -> bool:
    return any(n.startswith(DONE) for n in folder_names(spark, staging))


def stage(rows: DataFrame, staging: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``rows`` under ``staging``, unless an earlier call completed that."""
    spark = rows.sparkSession
    if any(n.startswith((READY, DONE)) for n in folder_names(spark, staging)):
        return
    attempt = uuid.uuid4().hex[:12]
    rows.write.partitionBy(*partition_by).parquet(f"{staging}/{attempt}")
    mark(spark, f"{staging}/{READY}{attempt}")


def move_staged(spark: SparkSession, staging: str, target: str) -> None:
    """Move the staged files that are not yet there to ``target``.

    A target that does not exist yet is made by renaming the whole folder, so
    where that is atomic, readers see all rows or none.
    """
    attempt = next(n for n in folder_names(spark, staging) if n.startswith(READY)).removeprefix(READY)
    fs, source = hadoop_fs(spark, f"{staging}/{attempt}")
    _, place = hadoop_fs(spark, target)
    if not fs.exists(source):
        return
    if not fs.exists(place):
        fs.mkdirs(place.getParent())
        if fs.rename(source, place):
            return
    found, files = fs.listFiles(source, True), []
    while found.hasNext():
        files.append(found.next().getPath())
    prefix = len(fs.makeQualified(source).toString()) + 1
    for file in files:
        if not file.getName().startswith("_"):
            move_file(spark, file.toString(), f"{target}/{file.toString()[prefix:]}")


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Move one file; a copy already at ``target`` is the same file and stays."""
    fs, src = hadoop_fs(spark, source)
    _, dst = hadoop_fs(spark, target)
    if fs.exists(dst):
        return
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def finish(spark: SparkSession, staging: str) -> None:
    """Record that everything under ``staging`` is in its target."""
    mark(spark, f"{staging}/{DONE}all")


def publish_once(rows: DataFrame, staging: str, target: str) -> bool:
    """Add ``rows`` to ``target``; False if an earlier call with this ``staging`` did so."""
    spark = rows.sparkSession
    if is_published(spark, staging):
        return False
    stage(rows, staging)
    move_staged(spark, staging, target)
    finish(spark, staging)
    return True
