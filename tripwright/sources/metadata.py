"""Driver-side cache of file metadata: schemas and validation results.

Spark infers a Parquet schema with a job of its own, and each job over the
same files would otherwise repeat that work. The results depend only on the
files, so they are kept per file version (path, modification time, size and
file count from the file system) and reused while the files are unchanged.
Nothing here holds rows.
"""

from __future__ import annotations

import json
import threading

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from tripwright.workspace import hadoop_fs

_LOCK = threading.Lock()
_SCHEMAS: dict[tuple, str] = {}
_FACTS: dict[tuple, object] = {}


def file_version(spark: SparkSession, path: str) -> tuple:
    """(path, modification time, bytes, files) of a file or folder."""
    fs, hpath = hadoop_fs(spark, path)
    status = fs.getFileStatus(hpath)
    if status.isDirectory():
        summary = fs.getContentSummary(hpath)
        return (path, status.getModificationTime(), summary.getLength(), summary.getFileCount())
    return (path, status.getModificationTime(), status.getLen(), 1)


def parquet_schema(spark: SparkSession, path: str) -> T.StructType:
    """The stored schema of a Parquet file or folder, inferred once per version."""
    key = file_version(spark, path)
    with _LOCK:
        cached = _SCHEMAS.get(key)
    if cached is None:
        cached = spark.read.parquet(path).schema.json()
        with _LOCK:
            _SCHEMAS[key] = cached
    return T.StructType.fromJson(json.loads(cached))


def remembered(spark: SparkSession, path: str, kind: str):
    """A fact recorded for this version of ``path`` (None if none)."""
    with _LOCK:
        return _FACTS.get((kind, file_version(spark, path)))


def remember(spark: SparkSession, path: str, kind: str, value) -> None:
    with _LOCK:
        _FACTS[(kind, file_version(spark, path))] = value


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_fs(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def parquet_files(spark: SparkSession, path: str) -> list[str]:
    """Data files under a folder (recursively), skipping hidden and marker files."""
    fs, hpath = hadoop_fs(spark, path)
    found = fs.listFiles(hpath, True)
    files = []
    while found.hasNext():
        status = found.next()
        rel = str(status.getPath().toUri().getPath())[len(str(hpath.toUri().getPath())):]
        if any(part.startswith(("_", ".")) for part in rel.split("/") if part):
            continue
        files.append(str(status.getPath()))
    return sorted(files)
