"""Shared scratch space for datasets a job writes for itself.

Jobs that must materialize data (a curated dataset before a restatement, a
streaming checkpoint, a lineage cut in an iterative algorithm) write it under
the shared folder the cluster names in ``spark.checkpoint.dir``. The setting
is read from the session. Only a local-mode session without it gets a fresh
temporary folder; a cluster session without it is an error, because a folder
on one machine is not visible to executors elsewhere.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up in local mode if missing."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="tripwright-")
    sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tripwright/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a Parquet table under the checkpoint root, and read back.

    Cuts lineage as ``checkpoint()`` does, which computes its input twice: to
    count it and to write it. Rows survive lost executors.
    """
    folder = new_run_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem and Path objects for ``path`` (any supported scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly in ``path``; none if it does not exist."""
    fs, hpath = hadoop_fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
