"""Small file-system helpers over Hadoop's FileSystem, so paths work on HDFS,
object stores and local disk alike, and the shared work folder of a session."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def size(spark: SparkSession, path: str) -> int:
    """Bytes of a file, or of all files below a folder."""
    fs, p = _fs_and_path(spark, path)
    return fs.getContentSummary(p).getLength()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right below `path`."""
    fs, p = _fs_and_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory()]


def create_empty(spark: SparkSession, path: str) -> None:
    """Create an empty file; an existing one is an error."""
    fs, p = _fs_and_path(spark, path)
    fs.create(p, False).close()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for `name` under the session's checkpoint folder.

    Jobs that write files or checkpoints put them under
    `spark.checkpoint.dir`, the shared folder a cluster names for this. A
    local session without the setting gets a temporary folder instead; on a
    cluster the setting is required.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output and checkpoints")
        base = tempfile.mkdtemp(prefix="beaconlake-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/beaconlake/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder `DataFrame.checkpoint` writes to: the session's `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = work_dir(spark, "checkpoints").rsplit("/beaconlake/", 1)[0]
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir()
