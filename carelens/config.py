"""Shared parameters and the work folder where jobs persist snapshots."""

from __future__ import annotations

import datetime as dt
import hashlib
import tempfile
import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Moment the extract was taken; every "last N months" cutoff is relative to it.
DEFAULT_AS_OF = dt.datetime(2026, 7, 1, 12, 0, 0)
# First load day covered by the daily quality metrics.
DEFAULT_REPORT_DATE = dt.date(2026, 6, 1)


def as_timestamp(value) -> dt.datetime:
    """Accept a datetime, a date or ISO text and return a naive datetime."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value)).replace(tzinfo=None)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.datetime.fromisoformat(str(value)).date()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for snapshots, quarantine tables and stream checkpoints.

    It lives under the shared folder the cluster names in ``spark.checkpoint.dir``.
    When the session names none (a local test session), a private folder is
    created and registered as the checkpoint dir; on a cluster that is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running carelens jobs")
        base = tempfile.mkdtemp(prefix="carelens-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    path = base.rstrip("/")
    for p in parts:
        path = f"{path}/{p}"
    return path


def run_id() -> str:
    return uuid.uuid4().hex[:12]


def result_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    """New folder for one call's stored result, so that no later call replaces what an earlier one returned.

    Folders of one job and source sort by time; the last is the newest.
    """
    return work_dir(spark, job, state_key(source_dir), f"v={time.time_ns():020d}-{run_id()}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a Hadoop path exists (works for local and shared file systems)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(jpath).isDirectory())


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly under ``path`` (empty when it does not exist)."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isFile()] if fs.exists(jpath) else []


def read_text(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    stream = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(jpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file; False, and nothing written, if it exists already."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath):
        return False
    try:
        stream = fs.create(jpath, False)
    except Py4JJavaError:
        if fs.exists(jpath):
            return False
        raise
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    return True


def state_key(*parts) -> str:
    """Stable short folder name for a job's state, derived from its inputs."""
    return hashlib.sha1("|".join(str(p) for p in parts).encode()).hexdigest()[:16]


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run (never a caller's path)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(jpath, True)
