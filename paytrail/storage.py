"""Where jobs keep their files, and the few file-system steps Spark has no DataFrame call for.

Work folders live under the shared folder named by ``spark.checkpoint.dir`` so that every
executor and a restarted driver can reach them. File-system calls go through Hadoop's
``FileSystem`` so they work on HDFS, S3A, GCS or a local path alike.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Hold a session setting at ``value``; a streaming query keeps the settings that it was started with."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set by ``spark.checkpoint.dir``."""
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that every executor can reach"
            )
        # A single-machine session has no shared storage to name; its own scratch folder will do.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="paytrail-checkpoints-"))
        base = spark.sparkContext.getCheckpointDir()
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder, unique to this run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when ``path`` does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def new_attempt(folder: str) -> str:
    """A folder for one attempt at writing ``folder``, so that nothing needs to be renamed or overwritten."""
    return f"{folder}/attempt={uuid.uuid4().hex[:12]}"


def complete_attempt(spark: SparkSession, folder: str) -> str | None:
    """The attempt at writing ``folder`` that Spark has marked as complete."""
    for attempt in list_dirs(spark, folder):
        if exists(spark, f"{folder}/{attempt}/_SUCCESS"):
            return f"{folder}/{attempt}"
    return None


def complete_attempts(spark: SparkSession, path: str) -> dict[str, str]:
    """Sub-folders of ``path`` that have a complete attempt, by name, with that attempt."""
    fs, p = _fs(spark, f"{path}/*/attempt=*/_SUCCESS")
    attempts = sorted(str(found.getPath().getParent().toString()) for found in fs.globStatus(p) or [])
    return {attempt.split("/")[-2]: attempt for attempt in reversed(attempts)}


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file, replacing an older one."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small marker file, or None when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
