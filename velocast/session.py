"""Where jobs keep their durable intermediate data.

Jobs that write tables, models or streaming checkpoints use the folder the session names in
``spark.checkpoint.dir``; on a cluster that is a shared, fault-tolerant file system. Only a
local-mode session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    return None


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for durable job data, from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh private folder, which is then set
    as its checkpoint folder so every later call agrees. A cluster session without the
    setting is an error: a machine-local folder would not survive the loss of an executor.
    """
    value = _configured_dir(spark)
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a shared folder (HDFS, S3, ...) "
            "before running jobs that write tables, models or stream checkpoints"
        )
    value = tempfile.mkdtemp(prefix="velocast-")
    spark.conf.set(CHECKPOINT_DIR_KEY, value)
    spark.sparkContext.setCheckpointDir(os.path.join(value, "rdd"))
    return value


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    base = work_dir(spark)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(f"{base}/rdd")
    return base


def dataset_key(*paths: str) -> str:
    """A short stable key for a set of input paths, used to name derived artefacts."""
    digest = hashlib.sha1("\n".join(os.path.abspath(p) if "://" not in p else p for p in paths).encode())
    return digest.hexdigest()[:16]


def job_path(spark: SparkSession, *parts: str) -> str:
    """A stable path under the work folder."""
    return "/".join([work_dir(spark), *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the work folder for one run's output."""
    return "/".join([work_dir(spark), *parts, uuid.uuid4().hex])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def dataset_fingerprint(spark: SparkSession, *paths: str) -> str:
    """A short key that changes whenever a file under ``paths`` is added, changed or removed.

    Built from a listing (file paths, sizes, modification times); no data is read. Used to
    name fitted state so a changed input is never scored with state fitted on old data.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = []
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = hpath.getFileSystem(conf)
        if not fs.exists(hpath):
            entries.append(f"{p}|missing")
            continue
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(entries)).encode()).hexdigest()[:16]
