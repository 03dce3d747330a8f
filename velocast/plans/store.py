"""Versioned, crash-safe storage of fitted pipelines.

Each save writes a new version folder under a base path and, only after every file is
written, an empty ``_COMMITTED`` marker. Loading picks the newest committed version, so
a save interrupted by a lost driver or executor is never read, and no earlier version is
overwritten or deleted.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import Row, SparkSession

COMMITTED = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest_version(spark: SparkSession, base: str) -> str | None:
    """Path of the newest committed version under ``base``, or None."""
    hbase, fs = _fs(spark, base)
    if not fs.exists(hbase):
        return None
    versions = sorted(
        (s.getPath().getName() for s in fs.listStatus(hbase) if s.isDirectory()),
        reverse=True,
    )
    for name in versions:
        marker, _ = _fs(spark, f"{base}/{name}/{COMMITTED}")
        if fs.exists(marker):
            return f"{base}/{name}"
    return None


def save_version(spark: SparkSession, model: PipelineModel, base: str, metrics: Row | None = None) -> str:
    """Saves ``model`` (and optional metrics as JSON) as a new committed version."""
    path = f"{base}/{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    model.save(f"{path}/model")
    if metrics is not None:
        payload = json.dumps(metrics.asDict())
        spark.createDataFrame([(payload,)], "metrics string").coalesce(1).write.text(f"{path}/metrics")
    marker, fs = _fs(spark, f"{path}/{COMMITTED}")
    fs.create(marker, False).close()
    return path


def load_version(path: str) -> PipelineModel:
    return PipelineModel.load(f"{path}/model")


def load_latest(spark: SparkSession, base: str) -> PipelineModel | None:
    path = latest_version(spark, base)
    return None if path is None else load_version(path)


def promote(spark: SparkSession, path: str, pointers: str) -> None:
    """Makes the committed version at ``path`` the model in use.

    The version is named in a new pointer, a single file that appears whole or not at all; until then the
    model named before stays in use.
    """
    target = f"{pointers}/{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    draft, fs = _fs(spark, f"{target}.draft")
    out = fs.create(draft, False)
    out.write(bytearray(path.encode()))
    out.close()
    final, _ = _fs(spark, f"{target}.current")
    if not fs.rename(draft, final):
        raise OSError(f"could not write {target}.current")


def promoted_version(spark: SparkSession, pointers: str) -> str | None:
    """Path of the model in use, or None."""
    folder, fs = _fs(spark, pointers)
    names = [s.getPath().toString() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    current = sorted(n for n in names if n.endswith(".current"))
    return spark.read.text(current[-1], wholetext=True).first()[0] if current else None
