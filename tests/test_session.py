"""Work folders and input fingerprints."""

import os

from velocast.session import dataset_fingerprint, work_dir


def test_work_dir_comes_from_the_session(spark):
    assert work_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_fingerprint_follows_file_changes(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    spark.range(10).write.parquet(path)
    first = dataset_fingerprint(spark, path)
    assert dataset_fingerprint(spark, path) == first
    spark.range(5).write.mode("append").parquet(path)
    assert dataset_fingerprint(spark, path) != first
    assert dataset_fingerprint(spark, os.path.join(scratch_dir, "missing")) != first
