"""Repeatable train/test split by a hash of the trip key.

The side of a row depends only on its key and the seed, never on partitioning, file
layout or run, so repeated rows fall on the same side and the split is a pure row filter
(no shuffle, pushed below any later projection).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_bucket(key: str = "trip_id", seed: int = 42, buckets: int = 100) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') read as a number, modulo ``buckets``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)


def is_train(key: str = "trip_id", seed: int = 42, train_percent: int = 70) -> Column:
    return hash_bucket(key, seed) < F.lit(train_percent)


def with_split_flag(
    df: DataFrame, key: str = "trip_id", seed: int = 42, train_percent: int = 70, flag: str = "is_train"
) -> DataFrame:
    return df.withColumn(flag, is_train(key, seed, train_percent))


def train_test_split(
    df: DataFrame, key: str = "trip_id", seed: int = 42, train_percent: int = 70
) -> tuple[DataFrame, DataFrame]:
    cond = is_train(key, seed, train_percent)
    return df.where(cond), df.where(~cond)
