"""Row ids, dense positions, positional zips and key-based attachment."""

import os

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from velocast import queries as q
from velocast.operators import alignment


def test_zip_by_position_pads_shorter_side(spark):
    left = spark.createDataFrame([("a",), ("b",), ("c",)], "l string").repartition(2)
    right = spark.createDataFrame([("x",), ("y",)], "r string").coalesce(1)
    out = alignment.zip_by_position(left, right, ["l"], ["r"]).orderBy("id").collect()
    assert [tuple(r) for r in out] == [(0, "a", "x"), (1, "b", "y"), (2, "c", None)]


def test_dense_positions_across_many_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(13)
    out = alignment.with_dense_position(df, ["k"], "pos").collect()
    assert sorted((r.pos, r.k) for r in out) == [(i, i) for i in range(5000)]


def test_row_ids_unique_and_stable(spark, sf001):
    ids = q.row_id(spark, sf001)
    first = sorted(tuple(r) for r in ids.collect())
    again = sorted(tuple(r) for r in ids.collect())
    assert first == again
    assert len({r[1] for r in first}) == len(first)
    raw = spark.read.parquet(os.path.join(sf001, "trip_history.parquet"))
    assert sorted(r[0] for r in first) == sorted(r.trip_id for r in raw.select("trip_id").collect())
    assert min(r[1] for r in first) >= 0


def test_attach_predictions_matches_by_key_only(spark):
    raw = spark.createDataFrame([(1, None), (2, "Male"), (3, "Female"), (3, "Female")], "trip_id long, member_gender string")
    # Predictions arrive in another order and with a repeated key.
    preds = spark.createDataFrame([(3, 30.0), (2, 20.0), (3, 30.0)], "trip_id long, prediction double")
    out = alignment.attach_predictions(raw.repartition(3), preds)
    assert_same_rows(out, [(1, None, None), (2, "Male", 20.0), (3, "Female", 30.0), (3, "Female", 30.0)])


def test_dense_positions_split_a_hot_key(spark):
    # A made-up table where one key holds most rows.
    df = spark.range(0, 6000).select(F.when(F.col("id") % 10 < 8, F.lit(7)).otherwise(F.col("id")).alias("k")).repartition(6)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        out = alignment.with_dense_position(df, ["k"], "pos")
        hot = out.where("k = 7").select(F.spark_partition_id().alias("p")).distinct().count()
        rows = sorted((r.pos, r.k) for r in out.collect())
    finally:
        spark.conf.set(key, before)
    assert hot > 1
    assert [p for p, _ in rows] == list(range(6000))
    keys = [k for _, k in rows]
    assert keys == sorted(keys)
