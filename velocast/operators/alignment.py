"""Row identity: row ids, dense positions, positional zips and key-based attachment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocast.session import ensure_checkpoint_dir

# monotonically_increasing_id() puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def with_row_id(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Adds a unique, non-negative 64-bit id per row, fixed once assigned.

    Ids come from ``monotonically_increasing_id`` (no shuffle) and the result is
    checkpointed to the session's reliable checkpoint folder, so every later action sees
    the same id on the same row even if tasks are retried on other executors.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.withColumn(id_col, F.monotonically_increasing_id()).checkpoint(eager=True)


def with_dense_position(df: DataFrame, order_by: Sequence, position_col: str = "id") -> DataFrame:
    """Adds the 0-based position of each row in the given order (0, 1, 2, ...).

    A global ``row_number()`` would send every row through one task. Instead the table is
    range-partitioned and sorted, each row takes its index within its partition, and a
    broadcast table of cumulative partition sizes (one row per partition, so its size is
    bounded by the partition count) turns that into a global position. The sorted,
    tagged table is checkpointed so sizes and indexes come from one materialisation.

    Rows that tie on ``order_by`` are ordered by a unique per-row tiebreaker, so a key
    shared by a large share of the rows is split over several range partitions instead
    of being sorted in one task.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (
        df.withColumn("__tie", F.monotonically_increasing_id())
        .orderBy(*order_by, "__tie")
        .drop("__tie")
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    local_index = F.col("__mid") - F.shiftleft(F.col("__part").cast("long"), _PARTITION_SHIFT)
    return (
        tagged.join(F.broadcast(offsets), "__part")
        .withColumn(position_col, (F.col("__offset") + local_index).cast("long"))
        .drop("__part", "__mid", "__offset")
    )


def zip_by_position(
    left: DataFrame,
    right: DataFrame,
    left_order: Sequence,
    right_order: Sequence,
    position_col: str = "id",
) -> DataFrame:
    """Pairs rows of two tables by position; the shorter side is padded with nulls.

    Output: the position, then the left columns, then the right columns. Column names
    must not collide apart from the position.
    """
    a = with_dense_position(left, left_order, position_col)
    b = with_dense_position(right, right_order, position_col)
    joined = a.join(b, position_col, "full_outer")
    return joined.select(position_col, *[c for c in a.columns if c != position_col], *[c for c in b.columns if c != position_col])


def attach_predictions(
    raw: DataFrame, predictions: DataFrame, key: str = "trip_id", prediction_col: str = "prediction"
) -> DataFrame:
    """Every raw row, unchanged and never multiplied, with its own key's prediction.

    Predictions are reduced to one per key before a left join on the key, so a repeated
    key on the prediction side cannot duplicate raw rows; rows without a prediction keep
    a null. Matching is by key only, never by position.
    """
    one_per_key = predictions.select(key, prediction_col).dropDuplicates([key])
    return raw.join(one_per_key, key, "left").select(*raw.columns, prediction_col)
