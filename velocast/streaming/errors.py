"""A model's error on incoming trips, day by day, as a stream that corrects earlier days.

Both steps keep their state in the stream's checkpoint: which trips have been seen lately, and the sums of
each day. So a stop or a crash neither loses nor repeats a trip, and a trip that is reported days late
changes the row of the day on which it ended.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.plans.modeling import PREDICTION, score_keeping_rows
from velocast.schema import END_TIME, LABEL, TRIP_KEY
from velocast.session import path_exists
from velocast.streaming.feed import ARRIVAL, BATCH_ID

#: How long a trip is remembered. Repeats arrive within a day; the other day is for deliveries
#: that a batch holds out of their order.
REMEMBERED = "48 hours"
_SCHEMA = "end_date date, n_trips long, n_scored long, mean_duration double, mean_prediction double, rmse double, batch_id long"


def daily_errors(feed: DataFrame, model: PipelineModel) -> DataFrame:
    """Trips and prediction error per day of ``end_time``, each trip once; for streams and for tables."""
    scored = score_keeping_rows(model, feed, keep=[TRIP_KEY, ARRIVAL, END_TIME, LABEL])
    # Watermarks need a time with a zone; wall-clock times are read as UTC, where no hour is missing.
    since_1970 = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {ARRIVAL})")
    if scored.isStreaming:
        seen = scored.withColumn("_arrived", F.timestamp_micros(since_1970)).withWatermark("_arrived", REMEMBERED)
        once = seen.dropDuplicatesWithinWatermark([TRIP_KEY])
    else:
        once = scored.dropDuplicates([TRIP_KEY])
    has = F.col(PREDICTION).isNotNull()
    return (
        once.where(F.col(END_TIME).isNotNull())
        .groupBy(F.to_date(END_TIME).alias("end_date"))
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.count(PREDICTION).alias("n_scored"),
            F.avg(F.when(has, F.col(LABEL))).alias("mean_duration"),
            F.avg(PREDICTION).alias("mean_prediction"),
            F.sqrt(F.avg(F.pow(F.col(LABEL) - F.col(PREDICTION), 2))).alias("rmse"),
        )
    )


def run_daily_errors(feed: DataFrame, model: PipelineModel, output_path: str, checkpoint_path: str) -> None:
    """Processes what the feed has now, then stops; with the same checkpoint it goes on from there.

    Every batch writes the days that it changed, in a folder of its own, which a repeated batch replaces.
    Files must come in the order of arrival, give or take a day: a batch leaves out deliveries that are over
    two days older than the newest of the batches before it.
    """

    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{output_path}/{BATCH_ID}={batch_id}")

    query = (
        daily_errors(feed, model)
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_daily_errors(spark: SparkSession, output_path: str) -> DataFrame:
    """The latest row of each day; none if no trip has arrived yet."""
    if not path_exists(spark, output_path):
        return spark.createDataFrame([], _SCHEMA).drop(BATCH_ID)
    rows = spark.read.schema(_SCHEMA).parquet(output_path)
    columns = [c for c in rows.columns if c != BATCH_ID]
    newest = rows.groupBy(F.col("end_date").alias("_day")).agg(F.max_by(F.struct(*columns), BATCH_ID).alias("_row"))
    return newest.select("_row.*")
