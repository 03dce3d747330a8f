"""Trips that can't have lasted as long as recorded, by what their bike did next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocast.schema import END_TIME, LABEL, START_TIME, TRIP_KEY


def overlapping_trips(trips: DataFrame) -> DataFrame:
    """Trips that end after the next trip of their bike has started, with that trip's id and start.

    A bike's trips are taken by start time, then by trip_id; copies of a trip count once. Each month of a
    bike is a window of its own. The last trip of a month finds its successor among the first trips of the
    bike's months, one row each, so a bike with very many trips is spread over tasks.
    """
    month = F.trunc(F.col(START_TIME).cast("date"), "month")
    once = trips.dropDuplicates([TRIP_KEY]).select(TRIP_KEY, "bike_id", LABEL, START_TIME, END_TIME, month.alias("month"))
    this = F.struct(F.col(START_TIME).alias("next_start_time"), F.col(TRIP_KEY).alias("next_trip_id"))
    first = once.groupBy(F.col("bike_id").alias("_bike"), F.col("month").alias("_month")).agg(F.min(this).alias("first"))
    later = first.select("_bike", "_month", F.lead("first").over(Window.partitionBy("_bike").orderBy("_month")).alias("later"))
    within = once.withColumn("next", F.lead(this).over(Window.partitionBy("bike_id", "month").orderBy(START_TIME, TRIP_KEY)))
    found = within.join(later, (F.col("bike_id") == F.col("_bike")) & (F.col("month") == F.col("_month")))
    found = found.withColumn("next", F.coalesce("next", "later"))
    return found.where(F.col(END_TIME) > F.col("next.next_start_time")).select(
        TRIP_KEY, "bike_id", LABEL, START_TIME, END_TIME, "next.next_trip_id", "next.next_start_time"
    )
