"""Exact percentiles per group, and the largest gap between two distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocast.session import fresh_path


def group_percentiles(df: DataFrame, group: str, value: str, percents: Sequence[int]) -> DataFrame:
    """Rows, share of all rows and exact percentiles of ``value`` for each value of ``group``.

    Columns: ``group``, ``rows``, ``share`` and ``p<percent>`` for each percent, interpolated linearly
    between neighbours. Rows are first counted by group and value, on each task, so a group that holds
    most of the table costs its distinct values, not its rows; nothing is sorted. A null group is a group;
    null values count as rows only.
    """
    counted = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("__n"))
    points = F.percentile(value, F.array(*[F.lit(p / 100) for p in percents]), F.col("__n"))
    groups = counted.groupBy(group).agg(F.sum("__n").alias("rows"), points.alias("__points"))
    total = counted.agg(F.sum("__n")).scalar()
    return groups.select(
        group,
        "rows",
        (F.col("rows") / total).alias("share"),
        *[F.col("__points")[i].alias(f"p{p}") for i, p in enumerate(percents)],
    )


def distribution_gaps(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compares how the values of numeric columns are distributed in two tables.

    One row per column, in the order given: ``column_name``; ``left_count`` and ``right_count``, the values
    that are neither null nor NaN; ``left_mean`` and ``right_mean``; and ``gap``, the largest difference,
    over all values, between the shares of either side at or below it (the Kolmogorov-Smirnov
    statistic), null if a side has no values.

    Values are counted where they are, then sorted by column and value over all tasks. Each task adds up its
    own stretch; what lies before a stretch comes from one row per stretch and column. So no column has to
    fit into one task.
    """

    def cells(df: DataFrame, is_left: bool) -> DataFrame:
        listed = df.select(F.posexplode(F.array(*[F.col(f"`{c}`").cast("double") for c in columns])).alias("pos", "value"))
        return listed.select("pos", "value", F.lit(is_left).alias("is_left")).where("value IS NOT NULL AND NOT isnan(value)")

    spark = left.sparkSession
    counts = (
        cells(left, True)
        .union(cells(right, False))
        .groupBy("pos", "value")
        .agg(F.count_if("is_left").alias("l"), F.count_if(~F.col("is_left")).alias("r"))
    )
    path = fresh_path(spark, "distributions")
    counts.orderBy("pos", "value").withColumn("part", F.spark_partition_id()).write.parquet(path)
    counts = spark.read.schema("pos int, value double, l long, r long, part int").parquet(path)

    earlier = Window.partitionBy("pos").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("pos")
    weighed = lambda n: F.sum(F.col("value") * F.col(n))
    stretches = counts.groupBy("pos", "part").agg(*[F.sum(n).alias(n) for n in "lr"], weighed("l").alias("l_sum"), weighed("r").alias("r_sum"))
    stretches = stretches.select(
        "pos",
        "part",
        *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"{n}_before") for n in "lr"],
        *[F.sum(n).over(whole).alias(f"{n}_all") for n in "lr"],
        *[F.sum(f"{n}_sum").over(whole).alias(f"{n}_total") for n in "lr"],
    )
    so_far = Window.partitionBy("pos", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = counts.select("pos", "part", *[F.sum(n).over(so_far).alias(n) for n in "lr"])
    share = lambda n: F.try_divide(F.col(f"{n}_before") + F.col(n), F.col(f"{n}_all"))
    found = (
        running.join(stretches, ["pos", "part"])
        .groupBy("pos")
        .agg(
            *[F.first(f"{n}_{what}").alias(f"{n}_{what}") for n in "lr" for what in ("all", "total")],
            F.max(F.abs(share("l") - share("r"))).alias("gap"),
        )
    )
    names = F.array(*[F.lit(c) for c in columns])
    every = spark.range(len(columns)).select(F.col("id").cast("int").alias("pos"))
    return (
        every.join(found, "pos", "left")
        .orderBy("pos")
        .select(
            names[F.col("pos")].alias("column_name"),
            F.coalesce("l_all", F.lit(0)).alias("left_count"),
            F.coalesce("r_all", F.lit(0)).alias("right_count"),
            F.try_divide("l_total", "l_all").alias("left_mean"),
            F.try_divide("r_total", "r_all").alias("right_mean"),
            "gap",
        )
    )
