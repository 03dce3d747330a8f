"""One trip table from several sources, where newer sources take precedence.

The table is partitioned by start month. A merge writes the months that it changes in full, each below
the merge's own id, and last of all lists them. Readers take each month from its newest listed merge,
so a merge shows at once or, if it broke off, not at all, and can be run again.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.schema import START_TIME, TRIP_COLUMNS, TRIP_FIELDS, TRIP_KEY
from velocast.session import fresh_path, path_exists

MONTH = "start_month"
SOURCE = "source"
COLUMNS = [*TRIP_COLUMNS, MONTH, SOURCE]
_SCHEMA = T.StructType(
    [*TRIP_FIELDS, T.StructField(SOURCE, T.StringType()), T.StructField("merge", T.StringType()), T.StructField(MONTH, T.DateType())]
)


def _months_path(table_path: str) -> str:
    return f"{table_path.rstrip('/')}-months"


def read_merged(spark: SparkSession, table_path: str) -> DataFrame:
    """The table as the last complete merge left it: trip columns, ``start_month`` and ``source``.

    The list of months is short, so it selects folders before any file is read.
    """
    if not path_exists(spark, _months_path(table_path)):
        return spark.createDataFrame([], _SCHEMA).select(*COLUMNS)
    listed = spark.read.parquet(_months_path(table_path)).groupBy(MONTH).agg(F.max("merge").alias("merge"))
    months: dict[str, list] = {}
    for row in listed.collect():
        months.setdefault(row["merge"], []).append(row[MONTH])

    def chosen(merge: str) -> Column:
        here = F.col(MONTH).isin([m for m in months[merge] if m is not None])
        return (F.col("merge") == merge) & (here | F.col(MONTH).isNull() if None in months[merge] else here)

    rows = spark.read.schema(_SCHEMA).parquet(table_path)
    return rows.where(reduce(Column.__or__, map(chosen, sorted(months)))).select(*COLUMNS)


def merge_trips(
    spark: SparkSession, table_path: str, trips: DataFrame, source: str, precedence: Sequence[str], first_by: Sequence[str] = ()
) -> None:
    """Merges ``trips`` of one ``source`` into the table; see :func:`merge_sources`."""
    merge_sources(spark, table_path, {source: (trips, first_by)}, precedence)


def merge_sources(
    spark: SparkSession, table_path: str, sources: Mapping[str, tuple[DataFrame, Sequence[str]]], precedence: Sequence[str]
) -> None:
    """Merges trips of several sources into the table, which then has each trip once.

    ``sources`` has the trips of each source and the columns ``first_by``: of several rows for a trip in one
    source, the least by these columns counts. ``precedence`` names all sources from the weakest to the
    strongest. A trip replaces what the table has if its source is stronger, or if it is the same source and
    the row differs. Rows without a trip_id are left out; the caller may keep them elsewhere. The outcome is
    that of merging one source after the other, but each month is written once. Merging the same trips
    again changes nothing and rewrites no month.
    """
    rank = lambda name: F.array_position(F.array(*[F.lit(p) for p in precedence]), F.col(name))
    first = [c for c in dict.fromkeys(c for _, first_by in sources.values() for c in first_by) if c not in TRIP_COLUMNS]
    by = {c: f"_by_{i}" for i, c in enumerate([*first, *TRIP_COLUMNS])}
    rows = [
        trips.where(F.col(TRIP_KEY).isNotNull()).select(
            F.lit(-precedence.index(name)).alias("_weakness"), F.lit(name).alias("new_source"), *[F.col(c).alias(by[c]) for c in first_by], *TRIP_COLUMNS
        )
        for name, (trips, first_by) in sources.items()
    ]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    # The row is part of what is compared, so that each task keeps and sends it once.
    order = [c for c in every.columns if c.startswith("_by_")]
    least = every.groupBy(F.col(TRIP_KEY).alias("_key")).agg(F.min(F.struct("_weakness", *order, "new_source", *TRIP_COLUMNS)).alias("_least"))
    new = least.select("_key", F.struct(*[F.col(f"_least.{c}") for c in TRIP_COLUMNS]).alias("new"), F.col("_least.new_source").alias("new_source"))
    table = read_merged(spark, table_path)
    old = table.select(F.col(TRIP_KEY).alias("_old"), F.struct(*TRIP_COLUMNS).alias("old"), F.col(MONTH).alias("old_month"), F.col(SOURCE).alias("old_source"))
    both = new.join(old, F.col("_key") == F.col("_old"), "left")
    differs = (F.col("new_source") == F.col("old_source")) & ~F.col("new").eqNullSafe(F.col("old"))
    wins = F.col("_old").isNull() | (rank("new_source") > rank("old_source")) | differs
    month = F.trunc(F.col(f"new.{START_TIME}").cast("date"), "month")
    path = fresh_path(spark, "merges")
    both.where(wins).select("new.*", month.alias(MONTH), F.col("new_source").alias(SOURCE), F.col("_old").isNotNull().alias("replaces"), "old_month").write.parquet(path)
    won = spark.read.parquet(path)

    touched = won.select(MONTH).union(won.where("replaces").select("old_month")).distinct()
    months = [r[0] for r in touched.collect()]
    if not months:
        return
    merge = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    here = F.col(MONTH).isin([m for m in months if m is not None])
    kept = table.where(here | F.col(MONTH).isNull() if None in months else here).join(won.select(TRIP_KEY), TRIP_KEY, "left_anti")
    (
        kept.select(*COLUMNS)
        .union(won.select(*COLUMNS))
        .withColumn("merge", F.lit(merge))
        .repartition(MONTH, F.pmod(F.xxhash64(TRIP_KEY), F.lit(16)))
        .write.mode("append")
        .partitionBy("merge", MONTH)
        .parquet(table_path)
    )
    listing = spark.createDataFrame([(m, merge) for m in months], f"{MONTH} date, merge string")
    listing.coalesce(1).write.mode("append").parquet(_months_path(table_path))
