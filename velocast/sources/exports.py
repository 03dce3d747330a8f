"""Loading raw CSV export lines into a partitioned trip table and a quarantine table.

Every load writes below an id of its own, and last of all lists the files it has loaded. Readers
take each file's rows from its newest listed load. So a file that is loaded again replaces all it
wrote before, in whichever months and tables that was, and a load that broke off is never seen. Parsing
is narrow (no shuffle); the writer only sorts each task's rows by partition before writing.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.schema import TRIP_FIELDS, TRIP_KEY
from velocast.session import fresh_path
from velocast.sources.csv_lines import parse_export_lines

TRIP_TABLE_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType())]
    + TRIP_FIELDS
    + [T.StructField("start_month", T.DateType()), T.StructField("file_name", T.StringType())]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("file_name", T.StringType()),
    ]
)
TRIP_TABLE_COLUMNS = ["file_name", "line_no", "start_month"] + [f.name for f in TRIP_FIELDS]


@dataclass
class ExportLoad:
    trips_path: str
    quarantine_path: str


def _loads_path(table_path: str) -> str:
    """Where a table's loads are listed, with the files of each."""
    return f"{table_path.rstrip('/')}-loads"


def load_trip_exports(lines: DataFrame, trips_path: str, quarantine_path: str, needs_key: bool = False) -> ExportLoad:
    """Parses export lines, writes good trips and rejected lines, replacing reloaded files.

    With ``needs_key``, trips without a trip_id are quarantined too, with the reason ``no_trip_id``. Every
    line is parsed once; both tables are written from the result.
    """
    spark = lines.sparkSession
    load = F.lit(f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}").alias("load")
    staged = fresh_path(spark, "parsed_exports")
    parsed = parse_export_lines(lines)
    schema = parsed.schema
    parsed.write.parquet(staged)
    parsed = spark.read.schema(schema).parquet(staged)
    reason = F.col("reason")
    if needs_key:
        reason = F.when(reason.isNull() & F.col(f"trip.{TRIP_KEY}").isNull(), "no_trip_id").otherwise(reason)
    good = parsed.where(reason.isNull()).select("file_name", "line_no", "trip.*")
    (
        good.withColumn("start_month", F.trunc(F.col("start_time").cast("date"), "month"))
        .select(load, *[f.name for f in TRIP_TABLE_SCHEMA.fields])
        .write.mode("append")
        .partitionBy("load", "start_month", "file_name")
        .parquet(trips_path)
    )
    (
        parsed.where(reason.isNotNull())
        .select(load, "line_no", "line", reason.alias("reason"), "file_name")
        .write.mode("append")
        .partitionBy("load", "file_name")
        .parquet(quarantine_path)
    )
    files = lines.select("file_name").distinct().select("file_name", load)
    for path in (quarantine_path, trips_path):
        files.write.mode("append").parquet(_loads_path(path))
    return ExportLoad(trips_path, quarantine_path)


def _newest(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("load", T.StringType())])).parquet(path)
    newest = spark.read.parquet(_loads_path(path)).groupBy("file_name").agg(F.max("load").alias("load"))
    return rows.join(newest, ["file_name", "load"], "left_semi")


def read_trip_table(spark: SparkSession, path: str) -> DataFrame:
    return _newest(spark, path, TRIP_TABLE_SCHEMA).select(*TRIP_TABLE_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return _newest(spark, path, QUARANTINE_SCHEMA).select("file_name", "line_no", "line", "reason")
